"""Generate a complete input directory of synthetic edge-case data.

Values are sampled from small sets so that ties, duplicates, nulls and boundary values are
common. The data is skewed: one item-store key accounts for about a third of the rows.
"""

import json
import random
from datetime import timedelta

from shelfprice.sources import schemas
from tests.builders import utc_timestamp, format_compact_date, day, write_input

ITEMS = [
    "007",
    "7",
    "007 ",
    "a",
    "A",
    "",
    "é",
    "😀",
    "～",
    *(f"item{n}" for n in range(25)),
]
STORES = ["BE01", "be01", "0001", "", "S 2", "S3", "S4"]
UNITS = ["ST", "ST", "ST", "KG", "", None]
QUANTITIES = [None, 0, -2, 0.001, 1, 2.5, 10, 100, 9999999.999]
PRICES = [None, 0, -1.45, 0.01, 1.45, 2.5, 3.49, 19.99, 99999999.99]
DISCOUNTS = [None, -0.1, 0, 0.05, 0.2, 0.3, 0.4, 0.1234, 0.5, 0.5001, 0.9]
TIMES = [
    "00:00",
    "05:44:59.999999",
    "05:45",
    "05:45:00.000001",
    "17:20",
    "23:59:59.999999",
]
NAMES = [
    None,
    "",
    " x ",
    'say "hi"\n',
    "x" * 42,
    "x" * 43,
    "ab " * 20,
    "é😀\N{NO-BREAK SPACE}" * 20,
]
INVALID_DATES = [
    None,
    "",
    "00000000",
    "20260230",
    "2026035",
    "2026-03-05",
    "20260305\n",
    " 20260305",
]
NUMBER_CELLS = ["0", "-0", "-1.005", "1.445", " 2.5 ", "007"]
NUMBER_CELLS += ["999999999.9995", "2.4999999999999999"]
EDGE_CASE_DATE_CELLS = [None, "2026-02-30", "2026-3-5", "4608", "9999-12-31"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "3,49",
    "NaN",
    "1e3",
    "+1",
    ".5",
    "1\n",
    "\t1",
    "1234567890",
    "٣",
]
HISTORIES = [None, "", "null", "[]", "[1]", "[1, 2.5]", " [1e1,-2] ", '"[1, 2]"']
HISTORIES += ['"n/a"', "[1, null]"]
HISTORIES += [
    '["1"]',
    "[true]",
    "[[1]]",
    "[1] x",
    "3",
    '{"a": 1}',
    "[1",
    '"[1]" x',
    '"\\"[1]\\""',
]
MALFORMED_MESSAGES = [None, {"TYPE": "E"}, [None, 3, {"TYPE": "E", "NUMBER": 5}]]
INVALID_JSON_OBJECTS = [
    None,
    "",
    "OK",
    "<html/>",
    "[{}]",
    '"{}"',
    "{} x",
    "{}{}",
    "{'a': 1}",
    '{"TABLES": {',
]


def write_edge_case_tables(directory, seed):
    generator = _EdgeCaseRowGenerator(seed)
    write_input(
        directory, schemas.PRICE_CONDITIONS, *generator.some(generator.price, 900)
    )
    write_input(
        directory, schemas.STOCK_CHANGES, *generator.some(generator.level, 1500)
    )
    write_input(directory, schemas.EXPIRY_CHANGES, *generator.some(generator.bin, 900))
    item_ids = [*ITEMS[1:], *map(hex, range(300))]
    write_input(directory, schemas.INVENTORY_FEATURES, *map(generator.item, item_ids))
    write_input(
        directory, schemas.FEATURE_UPDATES, *generator.some(generator.update, 60)
    )
    write_input(directory, schemas.UPLOAD_ROWS, *map(generator.sheet_line, range(600)))
    events = generator.some(generator.event, 1500)
    write_input(directory, schemas.DECISION_EVENTS, *events)
    write_input(
        directory,
        schemas.ERP_REPLIES,
        *generator.some(lambda n: generator.reply(n, events), 1500),
    )
    write_input(
        directory, schemas.TILL_LINES, *generator.some(generator.till_line, 1500)
    )
    write_input(
        directory, schemas.STORE_WEATHER, *generator.some(generator.reading, 400)
    )
    write_input(
        directory, schemas.GOODS_RECEIPTS, *generator.some(generator.receipt, 300)
    )
    write_input(directory, schemas.UNIT_COSTS, *generator.some(generator.cost, 400))
    return str(directory)


class _EdgeCaseRowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.between = self.random.randint

    def some(self, row_factory, count):
        rows = [row_factory(index) for index in range(count)]
        rows += self.random.choices(rows, k=count // 5)
        self.random.shuffle(rows)
        return rows

    def mostly(self, default, edge_cases):
        return self.pick(edge_cases) if self.random.random() < 0.12 else default

    def place(self, item_col="item_id", store_col="store_id"):
        if self.random.random() < 1 / 3:
            return {item_col: "007", store_col: "S3"}
        return {item_col: self.pick(ITEMS), store_col: self.pick(STORES)}

    def moment(self, min_offset=-8, max_offset=1):
        return utc_timestamp(self.pick(TIMES), self.between(min_offset, max_offset))

    def change(self):
        return {
            **self.place("matnr", "werks"),
            "mandt": self.mostly("100", ["200"]),
            "meinh": self.pick(UNITS),
            "cdc_op": self.pick(["I", "I", "U", "U", "U", "D", "d", "", None]),
            "cdc_ts": self.mostly(utc_timestamp("01:00", self.between(-3, 0)), [None]),
            "ingest_ts": self.moment(),
        }

    def price(self, _):
        item_store = self.place("matnr", "werks")
        return {
            **{name: self.mostly(value, [None]) for name, value in item_store.items()},
            **{
                name: self.pick(["1", "02", "10"])
                for name in ("knumv", "kposn", "stunr", "zaehk")
            },
            "kschl": self.mostly("PR00", [None, "pr00", "PR00 ", "ZMKD"]),
            "kbetr": self.pick(PRICES),
            "waers": self.pick(["EUR", "", None]),
            "datab": self.mostly(format_compact_date(), INVALID_DATES),
            "batch_date": self.mostly(
                str(day(self.between(-16, 1))),
                ["", "2026-02-30", "2026-3-1", "20260301", "a/b=c"],
            ),
            "ingest_ts": self.moment(),
        }

    def level(self, _):
        quantities = {
            name: self.pick(QUANTITIES) for name in ("labst", "insme", "einme")
        }
        return {
            **self.change(),
            **quantities,
            "lgort": self.pick(["floor", "back", "", None]),
        }

    def bin(self, _):
        expiry = self.mostly(
            format_compact_date(self.between(0, 5)),
            [*INVALID_DATES, "99991231", format_compact_date(-1)],
        )
        return {
            **self.change(),
            "lgpla": self.pick("123"),
            "vfdat": self.mostly(
                expiry, [format_compact_date(-4), format_compact_date(-2)]
            ),
            "anzme": self.pick(QUANTITIES),
        }

    def item(self, item_id):
        return {
            "item_id": item_id,
            "name_fr": self.pick(NAMES),
            "name_nl": self.pick(NAMES),
            "current_price": self.pick(PRICES),
            "stock": self.mostly(self.between(9, 32), [None, -1, 2**31 - 1]),
            "shelf_life_hours": self.mostly(
                self.between(-1, 9), [None, -(2**31), 2**31 - 1]
            ),
            "sales_velocity_7d": self.pick([None, 0, 2.5, 4, 7.1234]),
            "inventory_age_days": self.pick([None, 0, 1, 5]),
            "stock_pressure": self.pick([None, -0.2, 0, 0.3333, 0.72, 9.9999]),
            "hour_of_day": 17,
            "weather_signal": None,
            "price_history_7d": self.pick(HISTORIES),
            "expiry_risk": self.pick([None, 0.9]),
            "discount_pct": self.pick([None, 0.45]),
        }

    def update(self, index):
        row = self.item(self.pick([None, "new", *ITEMS[:12]]))
        return {
            **row,
            "update_id": index,
            "sent_ts": utc_timestamp("04:00", self.between(-1, 0)),
        }

    def sheet_line(self, index):
        upload_rng = random.Random(index // 20)
        expiry = self.pick(
            [str(day(self.between(-2, 5))), f" {self.between(46083, 46090)} "]
        )
        return {
            "upload_id": index // 20,
            "upload_ts": utc_timestamp(
                upload_rng.choice(["00:00", "00:29:59.999", "00:30"]),
                -upload_rng.randint(0, 2),
            ),
            "store_id": upload_rng.choice(
                [None, "", "--", "be01", "BE-01", "0001", "Sé 2"]
            ),
            "item_id": self.mostly(self.pick(ITEMS), [None, " ", "\t"]),
            "name_fr": self.pick(NAMES),
            "name_nl": self.pick(NAMES),
            "expiry_date": self.mostly(expiry, EDGE_CASE_DATE_CELLS),
            **{
                name: self.mostly(self.pick(NUMBER_CELLS), INVALID_NUMBERS)
                for name in ("current_price", "stock", "sales_velocity_7d")
            },
        }

    def event(self, index):
        base_ts = self.mostly(
            utc_timestamp("05:45", self.pick([0, 0, 0, -1, -3, -6, -7])),
            [self.moment()],
        )
        return {
            **{
                name: self.mostly(value, [None]) for name, value in self.place().items()
            },
            "decision_id": index * 7919 % 10007,
            "ts": base_ts + timedelta(seconds=self.pick([0, 0, 10, 30, 30.000001])),
            "action_type": self.pick(
                ["approve"] * 4 + ["undo"] * 3 + ["reject", "Approve"]
            ),
            "discount_pct": self.pick(DISCOUNTS),
            "manager_override": self.pick([None, False, True]),
            "reason_code": self.pick(NAMES),
        }

    def reply(self, index, events):
        request = self.pick([events[0], self.pick(events), self.pick(events)])
        messages = [
            {
                "TYPE": self.pick("SSWEAe"),
                "ID": self.pick(["V1", None]),
                "MESSAGE": self.pick(NAMES),
            }
            for _ in range(self.between(0, 2))
        ]
        record_numbers = [
            None,
            "",
            "42",
            42,
            "0000000042",
            "123456789012",
            123456789012,
        ]
        tables = {
            "RETURN": self.mostly(messages, MALFORMED_MESSAGES),
            "CONDITIONRECORDS": self.mostly(
                [{"COND_REC_NO": self.pick(record_numbers)}, {"COND_REC_NO": "2"}],
                [None, [], [{}], "x"],
            ),
        }
        body = json.dumps(
            {"TABLES": self.mostly(tables, [None, 1])}, indent=self.pick([None, 1])
        )
        return {
            "reply_id": index * 7919 % 10007,
            "decision_id": self.mostly(request["decision_id"], [-1, -2]),
            "reply_ts": request["ts"]
            + timedelta(seconds=self.pick([-0.001, 0, 5, 30, 30.000001])),
            "http_status": self.mostly(200, [None, 199, 299, 300, 503]),
            "reply_body": self.mostly(body, INVALID_JSON_OBJECTS),
        }

    def till_line(self, index):
        item_store = self.place()
        return {
            **item_store,
            "line_id": index,
            "item_id": self.mostly(item_store["item_id"], [None]),
            "sold_ts": self.moment(-15, 2),
            "units": self.pick(QUANTITIES[:-1]),
        }

    def reading(self, _):
        return {
            "store_id": self.pick(STORES[:-1]),
            "reading_date": day(self.between(-45, 1)),
            "temperature": self.mostly(self.between(-60, 60) / 10, [None]),
            "reported_ts": self.pick([utc_timestamp("12:00"), utc_timestamp("13:00")]),
        }

    def receipt(self, _):
        return {
            **self.place(),
            "receipt_date": self.mostly(day(self.between(-12, 2)), [None]),
        }

    def cost(self, _):
        unit_cost = self.pick([None, 0, -1, 0.0095, 1, 1.3809, 2.3265, 999999999.9999])
        return {
            **self.place(),
            "unit_cost": unit_cost,
            "valid_from": day(self.between(-9, 2)),
        }
