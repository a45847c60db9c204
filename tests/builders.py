"""Builders for small input tables, with defaults so that tests specify only the relevant columns."""

import re
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfprice.clock import DEFAULT_AS_OF
from shelfprice.operators.ledger import Feeds
from shelfprice.sources import schemas

AS_OF = DEFAULT_AS_OF
TODAY = AS_OF.date()


def day(offset=0):
    return TODAY + timedelta(days=offset)


def utc_timestamp(time_of_day, offset=0):
    """Return the UTC timestamp for a time of day, ``offset`` days from ``TODAY``."""
    return datetime.fromisoformat(f"{day(offset)}T{time_of_day}").replace(
        tzinfo=timezone.utc
    )


def format_compact_date(offset=0):
    return day(offset).strftime("%Y%m%d")


_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_CDC_DEFAULTS = {
    "mandt": "100",
    "matnr": "milk",
    "werks": "S1",
    "meinh": "ST",
    "cdc_op": "I",
    "cdc_ts": utc_timestamp("01:00"),
    "ingest_ts": utc_timestamp("01:00"),
}
_ITEM_STORE_DEFAULTS = {"item_id": "milk", "store_id": "S1"}
_ITEM_DEFAULTS = {
    "current_price": 2,
    "stock": 20,
    "shelf_life_hours": 5,
    "stock_pressure": 0.5,
}
_DEFAULTS = {
    schemas.PRICE_CONDITIONS: {
        **dict.fromkeys(("knumv", "kposn", "stunr", "zaehk"), "1"),
        "kschl": "PR00",
        "kbetr": 2,
        "matnr": "milk",
        "werks": "S1",
        "ingest_ts": utc_timestamp("02:00"),
        "batch_date": str(TODAY),
    },
    schemas.STOCK_CHANGES: {**_CDC_DEFAULTS, "lgort": "floor", "labst": 10},
    schemas.EXPIRY_CHANGES: {
        **_CDC_DEFAULTS,
        **dict.fromkeys(("lgnum", "lgtyp", "lgpla"), "1"),
        "vfdat": format_compact_date(1),
        "anzme": 10,
    },
    schemas.INVENTORY_FEATURES: {"item_id": "milk", **_ITEM_DEFAULTS},
    schemas.FEATURE_UPDATES: {
        "sent_ts": utc_timestamp("04:00"),
        "item_id": "milk",
        **_ITEM_DEFAULTS,
    },
    schemas.UPLOAD_ROWS: {
        **_ITEM_STORE_DEFAULTS,
        "upload_id": 1,
        "upload_ts": AS_OF,
        "current_price": "2.00",
        "stock": "10",
        "expiry_date": str(TODAY),
    },
    schemas.UPLOAD_FILES: {
        "upload_ts": AS_OF,
        "store_id": "S1",
        "file_name": "sheet.csv",
    },
    schemas.DECISION_EVENTS: {
        **_ITEM_STORE_DEFAULTS,
        "ts": utc_timestamp("08:00"),
        "action_type": "approve",
        "discount_pct": 0.3,
    },
    schemas.ERP_REPLIES: {
        "decision_id": 1,
        "reply_ts": utc_timestamp("08:00:05"),
        "http_status": 200,
        "reply_body": "{}",
    },
    schemas.TILL_LINES: {
        **_ITEM_STORE_DEFAULTS,
        "sold_ts": utc_timestamp("10:00"),
        "units": 1,
    },
    schemas.STORE_WEATHER: {
        "store_id": "S1",
        "reading_date": TODAY,
        "reported_ts": utc_timestamp("12:00"),
    },
    schemas.GOODS_RECEIPTS: _ITEM_STORE_DEFAULTS,
    schemas.UNIT_COSTS: {**_ITEM_STORE_DEFAULTS, "valid_from": day(-30)},
}
_AUTO_INCREMENT_COLUMNS = (
    "update_id",
    "line_no",
    "file_id",
    "decision_id",
    "reply_id",
    "line_id",
)


def build_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples using a flat DDL schema."""
    columns = {}
    for index, (name, data_type) in enumerate(
        re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", schema)
    ):
        values = [
            row.get(name) if isinstance(row, dict) else row[index] for row in rows
        ]
        if data_type.startswith("decimal"):
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(
                decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
            )
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def build_input_rows(table, rows):
    """Build an Arrow input table, filling in default values and sequential IDs starting at 1."""
    rows_with_defaults = [
        dict.fromkeys(_AUTO_INCREMENT_COLUMNS, row_number) | _DEFAULTS[table] | row
        for row_number, row in enumerate(rows, start=1)
    ]
    return build_arrow_table(table.schema, rows_with_defaults)


def write_input(directory, table, *rows):
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_input_rows(table, rows), Path(directory) / f"{table.name}.parquet"
    )
    return str(directory)


def write_landing_file(landing_dir, table, *rows):
    """Write a new Parquet file to the table's landing directory and return its path."""
    table_dir = Path(landing_dir) / table.name
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(build_input_rows(table, rows), path)
    return path


class DataBuilder:
    def __init__(self, spark):
        self.spark = spark

    def __call__(self, table, *rows):
        return self.spark.createDataFrame(build_input_rows(table, rows))

    def frame(self, schema, rows):
        return self.spark.createDataFrame(build_arrow_table(schema, list(rows)))

    def feeds(self, prices=({},), stock=({},), expiry=({},)):
        return Feeds(
            self(schemas.PRICE_CONDITIONS, *prices),
            self(schemas.STOCK_CHANGES, *stock),
            self(schemas.EXPIRY_CHANGES, *expiry),
        )

    def mapping(self, column_fn, data_type, values):
        """Apply a column function and return a dict mapping each input value to its result."""
        df = self.frame(f"value {data_type}", [(value,) for value in values])
        results = df.select(column_fn(df["value"]).alias("result")).toArrow()
        return dict(zip(values, results["result"].to_pylist()))
