import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfprice.operators import serving, uploads
from shelfprice.plans import markdowns, stores
from shelfprice.plans.uploads import replace_store_day, store_sheets
from shelfprice.sources import schemas
from shelfprice.sources.schemas import DECISION_EVENTS, UPLOAD_ROWS
from tests.builders import TODAY, utc_timestamp, day, write_input
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)


@pytest.fixture
def one_item_dir(tmp_path):
    """Create an input directory with one recommended item and no upload table."""
    for table in (
        schemas.PRICE_CONDITIONS,
        schemas.STOCK_CHANGES,
        schemas.EXPIRY_CHANGES,
    ):
        write_input(tmp_path, table, {})
    return write_input(
        tmp_path, schemas.INVENTORY_FEATURES, {"name_fr": 'Lait "frais"\n🥛'}
    )


def test_rejects_invalid_lines_with_first_error_and_prices_valid_lines(make):
    lines_df = make(
        UPLOAD_ROWS,
        {"item_id": "  ", "current_price": "x"},
        {"current_price": " 3,49", "stock": None},
        {"stock": None},
        {"expiry_date": "2026-02-30"},
        {"sales_velocity_7d": "?"},
        {"current_price": "-1", "stock": "0", "sales_velocity_7d": " "},
    )
    assert collect_by_key(
        uploads.refused_lines(lines_df), "line_no", "reason", "bad_value"
    ) == {
        1: ("missing_item", "  "),
        2: ("bad_price", " 3,49"),
        3: ("bad_stock", None),
        4: ("bad_date", "2026-02-30"),
        5: ("bad_velocity", "?"),
    }
    assert collect_sorted_column(uploads.price_valid_lines(lines_df), "line_no") == [6]


def test_upload_pricing_ignores_expiry_horizon_and_rounds_input_to_cents(make):
    lines_df = make(
        UPLOAD_ROWS,
        {"expiry_date": str(day(-7)), "sales_velocity_7d": "0.0"},
        {"expiry_date": str(day(30)), "sales_velocity_7d": "2.5"},
        {"expiry_date": str(day(1)), "current_price": "1.445"},
    )
    columns = ["hours_to_close", "recommended_price", "sales_velocity_7d"]
    assert collect_by_key(uploads.price_valid_lines(lines_df), "line_no", *columns) == {
        1: (0, Decimal("1.20"), 5.0),
        2: (727, Decimal("1.90"), 2.5),
        3: (31, Decimal("1.02"), 5.0),
    }


def test_upload_overwrites_only_matching_store_and_day(make, warehouse):
    first_batch_df = make(
        UPLOAD_ROWS,
        {"upload_id": 1, "item_id": "replaced"},
        {
            "upload_id": 2,
            "item_id": "yesterday",
            "upload_ts": utc_timestamp("08:00", -1),
        },
        {"upload_id": 3, "item_id": "other case", "store_id": "s1"},
        {"upload_id": 4, "item_id": "no usable successor", "store_id": "S2"},
    )
    second_batch_df = make(
        UPLOAD_ROWS,
        {"upload_id": 5, "item_id": "new"},
        {"upload_id": 5, "item_id": "new"},
        {"upload_id": 6, "item_id": "", "store_id": "S2"},
    )
    for batch_df in (first_batch_df, second_batch_df, second_batch_df):
        store_sheets(warehouse, batch_df)
    stored_item_ids = collect_sorted_column(warehouse.manual_uploads.read(), "item_id")
    assert stored_item_ids == [
        "new",
        "new",
        "no usable successor",
        "other case",
        "yesterday",
    ]


def test_only_same_day_upload_overrides_recommendations(spark, one_item_dir):
    def collect_store_list():
        return collect_by_key(
            stores.store_lists(spark, one_item_dir), "item_id", "source", "name_nl"
        )

    assert collect_store_list() == {"milk": ("gold", "milk")}
    write_input(
        one_item_dir,
        UPLOAD_ROWS,
        {"item_id": "ham", "upload_ts": utc_timestamp("23:59", -1)},
    )
    assert collect_store_list() == {"milk": ("gold", "milk")}
    write_input(one_item_dir, UPLOAD_ROWS, {"item_id": "ham", "name_nl": "Hesp"})
    assert collect_store_list() == {"ham": ("upload", "Hesp")}


def test_lists_are_consistent_with_store_filter_and_stored_tables(
    spark, awkward_dir, tmp_path
):
    all_stores_df = stores.store_lists(spark, awkward_dir)
    markdowns.recommended_prices(spark, awkward_dir, output_dir=tmp_path)
    replace_store_day(spark, awkward_dir, output_dir=tmp_path)
    assert_same_frames(
        stores.store_lists(spark, awkward_dir, tables_dir=tmp_path), all_stores_df
    )
    store_per_source_df = all_stores_df.groupBy("source").agg(
        F.min("store_id").alias("store_id")
    )
    assert store_per_source_df.count() == 2
    for store_id in collect_sorted_column(store_per_source_df, "store_id"):
        for tables_dir in (None, tmp_path):
            assert_same_frames(
                stores.store_lists(
                    spark, awkward_dir, store_id=store_id, tables_dir=tables_dir
                ),
                all_stores_df.filter(col("store_id") == store_id),
            )


def test_feed_writes_nested_json_with_numeric_values(spark, one_item_dir, warehouse):
    stores.store_list_feed(spark, one_item_dir, output_dir=warehouse.folder.path)
    files = Path(warehouse.store_feed.folder.path).rglob("*.json")
    (record,) = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert record["item"]["name_fr"] == 'Lait "frais"\n🥛'
    assert record["rec"] == {
        "discount_pct": 0.3,
        "recommended_price": 1.4,
        "confidence": 0.89,
        "manager_required": False,
    }


def test_shelf_labels_are_localized(spark, one_item_dir):
    labels_df = stores.shelf_labels(spark, one_item_dir).orderBy("lang")
    texts = [
        "|".join(row.values())
        .replace("\N{NO-BREAK SPACE}", "~")
        .replace("\N{MINUS SIGN}", "_")
        for row in collect_records(
            labels_df.drop("store_id", "list_position", "item_id", "lang")
        )
    ]
    assert texts == [
        "10 unités. Vente prévue~: 5. Expire dans 30h.|_30~%|89~% confiance|Expire dans 30h"
        "|10 unités|€2.00|€1.40",
        "10 stuks. Verwachte verkoop~: 5. Vervalt in 30u.|_30~%|89~% betrouwbaarheid|Vervalt in 30u"
        "|10 stuks|€2.00|€1.40",
    ]


def test_pending_queue_excludes_decided_items_and_restores_undone_approvals(make):
    histories = {
        "untouched": [],
        "approved": [("approve", "08:00")],
        "rejected": [("reject", "08:00"), ("undo", "08:00:05")],
        "undone": [("reject", "07:00"), ("approve", "08:00"), ("undo", "08:00:30")],
        "undone late": [("approve", "08:00"), ("undo", "08:00:30.001")],
        "undone early": [("undo", "08:00"), ("approve", "08:00")],
        "approved again": [
            ("approve", "08:00"),
            ("undo", "08:00:05"),
            ("approve", "08:01"),
        ],
        "rejected between": [
            ("approve", "08:00"),
            ("reject", "08:00:01"),
            ("undo", "08:00:02"),
        ],
        "rejected after": [
            ("approve", "08:00"),
            ("undo", "08:00:01"),
            ("reject", "09:00"),
        ],
    }
    events_df = make(
        DECISION_EVENTS,
        {"item_id": "untouched", "ts": utc_timestamp("23:59", -1)},
        {"item_id": "untouched", "discount_pct": 0.6},
        *(
            {"item_id": item_id, "action_type": action, "ts": utc_timestamp(time)}
            for item_id, history in histories.items()
            for action, time in history
        ),
    )
    lists_df = make.frame(
        "store_id string, list_position int, item_id string, discount_pct double,"
        " recommended_price double",
        [
            ("S1", position, item_id, 0.3, 1.0)
            for position, item_id in enumerate(histories)
        ],
    )
    pending = collect_by_key(
        serving.pending_queue(lists_df, events_df, TODAY), "item_id", "restored"
    )
    assert pending == {"untouched": False, "undone": True, "approved again": True}
