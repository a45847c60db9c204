"""Tests for streaming jobs. Each run restarts the job from its checkpoint."""

import os
from contextlib import contextmanager
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from shelfprice.operators.changes import LOCATIONS_FEED, newest_changes
from shelfprice.plans import landing, streams
from shelfprice.sources.inputs import read_stream, read_table
from shelfprice.sources.schemas import (
    DECISION_EVENTS,
    ERP_REPLIES,
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
    TILL_LINES,
)
from shelfprice.sources.tables import VersionedTable
from shelfprice.streaming import reply_watch
from tests.builders import (
    TODAY,
    utc_timestamp,
    format_compact_date,
    day,
    write_landing_file,
    write_input,
)
from tests.support import collect_by_key, collect_sorted_column, collect_records


@pytest.fixture
def run(spark, warehouse, tmp_path):
    def run_job(job, input_dir=tmp_path, **options):
        query = job(spark, input_dir, output_dir=warehouse.folder.path, **options)
        query.awaitTermination()
        return query

    return run_job


@pytest.fixture
def crash_before_writing(monkeypatch):
    """Fail a micro-batch on its upsert to the given table, after earlier tables are written."""

    @contextmanager
    def inject_failure(table):
        original_upsert = VersionedTable.upsert

        def failing_upsert(self, *args):
            if self.folder.path == table.folder.path:
                raise OSError("power cut")
            return original_upsert(self, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="power cut"
        ):
            patch.setattr(VersionedTable, "upsert", failing_upsert)
            yield

    return inject_failure


def test_stock_handles_late_events_deletes_and_unit_changes(warehouse, tmp_path, run):
    def apply_changes(*changes):
        write_landing_file(tmp_path, STOCK_CHANGES, *changes)
        run(landing.follow_stock_on_hand)
        return collect_by_key(warehouse.stock_on_hand.read(), "uom", "stock")

    assert apply_changes({"labst": 10}, {"lgort": None, "labst": 5}) == {"ST": 15}
    assert apply_changes({"cdc_op": "D", "cdc_ts": utc_timestamp("03:00")}) == {"ST": 5}
    unit_change = {"lgort": None, "meinh": "KG", "cdc_ts": utc_timestamp("02:00")}
    assert apply_changes({"cdc_ts": utc_timestamp("02:00")}, unit_change) == {"KG": 10}
    assert (
        apply_changes({"lgort": None, "cdc_op": "D", "cdc_ts": utc_timestamp("02:00")})
        == {}
    )


def test_single_store_batch_reads_only_its_bucket(warehouse, tmp_path, run):
    write_landing_file(
        tmp_path, STOCK_CHANGES, *({"werks": f"S{n}"} for n in range(30))
    )
    run(landing.follow_stock_on_hand)
    table = warehouse.stock_on_hand
    (store_bucket,) = table.parts_in(table.read().filter("store_id = 'S1'"))
    other_bucket_files = [
        file
        for file in Path(warehouse.folder.path).rglob("*.parquet")
        if file.parent.name != f"part={store_bucket}"
    ]
    for file in other_bucket_files:
        file.write_text("spoiled for the test, so that reading it would fail")
    write_landing_file(
        tmp_path, STOCK_CHANGES, {"labst": 3, "cdc_ts": utc_timestamp("02:00")}
    )
    run(landing.follow_stock_on_hand)
    stock = collect_by_key(table.read_parts([store_bucket]), "store_id", "stock")
    assert other_bucket_files and stock["S1"] == 3


def test_earliest_expiry_advances_when_bin_is_deleted(warehouse, tmp_path, run):
    def apply_changes(*changes):
        write_landing_file(tmp_path, EXPIRY_CHANGES, *changes)
        run(landing.follow_earliest_expiry)
        return collect_by_key(
            warehouse.earliest_expiry.read(), "earliest_expiry", "bin_count"
        )

    assert apply_changes({}, {"lgpla": "2", "vfdat": format_compact_date(3)}) == {
        day(1): 2
    }
    assert apply_changes({"cdc_op": "D"}) == {day(3): 1}


def test_newest_changes_runs_as_stateful_aggregation(spark, tmp_path):
    emitted_ops = []
    for change in ({"cdc_op": "D", "cdc_ts": utc_timestamp("03:00")}, {"cdc_op": "U"}):
        write_landing_file(tmp_path, STOCK_CHANGES, change)
        changes_df = read_stream(
            spark, STOCK_CHANGES.schema, str(tmp_path / STOCK_CHANGES.name)
        )
        writer = newest_changes(changes_df, LOCATIONS_FEED).writeStream.trigger(
            availableNow=True
        )
        writer.foreachBatch(
            lambda batch_df, _: emitted_ops.extend(
                collect_sorted_column(batch_df, "cdc_op")
            )
        ).start(
            outputMode="update", checkpointLocation=str(tmp_path / "checkpoint")
        ).awaitTermination()
    assert emitted_ops == ["D", "D"]


def test_markdowns_are_added_repriced_aged_and_removed(
    warehouse, tmp_path, run, crash_before_writing
):
    def refresh_prices(as_of=utc_timestamp("17:20")):
        run(landing.follow_markdowns, as_of=as_of)
        recommendations_df = warehouse.recommendations(as_of.date()).read()
        return collect_by_key(recommendations_df, "item_id", "recommended_price")

    write_input(warehouse.bronze.folder.path, PRICE_CONDITIONS, {"kbetr": 10})
    write_landing_file(tmp_path, STOCK_CHANGES, {}, {"matnr": "ham"})
    write_landing_file(tmp_path, EXPIRY_CHANGES, {"vfdat": format_compact_date(2)})
    assert refresh_prices() == {"milk": 8}

    write_landing_file(
        tmp_path, EXPIRY_CHANGES, {"cdc_ts": utc_timestamp("02:00")}, {"matnr": "ham"}
    )
    with crash_before_writing(warehouse.recommendations(TODAY)):
        refresh_prices()
    assert refresh_prices() == {"milk": 7, "ham": Decimal("2.44")}

    tomorrow = utc_timestamp("06:00", 1)
    assert refresh_prices(tomorrow) == {"milk": 6, "ham": Decimal("2.09")}
    write_landing_file(
        tmp_path, STOCK_CHANGES, {"labst": 0, "cdc_ts": utc_timestamp("03:00")}
    )
    write_landing_file(
        tmp_path,
        EXPIRY_CHANGES,
        {
            "matnr": "ham",
            "vfdat": format_compact_date(9),
            "cdc_ts": utc_timestamp("03:00"),
        },
    )
    assert refresh_prices(tomorrow) == {}
    assert collect_sorted_column(warehouse.ledger.read(), "item_id") == ["ham"]


def test_approval_status_is_written_once_and_never_updated(warehouse, tmp_path, run):
    write_landing_file(
        tmp_path, DECISION_EVENTS, {"decision_id": 5}, {"decision_id": 6}
    )
    run(landing.follow_approvals)
    write_landing_file(
        tmp_path,
        DECISION_EVENTS,
        {"decision_id": 5},
        {"decision_id": 1, "ts": utc_timestamp("07:00")},
        {"decision_id": 7, "ts": utc_timestamp("07:00", 1)},
    )
    run(landing.follow_approvals)
    assert collect_by_key(warehouse.approvals.read(), "decision_id", "status") == {
        1: "already_applied",
        5: "zmkd_queued",
        6: "already_applied",
        7: "zmkd_queued",
    }


def test_reply_watch_flags_overdue_and_reconciles_unfinalized_requests(
    spark, warehouse, tmp_path, run
):
    write_landing_file(
        tmp_path, DECISION_EVENTS, {"item_id": "answered"}, {"item_id": "overdue"}
    )
    write_landing_file(
        tmp_path, ERP_REPLIES, {"reply_id": 1, "reply_ts": utc_timestamp("08:00")}
    )
    run(landing.follow_approvals)
    run(landing.follow_replies)
    assert reply_watch.read_finalized_requests(warehouse).count() == 0

    write_landing_file(
        tmp_path,
        DECISION_EVENTS,
        {"decision_id": 3, "item_id": "last", "ts": utc_timestamp("09:00")},
    )
    write_landing_file(
        tmp_path,
        ERP_REPLIES,
        {"reply_id": 1, "reply_ts": utc_timestamp("08:00")},
        {"reply_id": 2, "reply_ts": utc_timestamp("08:00:30")},
        {"reply_id": 3, "decision_id": 2, "reply_ts": utc_timestamp("08:00:30.001")},
        {"reply_id": 4, "decision_id": 2, "reply_ts": utc_timestamp("09:00")},
    )
    run(landing.follow_approvals)
    query = run(landing.follow_replies)
    assert collect_by_key(
        reply_watch.read_finalized_requests(warehouse),
        "item_id",
        "status",
        "timely_replies",
    ) == {
        "answered": ("answered", 2),
        "overdue": ("overdue", 0),
    }
    assert Path(warehouse.reply_watch.path, "status=overdue").is_dir()
    assert query.lastProgress.stateOperators[0].numRowsRemoved > 0

    replies_df = read_table(spark, ERP_REPLIES, path=str(tmp_path / ERP_REPLIES.name))
    for time, expected_overdue in {
        "09:00:30": ["overdue"],
        "09:00:31": ["last", "overdue"],
    }.items():
        statuses_df = reply_watch.reconcile_requests(
            warehouse, warehouse.approvals.read(), replies_df, utc_timestamp(time)
        )
        assert statuses_df.count() == 3
        assert (
            collect_sorted_column(warehouse.overdue_requests.read(), "item_id")
            == expected_overdue
        )


def test_late_arriving_reply_within_deadline_clears_overdue_flag(
    spark, warehouse, tmp_path, run
):
    def refresh_overdue_items():
        run(landing.follow_replies, disorder="1 minute")
        options = {"output_dir": warehouse.folder.path, "as_of": utc_timestamp("10:00")}
        return collect_sorted_column(
            landing.flag_overdue_requests(spark, tmp_path, **options), "item_id"
        )

    write_landing_file(
        tmp_path, DECISION_EVENTS, {}, {"item_id": "ham", "ts": utc_timestamp("09:00")}
    )
    write_landing_file(
        tmp_path,
        ERP_REPLIES,
        {"reply_id": 2, "decision_id": 2, "reply_ts": utc_timestamp("09:00")},
    )
    run(landing.follow_approvals)
    assert refresh_overdue_items() == ["milk"]
    write_landing_file(tmp_path, ERP_REPLIES, {"reply_ts": utc_timestamp("08:00:05")})
    assert refresh_overdue_items() == []


def test_reply_watch_batch_retry_is_idempotent(warehouse, tmp_path, run, monkeypatch):
    def write_overdue_then_fail(warehouse, statuses_df, batch_id):
        original_store_batch(
            warehouse, statuses_df.filter("status = 'overdue'"), batch_id
        )
        raise OSError("power cut")

    original_store_batch = reply_watch._store_batch
    later_ts = utc_timestamp("09:00")
    write_landing_file(
        tmp_path,
        DECISION_EVENTS,
        {},
        {"item_id": "ham"},
        {"item_id": "last", "ts": later_ts},
    )
    write_landing_file(
        tmp_path,
        ERP_REPLIES,
        {"reply_ts": utc_timestamp("08:00")},
        {"decision_id": 3, "reply_ts": later_ts},
    )
    run(landing.follow_approvals)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(reply_watch, "_store_batch", write_overdue_then_fail)
        run(landing.follow_replies)
    (first_attempt_file,) = Path(warehouse.reply_watch.path).rglob("*.parquet")
    run(landing.follow_replies)
    statuses = collect_by_key(
        reply_watch.read_finalized_requests(warehouse), "item_id", "status"
    )
    assert (
        statuses == {"milk": "answered", "ham": "overdue"}
        and first_attempt_file.exists()
    )


def test_reply_watch_matches_requests_at_any_window_offset(warehouse, tmp_path, run):
    offsets_seconds = [0, 0.000001, 15, 29.999999, 30, 45, 59.999999]
    request_times = [
        utc_timestamp("08:00") + timedelta(seconds=offset) for offset in offsets_seconds
    ] + [utc_timestamp("09:00")]
    write_landing_file(
        tmp_path,
        DECISION_EVENTS,
        *({"item_id": str(ts), "ts": ts} for ts in request_times),
    )
    replies = [
        {"decision_id": decision_id, "reply_ts": ts + timedelta(seconds=delay)}
        for decision_id, ts in enumerate(request_times, start=1)
        for delay in (-0.000001, 0, 30, 30.000001)
    ]
    hot_key_replies = [{"decision_id": 1, "reply_ts": utc_timestamp("08:00:10")}] * 500
    for _ in range(2):
        write_landing_file(tmp_path, ERP_REPLIES, *replies, *hot_key_replies)
    run(landing.follow_approvals)
    run(landing.follow_replies)
    timely_counts = collect_by_key(
        reply_watch.read_finalized_requests(warehouse), "decision_id", "timely_replies"
    )
    assert timely_counts == {1: 502, **dict.fromkeys(range(2, 8), 2)}


def test_reply_watch_uses_one_state_store_per_core(spark, tmp_path, run, settings):
    write_landing_file(tmp_path, DECISION_EVENTS, {})
    write_landing_file(tmp_path, ERP_REPLIES, {})
    run(landing.follow_approvals)
    settings({"spark.sql.shuffle.partitions": "5000"})
    (state_operator,) = run(landing.follow_replies).lastProgress.stateOperators
    assert (
        state_operator.numStateStoreInstances == spark.sparkContext.defaultParallelism
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_flags_overdue_requests_by_as_of_time_without_erp_replies(
    spark, warehouse, tmp_path, run
):
    write_landing_file(
        tmp_path,
        DECISION_EVENTS,
        {},
        {"item_id": "ham", "ts": utc_timestamp("09:00")},
        {"item_id": None},
    )
    write_landing_file(tmp_path, ERP_REPLIES)
    run(landing.follow_approvals)
    overdue_df = landing.flag_overdue_requests(
        spark,
        tmp_path,
        output_dir=warehouse.folder.path,
        as_of=utc_timestamp("09:00:10"),
    )
    assert collect_sorted_column(overdue_df, "item_id") == ["milk"]


def test_till_lines_are_counted_once_across_redelivery_crash_and_day_rollover(
    warehouse, tmp_path, run, crash_before_writing
):
    def refresh_sales_rates(as_of=utc_timestamp("17:20")):
        run(landing.follow_sales, as_of=as_of)
        (row,) = collect_records(warehouse.sales_rates.read())
        return row["units_today"], row["units_7d"]

    write_landing_file(tmp_path, TILL_LINES, {"units": 3})
    assert refresh_sales_rates() == (3, 3)
    write_landing_file(
        tmp_path,
        TILL_LINES,
        {"units": 3},
        {"units": -1},
        {"units": 20, "sold_ts": utc_timestamp("00:00", -6)},
        {"units": 500, "sold_ts": utc_timestamp("23:59", -7)},
    )
    with crash_before_writing(warehouse.sales_rates):
        refresh_sales_rates()
    assert refresh_sales_rates() == (2, 22)
    assert refresh_sales_rates(utc_timestamp("06:00", 1)) == (0, 2)
    with pytest.raises(ValueError, match="can't go back"):
        refresh_sales_rates()


def test_sales_before_seven_day_window_are_compacted_to_one_row(
    warehouse, tmp_path, run
):
    old_lines = [
        {"line_id": days_ago, "sold_ts": utc_timestamp("10:00", -days_ago)}
        for days_ago in range(7, 40)
    ]
    for lines in (old_lines[:20], old_lines[20:]):
        write_landing_file(tmp_path, TILL_LINES, *lines)
        run(landing.follow_sales)
    assert warehouse.daily_sales.read().count() == 1
    assert collect_by_key(warehouse.sales_rates.read(), "last_sold_ts", "units_7d") == {
        utc_timestamp("10:00", -7): 0
    }


def test_new_uploads_are_priced_and_late_upload_does_not_overwrite_newer(
    warehouse, tmp_path, run
):
    def process_upload(item_id, upload_time):
        upload_path = tmp_path / "uploads" / "store_id=007" / f"{item_id}.csv"
        upload_path.parent.mkdir(parents=True, exist_ok=True)
        upload_path.write_text(
            f"item_id,current_price,stock,expiry_date\n{item_id},2,1,{TODAY}\n"
        )
        os.utime(upload_path, (utc_timestamp(upload_time).timestamp(),) * 2)
        run(landing.follow_uploads, tmp_path / "uploads")
        return collect_by_key(warehouse.manual_uploads.read(), "store_id", "item_id")

    assert process_upload("first", "08:00") == {"007": "first"}
    assert process_upload("newest", "10:00") == {"007": "newest"}
    assert process_upload("late", "09:00") == {"007": "newest"}


def test_live_stream_continues_from_replayed_history(
    spark, warehouse, tmp_path, run, crash_before_writing
):
    def replay_history():
        return streams.stream_stock_on_hand(
            spark, tmp_path, output_dir=warehouse.folder.path
        )

    history = [
        {"lgort": str(hour), "ingest_ts": utc_timestamp(f"0{hour}:00")}
        for hour in range(6)
    ]
    write_input(tmp_path, STOCK_CHANGES, *history)
    with crash_before_writing(warehouse.stock_on_hand):
        replay_history()
    assert collect_sorted_column(replay_history(), "stock") == [60]
    write_landing_file(tmp_path, STOCK_CHANGES, {"lgort": "0", "cdc_op": "D"})
    run(landing.follow_stock_on_hand)
    assert collect_sorted_column(warehouse.stock_on_hand.read(), "stock") == [50]


def test_query_stays_active_with_processing_time_trigger(spark, warehouse, tmp_path):
    write_landing_file(tmp_path, STOCK_CHANGES, {})
    query = landing.follow_stock_on_hand(
        spark, tmp_path, output_dir=warehouse.folder.path, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_column(warehouse.stock_on_hand.read(), "stock") == [10]
