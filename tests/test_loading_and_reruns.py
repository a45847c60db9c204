import os
from pathlib import Path

import pytest

from shelfprice.clock import DateRange
from shelfprice.errors import InputModifiedError
from shelfprice.plans import (
    decisions,
    erp,
    features,
    ingest,
    landing,
    ledger,
    markdowns,
    signals,
)
from shelfprice.plans.ledger_sql import DAILY_LEDGER_SNAPSHOTS
from shelfprice.plans.markdowns_sql import (
    CURRENT_MARKDOWNS,
    DAILY_MARKDOWN_SNAPSHOTS,
    REFRESH_COUNTS,
)
from shelfprice.plans.signals_sql import FEATURE_SNAPSHOTS
from shelfprice.sources.extracts import load_price_extracts
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import (
    DECISION_EVENTS,
    ERP_REPLIES,
    EXPIRY_CHANGES,
    PRICE_CONDITIONS,
    STOCK_CHANGES,
)
from tests.builders import TODAY, utc_timestamp, day, write_landing_file, write_input
from tests.support import (
    assert_matches_sql,
    assert_same_frames,
    assert_same_rows,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)


def list_parquet_files(table):
    return set(Path(table.folder.path).rglob("*.parquet"))


def test_extract_load_overwrites_only_requested_batch_dates(warehouse, tmp_path):
    def write_extract(offset, *rows):
        write_input(
            tmp_path / "extracts" / f"batch_date={day(offset)}", PRICE_CONDITIONS, *rows
        )

    def load(*offsets):
        batch_dates = [str(day(offset)) for offset in offsets]
        return load_price_extracts(warehouse, tmp_path / "extracts", batch_dates)

    write_extract(-1, {"matnr": " 007"}, {"matnr": ""}, {"matnr": None})
    write_extract(0, {"matnr": "first try"})
    load(-1, 0)
    write_extract(-1, {"matnr": "not asked for"})
    write_extract(0, {"matnr": "twice"}, {"matnr": "twice"})
    assert collect_sorted_column(load(0), "matnr") == [
        None,
        "",
        " 007",
        "twice",
        "twice",
    ]
    superseded_df = warehouse.spark.read.parquet(
        f"{warehouse.bronze.folder.path}/*/*/superseded"
    )
    assert collect_sorted_column(superseded_df, "matnr") == ["first try"]

    write_extract(0, {"matnr": "sound"}, {"zaehk": None})
    with pytest.raises(Exception, match="zaehk must not be null"):
        load(0)
    bronze_df = warehouse.bronze.read(PRICE_CONDITIONS)
    assert (
        collect_sorted_column(bronze_df, "batch_date")
        == [str(day(-1))] * 3 + [str(TODAY)] * 2
    )
    assert None not in collect_sorted_column(bronze_df, "ingest_ts")


@pytest.mark.parametrize(
    "job, table",
    [
        (ingest.ingest_stock_changes, STOCK_CHANGES),
        (ingest.ingest_expiry_changes, EXPIRY_CHANGES),
    ],
    ids=["stock", "expiry"],
)
def test_bronze_ingests_rows_exactly_once_across_reruns(
    spark, awkward_dir, tmp_path, job, table
):
    source_df = Inputs(spark, awkward_dir).read(table)
    source_df.repartition(3).write.parquet(str(tmp_path / f"{table.name}.parquet"))
    for _ in range(2):
        bronze_df = job(spark, tmp_path, output_dir=tmp_path / "out", files_per_batch=1)
        assert_same_frames(bronze_df.drop("ingest_ts"), source_df.drop("ingest_ts"))
    ingest_timestamps = set(collect_sorted_column(bronze_df, "ingest_ts"))
    assert len(ingest_timestamps) == 3 and not ingest_timestamps & {
        None,
        *collect_sorted_column(source_df, "ingest_ts"),
    }


def test_directory_source_is_streamed_incrementally_without_staging(
    spark, warehouse, tmp_path
):
    def run(*offsets):
        for offset in offsets:
            partition_dir = (
                tmp_path / "price_conditions.parquet" / f"batch_date={day(offset)}"
            )
            write_input(partition_dir, PRICE_CONDITIONS, {}, {})
        counts_df = ingest.ingest_new_price_batches(
            spark, tmp_path, output_dir=warehouse.folder.path, files_per_batch=1
        )
        return collect_by_key(counts_df, "batch_date", "row_count")

    assert run(-2, -1, 0) == {str(day(offset)): 2 for offset in (-2, -1, 0)}
    assert run(-9) == {str(day(offset)): 2 for offset in (-9, -2, -1, 0)}
    assert (
        len(
            set(
                collect_sorted_column(
                    warehouse.bronze.read(PRICE_CONDITIONS), "ingest_ts"
                )
            )
        )
        == 4
    )
    assert list_parquet_files(warehouse) == list_parquet_files(warehouse.bronze)


def test_overwritten_single_file_source_raises_input_modified_error(
    spark, warehouse, tmp_path
):
    def run():
        return ingest.ingest_stock_changes(
            spark, tmp_path, output_dir=warehouse.folder.path
        )

    write_input(tmp_path, STOCK_CHANGES, {})
    assert run().count() == run().count() == 1
    write_input(tmp_path, STOCK_CHANGES, {}, {})
    with pytest.raises(InputModifiedError):
        run()


def test_refresh_writes_only_changed_ingest_date_partitions(spark, warehouse, tmp_path):
    def run(levels_by_day):
        changes = (
            {"ingest_ts": utc_timestamp("01:00", n), "labst": level}
            for n, level in levels_by_day
        )
        write_input(tmp_path, STOCK_CHANGES, *changes)
        files_before = list_parquet_files(warehouse.bronze)
        counts_df = markdowns.daily_refresh(
            spark, tmp_path, output_dir=warehouse.folder.path
        )
        assert collect_by_key(counts_df, "table_name", "row_count")[
            "bronze_stock"
        ] == len(levels_by_day)
        written_partitions = {
            file.parent.name
            for file in list_parquet_files(warehouse.bronze) - files_before
        }
        return written_partitions, collect_sorted_column(
            warehouse.ledger.read(), "stock"
        )

    for table in (PRICE_CONDITIONS, EXPIRY_CHANGES):
        write_input(tmp_path, table, {})
    run([(-2, 1), (-1, 2)])
    assert run([(-2, 1), (-1, 2), (0, 4)]) == ({f"part={TODAY}"}, [7])
    assert run([(-1, 20), (0, 4)]) == ({f"part={day(-1)}"}, [24])


def test_incremental_load_ingests_each_file_once_including_late_arrivals(
    spark, warehouse, tmp_path
):
    def run():
        query = landing.follow_price_conditions(
            spark, tmp_path, output_dir=warehouse.folder.path
        )
        query.awaitTermination()
        return collect_sorted_column(
            warehouse.bronze.read(PRICE_CONDITIONS), "batch_date"
        )

    write_landing_file(tmp_path, PRICE_CONDITIONS, {})
    assert run() == run() == [str(TODAY)]
    late_file = write_landing_file(
        tmp_path, PRICE_CONDITIONS, {"batch_date": str(day(-20))}
    )
    backdated_mtime = late_file.stat().st_mtime - 20 * 86_400
    os.utime(late_file, (backdated_mtime, backdated_mtime))
    assert run() == [str(day(-20)), str(TODAY)]
    with pytest.raises(ValueError, match="delta load"):
        load_price_extracts(warehouse, tmp_path)


@pytest.mark.parametrize(
    "job, table",
    [
        (landing.follow_stock_changes, STOCK_CHANGES),
        (landing.follow_expiry_changes, EXPIRY_CHANGES),
    ],
    ids=["stock", "expiry"],
)
def test_null_key_fails_entire_batch(spark, warehouse, tmp_path, job, table):
    write_landing_file(tmp_path, table, {"matnr": "before"})
    job(spark, tmp_path, output_dir=warehouse.folder.path).awaitTermination()
    write_landing_file(tmp_path, table, {}, {"werks": None})
    with pytest.raises(Exception, match="werks must not be null"):
        job(spark, tmp_path, output_dir=warehouse.folder.path).awaitTermination()
    assert collect_sorted_column(warehouse.bronze.read(table), "matnr") == ["before"]


@pytest.mark.parametrize(
    "job, table_name, stored_rows",
    [
        (decisions.adjudicate_approvals, "adjudications", "true"),
        (decisions.log_rejections, "rejections", "status = 'rejected'"),
        (
            decisions.validate_approvals,
            "refused_approvals",
            "status = 'not_recommended'",
        ),
        (erp.condition_records, "conditions", "status = 'zmkd_queued'"),
        (erp.condition_outbox, "outbox", "true"),
        (erp.approval_write_back, "conditions", "status = 'zmkd_queued'"),
        (erp.dispatch_approvals, "outbox", "attempt > 0"),
        (features.upsert_features, "items", "true"),
    ],
)
def test_jobs_are_idempotent(
    spark, awkward_dir, warehouse, job, table_name, stored_rows
):
    def run():
        result_df = job(spark, awkward_dir, output_dir=warehouse.folder.path)
        table_records = collect_records(getattr(warehouse, table_name).read())
        assert len(table_records) == result_df.filter(stored_rows).count() > 0
        return collect_records(result_df), table_records

    for first, second in zip(run(), run()):
        assert_same_rows(second, first)


@pytest.mark.parametrize(
    "job, table_name",
    [
        (decisions.adjudicate_approvals, "adjudications"),
        (decisions.log_rejections, "rejections"),
        (erp.condition_records, "conditions"),
        (erp.condition_outbox, "outbox"),
        (erp.approval_write_back, "conditions"),
        (erp.approval_write_back, "write_back_failures"),
        (decisions.validate_approvals, "refused_approvals"),
    ],
)
def test_incremental_run_leaves_earlier_dates_unchanged(
    spark, warehouse, tmp_path, job, table_name
):
    def run(day_offsets_by_id, since):
        action = "reject" if job is decisions.log_rejections else "approve"
        events = [
            {
                "decision_id": n,
                "item_id": str(n),
                "ts": utc_timestamp("00:00", days),
                "action_type": action,
            }
            for n, days in day_offsets_by_id.items()
        ]
        write_input(tmp_path, DECISION_EVENTS, *events)
        reply = {"http_status": 503 if table_name == "write_back_failures" else 200}
        write_input(
            tmp_path,
            ERP_REPLIES,
            *({"decision_id": n, **reply} for n in day_offsets_by_id),
        )
        job(spark, tmp_path, output_dir=warehouse.folder.path, since=since)
        return collect_sorted_column(
            getattr(warehouse, table_name).read(), "decision_id"
        )

    for feed in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, feed)
    assert run({1: -1}, since=None) == [1]
    assert run({1: -1, 2: -1, 3: 0}, since=TODAY) == [1, 3]


def test_late_arriving_approval_does_not_create_duplicate_request(
    spark, warehouse, tmp_path
):
    for events in ([{}], [{}, {"ts": utc_timestamp("07:00")}, {"item_id": "ham"}]):
        write_input(tmp_path, DECISION_EVENTS, *events)
        outbox_df = erp.condition_outbox(
            spark, tmp_path, output_dir=warehouse.folder.path
        )
    assert collect_by_key(outbox_df, "material", "decision_id") == {"milk": 1, "ham": 3}


def test_interrupted_refresh_recovers_on_rerun(
    spark, small_dir, warehouse, monkeypatch
):
    def raise_interrupted(_):
        raise InterruptedError

    output_dir = warehouse.folder.path
    markdowns.daily_refresh(spark, small_dir, output_dir=output_dir, current_state=True)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(markdowns.pricing, "recommend", raise_interrupted)
        markdowns.daily_refresh(spark, small_dir, output_dir=output_dir)
    assert_matches_sql(
        warehouse.recommendations(TODAY).read(), CURRENT_MARKDOWNS, small_dir
    )
    counts_df = markdowns.daily_refresh(spark, small_dir, output_dir=output_dir)
    assert_matches_sql(counts_df, REFRESH_COUNTS, small_dir)


def test_recommendations_are_overwritten_per_date(spark, warehouse, tmp_path):
    def run(as_of):
        markdowns.recommended_prices(
            spark, tmp_path, output_dir=warehouse.folder.path, as_of=as_of
        )

    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, {})
    run(utc_timestamp("06:00"))
    run(utc_timestamp("06:00", 1))
    assert collect_sorted_column(
        warehouse.recommendations(day(1)).read(), "hours_to_close"
    ) == [18]
    run(utc_timestamp("23:30", 1))
    assert warehouse.recommendations(day(1)).read().count() == 0
    assert collect_sorted_column(
        warehouse.recommendations(TODAY).read(), "hours_to_close"
    ) == [42]


def test_backfill_resumes_at_first_missing_date(spark, small_dir, warehouse):
    output_dir = warehouse.folder.path
    initial_dates = DateRange(day(-6), day(-4))
    ledger.backfill_ledger(spark, small_dir, output_dir=output_dir, dates=initial_dates)
    initial_files = list_parquet_files(warehouse.ledger_history)
    snapshots_df = ledger.backfill_ledger(spark, small_dir, output_dir=output_dir)
    assert initial_files < list_parquet_files(warehouse.ledger_history)
    assert_matches_sql(snapshots_df, DAILY_LEDGER_SNAPSHOTS, small_dir)


def test_interrupted_backfill_preserves_completed_weeks(
    spark, small_dir, warehouse, monkeypatch
):
    original_ledger_by_morning = ledger.ledger_by_morning

    def fail_on_second_week(feeds, dates):
        if TODAY in dates:
            raise InterruptedError
        return original_ledger_by_morning(feeds, dates)

    monkeypatch.setattr(ledger, "ledger_by_morning", fail_on_second_week)
    with pytest.raises(InterruptedError):
        ledger.backfill_ledger(
            spark,
            small_dir,
            output_dir=warehouse.folder.path,
            dates=DateRange(day(-8), TODAY),
        )
    stored_dates = set(
        collect_sorted_column(warehouse.ledger_history.read(), "snapshot_date")
    )
    assert stored_dates == set(DateRange(day(-8), day(-2)))


def test_label_changes_use_stored_previous_day_snapshot(spark, small_dir, warehouse):
    for dates in (DateRange(day(-6), day(-1)), DateRange(TODAY, TODAY)):
        markdowns.backfill_markdowns(
            spark, small_dir, output_dir=warehouse.folder.path, dates=dates
        )
    assert_matches_sql(
        warehouse.label_changes.read(), DAILY_MARKDOWN_SNAPSHOTS, small_dir
    )


@pytest.mark.parametrize(
    "job, sql, date_column",
    [
        (markdowns.backfill_markdowns, DAILY_MARKDOWN_SNAPSHOTS, "recommendation_date"),
        (signals.feature_snapshots, FEATURE_SNAPSHOTS, "snapshot_date"),
    ],
    ids=["markdowns", "features"],
)
def test_backfill_is_consistent_across_weekly_batches(
    spark, small_dir, job, sql, date_column
):
    date_filter = f"{date_column} > DATE '{day(-6)}'"
    result_df = job(spark, small_dir, dates=DateRange(day(-9), TODAY)).filter(
        date_filter
    )
    assert_matches_sql(
        result_df, f"SELECT * FROM ({sql}) WHERE {date_filter}", small_dir
    )


def test_single_date_feature_rebuild_rewrites_only_its_partition(
    spark, awkward_dir, warehouse
):
    output_dir = warehouse.folder.path
    original_rows = collect_records(
        signals.feature_snapshots(spark, awkward_dir, output_dir=output_dir)
    )
    files_before = list_parquet_files(warehouse.feature_snapshots)
    single_date = DateRange(day(-2), day(-2))
    signals.feature_snapshots(
        spark, awkward_dir, output_dir=output_dir, dates=single_date
    )
    rewritten_partitions = {
        file.parent.name
        for file in files_before ^ list_parquet_files(warehouse.feature_snapshots)
    }
    assert rewritten_partitions == {f"part={day(-2)}"}
    assert_same_rows(collect_records(warehouse.feature_snapshots.read()), original_rows)
