"""Verify that jobs return the same rows from stored tables without reading the raw feeds."""

import shutil
from pathlib import Path

import pytest

from shelfprice.clock import DateRange
from shelfprice.errors import MissingTableError, IncompatibleTableError
from shelfprice.plans import (
    decisions,
    erp,
    features,
    markdowns,
    reports,
    signals,
    stores,
    uploads,
)
from shelfprice.sources import schemas
from tests.builders import TODAY, utc_timestamp, write_input
from tests.support import assert_matches_sql, assert_same_frames, collect_sorted_column
from tests.test_sql_definitions import SQL_DEFINITIONS

CHANGE_HISTORY_QUERIES = [
    stores.urgency_ranking,
    reports.upload_gaps,
    features.feature_drift,
]
CURRENT_STATE_QUERIES = [
    markdowns.policy_markdowns,
    markdowns.markdown_ladder,
    reports.markdown_exposure,
    reports.markdown_uptake,
    decisions.validate_approvals,
    signals.feature_lookup,
    erp.reconcile_responses,
]


@pytest.fixture(scope="module")
def without_feeds(awkward_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("without_feeds")
    for table in ("decision_events", "erp_replies", "inventory_features"):
        shutil.copy(Path(awkward_dir) / f"{table}.parquet", input_dir)
    return str(input_dir)


@pytest.fixture(scope="module")
def tables_dirs(spark, awkward_dir, tmp_path_factory):
    history_dir, current_state_dir = (
        str(tmp_path_factory.mktemp("tables")) for _ in range(2)
    )
    markdowns.daily_refresh(spark, awkward_dir, output_dir=history_dir)
    uploads.replace_store_day(spark, awkward_dir, output_dir=history_dir)
    markdowns.daily_refresh(
        spark, awkward_dir, output_dir=current_state_dir, current_state=True
    )
    markdowns.backfill_markdowns(spark, awkward_dir, output_dir=current_state_dir)
    signals.feature_snapshots(spark, awkward_dir, output_dir=current_state_dir)
    erp.condition_outbox(spark, awkward_dir, output_dir=current_state_dir)
    return dict.fromkeys(CHANGE_HISTORY_QUERIES, history_dir) | dict.fromkeys(
        CURRENT_STATE_QUERIES, current_state_dir
    )


@pytest.mark.parametrize("job", CHANGE_HISTORY_QUERIES + CURRENT_STATE_QUERIES)
def test_results_from_stored_tables_match_sql(
    spark, awkward_dir, without_feeds, tables_dirs, job
):
    result_df = job(spark, without_feeds, tables_dir=tables_dirs[job])
    assert_matches_sql(result_df, SQL_DEFINITIONS[job], awkward_dir)


@pytest.mark.parametrize("job", CHANGE_HISTORY_QUERIES + CURRENT_STATE_QUERIES)
def test_missing_table_raises(spark, awkward_dir, tmp_path, job):
    with pytest.raises(MissingTableError):
        job(spark, awkward_dir, tables_dir=tmp_path)


@pytest.mark.parametrize("job", [markdowns.policy_markdowns, markdowns.markdown_ladder])
def test_rejects_stale_tables_from_previous_day(spark, awkward_dir, tables_dirs, job):
    with pytest.raises(MissingTableError):
        job(
            spark,
            awkward_dir,
            tables_dir=tables_dirs[job],
            as_of=utc_timestamp("06:00", 1),
        )


@pytest.mark.parametrize(
    "job, other",
    [
        (reports.markdown_exposure, stores.urgency_ranking),
        (markdowns.policy_markdowns, stores.urgency_ranking),
        (stores.urgency_ranking, reports.markdown_exposure),
    ],
)
def test_rejects_incompatible_ledger_type(spark, awkward_dir, tables_dirs, job, other):
    with pytest.raises(IncompatibleTableError):
        job(spark, awkward_dir, tables_dir=tables_dirs[other])


def test_serves_store_lists_from_current_state(spark, awkward_dir, tables_dirs):
    options = {"current_state": True, "store_id": "S-3"}
    current_state_dir = tables_dirs[reports.markdown_exposure]
    served_df = stores.store_lists(
        spark, awkward_dir, tables_dir=current_state_dir, **options
    )
    expected_df = markdowns.current_markdowns(spark, awkward_dir).filter(
        "store_id = 'S3'"
    )
    columns = ["store_id", "item_id", "stock", "recommended_price"]
    assert served_df.count() > 0
    assert_same_frames(served_df.select(columns), expected_df.select(columns))


def test_history_requires_every_date_partition_even_if_empty(
    spark, warehouse, tmp_path
):
    for table in (
        schemas.PRICE_CONDITIONS,
        schemas.STOCK_CHANGES,
        schemas.EXPIRY_CHANGES,
    ):
        write_input(tmp_path, table, {})
    write_input(tmp_path, schemas.DECISION_EVENTS, {})
    warehouse_dir = warehouse.folder.path
    markdowns.backfill_markdowns(
        spark, tmp_path, output_dir=warehouse_dir, dates=DateRange(TODAY, TODAY)
    )
    with pytest.raises(MissingTableError):
        decisions.validate_approvals(spark, tmp_path, tables_dir=warehouse_dir)
    markdowns.backfill_markdowns(spark, tmp_path, output_dir=warehouse_dir)
    validated_df = decisions.validate_approvals(
        spark, tmp_path, tables_dir=warehouse_dir
    )
    assert collect_sorted_column(validated_df, "status") == ["accepted"]


@pytest.mark.parametrize(
    "job, table, time, name",
    [
        (uploads.replace_store_day, schemas.UPLOAD_ROWS, "upload_ts", "manual_uploads"),
        (erp.condition_records, schemas.DECISION_EVENTS, "ts", "conditions"),
    ],
)
def test_single_day_load_does_not_read_other_partitions(
    spark, warehouse, tmp_path, job, table, time, name
):
    write_input(tmp_path, table, {time: utc_timestamp("08:00", -1)})
    job(spark, tmp_path, output_dir=warehouse.folder.path)
    for file in Path(warehouse.folder.path).rglob("*.parquet"):
        file.write_text("spoiled for the test, so that reading it would fail")
    write_input(tmp_path, table, {})
    job(spark, tmp_path, output_dir=warehouse.folder.path)
    assert collect_sorted_column(
        getattr(warehouse, name).read_parts([TODAY]), "item_id"
    ) == ["milk"]
