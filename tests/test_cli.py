import pytest

from shelfprice import cli
from shelfprice.clock import DateRange
from shelfprice.sources.schemas import EXPIRY_CHANGES, PRICE_CONDITIONS, STOCK_CHANGES
from tests.builders import utc_timestamp, day, write_landing_file, write_input
from tests.support import collect_sorted_column


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_time_arguments_default_to_now_and_can_be_overridden():
    parser = cli.build_parser(now=utc_timestamp("06:00", 30))
    assert parser.parse_args(["daily_refresh", "in"]).as_of == utc_timestamp(
        "06:00", 30
    )
    assert parser.parse_args(["backfill_ledger", "in"]).dates == DateRange(
        day(24), day(30)
    )
    args = parser.parse_args(
        ["backfill_ledger", "in", "--dates", f"{day(1)}..{day(2)}"]
    )
    assert args.dates == DateRange(day(1), day(2))


def test_boosting_settings_can_be_overridden():
    argv = ["train_discount", "in", "--boosting", "partitions=500,learning_rate=0.2"]
    settings = cli.build_parser(now=utc_timestamp("06:00")).parse_args(argv).boosting
    assert (settings.partitions, settings.learning_rate, settings.trees) == (
        500,
        0.2,
        50,
    )


def test_help_lists_all_jobs():
    help_text = cli.build_parser(now=utc_timestamp("06:00")).format_help()
    assert all(name in help_text for name in cli.JOBS)


def test_batch_job_writes_tables_and_saves_result(spark, run, warehouse, tmp_path):
    for table in (PRICE_CONDITIONS, STOCK_CHANGES, EXPIRY_CHANGES):
        write_input(tmp_path, table, {})
    as_of = f"{day(1)}T07:00+01:00"
    result_path = tmp_path / "result"
    options = [
        "--output-dir",
        warehouse.folder.path,
        "--as-of",
        as_of,
        "--save",
        result_path,
    ]
    run("daily_refresh", tmp_path, *options)
    assert collect_sorted_column(
        warehouse.recommendations(day(1)).read(), "hours_to_close"
    ) == [18]
    assert (
        collect_sorted_column(spark.read.parquet(str(result_path)), "row_count")
        == [1] * 5
    )


def test_streaming_job_requires_output_dir_and_processes_available_data(
    run, warehouse, tmp_path
):
    write_landing_file(tmp_path, STOCK_CHANGES, {})
    with pytest.raises(SystemExit):
        run("follow_stock_on_hand", tmp_path)
    run("follow_stock_on_hand", tmp_path, "--output-dir", warehouse.folder.path)
    assert collect_sorted_column(warehouse.stock_on_hand.read(), "stock") == [10]


def test_job_exits_with_error_message_when_required_table_is_missing(
    run, small_dir, tmp_path
):
    with pytest.raises(
        SystemExit, match="urgency_ranking: .* holds no recommendations"
    ):
        run("urgency_ranking", small_dir, "--tables-dir", tmp_path)
