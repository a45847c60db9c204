"""Cluster scalability tests that inspect query plans and run jobs on skewed data."""

import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

from shelfprice.clock import DEFAULT_WEEK
from shelfprice.operators import decisions
from shelfprice.operators.joins import as_of_join
from shelfprice.operators.ledger import Feeds, ledger_by_morning
from shelfprice.operators.ordering import with_row_number, with_running_total
from shelfprice.plans import erp, markdowns, reports, signals, stores, uploads
from shelfprice.plans.upstream import FeedTableProvider
from shelfprice.session import (
    SHARED_FOLDER_SETTING,
    checkpointed,
    shared_folder,
    spread,
)
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.schemas import ERP_REPLIES, STOCK_CHANGES
from shelfprice.sources.warehouse import Warehouse
from tests.builders import AS_OF, day, write_input
from tests.support import assert_same_frames, collect_by_key, collect_sorted_column

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def shuffled_columns(plan_of):
    """Return a helper that finds the input columns of Exchanges whose arguments contain a substring."""

    def get_shuffled_columns(df, substring):
        exchange_pattern = r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: .*"
        inputs = re.findall(
            exchange_pattern + re.escape(substring), plan_of(df, "formatted")
        )
        return set(re.findall(r"(\w+)#", " ".join(inputs)))

    return get_shuffled_columns


@pytest.mark.parametrize(
    "job",
    [
        markdowns.policy_markdowns,
        markdowns.markdown_ladder,
        stores.pending_queue,
        signals.feature_lookup,
        signals.expected_waste,
        reports.markdown_uptake,
        erp.parse_erp_replies,
    ],
)
def test_plans_avoid_python_udfs_and_non_scalable_operators(
    spark, small_dir, settings, plan_of, job
):
    settings(NO_BROADCAST)
    plan = plan_of(job(spark, small_dir))
    assert not re.findall(
        "Python|InArrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    "job", [uploads.price_uploads, markdowns.review_bands, stores.display_names]
)
def test_row_level_jobs_do_not_shuffle(spark, small_dir, plan_of, job):
    assert "Exchange" not in plan_of(job(spark, small_dir))


def test_store_filter_is_pushed_down_and_columns_are_pruned(spark, small_dir, plan_of):
    recommendations_df = FeedTableProvider(Inputs(spark, small_dir)).recommendations(
        AS_OF
    )
    plan = plan_of(recommendations_df.filter("store_id = 'BE01'"), "formatted")
    pushed_filters = re.findall("PushedFilters: .*", plan)
    assert len(pushed_filters) == 3 and all(
        "EqualTo(werks,BE01)" in filters for filters in pushed_filters
    )
    assert not re.findall("ReadSchema: .*(?:ingest_ts|waers|insme|lgpla)", plan)


def test_backfill_scans_each_feed_once_for_all_dates(spark, small_dir, plan_of):
    backfill_df = FeedTableProvider(Inputs(spark, small_dir)).morning_recommendations(
        DEFAULT_WEEK
    )
    scan_counts = Counter(
        re.findall(r"Location: .*/(\w+)\.parquet", plan_of(backfill_df, "formatted"))
    )
    assert scan_counts == {
        "price_conditions": 1,
        "stock_changes": 1,
        "expiry_changes": 1,
    }


def test_item_store_tables_are_not_auto_broadcast(spark, small_dir, plan_of):
    provider = FeedTableProvider(Inputs(spark, small_dir))
    assert "Broadcast" not in plan_of(provider.recommendations(AS_OF))
    assert "Broadcast" not in plan_of(provider.morning_recommendations(DEFAULT_WEEK))


def test_scan_is_repartitioned_only_when_under_partitioned(spark, small_dir):
    parallelism = spark.sparkContext.defaultParallelism
    replies_df = Inputs(spark, small_dir).read_for_parsing(ERP_REPLIES)
    assert replies_df.select(spark_partition_id()).distinct().count() == parallelism
    partitioned_df = spark.range(100, numPartitions=parallelism + 1)
    assert spread(partitioned_df) is partitioned_df


def test_backfill_does_not_shuffle_after_exploding_dates(spark, small_dir, plan_of):
    plan = plan_of(
        FeedTableProvider(Inputs(spark, small_dir)).morning_recommendations(
            DEFAULT_WEEK
        )
    )
    exchanges = re.findall("Exchange .*", plan)
    assert len(exchanges) == 5 and not any(
        "snapshot_date" in line for line in exchanges
    )


def test_backfill_shuffles_only_required_columns(spark, small_dir, shuffled_columns):
    backfill_df = FeedTableProvider(Inputs(spark, small_dir)).morning_recommendations(
        DEFAULT_WEEK
    )
    exchange_cols = shuffled_columns(backfill_df.select("discount_pct"), "REPARTITION")
    assert exchange_cols == {
        "matnr",
        "werks",
        "labst",
        "meinh",
        "vfdat",
        "_from",
        "_until",
    }


def test_backfill_coalesces_partitions_only_for_small_feeds(spark, small_dir):
    feeds = Inputs(spark, small_dir).feeds()
    doubled_feeds = Feeds(*(feed_df.union(feed_df) for feed_df in feeds))
    small_partitions, doubled_partitions = (
        ledger_by_morning(f, DEFAULT_WEEK).rdd.getNumPartitions()
        for f in (feeds, doubled_feeds)
    )
    assert (
        small_partitions
        < doubled_partitions
        == int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_feature_snapshots_do_not_shuffle_price_lines_or_other_dates(
    spark, small_dir, settings, plan_of, shuffled_columns
):
    settings(NO_BROADCAST)
    snapshots_df = FeedTableProvider(Inputs(spark, small_dir)).feature_snapshots(
        DEFAULT_WEEK
    )
    assert not re.findall("ReadSchema: .*knumv", plan_of(snapshots_df, "formatted"))
    weather_shuffle_cols = shuffled_columns(snapshots_df, "coalesce(snapshot_date")
    assert "stock" in weather_shuffle_cols and not weather_shuffle_cols & {
        "week_units",
        "last_receipts",
    }


def test_skew_join_splits_hot_key_approvals_across_partitions(spark, settings, plan_of):
    settings(
        {
            **NO_BROADCAST,
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    events_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS decision_id",
        "timestamp_seconds(id) AS ts",
        "'approve' AS action_type",
        "if(id % 3 = 0, 'hot', string(id)) AS item_id",
        "'S1' AS store_id",
        "0.3 AS discount_pct",
        "false AS manager_override",
    )
    approvals_df = decisions.assign_approval_status(events_df).withColumn(
        "task", spark_partition_id()
    )
    hot_key_rows = [row for row in approvals_df.collect() if row["item_id"] == "hot"]
    assert "skew=true" in plan_of(approvals_df)
    assert (
        max(Counter(row["task"] for row in hot_key_rows).values())
        < len(hot_key_rows) / 4
    )
    assert [
        row["decision_id"] for row in hot_key_rows if row["status"] == decisions.QUEUED
    ] == [0]


@pytest.mark.parametrize("keys", [["store"], []])
def test_running_totals_match_window_without_single_partition(make, settings, keys):
    settings({**NO_COALESCING, **NO_BROADCAST, "spark.sql.shuffle.partitions": "16"})
    choice = random.Random(2).choice
    df = make.frame(
        "id int, store string, tier int, units int",
        [
            (n, choice(["hot", "hot", None, str(n % 40)]), choice([1, 2, None]), n % 7)
            for n in range(3000)
        ],
    )
    order_by = [desc("tier"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    totals_df = with_running_total(df, keys, order_by, col("units"), "total")
    assert_same_frames(totals_df, df.withColumn("total", F.sum("units").over(window)))
    numbered_df = with_row_number(df, keys, order_by, "place")
    assert_same_frames(numbered_df, df.withColumn("place", row_number().over(window)))
    hot_key_df = numbered_df.withColumn("task", spark_partition_id()).filter(
        "store = 'hot'"
    )
    partition_ids = collect_sorted_column(hot_key_df, "task")
    assert max(Counter(partition_ids).values()) < len(partition_ids) / 2


def test_as_of_join_returns_latest_whole_snapshot_on_or_before_date(make):
    snapshots_df = make.frame(
        "item string, taken date, value int",
        [("a", day(1), 10), ("a", day(3), None), ("b", day(9), 5)],
    )
    requests_df = make.frame(
        "id int, item string, asked date",
        [*((n, "a", day(n)) for n in range(5)), (5, None, day(2)), (6, "b", day(2))],
    )
    joined_df = as_of_join(requests_df, snapshots_df, ["item"], "asked", "taken")
    assert collect_by_key(joined_df, "id", "taken", "value") == {
        **dict.fromkeys([0, 5, 6], (None, None)),
        **dict.fromkeys([1, 2], (day(1), 10)),
        **dict.fromkeys([3, 4], (day(3), None)),
    }


def test_warehouse_defaults_to_configured_shared_folder(spark):
    assert Warehouse(spark).folder.path.startswith(
        spark.conf.get(SHARED_FOLDER_SETTING)
    )


def test_checkpoint_is_independent_of_source_and_executor_storage(spark, tmp_path):
    def get_cached_rdd_ids():
        return {rdd.id() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    cached_ids_before = get_cached_rdd_ids()
    write_input(tmp_path, STOCK_CHANGES, {"labst": 1}, {"labst": 2})
    checkpointed_df = checkpointed(Inputs(spark, tmp_path).read(STOCK_CHANGES))
    write_input(tmp_path, STOCK_CHANGES)
    assert collect_sorted_column(checkpointed_df, "labst") == [1, 2]
    assert get_cached_rdd_ids() <= cached_ids_before


def test_cluster_does_not_fall_back_to_local_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
