"""Gold-layer jobs that select items to mark down and recommend their prices."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange, get_business_date
from shelfprice.operators import pricing
from shelfprice.operators.keys import FROM_ERP_NAMES, ITEM_STORE_UNIT
from shelfprice.operators.ledger import Feeds, build_ledger
from shelfprice.plans.upstream import FeedTableProvider, get_table_provider
from shelfprice.policy import StepFunction, decimals
from shelfprice.session import checkpointed, run_concurrently
from shelfprice.sources import schemas
from shelfprice.sources.extracts import mirror_feed
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "daily_refresh",
    "recommended_prices",
    "current_markdowns",
    "backfill_markdowns",
    "policy_markdowns",
    "markdown_ladder",
    "margin_floor_check",
    "intraday_markdown",
    "review_bands",
]

# Steeper discount tiers over five days. The highest and lowest tiers trigger the guardrails.
STEEP_HORIZON_HOURS = 120
STEEP_TIERS = StepFunction(
    (24, 48, 72, 96), decimals("0.65", "0.50", "0.05", "0.03", "-0.05")
)

_BRONZE_TABLES = {
    "bronze_prices": schemas.PRICE_CONDITIONS,
    "bronze_stock": schemas.STOCK_CHANGES,
    "bronze_expiry": schemas.EXPIRY_CHANGES,
}


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    current_state: bool = False,
) -> DataFrame:
    """Refresh the bronze tables, ledger and recommendations in order; return counts per store.

    Each table is built from its stored upstream tables and written atomically, so an interrupted
    run is safe to retry. For the feeds, only arrival dates that changed since the last run are
    written. Set ``current_state`` if the feeds contain updates.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    mirror_tasks = [
        partial(mirror_feed, warehouse.feed_snapshot(table), inputs.read(table))
        for table in _BRONZE_TABLES.values()
    ]
    feeds = Feeds(*run_concurrently(spark, mirror_tasks))
    ledger_feeds = feeds.current() if current_state else feeds
    ledger_df = warehouse.ledger.replace(
        build_ledger(ledger_feeds, as_of), current_state=current_state
    )
    table = warehouse.recommendations(get_business_date(as_of))
    recommendations_df = table.replace(
        pricing.recommend(ledger_df), current_state=current_state
    )
    output_tables = dict(
        zip(_BRONZE_TABLES, feeds), ledger=ledger_df, recommendations=recommendations_df
    )
    return _count_by_store(output_tables)


def recommended_prices(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the day's recommendations from a ledger built on all non-delete CDC records."""
    recommendations_df = FeedTableProvider(Inputs(spark, data_dir)).recommendations(
        as_of
    )
    table = Warehouse(spark, output_dir).recommendations(get_business_date(as_of))
    return table.replace(recommendations_df, current_state=False)


def current_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the day's recommendations from the current state of the raw feeds."""
    recommendations_df = FeedTableProvider(
        Inputs(spark, data_dir), current_state=True
    ).recommendations(as_of)
    table = Warehouse(spark, output_dir).recommendations(get_business_date(as_of))
    return table.replace(recommendations_df, current_state=True)


def backfill_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
) -> DataFrame:
    """Backfill each morning's recommendations, including the previous day's price.

    The first date is compared with the previous day's stored partition. If that partition is
    missing, all labels on the first date are marked as new.
    """
    provider = FeedTableProvider(Inputs(spark, data_dir))
    table = Warehouse(spark, output_dir).label_changes
    for week in dates.weeks():
        previous_day = week.first - timedelta(days=1)
        previous_df = table.read_parts([previous_day]).drop(
            "previous_price", "label_change"
        )
        daily_df = (
            provider.morning_recommendations(week)
            .select(previous_df.columns)
            .unionByName(previous_df)
        )
        in_week = col("recommendation_date") >= week.first
        table.replace_parts(pricing.with_label_changes(daily_df).filter(in_week), week)
    return table.read_parts(dates)


def policy_markdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    horizon_hours: int = STEEP_HORIZON_HOURS,
    discount_by_hours: StepFunction = STEEP_TIERS,
) -> DataFrame:
    """Simulate an alternative horizon and tiers on the current ledger, with guardrails applied."""
    ledger_df = get_table_provider(
        Inputs(spark, data_dir), tables_dir, current_state=True
    ).ledger(as_of)
    scorer = pricing.TieredRuleScorer(discount_by_hours=discount_by_hours)
    return pricing.recommend(ledger_df, scorer, horizon_hours).select(
        *ITEM_STORE_UNIT,
        "current_price",
        "hours_to_close",
        "raw_discount",
        "discount_pct",
        "recommended_price",
        "manager_required",
        "recommended",
    )


def markdown_ladder(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the daily price schedule for each current markdown until the item expires."""
    provider = get_table_provider(
        Inputs(spark, data_dir), tables_dir, current_state=True
    )
    return pricing.build_price_ladder(provider.recommendations(as_of))


def margin_floor_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tables_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Check current markdowns against cost plus markup; hold those below it for manager review."""
    inputs = Inputs(spark, data_dir)
    held_table = Warehouse(spark, output_dir).held_markdowns
    recommendations_df = checkpointed(
        get_table_provider(inputs, tables_dir, current_state=True).recommendations(
            as_of
        )
    )
    checked_df = pricing.check_margin_floor(
        recommendations_df, inputs.read(schemas.UNIT_COSTS)
    )
    checked_df = checkpointed(checked_df.select(*held_table.read().columns, "status"))
    held_table.replace(checked_df.filter(col("status") == pricing.HELD))
    return checked_df


def intraday_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute same-day markdowns for well-stocked items within hours of expiry."""
    items_df = Inputs(spark, data_dir).read(schemas.INVENTORY_FEATURES)
    return pricing.compute_same_day_markdowns(items_df).select(
        "item_id",
        "recommended",
        "discount_pct",
        "recommended_price",
        "confidence",
        "expiry_risk",
        "manager_required",
        "sales_velocity_7d",
    )


def review_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the same-day markdowns into discount, confidence and risk bands."""
    return pricing.review_bands(intraday_markdown(spark, data_dir))


def _count_by_store(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        df.withColumnsRenamed(FROM_ERP_NAMES).select(
            lit(table_name).alias("table_name"), "store_id", "item_id"
        )
        for table_name, df in tables.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("table_name", "store_id")
        .agg(
            count("*").alias("row_count"), count_distinct("item_id").alias("item_count")
        )
    )
