"""Features computed from sales, weather and goods receipts, per item, store and date."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfprice.clock import DEFAULT_AS_OF, DEFAULT_WEEK, DateRange, get_business_date
from shelfprice.operators import sales, signals
from shelfprice.operators.changes import BINS_FEED, LOCATIONS_FEED, get_current_rows
from shelfprice.plans.upstream import FeedTableProvider, get_table_provider
from shelfprice.sources import schemas
from shelfprice.sources.inputs import Inputs
from shelfprice.sources.warehouse import Warehouse

__all__ = [
    "sales_velocity",
    "weather_signal",
    "inventory_age",
    "stock_pressure",
    "feature_snapshots",
    "feature_lookup",
    "expected_waste",
]


def sales_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day sales velocity per item, store and date."""
    till_lines = Inputs(spark, data_dir).read(schemas.TILL_LINES)
    return sales.with_rolling_velocity(sales.daily_sales(till_lines))


def weather_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's daily temperature deviation from its 30-day rolling mean."""
    return signals.weather_signal(Inputs(spark, data_dir).read(schemas.STORE_WEATHER))


def inventory_age(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute days since the last goods receipt for every item and store with a stock record."""
    inputs = Inputs(spark, data_dir)
    stock_levels = get_current_rows(inputs.read(schemas.STOCK_CHANGES), LOCATIONS_FEED)
    return signals.inventory_age(
        stock_levels, inputs.read(schemas.GOODS_RECEIPTS), get_business_date(as_of)
    )


def stock_pressure(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute two overstock metrics: days of supply, and stock relative to the store's maximum."""
    inputs = Inputs(spark, data_dir)
    stock_levels = get_current_rows(inputs.read(schemas.STOCK_CHANGES), LOCATIONS_FEED)
    return signals.stock_pressure(
        stock_levels, inputs.read(schemas.TILL_LINES), get_business_date(as_of)
    )


def feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
) -> DataFrame:
    """Write morning features per item and store, overwriting only the partitions in ``dates``."""
    tables = FeedTableProvider(Inputs(spark, data_dir))
    snapshot_table = Warehouse(spark, output_dir).feature_snapshots
    for week in dates.weeks():
        snapshot_table.replace_parts(tables.feature_snapshots(week), week)
    return snapshot_table.read_parts(dates)


def feature_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    tables_dir: str | None = None,
    dates: DateRange = DEFAULT_WEEK,
) -> DataFrame:
    """Join approvals and rejections to their point-in-time features as of the decision date."""
    inputs = Inputs(spark, data_dir)
    snapshots = get_table_provider(inputs, tables_dir).feature_snapshots(dates)
    return signals.build_decision_features(inputs.decisions(), snapshots)


def expected_waste(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate how much stock will expire unsold at the current sales velocity."""
    inputs = Inputs(spark, data_dir)
    bins = get_current_rows(inputs.read(schemas.EXPIRY_CHANGES), BINS_FEED)
    return signals.expected_waste(
        bins, inputs.read(schemas.TILL_LINES), get_business_date(as_of)
    )
