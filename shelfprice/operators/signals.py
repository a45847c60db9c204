"""Model features derived from sales, weather and receipts, and the expected waste forecast.

The window functions run over one row per date, so partition size depends on the number of dates
rather than on the volume of a store or an item.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)

from shelfprice.clock import DateRange
from shelfprice.functions.dates import compact_date
from shelfprice.functions.money import QUANTITY_TYPE, ratio_if_positive
from shelfprice.operators import decisions, sales
from shelfprice.operators.features import FEATURES
from shelfprice.operators.history import element_at_snapshot_date
from shelfprice.operators.joins import copartitioned_join, as_of_join, lookup_join
from shelfprice.operators.keys import FROM_ERP_NAMES, ITEM_STORE, ITEM_STORE_UNIT
from shelfprice.operators.ledger import stock_on_hand
from shelfprice.operators.sales import VELOCITY_DAYS

WEATHER_DAYS = 30

_ITEM_STORE_DATE = [*ITEM_STORE, "snapshot_date"]


def weather_signal(readings: DataFrame, days: int = WEATHER_DAYS) -> DataFrame:
    """Compute each day's temperature deviation from the store's trailing mean.

    If a reading was corrected, the most recently reported value is used.
    """
    daily = (
        readings.filter(col("temperature").isNotNull())
        .groupBy("store_id", "reading_date")
        .agg(
            F.max(struct("reported_ts", "temperature"))["temperature"].alias(
                "temperature"
            )
        )
    )
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("reading_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    day_count = count("*").over(trailing_window).cast("int")
    deviation = (
        col("temperature") - F.sum("temperature").over(trailing_window) / day_count
    )
    return daily.withColumns(
        {
            "day_count": day_count,
            "weather_signal": F.round(deviation, 2).cast("decimal(6,2)"),
        }
    )


def inventory_age(
    stock_levels: DataFrame, receipts: DataFrame, today: date
) -> DataFrame:
    """Compute days since the last receipt for each item and store in the current stock levels."""
    item_stores = (
        stock_levels.withColumnsRenamed(FROM_ERP_NAMES).select(*ITEM_STORE).distinct()
    )
    last_receipts = (
        receipts.filter(col("receipt_date") <= today)
        .groupBy(*ITEM_STORE)
        .agg(F.max("receipt_date").alias("last_receipt_date"))
    )
    return copartitioned_join(item_stores, last_receipts, ITEM_STORE).withColumn(
        "inventory_age_days", datediff(lit(today), "last_receipt_date")
    )


def stock_pressure(
    stock_levels: DataFrame, till_lines: DataFrame, today: date
) -> DataFrame:
    """Express current stock as days of supply and as a share of the store's maximum per UOM."""
    stock = stock_on_hand(stock_levels).withColumn("stock", coalesce("stock", lit(0)))
    max_stock = stock.groupBy("store_id", "uom").agg(F.max("stock").alias("largest"))
    with_sales = copartitioned_join(
        stock, sales.week_units(till_lines, today), ITEM_STORE
    )
    velocity = sales.velocity(col("units_7d"))
    return lookup_join(with_sales, max_stock, ["store_id", "uom"]).select(
        *ITEM_STORE_UNIT,
        "stock",
        velocity.alias("sales_velocity_7d"),
        ratio_if_positive(col("stock"), velocity).alias("pressure_by_sales"),
        ratio_if_positive(col("stock"), col("largest")).alias("pressure_by_max"),
    )


def feature_snapshots(
    daily_ledger: DataFrame,
    till_lines: DataFrame,
    readings: DataFrame,
    receipts: DataFrame,
    dates: DateRange,
) -> DataFrame:
    """Build a morning snapshot of the six features for each item, store and date.

    Sales and weather features only use data through the previous day.
    """
    stock = daily_ledger.groupBy(*_ITEM_STORE_DATE).agg(
        F.max("stock").alias("stock"),
        F.max("hour_of_day").alias("hour_of_day"),
        F.max("price_history_7d").alias("price_history_mean"),
    )
    units_sold = _compute_prior_week_units(till_lines, dates)
    last_receipts = _get_last_receipts(receipts, dates)
    joined = copartitioned_join(
        copartitioned_join(stock, units_sold, ITEM_STORE), last_receipts, ITEM_STORE
    )

    velocity = sales.velocity(element_at_snapshot_date("week_units", dates))
    last_receipt_date = element_at_snapshot_date("last_receipts", dates)
    age = datediff("snapshot_date", last_receipt_date)
    # Extract each row's values before the weather join to avoid shuffling the full arrays.
    snapshots = joined.withColumns(
        {"inventory_age_days": age, "sales_velocity_7d": velocity}
    )
    weather = _compute_lagged_weather(readings, dates)
    features = lookup_join(
        snapshots, weather, ["store_id", "snapshot_date"]
    ).withColumn(
        "stock_pressure", ratio_if_positive(col("stock"), col("sales_velocity_7d"))
    )
    return features.select(
        *_ITEM_STORE_DATE, "stock", *(col(name).cast("double") for name in FEATURES)
    )


def with_point_in_time_features(requests: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Join features as of each ``decision_date`` to prevent leakage from later snapshots."""
    features = snapshots.select(*_ITEM_STORE_DATE, *FEATURES)
    return as_of_join(requests, features, ITEM_STORE, "decision_date", "snapshot_date")


def build_decision_features(events: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return every approval and rejection with its point-in-time features."""
    requests = decisions.deduplicate_requests(
        events, decisions.APPROVE, decisions.REJECT
    )
    return with_point_in_time_features(
        requests.select("decision_id", *decisions.ITEM_STORE_DAY), snapshots
    )


def expected_waste(bins: DataFrame, till_lines: DataFrame, today: date) -> DataFrame:
    """Forecast sales and waste per expiry date at last week's rate, selling earliest expiry first.

    Cumulative waste equals the running maximum of the demand shortfall (supply minus demand), so
    two running aggregates replace a date-by-date simulation. Intermediate quantities are scaled
    by ``VELOCITY_DAYS`` to keep them exact until the final division.
    """
    lots = (
        bins.withColumnsRenamed(FROM_ERP_NAMES)
        .withColumn("expiry_date", compact_date(col("vfdat")))
        .filter((col("anzme") > 0) & (col("expiry_date") >= today))
        .groupBy(*ITEM_STORE, "expiry_date")
        .agg(F.sum("anzme").alias("quantity"))
    )
    units_7d = sales.week_units(till_lines, today - timedelta(days=1))
    expiry_window = Window.partitionBy(*ITEM_STORE).orderBy("expiry_date")
    selling_days = datediff("expiry_date", lit(today)) + 1
    demand = greatest("units_7d", lit(0)) * selling_days
    supply = F.sum("quantity").over(expiry_window) * VELOCITY_DAYS
    with_shortfall = copartitioned_join(lots, units_7d, ITEM_STORE).withColumn(
        "shortfall", supply - demand
    )

    preceding_window = expiry_window.rowsBetween(Window.unboundedPreceding, -1)
    scaled_prior_waste = greatest(F.max("shortfall").over(preceding_window), lit(0))
    scaled_waste = greatest(col("shortfall") - scaled_prior_waste, lit(0))
    waste = F.round(scaled_waste / VELOCITY_DAYS, 3).cast(QUANTITY_TYPE)
    return with_shortfall.select(
        *ITEM_STORE,
        "expiry_date",
        "quantity",
        (col("quantity") - waste).cast(QUANTITY_TYPE).alias("expected_sold"),
        waste.alias("expected_waste"),
    )


def _lookback_range(dates: DateRange, days: int) -> DateRange:
    """Return the range covering the ``days`` days before each date in ``dates``."""
    return DateRange(dates.first - timedelta(days=days), dates.last - timedelta(days=1))


def _compute_prior_week_units(till_lines: DataFrame, dates: DateRange) -> DataFrame:
    """Build a ``week_units`` array per item and store: units sold in the week before each date."""
    lines = sales.filter_valid_lines(
        till_lines, _lookback_range(dates, VELOCITY_DAYS)
    ).distinct()
    weeks = [DateRange.ending(day - timedelta(days=1), VELOCITY_DAYS) for day in dates]
    sale_date = col("sale_date")
    units = col("units")
    totals = [
        F.sum(when(sale_date.between(week.first, week.last), units)) for week in weeks
    ]
    return lines.groupBy(*ITEM_STORE).agg(array(*totals).alias("week_units"))


def _get_last_receipts(receipts: DataFrame, dates: DateRange) -> DataFrame:
    """Build a ``last_receipts`` array per item and store: the last receipt as of each date."""
    receipt_date = col("receipt_date")
    latest_dates = [F.max(when(receipt_date <= day, receipt_date)) for day in dates]
    return receipts.groupBy(*ITEM_STORE).agg(
        array(*latest_dates).alias("last_receipts")
    )


def _compute_lagged_weather(readings: DataFrame, dates: DateRange) -> DataFrame:
    lookback = _lookback_range(dates, WEATHER_DAYS)
    recent_readings = readings.filter(
        col("reading_date").between(lookback.first, lookback.last)
    )
    next_day = date_add("reading_date", 1).alias("snapshot_date")
    return weather_signal(recent_readings).select(
        "store_id", next_day, "weather_signal"
    )
