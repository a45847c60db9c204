"""Base prices from the ERP's nightly condition extracts. Currency and validity are ignored."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from shelfprice.clock import DateRange
from shelfprice.functions.dates import first_refresh_date, iso_date
from shelfprice.functions.json_text import array_mean
from shelfprice.functions.money import ratio_if_positive
from shelfprice.operators.keys import ITEM_STORE

# The ERP's condition type for a base price, and the columns that identify a condition line.
BASE_PRICE = "PR00"
CONDITION_LINE_KEY = ("knumv", "kposn", "stunr", "zaehk")

# The trailing mean covers the as-of date plus this many preceding days.
MEAN_WINDOW_DAYS = 7


def get_base_price_lines(conditions: DataFrame, end_date: date) -> DataFrame:
    """Return base price lines with a non-null item and store from batches through ``end_date``.

    ``line`` is a sort key that orders an item's prices from oldest to newest, even within a batch.
    ``batch_date`` stays a string: ISO dates sort lexicographically, and filtering on the uncast
    column enables file and partition pruning.
    """
    base_prices = conditions.filter(
        (col("kschl") == BASE_PRICE)
        & col("matnr").isNotNull()
        & col("werks").isNotNull()
        & _is_batch_on_or_before(end_date)
        & iso_date(col("batch_date")).isNotNull()
    )
    return base_prices.select(
        col("matnr").alias("item_id"),
        col("werks").alias("store_id"),
        "batch_date",
        "kbetr",
        "ingest_ts",
        struct("batch_date", *CONDITION_LINE_KEY, "kbetr").alias("line"),
    )


def price_book(
    conditions: DataFrame, day: date, window_days: int = MEAN_WINDOW_DAYS
) -> DataFrame:
    """Return the latest base price, regardless of age, and the trailing mean per item and store."""
    lines = get_base_price_lines(conditions, day)
    return lines.groupBy(*ITEM_STORE).agg(
        *_price_book_columns(lit(True), day, window_days)
    )


def build_price_book_by_date(
    conditions: DataFrame, dates: DateRange, window_days: int = MEAN_WINDOW_DAYS
) -> DataFrame:
    """Build ``price_book`` as arrays with one point-in-time element per morning refresh.

    Each column is a separate array, so Spark can prune unused ones from the scan and shuffle.
    """
    available_from = greatest(
        col("batch_date").try_cast("date"), first_refresh_date("ingest_ts")
    )
    daily_aggs = [
        _price_book_columns(available_from <= day, day, window_days) for day in dates
    ]
    prices, batch_dates, recent_counts, means = zip(*daily_aggs)
    lines = get_base_price_lines(conditions, dates.last)
    return lines.groupBy(*ITEM_STORE).agg(
        array(*prices).alias("latest_price"),
        array(*batch_dates).alias("latest_batch_date"),
        array(*recent_counts).alias("recent_rows"),
        array(*means).alias("price_history_mean"),
    )


def get_price_changes(conditions: DataFrame) -> DataFrame:
    """Return the ``base_price`` effective from each batch's ``price_date``, per item and store."""
    price_date = col("batch_date").cast("date").alias("price_date")
    by_batch = get_base_price_lines(conditions, date.max).groupBy(
        *ITEM_STORE, price_date
    )
    return by_batch.agg(F.max("line")["kbetr"].alias("base_price"))


def build_price_history_arrays(conditions: DataFrame, dates: DateRange) -> DataFrame:
    """Return daily prices per item and store, forward-filled from the first, and their mean."""
    lines = get_base_price_lines(conditions, dates.last).filter(
        col("kbetr").isNotNull()
    )
    effective_prices = [
        F.max(when(_is_batch_on_or_before(day), col("line")))["kbetr"] for day in dates
    ]
    price_history = lines.groupBy(*ITEM_STORE).agg(
        array_compact(array(*effective_prices)).alias("price_history_7d")
    )
    return price_history.withColumn(
        "price_history_mean", array_mean(col("price_history_7d"))
    )


def compute_control_totals(conditions: DataFrame) -> DataFrame:
    """Compute counts and the base price total per batch for reconciliation with the ERP."""
    is_base_price = col("kschl") == BASE_PRICE
    base_price_total = coalesce(F.sum(when(is_base_price, col("kbetr"))), lit(0))
    return conditions.groupBy("batch_date").agg(
        count("*").alias("row_count"),
        count_distinct(*CONDITION_LINE_KEY).alias("condition_count"),
        count_if(is_base_price).alias("base_price_rows"),
        base_price_total.alias("base_price_total"),
    )


def _price_book_columns(
    is_available: Column, day: date, window_days: int
) -> list[Column]:
    is_recent = col("batch_date") >= (day - timedelta(days=window_days)).isoformat()
    recent_price = when(is_available & is_recent, col("kbetr"))
    latest_line = F.max(when(is_available, col("line")))
    recent_count = count(recent_price)
    return [
        latest_line["kbetr"].alias("latest_price"),
        latest_line["batch_date"].cast("date").alias("latest_batch_date"),
        recent_count.alias("recent_rows"),
        ratio_if_positive(F.sum(recent_price), recent_count).alias(
            "price_history_mean"
        ),
    ]


def _is_batch_on_or_before(day: date) -> Column:
    return col("batch_date") <= day.isoformat()
