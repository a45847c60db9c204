"""Data quality, latency and coverage metrics for the raw ERP feeds."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from shelfprice.functions.dates import compact_date, seconds_between, utc_date
from shelfprice.operators.ledger import Feeds

# Target ingestion latency for the CDC feeds.
LATENCY_TARGET_SECONDS = 60

# An HLL sketch with 2**14 registers estimates a distinct count with a standard error of 0.8%.
_SKETCH_BITS = 14


def feed_quality(feeds: Feeds) -> DataFrame:
    """Count duplicate, incomplete and invalid rows per feed and ingest date."""
    required_price_cols = ("matnr", "werks", "kschl")
    required_cdc_cols = ("cdc_op", "cdc_ts")
    counts = [
        _count_quality_issues(
            "prices",
            feeds.prices,
            required_price_cols,
            "kbetr",
            _is_invalid_date("datab"),
        ),
        _count_quality_issues(
            "stock", feeds.stock, required_cdc_cols, "labst", lit(False)
        ),
        _count_quality_issues(
            "expiry",
            feeds.expiry,
            required_cdc_cols,
            "anzme",
            _is_invalid_date("vfdat"),
        ),
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_feed_latency(
    stock: DataFrame, expiry: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Summarize latency in seconds per CDC feed and ingest date (rank error: 1/accuracy)."""
    delays = _compute_ingest_delays("stock", stock).unionByName(
        _compute_ingest_delays("expiry", expiry)
    )
    percentiles = percentile_approx("delay", [0.50, 0.95, 0.99], accuracy)
    return delays.groupBy("feed", "ingest_date").agg(
        count("*").alias("change_count"),
        count_if(col("delay") > LATENCY_TARGET_SECONDS).alias("over_minute_count"),
        F.max("delay").alias("max_delay"),
        percentiles[0].alias("p50_delay"),
        percentiles[1].alias("p95_delay"),
        percentiles[2].alias("p99_delay"),
    )


def compute_item_coverage(stock: DataFrame) -> DataFrame:
    """Count changes and estimate distinct items per store and day, per store, per day and overall.

    Subtotals merge the store-day HLL sketches, so the feed is scanned and aggregated only once.
    """
    store_days = stock.groupBy(
        col("werks").alias("store_id"), utc_date("ingest_ts").alias("ingest_date")
    ).agg(
        count("*").alias("changes"),
        # Hash first, because the sketch would otherwise ignore empty strings.
        hll_sketch_agg(xxhash64("matnr"), _SKETCH_BITS).alias("items"),
    )
    return store_days.cube("store_id", "ingest_date").agg(
        F.sum("changes").alias("change_count"),
        hll_sketch_estimate(hll_union_agg("items")).alias("item_estimate"),
    )


def _count_quality_issues(
    feed_name: str,
    df: DataFrame,
    required_cols: tuple[str, ...],
    amount_col: str,
    has_invalid_date: Column,
) -> DataFrame:
    with_ingest_date = df.withColumn("ingest_date", utc_date("ingest_ts")).drop(
        "ingest_ts"
    )
    distinct_rows = with_ingest_date.groupBy(*with_ingest_date.columns).agg(
        count("*").alias("copies")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    is_incomplete = reduce(or_, (col(name).isNull() for name in required_cols))
    return distinct_rows.groupBy(lit(feed_name).alias("feed"), "ingest_date").agg(
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_rows_where(is_incomplete).alias("incomplete_rows"),
        count_rows_where(col(amount_col).isNull()).alias("null_amounts"),
        count_rows_where(col(amount_col) < 0).alias("negative_amounts"),
        count_rows_where(has_invalid_date).alias("bad_dates"),
    )


def _is_invalid_date(column: str) -> Column:
    return compact_date(col(column)).isNull()


def _compute_ingest_delays(feed_name: str, changes: DataFrame) -> DataFrame:
    return changes.filter(col("cdc_ts").isNotNull()).select(
        lit(feed_name).alias("feed"),
        utc_date("ingest_ts").alias("ingest_date"),
        seconds_between("cdc_ts", "ingest_ts").alias("delay"),
    )
