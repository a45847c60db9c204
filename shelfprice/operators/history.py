"""Build point-in-time snapshots for multiple dates in a single pass over a log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lit,
    reverse,
    sequence,
    struct,
    when,
)

from shelfprice.clock import DateRange
from shelfprice.operators.keys import key_hash


def get_max_as_of_dates(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    arrival_date: Column,
    dates: DateRange,
    partition_keys: Sequence[str],
) -> DataFrame:
    """Return the maximum ``value_col`` struct per key as of each ``snapshot_date``.

    The log is partially aggregated to one row per key before the shuffle, with each value stored
    only under its arrival date. Each distinct value and its validity period is then repartitioned
    by ``partition_keys``, a subset of ``keys``. Periods are exploded into dates last, so
    downstream steps need no shuffle.
    """
    clamped_arrival = greatest(arrival_date, lit(dates.first))
    available_rows = df.filter(arrival_date <= dates.last).withColumn(
        "_arrival", clamped_arrival
    )
    daily_maxes = [F.max(when(col("_arrival") == day, col(value_col))) for day in dates]
    running_maxes = [
        array_max(F.slice("_arrived", 1, i + 1)) for i in range(len(daily_maxes))
    ]
    # Hashing all keys would scatter similar rows and add eight random bytes to each.
    by_key = available_rows.groupBy(key_hash(keys[:1]), *keys).agg(
        array(*daily_maxes).alias("_arrived")
    )
    periods = _build_validity_periods(
        by_key.withColumn("_by_date", array(*running_maxes)), keys, dates
    )
    return _repartition_periods(
        periods, partition_keys, is_small=df.rdd.getNumPartitions() <= 1
    ).select(
        *keys,
        explode(sequence("_from", "_until")).alias("snapshot_date"),
        struct(*df.schema[value_col].dataType.names).alias(value_col),
    )


def element_at_snapshot_date(array_col: str, dates: DateRange) -> Column:
    """Return the element for the row's ``snapshot_date`` from an array aligned with ``dates``."""
    return get(array_col, datediff("snapshot_date", lit(dates.first)))


def _build_validity_periods(
    by_key: DataFrame, keys: Sequence[str], dates: DateRange
) -> DataFrame:
    """Return each distinct value in ``_by_date`` with its inclusive ``_from`` and ``_until`` dates.

    Struct fields are flattened so that Spark can filter and prune them before a shuffle.
    """
    value = col("_value")
    exploded = by_key.withColumn("_value", explode(array_distinct("_by_date")))
    days_before = array_position("_by_date", value).cast("int") - 1
    days_after = array_position(reverse("_by_date"), value).cast("int") - 1
    return exploded.filter(value.isNotNull()).select(
        *keys,
        "_value.*",
        date_add(lit(dates.first), days_before).alias("_from"),
        date_sub(lit(dates.last), days_after).alias("_until"),
    )


def _repartition_periods(
    periods: DataFrame, keys: Sequence[str], is_small: bool
) -> DataFrame:
    """Repartition by ``keys``, pinning the session's shuffle partition count unless the log is small.

    Adaptive query execution (AQE) coalesces partitions by size, ignoring the later explode.
    """
    if is_small:
        return periods.repartition(*keys)
    conf = periods.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return periods.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")), *keys
    )
