"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct


def copartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join two aggregates with few rows per key, reusing their existing partitioning.

    Both sides scale with items times stores, so neither should be broadcast. Without the hint,
    the planner would rely on size estimates taken from the compressed files.
    """
    return left.join(right.hint("merge"), list(keys), how)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe, many-to-one join to a lookup table with one row per key.

    Aggregating and joining back replaces a window over the key, which would put a hot key into a
    single task. Adaptive query execution (AQE) broadcasts the lookup if it is small at runtime and
    otherwise splits the skewed partition. Splitting requires both sides to read directly from a
    shuffle, which a plain join to an aggregate doesn't do; the null-safe keys force that plan.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def filter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return existing rows whose key is in the batch. A small batch avoids shuffling them."""
    return lookup_join(existing, batch.select(*keys).distinct(), keys, "left_semi")


def as_of_join(
    df: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    date_col: str,
    snapshot_date_col: str,
) -> DataFrame:
    """Join each row to the latest snapshot for its key dated on or before the row.

    The lookup dates are unioned with the snapshots and forward-filled, so no row is ever paired
    with a snapshot it doesn't use, and each window partition has at most two rows per date.
    """
    snapshot_structs = snapshots.select(
        *keys,
        col(snapshot_date_col).alias(date_col),
        struct(*(name for name in snapshots.columns if name not in keys)).alias(
            "_snapshot"
        ),
    )
    lookup_dates = df.select(*keys, date_col).distinct()
    is_lookup_row = col("_snapshot").isNull()
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = snapshot_structs.unionByName(
        lookup_dates, allowMissingColumns=True
    ).select(
        *keys,
        date_col,
        is_lookup_row.alias("_asked"),
        last("_snapshot", ignorenulls=True).over(fill_window).alias("_found"),
    )
    matched_snapshots = forward_filled.filter("_asked").select(
        *keys, date_col, "_found.*"
    )
    return lookup_join(df, matched_snapshots, [*keys, date_col])
