"""Skew-resistant row numbers and running totals.

A window sorts each group in a single task, and the largest store may hold a third of a table.
These functions range-partition the rows instead, compute a running total within each partition,
and offset it by the total of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from shelfprice.session import checkpointed


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row.

    ``order_by`` should be unique within a group, as tied rows can't be split across partitions.
    If ``keys`` is empty, the whole table is one group.
    """
    # Range boundaries are sampled, so checkpoint to give both branches the same partitioning.
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_slice": spark_partition_id(),
            }
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.sum(value).alias("_total"))
        .select(
            "_slice", "_group", F.sum("_total").over(offset_window).alias("_offset")
        )
    )
    partition_window = (
        Window.partitionBy("_slice", "_group")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_total = coalesce("_offset", lit(0)) + F.sum(value).over(partition_window)
    return partitioned.join(offsets, ["_slice", "_group"]).select(
        *df.columns, running_total.alias(output_col)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a consecutive, 1-based row number within each group."""
    return with_running_total(df, keys, order_by, lit(1), output_col)
