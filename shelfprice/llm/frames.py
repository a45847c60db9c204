"""DataFrame helpers: struct flattening, size-checked broadcasts and deterministic sampling."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    octet_length,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfprice.session import checkpointed

# Together, these limits cap the broadcast hash table at roughly 100 MB.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20


def get_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any existing column."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(
    df: DataFrame, result: Column, leave_out: Collection[str] = ()
) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any with the same name."""
    temp_col = get_temp_column_name(df)
    return flatten_struct(df.withColumn(temp_col, result), temp_col, leave_out)


def flatten_struct(
    df: DataFrame, name: str, leave_out: Collection[str] = ()
) -> DataFrame:
    """Replace the struct column ``name`` with its fields, excluding those in ``leave_out``."""
    fields = [
        field for field in df.schema[name].dataType.names if field not in leave_out
    ]
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its row count and size are within the limits.

    Broadcasting avoids shuffling corpus text. Above either limit, the join shuffles both sides.
    """
    checkpointed_df = checkpointed(df)
    row_bytes = octet_length(struct("*").cast("string"))
    row_count, total_bytes = checkpointed_df.agg(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).first()
    is_small = row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES
    return broadcast(checkpointed_df) if is_small else checkpointed_df.hint("merge")


def filter_by_ids(
    df: DataFrame, name: str, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose integer column ``name`` appears in ``ids``, or drop them with ``left_anti``.

    The ids are packed into bitmaps of 64 consecutive values, so far more fit in a broadcast.
    """
    value = col(name).cast("long")
    mask_col = get_temp_column_name(df)
    word_index = shiftright(value, 6)
    bit_index = value.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmaps_df = ids.groupBy(word_index.alias(f"{mask_col}word")).agg(
        bit_or(bit_mask).alias(mask_col)
    )
    join_condition = (word_index == col(f"{mask_col}word")) & (
        getbit(mask_col, bit_index) == 1
    )
    return df.join(broadcast_if_small(bitmaps_df), join_condition, how)


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def sample_by_hash(
    df: DataFrame, size: int, balanced_by: str | None = None
) -> DataFrame:
    """Sample up to ``size`` distinct rows by hash, independently of partitioning.

    With ``balanced_by``, stratify about equally across that column's non-null values, subject to
    the rows available for each.
    """
    rank_col = get_temp_column_name(df)
    if balanced_by:
        totals_df = df.groupBy(balanced_by).agg(count("*").alias(rank_col))
        counted_df = df.join(broadcast_if_small(totals_df), balanced_by)
    else:
        counted_df = df.withColumn(rank_col, lit(df.count()))
    ranked_df = counted_df.withColumn(rank_col, col(rank_col) * uniform(*df.columns))
    # Pre-filter so that each partition doesn't send ``size`` rows to the final sort.
    candidates_df = ranked_df.filter(col(rank_col) < 2 * size + 100).distinct()
    return candidates_df.orderBy(rank_col).limit(size).select(*df.columns)


def join_sample_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join ``text`` onto document ids sampled with ``sample_by_hash``."""
    return docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
