"""Partition a corpus into size-bounded shards by extendible hashing, using only the DataFrame API.

A bucket holds the rows whose hash starts with its prefix. Starting from a single root bucket, only
buckets that exceed the size limit are split on the next bit. Adding rows to a corpus therefore
changes only the shards that those rows hash to.

A bucket ID is a leading 1 bit followed by the prefix: 1 is the root, and the children of ``n`` are
``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfprice.llm.frames import (
    broadcast_if_small,
    flatten_struct,
    get_temp_column_name,
)
from shelfprice.session import checkpointed

SHARD_BYTES = 8 << 20
HASH_BITS = 62

# Extra levels resolved in one pass over the hashes, beyond those that are certain to split.
_LOOKAHEAD_LEVELS = 6


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Assign each row to a shard and add that shard's columns from ``build_shard_directory``.

    The hash key is ``doc_id`` and ``text``, including nulls, so rows that share only a text are
    distributed normally, while duplicate rows are co-located. Row size is the text's length in
    UTF-8 bytes, or 0 for null. A shard of exactly ``max_bytes`` is not split. Directory columns
    overwrite input columns of the same name, and empty input produces no shards.
    """
    directory = build_shard_directory(docs, max_bytes)
    # Join on the minimum-depth hash prefix, then pick each row's shard from the few candidates.
    min_depth = directory.agg(F.min("shard_depth")).first()[0] or 0
    temp_col = get_temp_column_name(docs)
    join_key = _shift_right(col("shard_id"), col("shard_depth") - min_depth).alias(
        f"{temp_col}page"
    )
    shard_lookup = directory.groupBy(join_key).agg(
        collect_list(struct(*directory.columns)).alias(temp_col)
    )

    row_hash = col(f"{temp_col}code")
    hashed_docs = docs.withColumn(f"{temp_col}code", _deepest_bucket_id())
    joined = hashed_docs.join(
        broadcast_if_small(shard_lookup),
        _bucket_at_depth(row_hash, min_depth) == col(f"{temp_col}page"),
    )
    matches = F.filter(
        temp_col,
        lambda shard: _bucket_at_depth(row_hash, shard["shard_depth"])
        == shard["shard_id"],
    )
    return flatten_struct(
        joined.withColumn(temp_col, matches[0]).drop(
            f"{temp_col}code", f"{temp_col}page"
        ),
        temp_col,
    )


def build_shard_directory(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return one row per non-empty leaf bucket.

    The columns are ``shard_id``, ``shard_depth`` (prefix length in bits), ``shard_rows``,
    ``shard_bytes`` and ``oversized``. A shard is oversized only if no hash bit can split it: it
    holds a single text that exceeds the limit, or duplicates of one row.
    """
    row_bytes = coalesce(octet_length("text"), lit(0))
    pending = checkpointed(
        docs.select(_deepest_bucket_id().alias("code"), row_bytes.alias("bytes"))
    )
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    min_depth = 0
    max_depth = (total_bytes // max_bytes).bit_length() + _LOOKAHEAD_LEVELS
    shards = []
    while True:
        buckets = checkpointed(
            _buckets(pending, min_depth, min(max_depth, HASH_BITS), max_bytes)
        )
        split_buckets = buckets.filter("splits")
        parents = split_buckets.select(col("shard_id").alias("parent"))
        unsplit_buckets = buckets.filter(~col("splits")).drop("splits")
        shards.append(unsplit_buckets.filter(col("shard_depth") == min_depth))
        shards.append(
            unsplit_buckets.join(
                parents, shiftright("shard_id", 1) == col("parent"), "semi"
            )
        )

        frontier = split_buckets.filter(col("shard_depth") == max_depth).select(
            "shard_id"
        )
        if frontier.isEmpty():
            return checkpointed(reduce(DataFrame.unionByName, shards))
        join_condition = _bucket_at_depth(col("code"), max_depth) == col("shard_id")
        pending = checkpointed(
            pending.join(broadcast_if_small(frontier), join_condition, "semi")
        )
        min_depth = max_depth + 1
        max_depth = max_depth + 2 * _LOOKAHEAD_LEVELS


def repartition_by_shard(sharded_docs: DataFrame) -> DataFrame:
    """Repartition ``assign_shards`` output so each shard is in one partition, sorted by doc ID."""
    num_partitions = int(
        sharded_docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Shard IDs are nearly consecutive, so modulo partitioning causes less skew than hashing.
    repartitioned = sharded_docs.repartitionById(
        num_partitions, (col("shard_id") % num_partitions).cast("int")
    )
    return repartitioned.sortWithinPartitions("shard_id", "doc_id")


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> None:
    """Write one Parquet file per shard under ``path/shard_id=N``. ``path`` must not exist yet."""
    repartition_by_shard(assign_shards(docs, max_bytes)).write.partitionBy(
        "shard_id"
    ).parquet(path)


def _buckets(
    entries: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate bucket statistics at ``max_depth`` and roll them up through ``min_depth``."""
    deepest_stats = entries.groupBy(_bucket_at_depth(col("code"), max_depth)).agg(
        count("*").alias("rows"),
        F.sum("bytes").alias("bytes"),
        F.min("code").alias("low"),
        F.max("code").alias("high"),
    )
    stats_by_depth = deepest_stats.withColumn(
        "shard_depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    bucket_id = _bucket_at_depth(col("low"), col("shard_depth")).alias("shard_id")
    is_oversized = F.sum("bytes") > max_bytes
    return stats_by_depth.groupBy(bucket_id, "shard_depth").agg(
        F.sum("rows").alias("shard_rows"),
        F.sum("bytes").alias("shard_bytes"),
        is_oversized.alias("oversized"),
        (is_oversized & (F.min("low") < F.max("high"))).alias("splits"),
    )


def _deepest_bucket_id() -> Column:
    """Return the row's bucket ID at the maximum depth."""
    hash_prefix = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - HASH_BITS)
    return hash_prefix.bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(row_hash: Column, depth: Column | int) -> Column:
    return _shift_right(row_hash, lit(HASH_BITS) - depth)


def _shift_right(value: Column, num_bits: Column) -> Column:
    return call_function("shiftright", value, num_bits)
