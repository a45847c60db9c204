"""Link similar members within arbitrarily large groups while keeping task size bounded.

A group that fits in one block is processed by a single task, which returns a spanning forest
instead of all pairs. Larger groups are hash-partitioned into blocks, with a few anchor members
replicated to every block, so a large duplicate cluster collapses into one *core* component in a
single linear pass. Only non-core members are then compared with the group's other blocks, one
block pair per task. No pair that could merge two components is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfprice.llm.batches import iter_sorted_groups
from shelfprice.operators.joins import lookup_join
from shelfprice.session import checkpointed

# Takes a tile (a block or block pair) and returns a function flagging candidates similar to a row.
Matcher = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 8
_TILES_PER_BATCH = 256
_TILE_KEYS = ["group", "low", "high"]
_PASSTHROUGH_COLUMNS = ["group", "id", "weight", "unsettled"]


def link_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges (``id``, ``root``) with the same components as all within-group similar pairs.

    ``members`` has integer columns ``group``, ``id`` and ``weight``; each block has a total weight
    of about ``block_weight``. ``payloads`` holds the columns ``matcher`` reads, keyed by ``id``.
    """
    block_components = checkpointed(
        _compute_tile_components(
            _build_anchored_blocks(members, block_weight), payloads, matcher
        )
    )
    edges = block_components.select("id", "root")
    unresolved = block_components.filter("unsettled")
    if unresolved.isEmpty():
        return edges
    cross_block_components = _compute_tile_components(
        _build_block_pairs(unresolved, block_weight), payloads, matcher
    )
    return edges.unionByName(cross_block_components.select("id", "root"))


def _build_anchored_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each member to a block of its group and replicate the anchors to every block."""
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    members_with_stats = lookup_join(
        members, group_stats.filter(col("size") > 1), ["group"], "inner"
    )
    n_blocks = least("blocks", "size")
    primary_block = _hash_bucket("block", n_blocks)
    is_anchor = (n_blocks > 1) & (_hash_bucket("anchor", col("size")) < _NUM_ANCHORS)
    target_blocks = when(is_anchor, sequence(lit(0), n_blocks - 1)).otherwise(
        array(primary_block)
    )
    return members_with_stats.withColumn("block", explode(target_blocks)).select(
        "group",
        "id",
        "weight",
        "block",
        col("block").alias("low"),
        col("block").alias("high"),
        col("id").alias("root"),
        is_anchor.alias("leads"),
        ((n_blocks > 1) & (col("block") == primary_block)).alias("unsettled"),
    )


def _build_block_pairs(members: DataFrame, block_weight: int) -> DataFrame:
    """Pair each block of non-core members with itself and every other block in its group."""
    component_weights = members.groupBy("group", "root").agg(
        F.sum("weight").alias("weight")
    )
    cores = component_weights.groupBy("group").agg(
        F.max(struct("weight", "root"))["root"].alias("core"),
        ceil(F.max("weight") / block_weight).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("outer"),
    )
    n_core_blocks = col("inner")
    n_other_blocks = col("outer")
    in_core = col("root") == col("core")
    block = when(
        in_core, n_other_blocks + _hash_bucket("core", n_core_blocks)
    ).otherwise(_hash_bucket("rest", n_other_blocks))
    target_blocks = sequence(
        lit(0),
        when(in_core, n_other_blocks).otherwise(n_other_blocks + n_core_blocks) - 1,
    )
    block_pairs = lookup_join(
        members, cores.filter(n_other_blocks > 0), ["group"], "inner"
    ).select(
        *_PASSTHROUGH_COLUMNS,
        "root",
        in_core.alias("leads"),
        block.alias("block"),
        explode(target_blocks),
    )
    pair_keys = {"low": least("block", "col"), "high": greatest("block", "col")}
    return block_pairs.withColumns(pair_keys).drop("col")


def _hash_bucket(salt: str, n_buckets: Column) -> Column:
    return pmod(xxhash64(lit(salt), "id"), n_buckets)


def _compute_tile_components(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Find connected components per tile, setting ``root`` to each component's first row ID."""
    partitioned_tiles = tiles.join(payloads, "id").repartition(*_TILE_KEYS)
    sorted_tiles = partitioned_tiles.sortWithinPartitions(
        *_TILE_KEYS, desc("leads"), "id"
    )
    schema = "group long, id long, weight long, unsettled boolean, root long"
    return sorted_tiles.mapInArrow(partial(_connect_tiles, matcher), schema)


def _connect_tiles(
    matcher: Matcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def process_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        # Copy the columns so the batch holding the payloads can be freed.
        passthrough = (
            tile[name].to_numpy(zero_copy_only=False, writable=True)
            for name in _PASSTHROUGH_COLUMNS
        )
        return [*passthrough, _find_tile_roots(tile, matcher)]

    results = map(process_tile, iter_sorted_groups(batches, _TILE_KEYS))
    while chunk := list(islice(results, _TILES_PER_BATCH)):
        yield pa.record_batch(
            list(map(np.concatenate, zip(*chunk))), [*_PASSTHROUGH_COLUMNS, "root"]
        )


def _find_tile_roots(tile: pa.RecordBatch, matcher: Matcher) -> np.ndarray:
    """Merge components and return each row's root ID, skipping pairs already connected."""
    first_row_by_root: dict[int, int] = {}
    initial_roots = tile["root"].to_numpy().tolist()
    labels = np.array(
        [
            first_row_by_root.setdefault(root, row)
            for row, root in enumerate(initial_roots)
        ]
    )
    blocks = tile["block"].to_numpy()
    # In a two-block tile, compare only across blocks; other tiles handle within-block pairs.
    sides = np.arange(len(tile)) if (blocks == blocks[0]).all() else blocks
    is_similar = matcher(tile)
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(
            (labels[row:] != labels[row]) & (sides[row:] != sides[row])
        )
        if len(candidates) and len(matches := candidates[is_similar(row, candidates)]):
            merge_mask = np.zeros(len(tile), bool)
            merge_mask[labels[matches]] = merge_mask[labels[row]] = True
            labels[merge_mask[labels]] = merge_mask.argmax()
            if not labels.any():
                break
    return tile["id"].to_numpy()[labels]
