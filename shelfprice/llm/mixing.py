"""Sample a corpus to target mixture weights using hierarchical token budgets.

Each level of the tree is a column, usually domain, language and source. A node splits its budget
among its children by weight. A child's shortfall is redistributed to its siblings, and only the
shortfall of a whole subtree propagates upwards. Each leaf then fills its budget from a prefix of
its stream: a sequence of epochs, each a different seeded permutation of the leaf's documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfprice.llm.frames import broadcast_if_small, uniform, get_temp_column_name
from shelfprice.session import checkpointed

WILDCARD = "*"
UNKNOWN = "unknown"

_WORD_PATTERN = r"\S+"


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling weights and token budget for a mixture.

    ``weights`` maps a node's path, such as ``("web", "en")``, to its weight among its siblings.
    ``WILDCARD`` in a path matches any label, the last matching entry takes precedence, and
    unmatched nodes default to 1. A weight of 0 excludes the node's entire subtree.

    ``total_tokens`` defaults to the size of the corpus. No leaf is read more than ``max_epochs``
    times, so fewer tokens are sampled if the corpus is too small to reach the total.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min([self.max_epochs, self.total_tokens or 0, *self.weights.values()]) < 0:
            raise ValueError(
                "weights, total_tokens and max_epochs must not be negative"
            )


def plan_mixture(
    docs: DataFrame,
    levels: Sequence[Column],
    mixture: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return a plan with one row per sampled document and epoch, without shuffling text.

    The columns are ``doc_id``, ``leaf`` (one label per level), zero-based ``epoch``, ``n_tokens``,
    ``token_offset`` in the leaf's stream, ``leaf_budget`` and ``tokens_used``. ``tokens_used`` is
    less than ``n_tokens`` only for a leaf's last document, and sums to exactly the leaf's budget.

    ``token_count`` defaults to the word count. Null labels become ``UNKNOWN``, and documents
    without tokens are never sampled. Rows with the same ID (including null), text and leaf are
    sampled together and planned as one row with their tokens summed. Rounding remainders among tied
    siblings are assigned by label order. Other columns are ignored, and empty input produces an
    empty plan.
    """
    return _plan_samples(docs, levels, mixture, token_count).drop("digest")


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Column],
    mixture: MixtureConfig,
    token_count: Column | None = None,
) -> DataFrame:
    """Return each input row, unchanged, once per epoch in which ``plan_mixture`` samples it.

    Each leaf samples a prefix of its stream, so rows only need to be joined to a per-leaf cutoff.
    Text is not shuffled unless there are too many leaves to broadcast.
    """
    temp_col = get_temp_column_name(docs)
    seed = mixture.seed
    by_leaf = _plan_samples(docs, levels, mixture, token_count).groupBy(
        col("leaf").alias(f"{temp_col}leaf")
    )
    cutoffs = by_leaf.agg(
        F.max(_stream_sort_key(seed, col("epoch"), col("digest"))).alias(temp_col)
    )

    eligible_docs = docs.filter(
        col("text").rlike(_WORD_PATTERN) if token_count is None else token_count > 0
    )
    joined = eligible_docs.join(
        broadcast_if_small(cutoffs), _leaf_path(levels) == col(f"{temp_col}leaf")
    )
    last_epoch = col(temp_col)["epoch"]
    in_last_epoch = _stream_sort_key(seed, last_epoch, _content_hash(levels)) <= col(
        temp_col
    )
    copies = array_repeat(lit(0), last_epoch + in_last_epoch.cast("int"))
    return joined.withColumn(temp_col, explode(copies)).drop(
        temp_col, f"{temp_col}leaf"
    )


def allocate_leaf_budgets(
    leaves: DataFrame, depth: int, mixture: MixtureConfig
) -> DataFrame:
    """Add ``leaf_budget`` to the (``leaf``, ``supply``) rows, dropping leaves with no budget."""
    total_tokens = mixture.total_tokens
    if total_tokens is None:
        total_tokens = leaves.agg(F.sum("supply")).first()[0] or 0
    eligible_leaves = leaves
    for level in range(1, depth + 1):
        eligible_leaves = eligible_leaves.filter(
            _resolve_weight(mixture, col("leaf"), level) > 0
        )
    capacity = F.sum(floor(col("supply") * mixture.max_epochs)).alias("capacity")

    budgets = None
    for level in range(1, depth + 1):
        nodes = eligible_leaves.groupBy(F.slice("leaf", 1, level).alias("node")).agg(
            capacity
        )
        nodes = nodes.withColumn("parent", F.slice("node", 1, level - 1))
        if budgets is None:
            nodes_with_pool = nodes.withColumn("pool", lit(total_tokens).cast("long"))
        else:
            nodes_with_pool = nodes.join(budgets.toDF("parent", "pool"), "parent")
        budgets = _allocate_by_weight(
            nodes_with_pool.withColumn(
                "weight", _resolve_weight(mixture, col("node"), level)
            )
        )
    return leaves.join(budgets.toDF("leaf", "leaf_budget"), "leaf").filter(
        "leaf_budget > 0"
    )


def _resolve_weight(mixture: MixtureConfig, path: Column, level: int) -> Column:
    weight = lit(1.0)
    for labels, value in mixture.weights.items():
        if len(labels) == level:
            matches = lit(True)
            for index, label in enumerate(labels):
                matches &= lit(label == WILDCARD) | (path[index] == label)
            weight = when(matches, float(value)).otherwise(weight)
    return weight


def _allocate_by_weight(nodes: DataFrame) -> DataFrame:
    """Split each parent's ``pool`` by weight, capping children at ``capacity`` (water-filling)."""
    capacity = col("capacity")
    weight = col("weight")
    pool = col("pool")
    saturation_order = Window.partitionBy("parent").orderBy(capacity / weight, "node")
    cumulative_window = saturation_order.rowsBetween(Window.unboundedPreceding, 0)
    sibling_window = saturation_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A child is saturated if the pool covers its capacity and that of all preceding siblings,
    # while giving the remaining siblings the same number of tokens per unit of weight.
    remaining_weight = F.sum(weight).over(sibling_window) - F.sum(weight).over(
        cumulative_window
    )
    is_saturated = (
        F.sum(capacity).over(cumulative_window) + remaining_weight * capacity / weight
        <= pool
    )
    unsaturated_weight = when(col("full"), 0.0).otherwise(weight)
    remaining_pool = pool - F.sum(when(col("full"), capacity).otherwise(0)).over(
        sibling_window
    )
    cumulative_fraction = try_divide(
        F.sum(unsaturated_weight).over(cumulative_window),
        F.sum(unsaturated_weight).over(sibling_window),
    )
    allocations = nodes.withColumn("full", is_saturated).withColumns(
        {"left": remaining_pool, "part": cumulative_fraction}
    )
    # Round the running total rather than each share so no tokens are lost to rounding.
    cumulative_tokens = F.round(col("left") * col("part")).cast("long")
    share = cumulative_tokens - lag(cumulative_tokens, 1, 0).over(saturation_order)
    budget = when(col("full"), capacity).otherwise(least(share, capacity))
    return allocations.select("node", budget.alias("budget"))


def _plan_samples(
    docs: DataFrame,
    levels: Sequence[Column],
    mixture: MixtureConfig,
    token_count: Column | None,
) -> DataFrame:
    token_count = (
        regexp_count("text", lit(_WORD_PATTERN)) if token_count is None else token_count
    )
    row_tokens = docs.select(
        "doc_id",
        _content_hash(levels).alias("digest"),
        _leaf_path(levels).alias("leaf"),
        token_count.alias("n"),
    )
    # Filtering after the sum keeps the optimizer from counting every text's tokens twice.
    n_tokens = F.sum(greatest("n", lit(0))).alias("n_tokens")
    doc_tokens = row_tokens.groupBy("doc_id", "digest", "leaf").agg(n_tokens)
    doc_tokens = checkpointed(doc_tokens.filter(col("n_tokens") > 0))
    leaves = doc_tokens.groupBy("leaf").agg(
        F.sum("n_tokens").alias("supply"), ceil(sqrt(count("*"))).alias("slices")
    )
    budgets = allocate_leaf_budgets(checkpointed(leaves), len(levels), mixture)
    docs_with_budget = doc_tokens.join(broadcast_if_small(budgets), "leaf")

    epochs = sequence(lit(0), expr("(leaf_budget - 1) div supply").cast("int"))
    streams = _with_token_offsets(
        docs_with_budget.withColumn("epoch", explode(epochs)), mixture.seed
    )
    remaining_budget = col("leaf_budget") - col("token_offset")
    return streams.filter(remaining_budget > 0).select(
        *(
            "doc_id",
            "digest",
            "leaf",
            "epoch",
            "n_tokens",
            "token_offset",
            "leaf_budget",
        ),
        least("n_tokens", remaining_budget).alias("tokens_used"),
    )


def _with_token_offsets(df: DataFrame, seed: int) -> DataFrame:
    """Add ``token_offset``, the number of tokens preceding each row in its leaf's stream.

    The prefix sum over an epoch of n documents is computed in about sqrt(n) ordered slices. This
    limits window partitions to about sqrt(n) rows, even if one leaf holds most of the corpus.
    """
    random_key = _stream_sort_key(seed, col("epoch"), col("digest"))["place"]
    sliced = df.withColumns(
        {"place": random_key, "slice": floor(random_key * col("slices"))}
    )
    slice_keys = ["leaf", "epoch", "slice"]
    slice_totals = sliced.groupBy(*slice_keys).agg(F.sum("n_tokens").alias("n_tokens"))
    slice_starts = slice_totals.select(
        *slice_keys,
        _sum_preceding_tokens(["leaf", "epoch"], ["slice"]).alias("slice_start"),
    )
    offset_in_slice = _sum_preceding_tokens(slice_keys, ["place", "doc_id", "digest"])
    offset = col("epoch") * col("supply") + col("slice_start") + offset_in_slice
    return sliced.join(slice_starts, slice_keys).withColumn("token_offset", offset)


def _stream_sort_key(seed: int, epoch: Column, digest: Column) -> Column:
    """Build a struct sort key that orders a leaf's documents by epoch, then by seeded hash."""
    random_key = uniform(lit(seed), epoch, "doc_id", digest)
    return struct(
        epoch.alias("epoch"),
        random_key.alias("place"),
        "doc_id",
        digest.alias("digest"),
    )


def _sum_preceding_tokens(partition_cols: list[str], order_cols: list[str]) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum("n_tokens").over(window) - col("n_tokens")


def _leaf_path(levels: Sequence[Column]) -> Column:
    return array(*(coalesce(level.cast("string"), lit(UNKNOWN)) for level in levels))


def _content_hash(levels: Sequence[Column]) -> Column:
    return xxhash64("text", _leaf_path(levels))
