"""Benchmark decontamination: detect and drop training documents containing benchmark passages.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
benchmark suffix is looked up by binary search, and each occurrence of its leading n-gram is
extended to the longest exact match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    greatest,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
)

from shelfprice.llm.batches import (
    to_list_array,
    apply_text_udf,
    chunk_by_size,
    to_struct_array,
    sanitize_text,
)
from shelfprice.llm.frames import flatten_struct, get_temp_column_name
from shelfprice.llm.suffixes import (
    ABSENT,
    append_sentinels,
    common_prefix_lengths,
    find_ranges,
    locate_positions,
    build_suffix_array,
)
from shelfprice.llm.words import ALPHANUMERIC, split_words
from shelfprice.operators.joins import lookup_join
from shelfprice.session import checkpointed

NGRAM_SIZE = 10
SHARD_BYTES = 2 << 20
BLOCK_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20
_MATCH_RESULT_SCHEMA = """
    n_words long,
    matches array<struct<start: long, length: long, item_id: string, item_start: long>>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate documents with the passages they share with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    spans at least ``window`` words, or an entire shorter item. Adds these columns:

    * ``n_words``: the document's word count;
    * ``matches``: all maximal matches, with ``start`` and ``length`` in document words,
      ``item_id`` as a string, and ``item_start``;
    * ``n_hit``: the number of words covered by any match;
    * ``item_ids``: the distinct ids of the matching items, sorted.

    Null and empty texts have no words and never match, on either side. Items with a null id match
    but are omitted from ``item_ids``, and duplicate items count once. Each document is searched
    independently, including duplicates. Input columns with these names are overwritten.

    The benchmark is broadcast in blocks of at most ``block_bytes``, or one oversized item. With a
    single block, no text is shuffled. Each additional block rescans the corpus and checkpoints
    only its matches, which are all joined back to the documents in a single join.
    """
    temp_col = get_temp_column_name(docs)
    annotated_df = flatten_struct(
        _with_benchmark_matches(docs, temp_col, benchmark, window, block_bytes),
        temp_col,
    )
    item_ids = array_distinct(array_compact(col("matches.item_id")))
    return annotated_df.withColumns(
        {"n_hit": _count_covered_words("matches"), "item_ids": sort_array(item_ids)}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents that ``find_contamination`` would match, leaving the columns unchanged."""
    temp_col = get_temp_column_name(docs)
    annotated_df = _with_benchmark_matches(
        docs, temp_col, benchmark, window, block_bytes
    )
    return annotated_df.filter(size(col(temp_col)["matches"]) == 0).drop(temp_col)


def _with_benchmark_matches(
    docs: DataFrame, name: str, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    match_exprs = (
        _match_benchmark_block(docs.sparkSession, items, window) for items in blocks
    )
    annotated_df = docs.withColumn(name, next(match_exprs))
    matches = col(name)["matches"]

    join_key = f"{name}key"
    extra_col = f"{name}more"
    text_hash = sha2(sanitize_text(), 256)
    block_dfs = (
        docs.select(text_hash.alias(join_key), expr["matches"].alias(extra_col))
        for expr in match_exprs
    )
    # Checkpoint each pass separately so a task never holds several blocks in memory at once.
    match_dfs = [
        checkpointed(df.filter(size(extra_col) > 0).dropDuplicates([join_key]))
        for df in block_dfs
    ]
    if match_dfs:
        merged_matches = flatten(collect_list(extra_col)).alias(extra_col)
        matches_by_text = (
            reduce(DataFrame.union, match_dfs).groupBy(join_key).agg(merged_matches)
        )
        annotated_df = lookup_join(
            annotated_df.withColumn(join_key, text_hash), matches_by_text, [join_key]
        )
        matches = concat(matches, coalesce(extra_col, array()))
    sorted_result = col(name).withField("matches", sort_array(matches))
    return annotated_df.withColumn(name, sorted_result).drop(join_key, extra_col)


def _match_benchmark_block(
    spark: SparkSession, items: list[Row], window: int
) -> Column:
    block = spark.sparkContext.broadcast(_build_suffix_index(items, window))
    return apply_text_udf(
        partial(_search_shard, block), _MATCH_RESULT_SCHEMA, SHARD_BYTES
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[Row]]:
    """Yield distinct items in size-bounded blocks, or one empty block if there are no items."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    sized_items = items.distinct().withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text"))
    )
    block, current_bytes = [], 0
    for item in sized_items.toLocalIterator(prefetchPartitions=True):
        if block and current_bytes + item.size > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append(item)
        current_bytes += item.size
    yield block


def _build_suffix_index(items: list[Row], window: int) -> dict:
    """Tokenize the items and index suffixes long enough to match, sorted by their leading words."""
    words = split_words(
        pa.array([item.text for item in items], pa.string()), ALPHANUMERIC, True
    )
    item_indices = words.owners
    positions = np.arange(len(words.ids))
    min_lengths = np.minimum(words.counts, window)[item_indices]
    valid_positions = np.flatnonzero(
        positions + min_lengths <= words.bounds[item_indices + 1]
    )
    starts = valid_positions + item_indices[valid_positions]
    ids, offsets = append_sentinels(words.ids, words.bounds)
    order = np.lexsort((ids[starts + 1], ids[starts]))
    return {
        "item_ids": pa.array([item.item_id for item in items], pa.string()),
        "vocabulary": words.vocabulary,
        "ids": np.maximum(ids, ABSENT),
        "bounds": offsets,
        "starts": starts[order],
        "needed": min_lengths[valid_positions[order]],
    }


def _align_vocabulary(known: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its index in ``known``; out-of-vocabulary words get unique higher ids."""
    aligned_ids = len(known) + np.arange(len(vocabulary))
    vocab_indices = pc.index_in(known, vocabulary).fill_null(ABSENT).to_numpy()
    shared_ids = np.flatnonzero(vocab_indices != ABSENT)
    aligned_ids[vocab_indices[shared_ids]] = shared_ids
    return aligned_ids


def _search_shard(block: Broadcast, texts: pa.Array) -> pa.StructArray:
    index, patterns = block.value, block.value["ids"]
    words = split_words(texts, ALPHANUMERIC, lower=True)
    aligned_ids = _align_vocabulary(index["vocabulary"], words.vocabulary)
    symbols, offsets = append_sentinels(aligned_ids[words.ids], words.bounds)
    suffix_array = build_suffix_array(symbols)
    low, high = find_ranges(
        symbols, suffix_array, patterns, index["starts"], index["needed"]
    )

    matches = []
    for chunk in chunk_by_size(high - low, _OCCURRENCE_BATCH_SIZE):
        counts = high[chunk] - low[chunk]
        item_pos = np.repeat(index["starts"][chunk], counts)
        doc_pos = suffix_array[
            np.repeat(high[chunk] - np.cumsum(counts), counts)
            + np.arange(len(item_pos))
        ]
        # Skip occurrences that continue an earlier one, since its match already covers them.
        is_match_start = symbols[doc_pos - 1] != patterns[item_pos - 1]
        doc_pos = doc_pos[is_match_start]
        item_pos = item_pos[is_match_start]
        matches.append(
            np.stack(
                [
                    doc_pos,
                    item_pos,
                    common_prefix_lengths(symbols, doc_pos, patterns, item_pos),
                ]
            )
        )
    all_matches = np.hstack(matches)
    doc_pos, item_pos, lengths = all_matches[:, np.argsort(all_matches[0])]

    doc_indices, starts = locate_positions(doc_pos, offsets)
    item_indices, item_starts = locate_positions(item_pos, index["bounds"])
    match_structs = to_struct_array(
        start=starts,
        length=lengths,
        item_id=index["item_ids"].take(item_indices),
        item_start=item_starts,
    )
    return to_struct_array(
        n_words=words.counts,
        matches=to_list_array(doc_indices, len(texts), match_structs),
    )


def _count_covered_words(matches: str) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by ``start``."""

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        new_words = max_end - greatest(acc["reach"], match["start"])
        return struct(max_end.alias("reach"), (acc["words"] + new_words).alias("words"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("reach"), zero.alias("words")), merge_match
    )["words"]
