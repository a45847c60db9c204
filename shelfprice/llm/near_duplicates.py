"""Near-duplicate detection using MinHash LSH, with odd sketches to filter the candidates.

1. Compute a fingerprint, LSH band keys and an odd sketch for every text in a single scan.
2. Deduplicate texts with identical shingle sets, using the smallest id as the representative.
3. Compare the odd sketches of representatives that share a bucket. Likely matches form candidate
   clusters, each a union of true near-duplicate groups.
4. Re-read only the texts in those clusters and verify matches against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    octet_length,
    struct,
)

from shelfprice.llm.batches import (
    apply_text_udf,
    matrix_to_list_array,
    to_struct_array,
    sanitize_text,
)
from shelfprice.llm.components import connected_components
from shelfprice.llm.frames import filter_by_ids
from shelfprice.llm.linking import link_groups
from shelfprice.llm.sketches import (
    NUM_PERMUTATIONS,
    compute_band_keys,
    min_matching_samples,
    compute_minhashes,
    max_hamming_distance,
    compute_odd_sketches,
    compute_shingle_sets,
)
from shelfprice.operators.joins import lookup_join
from shelfprice.session import checkpointed

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, bands array<long>, sketch binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH search parameters.

    Two texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. With the default bands, the false negative rate is about four in a million
    at exactly 75% similarity and five in a billion at 80%. Every match is verified on the full sets.

    A task compares at most two blocks, each of about ``block_rows`` rows or ``block_bytes`` of text.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_size: int = 5
    block_rows: int = 1024
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.bands * self.band_size > NUM_PERMUTATIONS:
            raise ValueError(
                f"the bands need more than the {NUM_PERMUTATIONS} MinHash samples"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    for the document with that id.

    Words are split on ASCII whitespace with A to Z lowercased, and shingles are compared by 64-bit
    hash. The threshold is inclusive. Null or blank texts never match. Rows that share an id count
    as one document, which can match through any of its texts and reports its largest shingle count.
    Rows with a null id and all other columns are ignored. Empty input gives an empty result.
    """
    return _assign_components(docs, similarity).drop("n_rows")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per group from ``find_near_duplicate_groups``, preserving the input columns.

    The row with the smallest id is kept, with ties broken by ascending text. Rows with a null id
    cannot be linked and are always kept.
    """
    duplicates = checkpointed(
        _assign_components(docs, similarity).filter("NOT kept OR n_rows > 1")
    )
    unique_docs = filter_by_ids(docs, "doc_id", duplicates, "left_anti")
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    first_row = min_by(struct("*"), struct("text")).alias("first")
    deduplicated = (
        filter_by_ids(docs, "doc_id", repeated_ids).groupBy("doc_id").agg(first_row)
    )
    return unique_docs.union(deduplicated.select("first.*"))


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("id"), sanitize_text().alias("text")
    )
    sketch_col = apply_text_udf(
        partial(_compute_sketches, similarity), _SKETCH_SCHEMA
    ).alias("found")
    sketched = checkpointed(texts.select("id", sketch_col).select("id", "found.*"))

    by_fingerprint = sketched.filter(col("n_shingles") > 0).groupBy("fingerprint")
    sketch_aggs = (first(name).alias(name) for name in ("bands", "sketch"))
    distinct_sets = checkpointed(
        by_fingerprint.agg(F.min("id").alias("id"), *sketch_aggs)
    )
    sketches = distinct_sets.select("id", "sketch")
    clusters = _find_candidate_clusters(
        _buckets(distinct_sets, texts, similarity), sketches, similarity
    )
    roots = _verify_clusters(clusters, texts, sketches, similarity)

    representatives = distinct_sets.select(
        "fingerprint", col("id").alias("representative")
    )
    members = sketched.join(representatives, "fingerprint", "left").select(
        "id", "n_shingles", coalesce("representative", "id").alias("root")
    )
    doc_stats = checkpointed(
        members.groupBy("id").agg(
            F.max("n_shingles").alias("n_shingles"),
            count("*").alias("n_rows"),
            F.min("root").alias("representative"),
            (F.min("root") < F.max("root")).alias("several_classes"),
        )
    )
    multi_root_docs = doc_stats.filter("several_classes")
    if not multi_root_docs.isEmpty():
        edges = members.join(multi_root_docs, "id", "left_semi").select("id", "root")
        roots = connected_components(roots.unionByName(edges))

    component_id = coalesce("root", "representative")
    return doc_stats.join(
        roots.toDF("representative", "root"), "representative", "left"
    ).select(
        col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        (col("id") == component_id).alias("kept"),
        "n_rows",
    )


def _buckets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return LSH bucket memberships as ``group`` and ``id``, reducing skew in oversized buckets.

    Boilerplate shared by much of the corpus puts unrelated texts in the same band bucket. Similar
    texts agree on most of their MinHash samples, so a text with too few frequent samples to match
    on those alone must share a rare sample with each of its matches. Such texts are bucketed by
    their rare samples instead. Only texts made mostly of frequent shingles stay in oversized buckets.
    """
    is_oversized = col("size") > similarity.block_rows
    band_buckets = _find_shared_keys(distinct_sets, "bands")
    oversized_buckets = band_buckets.filter(is_oversized)
    if oversized_buckets.isEmpty():
        return band_buckets

    signature = apply_text_udf(
        partial(_compute_signatures, similarity), "array<long>"
    ).alias("samples")
    skewed_texts = filter_by_ids(texts, "id", oversized_buckets)
    sample_buckets = _find_shared_keys(
        checkpointed(skewed_texts.select("id", signature).distinct()), "samples"
    )
    frequent_counts = sample_buckets.filter(is_oversized).groupBy("id").count()
    mostly_frequent = col("count") >= min_matching_samples(similarity.percent / 100)
    pruned = (
        band_buckets.join(frequent_counts, "id", "left")
        .filter(~is_oversized | mostly_frequent)
        .drop("count")
    )
    return pruned.unionByName(sample_buckets.filter(~is_oversized))


def _find_shared_keys(df: DataFrame, keys_col: str) -> DataFrame:
    """Explode ``keys_col`` and return each repeated key as ``group``, with ``id`` and group ``size``."""
    members = df.select(explode(keys_col).alias("group"), "id")
    sizes = members.groupBy("group").agg(count("*").alias("size"))
    return checkpointed(
        lookup_join(members, sizes.filter(col("size") > 1), ["group"], "inner")
    )


def _find_candidate_clusters(
    buckets: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster texts that share a bucket and have similar odd sketches, returning ``id`` and ``group``."""
    members = buckets.select("group", "id", lit(1).cast("long").alias("weight"))
    matcher = partial(
        _make_sketch_matcher, max_hamming_distance(similarity.percent / 100)
    )
    edges = link_groups(members, sketches, matcher, similarity.block_rows)
    endpoints = explode(array("id", "root")).alias("id")
    return (
        connected_components(edges)
        .select(endpoints, col("root").alias("group"))
        .distinct()
    )


def _verify_clusters(
    clusters: DataFrame,
    texts: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning ``id`` and its component ``root``."""
    candidates = checkpointed(filter_by_ids(texts, "id", clusters).distinct())
    min_weight = lit(similarity.block_bytes // similarity.block_rows)
    weight = greatest(octet_length("text"), min_weight).cast("long")
    members = candidates.select("id", weight.alias("weight")).join(clusters, "id")
    payloads = candidates.join(sketches, "id")
    matcher = partial(
        _make_jaccard_matcher,
        similarity,
        max_hamming_distance(similarity.percent / 100),
    )
    return connected_components(
        link_groups(members, payloads, matcher, similarity.block_bytes)
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.StructArray:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    signatures = compute_minhashes(shingle_sets)
    return to_struct_array(
        n_shingles=np.array([len(shingles) for shingles in shingle_sets], np.int64),
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        bands=matrix_to_list_array(
            compute_band_keys(signatures, similarity.bands, similarity.band_size)
        ),
        sketch=pa.array(
            [row.tobytes() for row in compute_odd_sketches(signatures)], pa.binary()
        ),
    )


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    signatures = compute_minhashes(
        compute_shingle_sets(texts, similarity.shingle_words)
    )
    return matrix_to_list_array(signatures.astype(np.int64))


def _make_sketch_matcher(
    most_bits: int, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    packed = b"".join(tile["sketch"].to_numpy(zero_copy_only=False))
    sketches = np.frombuffer(packed, np.uint64).reshape(len(tile), -1)

    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        return (
            np.bitwise_count(sketches[other_rows] ^ sketches[row]).sum(axis=1)
            <= most_bits
        )

    return is_similar


def _make_jaccard_matcher(
    similarity: SimilarityConfig, most_bits: int, tile: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketch_matcher = _make_sketch_matcher(most_bits, tile)
    shingle_sets = compute_shingle_sets(tile["text"], similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    shingle_ids = np.split(encoded.indices.to_numpy(), np.cumsum(sizes[:-1]))
    last_seen_row = np.full(len(encoded.dictionary), -1, np.int32)

    def is_similar(row: int, other_rows: np.ndarray) -> np.ndarray:
        is_match = sketch_matcher(row, other_rows) & (sizes[other_rows] > 0)
        if len(candidates := other_rows[is_match]):
            last_seen_row[shingle_ids[row]] = row
            is_shared = (
                last_seen_row[
                    np.concatenate([shingle_ids[other] for other in candidates])
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates]
            )
            union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
            is_match[is_match] = (
                100 * intersection_sizes >= similarity.percent * union_sizes
            )
        return is_match

    return is_similar
