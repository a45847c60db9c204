import random
import re
from collections import defaultdict

from pyspark.sql.functions import input_file_name, octet_length, xxhash64

from shelfprice.llm.sharding import assign_shards, write_shards
from tests.llm.texts import documents
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)


def compute_expected_prefixes(rows, max_bytes, prefix=""):
    """Map each doc_id to its hash prefix by recursively splitting oversized buckets."""
    if sum(row["size"] for row in rows) <= max_bytes or len(rows) == 1:
        return {row["doc_id"]: prefix for row in rows}
    buckets = defaultdict(list)
    for row in rows:
        buckets[f"{row['hash'] % 2**64:064b}"[: len(prefix) + 1]].append(row)
    mappings = (
        compute_expected_prefixes(bucket, max_bytes, child_prefix)
        for child_prefix, bucket in buckets.items()
    )
    return {
        doc_id: doc_prefix
        for mapping in mappings
        for doc_id, doc_prefix in mapping.items()
    }


def test_only_oversized_buckets_are_split(spark):
    rng = random.Random(5)
    texts = ["é" * rng.choice([0, 0, 0, 0, 0, 0, 1, 1, 9]) for _ in range(3000)] + [
        "x" * 2001
    ]
    docs = documents(spark, texts).withColumns(
        {"hash": xxhash64("doc_id", "text"), "size": octet_length("text")}
    )
    rows = collect_records(assign_shards(docs, 2000))
    prefixes = {row["doc_id"]: f"{row['shard_id']:b}"[1:] for row in rows}
    assert prefixes == compute_expected_prefixes(rows, 2000)
    bytes_by_shard = defaultdict(int)
    for row in rows:
        bytes_by_shard[row["shard_id"]] += row["size"]
    assert all(row["shard_bytes"] == bytes_by_shard[row["shard_id"]] for row in rows)
    assert [(row["doc_id"], row["shard_rows"]) for row in rows if row["oversized"]] == [
        (3000, 1)
    ]


def test_corpus_at_exact_byte_limit_fits_in_one_shard(spark):
    assert collect_sorted_column(
        assign_shards(documents(spark, ["ab", "cd"]), 4), "shard_id"
    ) == [1, 1]


def test_distributes_duplicate_texts_and_writes_one_file_per_shard(
    spark, tmp_path, capsys
):
    docs = documents(spark, ["same text"] * 300)
    write_shards(docs, str(tmp_path / "shards"), 400)
    shards = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_frames(shards.select(docs.columns), docs)
    rows_per_file = collect_by_key(
        shards.groupBy(input_file_name().alias("file")).count(), "file", "count"
    )
    assert (
        len(rows_per_file) == len(set(collect_sorted_column(shards, "shard_id")))
        and 9 * max(rows_per_file.values()) <= 400
    )
    assign_shards(docs, 400).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, 800)
    assert collect_sorted_column(sharded.where("oversized"), "doc_id") == [-6, 4, 5, 5]
    shard_columns = [
        "shard_id",
        "shard_depth",
        "shard_rows",
        "shard_bytes",
        "oversized",
    ]
    assert_same_frames(sharded.drop(*shard_columns), odd_docs.drop("shard_id"))
    assert assign_shards(no_docs).collect() == []
