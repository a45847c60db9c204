import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from shelfprice.llm import near_duplicates, sketches
from shelfprice.llm.components import connected_components
from shelfprice.llm.linking import link_groups
from shelfprice.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.texts import documents, generate_text, words
from tests.support import assert_same_frames, collect_by_key, collect_sorted_column


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts):
    token_lists = (text.lower().split() for text in texts)
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        for tokens in token_lists
    ]
    edges = (
        (src, dst)
        for src, dst in combinations(range(len(texts)), 2)
        if 100 * len(shingle_sets[src] & shingle_sets[dst])
        >= 75 * len(shingle_sets[src] | shingle_sets[dst])
    )
    return find_connected_components(range(len(texts)), edges)


def test_groups_exceeding_block_size_match_brute_force(spark):
    def replace_random_words(tokens, num_edits):
        replacements = dict(
            zip(
                rng.sample(range(len(tokens)), num_edits),
                words(rng.random(), num_edits),
            )
        )
        return [replacements.get(i, word) for i, word in enumerate(tokens)]

    rng, chain = random.Random(3), words("chain", 500)
    token_lists = [
        *(
            replace_random_words(words("copied", 120), rng.randint(0, 6))
            for _ in range(150)
        ),
        *(words("passage", 80) + words(n, rng.randint(8, 40)) for n in range(100)),
        *(chain[start : start + 100] for start in range(0, 400, 10)),
        *(words(n, 50) for n in range(1000, 1020)),
    ]
    texts = [" ".join(tokens) for tokens in rng.sample(token_lists, len(token_lists))]
    small_block_config = SimilarityConfig(block_rows=16, block_bytes=16_000)
    groups_df = find_near_duplicate_groups(documents(spark, texts), small_block_config)
    assert collect_by_key(
        groups_df, "doc_id", "component_id"
    ) == cluster_by_brute_force(texts)


def test_shared_passage_causes_no_bucket_skew_or_missed_duplicates(spark, monkeypatch):
    def link_with_size_check(members_df, *args):
        assert (
            max(collect_sorted_column(members_df.groupBy("group").count(), "count"))
            <= 16
        )
        return link_groups(members_df, *args)

    texts = [" ".join(words("passage", 60) + words(n, 80)) for n in range(1500)]
    texts += [f"{text} and more" for text in texts[:100]]
    monkeypatch.setattr(near_duplicates, "link_groups", link_with_size_check)
    few_bands_config = SimilarityConfig(bands=6, band_size=2, block_rows=16)
    duplicates_df = find_near_duplicate_groups(
        documents(spark, texts), few_bands_config
    ).filter("NOT kept")
    assert collect_by_key(duplicates_df, "doc_id", "component_id") == {
        1500 + n: n for n in range(100)
    }


def test_threshold_is_exact_and_short_texts_have_one_shingle(spark):
    def build_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    at_threshold = [build_text("a", 100), build_text("a", 75)]
    below_threshold = [build_text("b", 100), build_text("b", 74)]
    short_texts = ["One  two", "one\ntwo", "one two three", "É", "é", " ", " "]
    groups_df = find_near_duplicate_groups(
        documents(spark, at_threshold + below_threshold + short_texts)
    )
    assert collect_sorted_column(groups_df, "component_id") == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    assert collect_sorted_column(groups_df, "n_shingles") == [
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        74,
        75,
        100,
        100,
    ]


def test_odd_sketches_estimate_high_similarities_more_precisely():
    def compute_rmse(shared_shingles):
        token_lists = ([f"{n}-{i}" for i in range(404)] for n in range(100))
        texts = [
            " ".join(tokens[:size])
            for tokens in token_lists
            for size in (404, shared_shingles + 4)
        ]
        shingle_sets = sketches.compute_shingle_sets(pa.array(texts), 5)
        odd_sketches = sketches.compute_odd_sketches(
            sketches.compute_minhashes(shingle_sets)
        )
        hamming_distances = np.bitwise_count(
            odd_sketches[::2] ^ odd_sketches[1::2]
        ).sum(axis=1)
        assert hamming_distances.max() <= sketches.max_hamming_distance(0.75)
        return np.sqrt(
            np.mean(
                (
                    sketches.estimate_similarity(hamming_distances)
                    - shared_shingles / 400
                )
                ** 2
            )
        )

    assert compute_rmse(400) == 0 < compute_rmse(380) < compute_rmse(300) < 0.04


def test_links_large_duplicate_group_with_bounded_tasks_and_linear_work(spark):
    def build_match_all_predicate(tile):
        assert len(tile) < 200
        return lambda row, candidates: candidates >= 0

    members_df = spark.range(20_000).selectExpr("7L AS group", "id", "1L AS weight")
    edges_df = link_groups(
        members_df, members_df.select("id"), build_match_all_predicate, 100
    )
    assert edges_df.count() < 25_000
    assert collect_sorted_column(connected_components(edges_df), "root") == [0] * 19_999


def test_connected_components_on_long_shuffled_chain_and_random_edges(make):
    rng = random.Random(4)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *(rng.choices(range(300, 600), k=2) for _ in range(200)),
    ]
    roots = collect_by_key(
        connected_components(make.frame("id bigint, root bigint", edges)), "id", "root"
    )
    assert {
        node: roots.get(node, node) for node in range(600)
    } == find_connected_components(range(600), edges)


def test_id_with_two_texts_merges_both_components(spark):
    docs_df = documents(
        spark,
        [
            (1, generate_text(1)),
            (2, generate_text(2)),
            (3, generate_text(1)),
            (3, generate_text(2)),
        ],
    )
    assert collect_by_key(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == {1: 1, 2: 1, 3: 1}


def test_duplicate_rows_are_compared_once(spark):
    docs_df = documents(
        spark, [(1, generate_text(1) + " More.")] + [(2, generate_text(1))] * 5000
    )
    assert collect_by_key(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == {1: 1, 2: 1}


def test_handles_edge_cases(odd_docs, no_docs):
    near_duplicate_df = odd_docs.filter("doc_id = 4").replace(4, 8, "doc_id")
    near_duplicate_df = near_duplicate_df.withColumn(
        "text", near_duplicate_df["text"].substr(1000, 1 << 30)
    )
    assert_same_frames(
        drop_near_duplicates(odd_docs.union(near_duplicate_df)), odd_docs.distinct()
    )
    assert find_near_duplicate_groups(no_docs).collect() == []
