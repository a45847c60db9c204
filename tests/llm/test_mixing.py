from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, split, substring_index

from shelfprice.llm import jobs
from shelfprice.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    sample_mixture,
    plan_mixture,
)
from tests.llm.texts import documents
from tests.support import (
    assert_same_frames,
    assert_same_rows,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)

AVAILABLE_TOKENS = {
    "web en a": 1000,
    "web en b": 50,
    "web de c": 1000,
    "books en d": 100,
    "code en e": 999,
}


def get_grouping_columns():
    return [col("lang"), col("source")]


@pytest.mark.parametrize(
    "weights, total, expected",
    [
        ({("web",): 4, ("code",): 0}, 500, {"a": 150, "b": 50, "c": 200, "d": 100}),
        (
            {("code",): 0, (WILDCARD, "de"): 3},
            1000,
            {"a": 175, "b": 50, "c": 675, "d": 100},
        ),
        ({(WILDCARD, "en"): 0}, 5000, {"c": 1000}),
        ({("web",): 0}, 3, {"d": 2, "e": 1}),
    ],
    ids=["siblings first", "then ancestors", "too little supply", "a tie"],
)
def test_leaf_budgets_match_hand_computed_values(make, weights, total, expected):
    leaves_df = make.frame("path string, supply bigint", AVAILABLE_TOKENS.items())
    leaves_df = leaves_df.select(split("path", " ").alias("leaf"), "supply")
    budgets = collect_records(
        allocate_leaf_budgets(leaves_df, 3, MixtureConfig(weights, total, max_epochs=1))
    )
    assert {row["leaf"][2]: row["leaf_budget"] for row in budgets} == expected


def test_each_leaf_samples_contiguous_prefix_of_epochs(spark):
    sources = ["hot"] * 600 + ["rare"] * 30
    docs_df = documents(
        spark, [(n, "w " * (1 + n % 7), "en", name) for n, name in enumerate(sources)]
    )
    config = MixtureConfig(total_tokens=600, max_epochs=3)
    plan = collect_records(plan_mixture(docs_df, get_grouping_columns(), config))
    ids_by_epoch = defaultdict(list)
    tokens_used = Counter()
    for row in sorted(plan, key=lambda row: row["token_offset"]):
        source = row["leaf"][1]
        assert row["token_offset"] == tokens_used[source]
        tokens_used[source] += row["tokens_used"]
        ids_by_epoch[source, row["epoch"]].append(row["doc_id"])
    assert tokens_used == {"hot": 300, "rare": 300}
    assert set(ids_by_epoch) == {("hot", 0), ("rare", 0), ("rare", 1), ("rare", 2)}
    assert (
        sorted(ids_by_epoch["rare", 0])
        == sorted(ids_by_epoch["rare", 1])
        == list(range(600, 630))
    )
    assert ids_by_epoch["rare", 0] != ids_by_epoch["rare", 1]

    assert_same_rows(
        collect_records(
            plan_mixture(docs_df.repartition(5), get_grouping_columns(), config)
        ),
        plan,
    )
    sampled_ids = collect_sorted_column(
        sample_mixture(docs_df, get_grouping_columns(), config), "doc_id"
    )
    assert sampled_ids == sorted(row["doc_id"] for row in plan)
    assert sampled_ids != collect_sorted_column(
        sample_mixture(
            docs_df, get_grouping_columns(), MixtureConfig({}, 600, 3, seed=1)
        ),
        "doc_id",
    )


def test_sampling_does_not_shuffle_documents(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(0, 900, 1, 3).selectExpr(
        "id AS doc_id",
        "repeat('w ', id % 7) AS text",
        "'en' AS lang",
        "id % 9 = 0 AS source",
    )
    sampled_df = sample_mixture(
        docs_df, get_grouping_columns(), MixtureConfig(total_tokens=1000)
    )
    rows = collect_records(
        sampled_df.select("doc_id", spark_partition_id().alias("partition"))
    )
    assert rows and all(row["partition"] == row["doc_id"] // 300 for row in rows)


def test_sample_matches_plan_with_custom_token_counts_and_null_ids(spark):
    rows = [
        (n if n % 2 else None, f"{n % 5 - 1} {n}", "en", f"s{n % 3}") for n in range(90)
    ]
    docs_df = documents(spark, rows)
    token_count = substring_index("text", " ", 1).cast("int")
    config = MixtureConfig({("en", "s0"): 5}, total_tokens=100, max_epochs=2.5)
    planned_ids = collect_sorted_column(
        plan_mixture(docs_df, get_grouping_columns(), config, token_count), "doc_id"
    )
    assert (
        collect_sorted_column(
            sample_mixture(docs_df, get_grouping_columns(), config, token_count),
            "doc_id",
        )
        == planned_ids
    )


def test_training_mixture_matches_domain_weights(spark, medium_dir):
    domain_totals_df = (
        jobs.source_mixture(spark, medium_dir).groupBy("domain").sum("tokens_used")
    )
    token_counts = collect_by_key(domain_totals_df, *domain_totals_df.columns)
    proportions = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    expected = {"web": 0.45, "news": 0.2, "reference": 0.2, "books": 0.15}
    assert proportions == pytest.approx(expected, 1e-4)


def test_handles_edge_cases(odd_docs, no_docs):
    single_epoch_df = sample_mixture(
        odd_docs, get_grouping_columns(), MixtureConfig(max_epochs=1)
    )
    assert_same_frames(
        single_epoch_df, odd_docs.filter("doc_id NOT IN (1, 2, 3) OR doc_id IS NULL")
    )
    assert (
        sample_mixture(no_docs, get_grouping_columns(), MixtureConfig()).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({("web",): -1})
