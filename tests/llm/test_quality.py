"""The low-quality texts in these tests are deliberately corrupted."""

import numpy as np
import pytest

from shelfprice.llm import jobs
from shelfprice.llm.fitting import sigmoid
from shelfprice.llm.quality import (
    fit_quality_model,
    make_nnpu_gradient,
    score_quality,
    with_profile,
)
from shelfprice.session import checkpointed
from tests.llm.texts import documents, generate_text
from tests.support import collect_by_key, collect_sorted_column, collect_records

TEXT_CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: "ha " * (len(text) // 3),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 700 clean documents followed by 300 corrupted ones."""
    texts = [generate_text(n, 30 + n % 200) for n in range(1000)]
    texts[700:] = [TEXT_CORRUPTIONS[n % 3](text) for n, text in enumerate(texts[700:])]
    return checkpointed(with_profile(documents(spark, texts)))


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(corpus.filter("doc_id < 300"), corpus, sample_size=500)


def test_estimates_prior_and_detects_low_quality_without_negative_labels(corpus, model):
    assert model.prior == pytest.approx(0.7, abs=0.03)
    assert collect_sorted_column(
        score_quality(corpus, model).filter("score >= 0.3"), "doc_id"
    ) == list(range(700))


def test_fit_is_invariant_to_partitioning_and_duplicates(corpus, model):
    duplicates = (
        corpus.filter("doc_id = 500")
        .selectExpr("*", "explode(sequence(1, 500))")
        .drop("col")
    )
    repartitioned = corpus.union(duplicates).repartition(7)
    refit_model = fit_quality_model(
        repartitioned.filter("doc_id < 300"), repartitioned, sample_size=500
    )
    assert refit_model.weights.tolist() == model.weights.tolist()


def test_fit_uses_unlabelled_documents_outside_sample(corpus):
    positives = corpus.filter("doc_id < 100")
    sampled_model, full_model = (
        fit_quality_model(positives, corpus, 0.7, size) for size in (100, 1000)
    )
    assert sampled_model.weights == pytest.approx(full_model.weights, abs=0.03)


@pytest.mark.parametrize("shift", [-2, 2], ids=["unbiased", "held at zero"])
def test_nnpu_gradient_matches_finite_differences(shift):
    def compute_risk(weights):
        positive_mean = sigmoid(positives @ weights).mean()
        unlabelled_mean = sigmoid(unlabelled @ weights).mean()
        assert (unlabelled_mean < 0.8 * positive_mean) == (shift > 0)
        return 0.8 * (1 - positive_mean) + max(0, unlabelled_mean - 0.8 * positive_mean)

    positives, unlabelled = np.random.default_rng(0).normal(
        [[[shift]], [[0]]], size=(2, 50, 3)
    )
    numeric_gradient = [
        (compute_risk(1 + step) - compute_risk(1 - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    gradient_fn = make_nnpu_gradient(positives, unlabelled, 0.8, decay=0)
    assert gradient_fn(np.ones(3)) == pytest.approx(numeric_gradient, abs=1e-7)


def test_holdout_recall_is_high_for_both_classes(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = collect_records(
        jobs.quality_scores(spark, large_dir).filter("held_out").join(labels, "doc_id")
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label for row in rows if row["quality"] == label
        ]
        assert np.mean(is_correct) > 0.95


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model):
    edge_case_df = with_profile(odd_docs)
    empty_df = with_profile(no_docs)
    scored = score_quality(edge_case_df, model)
    assert collect_sorted_column(scored.filter("score = 0"), "doc_id") == [1, 2, 3]
    assert collect_sorted_column(
        scored.filter("lang IS NOT NULL AND score > 0.5"), "doc_id"
    ) == [None, 4, 5, 5]
    assert scored.filter("score BETWEEN 0 AND 1").count() == 8
    untrained_score_counts = (
        score_quality(edge_case_df, fit_quality_model(empty_df, edge_case_df))
        .groupBy("score")
        .count()
    )
    assert collect_by_key(untrained_score_counts, "score", "count") == {0: 3, 0.5: 5}
    assert np.isfinite(fit_quality_model(edge_case_df, edge_case_df).weights).all()
    assert score_quality(empty_df, model).collect() == []
