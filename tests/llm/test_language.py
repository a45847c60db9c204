"""Language identification tests using synthetic languages."""

import numpy as np
import pytest

from shelfprice.llm import jobs
from shelfprice.llm.language import (
    TrainingConfig,
    fit_language_model,
    identify_language,
    hash_subwords,
)
from tests.llm.texts import SYLLABLES, documents, generate_text
from tests.support import collect_by_key, collect_sorted_column, collect_records

LANGUAGES = {"aa": SYLLABLES[:11], "bb": SYLLABLES[5:], "cc": "ля ми до ре фа".split()}


def generate_multilingual_docs(doc_ids, word_count):
    return [
        (doc_id, generate_text(doc_id, word_count, LANGUAGES[lang]), lang)
        for doc_id, lang in zip(doc_ids, list(LANGUAGES) * len(doc_ids))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        documents(spark, generate_multilingual_docs(range(900), 80)),
        TrainingConfig(passages=2400),
    )


def test_subword_hashes_depend_only_on_words_in_text():
    (single_hashes,), (_, batched_hashes, digit_hashes) = hash_subwords(
        ["Ab"]
    ), hash_subwords(["x", "aB", "1"])
    assert len(single_hashes) == len(["a", "b", "<a", "ab", "b>", "<ab", "ab>", "<ab>"])
    assert sorted(single_hashes) == sorted(batched_hashes) and not len(digit_hashes)


def test_scores_are_calibrated_on_short_texts(spark, model):
    rows = collect_records(
        identify_language(
            documents(spark, generate_multilingual_docs(range(1000, 2500), 3)), model
        )
    )
    is_correct = np.array([row["lang_pred"] == row["lang"] for row in rows])
    assert np.mean([row["score"] for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        is_correct[[not row["rejected"] for row in rows]].mean()
        >= is_correct.mean()
        > 0.9
    )


def test_rejects_unseen_script_and_scores_full_text(spark, model):
    mixed_text = generate_text(1, 2000, LANGUAGES["aa"]) + generate_text(
        2, 30_000, LANGUAGES["cc"]
    )
    predictions_df = identify_language(
        documents(spark, ["これは見たことのない文字です", mixed_text]), model
    )
    assert collect_by_key(predictions_df, "doc_id", "rejected") == {0: True, 1: False}
    assert collect_by_key(predictions_df, "doc_id", "lang_pred")[1] == "cc"


def test_predicts_language_of_holdout_documents(spark, medium_dir):
    labels = collect_by_key(
        spark.read.parquet(f"{medium_dir}/documents.parquet"), "doc_id", "lang"
    )
    predictions = collect_by_key(
        jobs.languages(spark, medium_dir).filter("held_out"), "doc_id", "lang_pred"
    )
    assert (
        np.mean([labels[doc_id] == lang for doc_id, lang in predictions.items()]) > 0.97
    )


def test_handles_edge_cases(spark, odd_docs, no_docs, model):
    for fitted_model in (
        model,
        fit_language_model(odd_docs, TrainingConfig(passages=200)),
    ):
        predictions_df = identify_language(odd_docs, fitted_model)
        assert collect_sorted_column(
            predictions_df.filter("lang_pred = 'und' AND score = 0"), "doc_id"
        ) == [1, 2, 3]
        assert predictions_df.filter("score BETWEEN 0 AND 1").count() == 8
    no_letters_df = identify_language(documents(spark, ["12 + 3 = 15 😀 ́"]), model)
    assert collect_sorted_column(no_letters_df, "lang_pred") == ["und"]
    empty_model = fit_language_model(no_docs)
    assert (
        collect_sorted_column(identify_language(odd_docs, empty_model), "lang_pred")
        == ["und"] * 8
    )
    assert identify_language(no_docs, model).collect() == []
