import random
from collections import Counter

from shelfprice.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)
from tests.llm.texts import LONG_DOC_WORD_COUNT, documents, words
from tests.support import (
    assert_same_frames,
    collect_by_key,
    collect_sorted_column,
    collect_records,
)


def find_repeated_ngram_positions(tokens, ngram_size):
    ngrams = [
        tuple(tokens[start : start + ngram_size])
        for start in range(len(tokens) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(ngram_size)
    }


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["a", "bé", "A"][: 1 + n % 3], k=n)) for n in range(70)
    ]
    for row in collect_records(measure_repetition(documents(spark, texts))):
        tokens = row["text"].split()
        covered_positions = find_repeated_ngram_positions(tokens, 5)
        spans = [range(span["start"], span["end"]) for span in row["repeat_spans"]]
        assert [pos for span in spans for pos in span] == sorted(covered_positions)
        assert row["covered_chars"] == sum(
            len(tokens[pos]) for pos in covered_positions
        )
        assert row["n_repeat_words"] == len(find_repeated_ngram_positions(tokens, 8))
        repeat_lengths = [
            size
            for size in range(1, len(tokens))
            if find_repeated_ngram_positions(tokens, size)
        ]
        assert row["longest_repeat"] == max(repeat_lengths, default=0)


def test_thresholds_are_inclusive(spark):
    def build_text(n_words, *repeat_lengths):
        tokens = [f"{i:05}" for i in range(n_words)]
        start = 0
        for length in repeat_lengths:
            tokens[start + length : start + 2 * length] = tokens[start : start + length]
            start += 2 * length
        return " ".join(tokens)

    cases = {
        build_text(20): (False, True),
        build_text(19): (True, False),
        build_text(60, 9): (False, True),
        build_text(59, 9): (True, False),
        build_text(50, 5, 5): (False, True),
        build_text(49, 5, 5): (False, False),
        build_text(2000, RepetitionRules().max_repeat): (False, True),
        build_text(2000, RepetitionRules().max_repeat + 1): (False, False),
    }
    metrics = measure_repetition(documents(spark, cases))
    assert collect_by_key(metrics, "text", "base_failed", "kept") == cases


def test_counts_symbols_duplicate_lines_and_repeats_per_document(spark):
    duplicate_text = " ".join(words(1, 30))
    texts = ["a<b>\n \n \na<b>\na<b> \na<b>", duplicate_text, duplicate_text]
    metrics = measure_repetition(documents(spark, texts))
    counts = collect_by_key(
        metrics, "doc_id", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert counts == {0: (8, 2, 0), 1: (0, 0, 0), 2: (0, 0, 0)}


def test_long_single_word_run_is_not_truncated(spark):
    (row,) = collect_records(measure_repetition(documents(spark, ["ha " * 200_000])))
    assert (row["longest_repeat"], row["n_repeat_words"]) == (199_999, 200_000)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    metrics = measure_repetition(odd_docs)
    assert collect_sorted_column(metrics, "n_words") == [
        0,
        0,
        0,
        3,
        80,
        80,
        80,
        LONG_DOC_WORD_COUNT,
    ]
    assert collect_sorted_column(metrics.filter("kept"), "doc_id") == [None, 4, 5, 5]
    assert_same_frames(
        drop_repetitive(odd_docs), odd_docs.filter("doc_id > 3 OR doc_id IS NULL")
    )
    assert measure_repetition(no_docs).collect() == []
