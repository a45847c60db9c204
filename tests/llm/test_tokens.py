import random

import pytest
import tiktoken
from pyspark.sql.functions import col, expr, lit

from shelfprice.llm import jobs
from shelfprice.llm.tokens import (
    ATTRIBUTION_RULES,
    count_tokens,
    split_sections,
    concat_fields,
    load_vocabulary,
)
from tests.llm.texts import documents
from tests.support import collect_by_key, collect_sorted_column, collect_records

# The published pre-tokenisation regex for this vocabulary, unmodified.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoding(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def iter_character_spans(encoding, text):
    byte_to_char = [
        index for index, character in enumerate(text) for _ in character.encode()
    ]
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        yield range(byte_to_char[0], byte_to_char[len(token) - 1] + 1)
        del byte_to_char[: len(token)]


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_token_attribution_matches_brute_force(spark, vocabulary, encoding, rule):
    def compute_attribution(span, section):
        in_section = [section["start"] <= pos < section["end"] for pos in span]
        index_by_rule = {"first": 0, "middle": (len(span) - 1) // 2, "last": -1}
        return (
            in_section[index_by_rule[rule]]
            if rule in index_by_rule
            else sum(in_section) / len(span)
        )

    rng = random.Random(6)
    parts = [
        " information",
        "the",
        "é",
        "😀",
        "語",
        "\n",
        " " * 300,
        "'ll",
        "<|endoftext|>",
    ]
    docs = documents(spark, ["".join(rng.choices(parts, k=n)) for n in range(12)])
    for row in collect_records(
        count_tokens(docs, split_sections("x", "(?s).{5}"), vocabulary, rule)
    ):
        token_spans = list(iter_character_spans(encoding, row["text"]))
        counts = [section["n_tokens"] for section in row["sections"]]
        expected = [
            sum(compute_attribution(span, section) for span in token_spans)
            for section in row["sections"]
        ]
        assert counts == pytest.approx(expected)
        assert row["n_tokens"] == len(token_spans) == pytest.approx(sum(counts))
        assert row["n_crossing"] == sum(
            span[0] // 5 < span[-1] // 5 for span in token_spans
        )


def test_concatenated_fields_are_encoded_as_one_text(make, vocabulary):
    pages = make.frame(
        "title string, note string, body string", [("Hello", None, "world peace")]
    )
    text, sections = concat_fields({name: col(name) for name in pages.columns}, " ")
    (row,) = collect_records(
        count_tokens(pages.withColumn("text", text), sections, vocabulary)
    )
    counts = {section["name"]: section["n_tokens"] for section in row["sections"]}
    assert counts == {"title": 2, "note": 0, "body": 2} and row["n_crossing"] == 1


def test_handles_nested_partial_and_invalid_sections(spark, vocabulary):
    bounds = ["0, 99", "3, 7", "7, 3", "NULL, 7"]
    sections_sql = ", ".join(f"struct('part', {pair})" for pair in bounds)
    docs = documents(spark, ["one two three"])
    (row,) = collect_records(
        count_tokens(docs, expr(f"array({sections_sql}, NULL)"), vocabulary)
    )
    assert [section["n_tokens"] for section in row["sections"]] == [3, 1, 0, 0, 0]
    assert collect_by_key(
        count_tokens(docs, lit(None), vocabulary), "n_tokens", "sections"
    ) == {3: []}


def test_encodes_very_long_whitespace_run(spark, vocabulary):
    token_counts = count_tokens(
        documents(spark, [" " * 2_000_000 + "a"]), lit(None), vocabulary
    )
    assert collect_sorted_column(token_counts, "n_tokens") == [2_000_000]


def test_first_line_and_body_tokens_sum_to_document_total(spark, small_dir, encoding):
    texts = collect_by_key(
        spark.read.parquet(f"{small_dir}/documents.parquet"), "doc_id", "text"
    )
    for row in collect_records(jobs.token_counts(spark, small_dir)):
        expected_total = len(encoding.encode_ordinary(texts.pop(row["doc_id"])))
        assert (
            row["n_tokens"]
            == row["first_line_tokens"] + row["body_tokens"]
            == expected_total
        )
    assert not texts


def test_handles_edge_case_rows_and_empty_input(
    odd_docs, no_docs, vocabulary, encoding
):
    lines = split_sections("line", "\n")
    rows = collect_records(count_tokens(odd_docs, lines, vocabulary))
    assert len(rows) == 8
    assert all(
        row["n_tokens"] == len(encoding.encode_ordinary(row["text"] or ""))
        for row in rows
    )
    assert count_tokens(no_docs, lines, vocabulary).collect() == []
