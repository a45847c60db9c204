"""All addresses and numbers in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfprice.llm import jobs
from shelfprice.llm.pii import (
    detect_pii,
    fit_span_model,
    redact_pii,
    build_weak_examples,
)
from shelfprice.llm.pii_patterns import find_pattern_spans
from shelfprice.llm.pii_segments import build_candidate_lattice
from shelfprice.llm.semi_crf import Lattice, SemiCrf
from tests.llm.texts import LONG_DOC_WORD_COUNT, documents, generate_text, table
from tests.support import collect_by_key, collect_sorted_column, collect_records

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", text))]
    luhn_sum = sum(digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    valid_by_kind = {
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }
    return valid_by_kind.get(kind, True)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a_@.+- (é٣0", "b@c.d", "255.", "256", "0000000", "1.2.3"])
    )
)
def test_pattern_spans_match_reference_regexes(parts):
    text = "".join(parts)
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    assert find_pattern_spans(text) == sorted(expected, key=lambda span: span[1])


def test_long_character_runs_are_scanned_in_linear_time():
    assert (
        find_pattern_spans(f"{'a' * 500_000} @ {'9' * 500_000}.1.1.1 {'1' * 500_000}")
        == []
    )


def test_only_email_candidates_may_exceed_card_digit_limit():
    def max_candidate_length(text):
        lattice, _, _ = build_candidate_lattice(text)
        return (lattice.ends - lattice.starts).max()

    assert max_candidate_length("1234 " * 30) == 4
    assert max_candidate_length("1234 1234 1234 1234 123 4") == 5
    assert max_candidate_length("1234 " * 6 + "at example dot org") == 10


@pytest.mark.parametrize("seed", range(5))
def test_semi_crf_decoding_and_marginals_match_brute_force(seed):
    def iter_labellings(start, prev_label):
        if start == 5:
            yield 0.0, []
            return
        entities = [
            (end, label)
            for span_start, end in spans
            if span_start == start
            for label in (1, 2)
        ]
        for end, label in [(start + 1, 0), *entities]:
            emission = (
                model.weights[spans.index((start, end)), label - 1] if label else 0
            )
            for score, rest in iter_labellings(end, label):
                segments = [(start, end, label)] * bool(label) + rest
                yield score + float(emission) + model.transitions[
                    prev_label, label
                ], segments

    spans = [(0, 1), (0, 3), (1, 2), (1, 4), (2, 4), (3, 5), (4, 5)]
    lattice = Lattice(5, *np.array(spans).T, np.arange(len(spans))[:, None])
    model = SemiCrf(3)
    rng = np.random.default_rng(seed)
    model.weights[: len(spans)] = rng.normal(size=(len(spans), 2))
    model.transitions = rng.normal(size=(3, 3))
    labellings = list(iter_labellings(0, 0))
    assert model.decode(lattice) == max(labellings)[1]
    span_mass = [
        [
            sum(
                np.exp(score)
                for score, segments in labellings
                if (*span, kind) in segments
            )
            for kind in (1, 2)
        ]
        for span in spans
    ]
    total_mass = sum(np.exp(score) for score, _ in labellings)
    assert model.expectations(lattice)[0] == pytest.approx(
        np.array(span_mass) / total_mass
    )


@pytest.fixture(scope="module")
def model(spark):
    def generate_pii_value(index):
        digits = "".join(rng.choices("0123456789", k=15))
        return [
            f"{generate_text(index, 1).lower()}{digits[:2]}@mail{digits[2]}.example.com",
            ".".join(str(rng.randrange(256)) for _ in range(4)),
            next(
                digits + check_digit
                for check_digit in "0123456789"
                if is_valid("card", digits + check_digit)
            ),
            f"+1 ({digits[:3]}) 555-{digits[3:7]}",
        ][index % 4]

    rng = random.Random(7)
    texts = [
        f"{generate_text(n, 30)[: -1 - n % 2]} {generate_pii_value(n)} {generate_text(-n, 30)}"
        for n in range(160)
    ]
    return fit_span_model(build_weak_examples(documents(spark, texts)))


def test_model_detects_formats_missed_by_patterns(spark, model):
    cases = {
        "Write to ann at example dot org for more": "Write to [EMAIL] for more",
        "Or to bob.lee [at] mail [dot] example [dot] net today": "Or to [EMAIL] today",
        "😀 Call (415) 555-0134 or 415.555.0199, please.": "😀 Call [PHONE] or [PHONE], please.",
        "It came from 203[.]0[.]113[.]9 twice": "It came from [IP] twice",
        "Pay with 4111.1111.1111.1111 now": "Pay with [CARD] now",
        "Both 192.0.2.7 4111111111111111 leaked": "Both [IP] [CARD] leaked",
        "Mail +4155550134@example.org now": "Mail [EMAIL] now",
    }
    non_pii_texts = [
        "Order 4111111111111112 came on 2024-05-17 at noon",
        "Between 1990-2010 about 1234567 people met at the dot in version 2.0.1",
        "Follow @ann for 300.1.2.3 reasons",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    detected = detect_pii(documents(spark, cases), model)
    redacted = detected.withColumn("clean", redact_pii(col("text"), col("spans")))
    assert collect_by_key(redacted, "text", "clean") == cases


def test_rare_pii_kind_is_learned_from_imbalanced_corpus(spark):
    common_df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, concat('Order ', 1000000 + id), concat('a', id, '@example.org')) AS text",
    )
    ips = {
        n: ".".join(map(str, random.Random(n).choices(range(256), k=4)))
        for n in range(1, 7)
    }
    rare_rows = [
        (-n, f"{generate_text(n, 4)[:-1]} {ip} {generate_text(99 + n, 4)}")
        for n, ip in ips.items()
    ]
    examples = build_weak_examples(
        common_df.union(documents(spark, rare_rows).select("doc_id", "text"))
    )
    assert {text for _, text in rare_rows} <= set(
        collect_sorted_column(examples, "text")
    )
    docs = documents(spark, ["It came from 203[.]0[.]113[.]9 twice"])
    (spans,) = collect_sorted_column(
        detect_pii(docs, fit_span_model(examples)), "spans"
    )
    assert [tuple(span.values()) for span in spans] == [("ip", 13, 30, False)]


def test_matches_near_other_matches_and_numbers_are_augmented(spark):
    text = f"{'1234567, ' * 300}ann@example.org from 192.0.2.7 today"
    examples = collect_records(build_weak_examples(documents(spark, [text])))
    values = {
        row["text"][span["start"] : span["end"]]
        for row in examples
        for span in row["spans"]
    }
    assert len(values) == 6 and all(
        re.fullmatch("ann.*org|192.*7", value) for value in values
    )


def test_report_spans_use_code_point_offsets(spark, tmp_path):
    pq.write_table(
        table(["😀 1.2.3.4@a.b +1 415 555 0134", None]), tmp_path / "documents.parquet"
    )
    report = jobs.personal_data(spark, tmp_path)
    spans = "email:2:13,ip:2:9,phone:14:29"
    assert collect_by_key(report, *report.columns) == {
        0: (1, 1, 0, 1, sha256(spans.encode()).hexdigest(), spans),
        1: (0, 0, 0, 0, sha256().hexdigest(), ""),
    }


def test_detects_pii_at_end_of_long_document(spark, model):
    text = generate_text(1, LONG_DOC_WORD_COUNT) + " Call 415-555-0134"
    ((span,),) = collect_sorted_column(
        detect_pii(documents(spark, [text]), model), "spans"
    )
    assert tuple(span.values()) == ("phone", len(text) - 12, len(text), False)


def test_no_spans_are_lost_at_decoding_chunk_boundaries(spark, model):
    entries = [f"ab (415) 555-{i:04} cd " for i in range(1100)]
    (spans,) = collect_sorted_column(
        detect_pii(documents(spark, ["".join(entries)]), model), "spans"
    )
    assert [(span["start"], span["end"]) for span in spans] == [
        (21 * i + 3, 21 * i + 17) for i in range(1100)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model):
    assert [row["spans"] for row in collect_records(detect_pii(odd_docs, model))] == [
        []
    ] * 8
    for docs in (odd_docs, no_docs):
        untrained_model = fit_span_model(build_weak_examples(docs))
        detected = detect_pii(documents(spark, ["a@b.c 5550134"]), untrained_model)
        assert [span["kind"] for span in detected.first()["spans"]] == ["email"]
    assert detect_pii(no_docs, model).collect() == []
