"""PII detection using validated regex patterns, plus a semi-Markov CRF for formats they miss.

The model can be trained on annotated texts. Without annotations, ``build_weak_examples`` derives
weakly labelled data from the corpus: validated matches are rewritten in other common formats as
positive examples, and corrupted into non-PII lookalikes as hard negatives.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from zlib import crc32

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat,
    explode_outer,
    greatest,
    inline,
    length,
    lit,
    struct,
    substr,
    upper,
    when,
)

from shelfprice.llm.batches import (
    make_nondeterministic_udf,
    apply_text_udf,
    sanitize_text,
)
from shelfprice.llm.frames import sample_by_hash
from shelfprice.llm.pii_patterns import KINDS, Span, extract_digits, find_pattern_spans
from shelfprice.llm.pii_segments import (
    MAX_CHARS,
    TRIGGER_PATTERN,
    build_candidate_lattice,
    find_trigger_regions,
)
from shelfprice.llm.semi_crf import Lattice, Segment, SemiCrf
from shelfprice.session import checkpointed

SAMPLE_SIZE = 1_200

_MAX_EXAMPLE_CHARS = 20 * MAX_CHARS
_DECODE_CHUNK_CHARS = 100 * MAX_CHARS
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_EXAMPLES_TYPE = pa.list_(
    pa.struct([("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))])
)
_PASSAGES_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))
_NO_KIND = "none"


def detect_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start offset and then in ``KINDS`` order.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``by_pattern`` flag. All validated pattern matches are included, even overlapping ones of
    different kinds. Entities from the model's best labelling are added if they overlap none of them.

    Null or empty texts have no spans. Duplicate rows are preserved, an existing ``spans`` column
    is overwritten, and no shuffle is needed.
    """
    return_type = (
        "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
    )
    return docs.withColumn(
        "spans", apply_text_udf(partial(_detect_spans, model), return_type)
    )


def redact_pii(text: Column, spans: Column) -> Column:
    """Replace each span found by ``detect_pii`` with a placeholder such as ``[EMAIL]``."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substr(text, acc["reach"] + 1, span["start"] - acc["reach"])
        tagged = concat(acc["text"], gap_text, lit("["), upper(span["kind"]), lit("]"))
        redacted = when(span["start"] < acc["reach"], acc["text"]).otherwise(tagged)
        return struct(
            redacted.alias("text"), greatest(acc["reach"], span["end"]).alias("reach")
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("reach"))
    return aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["reach"] + 1)),
    )


def fit_span_model(examples: DataFrame, sample_size: int = SAMPLE_SIZE) -> SemiCrf:
    """Fit the CRF on at most ``sample_size`` short examples with ``text`` and ``spans`` of ``KINDS``.

    The sample is roughly balanced across kinds, with unlabelled examples as their own class, and
    rare kinds are oversampled. Examples are stratified by the ``kind`` column if present, otherwise
    by the kinds of their spans. An example is skipped if any span is not a candidate segment. With
    no examples, the model detects nothing beyond the pattern matches.
    """
    short_examples = examples.filter(length("text") <= _MAX_EXAMPLE_CHARS)
    if "kind" not in short_examples.columns:
        short_examples = short_examples.withColumn(
            "kind", explode_outer(array_distinct("spans.kind"))
        )
    sample = _sample_by_kind(
        short_examples.select("kind", sanitize_text().alias("text"), "spans"),
        sample_size,
    )
    rows, training_data = sample.collect(), []
    kind_counts = Counter(row.kind for row in rows)
    for row in rows:
        if example := _build_labelled_lattice(row.text, row.spans or []):
            training_data += [example] * max(
                1, len(rows) // len(kind_counts) // kind_counts[row.kind]
            )
    return SemiCrf(1 + len(KINDS)).fit(training_data)


def build_weak_examples(docs: DataFrame, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """Build weakly labelled examples for ``fit_span_model``, each tagged with its target ``kind``.

    All documents are scanned. At most ``sample_size`` of the extracted passages are augmented,
    balanced by kind so that a rare kind keeps all of its passages.
    """
    passages_col = apply_text_udf(
        _extract_passages, "array<struct<kind: string, text: string>>"
    )
    passages = docs.select(passages_col.alias("passages")).select(inline("passages"))
    spans_type = "array<struct<kind: string, start: long, end: long>>"
    augment_udf = make_nondeterministic_udf(
        _generate_examples, f"array<struct<text: string, spans: {spans_type}>>"
    )
    augmented = _sample_by_kind(passages, sample_size).withColumn(
        "examples", augment_udf("kind", "text")
    )
    return checkpointed(augmented.select("kind", inline("examples")))


def _sample_by_kind(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample evenly by kind, deduplicating first so duplicates don't use up a kind's quota."""
    deduplicated = checkpointed(df.fillna({"kind": _NO_KIND}).distinct())
    return sample_by_hash(deduplicated, sample_size, balanced_by="kind")


def _detect_spans(model: SemiCrf, texts: pa.Array) -> pa.Array:
    def find_spans(text: str) -> list[tuple]:
        pattern_spans = find_pattern_spans(text)
        starts = [start for _, start, _ in pattern_spans]
        prefix_max_ends = [0, *accumulate((end for _, _, end in pattern_spans), max)]
        model_spans = [
            (kind, start, end, False)
            for kind, start, end in _decode_entities(model, text)
            if prefix_max_ends[bisect_left(starts, end)] <= start
        ]
        return sorted(
            [*((*span, True) for span in pattern_spans), *model_spans],
            key=lambda span: span[1],
        )

    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9]|{TRIGGER_PATTERN}"
    ).to_pylist()
    spans = [
        find_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]
    return pa.array(
        spans, pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))
    )


def _decode_entities(model: SemiCrf, text: str) -> Iterator[Span]:
    """Yield predicted entities, decoding long regions in overlapping chunks to preserve context."""
    margin, prev_end = 2 * MAX_CHARS, 0
    for region_start, region_end in find_trigger_regions(text):
        for chunk_start in range(region_start, region_end, _DECODE_CHUNK_CHARS):
            offset = max(chunk_start - margin, region_start)
            chunk_end = chunk_start + _DECODE_CHUNK_CHARS
            lattice, starts, ends = build_candidate_lattice(
                text[offset : min(chunk_end + margin, region_end)]
            )
            for start_token, end_token, label in model.decode(lattice):
                if (
                    max(chunk_start, prev_end)
                    <= offset + starts[start_token]
                    < chunk_end
                ):
                    prev_end = offset + ends[end_token - 1]
                    yield KINDS[label - 1], offset + starts[start_token], prev_end


def _build_labelled_lattice(
    text: str, spans: list
) -> tuple[Lattice, list[Segment]] | None:
    lattice, starts, ends = build_candidate_lattice(text)
    segments_by_span = {
        (starts[start_token], ends[end_token - 1]): (start_token, end_token)
        for start_token, end_token in zip(
            lattice.starts.tolist(), lattice.ends.tolist()
        )
    }
    entities, prev_end = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if (span.start, span.end) not in segments_by_span or span.start < prev_end:
            return None
        entities.append(
            (*segments_by_span[span.start, span.end], 1 + KINDS.index(span.kind))
        )
        prev_end = span.end
    return (lattice, entities) if segments_by_span else None


def _extract_passages(texts: pa.Array) -> pa.Array:
    """Extract each trigger region once per PII kind in it, or windows around matches if it is long."""

    def iter_passages(text: str) -> Iterator[tuple[str, str]]:
        for region_start, region_end in find_trigger_regions(text):
            region = text[region_start:region_end]
            is_short = region_end - region_start <= _MAX_EXAMPLE_CHARS
            margin = len(region) if is_short else 2 * MAX_CHARS
            window_end_by_kind = {}
            for kind, start, end in find_pattern_spans(region):
                if end > window_end_by_kind.get(kind, 0):
                    window_end_by_kind[kind] = end + margin
                    yield kind, region[max(start - margin, 0) : end + margin]
            if is_short and not window_end_by_kind:
                yield _NO_KIND, region

    mask = pc.match_substring_regex(texts, TRIGGER_PATTERN).to_pylist()
    passages = [
        [*iter_passages(text.as_py())] if has_trigger else []
        for text, has_trigger in zip(texts, mask)
    ]
    return pa.array(passages, _PASSAGES_TYPE)


def _generate_examples(kinds: pa.Array, texts: pa.Array) -> pa.Array:
    augmented = map(_augment_passage, kinds.to_pylist(), texts.to_pylist())
    return pa.array(list(map(list, augmented)), _EXAMPLES_TYPE)


def _augment_passage(kind: str, text: str) -> Iterator[tuple[str, list[Span]]]:
    """Yield the original passage, then positive and negative variants of one ``kind`` match."""
    spans = find_pattern_spans(text)
    yield text, spans
    for span_kind, start, end in spans:
        spans_before = [span for span in spans if span[2] <= start]
        spans_after = [span for span in spans if span[1] >= end]
        if span_kind != kind or len(spans_before) + len(spans_after) < len(spans) - 1:
            continue
        text_hash = crc32(text.encode())
        for variants, is_entity in zip(
            _generate_value_variants(kind, text[start:end]), (True, False)
        ):
            for variant in (
                variants[text_hash % len(variants)],
                variants[(text_hash + 1) % len(variants)],
            ):
                shift = start + len(variant) - end
                entity = [(kind, start, end + shift)] if is_entity else []
                shifted_spans = [
                    (other_kind, lo + shift, hi + shift)
                    for other_kind, lo, hi in spans_after
                ]
                yield text[:start] + variant + text[end:], [
                    *spans_before,
                    *entity,
                    *shifted_spans,
                ]
        return


def _generate_value_variants(kind: str, value: str) -> tuple[list[str], list[str]]:
    """Return alternative formats of a value (positives) and non-PII lookalikes (hard negatives)."""
    digits = extract_digits(value)
    if kind == "email":
        local_part, domain = value.split("@")
        obfuscations = (
            (" at ", " dot "),
            (" [at] ", " [dot] "),
            ("(at)", "."),
            (" @ ", "."),
        )
        usernames = (local_part, local_part.split(".")[0] or local_part)
        variants = [
            username + at + domain.replace(".", dot)
            for username in usernames
            for at, dot in obfuscations
        ]
        negative_templates = ("@{0}", "{0} dot {0}", "{0} at {0} dot {0}", "{0} @ 9")
        return variants, [
            template.format(usernames[1]) for template in negative_templates
        ]
    if kind == "ip":
        octets = value.split(".")
        variants = [
            "[.]".join(octets),
            "(.)".join(octets),
            "[.]".join(value.rsplit(".", 1)),
        ]
        return variants, [
            f"{value}000",
            f"300{value}",
            ".".join([octets[0], "999", *octets[2:]]),
        ]
    if kind == "card":
        invalid_digits = digits[:-1] + str((int(digits[-1]) + 1) % 10)
        formatted = [
            [
                separator.join(re.findall(".{1,4}", number))
                for separator in (*" .-/", " - ", "")
            ]
            for number in (digits, invalid_digits)
        ]
        return formatted[0], formatted[1]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    variants = [
        f"({area}) {exchange}-{line}",
        *(separator.join([area, exchange, line]) for separator in "-. "),
    ]
    year = f"20{line[:2]}"
    month = f"0{area[0]}"
    day = f"1{area[1]}"
    dates = [f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}"]
    return [*variants, f"00{value[1:]}"], [
        *dates,
        f"19{line[2:]}-{year}",
        digits[-8:],
        digits[-10:],
    ]
