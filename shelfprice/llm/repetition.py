"""Rule-based quality filters for short or repetitive texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfprice.llm.batches import (
    to_list_array,
    apply_text_udf,
    to_struct_array,
    sum_segments,
)
from shelfprice.llm.frames import flatten_struct, get_temp_column_name
from shelfprice.llm.suffixes import (
    append_sentinels,
    build_lcp_array,
    locate_positions,
    build_suffix_array,
)
from shelfprice.llm.words import NON_BLANK, count_duplicate_lines, split_words

# Characters that are typical of markup and spam rather than prose.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    covered_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionRules:
    """Length and repetition thresholds.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` of them
    in repeated n-grams of ``window`` words. In addition, repeats of ``min_repeat`` words or more may
    cover at most ``max_covered_percent`` of word characters, and none may exceed ``max_repeat`` words.
    """

    min_words: int = 20
    window: int = 8
    max_window_percent: int = 30
    min_repeat: int = 5
    max_covered_percent: int = 40
    max_repeat: int = 250


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each row, without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts,
    including the first, and occurrences may overlap. The added columns are:

    * ``n_words``, ``word_chars``, ``n_symbols`` and ``n_dup_lines``;
    * ``n_repeat_words``, the number of words in repeats of ``rules.window`` words or more;
    * ``repeat_spans``, the union of repeats of ``rules.min_repeat`` words or more as end-exclusive
      word offsets, and ``covered_chars``, the number of characters in those words;
    * ``longest_repeat``, in words;
    * ``base_failed`` and ``kept``. A text exactly at a threshold passes.

    Null or empty texts have all-zero counts and fail. Rows, including duplicates, are evaluated
    independently, and existing columns with these names are overwritten.
    """
    temp_col = get_temp_column_name(docs)
    return flatten_struct(_apply_repetition_rules(docs, temp_col, rules), temp_col)


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, preserving the input columns."""
    temp_col = get_temp_column_name(docs)
    return (
        _apply_repetition_rules(docs, temp_col, rules)
        .filter(col(temp_col)["kept"])
        .drop(temp_col)
    )


def _apply_repetition_rules(
    docs: DataFrame, output_col: str, rules: RepetitionRules
) -> DataFrame:
    metrics = col(output_col)
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"] > rules.max_window_percent * metrics["n_words"]
    )
    passes_rules = (
        ~base_failed
        & (
            100 * metrics["covered_chars"]
            <= rules.max_covered_percent * metrics["word_chars"]
        )
        & (metrics["longest_repeat"] <= rules.max_repeat)
    )
    metrics_df = docs.withColumn(
        output_col, apply_text_udf(partial(_compute_metrics, rules), _METRICS_SCHEMA)
    )
    metrics_with_flags = metrics.withField("base_failed", base_failed).withField(
        "kept", passes_rules
    )
    return metrics_df.withColumn(output_col, metrics_with_flags)


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts, NON_BLANK)
    # Give each text a disjoint id range so that a shared suffix array only finds repeats within a text.
    word_ids, offsets = append_sentinels(
        words.ids + words.owners * len(words.vocabulary), words.bounds
    )
    repeat_lengths = _longest_repeat_lengths(word_ids)
    word_lengths = np.insert(words.lengths, words.bounds[1:], 0)
    is_covered = _repeat_coverage_mask(repeat_lengths, rules.min_repeat)
    span_bounds = np.flatnonzero(np.diff(is_covered, prepend=False))
    text_indices, starts = locate_positions(span_bounds[::2], offsets)
    spans = to_struct_array(start=starts, end=span_bounds[1::2] - offsets[text_indices])
    encoded = texts.cast(pa.large_binary()).to_pylist()
    n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
    return to_struct_array(
        n_words=words.counts,
        word_chars=sum_segments(word_lengths, offsets),
        n_symbols=np.array(n_symbols, np.int64),
        n_dup_lines=count_duplicate_lines(texts),
        n_repeat_words=sum_segments(
            _repeat_coverage_mask(repeat_lengths, rules.window), offsets
        ),
        covered_chars=sum_segments(word_lengths * is_covered, offsets),
        longest_repeat=np.maximum.reduceat(repeat_lengths, offsets[:-1]),
        repeat_spans=to_list_array(text_indices, len(texts), spans),
    )


def _longest_repeat_lengths(word_ids: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position.

    This is the value of the innermost longest common prefix (LCP) interval containing the suffix:
    the larger of its LCPs with its two neighbours in the suffix array.
    """
    suffix_array = build_suffix_array(word_ids)
    lcp = build_lcp_array(word_ids, suffix_array)
    repeat_lengths = np.empty_like(lcp)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )
