"""Count a document's tokens and attribute them to its fields or sections.

Encoding sections separately would give wrong counts because a token can cross a section boundary.
Instead, the full text is encoded once and token character spans are joined to section intervals.
Both are in the same row and the tokens are sorted, so the interval join is a binary search.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, concat, length, lit, struct

from shelfprice.llm.batches import (
    make_nondeterministic_udf,
    to_list_array,
    apply_text_udf,
    to_struct_array,
    sanitize_text,
)
from shelfprice.llm.frames import with_struct_fields

# BPE pre-tokenizer pattern: contractions, letters, digits, other symbols and whitespace. Matching
# whitespace in blocks gives the same splits but avoids a regex stack overflow on very long runs.
SPLIT_PATTERN = (
    r"(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)"
    r"|(?>\s{256}(?=\s\s))*\s+(?!\S)|\s"
)

# How to attribute a token that crosses a boundary: to the section containing its first, middle or
# last character, or to each section in proportion to the character overlap.
ATTRIBUTION_RULES = ("first", "middle", "last", "proportional")

_SECTION_FIELDS = "name: string, start: long, end: long"
_SECTIONS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary that maps each token's bytes to its rank."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN


def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a BPE rank file, by default ``$TOKENIZER_DIR/byte_bpe_50k.tiktoken``.

    The file is only required on the machine that submits the job.
    """
    rank_file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def count_tokens(
    docs: DataFrame, sections: Column, vocabulary: Vocabulary, rule: str = "middle"
) -> DataFrame:
    """Add ``n_tokens``, ``n_crossing`` and ``sections`` columns, with ``n_tokens`` per section.

    Each entry in ``sections`` has a ``name``, ``start`` and exclusive ``end`` in code points, as
    returned by ``split_sections`` and ``concat_fields``. If the sections cover the text without
    overlap, their counts sum to the total; nested sections are each counted in full.
    ``n_crossing`` counts tokens that cross a section boundary. These are attributed by ``rule``,
    one of ``ATTRIBUTION_RULES``. If a token has two middle characters, the earlier one is used.

    Special token strings are encoded as plain text. Null or empty text has no tokens, null
    ``sections`` is treated as empty, and a section with null or reversed bounds gets no tokens.
    Duplicate rows are preserved, output columns overwrite input columns of the same name, and no
    shuffle is required.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"the rule must be one of {', '.join(ATTRIBUTION_RULES)}")

    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for texts, section_lists in batches:
            yield _attribute_tokens(encoder, rule, texts, section_lists)

    result_schema = f"n_tokens long, n_crossing long, sections array<struct<{_SECTION_FIELDS}, n_tokens: double>>"
    section_lists = coalesce(sections, array()).cast(
        f"array<struct<{_SECTION_FIELDS}>>"
    )
    return with_struct_fields(
        docs,
        make_nondeterministic_udf(count_batch_tokens, result_schema)(
            sanitize_text(), section_lists
        ),
    )


def split_sections(name: str, delimiter: str) -> Column:
    """Split ``text`` into sections that end after a ``delimiter`` match or at the end of text."""
    return apply_text_udf(
        partial(_split_on_delimiter, name, delimiter),
        f"array<struct<{_SECTION_FIELDS}>>",
    )


def concat_fields(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated text and one section per field, including its trailing separator."""
    values = [coalesce(value.cast("string"), lit("")) for value in fields.values()]
    parts = [concat(value, lit(separator)) for value in values[:-1]] + values[-1:]
    sections, start = [], lit(0)
    for name, part in zip(fields, parts):
        end = start + length(part)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    return concat(*parts), array(*sections)


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        ranks = dict(vocabulary.ranks)
        self._encoding = tiktoken.Encoding(
            "corpus",
            pat_str=vocabulary.pattern,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's [start, end) character offsets. Tokens may share a character."""
        byte_lengths = self._sizes[self._encoding.encode_ordinary(text)]
        byte_ends = np.cumsum(byte_lengths)
        if text.isascii():
            return byte_ends - byte_lengths, byte_ends
        byte_to_char = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
        return byte_to_char[byte_ends - byte_lengths] - 1, byte_to_char[byte_ends - 1]


def _attribute_tokens(
    encoder: _Encoder, rule: str, texts: pa.Array, section_lists: pa.Array
) -> pa.StructArray:
    names, starts, ends = section_lists.flatten().flatten()
    text_indices = section_lists.value_parent_indices().to_numpy()
    has_bounds = starts.is_valid().to_numpy(False) & ends.is_valid().to_numpy(False)
    boundaries = (
        np.stack([starts.fill_null(0).to_numpy(), ends.fill_null(0).to_numpy()])
        * has_bounds
    )

    token_counts, crossing_counts = np.zeros((2, len(texts)), np.int64)
    section_counts = np.zeros(len(text_indices))
    for row, (start_idx, end_idx) in enumerate(
        pairwise(text_indices.searchsorted(range(len(texts) + 1)))
    ):
        token_starts, token_ends = encoder.spans(texts[row].as_py())
        if len(token_starts):
            tokens_before, n_crossing = _count_tokens_before(
                boundaries[:, start_idx:end_idx], token_starts, token_ends, rule
            )
            token_counts[row], crossing_counts[row] = len(token_starts), n_crossing
            section_counts[start_idx:end_idx] = np.maximum(
                tokens_before[1] - tokens_before[0], 0
            )
    sections = to_list_array(
        text_indices,
        len(texts),
        to_struct_array(name=names, start=starts, end=ends, n_tokens=section_counts),
    )
    return to_struct_array(
        n_tokens=token_counts, n_crossing=crossing_counts, sections=sections
    )


def _count_tokens_before(
    boundaries: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the cumulative token count at each boundary and the number of tokens crossing one."""
    num_complete = ends.searchsorted(boundaries, side="right")
    token_indices = np.minimum(num_complete, len(ends) - 1)
    fraction = (boundaries - starts[token_indices]) / (
        ends[token_indices] - starts[token_indices]
    )
    is_crossing = (0 < fraction) & (fraction < 1)
    attribution = {
        "first": 1,
        "middle": fraction >= 0.5,
        "last": 0,
        "proportional": fraction,
    }[rule]
    return num_complete + is_crossing * attribution, len(
        set(token_indices[is_crossing].tolist())
    )


def _split_on_delimiter(name: str, delimiter: str, texts: pa.Array) -> pa.Array:
    def find_sections(text: str) -> list[tuple[str, int, int]]:
        boundaries = [
            0,
            *(match.end() for match in re.finditer(delimiter, text)),
            len(text),
        ]
        return [
            (name, start, end) for start, end in pairwise(boundaries) if start < end
        ]

    return pa.array(map(find_sections, texts.to_pylist()), _SECTIONS_TYPE)
