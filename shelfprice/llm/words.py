"""Tokenize batches of texts into integer arrays of word IDs or code points."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _build_byte_mask(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([byte]))) for byte in range(256))


# Masks of the bytes that can be part of a word. Non-ASCII characters are always included.
NON_BLANK = _build_byte_mask(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_mask(rb"[0-9A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words. The IDs for text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each word in code points."""
        return pc.utf8_length(self.vocabulary).to_numpy()[self.ids]


def split_words(
    texts: pa.Array, byte_mask: bytes, lower: bool = False
) -> TokenizedTexts:
    """Tokenize texts into runs of bytes allowed by ``byte_mask``. ``lower`` lowercases A-Z only."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *encoded, b""])
    if lower:
        joined = joined.lower()
    is_word_byte = np.frombuffer(joined.translate(byte_mask), bool)
    offsets = np.concatenate(
        [[0], np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1]
    )
    separators_and_words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
    )
    dict_array = separators_and_words.take(
        np.arange(1, len(offsets) - 1, 2)
    ).dictionary_encode()
    text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    bounds = np.searchsorted(offsets[1::2], text_starts)
    return TokenizedTexts(
        dict_array.indices.to_numpy().astype(np.int64), dict_array.dictionary, bounds
    )


def count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    return np.array(
        [len(lines) - len(set(lines)) for lines in lines_per_text], np.int64
    )


def to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Join and pad the texts with spaces, and return the code points and per-text bounds.

    The slice ``bounds[i]:bounds[i + 1]`` covers text ``i`` and its leading space.
    """
    joined = " ".join(["", *texts, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.int32), np.cumsum(
        [0, *(len(text) + 1 for text in texts)]
    )


def map_code_points(
    code_points: np.ndarray, map_fn: Callable[[str], int]
) -> np.ndarray:
    """Map each code point to an integer, calling ``map_fn`` once per distinct character."""
    lookup_table = np.bincount(code_points).astype(np.int32)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        map_fn(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]
