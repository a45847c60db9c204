"""Candidate segment generation and span-level feature extraction for PII detection."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from zlib import crc32

import numpy as np

from shelfprice.llm.pii_patterns import is_octet, passes_luhn
from shelfprice.llm.semi_crf import FEATURE_BUCKETS, Lattice

# Every entity contains a trigger: an at sign, a spelled-out "at" or "dot", seven closely spaced
# digits, or four dot-separated numbers.
TRIGGER_PATTERN = (
    r"@|[\[(](?:at|dot)[\])]| dot "
    r"|[0-9](?:(?:[ ()./-]{0,3}[0-9]){6}|(?:[\[(]?\.[\])]?[0-9]{1,3}){3})"
)
MAX_TOKENS = 20
MAX_CHARS = 96
# Maximum card number length. Only an email address can contain more digits.
MAX_DIGITS = 19

# Common top-level domains that are not ordinary English words.
_TOP_LEVEL_DOMAINS = frozenset("com org net edu gov io eu uk de fr es nl".split())

_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_MARKER_SHAPES = {"@": "@", "at": "A", "dot": "D"}
_NUM_FEATURES = 14


def find_trigger_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield merged ``(start, end)`` windows around triggers. No entity can occur outside them."""
    start = end = 0
    for trigger in re.finditer(TRIGGER_PATTERN, text):
        if trigger.start() - 2 * MAX_CHARS > end:
            if end:
                yield start, end
            start = trigger.start() - 2 * MAX_CHARS
        end = min(trigger.end() + 2 * MAX_CHARS, len(text))
    if end:
        yield start, end


def build_candidate_lattice(text: str) -> tuple[Lattice, list[int], list[int]]:
    """Return the lattice of candidate segments and the start and end offsets of the tokens.

    Candidates are limited in length, lie on a single line and overlap a trigger.
    """
    matches = list(_TOKEN_PATTERN.finditer(text))
    starts = [match.start() for match in matches]
    ends = [match.end() for match in matches]
    trigger_indices = sorted(
        token_idx
        for trigger in re.finditer(TRIGGER_PATTERN, text)
        for token_idx in range(
            bisect_right(ends, trigger.start()), bisect_left(starts, trigger.end())
        )
    )
    # Each list has an extra sentinel entry that represents the text boundary.
    tokens = [match[0].lower() for match in matches] + [""]
    shapes = list(map(_token_shape, tokens))
    gaps = [text[end:start] for end, start in zip(ends, starts[1:])]
    gaps = [" ", *("\n" if "\n" in gap else " " * bool(gap) for gap in gaps), " "]

    rows = []
    for first in range(len(matches)):
        next_trigger = bisect_left(trigger_indices, first)
        if next_trigger == len(trigger_indices):
            break
        limit = min(first + MAX_TOKENS, bisect_right(ends, starts[first] + MAX_CHARS))
        if trigger_indices[next_trigger] < limit:
            segments = _iter_segments(
                tokens, shapes, gaps, first, trigger_indices[next_trigger], limit
            )
            rows.append(
                np.array(list(segments), np.int32).reshape(-1, 2 + _NUM_FEATURES)
            )
    table = np.vstack([np.empty((0, 2 + _NUM_FEATURES), np.int32), *rows])
    return Lattice(len(matches), table[:, 0], table[:, 1], table[:, 2:]), starts, ends


def _iter_segments(
    tokens: list[str],
    shapes: list[str],
    gaps: list[str],
    first: int,
    trigger_idx: int,
    limit: int,
) -> Iterator[list[int]]:
    """Yield start, end and hashed features of segments from ``first`` that include ``trigger_idx``."""
    shape = ""
    digits = ""
    group_lengths = []
    all_octets = True
    n_standalone_words = 0
    may_be_email = not {"@", "A"}.isdisjoint(shapes[first:limit])
    for last in range(first, limit):
        if last > first and gaps[last] == "\n":
            return
        shape += gaps[last] * (last > first) + shapes[last]
        n_standalone_words += shapes[last] == "a" and bool(
            gaps[last] and gaps[last + 1]
        )
        if shapes[last] == "9":
            digits += tokens[last]
            group_lengths.append(len(tokens[last]))
            all_octets &= is_octet(tokens[last])
            if len(digits) > MAX_DIGITS and not may_be_email:
                return
        if last < trigger_idx:
            continue
        n_ats = shape.count("@") + shape.count("A")
        n_dots = shape.count(".") + shape.count("D")
        has_letters = "a" in shape or "x" in shape
        features = (
            "any",
            f"shape {shape}",
            f"digits {len(digits)} {has_letters}",
            f"check digit {14 <= len(digits) <= 19 and passes_luhn(digits)}",
            f"numbers {len(group_lengths)} {all_octets} {has_letters}",
            f"grouping {group_lengths} {has_letters}",
            f"address {min(n_ats, 2)} {min(n_dots, 1)} {has_letters}",
            f"domain {min(n_ats, 1)} {tokens[last] in _TOP_LEVEL_DOMAINS}",
            f"loose words {min(n_standalone_words, 4)} {'A' in shape or 'D' in shape}",
            f"brackets {shape.count('(') - shape.count(')')} {shape.count('[') - shape.count(']')}",
            f"opens {' ' if gaps[first] else shapes[first - 1]}{shape[:2]}",
            f"closes {shape[-2:]}{'' if gaps[last + 1] else shapes[last + 1] in 'ax9'}",
            f"after {tokens[first - 1]}",
            f"before {tokens[last + 1]}",
        )
        yield [
            first,
            last + 1,
            *(crc32(feature.encode()) % FEATURE_BUCKETS for feature in features),
        ]


def _token_shape(token: str) -> str:
    if token.isascii() and token.isdigit():
        return "9"
    return _MARKER_SHAPES.get(token) or (
        "a" if token.isalpha() else "x" if token.isalnum() else token
    )
