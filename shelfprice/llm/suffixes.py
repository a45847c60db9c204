"""Vectorised word-level suffix arrays for small batches of texts.

The texts are concatenated, each terminated by a unique sentinel, so comparisons never cross a
text boundary.
"""

from __future__ import annotations

import numpy as np

# ID for out-of-vocabulary words. It differs from every word ID and every sentinel.
ABSENT = -1

_COMPARISON_BATCH_SIZE = 1 << 20


def append_sentinels(
    word_ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Append a unique sentinel to each text and return the symbols with the updated bounds."""
    text_indices = np.arange(len(bounds))
    return (
        np.insert(word_ids, bounds[1:], ABSENT - text_indices[1:]),
        bounds + text_indices,
    )


def locate_positions(
    positions: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each global position to a text index and an offset within that text."""
    text_indices = np.searchsorted(bounds, positions, side="right") - 1
    return text_indices, positions - bounds[text_indices]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, re-sorting only suffixes that are still tied (Larsson and Sadakane, 2007).
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    slots = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(slots):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[slots[sort_order]]
        suffix_array[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(slots * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    Only adjacent suffixes preceded by different symbols are compared. Any other LCP is one less
    than that of the suffix one position earlier (Kärkkäinen, Manzini and Puglisi, 2009), which
    avoids quadratic time on a text that repeats a single word.
    """
    preceding = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(preceding != np.roll(preceding, 1))
    starts = suffix_array[irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[starts] = starts + common_prefix_lengths(
        symbols, starts, symbols, suffix_array[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def common_prefix_lengths(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length for each pair of start positions."""
    lengths = (left[left_starts] == right[right_starts]).astype(np.int64)
    active, window_size = np.flatnonzero(lengths), 1
    while len(active):
        offsets = lengths[active, None] + np.arange(window_size)
        left_window = left.take(left_starts[active, None] + offsets, mode="clip")
        right_window = right.take(right_starts[active, None] + offsets, mode="clip")
        num_matched = np.logical_and.accumulate(
            left_window == right_window, axis=1
        ).sum(axis=1)
        lengths[active] += num_matched
        active = active[num_matched == window_size]
        window_size = min(
            2 * window_size, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active))
        )
    return lengths


def find_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``suffix_array`` range prefixed by each ``patterns[start:start + length]``.

    The first two symbols are packed into one search key, which is fastest with sorted patterns.
    Most ranges are empty after that step, and the rest are narrowed one symbol at a time.
    """
    suffix_keys = (symbols[suffix_array] << 32) + symbols.take(
        suffix_array + 1, mode="clip"
    )
    is_unigram = lengths == 1
    pattern_keys = (patterns[starts] << 32) + patterns.take(
        starts + 1, mode="clip"
    ) * ~is_unigram
    wildcard_margin = is_unigram * (1 << 31)
    low = suffix_keys.searchsorted(pattern_keys - wildcard_margin)
    high = suffix_keys.searchsorted(pattern_keys + wildcard_margin, side="right")

    active = np.flatnonzero(low < high)
    for depth in range(2, lengths.max(initial=0)):
        active = active[(low[active] < high[active]) & (depth < lengths[active])]
        targets = patterns[starts[active] + depth]
        shifted = symbols[depth:]
        low[active] = _lower_bound(
            targets, shifted, suffix_array, low[active], high[active]
        )
        high[active] = _lower_bound(
            targets + 1, shifted, suffix_array, low[active], high[active]
        )
    return low, high


def _lower_bound(
    targets: np.ndarray,
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        below_target = symbols[suffix_array[mid]] < targets[active]
        low[active[below_target]] = mid[below_target] + 1
        high[active[~below_target]] = mid[~below_target]
    return low
