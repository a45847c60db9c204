"""Fuzzy matching of words against lexicon terms.

Terms are stored in a trie, and words are matched by intersecting that trie with a Levenshtein
automaton (Schulz and Mihov, 2002). Each state is a set of reachable trie nodes with their edit
counts. Transitions are computed lazily and cached in a table, so matching is vectorised over all
words in a batch, one character per step.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

from shelfprice.llm.words import to_code_points, map_code_points

# Leetspeak digit substitutions, and symbols used to mask a single letter inside a word.
_LEETSPEAK_MAP = dict(zip("013457", "oieast"))
_MASK_CHARS = "*@$!#"

_MASK, _DEAD, _START, _UNKNOWN = -1, 0, 1, -1


@dataclass(frozen=True)
class Term:
    """A lexicon word and its toxicity weight. Matches as a prefix if ``stem`` is set."""

    text: str
    weight: float = 1.0
    stem: bool = False

    @property
    def edits(self) -> int:
        """Maximum insertions, deletions, substitutions and transpositions; at most 1 for stems."""
        return 0 if len(self.text) < 5 else 1 if self.stem or len(self.text) < 9 else 2


@dataclass(frozen=True)
class NormalisedTexts:
    """Texts as lowercase code points; text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray

    def words(self, start: int, stop: int) -> list[str]:
        """Return the words in the range ``start:stop`` as strings."""
        if start >= stop:
            return []
        letters = self.letters[self.starts[start] : self.ends[stop - 1]]
        return letters.tobytes().decode("utf-32-le").replace("\0", " ").split()


def normalise_texts(texts: Sequence[str]) -> NormalisedTexts:
    """Split texts into normalised alphanumeric words. ``origins`` holds each text's offset."""
    code_points, bounds = to_code_points(texts)
    letters = map_code_points(code_points, _normalise_char)
    mask_indices = np.flatnonzero(letters == _MASK)
    letters[mask_indices] = ord("*") * (
        (letters[mask_indices - 1] > 0) & (letters[mask_indices + 1] > 0)
    )
    word_boundaries = np.flatnonzero(np.diff(letters > 0)) + 1
    starts = word_boundaries[::2].copy()
    ends = word_boundaries[1::2].copy()
    return NormalisedTexts(
        letters, starts, ends, np.searchsorted(starts, bounds), bounds + 1
    )


def _normalise_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(_LEETSPEAK_MAP.get(character, character.lower()[0]))
    return _MASK if character in _MASK_CHARS else 0


@dataclass(eq=False)
class _TrieNode:
    children: dict[int, _TrieNode] = field(default_factory=dict)
    terms: list[int] = field(default_factory=list)
    edits: int = 0
    # Zero-cost wildcard transition, set at and after the end of a stem.
    rest: _TrieNode | None = None


# (trie node, edit count, symbol required to complete a pending transposition or 0 if none)
_MatchState = tuple[_TrieNode, int, int]


class TermMatcher:
    """A lazily built Levenshtein automaton for a list of terms."""

    def __init__(self, terms: Sequence[Term]) -> None:
        self._terms = terms
        self._symbols: dict[str, int] = {}
        root = _TrieNode()
        for term_id, term in enumerate(terms):
            self._insert(root, term_id, term)
        self._states: list[frozenset[_MatchState]] = []
        self._numbers: dict[frozenset[_MatchState], int] = {}
        self._accepted: list[tuple[int, int]] = []
        self._state([])
        self._state([(root, 0, 0)])
        self._table = np.full((2, len(self._symbols) + 1), _UNKNOWN, np.int32)

    def match(
        self, texts: NormalisedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word indices, term IDs and edit distances of the matching words.

        Each word is matched to its closest term, with ties broken by term order.
        """
        symbols = map_code_points(
            texts.letters, lambda letter: self._symbols.get(letter, 0)
        )
        final_states = np.full(len(texts.starts), _DEAD)
        active_words = np.arange(len(final_states))
        states = np.full(len(final_states), _START)
        offsets, ends = texts.starts, texts.ends
        while len(active_words):
            states = self._advance(states, symbols[offsets])
            offsets = offsets + 1
            final_states[active_words] = states
            remaining = np.flatnonzero((states != _DEAD) & (offsets < ends))
            active_words = active_words[remaining]
            states = states[remaining]
            offsets = offsets[remaining]
            ends = ends[remaining]
        edits, terms = np.array(self._accepted).T
        matched_words = np.flatnonzero(terms[final_states] >= 0)
        return (
            matched_words,
            terms[final_states[matched_words]],
            edits[final_states[matched_words]],
        )

    def _insert(self, node: _TrieNode, term_id: int, term: Term) -> None:
        normalised = normalise_texts([term.text])
        if len(normalised.starts) != 1:
            raise ValueError(f"a term must be one word, unlike {term.text!r}")
        for letter in normalised.words(0, 1)[0]:
            node.edits = max(node.edits, term.edits)
            symbol = self._symbols.setdefault(letter, len(self._symbols) + 1)
            node = node.children.setdefault(symbol, _TrieNode())
        node.edits = max(node.edits, term.edits)
        if not term.stem:
            node.terms.append(term_id)
        elif node.rest is None:
            node.rest = _TrieNode(terms=[term_id], edits=term.edits)
            node.rest.rest = node.rest

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        n_symbols = self._table.shape[1]
        cells = states.astype(np.int64) * n_symbols + symbols
        next_states = self._table.take(cells)
        cache_misses = np.flatnonzero(next_states == _UNKNOWN)
        for cell in np.unique(cells[cache_misses]).tolist():
            state, symbol = divmod(cell, n_symbols)
            self._table[state, symbol] = self._state(
                _iter_transitions(self._states[state], symbol)
            )
        if len(self._table) < len(self._states):
            new_rows = np.full((len(self._states), n_symbols), _UNKNOWN, np.int32)
            self._table = np.vstack([self._table, new_rows])
        next_states[cache_misses] = self._table.take(cells[cache_misses])
        return next_states

    def _state(self, positions: Iterable[_MatchState]) -> int:
        """Get or create the state ID for the closure of ``positions`` under deletions."""
        visited, stack = set(), list(positions)
        while stack:
            node, edits, pending_symbol = position = stack.pop()
            if edits <= node.edits and position not in visited:
                visited.add(position)
                if edits < node.edits and not pending_symbol:
                    stack += [(child, edits + 1, 0) for child in node.children.values()]
        state = frozenset(visited)
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            completed = [
                (node, edits)
                for node, edits, pending_symbol in state
                if not pending_symbol
            ]
            candidates = [
                (edits, term_id) for node, edits in completed for term_id in node.terms
            ]
            matches = [
                (edits, term_id)
                for edits, term_id in candidates
                if edits <= self._terms[term_id].edits
            ]
            self._accepted.append(min(matches, default=(0, -1)))
        return self._numbers[state]


def _iter_transitions(
    state: frozenset[_MatchState], symbol: int
) -> Iterable[_MatchState]:
    for node, edits, pending_symbol in state:
        if pending_symbol:
            if symbol == pending_symbol:
                yield node, edits, 0
            continue
        if node.rest:
            yield node.rest, edits, 0
        if symbol in node.children:
            yield node.children[symbol], edits, 0
        if edits < node.edits:
            yield node, edits + 1, 0
            for expected_symbol, child in node.children.items():
                yield child, edits + 1, 0
                if symbol in child.children:
                    yield child.children[symbol], edits + 1, expected_symbol
