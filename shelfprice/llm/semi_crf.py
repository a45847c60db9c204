"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A segmentation splits a token sequence into labelled segments. Label 0 marks a single token outside
any entity and has an emission score of 0. Every other segment is scored by summing its span-level
feature weights for its label. Each pair of consecutive labels also adds a transition weight.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

FEATURE_BUCKETS = 1 << 16

# (start token, exclusive end token, label)
Segment = tuple[int, int, int]


@dataclass(frozen=True)
class Lattice:
    """Candidate segments over ``size`` tokens, each with a row of feature bucket indices."""

    size: int
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray


class SemiCrf:
    """A semi-Markov CRF with ``labels`` labels, including the outside label."""

    def __init__(self, labels: int) -> None:
        self.weights = np.zeros((FEATURE_BUCKETS, labels - 1), np.float32)
        self.transitions = np.zeros((labels, labels))

    def decode(self, lattice: Lattice) -> list[Segment]:
        """Return the entities on the Viterbi path. Ties resolve to the outside label."""
        scores = self._scores(lattice)
        alpha_end, alpha_start = self._forward(scores, np.maximum)
        entities = []
        end = lattice.size
        label = alpha_end[-1].argmax()
        while end:
            start = (
                end
                - 1
                - _score_segment_extensions(alpha_start, scores, end)[:, label].argmax()
            )
            if label:
                entities.append((int(start), int(end), int(label)))
            end = start
            label = (alpha_end[start] + self.transitions[:, label]).argmax()
        return entities[::-1]

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return each candidate's entity label marginals and the expected transition counts."""
        scores = self._scores(lattice)
        alpha_end, alpha_start = self._forward(scores, np.logaddexp)
        log_z = np.logaddexp.reduce(alpha_end[-1])
        beta_end = np.zeros_like(alpha_end)
        beta_start = np.full_like(alpha_end, -np.inf)
        for start in reversed(range(lattice.size)):
            ends = np.arange(start + 1, min(start + scores.shape[1], lattice.size) + 1)
            beta_start[start] = np.logaddexp.reduce(
                scores[ends, ends - start - 1] + beta_end[ends]
            )
            beta_end[start] = np.logaddexp.reduce(
                self.transitions + beta_start[start], axis=1
            )
        emissions = scores[lattice.ends, lattice.ends - lattice.starts - 1]
        marginals = np.exp(
            alpha_start[lattice.starts] + emissions + beta_end[lattice.ends] - log_z
        )
        transition_probs = np.exp(
            alpha_end[:, :, None] + self.transitions + beta_start[:, None, :] - log_z
        )
        return marginals[:, 1:], transition_probs.sum(axis=0)

    def fit(
        self, examples: Sequence[tuple[Lattice, list[Segment]]], epochs: int = 3
    ) -> SemiCrf:
        """Maximise the likelihood of each lattice's entities by stochastic gradient ascent."""
        rng = np.random.default_rng(0)
        for epoch in range(epochs):
            learning_rate = 0.3 / (1 + epoch)
            for lattice, entities in (
                examples[i] for i in rng.permutation(len(examples))
            ):
                segment_grad, transition_grad = self.expectations(lattice)
                path, position = [0], 0
                for start, end, label in entities:
                    segment_grad[
                        (lattice.starts == start) & (lattice.ends == end), label - 1
                    ] -= 1
                    path = [*path, *[0] * (start - position), label]
                    position = end
                for transition in pairwise([*path, *[0] * (lattice.size - position)]):
                    transition_grad[transition] -= 1
                updates = (learning_rate * segment_grad[:, None, :]).astype(np.float32)
                np.subtract.at(self.weights, lattice.features, updates)
                self.transitions -= learning_rate * transition_grad / lattice.size
        return self

    def _scores(self, lattice: Lattice) -> np.ndarray:
        """Return emission scores indexed by (end, length - 1, label), -inf for non-candidates."""
        lengths = lattice.ends - lattice.starts
        scores = np.full(
            (lattice.size + 1, lengths.max(initial=1), len(self.transitions)), -np.inf
        )
        scores[:, 0, 0] = 0
        scores[lattice.ends, lengths - 1, 1:] = self.weights[lattice.features].sum(
            axis=1
        )
        return scores

    def _forward(
        self, scores: np.ndarray, combine: np.ufunc
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the forward scores for ending and starting a segment at each (position, label)."""
        alpha_end = np.full((len(scores), len(self.transitions)), -np.inf)
        alpha_start = alpha_end.copy()
        alpha_end[0, 0], alpha_start[0] = 0, self.transitions[0]
        for end in range(1, len(scores)):
            alpha_end[end] = combine.reduce(
                _score_segment_extensions(alpha_start, scores, end)
            )
            alpha_start[end] = combine.reduce(
                alpha_end[end, :, None] + self.transitions
            )
        return alpha_end, alpha_start


def _score_segment_extensions(
    alpha_start: np.ndarray, scores: np.ndarray, end: int
) -> np.ndarray:
    """Return path scores up to ``end``, indexed by the last segment's (length - 1, label)."""
    max_length = min(end, scores.shape[1])
    return alpha_start[end - max_length : end][::-1] + scores[end, :max_length]
