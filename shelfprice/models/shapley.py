"""Exact SHAP values for a tree ensemble, computed in batches inside Spark tasks.

These are the path-dependent values of Lundberg, Erion and Lee (arXiv:1802.03888): absent features
are marginalized using each node's training row count. The values are additive over leaves, and a
leaf's contribution depends only on which feature bounds on its path a row satisfies. Each leaf
therefore gets a small precomputed lookup table, and explaining a row takes one lookup per leaf.

This module imports nothing from the package so that it can be pickled by value for executors.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import comb, inf, prod
from typing import NamedTuple

import numpy as np


class TreeNode(NamedTuple):
    """A tree node. Rows with ``feature <= threshold`` go left; a leaf's ``left`` is negative."""

    value: float
    rows: int
    left: int
    right: int
    feature: int
    threshold: float | None


class _FeatureBound(NamedTuple):
    """A feature's allowed interval on a path, and the fraction of training rows passing its splits."""

    above: float = -inf
    up_to: float = inf
    share: float = 1.0


@dataclass(frozen=True)
class Leaf:
    """A leaf's SHAP contributions. Bit i of a ``table`` row index is set if bound i is satisfied."""

    bounds: dict[int, _FeatureBound]
    table: np.ndarray
    expected: float


def extract_leaves(nodes: Mapping[int, TreeNode], weight: float) -> Iterator[Leaf]:
    """Yield the leaves of the tree rooted at node 0, scaling their outputs by ``weight``."""
    stack: list[tuple[TreeNode, dict[int, _FeatureBound]]] = [(nodes[0], {})]
    while stack:
        node, bounds = stack.pop()
        if node.left < 0:
            cover_fractions = [bound.share for bound in bounds.values()]
            output = weight * node.value
            yield Leaf(
                bounds,
                output * _build_unit_shap_table(cover_fractions),
                output * prod(cover_fractions),
            )
            continue
        lower, upper, cover_fraction = bounds.get(node.feature, _FeatureBound())
        for child, interval in (
            (nodes[node.left], (lower, min(upper, node.threshold))),
            (nodes[node.right], (max(lower, node.threshold), upper)),
        ):
            bound = _FeatureBound(*interval, cover_fraction * child.rows / node.rows)
            stack.append((child, bounds | {node.feature: bound}))


def contributions(leaves: Sequence[Leaf], feature_matrix: np.ndarray) -> np.ndarray:
    """Compute SHAP values for a rows-by-features matrix, returning an array of the same shape."""
    columns = np.ascontiguousarray(feature_matrix.T)
    shap_values = np.zeros_like(columns)
    for leaf in leaves:
        bitmask = np.zeros(len(feature_matrix), dtype=np.intp)
        for bit, (feature, bound) in enumerate(leaf.bounds.items()):
            in_bounds = (columns[feature] > bound.above) & (
                columns[feature] <= bound.up_to
            )
            bitmask |= in_bounds.astype(np.intp) << bit
        for bit, feature in enumerate(leaf.bounds):
            shap_values[feature] += leaf.table[:, bit].take(bitmask)
    return shap_values.T


def _build_unit_shap_table(cover_fractions: Sequence[float]) -> np.ndarray:
    """Build the SHAP table for a leaf with output 1, indexed by in-bounds bitmask and feature.

    A coalition's probability of reaching the leaf is the product of a 0/1 indicator for each member
    and the cover fraction of each other feature. Expanding these factors as a polynomial sums the
    coalitions by size.
    """
    feature_count = len(cover_fractions)
    size_weights = [
        1 / (feature_count * comb(feature_count - 1, size))
        for size in range(feature_count)
    ]
    table = np.zeros((2**feature_count, feature_count))
    for bitmask, feature in np.ndindex(table.shape):
        in_bounds = [bitmask >> bit & 1 for bit in range(feature_count)]
        sums_by_size = np.ones(1)
        for other in range(feature_count):
            if other != feature:
                sums_by_size = np.convolve(
                    sums_by_size, (cover_fractions[other], in_bounds[other])
                )
        table[bitmask, feature] = (
            in_bounds[feature] - cover_fractions[feature]
        ) * sums_by_size.dot(size_weights)
    return table
