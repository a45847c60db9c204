import random
from itertools import combinations
from math import comb

import numpy as np
import pytest

from shelfprice.models.shapley import TreeNode, contributions, extract_leaves

FEATURE_COUNT = 4


def generate_random_tree(rng, depth):
    """Generate a tree that never splits on the last feature and often repeats a feature on a path."""
    nodes = {}

    def build_subtree(row_count, remaining_depth):
        node_id = len(nodes)
        nodes[node_id] = TreeNode(rng.uniform(-1, 1), row_count, -1, -1, -1, None)
        if remaining_depth and row_count > 1 and rng.random() < 0.9:
            left_count = rng.randrange(1, row_count)
            children = build_subtree(left_count, remaining_depth - 1), build_subtree(
                row_count - left_count, remaining_depth - 1
            )
            split = rng.randrange(FEATURE_COUNT - 1), float(rng.randrange(4))
            nodes[node_id] = TreeNode(0.0, row_count, *children, *split)
        return node_id

    build_subtree(1000, depth)
    return nodes


def expected_output(nodes, row, coalition, node_id=0):
    node = nodes[node_id]
    if node.left < 0:
        return node.value
    if node.feature in coalition:
        child = node.left if row[node.feature] <= node.threshold else node.right
        return expected_output(nodes, row, coalition, child)
    return sum(
        nodes[child].rows / node.rows * expected_output(nodes, row, coalition, child)
        for child in (node.left, node.right)
    )


def compute_brute_force_shapley(nodes, row, feature):
    other_features = [other for other in range(FEATURE_COUNT) if other != feature]
    return sum(
        (
            expected_output(nodes, row, {*coalition, feature})
            - expected_output(nodes, row, coalition)
        )
        / (FEATURE_COUNT * comb(len(other_features), size))
        for size in range(FEATURE_COUNT)
        for coalition in combinations(other_features, size)
    )


@pytest.mark.parametrize("seed", range(18))
def test_contributions_match_brute_force_shapley_values(seed):
    rng = random.Random(seed)
    nodes = generate_random_tree(rng, depth=seed % 6)
    weight = 0.1
    rows = np.array(
        [[float(rng.randrange(5)) for _ in range(FEATURE_COUNT)] for _ in range(12)]
    )
    leaves = list(extract_leaves(nodes, weight))
    actual = contributions(leaves, rows)

    expected = [
        [compute_brute_force_shapley(nodes, row, n) for n in range(FEATURE_COUNT)]
        for row in rows
    ]
    np.testing.assert_allclose(actual, weight * np.array(expected), atol=1e-14)
    assert not actual[:, -1].any()
    base_value = sum(leaf.expected for leaf in leaves)
    assert base_value == pytest.approx(weight * expected_output(nodes, rows[0], ()))
