"""Tests for computing Shapley values of shallow trees from lookup tables."""

import numpy as np
import pytest

from lurewatch.explain import tree_shapley
from lurewatch.models.portable import Tree

FEATURES = ["a", "b", "c", "d"]


def generate_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    """Generate a possibly unbalanced tree of exactly the given depth. Features can repeat along a path."""
    nodes = []

    def add_node(levels: int, cover: float, is_leftmost: bool) -> int:
        node_id = len(nodes)
        nodes.append(
            dict.fromkeys(
                ["feature", "threshold", "left_node", "right_node", "leaf_value"]
            )
        )
        nodes[node_id]["cover"] = cover
        if levels and (is_leftmost or rng.random() < 0.8):
            p = rng.uniform(0.01, 0.99)
            left = add_node(levels - 1, cover * p, is_leftmost)
            right = add_node(levels - 1, cover * (1 - p), False)
            feature = FEATURES[rng.integers(len(FEATURES))]
            threshold = rng.integers(-2, 2)
            nodes[node_id].update(
                feature=feature, threshold=threshold, left_node=left, right_node=right
            )
        else:
            nodes[node_id]["leaf_value"] = rng.normal()
        return node_id

    add_node(depth, 1e6, True)
    return Tree(nodes, FEATURES)


@pytest.mark.parametrize("depth", range(1, 7))
def test_shallow_tree_uses_lookup_table_and_matches_traversal(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    tree = generate_random_tree(rng, depth)
    matrix = rng.choice([-2, -1, 0, 1, 2, np.nan, np.inf], (len(FEATURES), 2000))
    expected = np.zeros_like(matrix)
    actual = np.zeros_like(matrix)
    tree_shapley.add_tree_shapley(tree, matrix, expected)
    monkeypatch.setattr(tree_shapley, "add_tree_shapley", None)
    tree_shapley.build_tree_explainer(tree)(matrix, actual)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-12)
