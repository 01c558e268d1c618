"""Check optimized random forest row routing and bootstrap sampling against reference implementations."""

import numpy as np
import pytest

from lurewatch.models import tree_growth

N_BINS = [1, 2, 3, 32, 256]
DEPTH = 10


def test_bitset_router_matches_tree_traversal():
    rng = np.random.default_rng(0)
    tree = tree_growth.BinnedTree(DEPTH, powers=2)
    bins = rng.integers(N_BINS, size=(1003, len(N_BINS))).astype(np.uint8)
    rows = np.arange(0, 1003, 2)
    split_nodes = np.flatnonzero(rng.random(len(tree.cut)) < 0.9)
    tree.feature[split_nodes] = rng.integers(1, len(N_BINS), len(split_nodes))
    tree.cut[split_nodes] = rng.integers(np.take(N_BINS, tree.feature[split_nodes]) - 1)
    router = tree_growth._BitsetRouter(bins, N_BINS)
    node_ids = np.ones(len(rows), int)
    for level in range(DEPTH):
        np.testing.assert_array_equal(
            router.nodes(tree, level, rows), node_ids - 2**level
        )
        node_ids = 2 * node_ids + (
            bins[rows, tree.feature[node_ids]] > tree.cut[node_ids]
        )


@pytest.mark.parametrize("n_rows", [1, 4, 1003])
def test_bootstrap_draws_match_numpy_default_rng(n_rows):
    seed = [42, 1, 7, 3, 0]
    expected = np.random.default_rng(seed).integers(2**16, size=n_rows, dtype=np.uint16)
    np.testing.assert_array_equal(tree_growth._bootstrap_draws(seed, n_rows), expected)
