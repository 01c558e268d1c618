"""Boosting histograms aggregate only counts and sums, but the fitted trees retain per-node variance statistics."""

import numpy as np
import pytest

from lurewatch.models import tree_growth
from lurewatch.sources.storage import ensure_checkpoint_dir

N_BINS = [1, 2, 3, 32, 32, 256]


@pytest.fixture
def blocks():
    rng = np.random.default_rng(0)
    bins = rng.integers(N_BINS, size=(3, 401, len(N_BINS))).astype(np.uint8)
    labels = (bins[..., 3] + 9 * bins[..., 2] + rng.normal(0, 5, (3, 401)) > 25).astype(
        np.uint8
    )
    return [
        tree_growth.Block((0, index), *arrays)
        for index, arrays in enumerate(zip(bins, labels))
    ]


def test_node_histograms_contain_only_counts_and_sums(blocks):
    fields, (_, bins, labels) = tree_growth._fields(N_BINS), blocks[0]
    packed = tree_growth._pack_block(fields, 1, blocks[0])
    tree = tree_growth.BinnedTree(1, powers=2)
    [(actual,)] = tree_growth._compute_node_histograms(fields, tree, [1], [packed])
    expected = [
        [np.bincount(column, weights, 256) for weights in (None, 2.0 * labels - 1)]
        for column in bins.T
    ]
    np.testing.assert_array_equal(actual, np.transpose(expected, (0, 2, 1)))


def test_every_node_stores_target_count_sum_and_sum_of_squares(spark, blocks):
    ensure_checkpoint_dir(spark)
    weights, depth = [1.0, 0.1, 0.1], 3
    trees = tree_growth.boost_trees(
        spark.sparkContext.parallelize(blocks, 2), N_BINS, weights, depth
    )
    bins = np.vstack([b.bins for b in blocks])
    signs = 2.0 * np.hstack([b.labels for b in blocks]) - 1
    targets, margins = signs, np.zeros(len(signs))
    for tree, weight in zip(trees, weights, strict=True):
        stack = [(1, np.arange(len(signs)))]
        while stack:
            node, rows = stack.pop()
            np.testing.assert_allclose(
                tree.sums[node],
                [(targets[rows] ** k).sum() for k in range(3)],
                atol=1e-3,
            )
            if tree.gain[node]:
                goes_right = bins[rows, tree.feature[node]] > tree.cut[node]
                stack += [
                    (2 * node, rows[~goes_right]),
                    (2 * node + 1, rows[goes_right]),
                ]
            else:
                margins[rows] += weight * targets[rows].mean()
        targets = 4 * signs / (1 + np.exp(2 * signs * margins))
