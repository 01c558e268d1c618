"""Compute a tree's exact Shapley values for a batch of rows, in time linear in the tree's size.

For a leaf and a feature on its path, let ``share`` be the product of the cover ratios at that feature's
splits, and ``follows`` be 1 if the row takes all of those branches, else 0. If each feature is present with
probability t, the leaf is reached with weight

    path_weight(t) = product over features of (share * (1 - t) + follows * t).

A Shapley value is the integral over t from 0 to 1 of the feature's marginal contribution (Owen, 1972).
The integrand is a polynomial of degree less than the tree's depth, so Gauss-Legendre quadrature is exact with
a few points. As in Linear TreeShap (Yu et al., 2022), a single depth-first traversal covers all leaves.

A subtree's contributions depend only on the branches a row takes in and above it. Shallow trees have few such
splits, so contributions are precomputed for every combination of branches and stored in lookup tables.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from lurewatch.models.portable import Tree

_SPLITS_PER_TABLE = 6

# The path from the root to a node as (split node, side) pairs, where side is 0 for left and 1 for right.
_Path = tuple[tuple[int, int], ...]


class _LookupTable(NamedTuple):
    """A subtree's ``values`` by feature, indexed by a bitmask with bit i set if the row goes right at ``splits[i]``."""

    splits: list[int]
    values: dict[int, np.ndarray]


def _quadrature(depth: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    return (points + 1) / 2, weights / 2


def add_tree_shapley(tree: Tree, matrix: np.ndarray, totals: np.ndarray) -> None:
    """Add the tree's Shapley values for the rows of ``matrix`` to ``totals``, which has the same shape."""
    if not tree.depth:
        return
    t, weights = _quadrature(tree.depth)
    initial_state = (1.0, np.ones(matrix.shape[1], bool))

    def traverse(
        node: int, path_weight: np.ndarray, path: dict[int, tuple[float, np.ndarray]]
    ) -> np.ndarray:
        """Return the sum of value * path_weight(t) over the leaves under ``node``, per quadrature point and row."""
        if tree.is_leaf[node]:
            return path_weight * tree.value[node]
        feature = tree.feature[node]
        prev_share, prev_follows = path.get(feature, initial_state)
        prev_factor = prev_share * (1 - t) + t
        goes_left = matrix[feature] <= tree.threshold[node]
        subtree_sum = 0.0
        for child, takes_branch in zip(tree.children[node], (goes_left, ~goes_left)):
            cover_ratio = tree.cover[child] / tree.cover[node]
            share = prev_share * cover_ratio
            follows = prev_follows & takes_branch
            # At this feature's splits, a row diverged earlier (0), diverges here (1) or stays on the path (2).
            state = np.add(prev_follows, follows, dtype=np.intp)
            off_path = share * (1 - t)
            on_path = share * (1 - t) + t
            factors = np.array(
                [
                    np.full_like(t, cover_ratio),
                    off_path / prev_factor,
                    on_path / prev_factor,
                ]
            )
            child_sum = traverse(
                child,
                path_weight * factors.T.take(state, axis=1),
                {**path, feature: (share, follows)},
            )
            # These leaves are also counted at the feature's previous split, so add only the difference here.
            gains = (
                np.array([-share / off_path, (1 - share) / on_path])
                - (1 - prev_share) / prev_factor
            )
            off_path_gain, on_path_gain = (gains * weights) @ child_sum
            totals[feature] += (
                off_path_gain * (prev_follows ^ follows) + on_path_gain * follows
            )
            subtree_sum = subtree_sum + child_sum
        return subtree_sum

    traverse(0, np.ones((len(t), 1)), {})


def _leaf_paths(tree: Tree, node: int, path: _Path) -> Iterator[tuple[int, _Path]]:
    if tree.is_leaf[node]:
        yield node, path
        return
    for side, child in enumerate(tree.children[node].tolist()):
        yield from _leaf_paths(tree, child, (*path, (node, side)))


def _table(
    tree: Tree,
    leaves: dict[int, _Path],
    splits: list[int],
    t: np.ndarray,
    weights: np.ndarray,
) -> _LookupTable:
    bitmasks, values = np.arange(1 << len(splits)), {}
    for leaf, path in leaves.items():
        features = sorted({int(tree.feature[node]) for node, _ in path})
        shares = np.ones((len(features), 1))
        follows = np.ones((len(features), len(bitmasks)))
        for node, side in path:
            feature_idx = features.index(tree.feature[node])
            shares[feature_idx] *= (
                tree.cover[tree.children[node, side]] / tree.cover[node]
            )
            follows[feature_idx] *= (bitmasks >> splits.index(node)) & 1 == side
        factors = shares[..., None] * (1 - t) + follows[..., None] * t
        gains = (
            tree.value[leaf]
            * (follows - shares)
            * ((factors.prod(axis=0) / factors) @ weights)
        )
        for feature, gain in zip(features, gains):
            values[feature] = values.get(feature, 0.0) + gain
    return _LookupTable(splits, values)


def _build_lookup_tables(
    tree: Tree,
    quadrature: tuple[np.ndarray, np.ndarray],
    node: int = 0,
    path: _Path = (),
) -> Iterator[_LookupTable]:
    """Yield a lookup table for each maximal subtree that depends on at most ``_SPLITS_PER_TABLE`` splits."""
    leaves = dict(_leaf_paths(tree, node, path))
    splits = sorted({split for leaf_path in leaves.values() for split, _ in leaf_path})
    if len(splits) <= _SPLITS_PER_TABLE:
        yield _table(tree, leaves, splits, *quadrature)
        return
    for side, child in enumerate(tree.children[node].tolist()):
        yield from _build_lookup_tables(tree, quadrature, child, (*path, (node, side)))


def _add_from_tables(
    tree: Tree, tables: list[_LookupTable], matrix: np.ndarray, totals: np.ndarray
) -> None:
    nodes = np.flatnonzero(~tree.is_leaf).tolist()
    goes_right = {
        node: (~(matrix[tree.feature[node]] <= tree.threshold[node])).view(np.uint8)
        for node in nodes
    }
    for splits, values in tables:
        bitmasks = sum(
            goes_right[node] * (1 << bit) for bit, node in enumerate(splits)
        ).astype(np.intp)
        for feature, contributions in values.items():
            totals[feature] += contributions.take(bitmasks)


def build_tree_explainer(tree: Tree) -> Callable[[np.ndarray, np.ndarray], None]:
    """Return a reusable equivalent of ``add_tree_shapley`` for one tree, using lookup tables if it is shallow."""
    if 0 < tree.depth <= _SPLITS_PER_TABLE:
        return partial(
            _add_from_tables,
            tree,
            list(_build_lookup_tables(tree, _quadrature(tree.depth))),
        )
    return partial(add_tree_shapley, tree)
