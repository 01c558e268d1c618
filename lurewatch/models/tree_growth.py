"""Train random forests and gradient-boosted trees on blocks of binned rows, one tree level per Spark job.

Tasks build histograms by node, feature and bin, and Spark aggregates them. All sums that determine a split
are exact, so the trees do not depend on how the blocks are partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

# Up to this depth, routing with one row bitset per node is cheaper than traversing the tree row by row.
_BITSET_LEVELS = 7
_WORD_BITS = 12
_RESIDUAL_STEP = 2.0**-22
_ROUNDS_PER_CHECKPOINT = 10
_HISTOGRAM_BATCH_SIZE = 100


class Block(NamedTuple):
    """A block of binned rows. ``bins`` has shape (rows, features); ``place`` seeds the block's bootstrap samples."""

    place: tuple[int, int]
    bins: np.ndarray
    labels: np.ndarray


class BinnedTree:
    """An array-backed decision tree over binned features, rooted at node 1.

    A row goes from node i to 2i + 1 if its bin for ``feature`` exceeds ``cut``, and to 2i otherwise. Only split
    nodes have a nonzero ``gain`` (variance reduction). ``sums`` holds the target's power sums, starting at power 0.
    """

    def __init__(self, depth: int, powers: int):
        self.feature = np.zeros(2 << depth, np.intp)
        self.cut = np.full(2 << depth, 255, np.uint8)
        self.gain = np.zeros(2 << depth)
        self.sums = np.zeros((2 << depth, powers))

    def split(
        self, level: int, histograms: np.ndarray, features: np.ndarray | None = None
    ) -> "BinnedTree":
        """Split a level's nodes using ``histograms``, indexed by node, feature (all or ``features``), bin and power."""
        for node, histogram in enumerate(histograms, 1 << level):
            if level and not self.gain[node // 2]:
                continue
            left = histogram.cumsum(axis=1)
            self.sums[node] = left[0, -1]
            right = self.sums[node] - left
            mean_left, mean_right = (
                side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
            )
            gains = left[..., 0] * right[..., 0] * (mean_left - mean_right) ** 2
            best = candidate, threshold = divmod(gains.argmax(), gains.shape[1])
            if gains[best] > 0:
                self.feature[node] = (
                    candidate
                    if features is None
                    else features[node - (1 << level), candidate]
                )
                self.cut[node], self.gain[node] = (
                    threshold,
                    gains[best] / self.sums[node, 0] ** 2,
                )
                self.sums[2 * node : 2 * node + 2] = left[best], right[best]
        return self


def _poisson_quantiles() -> np.ndarray:
    """Build a lookup table that maps each 16-bit draw to a Poisson(1) bootstrap count."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return cdf.searchsorted((np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def _bootstrap_draws(seed: Sequence[int], n_rows: int) -> np.ndarray:
    """Draw one random 16-bit integer per row, taking four from each 64-bit generator output."""
    return (
        np.random.PCG64(seed)
        .random_raw(math.ceil(n_rows / 4))
        .astype("<u8", copy=False)
        .view("<u2")[:n_rows]
    )


class _BitsetRouter:
    """Routes a block's rows through trees. Every possible split is precomputed as a row bitset shared by all trees."""

    def __init__(self, bins: np.ndarray, n_bins: Sequence[int]):
        self.bins, self.n_bins = bins, np.array(n_bins)
        self.first_test = self.n_bins.cumsum() - self.n_bins
        self.tests = np.array(
            [
                np.packbits(col > cut)
                for col, n in zip(bins.T.copy(), n_bins)
                for cut in range(n)
            ]
        )

    def nodes(self, tree: BinnedTree, level: int, rows: np.ndarray) -> np.ndarray:
        """Return each row's node at ``level``, as an offset from the first node of that level."""
        test_ids = self.first_test[tree.feature] + np.minimum(
            tree.cut, self.n_bins[tree.feature] - 1
        )
        n_rows, n_features = self.bins.shape
        nodes = np.ones(n_rows, np.uint8)
        bitsets = np.empty((2 << _BITSET_LEVELS, self.tests.shape[1]), np.uint8)
        bitsets[1] = 255
        for start in (
            1 << parent_level for parent_level in range(min(level, _BITSET_LEVELS))
        ):
            parents = bitsets[start : 2 * start]
            children = bitsets[2 * start : 4 * start]
            right = np.bitwise_and(
                parents, self.tests[test_ids[start : 2 * start]], out=children[1::2]
            )
            np.bitwise_xor(parents, right, out=children[::2])
            nodes += nodes + np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
        nodes = nodes.take(rows).astype(np.intp)
        for _ in range(_BITSET_LEVELS, level):
            nodes += nodes + (
                self.bins.take(rows * n_features + tree.feature.take(nodes))
                > tree.cut.take(nodes)
            )
        return nodes - (1 << level)


def _grow_forest_level(
    blocks: RDD, trees: list[BinnedTree], level: int, n_bins: Sequence[int], seed: int
) -> list:
    n_features = len(n_bins)
    max_bins = max(n_bins)
    subset_size = math.ceil(math.sqrt(len(n_bins)))

    def sample_features(tree_id: int) -> np.ndarray:
        return (
            np.random.default_rng([seed, 0, tree_id, level])
            .random((1 << level, n_features))
            .argsort()[:, :subset_size]
        )

    def build_histograms(own: Iterable[Block]) -> Iterator[tuple]:
        quantiles = _poisson_quantiles()
        subsets = [sample_features(tree_id).T.copy() for tree_id in range(len(trees))]
        counts = np.zeros((len(trees), subset_size, 2 * max_bins << level), np.int32)
        for block_id, bins, labels in own:
            router = _BitsetRouter(bins, n_bins)
            for tree_id, tree in enumerate(trees):
                sample_counts = quantiles.take(
                    _bootstrap_draws([seed, 1, tree_id, *block_id], len(labels))
                )
                rows = np.flatnonzero(sample_counts > 0)
                weights = sample_counts.take(rows).astype(np.int32)
                nodes = router.nodes(tree, level, rows)
                row_offsets = rows * n_features
                bin_offsets = (2 * nodes + labels.take(rows)) * max_bins
                for histogram, features in zip(counts[tree_id], subsets[tree_id]):
                    np.add.at(
                        histogram,
                        bin_offsets + bins.take(row_offsets + features.take(nodes)),
                        weights,
                    )
        for tree_id, histograms in enumerate(counts):
            indices = np.flatnonzero(histograms > 0)
            yield tree_id, (indices.astype(np.int32), histograms.take(indices))

    def merge_and_split(group: tuple[int, Iterable[tuple]]) -> tuple[int, BinnedTree]:
        (tree_id, partials), totals = group, np.zeros(
            subset_size * 2 * max_bins << level
        )
        for indices, n in partials:
            totals[indices] += n
        histograms = totals.reshape(subset_size, -1, 2, max_bins).transpose(1, 0, 3, 2)
        histograms[..., 0] += histograms[..., 1]
        return tree_id, trees[tree_id].split(
            level, histograms, sample_features(tree_id)
        )

    n_partitions = min(len(trees), blocks.getNumPartitions())
    updated = (
        blocks.mapPartitions(build_histograms)
        .groupByKey(n_partitions, int)
        .map(merge_and_split)
        .collectAsMap()
    )
    return [updated[tree_id] for tree_id in range(len(trees))]


def grow_forest(
    blocks: RDD, n_bins: Sequence[int], n_trees: int, depth: int, seed: int
) -> list[BinnedTree]:
    """Train a random forest on bootstrap samples, using Gini impurity and sqrt(n_features) candidates per node.

    All trees are trained in the same passes over the data.
    """
    trees = [BinnedTree(depth, powers=2) for _ in range(n_trees)]
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for level in range(depth):
            trees = _grow_forest_level(blocks, trees, level, n_bins, seed)
    finally:
        blocks.unpersist()
    return trees


class _BitField(NamedTuple):
    """The location of a feature's bin index in a packed word. Features that share a word are aggregated together."""

    word: int
    shift: int
    bits: int


class _Packed(NamedTuple):
    """A bit-packed block: ``words`` of shape (words, rows), labels of -1 and 1, and the ensemble's current margins.

    ``squares`` holds the sum of squared targets for each completed tree and leaf.
    """

    words: np.ndarray
    signs: np.ndarray
    squares: np.ndarray
    margins: np.ndarray | None = None

    def targets(self) -> np.ndarray:
        """Return the labels for the first tree, or else the logistic loss residuals, quantized to keep sums exact."""
        signs = self.signs.astype(float)
        if self.margins is None:
            return signs
        residuals = 4 * signs / (1 + np.exp(2 * signs * self.margins))
        return np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP

    def only(self, rows: np.ndarray) -> "_Packed":
        margins = None if self.margins is None else self.margins.take(rows)
        return self._replace(
            words=self.words.take(rows, axis=1),
            signs=self.signs.take(rows),
            margins=margins,
        )


def _fields(n_bins: Sequence[int]) -> list[_BitField]:
    fields, used_bits = {}, [0] * len(n_bins)
    for feature in sorted(range(len(n_bins)), key=lambda feature: -n_bins[feature]):
        bits = (n_bins[feature] - 1).bit_length()
        word = next(
            word for word, n_used in enumerate(used_bits) if n_used + bits <= _WORD_BITS
        )
        fields[feature] = _BitField(word, used_bits[word], bits)
        used_bits[word] += bits
    return [fields[feature] for feature in range(len(n_bins))]


def _pack_block(fields: list[_BitField], depth: int, block: Block) -> _Packed:
    words = np.zeros((max(fields).word + 1, len(block.labels)), np.uint16)
    for field, bins in zip(fields, block.bins.T):
        words[field.word] |= bins.astype(np.uint16) << field.shift
    return _Packed(
        words, 2 * block.labels.astype(np.int8) - 1, np.zeros((0, 2 << depth))
    )


def _leaf_masks(
    fields: list[_BitField], tree: BinnedTree, block: _Packed
) -> dict[int, np.ndarray]:
    """Return a boolean row mask for each current leaf of the tree."""
    masks = {1: np.ones(len(block.signs), bool)}
    for node in np.flatnonzero(tree.gain).tolist():
        (word, shift, bits), parent_mask = fields[tree.feature[node]], masks.pop(node)
        right_mask = parent_mask & (
            (block.words[word] & ((1 << bits) - 1 << shift))
            > (int(tree.cut[node]) << shift)
        )
        masks[2 * node], masks[2 * node + 1] = parent_mask ^ right_mask, right_mask
    return masks


def _add_tree(
    fields: list[_BitField], tree: BinnedTree, weight: float, block: _Packed
) -> _Packed:
    dtype = np.min_scalar_type(len(tree.gain)).type
    leaves = sum(
        mask.view(np.uint8) * dtype(leaf)
        for leaf, mask in _leaf_masks(fields, tree, block).items()
    )
    outputs = (weight * tree.sums[:, 1] / np.maximum(tree.sums[:, 0], 1)).take(leaves)
    squares = np.vstack(
        [block.squares, np.bincount(leaves, block.targets() ** 2, len(tree.gain))]
    )
    return block._replace(
        squares=squares,
        margins=outputs if block.margins is None else block.margins + outputs,
    )


def _compute_node_histograms(
    fields: list[_BitField], tree: BinnedTree, nodes: list[int], own: Iterable[_Packed]
) -> list[np.ndarray]:
    # Accumulate row counts in the real part and target sums in the imaginary part to compute both in one pass.
    word_stats = np.zeros((max(fields).word + 1, len(nodes), 1 << _WORD_BITS), complex)
    for block in own:
        masks = _leaf_masks(fields, tree, block)
        for position, node in enumerate(nodes):
            node_block = block.only(np.flatnonzero(masks[node])) if node > 1 else block
            row_stats = np.ones(len(node_block.signs), complex)
            row_stats.imag = node_block.targets()
            for words, totals in zip(node_block.words, word_stats[:, position]):
                np.add.at(totals, words.astype(np.intp), row_stats)
    word_stats = np.ascontiguousarray(word_stats.transpose(0, 2, 1))
    histograms = np.zeros(
        (len(fields), 1 << max(field.bits for field in fields), len(nodes)), complex
    )
    for histogram, (word, shift, bits) in zip(histograms, fields):
        histogram[: 1 << bits] = (
            word_stats[word]
            .reshape(-1, 1 << bits, 1 << shift, len(nodes))
            .sum(axis=0)
            .sum(axis=1)
        )
    return [np.stack([histograms.real, histograms.imag], axis=-1).transpose(2, 0, 1, 3)]


def _grow_regression_tree(
    packed: RDD, fields: list[_BitField], depth: int
) -> BinnedTree:
    """Train a regression tree, aggregating only the smaller child and deriving its sibling by histogram subtraction."""
    tree = BinnedTree(depth, powers=2)

    def aggregate_histograms(nodes: list[int]) -> np.ndarray:
        partials = packed.mapPartitions(
            partial(_compute_node_histograms, fields, tree, nodes)
        )
        return (
            partials.treeReduce(add)
            if partials.getNumPartitions() > _HISTOGRAM_BATCH_SIZE
            else partials.reduce(add)
        )

    histograms = aggregate_histograms([1])
    tree.split(0, histograms)
    for level in range(1, depth):
        start = 1 << level
        if not (parents := np.flatnonzero(tree.gain[start // 2 : start])).size:
            break
        smaller_children = (
            2 * parents
            + tree.sums[start : 2 * start, 0].reshape(-1, 2).argmin(axis=1)[parents]
        )
        parent_histograms = histograms[parents]
        histograms = np.zeros((start, *histograms.shape[1:]))
        histograms[smaller_children] = aggregate_histograms(
            (start + smaller_children).tolist()
        )
        histograms[smaller_children ^ 1] = (
            parent_histograms - histograms[smaller_children]
        )
        tree.split(level, histograms)
    return tree


def boost_trees(
    blocks: RDD, n_bins: Sequence[int], weights: Sequence[float], depth: int
) -> list[BinnedTree]:
    """Train one boosted regression tree per weight. The weighted sum of their leaf means is half the log-odds."""
    fields, trees = _fields(n_bins), []
    active_rdds = [blocks.map(partial(_pack_block, fields, depth))]
    try:
        for weight in weights:
            packed = active_rdds[-1].persist(StorageLevel.MEMORY_AND_DISK)
            if len(trees) % _ROUNDS_PER_CHECKPOINT == 0:
                packed.checkpoint()
            trees.append(_grow_regression_tree(packed, fields, depth))
            for previous_rdd in active_rdds[:-1]:
                previous_rdd.unpersist()
            active_rdds = [
                packed,
                packed.map(partial(_add_tree, fields, trees[-1], weight)),
            ]
        # Sums of squares are needed only for node impurities, not for splits, so aggregate them once at the end.
        squares = active_rdds[-1].map(lambda block: block.squares).treeReduce(add)
    finally:
        for packed in active_rdds:
            packed.unpersist()
    for node in range((1 << depth) - 1, 0, -1):
        squares[:, node] += squares[:, 2 * node] + squares[:, 2 * node + 1]
    for tree, tree_squares in zip(trees, squares):
        tree.sums = np.column_stack([tree.sums, tree_squares])
    return trees
