"""Random forests and gradient-boosted trees for large tables: Spark ML's algorithms and models, fit on binned blocks.

Spark ML keeps several objects per row, plus a weight and a node per row and tree for a forest. A block uses one byte
per value. Every pass uses all rows; only the candidate thresholds come from a sample, as they do in Spark ML.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession

from lurewatch.models.tree_growth import BinnedTree, Block, boost_trees, grow_forest
from lurewatch.operators.bounded import create_local_df
from lurewatch.sources.storage import resolve_output_dir

_THRESHOLD_SAMPLE_ROWS = 10_000
_BLOCK_ROWS = 50_000
# Boosting makes hundreds of cheap passes, so tasks must be large enough to amortise the scheduling overhead.
_MIN_BOOSTING_ROWS = 100_000
_MAX_BOOSTING_ROWS = 2_000_000

_NODE_SCHEMA = (
    "treeID int, id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double, "
    "leftChild int, rightChild int, featureIndex int, leftCategoriesOrThreshold array<double>"
)


def _lists_to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _find_bin_thresholds(sample: np.ndarray, max_bins: int) -> np.ndarray:
    """Return the midpoints between adjacent values, reduced to roughly equal-frequency bins if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    selected_indices = []
    if len(values) <= max_bins:
        return midpoints
    for i in range(len(midpoints)):
        target_count = (len(selected_indices) + 1) * len(sample) / max_bins
        if abs(cumulative_counts[i] - target_count) < abs(
            cumulative_counts[i + 1] - target_count
        ):
            selected_indices.append(i)
    return midpoints[selected_indices]


def _bin_features(
    df: DataFrame, n_rows: int, max_bins: int, seed: int
) -> tuple[RDD, list[np.ndarray]]:
    """Return an RDD of blocks and each feature's thresholds. A value's bin is the number of thresholds below it."""
    arrays_df = df.select(vector_to_array("features").alias("values"), "label")
    sample = (
        df.sample(min(1.0, _THRESHOLD_SAMPLE_ROWS / n_rows), seed)
        .select(vector_to_array("features"))
        .toArrow()
    )
    thresholds = [
        _find_bin_thresholds(values, max_bins)
        for values in _lists_to_matrix(sample[0].combine_chunks()).T
    ]

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            matrix = _lists_to_matrix(batch["values"])
            if not np.isfinite(matrix).all():
                raise ValueError("Features must not be NaN or infinite")
            columns = [
                *map(np.searchsorted, thresholds, matrix.T),
                batch["label"].to_numpy(),
            ]
            buffer.append(np.array(columns, np.uint8).T)
            if sum(map(len, buffer)) >= _BLOCK_ROWS:
                yield pa.record_batch({"block": [np.concatenate(buffer).tobytes()]})
                buffer = []
        if buffer:
            yield pa.record_batch({"block": [np.concatenate(buffer).tobytes()]})

    def decode_blocks(partition_id: int, rows: Iterable[Row]) -> Iterator[Block]:
        for block_index, (data,) in enumerate(rows):
            matrix = np.frombuffer(data, np.uint8).reshape(-1, len(thresholds) + 1)
            yield Block(
                (partition_id, block_index), matrix[:, :-1].copy(), matrix[:, -1].copy()
            )

    return (
        arrays_df.mapInArrow(encode_blocks, "block binary").rdd.mapPartitionsWithIndex(
            decode_blocks
        ),
        thresholds,
    )


def _flatten_subtree(
    tree: BinnedTree, thresholds: Sequence[np.ndarray], node: int = 1, first_id: int = 0
) -> list[tuple]:
    """Return depth-first ``_NODE_SCHEMA`` rows. As in Spark ML, sibling leaves with the same prediction are merged."""
    n, total, *sum_squares = tree.sums[node].tolist()
    mean, gain = total / n, float(tree.gain[node])
    if sum_squares:
        node_fields = (
            first_id,
            mean,
            max(sum_squares[0] / n - mean**2, 0.0),
            [n, total, *sum_squares],
            int(n),
        )
    else:
        node_fields = (
            first_id,
            float(mean > 0.5),
            2 * mean * (1 - mean),
            [n - total, total],
            int(n),
        )
        gain = 2 * gain
    if gain:
        left = _flatten_subtree(tree, thresholds, 2 * node, first_id + 1)
        right = _flatten_subtree(
            tree, thresholds, 2 * node + 1, first_id + 1 + len(left)
        )
        if len(left) + len(right) > 2 or left[0][1] != right[0][1]:
            feature = int(tree.feature[node])
            threshold = float(thresholds[feature][tree.cut[node]])
            return [
                (*node_fields, gain, left[0][0], right[0][0], feature, [threshold]),
                *left,
                *right,
            ]
    return [(*node_fields, -1.0, -1, -1, -1, [])]


def _save_spark_model(
    spark: SparkSession,
    folder: str,
    model_class: type,
    params: dict,
    trees: Sequence[tuple[BinnedTree, float]],
    thresholds: Sequence[np.ndarray],
) -> None:
    """Write weighted trees in Spark ML's saved model format, the only way to construct such a model from Python."""

    def build_metadata(class_name: str, param_map: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "binned",
        }
        return json.dumps(
            header | {"paramMap": param_map, "defaultParamMap": {}} | sizes
        )

    sizes = {"numFeatures": len(thresholds), "numClasses": 2, "numTrees": len(trees)}
    metadata = build_metadata(f"classification.{model_class.__name__}", params, **sizes)
    create_local_df(spark, [[metadata]], "text string").coalesce(1).write.text(
        f"{folder}/metadata"
    )
    tree_classes = {
        "gini": "classification.DecisionTreeClassification",
        "variance": "regression.DecisionTreeRegression",
    }
    metadata = build_metadata(
        f"{tree_classes[params['impurity']]}Model", {"impurity": params["impurity"]}
    )
    weights = [(tree_id, metadata, weight) for tree_id, (_, weight) in enumerate(trees)]
    weights = create_local_df(
        spark, weights, "treeID int, metadata string, weights double"
    )
    weights.coalesce(1).write.parquet(f"{folder}/treesMetadata")
    nodes = [
        (tree_id, *row)
        for tree_id, (tree, _) in enumerate(trees)
        for row in _flatten_subtree(tree, thresholds)
    ]
    nodes = create_local_df(spark, nodes, _NODE_SCHEMA)
    split_expr = (
        "struct(featureIndex, leftCategoriesOrThreshold, -1 AS numCategories) AS split"
    )
    node_expr = f"struct({', '.join(nodes.columns[1:-2])}, {split_expr}) AS nodeData"
    nodes.selectExpr("treeID", node_expr).write.parquet(f"{folder}/data")


def _extract_params(estimator: RandomForestClassifier | GBTClassifier) -> dict:
    return {param.name: value for param, value in estimator.extractParamMap().items()}


class BinnedForest(RandomForestClassifier):
    """Random forest for 0/1 labels. Supports ``numTrees``, ``maxDepth``, ``maxBins`` (up to 256) and ``seed``."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        spark = dataset.sparkSession
        folder = resolve_output_dir(dataset.sparkSession, "forest")
        blocks, thresholds = _bin_features(
            dataset, dataset.count(), self.getMaxBins(), self.getSeed()
        )
        n_bins = [len(bin_edges) + 1 for bin_edges in thresholds]
        trees = grow_forest(
            blocks, n_bins, self.getNumTrees(), self.getMaxDepth(), self.getSeed()
        )
        _save_spark_model(
            spark,
            folder,
            RandomForestClassificationModel,
            _extract_params(self),
            [(t, 1.0) for t in trees],
            thresholds,
        )
        return RandomForestClassificationModel.load(folder)


class BinnedBoosting(GBTClassifier):
    """Boosted trees. Supports ``maxIter``, ``stepSize``, ``maxDepth``, ``maxBins`` (up to 256) and ``seed``."""

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        spark = dataset.sparkSession
        folder = resolve_output_dir(dataset.sparkSession, "boosting")
        n_rows = dataset.count()
        blocks, thresholds = _bin_features(
            dataset, n_rows, self.getMaxBins(), self.getSeed()
        )
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = min(
            math.ceil(n_rows / _MIN_BOOSTING_ROWS),
            n_cores * math.ceil(n_rows / n_cores / _MAX_BOOSTING_ROWS),
        )
        weights = [1.0] + [self.getStepSize()] * (self.getMaxIter() - 1)
        repartitioned = (
            blocks.keyBy(lambda block: sum(block.place))
            .partitionBy(n_partitions, int)
            .values()
        )
        trees = boost_trees(
            repartitioned,
            [len(bin_edges) + 1 for bin_edges in thresholds],
            weights,
            self.getMaxDepth(),
        )
        _save_spark_model(
            spark,
            folder,
            GBTClassificationModel,
            _extract_params(self),
            list(zip(trees, weights)),
            thresholds,
        )
        return GBTClassificationModel.load(folder)
