"""Pearson correlation of all feature pairs in a single scan.

Using one aggregate expression per pair produces plans that take minutes to compile. Instead, each task
reduces its rows to co-moments with a few matrix products, and Spark merges the partial results by pair.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, expr, max_by

from lurewatch.functions.expressions import finite_or_null
from lurewatch.operators.batches import iter_matrix_chunks, select_matrix
from lurewatch.operators.bounded import create_local_df

PAIR_KEYS = ["position_a", "position_b"]
_MOMENT_COLUMNS = ["n", "mean_a", "mean_b", "squares_a", "squares_b", "products"]


def feature_pairs(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return one row per pair in the upper triangle of the feature matrix, including the diagonal."""
    pairs = combinations_with_replacement(range(len(features)), 2)
    rows = [(a, b, features[a], features[b]) for a, b in pairs]
    return create_local_df(
        spark,
        rows,
        "position_a int, position_b int, feature_a string, feature_b string",
    )


def correlation_sql(covariation: str, variation_a: str, variation_b: str) -> str:
    """Build SQL for a correlation coefficient clamped to [-1, 1], or null if either side has zero variance."""
    ratio = finite_or_null(
        f"try_divide({covariation}, sqrt({variation_a}) * sqrt({variation_b}))"
    )
    return f"if(abs({ratio}) > 1, signum({ratio}), {ratio})"


def _chunk_moments(matrix: np.ndarray) -> np.ndarray:
    """Compute the ``_MOMENT_COLUMNS`` for each feature pair over the rows where both are finite.

    Values are centered on a reference row in which both features are finite. This keeps sums small, and
    makes them exactly 0 for a feature that is constant on the pair's rows. A single reference row covers
    all pairs unless no row is complete.
    """
    is_finite = np.isfinite(matrix)
    indicator = is_finite.astype(float)
    moments = np.zeros((len(_MOMENT_COLUMNS), len(matrix), len(matrix)))
    n = moments[0] = indicator @ indicator.T
    finite_counts = is_finite.sum(axis=0)
    pending_pairs = n > 0
    while pending_pairs.any():
        a, b = np.argwhere(pending_pairs)[0]
        ref_row = np.argmax(finite_counts * (is_finite[a] & is_finite[b]))
        covered_pairs = pending_pairs & np.outer(
            is_finite[:, ref_row], is_finite[:, ref_row]
        )
        ref_values = np.where(is_finite[:, ref_row], matrix[:, ref_row], 0.0)[:, None]
        offsets = np.where(is_finite, matrix - ref_values, 0.0)
        sums = offsets @ indicator.T
        mean_offsets = sums / np.maximum(n, 1)
        means = ref_values + mean_offsets
        squares = np.square(offsets) @ indicator.T - sums * mean_offsets
        products = offsets @ offsets.T - sums * mean_offsets.T
        moments[1:, covered_pairs] = np.stack(
            [means, means.T, squares, squares.T, products]
        )[:, covered_pairs]
        pending_pairs &= ~covered_pairs
    return moments


def pearson(
    df: DataFrame,
    features: Sequence[str],
    preprocess: Callable[[np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Return ``feature_pairs`` with ``n_rows``, ``mean_a`` and ``correlation`` over rows where both are finite.

    If given, ``preprocess`` transforms each matrix of feature values within its task, before aggregation.
    """
    n_features = len(features)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        a, b = (index.astype(np.int32) for index in np.triu_indices(n_features))
        for matrix in iter_matrix_chunks(batches, n_features):
            moments = _chunk_moments(preprocess(matrix) if preprocess else matrix)
            yield pa.record_batch(
                [a, b, *moments[:, a, b]], names=PAIR_KEYS + _MOMENT_COLUMNS
            )

    schema = ", ".join(
        [
            *(f"{name} int" for name in PAIR_KEYS),
            *(f"{name} double" for name in _MOMENT_COLUMNS),
        ]
    )
    moments_df = (
        select_matrix(df, features)
        .mapInArrow(compute_partial_moments, schema)
        .filter("n > 0")
    )

    # Center the chunk means on the largest chunk's mean so that equal means cancel exactly.
    ref_means = {
        f"origin_{side}": max_by(f"mean_{side}", "n").over(
            Window.partitionBy(PAIR_KEYS)
        )
        for side in "ab"
    }
    mean_deltas = {f"gap_{side}": expr(f"mean_{side} - origin_{side}") for side in "ab"}

    def merged_moment_sql(moment_col: str, x: str, y: str) -> str:
        return f"sum({moment_col} + n * gap_{x} * gap_{y}) - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n)"

    totals_df = (
        moments_df.withColumns(ref_means)
        .withColumns(mean_deltas)
        .groupBy(PAIR_KEYS)
        .agg(
            expr("bigint(sum(n)) AS n_rows"),
            expr("first(origin_a) + sum(n * gap_a) / sum(n) AS mean_a"),
            expr(merged_moment_sql("squares_a", "a", "a")).alias("variation_a"),
            expr(merged_moment_sql("squares_b", "b", "b")).alias("variation_b"),
            expr(merged_moment_sql("products", "a", "b")).alias("covariation"),
        )
    )
    pairs_df = feature_pairs(df.sparkSession, features)
    return pairs_df.join(broadcast(totals_df), PAIR_KEYS, "left").selectExpr(
        *pairs_df.columns,
        "coalesce(n_rows, 0) AS n_rows",
        "mean_a",
        f"{correlation_sql('covariation', 'variation_a', 'variation_b')} AS correlation",
    )
