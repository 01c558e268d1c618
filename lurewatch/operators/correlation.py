"""Compute and analyse correlation matrices.

A *matrix* here is a long-format table with one row per feature pair in the upper triangle, including the diagonal.
Its columns are position_a, position_b, feature_a, feature_b and correlation (null where undefined).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from lurewatch.operators.kendall import kendall
from lurewatch.operators.pearson import PAIR_KEYS, pearson
from lurewatch.operators.spearman import rank_features, spearman

# Absolute correlations above which two features are considered redundant or share a network edge, respectively.
REDUNDANCY_THRESHOLD = 0.8
NETWORK_EDGE_THRESHOLD = 0.7

_MATRIX_COLUMNS = [*PAIR_KEYS, "feature_a", "feature_b", "correlation"]


def compute_correlation_matrices(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson, Spearman and Kendall matrices, labelled by ``method``. Features must have no missing values."""
    ranked = rank_features(df, features)
    matrices = {
        "pearson": pearson(df, features),
        "spearman": spearman(ranked),
        "kendall": kendall(ranked),
    }
    method_dfs = (
        matrix.select(lit(method).alias("method"), *_MATRIX_COLUMNS)
        for method, matrix in matrices.items()
    )
    return reduce(DataFrame.union, method_dfs)


def off_diagonal(matrix: DataFrame) -> DataFrame:
    return matrix.filter("position_a < position_b")


def symmetrize(matrix: DataFrame) -> DataFrame:
    """Return the full symmetric matrix, with each off-diagonal pair in both orders."""
    pairs = matrix.withColumn(
        "swap",
        expr("explode(if(position_a = position_b, array(false), array(false, true)))"),
    )
    swapped_cols = {
        f"{column}_{side}": expr(f"if(swap, {column}_{other_side}, {column}_{side})")
        for column in ("position", "feature")
        for side, other_side in ("ab", "ba")
    }
    return pairs.withColumns(swapped_cols).drop("swap")


def filter_strong_pairs(
    matrix: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    return off_diagonal(matrix).filter(F.abs("correlation") > threshold)


def get_strongest_pairs(matrix: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` pairs by absolute correlation, breaking ties at nine decimal places by position."""
    pairs = (
        off_diagonal(matrix)
        .withColumn("abs_correlation", F.abs("correlation"))
        .dropna(subset="correlation")
    )
    sort_keys = [F.round("abs_correlation", 9).desc(), *PAIR_KEYS]
    rank = row_number().over(Window.orderBy(*sort_keys)).alias("pair_rank")
    return (
        pairs.orderBy(*sort_keys)
        .limit(top_n)
        .select("feature_a", "feature_b", rank, "abs_correlation")
    )


def preview_matrices(full_matrices: DataFrame, size: int = 10) -> DataFrame:
    """Return each symmetric matrix's top-left block, rounded to two decimals, with one row per method and feature."""
    submatrices = full_matrices.filter(
        (col("position_a") < size) & (col("position_b") < size)
    )
    cells = sort_array(
        collect_list(struct("position_b", F.round("correlation", 2).alias("rounded")))
    )
    return submatrices.groupBy(
        "method",
        (col("position_a") + 1).alias("position"),
        col("feature_a").alias("feature"),
    ).agg(cells["rounded"].alias("correlations"))


def flag_redundant_features(
    matrix: DataFrame, threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Return each feature's maximum absolute correlation with any preceding feature, and whether it is ``kept``."""
    preceding_corr = when(col("position_a") < col("position_b"), F.abs("correlation"))
    return (
        matrix.groupBy(
            col("feature_b").alias("feature"), (col("position_b") + 1).alias("position")
        )
        .agg(F.max(preceding_corr).alias("max_earlier"))
        .withColumn("kept", coalesce(col("max_earlier") <= threshold, lit(True)))
    )


def network_edges(
    matrix: DataFrame, threshold: float = NETWORK_EDGE_THRESHOLD
) -> DataFrame:
    return filter_strong_pairs(matrix, threshold).select(
        "feature_a", "feature_b", F.abs("correlation").alias("weight")
    )


def network_nodes(
    matrix: DataFrame, threshold: float = NETWORK_EDGE_THRESHOLD
) -> DataFrame:
    """Return each feature's degree, strength, neighbours and ``penalty``.

    ``penalty`` is 1 minus the feature's mean absolute correlation with all other features.
    """
    weight = when(col("position_a") != col("position_b"), F.abs("correlation"))
    is_edge = weight > threshold
    neighbours = sort_array(
        collect_list(when(is_edge, struct("position_b", "feature_b")))
    )
    return (
        symmetrize(matrix)
        .groupBy(col("feature_a").alias("feature"))
        .agg(
            count_if(is_edge).cast("int").alias("degree"),
            F.sum(when(is_edge, weight).otherwise(0.0)).alias("strength"),
            array_join(neighbours["feature_b"], ",").alias("neighbours"),
            (1 - avg(weight)).alias("penalty"),
        )
    )


def drop_label_pairs(matrix: DataFrame) -> DataFrame:
    """Drop the pairs involving ``label``, which must be the matrix's last feature."""
    return matrix.filter("feature_b != 'label'")


def label_correlations(matrix: DataFrame) -> DataFrame:
    """Return (feature, label_correlation), with 0 where undefined. ``label`` must be the matrix's last feature."""
    return (
        off_diagonal(matrix)
        .filter("feature_b = 'label'")
        .selectExpr(
            "feature_a AS feature", "coalesce(correlation, 0D) AS label_correlation"
        )
    )
