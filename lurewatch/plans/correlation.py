"""Jobs that compute feature-to-feature and feature-to-label correlations."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lurewatch.inputs import load_imputed_scans, load_labelled_scans
from lurewatch.operators import correlation
from lurewatch.operators.cleaning import fill_with_median
from lurewatch.operators.kendall import estimate_rank_correlations, kendall
from lurewatch.operators.pearson import pearson
from lurewatch.operators.spearman import rank_features, spearman
from lurewatch.sources.parallelism import CHEAP_ROWS_PER_TASK, spread
from lurewatch.sources.storage import checkpoint, resolve_output_dir, replace_table
from lurewatch.sources.tables import CHECKS, MEASURES, read_table

log = logging.getLogger(__name__)

_PAIR_COLUMNS = ["feature_a", "feature_b", "correlation"]


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of measures using pairwise-complete scans."""
    matrix = pearson(load_labelled_scans(spark, data_dir), MEASURES)
    return correlation.off_diagonal(matrix).select(
        "feature_a", "feature_b", "n_rows", "correlation"
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Spearman correlation of every pair of median-imputed measures."""
    matrix = spearman(rank_features(load_imputed_scans(spark, data_dir), MEASURES))
    return correlation.off_diagonal(matrix).select(_PAIR_COLUMNS)


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall tau-b of every pair of median-imputed measures."""
    matrix = kendall(rank_features(load_imputed_scans(spark, data_dir), MEASURES))
    return correlation.off_diagonal(matrix).select(_PAIR_COLUMNS)


def approx_rank_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Spearman and Kendall matrices to within 0.02 without ranking rows."""
    return estimate_rank_correlations(load_imputed_scans(spark, data_dir), MEASURES)


def top_correlated_pairs(
    spark: SparkSession, data_dir: str, count: int = 15
) -> DataFrame:
    """List the pairs of measures with the strongest Pearson correlation."""
    return correlation.get_strongest_pairs(
        pearson(load_imputed_scans(spark, data_dir), MEASURES), count
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's Pearson correlation with the label."""
    matrix = pearson(load_imputed_scans(spark, data_dir), [*MEASURES, "label"])
    return correlation.label_correlations(matrix).toDF("feature", "correlation")


def correlation_network(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a graph of strongly correlated site checks and return each check's neighbours and redundancy penalty.

    Writes the weighted edge list to ``edges``.
    """
    sites = spread(read_table(spark, data_dir, "site_checks"), CHEAP_ROWS_PER_TASK)
    matrix = checkpoint(pearson(fill_with_median(sites, CHECKS), CHECKS))
    replace_table(
        correlation.network_edges(matrix),
        f"{resolve_output_dir(spark, 'correlation_network', output_dir)}/edges",
    )
    return correlation.network_nodes(matrix)


def correlation_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the pairs of measures whose Pearson, Spearman or Kendall correlation exceeds 0.8.

    Writes the three full matrices to ``correlations`` and logs the first rows and columns of each.
    """
    matrices = correlation.symmetrize(
        correlation.compute_correlation_matrices(
            load_imputed_scans(spark, data_dir), MEASURES
        )
    )
    saved_matrices = replace_table(
        matrices,
        f"{resolve_output_dir(spark, 'correlation_report_job', output_dir)}/correlations",
    )
    for method, _, feature, values in sorted(
        correlation.preview_matrices(saved_matrices).collect()
    ):
        log.info("%s %s: %s", method, feature, values)
    return correlation.filter_strong_pairs(saved_matrices).select(
        "method", *_PAIR_COLUMNS
    )
