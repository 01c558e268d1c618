"""Jobs that clean, encode, split and sample a single table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lurewatch.inputs import load_labelled_scans
from lurewatch.models.training import split_and_scale
from lurewatch.operators import cleaning
from lurewatch.operators.encoding import with_sorted_codes
from lurewatch.operators.engineering import LEADING_FEATURES, with_pair_features
from lurewatch.operators.harmonize import model_features
from lurewatch.operators.sampling import sample_rows, sample_strata, with_split
from lurewatch.sources.splits import load_split, save_split
from lurewatch.sources.storage import resolve_output_dir, replace_table
from lurewatch.sources.tables import MEASURES, read_table

log = logging.getLogger(__name__)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and infinite measures with the exact column median and log the count per column."""
    imputed, imputed_counts = cleaning.impute_and_count(
        load_labelled_scans(spark, data_dir), MEASURES
    )
    for measure, count in imputed_counts.items():
        log.info("Filled %d values in %s", count, measure)
    return imputed.selectExpr("scan_id", *MEASURES)


def impute_mean_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with column means and standardise all measures, as for an unlabelled table."""
    scans = load_labelled_scans(spark, data_dir).selectExpr("scan_id", *MEASURES)
    return cleaning.Scaler.fit(scans, dict.fromkeys(MEASURES)).apply(scans)


def pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio and difference of adjacent pairs among the first four measures of each scan."""
    leading_measures = MEASURES[:LEADING_FEATURES]
    imputed = cleaning.fill_with_median(
        read_table(spark, data_dir, "page_scans"), leading_measures
    )
    features, pair_cols = with_pair_features(imputed, leading_measures)
    return features.select("scan_id", *pair_cols)


def outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's outlier bounds and count the values that would be capped."""
    scans = load_labelled_scans(spark, data_dir)
    nonzero_scans = scans.filter(cleaning.has_nonzero_feature(scans, MEASURES))
    return cleaning.outlier_report(
        cleaning.fill_with_zero(nonzero_scans, MEASURES), MEASURES
    )


def approx_cleaning_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and outlier bounds of all measures in a single pass."""
    return cleaning.approx_fences(load_labelled_scans(spark, data_dir), MEASURES)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string columns of the reported URLs, assigning integer codes in sorted order."""
    code_cols = {name: f"{name}_code" for name in ("verified", "target", "url")}
    reports = read_table(spark, data_dir, "reported_urls").select(
        "phish_id", *code_cols
    )
    return with_sorted_codes(reports, code_cols).drop(*code_cols)


def prepare_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the scans for training: add labels, select allowed features, impute, split and scale.

    Writes ``scaler``, which ``Scaler.from_table`` can load to apply the same preprocessing to new rows.
    """
    scans = load_labelled_scans(spark, data_dir)
    features = model_features(MEASURES)
    scaled, scaler = split_and_scale(
        scans, "scan_id", cleaning.medians(scans, features)
    )
    replace_table(
        scaler.to_table(spark),
        f"{resolve_output_dir(spark, 'prepare_training_table', output_dir)}/scaler",
    )
    return scaled.selectExpr("scan_id", "label", "split", *features)


def save_and_reload_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str = "split",
) -> DataFrame:
    """Create a stratified 80/20 train/test split of the scans, save it under ``name`` and reload it."""
    prefix = f"{resolve_output_dir(spark, 'save_and_reload_split', output_dir)}/{name}"
    columns = ["scan_id", "label", "split", *MEASURES]
    save_split(
        with_split(load_labelled_scans(spark, data_dir), "scan_id").selectExpr(columns),
        prefix,
    )
    return load_split(spark, prefix).selectExpr(columns)


def random_sample(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Draw a reproducible sample of exactly ``size`` labelled URLs for exploration."""
    return sample_rows(read_table(spark, data_dir, "labelled_urls"), "url_id", size)


def stratified_sample(
    spark: SparkSession, data_dir: str, size: int = 1000
) -> DataFrame:
    """Sample up to ``size`` labelled URLs with an equal quota per category."""
    sample = sample_strata(
        read_table(spark, data_dir, "labelled_urls"), "url_id", "category", size
    )
    return sample.select("sample_no", "category", "url_id", "url")
