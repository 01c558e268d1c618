"""Input table loaders and helpers shared by several jobs."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, trunc

from lurewatch.functions.labels import label_from_code, label_from_word
from lurewatch.functions.text import has_text
from lurewatch.models.portable import MODEL_NAMES, Model
from lurewatch.models.registry import live_models
from lurewatch.operators.cleaning import fill_with_median
from lurewatch.sources.parallelism import CHEAP_ROWS_PER_TASK, spread
from lurewatch.sources.tables import CHECKS, MEASURES, read_table

# Scans before this date form the baseline against which drift is measured.
BASELINE_END = datetime.date(2025, 3, 1)


def _label(source: str) -> Column:
    match source:
        case "page_scans":
            return label_from_code(col("class_label"))
        case "site_checks":
            return label_from_code(col("result"))
        case "labelled_urls":
            return label_from_word(col("category"))
        case "reported_urls":
            return lit(1)
    raise ValueError(f"{source} has no label")


def load_labelled_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of the ``RAW_SOURCES`` with a 0/1 ``label``. For URL sources, drop rows with a null or empty URL."""
    df = read_table(spark, data_dir, name).withColumn("label", _label(name))
    return df.filter(has_text(col("url"))) if "url" in df.columns else df


def load_labelled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the page scans with a 0/1 label."""
    return spread(
        load_labelled_source(spark, data_dir, "page_scans"), CHEAP_ROWS_PER_TASK
    )


def load_imputed_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled page scans, imputing missing values in each measure with its median."""
    return fill_with_median(load_labelled_scans(spark, data_dir), MEASURES)


def load_scorable_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labelled site checks, filling missing checks with 0 as the saved models expect."""
    return load_labelled_source(spark, data_dir, "site_checks").fillna(0)


def load_site_models(
    spark: SparkSession, data_dir: str, names: Sequence[str] = MODEL_NAMES
) -> list[Model]:
    """Load the live model for each name. Raise ``LookupError`` if any is missing."""
    tables = (
        read_table(spark, data_dir, table) for table in ("saved_models", "saved_trees")
    )
    models = live_models(*tables, CHECKS, names)
    if missing := [name for name in names if name not in models]:
        raise LookupError(f"No successful model is saved for {missing}")
    return list(models.values())


def truncate_to_month(timestamp_col: str) -> Column:
    return trunc(col(timestamp_col).cast("date"), "month")


def split_by_date(
    scans_df: DataFrame, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    """Split scans into those before ``cutoff`` and those on or after it.

    The second DataFrame has the scan month as ``period``. Scans with a null timestamp are dropped from both.
    """
    is_earlier = expr(f"scanned_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
    return scans_df.filter(is_earlier), scans_df.filter(~is_earlier).withColumn(
        "period", truncate_to_month("scanned_at")
    )
