"""Jobs that process user-uploaded CSV files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_replace

from lurewatch.operators import upload_values, uploads, workspaces
from lurewatch.sources.csv_text import parse_csv_column
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import (
    cached,
    resolve_output_dir,
    replace_table,
    replace_text,
)
from lurewatch.sources.tables import read_table

log = logging.getLogger(__name__)


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_column(spread(read_table(spark, data_dir, "upload_files")))


def _log_errors(errors_df: DataFrame, folder: str) -> None:
    """Write one ``error_log`` line per persisted (upload_id, error) row; log only the count, as errors grow with the data."""
    line = format_string(
        "Upload %d: %s", "upload_id", regexp_replace("error", r"\R", " ")
    )
    replace_text(
        errors_df.toDF("upload_id", "error").select(line), f"{folder}/error_log"
    )
    if n_errors := errors_df.count():
        log.warning(
            "The uploads have %d errors; each is a line in %s/error_log",
            n_errors,
            folder,
        )


def discover_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workspace's current input files, taken from the first candidate folder that contains CSV files."""
    return workspaces.discover_inputs(read_table(spark, data_dir, "upload_files"))


def load_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all uploads and report the status and shape of each. A malformed file does not affect the others.

    Writes ``rows`` (every data row with its file and header), ``files`` (the load report) and ``error_log``.
    """
    folder = resolve_output_dir(spark, "load_csv_files", output_dir)
    with cached(_parsed(spark, data_dir)) as parsed_df:
        replace_table(uploads.explode_rows(uploads.loaded(parsed_df)), f"{folder}/rows")
        report_df = replace_table(uploads.load_report(parsed_df), f"{folder}/files")
    _log_errors(
        uploads.filter_failed_files(report_df).select("upload_id", "error"), folder
    )
    return report_df.select("upload_id", "status", "n_rows", "n_columns", "n_missing")


def standardize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise uploaded column names, and flag name collisions and candidate features."""
    return uploads.header_report(_parsed(spark, data_dir))


def detect_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each upload's URL and label columns by header, falling back to column values."""
    return uploads.column_roles(_parsed(spark, data_dir))


def coerce_numeric_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each uploaded cell as a number, distinguishing missing, infinite and unparseable values."""
    return upload_values.parse_numeric_cells(_parsed(spark, data_dir))


def encode_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each uploaded text column as integer category codes, dropping columns with more than 50 categories."""
    return upload_values.build_category_codes(_parsed(spark, data_dir))


def union_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union each workspace's uploads by column name, filling missing columns with 0, and summarise the columns.

    Writes ``stacked`` (read per workspace with ``build_workspace_table``), ``skipped`` (failed files) and ``error_log``.
    """
    folder = resolve_output_dir(spark, "union_uploads", output_dir)
    with cached(_parsed(spark, data_dir)) as parsed_df:
        combined_df = replace_table(
            workspaces.to_numeric_files(parsed_df), f"{folder}/stacked"
        )
        skipped_df = replace_table(
            uploads.filter_failed_files(parsed_df), f"{folder}/skipped"
        )
    _log_errors(skipped_df.select("upload_id", "error"), folder)
    return workspaces.union_report(combined_df)


def upload_target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and binarise each upload's target column, and count its phishing and legitimate rows."""
    return upload_values.target_report(_parsed(spark, data_dir))


def coalesce_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each upload's recognised label columns into a single label per row."""
    return upload_values.extract_row_labels(_parsed(spark, data_dir))


def validate_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate that each upload has rows, a label column and no column with mostly missing values.

    Writes ``validation`` (the results, including error messages) and ``error_log`` (one line per error).
    """
    folder = resolve_output_dir(spark, "validate_uploads", output_dir)
    report_df = replace_table(
        uploads.validation_report(_parsed(spark, data_dir)), f"{folder}/validation"
    )
    _log_errors(report_df.selectExpr("upload_id", "explode(errors)"), folder)
    return report_df.drop("errors")
