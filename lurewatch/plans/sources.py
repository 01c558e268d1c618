"""Jobs that audit the raw sources and merge them into one table."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, transform
from pyspark.sql.types import StructType

from lurewatch.functions.cells import cell_number
from lurewatch.functions.expressions import (
    with_columns_evaluated_once,
    with_expressions,
)
from lurewatch.functions.urls import with_engineered_features, with_url_features
from lurewatch.inputs import load_labelled_source
from lurewatch.models.training import split_and_scale
from lurewatch.operators import profiling
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.consolidate import (
    COMPOSITE_SCORES,
    clean_canonical,
    to_canonical,
    with_composite_scores,
)
from lurewatch.operators.harmonize import combine_labelled_sources, numeric_features
from lurewatch.operators.sampling import with_content_key
from lurewatch.sources.csv_files import read_csv_folder
from lurewatch.sources.files import exists, get_size_bytes
from lurewatch.sources.parallelism import CHEAP_ROWS_PER_TASK, spread
from lurewatch.sources.storage import resolve_output_dir, replace_table, stage
from lurewatch.sources.tables import RAW_SOURCES, SCHEMAS, read_table, table_path

log = logging.getLogger(__name__)

_REPORT_DETAIL_COLUMNS = ("url", "target", "submission_time", "verification_time")
_AUDIT_SCHEMA = (
    "source string, column_name string, position int, kind string, n_rows bigint, n_missing bigint, "
    "missing_share double, too_sparse boolean, source_valid boolean"
)


def _union_with_source(dfs_by_source: dict[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            df.select(lit(name).alias("source"), "*")
            for name, df in dfs_by_source.items()
        ),
    )


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(df.columns[0], "row_id")


def _label_balance(
    spark: SparkSession, data_dir: str, source_names: list[str]
) -> DataFrame:
    label_dfs = {
        name: load_labelled_source(spark, data_dir, name).select("label")
        for name in source_names
    }
    return profiling.label_balance(_union_with_source(label_dfs))


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and class balance for each raw source and overall."""
    return _label_balance(spark, data_dir, list(RAW_SOURCES))


def audit_sources_job(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Profile and validate the columns of one raw source, or of all sources by default.

    Logs each source's shape, size, label balance and validation errors. Returns an empty DataFrame
    if the source name is unknown.
    """
    source_names = [name for name in RAW_SOURCES if source in (None, name)]
    if not source_names:
        log.warning("There is no source named %s", source)
        return create_local_df(spark, [], _AUDIT_SCHEMA)
    profiles_df = _union_with_source(
        {
            name: profiling.profile_columns(read_table(spark, data_dir, name))
            for name in source_names
        }
    )
    column_profiles = collect_summary(profiles_df).to_pylist()
    label_balance = collect_summary(
        _label_balance(spark, data_dir, source_names)
    ).to_pylist()
    for name in source_names:
        source_profiles = [
            profile for profile in column_profiles if profile["source"] == name
        ]
        label_counts = {
            row["label"]: row["n_rows"]
            for row in label_balance
            if row["source"] == name
        }
        size_bytes = get_size_bytes(spark, table_path(data_dir, name))
        log.info(
            "%s: %d rows, %d columns, %d bytes, rows by label %s",
            name,
            source_profiles[0]["n_rows"],
            len(source_profiles),
            size_bytes,
            label_counts,
        )
        for error in profiling.validation_errors(source_profiles):
            log.error("%s: %s", name, error)
    return create_local_df(
        spark, (profile.values() for profile in column_profiles), _AUDIT_SCHEMA
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column, with exact counts for potential label or categorical columns."""
    tables = {
        name: spread(read_table(spark, data_dir, name), CHEAP_ROWS_PER_TASK)
        for name in RAW_SOURCES
    }
    return _union_with_source(
        {name: profiling.distinct_counts(df) for name, df in tables.items()}
    )


def _combine_sources(tables: dict[str, DataFrame]) -> DataFrame:
    sources = {name: _with_row_id(spread(df)) for name, df in tables.items()}
    return combine_labelled_sources(sources, phishing_feeds=["reported_urls"])


def combine_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw sources by their original column names, auto-detecting the URL and label columns.

    Missing sources are logged and skipped.
    """
    present = [
        name for name in RAW_SOURCES if exists(spark, table_path(data_dir, name))
    ]
    if missing := [name for name in RAW_SOURCES if name not in present]:
        log.warning("Skipped %s: not in %s", ", ".join(missing), data_dir)
    return _combine_sources(
        {name: read_table(spark, data_dir, name) for name in present}
    )


def _cast_to_source_schema(df: DataFrame, source: str) -> DataFrame:
    """Cast string columns to the types in the source's schema. Numeric features and labels become doubles."""
    column_types = {
        f.name: f.dataType.simpleString()
        for f in StructType.fromDDL(SCHEMAS[source])
        if f.name in df.columns
    }
    numeric_columns = [
        name for name, dtype in column_types.items() if dtype in ("int", "double")
    ]
    parsed_df = with_columns_evaluated_once(
        df,
        _numbers=transform(array(*numeric_columns).cast("array<string>"), cell_number),
    )
    cast_exprs = {
        name: f"try_cast({name} AS {dtype})" for name, dtype in column_types.items()
    }
    cast_exprs |= {
        name: f"_numbers[{index}]" for index, name in enumerate(numeric_columns)
    }
    return with_expressions(parsed_df, cast_exprs).drop("_numbers")


def combine_csv_sources(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Union the raw sources like ``combine_sources``, reading each from ``<source>.csv``, e.g. site_checks.csv.

    The first column of each file must be its ID. Missing or unreadable files are logged and skipped.
    """
    tables = {}
    for name in RAW_SOURCES:
        for raw_df in read_csv_folder(spark, csv_dir, [f"{name}.csv"]).tables.values():
            tables[name] = _cast_to_source_schema(
                raw_df.toDF(*(header.strip().lower() for header in raw_df.columns)),
                name,
            )
    return _combine_sources(tables)


def _consolidate_sources(
    spark: SparkSession, data_dir: str, detail_columns: Sequence[str] = ()
) -> DataFrame:
    """Union the sources, selecting the string ``detail_columns`` (null if absent) and then the canonical features."""
    tables = {
        name: load_labelled_source(spark, data_dir, name)
        for name in ("page_scans", "site_checks", "reported_urls")
    }
    tables["reported_urls"] = with_engineered_features(
        with_url_features(spread(tables["reported_urls"]))
    )

    def align_schema(df: DataFrame) -> DataFrame:
        df = with_expressions(
            df,
            {name: "string(null)" for name in detail_columns if name not in df.columns},
        )
        return to_canonical(_with_row_id(df), ["row_id", "label", *detail_columns])

    return _union_with_source({name: align_schema(df) for name, df in tables.items()})


def consolidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map scans, site checks and reported URLs to the 57 canonical features and one label."""
    return _consolidate_sources(spark, data_dir)


def composite_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute complexity, security, trust and content scores and length ratios for the consolidated rows."""
    scored_df = with_composite_scores(consolidate_features(spark, data_dir))
    return scored_df.select("source", "row_id", *COMPOSITE_SCORES)


def clean_consolidated_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap_sparse: bool = False,
) -> DataFrame:
    """Consolidate the sources, drop empty rows, cap outliers, binarise flags and add the composite scores.

    Reported URLs keep their url, target and timestamps. ``cap_sparse`` also caps features with zero interquartile range,
    which makes them constant. Writes the result to the ``cleaned`` table.
    """
    cleaned_df = clean_canonical(
        _consolidate_sources(spark, data_dir, _REPORT_DETAIL_COLUMNS), cap_sparse
    )
    return replace_table(
        cleaned_df,
        f"{resolve_output_dir(spark, 'clean_consolidated_table', output_dir)}/cleaned",
    )


def _build_training_table(
    df: DataFrame, folder: str, learn_from_all: bool
) -> DataFrame:
    """Split and standardise the merged sources and write the ``scaler`` table. Row IDs need not be unique."""
    features = numeric_features(df)
    keyed_df = stage(
        with_content_key(
            df.selectExpr("source", "row_id", "label", *features), "row_key"
        ),
        "keyed",
    )
    scaled_df, scaler = split_and_scale(
        keyed_df, "row_key", dict.fromkeys(features), learn_from_all=learn_from_all
    )
    replace_table(scaler.to_table(df.sparkSession), f"{folder}/scaler")
    return scaled_df.selectExpr("source", "row_id", "label", "split", *features)


def combined_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_from_all: bool = False,
) -> DataFrame:
    """Split the union of all raw sources and standardise its numeric columns using training set statistics.

    Writes the ``combined`` table (the unscaled union) and the ``scaler`` table.
    """
    folder = resolve_output_dir(spark, "combined_training_table", output_dir)
    combined_df = replace_table(combine_sources(spark, data_dir), f"{folder}/combined")
    return _build_training_table(combined_df, folder, learn_from_all)


def consolidated_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learn_from_all: bool = False,
) -> DataFrame:
    """Split the cleaned consolidated table and standardise its features using training set statistics.

    Writes the ``cleaned`` and ``scaler`` tables.
    """
    folder = resolve_output_dir(spark, "consolidated_training_table", output_dir)
    return _build_training_table(
        clean_consolidated_table(spark, data_dir, folder), folder, learn_from_all
    )
