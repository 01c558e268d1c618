"""Discover, read and write large CSV sources. A source is one file or a folder of part files with identical headers."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

from lurewatch.concurrency import job_pool
from lurewatch.operators.bounded import collect_summary
from lurewatch.sources.files import exists, list_names, literal_pattern

log = logging.getLogger(__name__)

# Project folders to search for input files, in priority order.
CANDIDATE_FOLDERS = ("data/raw", "data", ".")

_CSV_OPTIONS = {"encoding": "UTF-8", "quote": '"', "escape": '"'}
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"]++|"")*+"'
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_HEADER_THREADS = 16


class UnreadableFileError(ValueError):
    """Raised when a CSV source has no header, a row with too many fields or an unclosed quote."""


_READ_ERRORS = (FileNotFoundError, UnreadableFileError, PySparkException, Py4JJavaError)


@dataclass(frozen=True)
class CsvSources:
    """Loaded tables, keyed by the names of their sources, and an error message for each source that failed."""

    tables: dict[tuple[str, ...], DataFrame]
    errors: dict[str, str]

    @property
    def loaded(self) -> list[str]:
        return sorted(name for names in self.tables for name in names)


def find_csv_folder(spark: SparkSession, project_dir: str) -> str | None:
    """Return the project's first candidate folder that directly contains a ``*.csv``, or None."""
    folders = (f"{project_dir}/{candidate}" for candidate in CANDIDATE_FOLDERS)
    return next((folder for folder in folders if _list_csv_names(spark, folder)), None)


def _list_csv_names(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in list_names(spark, folder) if name.endswith(".csv")]


def _read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    if not exists(spark, path):
        raise FileNotFoundError(f"No CSV file at {path}")
    fields = spark.read.options(**_CSV_OPTIONS).csv(path, multiLine=True).first()
    if not fields:
        raise UnreadableFileError("there is no header")
    return tuple(name or f"unnamed_{i}" for i, name in enumerate(fields))


def _build_string_schema(n_columns: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n_columns))


def _count_malformed_records(records_df: DataFrame, n_columns: int) -> list[dict]:
    """Count, per file, the raw records with an unclosed quote and those with more than ``n_columns`` fields."""
    masked_record = when(
        col("value").contains('"'), regexp_replace("value", _QUOTED_FIELD, "x")
    ).otherwise(col("value"))
    n_commas = octet_length(masked_record) - octet_length(
        replace(masked_record, lit(","))
    )
    file_stats_df = records_df.groupBy("file_path").agg(
        count_if(masked_record.startswith('"') | masked_record.contains(',"')).alias(
            "n_open"
        ),
        count_if(n_commas >= n_columns).alias("n_long"),
    )
    return collect_summary(file_stats_df).to_pylist()


def _read_multiline_records(
    spark: SparkSession, paths: list[str], n_columns: int
) -> DataFrame:
    """Read the raw text of multiline CSV records via the corrupt record column.

    Spark exposes raw text only for records that do not match the schema, so the schema has one extra column.
    Any record that matches it has too many fields and is replaced by a placeholder with the same field count.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, columnNameOfCorruptRecord="value"
    )
    records_df = reader.csv(
        paths, schema=f"{_build_string_schema(n_columns + 1)}, value string"
    )
    placeholder_record = concat(isnull("c0").cast("string"), lit("," * n_columns))
    return records_df.select(
        "_metadata.file_path", coalesce("value", placeholder_record).alias("value")
    )


def _read_validated_rows(
    spark: SparkSession, paths: list[str], header: Sequence[str]
) -> DataFrame:
    """Validate and read CSV files that share a header.

    Only files with quoted line breaks are read in multiline mode (one task per file); the rest stay splittable.
    """

    def get_escaped_paths(file_stats: Iterable[dict]) -> list[str]:
        return sorted(
            literal_pattern(unquote(stats["file_path"])) for stats in file_stats
        )

    line_scan_stats = _count_malformed_records(
        spark.read.text(paths).select("_metadata.file_path", "value"), len(header)
    )
    file_stats = [stats for stats in line_scan_stats if not stats["n_open"]]
    splittable_paths = get_escaped_paths(file_stats)
    multiline_paths = get_escaped_paths(
        stats for stats in line_scan_stats if stats["n_open"]
    )
    if multiline_paths:
        file_stats += _count_malformed_records(
            _read_multiline_records(spark, multiline_paths, len(header)), len(header)
        )
    if any(stats["n_open"] for stats in file_stats):
        raise UnreadableFileError("a quote is never closed")
    if n_long := sum(stats["n_long"] for stats in file_stats):
        raise UnreadableFileError(f"{n_long} rows have more fields than the header")
    log.info(
        "Found %d files of %d columns in %s and %d more",
        len(line_scan_stats),
        len(header),
        paths[0],
        len(paths) - 1,
    )
    dfs = [
        spark.read.options(**_CSV_OPTIONS).csv(
            path_group,
            _build_string_schema(len(header)),
            header=True,
            multiLine=path_group is multiline_paths,
        )
        for path_group in (splittable_paths, multiline_paths)
        if path_group
    ]
    return reduce(DataFrame.union, dfs).toDF(*header)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV source as string columns, preserving the header names. Quoted fields may contain line breaks.

    Raises ``UnreadableFileError`` if a quote is unclosed or a row has more fields than the header.
    """
    return _read_validated_rows(spark, [path], _read_header(spark, path))


def read_csv_folder(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> CsvSources:
    """Read the named CSV sources in a folder, or all by default. Missing or unreadable sources are logged and skipped.

    Sources with the same header share one scan, so query plans stay small regardless of the file count. If a
    group fails, it is bisected recursively to isolate the failing sources.
    """
    names = _list_csv_names(spark, folder) if names is None else names
    headers, tables, errors = {}, {}, {}

    def record_error(name: str, error: Exception) -> None:
        errors[name] = str(error).partition("\n")[0]
        log.warning("Skipped %s: %s", name, errors[name])

    def read_header(name: str) -> None:
        try:
            headers[name] = _read_header(spark, f"{folder}/{name}")
        except _READ_ERRORS as error:
            record_error(name, error)

    def read_group(group: tuple[str, ...]) -> None:
        try:
            tables[group] = _read_validated_rows(
                spark, [f"{folder}/{name}" for name in group], headers[group[0]]
            )
        except _READ_ERRORS as error:
            if len(group) == 1:
                record_error(group[0], error)
            else:
                read_group(group[: len(group) // 2])
                read_group(group[len(group) // 2 :])

    with job_pool(spark, _HEADER_THREADS) as submit:
        for name in names:
            submit(read_header, name)
    names_by_header = defaultdict(list)
    for name in filter(headers.get, names):
        names_by_header[headers[name]].append(name)
    for group in names_by_header.values():
        read_group(tuple(group))
    return CsvSources(tables, errors)


def read_project(spark: SparkSession, project_dir: str) -> CsvSources:
    """Read a project's input CSV files, raising an error if none is readable."""
    folder = find_csv_folder(spark, project_dir)
    if folder is None:
        raise FileNotFoundError(
            f"No CSV file in {', '.join(CANDIDATE_FOLDERS)} of {project_dir}"
        )
    sources = read_csv_folder(spark, folder)
    if not sources.tables:
        raise UnreadableFileError(f"No readable CSV file in {folder}: {sources.errors}")
    return sources


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of part files, in the CSV dialect that ``read_csv`` expects."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.options(
        **_CSV_OPTIONS, **whitespace_options, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).csv(path, header=True)
