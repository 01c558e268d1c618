"""Workspace-level operations on uploads: version deduplication, input discovery and file unions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    size,
    struct,
    transform,
)

from lurewatch.functions import headers
from lurewatch.functions.cells import cell_number
from lurewatch.functions.expressions import quoted, string, with_columns_evaluated_once
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.lookups import LookupTable
from lurewatch.operators.uploads import explode_rows, loaded
from lurewatch.sources.csv_files import CANDIDATE_FOLDERS

PATH = ["workspace_id", "folder", "file_name"]

_MAX_WORKSPACE_COLUMNS = 10_000


def latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest upload per path by ``uploaded_at``, breaking ties by the highest ``upload_id``."""
    order_cols = ["uploaded_at", "upload_id"]
    other_cols = [name for name in files.columns if name not in PATH + order_cols]
    latest = files.groupBy(PATH).agg(
        F.max(struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest.select(*PATH, "latest.*").select(files.columns)


def discover_inputs(files: DataFrame) -> DataFrame:
    """Return the latest version of each ``*.csv`` file in each workspace's first candidate folder that has any."""
    csv_files = files.filter(
        col("folder").isin(*CANDIDATE_FOLDERS) & col("file_name").endswith(".csv")
    )
    csv_files = csv_files.select(*PATH, "uploaded_at", "upload_id")
    priority = array_position(lit(list(CANDIDATE_FOLDERS)), col("folder"))
    priority_lookup = LookupTable(
        csv_files.groupBy("workspace_id").agg(F.min(priority).alias("winner")),
        ["workspace_id"],
    )
    latest = priority_lookup.attach(
        latest_versions(csv_files), identity=col("upload_id"), key_source=csv_files
    )
    return latest.filter(priority == col("winner")).select(
        "workspace_id", "file_name", "folder", "upload_id"
    )


def to_numeric_files(parsed_files: DataFrame) -> DataFrame:
    """Return each file's distinct standardised column ``names`` and the corresponding numeric ``rows``.

    Duplicate columns are coalesced to the leftmost numeric value. This is the sparse storage format for a
    workspace's union: each file keeps only its own columns, since zero-filling all other files' columns would
    grow quadratically with workspace size. ``build_workspace_table`` builds the dense table for one workspace.
    """
    files = with_columns_evaluated_once(
        loaded(parsed_files), standard=transform("header", headers.standard_name_of)
    )
    files = with_columns_evaluated_once(
        files, names=array_except("standard", lit(list(headers.TEXT_COLUMNS)))
    )
    positions_expr = "transform(names, name -> filter(sequence(0, size(standard) - 1), i -> standard[i] = name))"
    numeric_rows = transform("rows", lambda row: transform(row, cell_number))
    files = with_columns_evaluated_once(
        files, positions=expr(positions_expr), numbers=numeric_rows
    )
    first_non_null_expr = (
        "reduce(sources, double(null), (found, i) -> coalesce(found, get(row, i)))"
    )
    merged_rows_expr = f"transform(numbers, row -> transform(positions, sources -> {first_non_null_expr})) AS rows"
    return files.selectExpr("workspace_id", "upload_id", "names", merged_rows_expr)


def build_workspace_table(files: DataFrame, workspace_id: int) -> DataFrame:
    """Build a wide table from one workspace's ``to_numeric_files`` output, with 0 where a file lacks a column."""
    workspace_files = files.filter(col("workspace_id") == workspace_id)
    column_names = collect_summary(
        workspace_files.select(explode("names")).distinct(), _MAX_WORKSPACE_COLUMNS
    )[0].to_pylist()
    rows = explode_rows(workspace_files).withColumn(
        "cells", map_from_arrays("names", "cells")
    )
    column_exprs = (
        f"if(map_contains_key(cells, {string(name)}), cells[{string(name)}], 0D) AS {quoted(name)}"
        for name in sorted(column_names)
    )
    return rows.selectExpr("upload_id", "row_no", *column_exprs)


def union_report(files: DataFrame) -> DataFrame:
    """Report absent and null cell counts and the mean per workspace and column of ``to_numeric_files`` output."""
    file_stats_expr = """
        transform(names, (name, i) -> struct(
            name AS column_name,
            size(rows) AS n_own,
            size(filter(rows, row -> row[i] IS NULL)) AS n_null,
            reduce(rows, 0D, (total, row) -> total + coalesce(row[i], 0)) AS total))"""
    column_stats = (
        files.selectExpr("workspace_id", f"inline({file_stats_expr})")
        .groupBy("workspace_id", "column_name")
        .agg(*(F.sum(name).alias(name) for name in ("n_own", "n_null", "total")))
    )
    row_counts = LookupTable(
        files.groupBy("workspace_id").agg(F.sum(size("rows")).alias("n_rows")),
        ["workspace_id"],
    )
    return row_counts.attach(
        column_stats, identity=col("column_name"), key_source=files
    ).selectExpr(
        "workspace_id",
        "column_name",
        "n_rows",
        "n_rows - n_own AS n_absent",
        "n_null",
        "try_divide(total, n_rows - n_null) AS mean_value",
    )
