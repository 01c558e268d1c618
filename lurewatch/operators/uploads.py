"""Profile and validate a batch of small CSV files, each with its own schema.

These functions take the output of ``parse_csv_column``. Each file is a single row, so per-file and
per-column operations need no shuffle; only their summaries are shuffled for aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    flatten,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lurewatch.functions import headers
from lurewatch.functions.cells import is_missing
from lurewatch.functions.expressions import with_columns_evaluated_once
from lurewatch.operators.profiling import MAX_MISSING_FRACTION

# Number of leading non-missing cells to check when detecting a URL column by content.
_URL_SAMPLE_SIZE = 10


def loaded(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("error IS NULL").drop("status", "error")


def filter_failed_files(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("error IS NOT NULL").drop("header", "rows")


def explode_rows(files_df: DataFrame) -> DataFrame:
    """Explode ``rows`` into a one-based ``row_no`` and ``cells``, keeping the file's other columns."""
    rows_df = files_df.select("*", posexplode("rows").alias("row_no", "cells")).drop(
        "rows"
    )
    return rows_df.withColumn("row_no", col("row_no").cast("bigint") + 1)


def explode_columns(parsed_df: DataFrame) -> DataFrame:
    """Explode loaded files to one row per column: one-based ``position``, raw and standard name, untrimmed ``cells``."""
    columns_sql = """
        transform(header, (name, i) -> struct(
            i + 1 AS position, name AS raw_name, transform(rows, row -> get(row, i)) AS cells))"""
    exploded_df = loaded(parsed_df).selectExpr("upload_id", f"inline({columns_sql})")
    return exploded_df.withColumn(
        "column_name", headers.standard_name_of(col("raw_name"))
    )


def load_report(parsed_df: DataFrame) -> DataFrame:
    """Report each file's status and error, plus row, column and missing-cell counts for files that loaded."""
    n_rows = size("rows").cast("bigint")
    n_columns = size("header")
    non_missing_cells = F.filter(flatten("rows"), lambda cell: ~is_missing(cell))
    metrics = {
        "n_rows": n_rows,
        "n_columns": n_columns,
        "n_missing": n_rows * n_columns - size(non_missing_cells),
    }
    metrics_if_loaded = {
        name: when(col("error").isNull(), value) for name, value in metrics.items()
    }
    return parsed_df.withColumns(metrics_if_loaded).drop("header", "rows")


def header_report(parsed_df: DataFrame) -> DataFrame:
    """Report each column's standard name, whether that name is duplicated, and whether it can be a feature."""
    files_df = with_columns_evaluated_once(
        loaded(parsed_df), names=transform("header", headers.standard_name_of)
    )
    columns_sql = """
        transform(names, (name, i) -> struct(
            i + 1 AS position, header[i] AS raw_name, name AS column_name,
            size(names) - size(array_remove(names, name)) > 1 AS clashes))"""
    report_df = files_df.selectExpr("upload_id", f"inline({columns_sql})")
    return report_df.withColumn(
        "is_feature", headers.is_feature_name_of(col("column_name"))
    )


def column_roles(parsed_df: DataFrame) -> DataFrame:
    """Return the positions of each file's URL and label columns, and whether each was detected by name or content."""
    non_missing_cells = F.filter("cells", lambda cell: ~is_missing(cell))
    columns_df = with_columns_evaluated_once(
        explode_columns(parsed_df), present=non_missing_cells
    )
    columns_df = with_columns_evaluated_once(
        columns_df, variety=array_distinct("present")
    )
    conditions_by_role = {
        "url": (
            lower("raw_name").isin(*headers.URL_HEADERS),
            exists(
                F.slice("present", 1, _URL_SAMPLE_SIZE),
                lambda cell: cell.rlike(headers.URL_CONTENT),
            ),
        ),
        "label": (
            col("raw_name").isin(*headers.LABEL_HEADERS),
            (size("variety") <= headers.MAX_LABEL_VALUES)
            & exists("variety", lambda cell: lower(cell).isin(*headers.LABEL_CONTENT)),
        ),
    }
    agg_exprs = []
    for role, conditions in conditions_by_role.items():
        by_name, by_content = (
            F.min(when(condition, col("position"))) for condition in conditions
        )
        found_by = when(by_name.isNotNull(), "name").when(
            by_content.isNotNull(), "content"
        )
        agg_exprs += [
            coalesce(by_name, by_content).alias(f"{role}_position"),
            found_by.alias(f"{role}_found_by"),
        ]
    return columns_df.groupBy("upload_id").agg(*agg_exprs)


def validation_report(parsed_df: DataFrame, required_col: str = "label") -> DataFrame:
    """Check that each file has data rows, ``required_col`` and no sparse columns; ``errors`` names failing columns."""
    n_missing = size(F.filter("cells", is_missing))
    sparse_column = when(
        n_missing > MAX_MISSING_FRACTION * size("cells"), struct("position", "raw_name")
    )
    checks_df = (
        explode_columns(parsed_df)
        .select(
            "upload_id",
            "raw_name",
            size("cells").alias("n_rows"),
            sparse_column.alias("sparse"),
        )
        .groupBy("upload_id")
        .agg(
            (F.max("n_rows") == 0).alias("is_empty"),
            bool_and(col("raw_name") != required_col).alias("lacks_label"),
            sort_array(collect_list("sparse"))["raw_name"].alias("sparse"),
        )
    )
    errors = array(
        when(col("is_empty"), "the file has no data row"),
        when(col("lacks_label"), f"required column {required_col} is absent"),
        when(
            size("sparse") > 0,
            concat(lit("mostly missing columns: "), array_join("sparse", ", ")),
        ),
    )
    return checks_df.withColumn("errors", array_compact(errors)).selectExpr(
        "upload_id",
        "is_empty",
        "lacks_label",
        "size(sparse) AS n_sparse",
        "size(errors) = 0 AS is_valid",
        "errors",
    )
