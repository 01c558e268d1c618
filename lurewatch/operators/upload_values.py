"""Extract numeric values, category codes and labels from a batch of parsed CSV files."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    count,
    exists,
    get,
    lit,
    posexplode,
    sort_array,
    transform,
    when,
)

from lurewatch.functions import headers
from lurewatch.functions.cells import cell_number, classify_cell, is_missing
from lurewatch.functions.expressions import with_columns_evaluated_once
from lurewatch.functions.numeric import sorted_median
from lurewatch.functions.text import trim_whitespace
from lurewatch.operators.uploads import explode_rows, explode_columns, loaded


def _value_columns(parsed_df: DataFrame) -> DataFrame:
    """Return the ``explode_columns`` rows for columns that are expected to be numeric."""
    return explode_columns(parsed_df).filter(
        ~col("column_name").isin(*headers.TEXT_COLUMNS)
    )


def parse_numeric_cells(parsed_df: DataFrame) -> DataFrame:
    """Return the parse ``outcome`` and ``cell_value`` of each cell, excluding the URL and source columns."""
    cells_df = _value_columns(parsed_df).select(
        "upload_id", "position", posexplode("cells").alias("index", "text")
    )
    return cells_df.withColumn("cell_value", cell_number(col("text"))).select(
        "upload_id",
        (col("index").cast("bigint") + 1).alias("row_no"),
        "position",
        classify_cell(col("text"), col("cell_value")).alias("outcome"),
        "cell_value",
    )


def build_category_codes(
    parsed_df: DataFrame, max_categories: int = headers.MAX_CATEGORIES
) -> DataFrame:
    """Count the categories in each column that contains text and assign codes in sorted order.

    Missing cells map to 'unknown'. A column that exceeds ``max_categories`` gets a single row with code -1.
    """
    contains_text = exists(
        "cells", lambda cell: classify_cell(cell, cell_number(cell)) == "text"
    )
    trimmed_cells = transform(
        "cells", lambda cell: when(~is_missing(cell), trim_whitespace(cell))
    )
    categories_sql = f"""
        if(size(array_distinct(array_compact(present))) <= {max_categories},
           transform(present, text -> coalesce(text, 'unknown')),
           array_repeat(string(null), size(present)))"""
    counts_df = (
        with_columns_evaluated_once(
            _value_columns(parsed_df).filter(contains_text), present=trimmed_cells
        )
        .selectExpr("upload_id", "position", f"explode({categories_sql}) AS category")
        .groupBy("upload_id", "position", "category")
        .agg(count("*").alias("n_cells"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("upload_id", "position").orderBy("category")
    )
    code = when(col("category").isNull(), -1).otherwise(row_number - 1)
    return counts_df.select(
        "upload_id", "position", code.alias("code"), "category", "n_cells"
    )


def _with_median_fill(df: DataFrame, numbers: Column) -> DataFrame:
    """Impute an array's nulls, adding ``fill_value`` (its median), ``values`` (the imputed array) and ``n_filled``."""
    df = with_columns_evaluated_once(df, numbers=numbers)
    df = with_columns_evaluated_once(df, ordered=sort_array(array_compact("numbers")))
    df = with_columns_evaluated_once(df, fill_value=sorted_median(col("ordered")))
    return df.selectExpr(
        "* EXCEPT (numbers, ordered)",
        "transform(numbers, value -> coalesce(value, fill_value)) AS values",
        "bigint(if(fill_value IS NULL, 0, size(numbers) - size(ordered))) AS n_filled",
    )


def impute_numeric_columns(parsed_df: DataFrame) -> DataFrame:
    """Return the median-imputed ``values``, in row order, for each numeric column of each non-empty file."""
    imputed_df = _with_median_fill(
        _value_columns(parsed_df).filter("size(cells) > 0"),
        transform("cells", cell_number),
    )
    return imputed_df.selectExpr(
        "upload_id",
        "position",
        "column_name",
        "bigint(size(values)) AS n_rows",
        "n_filled",
        "fill_value",
        "reduce(values, 0D, (total, value) -> total + value) / n_rows AS mean_value",
        "values",
    )


def target_report(parsed_df: DataFrame) -> DataFrame:
    """Report whether each file has a valid target (two or three distinct values), along with its class counts."""
    target_positions = transform(
        "header", lambda name, i: when(headers.standard_name_of(name) == "label", i)
    )
    files_df = with_columns_evaluated_once(
        loaded(parsed_df), targets=array_compact(target_positions)
    )

    def extract_target(row: Column) -> Column:
        return get(
            array_compact(
                transform("targets", lambda position: cell_number(get(row, position)))
            ),
            0,
        )

    files_df = _with_median_fill(files_df, transform("rows", extract_target))
    # Adding 0 normalizes -0 to 0; array_distinct would otherwise treat them as different values.
    return files_df.selectExpr(
        "upload_id",
        """CASE WHEN size(targets) = 0 THEN 'no_target'
                WHEN size(array_distinct(transform(values, value -> value + 0D))) IN (2, 3) THEN 'ok'
                ELSE 'bad_target' END AS status""",
        "bigint(size(rows)) AS total_rows",
        "size(header) AS n_columns",
        "if(status = 'ok', bigint(size(array_remove(values, array_min(values)))), null) AS phishing_count",
        "total_rows - phishing_count AS legitimate_count",
    )


def extract_row_labels(parsed_df: DataFrame) -> DataFrame:
    """Return each data row's first non-null label from four known columns (default 0), and its source column."""

    def parse_int(cell: Column) -> Column:
        return cell_number(cell).try_cast("int")

    parsers = {
        "CLASS_LABEL": parse_int,
        "result": lambda cell: cell_number(cell).eqNullSafe(1).cast("int"),
        "label": parse_int,
        "verified": lambda cell: (~cell.eqNullSafe("no")).cast("int"),
    }
    positions = {
        f"at_{i}": array_position("header", name).cast("int")
        for i, name in enumerate(parsers)
    }
    rows_df = explode_rows(with_columns_evaluated_once(loaded(parsed_df), **positions))
    candidates = {
        f"offer_{i}": when(
            col(position_col) > 0, parse(get("cells", col(position_col) - 1))
        )
        for i, (position_col, parse) in enumerate(zip(positions, parsers.values()))
    }
    label_source = coalesce(
        *(
            when(col(column).isNotNull(), name)
            for column, name in zip(candidates, parsers)
        )
    )
    return rows_df.withColumns(candidates).select(
        "upload_id",
        "row_no",
        coalesce(*candidates, lit(0)).alias("label"),
        label_source.alias("taken_from"),
    )
