"""Ordinal encoding for string columns of any cardinality."""

from collections.abc import Mapping, Sequence
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    lit,
    posexplode,
    struct,
    when,
)

from lurewatch.functions.cells import cell_number, classify_cell, is_missing
from lurewatch.functions.expressions import quoted
from lurewatch.functions.headers import MAX_CATEGORIES
from lurewatch.functions.text import trim_whitespace
from lurewatch.operators.lookups import LookupTable
from lurewatch.operators.profiling import distinct_counts
from lurewatch.operators.ranking import with_preceding_sum


def with_sorted_codes(
    df: DataFrame, column_mapping: Mapping[str, str], null_category: str = "nan"
) -> DataFrame:
    """Ordinal-encode each input column in ``column_mapping`` into the output column it maps to.

    A code is the value's zero-based index among the column's distinct values, sorted by code point. Unlike
    with ``StringIndexer``, the vocabulary stays distributed, so it can be as large as the data.
    """
    if not column_mapping:
        return df
    input_cols = [
        coalesce(F.col(quoted(name)).cast("string"), lit(null_category))
        for name in column_mapping
    ]
    vocabulary = df.select(
        posexplode(array(*input_cols)).alias("position", "_text")
    ).distinct()
    codes = with_preceding_sum(vocabulary, ["position"], "_text", lit(1))
    for position, (input_col, output_col) in enumerate(
        zip(input_cols, column_mapping.values())
    ):
        column_codes = codes.filter(F.col("position") == position).select(
            "_text", F.col("below").alias("_code")
        )
        encoded_df = LookupTable(column_codes, ["_text"]).attach(
            df.withColumn("_text", input_col), identity=struct(*map(quoted, df.columns))
        )
        df = encoded_df.withColumn(output_col, F.col("_code")).drop("_text", "_code")
    return df


def encode_or_drop_text(
    df: DataFrame, columns: Sequence[str], max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Ordinal-encode the ``columns`` that contain non-numeric text, dropping those that exceed ``max_categories``.

    Values are trimmed, and missing values are assigned to the 'unknown' category.
    """
    cols = [F.col(quoted(name)) for name in columns]
    [is_text] = df.select(
        *(bool_or(classify_cell(col, cell_number(col)) == "text") for col in cols)
    ).collect()
    text_cols = {
        name: when(~is_missing(col), trim_whitespace(col))
        for name, col in compress(zip(columns, cols), is_text)
    }
    if not text_cols:
        return df
    df = df.withColumns(text_cols)
    cardinalities = distinct_counts(df.select(*map(quoted, text_cols))).collect()
    high_cardinality_cols = [
        row.column_name for row in cardinalities if row.n_distinct > max_categories
    ]
    return with_sorted_codes(
        df.drop(*high_cardinality_cols),
        {c: c for c in text_cols if c not in high_cardinality_cols},
        "unknown",
    )
