"""Profile and validate tables, each in a single scan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from lurewatch.functions.expressions import quoted, string
from lurewatch.functions.headers import MAX_CATEGORIES, MAX_LABEL_VALUES
from lurewatch.operators.bounded import create_local_df

MAX_MISSING_FRACTION = 0.5

# A theta sketch with 2^14 entries is exact up to that cardinality, with about 0.8% error above it.
_SKETCH_BITS = 14


def _type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "numeric"
    return "text" if isinstance(data_type, StringType) else "other"


def _has_value(field: StructField) -> str:
    name = quoted(field.name)
    is_float = isinstance(field.dataType, DoubleType | FloatType)
    return (
        f"{name} IS NOT NULL AND NOT isnan({name})"
        if is_float
        else f"{name} IS NOT NULL"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type category and its count of missing (null, NaN or empty) values.

    ``source_valid`` is true if the table is non-empty and no column is more than half missing.
    """
    profile_exprs = []
    for position, field in enumerate(df.schema, 1):
        kind = _type_category(field.dataType)
        is_present = (
            f"{quoted(field.name)} != ''" if kind == "text" else _has_value(field)
        )
        profile_exprs.append(
            f"struct({string(field.name)} AS column_name, {position} AS position, '{kind}' AS kind, "
            f"count(*) AS n_rows, count(*) - count_if({is_present}) AS n_missing)"
        )
    totals_df = df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns")
    is_valid = f"forall(columns, c -> c.n_rows > 0 AND c.n_missing <= {MAX_MISSING_FRACTION} * c.n_rows)"
    return totals_df.selectExpr(
        "inline(columns)", f"{is_valid} AS source_valid"
    ).selectExpr(
        "* EXCEPT (source_valid)",
        "try_divide(n_missing, n_rows) AS missing_share",
        f"n_missing > {MAX_MISSING_FRACTION} * n_rows AS too_sparse",
        "source_valid",
    )


def validation_errors(
    profile: Sequence[dict], required_cols: Sequence[str] = ()
) -> list[str]:
    """Return all validation errors for a table, given its collected ``profile_columns`` rows."""
    column_names = {column["column_name"] for column in profile}
    errors = (
        [] if any(column["n_rows"] for column in profile) else ["the table is empty"]
    )
    errors += [
        f"required column {name} is absent"
        for name in required_cols
        if name not in column_names
    ]
    sparse_columns = (column for column in profile if column["too_sparse"])
    return errors + [
        f"column {c['column_name']} is {c['missing_share']:.0%} missing"
        for c in sparse_columns
    ]


def distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count and check it against the label and category cardinality limits."""
    hash_exprs = ", ".join(
        f"if({_has_value(f)}, xxhash64({quoted(f.name)}), null)" for f in df.schema
    )
    counts_df = (
        df.selectExpr(f"posexplode(array({hash_exprs})) AS (position, value)")
        .groupBy("position")
        .agg(
            theta_sketch_estimate(theta_sketch_agg("value", _SKETCH_BITS)).alias(
                "estimate"
            )
        )
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(df.columns), "position int, column_name string"
    )
    return names_df.join(counts_df, "position", "left").selectExpr(
        "column_name",
        "coalesce(estimate, 0) AS n_distinct",
        f"n_distinct <= {MAX_LABEL_VALUES} AS label_sized",
        f"n_distinct <= {MAX_CATEGORIES} AS category_sized",
    )


def label_balance(df: DataFrame) -> DataFrame:
    """Return the row count and fraction of each ``label`` per ``source``, plus a rollup under source 'all'."""
    counts_df = df.groupBy("source", "label").count()
    exploded_df = counts_df.withColumn("source", explode(array("source", lit("all"))))
    totals_df = exploded_df.groupBy("source", "label").agg(
        F.sum("count").alias("n_rows")
    )
    return totals_df.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(Window.partitionBy("source"))
    )
