"""Helpers for generating SQL expressions.

Projections over dozens of columns are built as SQL strings, because every ``Column`` operation is
a call into the JVM and a few thousand of those calls take longer than running the job itself.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import IntegralType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier; uploaded headers may contain dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double that round-trips exactly."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def string(value: str) -> str:
    """Format ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def finite_or_null(expression: str) -> str:
    """Wrap a double expression so that NaN and infinite values become null."""
    return f"if(abs({expression}) < double('inf'), {expression}, null)"


def finite_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return expressions that cast the named columns to finite doubles or null. Integer columns need no check."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    casts = [(name, f"double({quoted(name)})") for name in names]
    return [
        expr if name in integer_cols else finite_or_null(expr) for name, expr in casts
    ]


def name_at(names: Sequence[str], index_col: str) -> Column:
    """Return the element of ``names`` at the zero-based index in ``index_col``."""
    return F.expr(f"array({', '.join(map(string, names))})[{index_col}]")


def with_expressions(df: DataFrame, expressions: dict[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    existing = {name: quoted(name) for name in df.columns}
    updates = {name: f"{expr} AS {quoted(name)}" for name, expr in expressions.items()}
    return df.selectExpr(*(existing | updates).values())


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer inlines an ordinary projection into every downstream filter and lambda that uses it,
    which would repeat a parse per predicate or a sort per array element. Generators are not inlined.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))
