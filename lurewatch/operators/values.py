"""Unpivot wide tables to long format, which keeps the query plan small for any number of features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lurewatch.functions.expressions import finite_or_null, quoted


def unpivot_finite_values(
    df: DataFrame, features: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row (``id_cols``..., position, value) per finite value; ``position`` indexes ``features``."""
    value_exprs = ", ".join(f"double({quoted(feature)})" for feature in features)
    values_df = df.selectExpr(
        *map(quoted, id_cols), f"posexplode(array({value_exprs})) AS (position, value)"
    )
    return values_df.filter(f"{finite_or_null('value')} IS NOT NULL")


def value_counts(
    df: DataFrame,
    features: Sequence[str],
    group_cols: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Return the frequency ``n`` of each finite ``value`` per ``position``, optionally weighted by ``weight_col``."""
    values_df = unpivot_finite_values(
        df, features, [*group_cols, weight_col] if weight_col else group_cols
    )
    return values_df.groupBy(*group_cols, "position", "value").agg(
        (F.sum(weight_col) if weight_col else count("*")).alias("n")
    )
