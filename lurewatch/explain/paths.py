"""Trace a row's score from its base value through its largest contributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from lurewatch.functions.expressions import name_at, quoted, with_columns_evaluated_once
from lurewatch.operators.bounded import create_local_df

PATH_STEPS = 10
_FIELDS = "step int, feature string, contribution double, running double, base_value double, total double, p1 double"


def top_contribution_steps(
    contributions: DataFrame,
    key: str,
    features: Sequence[str],
    max_steps: int = PATH_STEPS,
    tie_decimals: int | None = None,
) -> DataFrame:
    """Return one row per ``step``, ranked by descending absolute contribution, with ties in ``features`` order.

    ``running`` is ``base_value`` plus the cumulative contributions, and ``total`` includes all features.
    Magnitudes are tied if they are equal when rounded to ``tie_decimals``. Ranking is per row, without a shuffle.
    """
    if not features:
        return create_local_df(
            contributions.sparkSession, [], f"{key} bigint, {_FIELDS}"
        )
    abs_sql = (
        "abs({})" if tie_decimals is None else f"rint(abs({{}}) * 1e{tie_decimals})"
    )
    cols = [quoted(feature) for feature in features]
    entries = (
        f"struct(0 - {abs_sql.format(c)} AS rank, {i} AS position, {c} AS amount)"
        for i, c in enumerate(cols)
    )
    ranked = with_columns_evaluated_once(
        contributions,
        _largest=expr(
            f"slice(sort_array(array({', '.join(entries)})), 1, {max_steps})"
        ),
        _total=expr(" + ".join(["base_value", *cols])),
    ).selectExpr(key, "base_value", "p1", "_largest AS largest", "_total AS total")
    running_terms = (
        f"if(index >= {i}, largest[{i}].amount, 0)"
        for i in range(min(max_steps, len(features)))
    )
    return ranked.select("*", posexplode("largest").alias("index", "entry")).select(
        key,
        (col("index") + 1).alias("step"),
        name_at(features, "entry.position").alias("feature"),
        col("entry.amount").alias("contribution"),
        expr(" + ".join(["base_value", *running_terms])).alias("running"),
        "base_value",
        "total",
        "p1",
    )
