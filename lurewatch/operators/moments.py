"""Compute means and variances for multiple features in a single pass."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, var_pop

from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.values import unpivot_finite_values


class Moments(NamedTuple):
    """Count, mean and population variance of a feature's finite values."""

    n: int = 0
    mean: float = 0.0
    variance: float = 0.0


def merge_moments(partials: Iterable[Moments]) -> Moments:
    """Merge partial moments into overall moments. The variance stays exactly 0 if all values are equal."""
    total = Moments()
    for partial in partials:
        if not total.n:
            total = partial
        elif partial.n:
            weight = partial.n / (total.n + partial.n)
            delta = partial.mean - total.mean
            variance = (1 - weight) * (
                total.variance + weight * delta * delta
            ) + weight * partial.variance
            total = Moments(total.n + partial.n, total.mean + weight * delta, variance)
    return total


def grouped_moments(
    df: DataFrame, features: Sequence[str], group_cols: Sequence[str]
) -> dict[tuple, list[Moments]]:
    """Compute each feature's moments per group, for low-cardinality groupings such as labels or folds."""
    stats_df = (
        unpivot_finite_values(df, features, group_cols)
        .groupBy(*group_cols, "position")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("least"),
        )
    )
    moments_by_group = defaultdict(lambda: [Moments()] * len(features))
    for row in collect_summary(stats_df).to_pylist():
        # Use the minimum for constant values: rounding error in the average would add spurious variance when merging.
        mean = row["mean"] if row["variance"] else row["least"]
        moments_by_group[tuple(row[name] for name in group_cols)][row["position"]] = (
            Moments(row["n"], mean, row["variance"])
        )
    return dict(moments_by_group)


def feature_moments(df: DataFrame, features: Sequence[str]) -> list[Moments]:
    return grouped_moments(df, features, ()).get((), [Moments()] * len(features))
