"""Impute, standardise and cap numeric features. Null, NaN and infinite values are treated as *missing*."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, count_if, expr

from lurewatch.functions.expressions import (
    finite_columns,
    number,
    quoted,
    with_expressions,
)
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.moments import Moments, feature_moments, merge_moments
from lurewatch.operators.quantiles import (
    DEFAULT_RANK_ERROR,
    MEDIAN,
    QUARTILES,
    feature_quantiles,
)
from lurewatch.operators.values import unpivot_finite_values

log = logging.getLogger(__name__)

# Outlier fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 3


def fill_missing(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast the named columns to double and replace missing values with each column's entry in ``values``."""
    finite_exprs = dict(zip(values, finite_columns(df, values)))
    return with_expressions(
        df,
        {
            name: f"coalesce({finite_exprs[name]}, {number(values[name])})"
            for name in values
        },
    )


def fill_with_zero(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return fill_missing(df, dict.fromkeys(features, 0.0))


def medians(
    df: DataFrame, features: Sequence[str], rank_error: float = 0.0
) -> dict[str, float]:
    """Return each feature's median, or 0 if all its values are missing. Exact unless ``rank_error`` is nonzero."""
    quantiles = feature_quantiles(df, features, [MEDIAN], rank_error)
    return {
        feature: quantiles[feature].values[0] if feature in quantiles else 0.0
        for feature in features
    }


def fill_with_median(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return fill_missing(df, medians(df, features))


def impute_and_count(
    df: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Impute with medians and count the imputed values per feature. Entirely missing features stay null."""
    quantiles = feature_quantiles(df, features, [MEDIAN])
    n_rows = df.count()
    values = dict.fromkeys(features) | {
        feature: median.values[0] for feature, median in quantiles.items()
    }
    n_imputed = dict.fromkeys(features, 0) | {
        feature: n_rows - median.n for feature, median in quantiles.items()
    }
    return fill_missing(df, values), n_imputed


def means(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's mean, or 0 if all its values are missing."""
    return {
        feature: moments.mean
        for feature, moments in zip(features, feature_moments(df, features))
    }


@dataclass(frozen=True)
class Scaler:
    """Imputes and standardises model inputs using a fill value, mean and standard deviation per feature."""

    features: tuple[str, ...]
    fills: tuple[float, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, fill_values: Mapping[str, float | None]) -> "Scaler":
        """Compute each feature's mean and population standard deviation after imputation.

        A fill value of None defaults to the feature's mean. A standard deviation of 0 is replaced with 1.
        """
        observed_moments = feature_moments(df, list(fill_values))
        n_rows = df.count()
        values = tuple(
            m.mean if fill is None else fill
            for m, fill in zip(observed_moments, fill_values.values())
        )
        moments = [
            merge_moments([m, Moments(n_rows - m.n, value)])
            for m, value in zip(observed_moments, values)
        ]
        stddevs = tuple(math.sqrt(m.variance) or 1.0 for m in moments)
        return cls(tuple(fill_values), values, tuple(m.mean for m in moments), stddevs)

    def apply(self, df: DataFrame) -> DataFrame:
        params = zip(
            self.features,
            finite_columns(df, self.features),
            self.fills,
            self.means,
            self.deviations,
        )
        scaled_exprs = {
            feature: f"(coalesce({value}, {number(fill)}) - {number(mean)}) / {number(stddev)}"
            for feature, value, fill, mean, stddev in params
        }
        return with_expressions(df, scaled_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            range(len(self.features)),
            self.features,
            self.fills,
            self.means,
            self.deviations,
        )
        return create_local_df(
            spark,
            rows,
            "position int, feature string, fill double, mean double, deviation double",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Scaler":
        columns = collect_summary(table).sort_by("position").to_pydict()
        return cls(
            *(tuple(columns[name]) for name in ("feature", "fill", "mean", "deviation"))
        )


def has_nonzero_feature(df: DataFrame, features: Sequence[str]) -> Column:
    """Build a predicate that excludes rows where every feature is 0 or missing; these come from misaligned sources."""
    return expr(" OR ".join(f"{value} != 0" for value in finite_columns(df, features)))


def _iqr_fences(q1: float, q3: float) -> tuple[float, float]:
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def _outer_quartiles(df: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    return {
        feature: q.values
        for feature, q in feature_quantiles(df, features, QUARTILES[::2]).items()
    }


def outlier_report(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's exact quartiles, IQR fences and the number of outliers beyond each fence."""
    fences = create_local_df(
        df.sparkSession,
        [
            (features.index(name), name, *q, *_iqr_fences(*q))
            for name, q in _outer_quartiles(df, features).items()
        ],
        "position int, feature string, q1 double, q3 double, lower_bound double, upper_bound double",
    )
    counts = (
        unpivot_finite_values(df, features)
        .join(broadcast(fences), "position")
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("value") < col("lower_bound")).alias("n_below"),
            count_if(col("value") > col("upper_bound")).alias("n_above"),
        )
    )
    return counts.join(broadcast(fences), "position").select(
        "feature",
        "n_rows",
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "n_below",
        "n_above",
    )


def approx_fences(
    df: DataFrame, features: Sequence[str], rank_error: float = DEFAULT_RANK_ERROR
) -> DataFrame:
    """Return each feature's non-missing count, plus approximate quartiles and IQR fences (null if the count is 0)."""
    rows = {feature: (0, *[None] * 5) for feature in features}
    for feature, (n, (q1, q2, q3)) in feature_quantiles(
        df, features, QUARTILES, rank_error
    ).items():
        rows[feature] = (n, q1, q2, q3, *_iqr_fences(q1, q3))
    schema = "feature string, n_values bigint, q1 double, q2 double, q3 double, lower_bound double, upper_bound double"
    return create_local_df(
        df.sparkSession, [(feature, *row) for feature, row in rows.items()], schema
    )


def cap_outliers(
    df: DataFrame, features: Sequence[str], cap_sparse: bool = False
) -> DataFrame:
    """Clip each feature to its IQR fences.

    Clipping a feature with an IQR of 0, such as one that is mostly zeros, would make it constant. Such features
    are skipped unless ``cap_sparse`` is set.
    """
    capped_exprs = {}
    for feature, (q1, q3) in _outer_quartiles(df, features).items():
        if q1 < q3 or cap_sparse:
            value, (lower, upper) = quoted(feature), map(number, _iqr_fences(q1, q3))
            capped_exprs[feature] = (
                f"if({value} < {lower}, {lower}, if({value} > {upper}, {upper}, {value}))"
            )
    return with_expressions(df, capped_exprs)


def binarize_flags(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Set each flag to 1 where it is positive and to 0 elsewhere."""
    return with_expressions(
        df, {flag: f"if({quoted(flag)} > 0, 1, 0)" for flag in flags}
    )
