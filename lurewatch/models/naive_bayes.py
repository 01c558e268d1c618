"""Gaussian naive Bayes from aggregates.

The model consists only of per-label means and variances, so a single scan fits it, including all
cross-validation folds, and scoring is a plain SQL expression.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, broadcast, col, expr, lit, stddev_pop, when

from lurewatch.functions.expressions import number, quoted
from lurewatch.operators.metrics import confusion_counts, with_rates
from lurewatch.operators.moments import Moments, grouped_moments, merge_moments
from lurewatch.sources.storage import checkpoint

# Fraction of the largest feature variance that is added to every variance.
VARIANCE_SMOOTHING = 1e-9


def _log_odds_sql(
    features: Sequence[str], groups: Sequence[tuple[int, list[Moments]]]
) -> str:
    """Build the log-odds SQL expression from (label, moments) groups. The log-odds is infinite if a label is absent."""
    legitimate, phishing = (
        [
            merge_moments(
                moments[i] for group_label, moments in groups if group_label == label
            )
            for i in range(len(features))
        ]
        for label in (0, 1)
    )
    if not (legitimate[0].n and phishing[0].n):
        return number(math.inf if phishing[0].n else -math.inf)
    variances = [
        merge_moments(class_moments).variance
        for class_moments in zip(legitimate, phishing)
    ]
    smoothing = VARIANCE_SMOOTHING * max(variances)
    intercept = math.log(phishing[0].n / legitimate[0].n)
    terms = []
    for feature, variance, moments0, moments1 in zip(
        features, variances, legitimate, phishing
    ):
        if variance:
            var0 = moments0.variance + smoothing
            var1 = moments1.variance + smoothing
            intercept += math.log(var0 / var1) / 2
            terms.append(
                f"(pow({quoted(feature)} - {number(moments0.mean)}, 2) * {number(0.5 / var0)}"
                f" - pow({quoted(feature)} - {number(moments1.mean)}, 2) * {number(0.5 / var1)})"
            )
    return " + ".join([number(intercept), *terms])


def fit_and_score(
    train_df: DataFrame, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Fit a model of ``label`` on ``train_df`` and add ``log_odds`` and ``prediction`` to ``df``.

    Features must have no missing values; constant features are ignored. If the training data has a single
    label, that label is the prediction and ``log_odds`` is null.
    """
    groups = [
        (label, moments)
        for (label,), moments in grouped_moments(train_df, features, ["label"]).items()
    ]
    scored_df = df.selectExpr(
        "*",
        f"{_log_odds_sql(features, groups)} AS log_odds",
        "int(log_odds > 0) AS prediction",
    )
    return (
        scored_df
        if len(groups) == 2
        else scored_df.withColumn("log_odds", expr(number(None)))
    )


def cross_validate(df: DataFrame, key_col: str, features: Sequence[str]) -> DataFrame:
    """Compute out-of-fold predictions using the ``fold`` column.

    Returns the key column, label, fold, prediction, the fold's accuracy, and the mean and population
    standard deviation of accuracy across folds.
    """
    groups = grouped_moments(df, features, ["fold", "label"])
    log_odds = lit(None).cast("double")
    for held_out in sorted({fold for fold, _ in groups}):
        train_groups = [
            (label, moments)
            for (fold, label), moments in sorted(groups.items())
            if fold != held_out
        ]
        log_odds = when(
            col("fold") == held_out, expr(_log_odds_sql(features, train_groups))
        ).otherwise(log_odds)
    predictions = checkpoint(
        df.select(
            key_col, "label", "fold", (log_odds > 0).cast("int").alias("prediction")
        )
    )
    # An unpartitioned window is safe here: there is only one row per fold.
    all_folds = Window.partitionBy()
    accuracies = with_rates(confusion_counts(predictions, ["fold"])).select(
        "fold",
        col("accuracy").alias("fold_accuracy"),
        avg("accuracy").over(all_folds).alias("cv_mean"),
        stddev_pop("accuracy").over(all_folds).alias("cv_std"),
    )
    return predictions.join(broadcast(accuracies), "fold").select(
        *predictions.columns, *accuracies.columns[1:]
    )
