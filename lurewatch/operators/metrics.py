"""Evaluate multiple classifiers at once from rows of label, prediction and p1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from lurewatch.functions.numeric import probability_bin, ratio_or_zero
from lurewatch.operators.bounded import broadcast_if_small
from lurewatch.operators.ranking import with_preceding_sum
from lurewatch.sources.storage import checkpoint

# Each cell of the confusion matrix as (prediction, label); 1 is the positive class.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (1, 0), "tn": (0, 0), "fn": (0, 1)}
RATE_METRICS = ("accuracy", "precision", "recall", "f1")

# Number of positive-negative pairs in which the positive scores higher, with ties counting as half.
_CONCORDANT_PAIRS_SQL = "sum(positives * (below + negatives / 2))"
_CONCORDANT_PAIRS_BY_PREDICTION_SQL = (
    "(double(sum(tp)) * sum(negatives) + double(sum(tn)) * sum(positives)) / 2"
)
_AUC_RESOLUTION = 512


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add a ``prediction`` column that is 1 where ``p1`` exceeds 0.5."""
    return scored.withColumn("prediction", (col("p1") > 0.5).cast("int"))


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    agg_exprs = (
        expr(f"count_if(prediction = {p} AND label = {y}) AS {cell}")
        for cell, (p, y) in CONFUSION_CELLS.items()
    )
    return predictions.groupBy(*group_cols).agg(*agg_exprs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add the ``RATE_METRICS`` columns to confusion counts. A metric with a zero denominator is 0."""
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    fractions = [
        (tp + tn, tp + fp + tn + fn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    ]
    return counts.withColumns(
        {
            metric: ratio_or_zero(*fraction)
            for metric, fraction in zip(RATE_METRICS, fractions)
        }
    )


def _pair_fraction(pair_count_sql: str) -> Column:
    """Divide a pair count by the total number of positive-negative pairs."""
    return ratio_or_zero(
        expr(pair_count_sql), expr("double(sum(positives)) * sum(negatives)")
    )


def _class_totals() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def evaluate(predictions: DataFrame, model_col: str = "model_id") -> DataFrame:
    """Compute confusion counts, rate metrics, class counts and exact ROC AUC for each model.

    AUC is the fraction of positive-negative pairs that ``p1`` ranks correctly, with ties counting as half, or
    0 if a class is absent. Models with any null ``p1`` fall back to hard predictions, as recorded in ``scored_by``.
    """
    score_counts = confusion_counts(predictions, [model_col, "p1"])
    score_counts = score_counts.selectExpr(
        "*", "tp + fn AS positives", "fp + tn AS negatives"
    )
    has_null_p1 = bool_or(col("p1").isNull())
    auc = when(
        has_null_p1, _pair_fraction(_CONCORDANT_PAIRS_BY_PREDICTION_SQL)
    ).otherwise(_pair_fraction(_CONCORDANT_PAIRS_SQL))
    totals = (
        with_preceding_sum(score_counts, [model_col], "p1", col("negatives"))
        .groupBy(model_col)
        .agg(
            *(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS),
            *_class_totals(),
            when(has_null_p1, "prediction").otherwise("p1").alias("scored_by"),
            auc.alias("roc_auc"),
        )
    )
    return with_rates(totals)


def estimate_roc_auc(
    predictions: DataFrame, tolerance: float = 0.002, model_col: str = "model_id"
) -> DataFrame:
    """Return (model, n_positive, n_negative, roc_auc), estimating AUC within ``tolerance`` from a ``p1`` histogram.

    Only pairs within the same bin can be misranked, so their count bounds the error. In the rare case that
    a model's scores are too concentrated to guarantee the tolerance, its AUC is computed exactly.
    """
    histogram = predictions.groupBy(
        model_col, probability_bin(col("p1"), _AUC_RESOLUTION).alias("cell")
    ).agg(
        expr("count_if(label = 1) AS positives"),
        expr("count_if(label = 0) AS negatives"),
        expr("min(p1) < max(p1) AS mixed"),
    )
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(model_col).orderBy("cell")
    ) - col("negatives")
    estimates = checkpoint(
        histogram.withColumn("below", negatives_below)
        .groupBy(model_col)
        .agg(
            *_class_totals(),
            _pair_fraction(_CONCORDANT_PAIRS_SQL).alias("roc_auc"),
            (
                _pair_fraction("sum(if(mixed, positives / 2 * negatives, 0))")
                < tolerance
            ).alias("proven"),
        )
    )
    accepted_df = estimates.filter("proven").drop("proven")
    fallback_models = estimates.filter("NOT proven").select(model_col)
    if fallback_models.isEmpty():
        return accepted_df
    exact_df = evaluate(
        predictions.join(broadcast_if_small(fallback_models), model_col, "semi"),
        model_col,
    )
    return accepted_df.union(exact_df.select(accepted_df.columns))
