"""Calibrate the predicted probabilities of multiple models at once.

Each ``fit_`` function turns labelled rows (model_id, label, p1) into a small table of calibration curves that
can be persisted. The matching ``apply_`` function adds a ``calibrated`` column to scores from the fitted models.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from lurewatch.functions.numeric import probability_bin, sigmoid
from lurewatch.operators.bounded import (
    broadcast_if_small,
    collect_summary,
    create_local_df,
)
from lurewatch.operators.lookups import LookupTable
from lurewatch.sources.storage import cached

log = logging.getLogger(__name__)

_BLOCK_SCHEMA = "model_id bigint, lo double, hi double, n bigint, positives bigint"
_JOIN_RESOLUTION = 32

_MAX_MODELS = 100_000
_MAX_NEWTON_STEPS = 100
_STEP_TOLERANCE = 1e-5
_RIDGE = 1e-12


def _aggregate_scores(scores: DataFrame) -> DataFrame:
    return (
        scores.dropna(subset=["label", "p1"])
        .groupBy("model_id", "p1")
        .agg(count("*").alias("n"), F.sum("label").alias("positives"))
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge each model's adjacent blocks until their positive rates strictly increase. The input must be sorted."""
    pooled = None
    for batch in batches:
        blocks = batch if pooled is None else pa.concat_batches([pooled, batch])
        model_ids, lo, hi, n, positives = (
            column.to_numpy() for column in blocks.columns
        )
        while not (
            is_boundary := (np.diff(model_ids) != 0) | (np.diff(positives / n) > 0)
        ).all():
            starts = np.flatnonzero(np.append(True, is_boundary))
            is_end = np.append(is_boundary, True)
            model_ids = model_ids[starts]
            lo = lo[starts]
            hi = hi[is_end]
            n = np.add.reduceat(n, starts)
            positives = np.add.reduceat(positives, starts)
        pooled = pa.record_batch([model_ids, lo, hi, n, positives], schema=batch.schema)
    if pooled is not None:
        yield pooled


def fit_isotonic(scores: DataFrame) -> DataFrame:
    """Fit a least-squares isotonic regression per model, returned as steps: ``level`` for p1 from ``lo`` to ``hi``.

    Adjacent violators can be pooled in any order, so range partitions of the scores are pooled in parallel first.
    Only the remaining blocks, at most about m^(2/3) for m rows, are shuffled by model for the final pass.
    """

    def pool_partitions(blocks: DataFrame) -> DataFrame:
        return blocks.sortWithinPartitions("model_id", "lo").mapInArrow(
            _pool_adjacent_violators, _BLOCK_SCHEMA
        )

    points = _aggregate_scores(scores).selectExpr(
        "bigint(model_id) AS model_id", "p1 AS lo", "p1 AS hi", "n", "positives"
    )
    blocks = pool_partitions(
        pool_partitions(points.repartitionByRange("model_id", "lo")).repartition(
            "model_id"
        )
    )
    return blocks.selectExpr("model_id", "lo", "hi", "positives / n AS level")


def apply_isotonic(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Calibrate scores by interpolating linearly between steps, extending the outer steps to scores of 0 and 1.

    Each step is exploded into every probability bin it overlaps, which turns the range join into an equi-join.
    """
    step_window = Window.partitionBy("model_id").orderBy("lo")
    segments = steps.select(
        "model_id",
        "hi",
        "level",
        when(row_number().over(step_window) == 1, float("-inf"))
        .otherwise(col("lo"))
        .alias("start"),
        lead("lo", default=float("inf")).over(step_window).alias("end"),
        coalesce(lead("level").over(step_window), "level").alias("next_level"),
    )
    bins = sequence(
        *(probability_bin(col(bound), _JOIN_RESOLUTION) for bound in ("start", "end"))
    )
    segment_lookup = LookupTable(
        segments.withColumn("cell", explode(bins)), ["model_id", "cell"]
    )
    binned_df = scores.withColumn("cell", probability_bin(col("p1"), _JOIN_RESOLUTION))
    joined_df = segment_lookup.attach(
        binned_df, identity=F.hash(*scores.columns)
    ).filter("p1 >= start AND p1 < end")
    interpolation_sql = "level + (next_level - level) * (p1 - hi) / (end - hi)"
    return joined_df.select(
        *scores.columns, expr(f"if(p1 <= hi, level, {interpolation_sql}) AS calibrated")
    )


def _sigmoid_derivatives(points: DataFrame, curves: DataFrame) -> np.ndarray:
    """Compute each model's loss, gradient and Hessian with respect to (slope, offset), ordered by model ID."""
    terms = points.join(broadcast(curves), "model_id").selectExpr(
        "model_id",
        "n",
        "positives * high + (n - positives) * low AS target",
        "(p1 - center) / width AS x",
        "slope * x + offset AS z",
        "1 / (1 + exp(-z)) AS fitted",
        "n * fitted - target AS residual",
        "n * fitted * (1 - fitted) AS curvature",
    )
    loss = "n * (greatest(z, 0) + log1p(exp(-abs(z)))) - target * z"
    term_exprs = [
        loss,
        "residual * x",
        "residual",
        "curvature * x * x",
        "curvature * x",
        "curvature",
    ]
    totals = terms.groupBy("model_id").agg(
        *(expr(f"sum({term})") for term in term_exprs)
    )
    return np.stack(
        [
            column.to_numpy()
            for column in collect_summary(totals).sort_by("model_id").columns[1:]
        ]
    )


def fit_sigmoid(scores: DataFrame) -> DataFrame:
    """Fit Platt scaling per model, with log-odds ``slope * (p1 - center) / width + offset``.

    Targets are smoothed away from 0 and 1, following Platt (1999), so that a fit exists even when the
    classes are perfectly separable. Each Newton step runs a single aggregation for all models.
    """
    schema = "model_id bigint, center double, width double, high double, low double, slope double, offset double"
    with cached(_aggregate_scores(scores)) as points:
        totals = points.groupBy("model_id").agg(
            expr("if(min(p1) = max(p1), min(p1), sum(n * p1) / sum(n)) AS center"),
            expr("coalesce(nullif(max(p1) - min(p1), 0), 1) AS width"),
            expr("(sum(positives) + 1) / (sum(positives) + 2) AS high"),
            expr("1 / (sum(n - positives) + 2) AS low"),
            expr("sum(positives) / sum(n) AS rate"),
        )
        *fixed_cols, rate = (
            c.to_numpy()
            for c in collect_summary(totals, _MAX_MODELS).sort_by("model_id").columns
        )
        *_, high, low = fixed_cols
        prior = rate * high + (1 - rate) * low

        def build_curves(parameters: np.ndarray) -> DataFrame:
            return create_local_df(
                scores.sparkSession, zip(*fixed_cols, *parameters), schema
            )

        best = np.stack([np.zeros_like(prior), np.log(prior / (1 - prior))])
        best_loss, step = np.full(len(prior), np.inf), np.zeros_like(best)
        for _ in range(_MAX_NEWTON_STEPS):
            loss, g_slope, g_offset, h_slope, h_mixed, h_offset = _sigmoid_derivatives(
                points, build_curves(best + step)
            )
            h_slope = h_slope + _RIDGE
            newton = np.stack(
                [
                    h_mixed * g_offset - h_offset * g_slope,
                    h_mixed * g_slope - h_slope * g_offset,
                ]
            )
            # Backtrack: if a step increases the loss, halve it and retry.
            improved = loss <= best_loss * (1 + 1e-12)
            best, best_loss = np.where(improved, best + step, best), np.where(
                improved, loss, best_loss
            )
            step = np.divide(
                newton, h_slope * h_offset - h_mixed**2, out=step / 2, where=improved
            )
            if (np.abs(step) <= _STEP_TOLERANCE * (1 + np.abs(best))).all():
                break
        else:
            log.warning(
                "Sigmoid calibration has not converged after %d steps",
                _MAX_NEWTON_STEPS,
            )
    return build_curves(best + step).drop("high", "low")


def apply_sigmoid(scores: DataFrame, curves: DataFrame) -> DataFrame:
    calibrated = sigmoid(expr("slope * ((p1 - center) / width) + offset"))
    clipped = least(greatest(calibrated, lit(1e-300)), lit(1 - 2**-53))
    joined_df = scores.dropna(subset="p1").join(broadcast_if_small(curves), "model_id")
    return joined_df.select(*scores.columns, clipped.alias("calibrated"))
