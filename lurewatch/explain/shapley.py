"""Decompose each row's score into per-feature contributions (Shapley values).

Each function takes rows with no missing values and returns ``key``, ``p1``, ``base_value`` and one column per
feature. ``base_value`` and the contributions sum to the model output being explained.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit
from pyspark.sql.types import StructType

from lurewatch.explain.tree_shapley import build_tree_explainer
from lurewatch.functions.expressions import number, quoted, string
from lurewatch.functions.numeric import SEED, sigmoid
from lurewatch.models.portable import (
    LOGISTIC_REGRESSION,
    AdditiveModel,
    Model,
    TreeModel,
    logistic,
)
from lurewatch.operators.batches import map_matrix, select_matrix, to_matrix
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.cleaning import means
from lurewatch.operators.sampling import sample_rows

# Feature permutations per row for the sampling estimator; its error scales as 1 / sqrt(n).
SAMPLED_ORDERS = 256
_CANDIDATES_PER_BACKGROUND_ROW = 16


def linear_contributions(
    model: AdditiveModel,
    rows: DataFrame,
    key: str,
    baseline: dict[str, float] | None = None,
) -> DataFrame:
    """Decompose a logistic regression's log-odds relative to ``baseline``, which defaults to its term centers."""
    baseline = baseline or {term.feature: term.center for term in model.terms}
    base_value = model.intercept + sum(
        t.weight * (baseline[t.feature] - t.center) / t.spread for t in model.terms
    )
    exprs = dict.fromkeys(model.features, "0D") | {
        t.feature: f"{number(t.weight)} * ({quoted(t.feature)} - {number(baseline[t.feature])}) / {number(t.spread)}"
        for t in model.terms
    }
    contributions = rows.selectExpr(
        key, *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items())
    )
    log_odds = F.expr(
        " + ".join(
            [number(base_value), *(quoted(term.feature) for term in model.terms)]
        )
    )
    return contributions.select(
        key,
        sigmoid(log_odds).alias("p1"),
        lit(base_value).alias("base_value"),
        *map(quoted, model.features),
    )


def linear_shapley(model: AdditiveModel, rows: DataFrame, key: str) -> DataFrame:
    """Compute exact Shapley values for a logistic regression's log-odds, with the mean of ``rows`` as baseline."""
    return linear_contributions(model, rows, key, means(rows, model.features))


def _build_ensemble_explainer(model: TreeModel) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that maps a feature matrix to Shapley values. It is built once and reused by all tasks."""
    explainers = [build_tree_explainer(tree) for tree in model.trees]

    def explain(matrix: np.ndarray) -> np.ndarray:
        totals = np.zeros_like(matrix)
        for add_values in explainers:
            add_values(matrix, totals)
        return totals / model.divisor

    return explain


def _tree_base_values(model: TreeModel, n_rows: int) -> np.ndarray:
    return np.full(n_rows, model.combine(tree.mean_value for tree in model.trees))


def tree_shapley(model: TreeModel, rows: DataFrame, key: str) -> DataFrame:
    """Compute exact Shapley values for a tree model's output, marginalising absent features by training cover."""
    explainer = _build_ensemble_explainer(model)

    def explain(matrix: np.ndarray) -> list[np.ndarray]:
        return [
            model.probability(matrix),
            _tree_base_values(model, matrix.shape[1]),
            *explainer(matrix),
        ]

    return map_matrix(
        rows, [key], model.features, explain, ["p1", "base_value", *model.features]
    )


def tree_shapley_by_model(
    models: Sequence[TreeModel], rows: DataFrame, key: str
) -> DataFrame:
    """Compute ``tree_shapley`` in one scan for models with the same features, with ``model_name`` replacing ``p1``."""
    features = models[0].features
    numeric_ddl = ", ".join(
        f"{quoted(name)} double" for name in ["base_value", *features]
    )
    schema = StructType(
        [rows.schema[key], *StructType.fromDDL(f"model_name string, {numeric_ddl}")]
    )
    explainers = [_build_ensemble_explainer(model) for model in models]

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, len(features))
            for model, explainer in zip(models, explainers):
                leading_cols = [
                    batch[key],
                    pa.repeat(model.name, len(batch)),
                    _tree_base_values(model, len(batch)),
                ]
                yield pa.record_batch(
                    [*leading_cols, *explainer(matrix)], names=schema.names
                )

    return select_matrix(rows, features, [key]).mapInArrow(explain, schema)


def mean_abs_shap_by_model(models: Sequence[Model], rows: DataFrame) -> DataFrame:
    """Return (model_name, feature, mean_abs_shap) for tree models and logistic regressions with the same features.

    All models share one scan, which emits only per-batch partial sums.
    """
    features = models[0].features
    has_linear_model = any(model.name == LOGISTIC_REGRESSION for model in models)
    feature_means = (
        np.array(list(means(rows, features).values()))[:, None]
        if has_linear_model
        else None
    )

    def explain_linear(model: AdditiveModel, matrix: np.ndarray) -> np.ndarray:
        contributions = np.zeros_like(matrix)
        contributions[model.used] = model.term_outputs(matrix) - model.term_outputs(
            feature_means
        )
        return contributions

    explainers = [
        (
            _build_ensemble_explainer(m)
            if isinstance(m, TreeModel)
            else partial(explain_linear, m)
        )
        for m in models
    ]

    def sum_abs_shap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, len(features))
            n = np.full(len(features), len(batch))
            for model, explainer in zip(models, explainers):
                names = [model.name] * len(features)
                totals = np.abs(explainer(matrix)).sum(axis=1)
                yield pa.record_batch(
                    {
                        "model_name": names,
                        "feature": list(features),
                        "total": totals,
                        "n": n,
                    }
                )

    sums = select_matrix(rows, features).mapInArrow(
        sum_abs_shap, "model_name string, feature string, total double, n long"
    )
    return sums.groupBy("model_name", "feature").agg(
        (F.sum("total") / F.sum("n")).alias("mean_abs_shap")
    )


def _sample_background(
    model: AdditiveModel, rows: DataFrame, key: str, size: int
) -> np.ndarray:
    """Return the term outputs of ``size`` sampled rows, taken at evenly spaced quantiles of the model's output."""
    candidates = sample_rows(rows, key, size * _CANDIDATES_PER_BACKGROUND_ROW)
    table = collect_summary(
        select_matrix(candidates, model.features, ["sample_no"])
    ).sort_by("sample_no")
    outputs = model.term_outputs(to_matrix(table, len(model.features))).T
    ranked = outputs[np.argsort(outputs.sum(axis=1), kind="stable")]
    return (
        ranked[(2 * np.arange(size) + 1) * len(ranked) // (2 * size)]
        if len(ranked)
        else ranked
    )


def sampled_shapley(
    model: AdditiveModel, rows: DataFrame, key: str, orders: int = SAMPLED_ORDERS
) -> DataFrame:
    """Estimate Shapley values for an additive model's probability, using a background sample of ``rows``.

    Starting from a background row, the explained row's values are substituted one at a time in random order, and
    each change in probability is attributed to that feature (Strumbelj and Kononenko, 2014). ``base_value`` is
    exact; the small residual from background sampling is distributed evenly over the features the model uses.
    """
    background = _sample_background(model, rows, key, orders)
    used_features = model.used
    probabilities = map_matrix(
        rows, [], model.features, lambda matrix: [model.probability(matrix)], ["p1"]
    )
    [(base_value,)] = probabilities.agg(F.round(avg("p1"), 12)).collect()
    rng = np.random.default_rng(SEED)
    samples = [
        (baseline, rng.permutation(len(used_features))) for baseline in background
    ]

    def explain(matrix: np.ndarray) -> list[np.ndarray]:
        term_outputs = model.term_outputs(matrix)
        p1 = model.probability(matrix)
        contributions = np.zeros_like(term_outputs)
        for baseline, permutation in samples:
            log_odds = np.full(len(p1), model.intercept + baseline.sum())
            prob_before = logistic(log_odds)
            for term in permutation:
                log_odds += term_outputs[term] - baseline[term]
                prob_after = logistic(log_odds)
                contributions[term] += prob_after - prob_before
                prob_before = prob_after
        contributions /= len(samples)
        values = np.zeros_like(matrix)
        values[used_features] = contributions + (
            p1 - base_value - contributions.sum(axis=0)
        ) / max(len(used_features), 1)
        return [p1, np.full(len(p1), base_value), *values]

    return map_matrix(
        rows, [key], model.features, explain, ["p1", "base_value", *model.features]
    )


def shapley_values(model: Model, rows: DataFrame, key: str) -> DataFrame:
    """Compute Shapley values with the appropriate method for the model type."""
    if isinstance(model, TreeModel):
        return tree_shapley(model, rows, key)
    return (linear_shapley if model.name == LOGISTIC_REGRESSION else sampled_shapley)(
        model, rows, key
    )


def mean_abs_shap(contributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's mean absolute contribution as (feature, mean_abs_shap)."""
    entries = ", ".join(
        f"{string(feature)}, avg(abs({quoted(feature)}))" for feature in features
    )
    return contributions.selectExpr(f"map({entries}) AS means").selectExpr(
        "explode(means) AS (feature, mean_abs_shap)"
    )
