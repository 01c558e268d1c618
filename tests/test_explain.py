"""Check SHAP values and the explanations derived from them against reference implementations."""

import math
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lurewatch.explain import permutation, shapley
from lurewatch.inputs import load_site_models
from lurewatch.models.portable import (
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from lurewatch.plans import explanation as jobs
from lurewatch.sources.tables import CHECKS
from tests.support import assert_rows_equal, run_sql_definition, load, to_pandas

FEATURES = list(CHECKS)


@pytest.fixture(params=["small_dir", "awkward_dir"], scope="module")
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sites(folder) -> pd.DataFrame:
    pdf = load(folder, "site_checks").sort_by("check_id").to_pandas().fillna(0)
    return pdf.assign(label=pdf.result.eq(1).astype(int))


@pytest.fixture(scope="module")
def tree_values(spark, folder) -> dict[str, pd.DataFrame]:
    values = to_pandas(jobs.tree_shap(spark, folder), "check_id")
    return {
        name: rows.reset_index(drop=True) for name, rows in values.groupby("model_name")
    }


def load_probabilities(folder: str, model_name: str) -> np.ndarray:
    scores = (
        run_sql_definition(folder, "score_with_saved_models")
        .sort_by("check_id")
        .to_pandas()
    )
    return scores[scores.model_name == model_name].p1.to_numpy()


def brute_force_shapley(players: frozenset, value_fn) -> dict:
    n = len(players)
    return {
        player: sum(
            (value_fn(frozenset(coalition) | {player}) - value_fn(frozenset(coalition)))
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for coalition in combinations(players - {player}, size)
        )
        for player in players
    }


def brute_force_tree_shapley(
    nodes: list[dict], row: pd.Series, node_id: int = 0, path: tuple = ()
) -> pd.Series:
    """Compute a tree's Shapley values by summing per-leaf values over the features on each root-to-leaf path."""
    node = nodes[node_id]
    if node["feature"] is None:

        @cache
        def value_fn(coalition: frozenset) -> float:
            return node["leaf_value"] * math.prod(
                taken if f in coalition else fraction for f, taken, fraction in path
            )

        return pd.Series(
            brute_force_shapley(frozenset(f for f, _, _ in path), value_fn),
            FEATURES,
            float,
        ).fillna(0)
    goes_left = row[node["feature"]] <= node["threshold"]
    return sum(
        brute_force_tree_shapley(
            nodes,
            row,
            child,
            (
                *path,
                (node["feature"], float(taken), nodes[child]["cover"] / node["cover"]),
            ),
        )
        for child, taken in [
            (node["left_node"], goes_left),
            (node["right_node"], not goes_left),
        ]
    )


def test_tree_shap_matches_brute_force(folder, sites, tree_values):
    model_ids = (
        run_sql_definition(folder, "live_models")
        .to_pandas()
        .set_index("model_name")
        .model_id
    )
    assert len(tree_values) == 3
    for name, values in tree_values.items():
        trees = [
            t["nodes"]
            for t in load(folder, "saved_trees").to_pylist()
            if t["model_id"] == model_ids[name]
        ]
        for i in range(0, len(sites), len(sites) // 5):
            expected = sum(
                brute_force_tree_shapley(nodes, sites.iloc[i]) for nodes in trees
            )
            expected /= 1 if name == GRADIENT_BOOSTING else len(trees)
            np.testing.assert_allclose(values[FEATURES].iloc[i], expected, atol=1e-12)
        output = values.base_value + values[FEATURES].sum(axis=1)
        p1 = 1 / (1 + np.exp(-output)) if name == GRADIENT_BOOSTING else output
        np.testing.assert_allclose(p1, load_probabilities(folder, name), atol=1e-12)


def test_linear_shap_matches_closed_form(spark, folder, sites):
    values = to_pandas(jobs.linear_shap(spark, folder), "check_id")
    [model] = load_site_models(spark, folder, [LOGISTIC_REGRESSION])
    slopes = pd.Series(
        {term.feature: term.weight / term.spread for term in model.terms}, FEATURES
    ).fillna(0)
    np.testing.assert_allclose(
        values[FEATURES],
        (sites[FEATURES] - sites[FEATURES].mean()) * slopes,
        atol=1e-12,
    )
    output = values.base_value + values[FEATURES].sum(axis=1)
    np.testing.assert_allclose(
        1 / (1 + np.exp(-output)), load_probabilities(folder, LOGISTIC_REGRESSION)
    )


def test_sampled_shap_is_additive_and_close_to_reference(spark, folder, sites):
    values = to_pandas(jobs.sampled_shap(spark, folder), "check_id")
    p1 = load_probabilities(folder, NAIVE_BAYES)
    np.testing.assert_allclose(values.p1, p1, atol=1e-12)
    np.testing.assert_allclose(values.base_value, p1.mean(), atol=1e-11)
    np.testing.assert_allclose(
        values.base_value + values[FEATURES].sum(axis=1), p1, atol=1e-9
    )

    [model] = load_site_models(spark, folder, [NAIVE_BAYES])
    x = sites[FEATURES].to_numpy(float)
    rng = np.random.default_rng(0)
    errors = []
    for i in range(0, len(x), len(x) // 10):
        samples = np.tile(x, (8000 // len(x), 1))
        sample_indices = np.arange(len(samples))
        contributions = np.zeros(len(FEATURES))
        for feature_indices in rng.random(samples.shape).argsort(axis=1).T:
            previous_p1 = model.probability(samples.T)
            samples[sample_indices, feature_indices] = x[i, feature_indices]
            np.add.at(
                contributions,
                feature_indices,
                model.probability(samples.T) - previous_p1,
            )
        errors.append(values[FEATURES].iloc[i] - contributions / len(samples))
    assert np.sqrt(np.mean(np.square(errors))) < 0.01
    assert not values[
        sorted(set(FEATURES) - {term.feature for term in model.terms})
    ].any(axis=None)


def test_forest_probability_path(spark, folder, tree_values):
    expected = []
    for row, p1 in zip(
        tree_values[RANDOM_FOREST].to_dict("records"),
        load_probabilities(folder, RANDOM_FOREST),
    ):
        running_total = row["base_value"]
        for step, feature in enumerate(
            sorted(FEATURES, key=lambda f: -round(abs(row[f]), 9))[:10], 1
        ):
            running_total += row[feature]
            expected.append(
                (
                    row["check_id"],
                    step,
                    feature,
                    row[feature],
                    row["base_value"],
                    running_total,
                    p1,
                )
            )
    assert_rows_equal(jobs.forest_probability_path(spark, folder), expected)


def nan_to_none(value: float) -> float | None:
    return None if np.isnan(value) else float(value)


def test_adjusted_importances_and_cluster_risks(spark, folder, sites, tree_values):
    abs_corr = sites[FEATURES].corr().abs().mask(np.eye(len(FEATURES), dtype=bool))
    mean_abs_shap = {
        name: values[FEATURES].abs().mean() for name, values in tree_values.items()
    }
    raw_scores = {
        name: importance * (1 - abs_corr.mean())
        for name, importance in mean_abs_shap.items()
    }
    [linear] = load_site_models(spark, folder, [LOGISTIC_REGRESSION])
    mean_abs_shap[linear.name] = (
        to_pandas(jobs.linear_shap(spark, folder), "check_id")[FEATURES].abs().mean()
    )
    weights = pd.Series({term.feature: term.weight for term in linear.terms}, FEATURES)
    raw_scores[linear.name] = (weights * sites.corr().label[FEATURES]).abs().fillna(0)
    adjusted = {
        name: scores / (scores.sum() + 1e-8) for name, scores in raw_scores.items()
    }
    expected = []
    for name, scores in adjusted.items():
        ranks = dict(
            zip(
                scores.dropna().sort_values(ascending=False, kind="stable").index,
                range(1, 11),
            )
        )
        expected += [
            (name, f, mean_abs_shap[name][f], nan_to_none(scores[f]), ranks.get(f))
            for f in FEATURES
        ]
    assert_rows_equal(jobs.adjusted_importance(spark, folder), expected)

    clusters = adjusted[RANDOM_FOREST].groupby(
        lambda f: f.split("_")[0] if "_" in f else "other"
    )
    intra_cluster_corr = clusters.apply(
        lambda members: abs_corr.loc[members.index, members.index].mean(axis=None)
    )
    raw_weights = (1 - intra_cluster_corr.fillna(0)).clip(lower=0.01)
    weight = raw_weights / (raw_weights.sum() + 1e-8)
    score = clusters.sum(min_count=1)
    expected = [
        (c, len(members), weight[c], nan_to_none(score[c]), (weight * score).sum())
        for c, members in clusters
    ]
    assert_rows_equal(jobs.cluster_risk(spark, folder), expected)


def reference_permutation_importance(
    model, sites: pd.DataFrame
) -> tuple[float, pd.Series]:
    """Return the baseline accuracy and the exact expected accuracy drop from permuting each feature."""

    def accuracy(rows: pd.DataFrame) -> float:
        return np.mean(
            (model.probability(rows[FEATURES].to_numpy(float).T) > 0.5) == rows.label
        )

    permuted_accuracies = {
        f: sum(
            freq * accuracy(sites.assign(**{f: v}))
            for v, freq in sites[f].value_counts(normalize=True).items()
        )
        for f in FEATURES
    }
    return accuracy(sites), accuracy(sites) - pd.Series(permuted_accuracies)


@pytest.mark.parametrize("block_rows", [25, permutation.BLOCK_ROWS])
def test_permutation_importance_is_close_to_expected_value(
    spark, folder, sites, monkeypatch, block_rows
):
    monkeypatch.setattr(permutation, "BLOCK_ROWS", block_rows)
    [model] = load_site_models(spark, folder, [RANDOM_FOREST])
    result = (
        to_pandas(jobs.permutation_importance(spark, folder), "feature")
        .set_index("feature")
        .loc[FEATURES]
    )
    accuracy, accuracy_drops = reference_permutation_importance(model, sites)
    np.testing.assert_allclose(result.base_accuracy, accuracy)
    np.testing.assert_allclose(
        result.importance, accuracy_drops, atol=0.5 / math.sqrt(len(sites))
    )
    assert result.importance["redirect"] == 0


def test_importance_summary(spark, folder, sites, tree_values):
    [model] = load_site_models(spark, folder, [GRADIENT_BOOSTING])
    summary = (
        to_pandas(jobs.importance_summary(spark, folder), "feature")
        .set_index("feature")
        .loc[FEATURES]
    )
    built_in = (
        run_sql_definition(folder, "model_importances")
        .to_pandas()
        .set_index(["model_id", "feature"])
        .importance
    )
    np.testing.assert_allclose(
        summary.model_importance, built_in[model.model_id][FEATURES], atol=1e-12
    )
    np.testing.assert_allclose(
        summary.shap_importance,
        tree_values[model.name][FEATURES].abs().mean(),
        atol=1e-12,
    )
    _, accuracy_drops = reference_permutation_importance(model, sites)
    np.testing.assert_allclose(
        summary.permutation_importance,
        accuracy_drops,
        atol=0.75 / math.sqrt(len(sites)),
    )


def test_failed_importance_method_nulls_only_its_column(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(shapley, "tree_shapley", lambda *_: 1 / 0)
    summary = to_pandas(jobs.importance_summary(spark, awkward_dir), "feature")
    assert summary.pop("shap_importance").isna().all() and summary.notna().all(
        axis=None
    )


def test_importance_history_writes_are_idempotent(spark, small_dir, tmp_path):
    first_run = jobs.model_importances(spark, small_dir, str(tmp_path)).toArrow()
    jobs.model_importances(spark, small_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/importance_history").select(
            first_run.column_names
        ),
        first_run,
    )
