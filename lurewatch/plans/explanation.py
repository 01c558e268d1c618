"""Jobs that score the site checks with saved models and explain the predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.explain import importance, risk, shapley
from lurewatch.explain.paths import top_contribution_steps
from lurewatch.explain.permutation import permutation_importances
from lurewatch.inputs import load_scorable_sites, load_site_models
from lurewatch.models.portable import (
    DECISION_TREE,
    GRADIENT_BOOSTING,
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
)
from lurewatch.models.registry import score, filter_successful
from lurewatch.models.run_store import RunStore
from lurewatch.operators.correlation import drop_label_pairs
from lurewatch.operators.pearson import pearson
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import checkpoint, resolve_output_dir, replace_table
from lurewatch.sources.tables import CHECKS, read_table

log = logging.getLogger(__name__)

_TREE_MODELS = (DECISION_TREE, RANDOM_FOREST, GRADIENT_BOOSTING)


def _load_repartitioned_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_scorable_sites(spark, data_dir))


def _load_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load built-in importances, using the runs' features if ``data_dir`` is a run store and ``CHECKS`` otherwise."""
    tables = (
        read_table(spark, data_dir, name) for name in ("saved_models", "saved_trees")
    )
    return importance.builtin_importances(
        *tables, RunStore(spark, data_dir).features() or CHECKS
    )


def score_with_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every site with all five live models in a single pass and write the result to ``predictions``."""
    scored = score(
        load_site_models(spark, data_dir),
        _load_repartitioned_sites(spark, data_dir),
        ["check_id"],
    )
    return replace_table(
        scored,
        f"{resolve_output_dir(spark, 'score_with_saved_models', output_dir)}/predictions",
    )


def model_importances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the built-in importances of all models not yet recorded to ``importance_history``, and return it."""
    path = f"{resolve_output_dir(spark, 'model_importances', output_dir)}/importance_history"
    return importance.append_importance_history(
        _load_importances(spark, data_dir), path
    ).select("model_id", "feature", "importance")


def importance_trend(
    spark: SparkSession, data_dir: str, window: int = importance.TREND_MODELS
) -> DataFrame:
    """Compute each feature's importance trend over the latest successful models of each type."""
    return importance.importance_trends(_load_importances(spark, data_dir), window)


def group_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each saved model's feature importance by analyst-defined groups of checks."""
    models = filter_successful(read_table(spark, data_dir, "saved_models"))
    groups = read_table(spark, data_dir, "feature_groups")
    return risk.risk_by_group(
        models, _load_importances(spark, data_dir), groups, CHECKS
    )


def linear_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each site's logistic regression log-odds."""
    [model] = load_site_models(spark, data_dir, [LOGISTIC_REGRESSION])
    return shapley.linear_shapley(
        model, load_scorable_sites(spark, data_dir), "check_id"
    ).drop("p1")


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact SHAP values for each site's score under each of the three tree models."""
    models = load_site_models(spark, data_dir, _TREE_MODELS)
    return shapley.tree_shapley_by_model(
        models, _load_repartitioned_sites(spark, data_dir), "check_id"
    )


def sampled_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate SHAP values for each site's naive Bayes probability."""
    [model] = load_site_models(spark, data_dir, [NAIVE_BAYES])
    return shapley.sampled_shapley(
        model, _load_repartitioned_sites(spark, data_dir), "check_id"
    )


def probability_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributions to each site's logit, with a running total starting at the intercept."""
    [model] = load_site_models(spark, data_dir, [LOGISTIC_REGRESSION])
    contributions = shapley.linear_contributions(
        model, _load_repartitioned_sites(spark, data_dir), "check_id"
    )
    return top_contribution_steps(
        contributions, "check_id", [term.feature for term in model.terms]
    ).selectExpr(
        "check_id",
        "step",
        "feature",
        "contribution",
        "running AS running_logit",
        "total AS total_logit",
        "p1",
    )


def forest_probability_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten contributions to each site's random forest probability, with a running total."""
    [model] = load_site_models(spark, data_dir, [RANDOM_FOREST])
    contributions = shapley.tree_shapley(
        model, _load_repartitioned_sites(spark, data_dir), "check_id"
    )
    return top_contribution_steps(
        contributions, "check_id", CHECKS, tie_decimals=9
    ).selectExpr(
        "check_id",
        "step",
        "feature",
        "contribution",
        "base_value",
        "running AS running_probability",
        "p1",
    )


def _compute_adjusted_importances(
    spark: SparkSession, data_dir: str, model_names: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the models' correlation-adjusted importances and the correlation matrix of the checks."""
    sites = _load_repartitioned_sites(spark, data_dir)
    matrix = checkpoint(pearson(sites, [*CHECKS, "label"]))
    models = load_site_models(spark, data_dir, model_names)
    shap_importances = shapley.mean_abs_shap_by_model(models, sites)
    return importance.adjusted_importances(
        models, shap_importances, matrix
    ), drop_label_pairs(matrix)


def adjusted_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the checks by correlation-adjusted SHAP importance and log any undefined importances."""
    adjusted = checkpoint(
        _compute_adjusted_importances(
            spark, data_dir, [*_TREE_MODELS, LOGISTIC_REGRESSION]
        )[0]
    )
    for model_name, feature in (
        adjusted.filter("adjusted IS NULL").select("model_name", "feature").collect()
    ):
        log.warning("%s: the importance of %s is undefined", model_name, feature)
    return adjusted


def cluster_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the random forest's risk by clusters of similarly named checks, downweighting redundant clusters."""
    return risk.risk_by_cluster(
        *_compute_adjusted_importances(spark, data_dir, [RANDOM_FOREST])
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 10
) -> DataFrame:
    """Measure the drop in random forest accuracy when each check is permuted across all sites."""
    [model] = load_site_models(spark, data_dir, [RANDOM_FOREST])
    return permutation_importances(
        model, load_scorable_sites(spark, data_dir), "check_id", repeats
    )


def importance_summary(
    spark: SparkSession, data_dir: str, repeats: int = 5
) -> DataFrame:
    """Compare the gradient boosting model's built-in, permutation and SHAP importances."""
    [model] = load_site_models(spark, data_dir, [GRADIENT_BOOSTING])
    sites = load_scorable_sites(spark, data_dir)

    def load_builtin_importance() -> DataFrame:
        return (
            _load_importances(spark, data_dir)
            .filter(col("model_id") == model.model_id)
            .select("feature", "importance")
        )

    def compute_permutation_importance() -> DataFrame:
        return permutation_importances(model, sites, "check_id", repeats).select(
            "feature", "importance"
        )

    def compute_shap_importance() -> DataFrame:
        return shapley.mean_abs_shap(
            shapley.tree_shapley(model, spread(sites), "check_id"), CHECKS
        )

    methods = {
        "model_importance": load_builtin_importance,
        "permutation_importance": compute_permutation_importance,
        "shap_importance": compute_shap_importance,
    }
    return importance.compare_importance_methods(spark, CHECKS, methods)
