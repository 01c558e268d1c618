"""Load, apply and rank the models in the saved_models, saved_trees and model_scores tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    expr,
    max_by,
    row_number,
    sort_array,
    struct,
    when,
)

from lurewatch.functions.expressions import quoted, string
from lurewatch.models.portable import (
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    NAIVE_BAYES,
    AdditiveModel,
    Model,
    FeatureTerm,
    Tree,
    TreeModel,
)
from lurewatch.operators.batches import map_matrix
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.metrics import with_prediction

SUCCESS, FAILED = "SUCCESS", "FAILED"

# Live models are serialised and sent to every task. A tree of depth 10 takes up to 100 kB.
MAX_LIVE_TREES = 2_000


def filter_successful(saved_models: DataFrame) -> DataFrame:
    return saved_models.filter(col("status") == SUCCESS)


def live_models(
    saved_models: DataFrame,
    saved_trees: DataFrame,
    features: Sequence[str],
    model_names: Sequence[str] = MODEL_NAMES,
) -> dict[str, Model]:
    """Load the latest successful model for each of ``model_names``, skipping names that have none."""
    latest_df = (
        filter_successful(saved_models)
        .filter(col("model_name").isin(*model_names))
        .groupBy("model_name")
        .agg(max_by(struct("model_id", "intercept", "terms"), "model_id"))
    )
    rows_by_name = dict(
        zip(*collect_summary(latest_df, len(model_names)).to_pydict().values())
    )
    trees = {
        row["model_id"]: []
        for name, row in rows_by_name.items()
        if name not in (NAIVE_BAYES, LOGISTIC_REGRESSION)
    }
    if trees:
        tree_table = collect_summary(
            saved_trees.filter(col("model_id").isin(*trees)), MAX_LIVE_TREES
        )
        for tree in tree_table.sort_by("tree_id").to_pylist():
            trees[tree["model_id"]].append(Tree(tree["nodes"], features))

    def build_model(
        name: str, model_id: int, intercept: float, terms: list[dict]
    ) -> Model:
        if model_id in trees:
            return TreeModel(model_id, name, features, intercept, trees[model_id])
        sorted_terms = sorted(
            (FeatureTerm(**term) for term in terms),
            key=lambda term: features.index(term.feature),
        )
        return AdditiveModel(model_id, name, features, intercept, sorted_terms)

    return {
        name: build_model(name, **rows_by_name[name])
        for name in model_names
        if name in rows_by_name
    }


def score(
    models: Sequence[Model], df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Apply models with the same features in one scan. Returns ``keep_cols``, model_name, model_id, p1, prediction."""
    output_cols = [f"_p{i}" for i in range(len(models))]
    wide_df = map_matrix(
        df,
        keep_cols,
        models[0].features,
        lambda x: [m.probability(x) for m in models],
        output_cols,
    )
    stack_args = ", ".join(
        f"{string(m.name)}, {m.model_id}L, {column}"
        for m, column in zip(models, output_cols)
    )
    stack_expr = f"stack({len(models)}, {stack_args}) AS (model_name, model_id, p1)"
    return with_prediction(wide_df.selectExpr(*map(quoted, keep_cols), stack_expr))


def rank_models(saved_models: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return every saved model with its ``metrics``, cross-validation summary and rank within its run.

    Only successful models with an accuracy are ranked; ties go to the lower id. A model without fold
    scores uses its accuracy as ``cv_mean``.
    """
    models_df = saved_models.drop("intercept", "terms").join(
        metrics, "model_id", "left"
    )
    models_df = models_df.withColumn(
        "accuracy", when(col("status") == SUCCESS, col("accuracy"))
    )
    rank = row_number().over(
        Window.partitionBy("run_id").orderBy(desc_nulls_last("accuracy"), "model_id")
    )
    return (
        models_df.withColumn("model_rank", when(col("accuracy").isNotNull(), rank))
        .withColumn(
            "folds", expr("if(size(fold_scores) > 0, fold_scores, array(accuracy))")
        )
        .withColumn(
            "cv_mean", expr("reduce(folds, 0D, (total, s) -> total + s) / size(folds)")
        )
        .selectExpr(
            "* EXCEPT (folds)",
            "sqrt(reduce(folds, 0D, (total, s) -> total + pow(s - cv_mean, 2)) / size(folds)) AS cv_std",
            "coalesce(model_rank = 1 AND accuracy > 0, false) AS is_best",
        )
    )


def summarize_runs(ranked_df: DataFrame) -> DataFrame:
    """Aggregate ``rank_models`` output per run: model counts, training time, the best model and a ``text`` report."""
    line = expr(
        f"""CASE WHEN status != '{SUCCESS}'
                 THEN format_string('  %s: failed: %s', model_name, coalesce(error_text, 'no error was recorded'))
                 WHEN accuracy IS NULL
                 THEN format_string('  %s: not evaluated, %.2f s', model_name, training_seconds)
                 ELSE format_string('  %s: accuracy %.4f, cross-validation %.4f +/- %.4f, %.2f s',
                                    model_name, accuracy, cv_mean, cv_std, training_seconds) END"""
    )
    runs_df = ranked_df.groupBy("run_id").agg(
        expr("int(count(*)) AS n_models"),
        expr(f"int(count_if(status = '{SUCCESS}')) AS n_successful"),
        expr(f"int(count_if(status != '{SUCCESS}')) AS n_failed"),
        expr(f"100 * count_if(status = '{SUCCESS}') / count(*) AS success_rate"),
        expr("sum(training_seconds) AS total_seconds"),
        expr("max(if(is_best, model_name, null)) AS best_model"),
        expr("max(if(is_best, accuracy, null)) AS best_accuracy"),
        sort_array(collect_list(struct("model_id", line.alias("line"))))["line"].alias(
            "lines"
        ),
    )
    heading = (
        "format_string('Run %d: %d of %d models succeeded (%.1f%%) in %.2f s; best model: %s', "
        "run_id, n_successful, n_models, success_rate, total_seconds, coalesce(best_model, 'none'))"
    )
    return runs_df.selectExpr(
        "* EXCEPT (lines)", rf"concat_ws('\n', {heading}, lines) AS text"
    )
