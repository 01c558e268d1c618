"""Built-in and correlation-adjusted feature importances, and their trends over time."""

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    lit,
    row_number,
    when,
)

from lurewatch.functions.numeric import EPSILON
from lurewatch.models.portable import (
    LOGISTIC_REGRESSION,
    NAIVE_BAYES,
    RANDOM_FOREST,
    Model,
)
from lurewatch.models.registry import filter_successful
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.correlation import (
    label_correlations,
    network_nodes,
    drop_label_pairs,
)
from lurewatch.sources.files import exists

log = logging.getLogger(__name__)

TREND_MODELS = 5
TOP_FEATURES = 10


def share_of_total(value_col: str, *group_cols: str) -> Column:
    """Return each value as a fraction of its group's sum, or null if that sum is not positive."""
    total = F.sum(value_col).over(Window.partitionBy(*group_cols))
    return when(total > 0, col(value_col) / total)


def _tree_importances(models: DataFrame, saved_trees: DataFrame) -> DataFrame:
    def weighted_impurity(node: str) -> str:
        return f"{node}.cover * {node}.impurity"

    gain = f"({weighted_impurity('s')} - {weighted_impurity('nodes[s.left_node]')} - {weighted_impurity('nodes[s.right_node]')}) / nodes[0].cover"
    splits = f"transform(filter(nodes, s -> s.feature IS NOT NULL), s -> struct(s.feature, {gain} AS gain))"
    gains = saved_trees.selectExpr("model_id", "tree_id", f"inline({splits})").join(
        models, "model_id"
    )
    # Normalise per tree only for random forests: their trees count equally, while later boosted trees explain little.
    normalised_gain = when(
        col("model_name") == RANDOM_FOREST,
        share_of_total("gain", "model_id", "tree_id"),
    )
    return (
        gains.repartition("model_id")
        .withColumn("gain", normalised_gain.otherwise(col("gain")))
        .groupBy("model_id", "feature")
        .agg(F.sum("gain").alias("gain"))
        .select(
            "model_id",
            "feature",
            share_of_total("gain", "model_id").alias("from_trees"),
        )
    )


def builtin_importances(
    saved_models: DataFrame, saved_trees: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return (model_id, run_id, model_name, feature, importance) for every successful model except naive Bayes.

    Importance is the feature's share of the total impurity decrease for tree models, and the
    absolute coefficient for logistic regression.
    """
    models = filter_successful(saved_models).filter(col("model_name") != NAIVE_BAYES)
    model_features = models.withColumn("feature", explode(lit(list(features))))
    abs_weight = expr(
        "abs(get(filter(terms, term -> term.feature = feature), 0).weight)"
    )
    importance = when(col("model_name") == LOGISTIC_REGRESSION, abs_weight).otherwise(
        col("from_trees")
    )
    return model_features.join(
        _tree_importances(models, saved_trees), ["model_id", "feature"], "left"
    ).select(
        "model_id",
        "run_id",
        "model_name",
        "feature",
        coalesce(importance, lit(0.0)).alias("importance"),
    )


def append_importance_history(importances: DataFrame, path: str) -> DataFrame:
    """Append importances for models not yet in the history at ``path``, and return the full history."""
    spark = importances.sparkSession
    reader = spark.read.schema(importances.schema)
    if exists(spark, path):
        importances = importances.join(reader.parquet(path), "model_id", "anti")
    importances.write.parquet(path, mode="append")
    return reader.parquet(path)


def importance_trends(
    importances: DataFrame, n_models: int = TREND_MODELS
) -> DataFrame:
    """Return importances and their deltas for the latest ``n_models`` per model name, as ``step`` 1, 2, ..."""
    feature_window = Window.partitionBy("model_name", "feature")
    ranked = importances.withColumn(
        "age", row_number().over(feature_window.orderBy(desc("model_id")))
    )
    oldest_first = feature_window.orderBy("model_id")
    return ranked.filter(col("age") <= n_models).select(
        "model_name",
        "feature",
        row_number().over(oldest_first).alias("step"),
        "run_id",
        "importance",
        (col("importance") - lag("importance").over(oldest_first)).alias("delta"),
    )


def adjusted_importances(
    models: Sequence[Model], shap_importances: DataFrame, corr_matrix: DataFrame
) -> DataFrame:
    """Return (model_name, feature, mean_abs_shap, adjusted, top_rank), where ``adjusted`` sums to 1 per model.

    ``shap_importances`` provides the first three columns, and ``corr_matrix`` holds the Pearson correlations of
    the features and ``label``. For tree models, importance is penalised for correlation with other features,
    and is undefined (null) for constant features. For logistic regression, each coefficient is scaled by the
    feature's correlation with the label.
    """
    weights = {
        t.feature: t.weight
        for m in models
        if m.name == LOGISTIC_REGRESSION
        for t in m.terms
    }
    features = [
        (feature, position, weights.get(feature, 0.0))
        for position, feature in enumerate(models[0].features)
    ]
    feature_stats = (
        create_local_df(
            corr_matrix.sparkSession,
            features,
            "feature string, position int, weight double",
        )
        .join(network_nodes(drop_label_pairs(corr_matrix)), "feature")
        .join(label_correlations(corr_matrix), "feature")
    )
    raw_score = (
        when(
            col("model_name") == LOGISTIC_REGRESSION,
            F.abs(col("weight") * col("label_correlation")),
        )
        .when(col("model_name") == NAIVE_BAYES, col("mean_abs_shap"))
        .otherwise(col("mean_abs_shap") * col("penalty"))
    )
    model_window = Window.partitionBy("model_name")
    rank = row_number().over(
        model_window.orderBy(raw_score.desc_nulls_last(), "position")
    )
    return shap_importances.join(broadcast(feature_stats), "feature").select(
        "model_name",
        "feature",
        "mean_abs_shap",
        (raw_score / (F.sum(raw_score).over(model_window) + EPSILON)).alias("adjusted"),
        when(raw_score.isNotNull() & (rank <= TOP_FEATURES), rank).alias("top_rank"),
    )


def compare_importance_methods(
    spark: SparkSession,
    features: Sequence[str],
    methods: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Return one row per feature and one column per method. Each method must return (feature, value) rows.

    If a method fails, the error is logged and its column is null.
    """
    columns = []
    for name, method in methods.items():
        try:
            columns.append(
                dict(
                    zip(*collect_summary(method(), len(features)).to_pydict().values())
                )
            )
        except Exception:
            log.exception("Could not compute %s", name)
            columns.append({})
    rows = [
        (feature, *(column.get(feature) for column in columns)) for feature in features
    ]
    return create_local_df(
        spark,
        rows,
        ", ".join(["feature string", *(f"{name} double" for name in methods)]),
    )
