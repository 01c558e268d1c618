"""Convert fitted Spark ML models to the portable format, so scoring and explanation depend only on that format."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Model as SparkModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    NaiveBayesModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, sort_array, struct, when

from lurewatch.functions.expressions import name_at, number
from lurewatch.models.portable import FeatureTerm
from lurewatch.sources.storage import new_version


class ExportedModel(NamedTuple):
    """Exported model parameters. ``trees`` has the columns tree (a zero-based index) and nodes."""

    intercept: float = 0.0
    terms: Sequence[FeatureTerm] = ()
    trees: DataFrame | None = None


def _export_bayes(model: NaiveBayesModel, features: Sequence[str]) -> ExportedModel:
    (log_prior0, log_prior1), means, variances = (
        model.pi.toArray(),
        model.theta.toArray(),
        model.sigma.toArray(),
    )
    terms = [
        FeatureTerm(feature, mean0=mean0, var0=var0, mean1=mean1, var1=var1)
        for feature, mean0, mean1, var0, var1 in zip(features, *means, *variances)
        if (mean0, var0) != (mean1, var1)
    ]
    return ExportedModel(log_prior1 - log_prior0, terms)


def _export_trees(
    spark: SparkSession, model: SparkModel, features: Sequence[str], path: str
) -> DataFrame:
    """Save the model and read back its nodes in depth-first order, since the Python API does not expose them."""
    with new_version(spark, path) as folder:
        model.save(folder)
    saved_df = spark.read.parquet(f"{folder}/data")
    nodes_df = saved_df.selectExpr(
        *(
            ["treeID AS tree", "nodeData.*"]
            if "treeID" in saved_df.columns
            else ["0 AS tree", "*"]
        )
    )
    if isinstance(model, GBTClassificationModel):
        # Spark's GBT margin is half the log-odds.
        leaf_value = (
            f"2 * array({', '.join(map(number, model.treeWeights))})[tree] * prediction"
        )
    else:
        leaf_value = "coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0)"
    is_split = col("leftChild") >= 0
    node = struct(
        when(is_split, name_at(features, "split.featureIndex")).alias("feature"),
        when(is_split, expr("split.leftCategoriesOrThreshold[0]")).alias("threshold"),
        when(is_split, col("leftChild")).alias("left_node"),
        when(is_split, col("rightChild")).alias("right_node"),
        expr("greatest(rawCount, 1) AS cover"),
        col("impurity"),
        when(~is_split, expr(leaf_value)).alias("leaf_value"),
    )
    sorted_nodes = sort_array(collect_list(struct("id", node.alias("node"))))["node"]
    return nodes_df.groupBy("tree").agg(sorted_nodes.alias("nodes"))


def export_model(
    spark: SparkSession, model: SparkModel, features: Sequence[str], path: str
) -> ExportedModel:
    """Export a binary classifier. Tree models are also saved to ``path`` in Spark ML's native format."""
    if isinstance(model, NaiveBayesModel):
        return _export_bayes(model, features)
    if isinstance(model, LogisticRegressionModel):
        weights = model.coefficients.toArray()
        return ExportedModel(
            model.intercept,
            [FeatureTerm(f, weight=weight) for f, weight in zip(features, weights)],
        )
    return ExportedModel(trees=_export_trees(spark, model, features, path))
