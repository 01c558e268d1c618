"""Decompose a model's feature importance by feature group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    substring_index,
    when,
)

from lurewatch.explain.importance import share_of_total
from lurewatch.functions.numeric import EPSILON

MIN_CLUSTER_WEIGHT = 0.01


def feature_cluster(feature_col: str) -> Column:
    """Return the feature name's prefix before the first underscore, or 'other' if it has no underscore."""
    return when(
        col(feature_col).contains("_"), substring_index(feature_col, "_", 1)
    ).otherwise("other")


def risk_by_cluster(importances: DataFrame, corr_matrix: DataFrame) -> DataFrame:
    """Return (cluster_name, n_features, weight, score, total_risk) from one model's adjusted importances.

    The more strongly a cluster's features correlate with each other in ``corr_matrix``, the lower its weight.
    """
    mean_abs_corr = avg(
        when(col("position_a") < col("position_b"), F.abs("correlation"))
    )
    raw_weights = (
        corr_matrix.filter(feature_cluster("feature_a") == feature_cluster("feature_b"))
        .groupBy(feature_cluster("feature_a").alias("cluster_name"))
        .agg(
            greatest(
                1 - coalesce(mean_abs_corr, lit(0.0)), lit(MIN_CLUSTER_WEIGHT)
            ).alias("raw")
        )
    )
    scores = importances.groupBy(feature_cluster("feature").alias("cluster_name")).agg(
        count("*").cast("int").alias("n_features"), F.sum("adjusted").alias("score")
    )
    # An unpartitioned window is safe here because there is only one row per cluster.
    global_window = Window.partitionBy()
    weight = col("raw") / (F.sum("raw").over(global_window) + EPSILON)
    return (
        scores.join(broadcast(raw_weights), "cluster_name")
        .select("cluster_name", "n_features", weight.alias("weight"), "score")
        .withColumn(
            "total_risk", F.sum(col("weight") * col("score")).over(global_window)
        )
    )


def risk_by_group(
    models: DataFrame,
    importances: DataFrame,
    groups: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Return (model_id, group_name, score, share) for all ``models`` and all ``groups`` (group_name, feature).

    Group members not in ``features`` are mapped to a placeholder feature with zero importance, so a
    group containing only unknown features still appears in the output.
    """
    placeholder = ""
    join_key = when(col("feature").isin(*features), col("feature")).otherwise(
        placeholder
    )
    scores = (
        models.select(
            "model_id", explode(lit([*features, placeholder])).alias("feature")
        )
        .join(importances, ["model_id", "feature"], "left")
        .join(groups.withColumn("feature", join_key), "feature")
        .groupBy("model_id", "group_name")
        .agg(coalesce(F.sum("importance"), lit(0.0)).alias("score"))
    )
    return scores.withColumn(
        "share", coalesce(share_of_total("score", "model_id"), "score")
    )
