"""Exact feature ranks and Spearman rank correlation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from lurewatch.functions.expressions import quoted
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.lookups import LookupTable
from lurewatch.operators.pearson import PAIR_KEYS, pearson
from lurewatch.operators.ranking import with_preceding_sum
from lurewatch.operators.values import unpivot_finite_values, value_counts
from lurewatch.sources.storage import checkpoint, stage

# Maximum number of (value, rank) entries sent in the task closure; features that do not fit are ranked with a join.
MAX_SHIPPED_RANKS = 1_000_000

_AVERAGE_RANK_SQL = "below + (n + 1) / 2"


@dataclass(frozen=True)
class RankedFeatures:
    """A table with no missing feature values, plus the rank of each distinct value within its feature.

    ``ranks`` has the columns position, value, n (frequency) and below (number of rows with a smaller value).
    ``untied_pairs`` holds, for each feature, the number of row pairs with different values.
    """

    rows: DataFrame
    features: Sequence[str]
    ranks: DataFrame
    n_rows: int
    n_distinct: list[int]
    untied_pairs: list[float]

    def values_by_feature(
        self, condition: Column, *columns: str, max_rows: int
    ) -> list[np.ndarray]:
        """Collect the values matching ``condition`` and their ``columns`` per feature, in ascending value order."""
        filtered_df = self.ranks.filter(condition).selectExpr(
            "position", "value", *columns
        )
        table = collect_summary(filtered_df, max_rows).sort_by(
            [("position", "ascending"), ("value", "ascending")]
        )
        split_indices = np.searchsorted(
            table["position"].to_numpy(), np.arange(1, len(self.features))
        )
        return np.split(
            np.stack([column.to_numpy() for column in table.columns[1:]]),
            split_indices,
            axis=1,
        )


def rank_features(df: DataFrame, features: Sequence[str]) -> RankedFeatures:
    """Rank each feature's distinct values, so that even a very frequent value adds only one row to the sort."""
    ranks_df = checkpoint(
        with_preceding_sum(value_counts(df, features), ["position"], "value", col("n"))
    )
    totals_df = ranks_df.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        count("*").alias("n_distinct"),
        expr("sum(double(n) * below) AS untied"),
    )
    stats = collect_summary(totals_df).sort_by("position").to_pydict()
    zeros = [0] * len(features)
    n_rows = max(stats["n_rows"], default=0)
    return RankedFeatures(
        df,
        features,
        ranks_df,
        n_rows,
        stats["n_distinct"] or zeros,
        stats["untied"] or zeros,
    )


def _with_joined_ranks(ranked: RankedFeatures, positions: list[int]) -> DataFrame:
    """Replace the features at ``positions`` with their ranks, using a fixed number of shuffles."""
    features = [ranked.features[position] for position in positions]
    numbered_df = ranked.rows.selectExpr(
        *map(quoted, ranked.features), "monotonically_increasing_id() AS _row"
    )
    staged_df = stage(numbered_df, "numbered-rows")
    ranks_df = ranked.ranks.filter(col("position").isin(positions)).selectExpr(
        f"int(array_position(array({', '.join(map(str, positions))}), position) - 1) AS position",
        "value",
        f"{_AVERAGE_RANK_SQL} AS rank",
    )
    row_ranks_df = (
        LookupTable(ranks_df, ["position", "value"])
        .attach(
            unpivot_finite_values(staged_df, features, ["_row"]), identity=col("_row")
        )
        .groupBy("_row")
        .agg(
            *(
                expr(f"max(if(position = {i}, rank, null)) AS {quoted(f)}")
                for i, f in enumerate(features)
            )
        )
    )
    return staged_df.drop(*features).join(row_ranks_df, "_row")


def spearman(ranked: RankedFeatures) -> DataFrame:
    """Return ``feature_pairs`` with ``correlation``, computed as the Pearson correlation of average ranks."""
    by_cardinality = np.argsort(ranked.n_distinct, kind="stable")
    within_limit = (
        np.cumsum(np.take(ranked.n_distinct, by_cardinality)) <= MAX_SHIPPED_RANKS
    )
    map_side_positions = by_cardinality[within_limit].tolist()
    join_positions = by_cardinality[~within_limit].tolist()
    rank_lookups = ranked.values_by_feature(
        col("position").isin(map_side_positions),
        _AVERAGE_RANK_SQL,
        max_rows=MAX_SHIPPED_RANKS,
    )

    def to_ranks(matrix: np.ndarray) -> np.ndarray:
        for position in map_side_positions:
            values, ranks = rank_lookups[position]
            matrix[position] = ranks[np.searchsorted(values, matrix[position])]
        return matrix

    df = _with_joined_ranks(ranked, join_positions) if join_positions else ranked.rows
    return pearson(df, ranked.features, to_ranks).select(
        *PAIR_KEYS, "feature_a", "feature_b", "correlation"
    )
