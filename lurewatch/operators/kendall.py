"""Compute Kendall's tau-b for all feature pairs without materializing row pairs.

The concordance *score* of two features is the number of concordant row pairs minus the number of
discordant ones. If one feature is range-partitioned into ordered bands, then

    score(x, y) = score(band of x, y) + the sum over bands of score(x, y) within the band.

Partitioning both features yields a contingency table of bands and many small, independent bands. Each
band edge forms its own band, and every frequent value is an edge. Rows with that value are tied and add
nothing to the within-band score, so they are never shuffled, regardless of skew.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, inline

from lurewatch.functions.expressions import number
from lurewatch.operators.bands import (
    merge_cell_counts,
    band_numbers,
    count_cells,
    count_partial_cells,
)
from lurewatch.operators.batches import apply_to_groups, select_matrix, to_matrix
from lurewatch.operators.pearson import PAIR_KEYS, correlation_sql, feature_pairs
from lurewatch.operators.quantiles import DEFAULT_RANK_ERROR, feature_quantiles
from lurewatch.operators.spearman import RankedFeatures
from lurewatch.sources.storage import checkpoint

# Per-task size limits: rows in a band and cells in a contingency table.
BAND_ROWS = 40_000
TASK_CELLS = 4_000_000
# Bands per feature. The maximum caps the number of broadcast edges; beyond it, bands grow larger instead.
MIN_BANDS, MAX_BANDS = 16, 500_000
# Features with at most this many distinct values use every value as an edge.
FEW_VALUES = 960
# Ignoring the order within bands changes a coefficient by at most about 4 / ESTIMATE_BANDS.
ESTIMATE_BANDS = 256


def _dense_rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def _concordance_score(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Compute the concordance score of weighted points with non-negative integer coordinates.

    As in merge sort, each pass merges adjacent values of x and scores the pairs between them.
    """
    if x.max() > y.max():
        x, y = y, x
    height, score = y.max() + 1, 0.0
    while x.any():
        cells, cell_indices = np.unique((x >> 1) * height + y, return_inverse=True)
        upper_weights = np.bincount(cell_indices, weights * (x & 1))
        weights = np.bincount(cell_indices, weights)
        x, y = np.divmod(cells, height)
        lower_cumsum = np.concatenate([[0.0], np.cumsum(weights - upper_weights)])
        column_offsets = lower_cumsum[np.searchsorted(x, np.arange(x[-1] + 2))]
        concordant = lower_cumsum[:-1] - column_offsets[x]
        discordant = column_offsets[x + 1] - lower_cumsum[1:]
        score += upper_weights @ (concordant - discordant)
    return score


def _scores_between_bands(cells: DataFrame, size: int) -> Iterator[DataFrame]:
    """Yield partial scores for contingency tables of up to ``size`` x ``size`` cells, split into strips as needed.

    Strips decompose like bands: each is scored independently, then collapsed into one column of a smaller table.
    """

    def score_strip(strip: pa.Table) -> pa.Table:
        x, y, n = (strip[name].to_numpy().astype(np.int64) for name in ("x", "y", "n"))
        return (
            strip.select(PAIR_KEYS)
            .slice(0, 1)
            .append_column("score", [[_concordance_score(x - x.min(), y, n)]])
        )

    width = height = size
    while True:
        strip_width = max(2, TASK_CELLS // height)
        strips = merge_cell_counts(cells).withColumn(
            "strip", expr(f"x div {strip_width}")
        )
        yield apply_to_groups(
            strips,
            [*PAIR_KEYS, "strip"],
            score_strip,
            "position_a int, position_b int, score double",
        )
        if width <= strip_width:
            return
        cells = strips.selectExpr(*PAIR_KEYS, "y AS x", "strip AS y", "n")
        width, height = height, math.ceil(width / strip_width)


def _rows_between_edges(rows: DataFrame, edges: Broadcast) -> DataFrame:
    """Emit one copy of each row per feature (``position``) whose value falls in a ``band`` between edges.

    Values of preceding features are replaced with their band numbers, so two rows that share a band in
    both features of a pair are not double-counted.
    """
    features = [f"feature{position}" for position in range(len(edges.value))]

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch, len(edges.value))
            for position, feature_edges in enumerate(edges.value):
                bands = band_numbers(matrix[position], feature_edges)
                if (interior_idx := np.flatnonzero(bands % 2 == 0)).size:
                    columns = [
                        *matrix.take(interior_idx, axis=1),
                        np.full(interior_idx.size, position),
                        bands[interior_idx],
                    ]
                    yield pa.record_batch(
                        columns, names=[*features, "position", "band"]
                    )
                matrix[position] = bands

    return rows.mapInArrow(
        replicate_rows,
        ", ".join([*(f"{f} double" for f in features), "position bigint, band bigint"]),
    )


def _summarise_bands(rows: DataFrame, edges: Broadcast) -> DataFrame:
    """Return the pair keys, within-band ``score`` and ``cells`` for each non-edge band against every other feature.

    Cells are counted after grouping by band, because they would rarely repeat within an input batch.
    """

    def summarise_band(band: pa.Table) -> pa.Table:
        current = band["position"][0].as_py()
        band_ids = band["band"].to_numpy()

        def get_values(position: int) -> np.ndarray:
            return band.column(int(position)).to_numpy()

        def count_pair_cells(other: int) -> np.ndarray:
            if other > current:
                return count_cells(
                    current,
                    other,
                    band_ids,
                    band_numbers(get_values(other), edges.value[other]),
                )
            # Rows between the preceding feature's edges are already counted in that feature's bands.
            on_edge = get_values(other) % 2 == 1
            return count_cells(
                other,
                current,
                get_values(other)[on_edge].astype(int),
                band_ids[on_edge],
            )

        others = np.delete(np.arange(len(edges.value), dtype=np.int32), current)
        ranks = _dense_rank(get_values(current))
        scores = np.array(
            [
                _concordance_score(
                    ranks, _dense_rank(get_values(other)), np.ones(len(ranks))
                )
                for other in others
            ],
            float,
        )
        cells = pa.array(
            [list(count_pair_cells(other)[len(PAIR_KEYS) :]) for other in others],
            pa.list_(pa.list_(pa.int32())),
        )
        return pa.table(
            [np.minimum(others, current), np.maximum(others, current), scores, cells],
            [*PAIR_KEYS, "score", "cells"],
        )

    schema = "position_a int, position_b int, score double, cells array<array<int>>"
    summaries = apply_to_groups(
        _rows_between_edges(rows, edges), ["position", "band"], summarise_band, schema
    )
    return summaries.withColumn(
        "cells", expr("arrays_zip(cells[0], cells[1], cells[2])")
    )


def _exact_band_edges(ranked: RankedFeatures) -> list[np.ndarray]:
    """Return each feature's edges: the values where the cumulative row count crosses a multiple of the band size."""
    n_bands = min(max(math.ceil(ranked.n_rows / BAND_ROWS), MIN_BANDS), MAX_BANDS)
    band_size = max(math.ceil(ranked.n_rows / n_bands), 1)
    low_cardinality_positions = [
        position for position, n in enumerate(ranked.n_distinct) if n <= FEW_VALUES
    ]
    is_edge = expr(f"(below + n) div {band_size} > below div {band_size}") | col(
        "position"
    ).isin(low_cardinality_positions)
    max_edges = len(ranked.features) * max(n_bands, FEW_VALUES)
    return [
        values for (values,) in ranked.values_by_feature(is_edge, max_rows=max_edges)
    ]


def kendall(ranked: RankedFeatures) -> DataFrame:
    """Return ``feature_pairs`` with the exact tau-b as ``correlation`` (null if either feature is constant)."""
    rows = select_matrix(ranked.rows, ranked.features)
    edges = rows.sparkSession.sparkContext.broadcast(_exact_band_edges(ranked))
    bands = checkpoint(_summarise_bands(rows, edges))
    cells = count_partial_cells(rows, edges, only_on_edges=True).union(
        bands.select(*PAIR_KEYS, inline("cells"))
    )
    partial_scores = [
        bands.select(*PAIR_KEYS, "score"),
        *_scores_between_bands(cells, 2 * max(map(len, edges.value)) + 1),
    ]
    scores = (
        reduce(DataFrame.union, partial_scores)
        .groupBy(PAIR_KEYS)
        .agg(F.sum("score").alias("score"))
    )
    untied_sql = f"array({', '.join(map(number, ranked.untied_pairs))})"
    pairs = feature_pairs(rows.sparkSession, ranked.features)
    tau_sql = correlation_sql(
        "if(position_a = position_b, untied_a, score)", "untied_a", "untied_b"
    )
    return (
        pairs.join(broadcast(scores), PAIR_KEYS, "left")
        .selectExpr(
            "*",
            f"{untied_sql}[position_a] AS untied_a",
            f"{untied_sql}[position_b] AS untied_b",
        )
        .selectExpr(*pairs.columns, f"{tau_sql} AS correlation")
    )


def _estimate_pair(cells: pa.Table) -> pa.Table:
    """Estimate Spearman's rho and Kendall's tau-b from a contingency table, treating each band as a single value."""
    x = _dense_rank(cells["x"].to_numpy())
    y = _dense_rank(cells["y"].to_numpy())
    n = cells["n"].to_numpy().astype(float)
    rho = tau = None
    if x.any() and y.any():
        marginals = np.bincount(x, n), np.bincount(y, n)
        rank_x, rank_y = (
            np.cumsum(marginal) - (marginal + n.sum()) / 2 for marginal in marginals
        )
        untied_x, untied_y = (
            marginal @ (np.cumsum(marginal) - marginal) for marginal in marginals
        )
        denominator = math.sqrt(marginals[0] @ rank_x**2) * math.sqrt(
            marginals[1] @ rank_y**2
        )
        rho = np.clip(n @ (rank_x[x] * rank_y[y]) / denominator, -1, 1)
        tau = np.clip(
            _concordance_score(x, y, n) / math.sqrt(untied_x * untied_y), -1, 1
        )
    estimates = [pa.array([value], pa.float64()) for value in (rho, tau)]
    return pa.table(
        [*cells.select(PAIR_KEYS).slice(0, 1).columns, *estimates],
        names=[*PAIR_KEYS, "spearman", "kendall"],
    )


def estimate_rank_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate (feature_a, feature_b, spearman, kendall) from band counts for features with no missing values.

    Rows are not sampled, so sparse binary features are as accurate as any other, and only counts are shuffled.
    """
    probabilities = [Fraction(k, ESTIMATE_BANDS) for k in range(ESTIMATE_BANDS + 1)]
    quantiles = feature_quantiles(df, features, probabilities, DEFAULT_RANK_ERROR)
    edges = [
        np.unique(quantiles[feature].values if quantiles else [])
        for feature in features
    ]
    cells = merge_cell_counts(
        count_partial_cells(
            select_matrix(df, features), df.sparkSession.sparkContext.broadcast(edges)
        )
    )
    schema = "position_a int, position_b int, spearman double, kendall double"
    estimates = apply_to_groups(cells, PAIR_KEYS, _estimate_pair, schema)
    pairs = feature_pairs(df.sparkSession, features).filter("position_a < position_b")
    return pairs.join(broadcast(estimates), PAIR_KEYS, "left").drop(*PAIR_KEYS)
