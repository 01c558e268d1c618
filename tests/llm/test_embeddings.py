"""Tests for near-duplicate vector detection and top-k search."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lurewatch.llm import tiles
from lurewatch.llm.embedding_dedup import find_near_duplicate_vectors
from lurewatch.llm.hyperplanes import Hyperplanes
from lurewatch.llm.top_k import top_k_search
from tests.llm.support import (
    make_df_with_conflicting_columns,
    make_embeddings_table,
    find_connected_components,
    write_tables,
)
from tests.support import assert_rows_equal

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    unit_vectors = [
        np.array(v) / math.hypot(*v) if is_finite(v) and any(v) else np.zeros(0)
        for _, v in rows
    ]
    adjacency = np.array(
        [
            [len(a) == len(b) and a @ b >= 0.95 and a is not b for b in unit_vectors]
            for a in unit_vectors
        ]
    )
    groups = find_connected_components(len(rows), lambda a, b: adjacency[a, b])
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    degrees = adjacency.sum(axis=1).tolist()
    return [
        (i, n, min_id, i is not None and i == min_id)
        for (i, _), n, min_id in zip(rows, degrees, min_ids)
    ]


def reference_top_k_search(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    def quantize(rows: list[tuple]) -> list[tuple]:
        return [
            (i, tuple(math.floor(256 * x) for x in v))
            for i, v in rows
            if i is not None and is_finite(v)
        ]

    candidates, results = quantize(candidates), []
    for query_id, query in set(quantize(queries)):
        scores = sorted(
            (-sum(x * y for x, y in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(scores[:k], 1)
        ]
    return results


def generate_clustered_vectors(
    seed: int, n_clusters: int, n_vectors: int, dim: int, noise: float = 0.24
) -> list[list[float]]:
    """Generate clustered vectors. With the default noise, intra-cluster cosine similarities straddle 0.95."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, dim))[
        rng.integers(0, n_clusters, n_vectors)
    ]
    return (centroids + rng.normal(0, noise, (n_vectors, dim))).tolist()


def test_near_duplicates_match_reference_on_edge_cases_and_dense_cluster(
    spark, as_if_large
):
    arc = [[math.cos(0.2 * step), math.sin(0.2 * step)] for step in range(8)]
    vectors = [
        *INVALID_VECTORS * 2,
        [],
        [0.0, 0.0],
        [0.0, -0.0],
        *arc,
        [1e300, 1e299],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
    ]
    vectors += [
        *generate_clustered_vectors(1, 1, 60, 16),
        *generate_clustered_vectors(1, 1, 70, 16, noise=0.02) * 2,
        *generate_clustered_vectors(2, 1, 1, 16) * 30,
    ]
    rows = [
        *enumerate(vectors, -5),
        (900, [0.0, -1.0]),
        (900, [0.0, -1.0]),
        (None, [0.01, -1.0]),
        (None, [-1.0, 0.0]),
    ]
    assert_rows_equal(
        find_near_duplicate_vectors(
            make_df_with_conflicting_columns(spark, make_embeddings_table(rows)),
            block_rows=16,
        ),
        reference_duplicate_groups(rows),
    )


def test_tight_cluster_skips_pairwise_comparisons(spark, monkeypatch):
    tile_row_counts, original_tiled = [], tiles._tiled
    monkeypatch.setattr(
        tiles,
        "_tiled",
        lambda *args: tile_row_counts.append(original_tiled(*args).count())
        or original_tiled(*args),
    )
    table = make_embeddings_table(
        list(enumerate(generate_clustered_vectors(4, 1, 2000, 32, noise=1e-5)))
    )
    actual = find_near_duplicate_vectors(spark.createDataFrame(table), block_rows=16)
    assert_rows_equal(actual.select("n_links", "component_id").distinct(), [(1999, 0)])
    assert sum(tile_row_counts) < 100


@pytest.mark.parametrize("count", [10**4, 10**9])
def test_lsh_recall_at_similarity_threshold(count):
    planes = Hyperplanes.sized_for(count, 64, 0.95, 1e-3, seed=0)
    rng = np.random.default_rng(0)
    vectors, orthogonal = np.linalg.qr(rng.normal(size=(3000, 64, 2))).Q.transpose(
        2, 0, 1
    )
    neighbours = 0.95 * vectors + math.sqrt(1 - 0.95**2) * orthogonal
    shares_bucket = (planes.buckets(vectors) == planes.buckets(neighbours)).any(axis=1)
    within_radius = (
        np.bitwise_count(planes.sketches(vectors) ^ planes.sketches(neighbours)).sum(
            axis=1
        )
        <= planes.sketch_radius
    )
    assert (shares_bucket & within_radius).mean() > 0.997


@pytest.mark.parametrize("k, largest", [(3, 2e6), (500, 1.0)])
def test_top_k_search_handles_ties_edge_cases_and_multiple_blocks(
    spark, as_if_large, k, largest
):
    vectors = [
        *INVALID_VECTORS,
        [],
        [0.0, 0.0],
        [-0.001, 0.5, 2.0],
        [largest, 0.3],
        [largest + 0.01, -largest],
    ]
    vectors += [[0.5, 0.25]] * 150
    rows = [
        *enumerate([*vectors, *generate_clustered_vectors(3, 5, 20, 2)], -4),
        (7, [0.5, 0.25]),
        (None, [9.0, 9.0]),
    ]
    queries = [*rows[:14], *rows[-4:]]
    actual = top_k_search(
        *(
            make_df_with_conflicting_columns(spark, make_embeddings_table(side))
            for side in (queries, rows)
        ),
        k,
        block_queries=8
    )
    assert_rows_equal(actual, reference_top_k_search(queries, rows, k))


def test_top_k_search_raises_on_score_overflow(spark):
    vectors = make_df_with_conflicting_columns(
        spark, make_embeddings_table([(0, [1e10]), (1, [1e10])])
    )
    with pytest.raises(PythonException, match="too large for a long"):
        top_k_search(vectors, vectors, 1)
