"""Find near-duplicate embeddings using random-hyperplane LSH, exact cosine verification and connected components.

Identical vectors are deduplicated first. Next, vectors within half the threshold angle of a common pivot form a
*clique*: by the triangle inequality they all match, so a dense cluster of near-duplicates needs no pairwise comparisons.
A first pass over the hash tables shuffles only 32-byte sketches to find candidates that may have other matches.
Only those are shuffled as full vectors. Tiles return match counts and a spanning forest instead of pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from lurewatch.llm.arrays import binary_array, flatten_bytes, list_array
from lurewatch.llm.components import (
    salted_left_join,
    connected_components,
    build_star_forest,
)
from lurewatch.llm.hyperplanes import SKETCH_BITS, Hyperplanes, rescale_vectors
from lurewatch.llm.staging import stage
from lurewatch.llm.tiles import Tiles, map_tiles
from lurewatch.llm.vectors import select_id_and_vector, is_finite, to_padded_matrix
from lurewatch.operators.lookups import LookupTable

MIN_COSINE = 0.95
MISS_RATE = 1e-5
BLOCK_ROWS = 512

_MAX_PIVOT_COMPARISONS = 4
_CONTENT_HASH_COLUMNS = ["content_high", "content_low"]


def _hash_vectors(distinct_df: DataFrame, planes: Hyperplanes) -> DataFrame:
    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_padded_matrix(batch["embedding"], planes.width)
            row_offsets = np.arange(len(batch) + 1)
            sketches = binary_array(
                planes.sketches(vectors).ravel(), row_offsets * SKETCH_BITS // 8
            )
            buckets = list_array(
                planes.buckets(vectors).ravel(), row_offsets * planes.tables
            )
            yield pa.record_batch(
                {"node": batch["node"], "sketch": sketches, "buckets": buckets}
            )

    return distinct_df.select("node", "embedding").mapInArrow(
        hash_partition, "node long, sketch binary, buckets array<long>"
    )


def _cosine_similarity(left_col: str, right_col: str) -> Column:
    """Return the cosine similarity, or null if dimensions differ or a squared norm risks overflow or underflow."""

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    squared_norms = [dot(vector, vector) for vector in (left_col, right_col)]
    in_safe_range = (least(*squared_norms) > 1e-100) & (
        greatest(*squared_norms) < 1e100
    )
    return when(
        in_safe_range,
        dot(left_col, right_col) / sqrt(squared_norms[0] * squared_norms[1]),
    )


def _assign_cliques(
    distinct_df: DataFrame, hashed_df: DataFrame, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return ``node``, ``clique`` (its pivot) and ``copies`` for vectors close enough to the pivot of a hot bucket.

    A bucket's pivot is its member with the smallest hash, so a cluster tends to have the same pivot in all tables.
    Each vector is compared with the lowest-hash pivot among those it collides with more often than expected by chance.
    """
    members_df = hashed_df.select("node", explode("buckets").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        expr("count(*) AS n"), expr("min_by(node, xxhash64(node)) AS pivot")
    )
    hot_bucket_lookup = LookupTable(
        buckets_df.filter(col("n") > block_rows).drop("n"), ["bucket"]
    )
    collisions_df = (
        hot_bucket_lookup.attach(members_df, col("node"))
        .dropna()
        .groupBy("node", "pivot")
        .count()
    )
    frequent_pivots_df = collisions_df.filter(col("count") >= _MAX_PIVOT_COMPARISONS)
    assignments_df = stage(
        frequent_pivots_df.groupBy("node").agg(
            expr("min_by(pivot, xxhash64(pivot)) AS clique")
        ),
        "pivots",
    )
    centres_df = distinct_df.selectExpr("node AS clique", "embedding AS centre")
    pivot_lookup = LookupTable(
        centres_df.join(assignments_df.select("clique").distinct(), "clique"),
        ["clique"],
    )
    pairs_df = pivot_lookup.attach(
        assignments_df.join(distinct_df, "node"), col("node"), assignments_df
    )
    is_close = (
        _cosine_similarity("embedding", "centre")
        > math.cos(math.acos(min_cosine) / 2) + 1e-9
    )
    return stage(
        pairs_df.filter(is_close).select("node", "clique", "copies"), "cliques"
    )


def _pending_pair_mask(tiles: Tiles, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask that selects each pair in a tile once, excluding pairs in the same clique."""
    cliques = tiles.rows["clique"]
    left_cliques = cliques.take(left).fill_null(-1).to_numpy()
    right_cliques = cliques.take(right).fill_null(-2).to_numpy()
    return (left[:, None] < right) & (left_cliques[:, None] != right_cliques)


def _find_candidates(
    hashed_df: DataFrame, planes: Hyperplanes, block_rows: int
) -> DataFrame:
    """Return nodes that share a bucket with a node outside their clique whose sketch is within the sketch radius."""

    def compare_sketches(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        signs = (
            np.unpackbits(flatten_bytes(tiles.rows["sketch"])[0]).reshape(
                -1, SKETCH_BITS
            )
            * np.float32(2)
            - 1
        )
        is_candidate = np.zeros(len(signs), bool)
        for left, right in tiles:
            is_close = (
                signs[left] @ signs[right].T >= SKETCH_BITS - 2 * planes.sketch_radius
            )
            is_close &= _pending_pair_mask(tiles, left, right)
            is_candidate[left] |= is_close.any(axis=1)
            is_candidate[right] |= is_close.any(axis=0)
        yield tiles.rows.select(["node"]).filter(is_candidate)

    members_df = hashed_df.select(
        "node", "clique", "sketch", explode("buckets").alias("bucket")
    )
    return map_tiles(members_df, compare_sketches, "node long", block_rows).distinct()


def _verify_candidates(
    candidates_df: DataFrame, planes: Hyperplanes, min_cosine: float, block_rows: int
) -> DataFrame:
    """Verify candidates by exact cosine similarity, returning one row per tile and matched ``node``.

    ``linked`` is the number of rows that match the node, and ``parent`` is its parent in a spanning forest.
    Each pair is counted exactly once, in the first hash table where it shares a bucket.
    """

    def compare_vectors(tiles: Tiles) -> Iterator[pa.RecordBatch]:
        nodes, copies, bucket = (
            tiles.rows[name].to_numpy() for name in ("node", "copies", "bucket")
        )
        vectors = rescale_vectors(
            to_padded_matrix(tiles.rows["embedding"], planes.width)
        )
        dims = tiles.rows["embedding"].value_lengths().to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        buckets_by_table = planes.buckets(vectors).T
        for left, right in tiles:
            is_match = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
                >= min_cosine
            )
            is_match &= _pending_pair_mask(tiles, left, right) & (
                dims[left, None] == dims[right]
            )
            src, dst = (
                side[indices]
                for side, indices in zip((left, right), np.nonzero(is_match))
            )
            for earlier_buckets in buckets_by_table[: bucket[left[0]] >> planes.bits]:
                is_new = earlier_buckets[src] != earlier_buckets[dst]
                src, dst = src[is_new], dst[is_new]
            if src.size:
                rows, endpoints = np.unique(np.append(src, dst), return_inverse=True)
                match_counts = np.bincount(
                    endpoints, copies[np.append(dst, src)]
                ).astype(np.int64)
                children, roots = build_star_forest(*endpoints.reshape(2, -1))
                parents = rows.copy()
                parents[children] = rows[roots]
                yield pa.record_batch(
                    {
                        "node": nodes[rows],
                        "parent": nodes[parents],
                        "linked": match_counts,
                    }
                )

    members_df = candidates_df.select(
        "node", "clique", "copies", "embedding", explode("buckets").alias("bucket")
    )
    return map_tiles(
        members_df, compare_vectors, "node long, parent long, linked long", block_rows
    )


def _find_links(
    distinct_df: DataFrame, planes: Hyperplanes, min_cosine: float, block_rows: int
) -> DataFrame:
    """Return the union of clique edges and verified candidate edges, in the schema of ``_verify_candidates``."""
    hashed_df = stage(_hash_vectors(distinct_df, planes), "vector-hashes")
    cliques_df = _assign_cliques(distinct_df, hashed_df, min_cosine, block_rows)
    size_lookup = LookupTable(
        cliques_df.groupBy("clique").agg(F.sum("copies").alias("size")), ["clique"]
    )
    clique_edges_df = size_lookup.attach(cliques_df, col("node")).selectExpr(
        "node", "clique AS parent", "size - copies AS linked"
    )

    hashed_df = stage(
        hashed_df.join(cliques_df.drop("copies"), "node", "left"), "vector-hashes"
    )
    candidates_df = hashed_df.drop("sketch").join(
        _find_candidates(hashed_df, planes, block_rows), "node"
    )
    candidates_df = stage(
        candidates_df.join(distinct_df.select("node", "copies", "embedding"), "node"),
        "suspect-vectors",
    )
    return clique_edges_df.union(
        _verify_candidates(candidates_df, planes, min_cosine, block_rows)
    )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    miss_rate: float = MISS_RATE,
    seed: int = 42,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Two rows match if their double-precision cosine similarity is at least ``min_cosine``. There are no false positives,
    and a matching pair is missed with probability below ``miss_rate``. Null, empty and zero vectors and those with a
    null or non-finite element never match, nor do vectors of different dimensions. Duplicate rows match each other
    and are all returned. A row with a null id is matched on its vector, but is never ``kept``.
    Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must be above 0 and at most 1")
    is_valid = is_finite("embedding") & exists("embedding", lambda x: x != 0)
    content_hashes = (
        when(is_valid, xxhash64(lit(name), "embedding")).alias(name)
        for name in _CONTENT_HASH_COLUMNS
    )
    vectors_df = select_id_and_vector(embeddings_df).select("*", *content_hashes)
    distinct_df = (
        vectors_df.dropna(subset=_CONTENT_HASH_COLUMNS[0])
        .groupBy(*_CONTENT_HASH_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            first("embedding").alias("embedding"),
        )
    )
    distinct_df = stage(
        distinct_df.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    num_vectors, max_dim = distinct_df.agg(count("*"), F.max(size("embedding"))).first()
    planes = Hyperplanes.sized_for(
        num_vectors, max_dim or 1, min_cosine, miss_rate, seed
    )

    edges_df = stage(
        _find_links(distinct_df, planes, min_cosine, block_rows), "vector-links"
    )
    roots_df = connected_components(edges_df.select("node", "parent")).toDF(
        "node", "root"
    )
    match_counts_df = edges_df.groupBy("node").agg(F.sum("linked").alias("linked"))
    components_df = (
        distinct_df.join(match_counts_df, "node", "left")
        .join(roots_df, "node", "left")
        .selectExpr(
            *_CONTENT_HASH_COLUMNS,
            "first_id",
            "coalesce(root, node) AS root",
            "copies - 1 + coalesce(linked, 0) AS n_links"
        )
    )
    components_df = stage(components_df, "vector-groups")
    component_ids_df = components_df.groupBy("root").agg(
        F.min("first_id").alias("smallest_id")
    )
    labelled_df = salted_left_join(
        components_df, component_ids_df, ["root"], _CONTENT_HASH_COLUMNS[0]
    ).select(*_CONTENT_HASH_COLUMNS, "n_links", "smallest_id")
    result_df = salted_left_join(
        vectors_df.drop("embedding"), labelled_df, _CONTENT_HASH_COLUMNS, "vec_id"
    )
    return result_df.selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(smallest_id, vec_id) AS component_id",
        "coalesce(vec_id = coalesce(smallest_id, vec_id), false) AS kept",
    )
