"""Exact top-k search by integer inner product, without sorting or shuffling the full set of scores.

Queries are broadcast in blocks of bounded size. Each pass scores a block against all candidates and builds
a score histogram per query. The merged histograms identify the bin containing the k-th score, and the next pass
subdivides that bin until the exact score is known. A final pass keeps only scores at or above that threshold.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    transform,
    xxhash64,
)

from lurewatch.llm.sharing import share
from lurewatch.llm.staging import stage
from lurewatch.llm.vectors import select_id_and_vector, is_finite, to_padded_matrix
from lurewatch.operators.bounded import collect_summary
from lurewatch.sources.storage import resolve_output_dir

SCALE = 256
BLOCK_QUERIES = 8192

_BLOCK_COMPONENTS = 2**22
_BINS = 256
_SCORE_BATCH_SIZE = 2**20
_MAX_SCORE = 2**62 - 2**16
_NO_SCORE = -_MAX_SCORE - 1
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries, with an upper bound on the absolute score of each."""

    ids: np.ndarray
    vectors: np.ndarray
    bounds: np.ndarray

    def scores(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate ids and a score matrix with one row per query. Self-matches get ``_NO_SCORE``."""
        queries = self.vectors.astype(np.float64)
        chunk_size = max(1, _SCORE_BATCH_SIZE // len(self.ids))
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                ids = chunk["vec_id"].to_numpy()
                candidates = to_padded_matrix(
                    chunk["vector"], queries.shape[1], np.int64
                )
                is_self_match = self.ids[:, None] == ids
                scores = queries @ candidates.T
                # Doubles are exact up to 2**53. Above that, use them only to check the integer product for overflow.
                if self.bounds.max() >= 2**53:
                    if (np.abs(scores[~is_self_match]) > _MAX_SCORE / 2).any():
                        raise OverflowError(
                            "An inner product is too large for a long; use a smaller scale"
                        )
                    scores = self.vectors @ candidates.T
                yield ids, np.where(is_self_match, _NO_SCORE, scores.astype(np.int64))


def _score_histograms(
    candidates: DataFrame, block: Broadcast, low: np.ndarray, width: np.ndarray, k: int
) -> DataFrame:
    """Count scores of at least ``low`` as ``query``, ``bin`` and ``n`` rows. Bin ``_BINS`` is the overflow bin."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(low), _BINS + 1), np.int64)
        for _, scores in block.value.scores(batches):
            is_counted = scores >= low[:, None]
            query_idx = np.repeat(np.arange(len(low)), is_counted.sum(axis=1))
            bins = np.minimum(
                (scores[is_counted] - low[query_idx]) // width[query_idx], _BINS
            )
            np.add.at(counts.ravel(), query_idx * (_BINS + 1) + bins, 1)
        # Prune bins with at least k higher scores in this partition: they cannot contain the global k-th score.
        count_above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query_idx, bins = np.nonzero((counts > 0) & (count_above < k))
        yield pa.record_batch(
            {"query": query_idx, "bin": bins, "n": counts[query_idx, bins]}
        )

    partial_histograms = candidates.mapInArrow(
        build_histograms, "query long, bin long, n long"
    )
    return partial_histograms.groupBy("query", "bin").agg(F.sum("n").alias("n"))


def _kth_scores(
    candidates: DataFrame, block: Broadcast, bounds: np.ndarray, k: int
) -> np.ndarray:
    """Return each query's k-th highest score, or its lowest score if it has fewer than k candidates."""
    low, width = -bounds, 2 * bounds + 1
    while width.max() > 1:
        width = -(-width // _BINS)
        count_above = F.sum("n").over(
            Window.partitionBy("query").orderBy(desc("bin"))
        ) - col("n")
        top_bins = (
            _score_histograms(candidates, block, low, width, k)
            .withColumn("above", count_above)
            .filter(col("above") < k)
        )
        kth_bins = collect_summary(
            top_bins.groupBy("query").agg(F.min("bin")), len(low)
        )
        query_idx, bins = (column.to_numpy() for column in kth_bins.columns)
        low[query_idx] += bins * width[query_idx]
    return low


def _select_top_k(
    candidates: DataFrame, block: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep only the partition's top k rows per query, since any number of rows may tie at the k-th score."""
        top_k = np.empty((3, 0), np.int64)
        for ids, scores in block.value.scores(batches):
            row_idx, col_idx = np.nonzero(scores >= thresholds[:, None])
            top_k = np.hstack(
                [top_k, [ids[col_idx], -scores[row_idx, col_idx], row_idx]]
            )
            top_k = top_k[:, np.lexsort(top_k)]
            top_k = top_k[
                :, np.arange(top_k.shape[1]) - np.searchsorted(top_k[2], top_k[2]) < k
            ]
        ids, neg_scores, query_idx = top_k
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": block.value.ids[query_idx],
                "vec_id": ids,
                "score": -neg_scores,
            }
        )

    local_top_k = candidates.mapInArrow(
        select_local_top_k, "query long, query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = select_id_and_vector(embeddings).filter(
        col("vec_id").isNotNull() & is_finite("embedding")
    )
    return valid_embeddings.select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scale: int = SCALE,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for up to ``k`` top candidates per query.

    Each component x is quantised to floor(``scale`` * x), and the score is the inner product. Ties are broken by the
    smaller id. Candidates with the query's own id are excluded, as are rows with a null id, a null vector, or a null
    or non-finite component. Shorter vectors are zero-padded. Queries are deduplicated; duplicate candidates are each
    ranked separately. Other columns are ignored, and either input may be empty. A score with a magnitude above
    2**61 raises an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    candidates = stage(_quantise(candidates, scale), "candidates")
    queries = stage(_quantise(queries, scale).distinct(), "queries")
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    max_squared_norm, candidate_dim = candidates.agg(
        F.max(squared_norm), F.max(size("vector"))
    ).first()
    query_count, query_dim = queries.agg(count("*"), F.max(size("vector"))).first()
    if max_squared_norm is None or not query_count:
        return spark.createDataFrame([], _RESULT_SCHEMA)

    dim = max(candidate_dim, query_dim)
    output_dir = resolve_output_dir(spark, "top-k")
    block_count = math.ceil(
        max(query_count / block_queries, query_count * dim / _BLOCK_COMPONENTS)
    )
    for block_id in range(block_count):
        rows = collect_summary(
            queries.filter(
                pmod(xxhash64("vec_id", "vector"), lit(block_count)) == block_id
            )
        )
        if rows.num_rows:
            vectors = to_padded_matrix(rows["vector"].combine_chunks(), dim, np.int64)
            # Cauchy-Schwarz bound, with a margin for rounding error.
            bounds = (
                np.linalg.norm(vectors, axis=1)
                * math.sqrt(max_squared_norm)
                * (1 + 1e-9)
                + 1
            )
            block = _QueryBlock(
                rows["vec_id"].to_numpy(),
                vectors,
                np.minimum(bounds, _MAX_SCORE).astype(np.int64),
            )
            broadcast_block = share(spark, block)
            thresholds = _kth_scores(candidates, broadcast_block, block.bounds, k)
            _select_top_k(candidates, broadcast_block, thresholds, k).write.parquet(
                f"{output_dir}/block={block_id}"
            )
            broadcast_block.unpersist()
    return spark.read.parquet(output_dir).drop("block")
