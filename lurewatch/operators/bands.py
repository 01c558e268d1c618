"""Discretize features into ordered bands and build pairwise contingency tables.

A value equal to an edge gets that edge's odd band index; values between two edges share an even index.
A *cell* is a row (position_a, position_b, x, y, n): ``n`` rows fall in band ``x`` of one feature and in
band ``y`` of a later one.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurewatch.operators.batches import iter_matrix_chunks
from lurewatch.operators.pearson import PAIR_KEYS

CELL_COLUMNS = [*PAIR_KEYS, "x", "y", "n"]
CELL_SCHEMA = ", ".join(f"{name} int" for name in CELL_COLUMNS)


def band_numbers(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    n_edges_below = edges.searchsorted(values)
    return 2 * n_edges_below + (np.append(edges, np.nan)[n_edges_below] == values)


def count_cells(a: int, b: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the non-empty cells for two features' band indices, with one array row per entry of ``CELL_COLUMNS``."""
    n_y_bands = np.int64(y.max(initial=0)) + 1
    keys = x * n_y_bands + y
    if keys.max(initial=0) > len(keys):
        unique_keys, counts = np.unique(keys, return_counts=True)
    else:
        counts = np.bincount(keys)
        unique_keys = np.flatnonzero(counts)
        counts = counts[counts > 0]
    return np.stack(
        np.broadcast_arrays(a, b, *np.divmod(unique_keys, n_y_bands), counts),
        dtype=np.int32,
    )


def count_partial_cells(
    df: DataFrame, edges: Broadcast, only_on_edges: bool = False
) -> DataFrame:
    """Compute partial cell counts for all feature pairs in each chunk of ``select_matrix`` output."""

    def to_bands(matrix: np.ndarray) -> np.ndarray:
        dtype = np.min_scalar_type(2 * max(map(len, edges.value), default=0))
        return np.array(list(map(band_numbers, matrix, edges.value)), dtype)

    def count_partition_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bands in iter_matrix_chunks(batches, len(edges.value), to_bands):
            for a in range(len(bands) - 1):
                cells = np.hstack(
                    [
                        count_cells(a, b, bands[a], bands[b])
                        for b in range(a + 1, len(bands))
                    ]
                )
                batch = pa.record_batch(list(cells), names=CELL_COLUMNS)
                _, _, x, y, _ = cells
                yield batch.filter(x & y & 1 == 1) if only_on_edges else batch

    return df.mapInArrow(count_partition_cells, CELL_SCHEMA)


def merge_cell_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy(*PAIR_KEYS, "x", "y").agg(F.sum("n").alias("n"))
