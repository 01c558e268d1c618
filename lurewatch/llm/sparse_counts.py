"""Aggregate large sparse count arrays across tasks, using one Spark row per *block* of cells instead of per cell."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lurewatch.llm.arrays import run_offsets

BLOCK_SCHEMA = "block long, counts binary"

# Parallel arrays of cell indices and their counts.
Counts = tuple[np.ndarray, np.ndarray]

_CELLS_AT_ONCE = 2**20


def pack(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise counts with delta encoding, byte shuffling and zstd. Sorted cells have small, compressible deltas."""
    values = np.concatenate([np.diff(cells, prepend=0), counts], dtype="<i8")
    byte_planes = values.view(np.uint8).reshape(-1, 8).T.ravel()
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes) -> Counts:
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd"), np.uint8
    )
    deltas, counts = (
        np.stack(byte_planes.reshape(8, -1), axis=1).view("<i8").reshape(2, -1)
    )
    return deltas.cumsum(), counts


def _sum_counts(parts: list[Counts]) -> Counts:
    cells, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(cells)
    starts = run_offsets(cells[order])[:-1]
    return cells[order[starts]], np.add.reduceat(counts[order], starts)


def _buffer_counts(parts: Iterable[Counts]) -> Iterator[list[Counts]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= _CELLS_AT_ONCE:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def to_block_batches(
    parts: Iterable[Counts], block_fn: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Convert a task's counts to ``BLOCK_SCHEMA`` batches. Cell indices may be unsorted and contain duplicates."""
    for cells, counts in map(_sum_counts, _buffer_counts(parts)):
        blocks = block_fn(cells)
        order = np.argsort(
            blocks.astype(np.min_scalar_type(blocks.max())), kind="stable"
        )
        offsets = run_offsets(blocks[order])
        packed = [
            pack(cells[order[start:end]], counts[order[start:end]])
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch({"block": blocks[order[offsets[:-1]]], "counts": packed})


def map_block_sums(
    blocks: DataFrame, func: Callable[[int, Counts], dict], output_schema: str
) -> DataFrame:
    """Sum the counts in each block and apply ``func`` to the totals, producing rows of ``output_schema``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for block, block_rows in groupby(rows, itemgetter("block")):
            sums = np.zeros((2, 0), np.int64)
            for parts in _buffer_counts(unpack(row["counts"]) for row in block_rows):
                sums = _sum_counts([sums, *parts])
            yield pa.record_batch(func(block, sums))

    return (
        blocks.repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(aggregate_partition, output_schema)
    )
