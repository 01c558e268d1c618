"""Run pairwise comparisons within hash buckets, with bounded task sizes and without materialising the pairs.

A bucket of up to ``block_rows`` rows is one *tile*. A larger bucket is split into blocks of about that size, with
one tile per block and one per pair of blocks. Tiles are distributed across the cluster, and any two rows of a bucket
are compared in exactly one tile regardless of skew. Rows already known to be similar are placed in separate blocks
and are not compared with each other.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lurewatch.llm.arrays import run_offsets
from lurewatch.operators.lookups import LookupTable
from lurewatch.session import get_shuffle_partitions

# A row's side in its tile: within a single-block tile, or in the first or second block of a two-block tile.
_WITHIN, _FIRST, _SECOND = range(3)


@dataclass(frozen=True)
class Tiles:
    """A batch of complete tiles. In tile t, each row of ``left[t]`` is compared with the later rows of ``right[t]``."""

    rows: pa.RecordBatch
    left: np.ndarray  # [start, end) row range per tile
    right: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, offsets: np.ndarray) -> "Tiles":
        sides = rows["side"].to_numpy()
        starts = offsets[:-1]
        ends = offsets[1:]
        first_counts, second_counts = (
            np.add.reduceat(sides == side, starts) for side in (_FIRST, _SECOND)
        )
        left = np.column_stack([starts, ends - second_counts])
        right = np.column_stack([starts + first_counts, ends])
        has_pairs = ends - starts > np.maximum(
            1, np.maximum(first_counts, second_counts)
        )
        return cls(rows, left[has_pairs], right[has_pairs])

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the left and right row indices of each tile."""
        return (
            (np.arange(*left), np.arange(*right))
            for left, right in zip(self.left, self.right)
        )


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[Tiles]:
    """Regroup sorted batches so that no tile crosses a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[:-1]
        pending = [rows.slice(offsets[-1])]
        if offsets[-1]:
            yield Tiles.of(rows.slice(0, offsets[-1]), offsets)
    for rows in pending:
        yield Tiles.of(rows, np.array([0, len(rows)]))


def _plan_tile_layouts(
    members: DataFrame, clique: Column, block_rows: int
) -> DataFrame:
    """Return each oversized bucket's ``main_clique``, total ``blocks``, and ``outer_blocks`` for its remaining rows."""
    clique_sizes = members.groupBy("bucket", clique.alias("clique")).agg(
        count("*").alias("n")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("n", "clique")))
    bucket_stats = clique_sizes.groupBy("bucket").agg(
        F.sum("n").alias("n"), largest_clique.alias("main")
    )
    return bucket_stats.filter(col("n") > block_rows).selectExpr(
        "bucket",
        "main.clique AS main_clique",
        f"ceil((n - coalesce(main.n, 0)) / {block_rows}) AS outer_blocks",
        f"outer_blocks + ceil(coalesce(main.n, 0) / {block_rows}) AS blocks",
    )


def _tiled(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each member once per ``tile`` it belongs to, and add its ``side``."""
    clique = col("clique") if "clique" in members.columns else lit(None).cast("long")
    with_layout = LookupTable(
        _plan_tile_layouts(members, clique, block_rows), ["bucket"]
    ).attach(members, col("node"))
    num_blocks, num_outer = (
        coalesce(name, lit(1)) for name in ("blocks", "outer_blocks")
    )
    in_main_clique = clique == col("main_clique")
    node_hash = xxhash64("node")
    block = when(
        in_main_clique, num_outer + pmod(node_hash, num_blocks - num_outer)
    ).otherwise(pmod(node_hash, num_outer))
    num_tiles = when(in_main_clique, num_outer).otherwise(num_blocks)
    other_block = col("other_block")
    return with_layout.withColumn(
        "other_block", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
    ).select(
        *members.columns,
        (least(block, other_block) * num_blocks + greatest(block, other_block)).alias(
            "tile"
        ),
        when(block < other_block, _FIRST)
        .when(block > other_block, _SECOND)
        .otherwise(_WITHIN)
        .alias("side"),
    )


def map_tiles(
    members: DataFrame,
    compare: Callable[[Tiles], Iterable[pa.RecordBatch]],
    schema: str,
    block_rows: int,
) -> DataFrame:
    """Apply ``compare`` to all tiles of ``members``, which needs ``bucket`` and ``node`` columns and is read twice.

    Other columns are passed through. If there is a ``clique`` column, pairs within the same clique may be skipped.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tiles in _rebatch_by_tile(batches):
            yield from compare(tiles)

    # Fix the partition count to prevent AQE coalescing: tiles are more expensive than their byte size suggests.
    shuffled = _tiled(members, block_rows).repartition(
        get_shuffle_partitions(members.sparkSession), "bucket", "tile"
    )
    return shuffled.sortWithinPartitions("bucket", "tile", "side").mapInArrow(
        compare_partition, schema
    )
