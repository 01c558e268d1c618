"""Process numeric columns with NumPy on the executors, in batches of bounded size.

A *matrix* is a float array of shape (features, rows), with nulls represented as NaN.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from lurewatch.functions.expressions import quoted
from lurewatch.session import get_shuffle_partitions

CHUNK_BYTES = 8_000_000


def select_matrix(
    df: DataFrame, features: Sequence[str], passthrough: Sequence[str] = ()
) -> DataFrame:
    """Select the feature columns first, as ``to_matrix`` expects, followed by the ``passthrough`` columns.

    Only names that PySpark cannot pass to a task are aliased. The optimizer's work doubles with every
    aliased column that an upstream expression references, so aliasing them all could stall query planning.
    """
    columns = [
        quoted(f) + (f" AS _feature{i}" if "." in f or "`" in f else "")
        for i, f in enumerate(features)
    ]
    return df.selectExpr(*columns, *map(quoted, passthrough))


def to_matrix(batch: pa.RecordBatch | pa.Table, n_features: int) -> np.ndarray:
    """Convert the first ``n_features`` columns to a matrix."""
    matrix = np.empty((n_features, batch.num_rows))
    for values, column in zip(matrix, batch.columns):
        values[:] = column.to_numpy(zero_copy_only=False)
    return matrix


def iter_matrix_chunks(
    batches: Iterable[pa.RecordBatch],
    n_features: int,
    encode: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> Iterator[np.ndarray]:
    """Concatenate a task's batches into matrices of about ``CHUNK_BYTES`` to produce fewer partial aggregates.

    ``encode`` may shrink each batch's matrix first, so that more rows fit in a chunk.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(encode(to_matrix(batch, n_features)))
        buffered_bytes += buffer[-1].nbytes
        if buffered_bytes >= CHUNK_BYTES:
            chunk = np.hstack(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffered_bytes:
        yield np.hstack(buffer)


def map_matrix(
    df: DataFrame,
    passthrough: Sequence[str],
    features: Sequence[str],
    func: Callable[[np.ndarray], Iterable[np.ndarray]],
    outputs: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each batch's matrix and return ``passthrough`` plus the resulting double ``outputs``."""
    n_features = len(features)
    names = [*passthrough, *outputs]

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [
                    *batch.select(passthrough).columns,
                    *func(to_matrix(batch, n_features)),
                ],
                names=names,
            )

    schema = StructType(
        [
            *(df.schema[name] for name in passthrough),
            *(StructField(o, DoubleType()) for o in outputs),
        ]
    )
    return select_matrix(df, features, passthrough).mapInArrow(
        transform_batches, schema
    )


def apply_to_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group with ``applyInArrow``. The caller must bound the group size.

    The partition count is fixed because these groups are compute-heavy relative to their size, and
    adaptive query execution would coalesce them into a few tasks. A single key must be a sequential group ID,
    which is used to assign the groups to partitions round-robin.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = (
        df.repartitionById(n_partitions, *keys)
        if len(keys) == 1
        else df.repartition(n_partitions, *keys)
    )
    return partitioned_df.groupBy(*keys).applyInArrow(func, schema)
