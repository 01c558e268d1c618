"""Exactly-once Parquet sinks for micro-batches.

Each batch is written as a separate table in its own ``batch=<id>`` directory. A batch replayed after
a failure is skipped if it is already committed, and readers never see uncommitted batches.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from lurewatch.operators.bounded import create_local_df
from lurewatch.sources.files import literal_pattern, list_partition_values
from lurewatch.sources.storage import (
    list_committed_versions,
    current_version,
    new_version,
)


@dataclass(frozen=True)
class _BatchPartitionedTable:
    spark: SparkSession
    path: str
    schema: StructType | str

    def _write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        if current_version(self.spark, f"{self.path}/batch={batch_id}"):
            # A stateful query must still evaluate a replayed batch to update its state store.
            rows.write.format("noop").mode("append").save()
        else:
            with new_version(
                self.spark, f"{self.path}/batch={batch_id}"
            ) as version_dir:
                rows.write.parquet(version_dir, partitionBy=list(partition_by) or None)

    def _read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the committed batches in ``batch_ids`` (all by default), listing them with a single glob."""
        batch_glob = (
            "*" if batch_ids is None else "{" + ",".join(map(str, batch_ids)) + "}"
        )
        version_dirs = list_committed_versions(
            self.spark, f"{literal_pattern(self.path)}/batch={batch_glob}"
        )
        if not version_dirs:
            return create_local_df(self.spark, [], self.schema).withColumn(
                "batch", lit(0)
            )
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        reader = self.spark.read.schema(
            StructType([*schema, *StructType.fromDDL("batch int")])
        )
        df = reader.option("basePath", self.path).parquet(
            *map(literal_pattern, version_dirs)
        )
        return df.select(*schema.names, "batch")


class AppendTable(_BatchPartitionedTable):
    """An append-only table partitioned by batch ID."""

    def append(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        self._write(rows, batch_id, partition_by)

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Read all rows, or only those from batches earlier than ``before_batch_id``."""
        df = self._read()
        return (
            df if before_batch_id is None else df.filter(col("batch") < before_batch_id)
        ).drop("batch")


def _get_covering_batch_ids(end: int, start: int = 0) -> Iterator[int]:
    """Yield the IDs of the ``MergeTable`` partitions that together cover the batches in ``[start, end)``."""
    while end > start:
        yield end - 1
        end &= end - 1


@dataclass(frozen=True)
class MergeTable(_BatchPartitionedTable):
    """A merge-on-read table that supports upserts by key.

    ``merge`` reduces rows, which also carry their ``batch`` ID, to one row per key. To avoid rewriting the
    whole table for every batch, it is compacted incrementally: every second partition also includes the
    previous batch, every fourth the previous three, and so on. Each row is rewritten O(log n) times
    over n batches, and a read merges O(log n) partitions.
    """

    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        if ids_to_compact := list(
            _get_covering_batch_ids(batch_id, start=batch_id & (batch_id + 1))
        ):
            rows = self.merge(
                self._read(ids_to_compact).unionByName(
                    rows.withColumn("batch", lit(batch_id))
                )
            )
        self._write(rows.drop("batch"), batch_id)

    def _n_complete(self) -> int:
        batch_ids_desc = list_partition_values(self.spark, self.path, "batch")
        return next(
            (
                i + 1
                for i in batch_ids_desc
                if current_version(self.spark, f"{self.path}/batch={i}")
            ),
            0,
        )

    def read(self, before_batch_id: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot just before ``before_batch_id``."""
        batch_ids = list(
            _get_covering_batch_ids(
                self._n_complete() if before_batch_id is None else before_batch_id
            )
        )
        df = self._read(batch_ids)
        return (self.merge(df) if len(batch_ids) > 1 else df).drop("batch")


def keep_latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``MergeTable.merge`` function that keeps the row from the latest batch for each key."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [name for name in rows.columns if name not in keys]
        return (
            rows.groupBy(*keys)
            .agg(max_by(struct(*value_cols), "batch").alias("row"))
            .select(*keys, "row.*")
        )

    return merge
