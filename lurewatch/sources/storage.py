"""Shared storage for results and intermediate tables.

Nothing is stored on executor-local disk, so losing an executor only affects its running tasks.

Data is never deleted. A table is replaced by writing its next ``version=<n>`` directory, and readers
use the latest committed version. If a job fails mid-write, the previous version remains current. Cleanup
of old versions is left to the storage system's retention policy.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lurewatch.sources.files import exists, glob_paths, list_partition_values, touch

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SUCCESS_MARKER = "_SUCCESS"
# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lurewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _make_unique_path(spark: SparkSession, name: str) -> str:
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    resolved_dir = output_dir or _make_unique_path(spark, job_name)
    log.info("%s writes to %s", job_name, resolved_dir)
    return resolved_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return the checkpointed DataFrame."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint``, this allows column pruning on wide tables."""
    return _write_and_reload(df, _make_unique_path(df.sparkSession, name))


def stage_in_buckets(df: DataFrame, name: str, key: str, num_buckets: int) -> DataFrame:
    """Stage ``df`` bucketed by ``key``, so that a join on that key shuffles only the other side."""
    spark = df.sparkSession
    table_name = f"staged_{uuid.uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=_make_unique_path(spark, name)
    )
    bucketed_df = spark.table(table_name)
    # The table is external, so dropping it removes the catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the next version directory of ``path`` and commit it if the ``with`` block succeeds."""
    version_dir = f"{path}/version={max(list_partition_values(spark, path, 'version'), default=0) + 1}"
    yield version_dir
    touch(spark, f"{version_dir}/{_SUCCESS_MARKER}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest committed version of ``path``, or None if there is none."""
    version_dirs = (
        f"{path}/version={version}"
        for version in list_partition_values(spark, path, "version")
    )
    return next(
        (
            directory
            for directory in version_dirs
            if exists(spark, f"{directory}/{_SUCCESS_MARKER}")
        ),
        None,
    )


def list_committed_versions(spark: SparkSession, pattern: str) -> list[str]:
    """List the committed version directories of all tables that match a glob pattern."""
    return [
        marker.rpartition("/")[0]
        for marker in glob_paths(spark, f"{pattern}/version=*/{_SUCCESS_MARKER}")
    ]


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new version of the Parquet table at ``path`` and return the reloaded DataFrame."""
    with new_version(df.sparkSession, path) as version_dir:
        return _write_and_reload(df, version_dir, partition_by)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of the table at ``path``."""
    if (version_dir := current_version(spark, path)) is None:
        raise FileNotFoundError(f"No table at {path}")
    return spark.read.parquet(version_dir)


def replace_text(text_df: DataFrame, path: str) -> None:
    """Write a DataFrame with one string column as a new version of the plain-text report at ``path``."""
    with new_version(text_df.sparkSession, path) as version_dir:
        text_df.write.text(version_dir)
