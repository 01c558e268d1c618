"""Materialise intermediate tables with a low disk and memory footprint."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from lurewatch.sources import storage

LOW_FOOTPRINT_CONF = {
    # Shuffle files are no longer needed once a job has written its output.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: the JVM and Python each hold several off-heap copies of a text batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000k",
}


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    try:
        for setting in settings.items():
            spark.conf.set(*setting)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def low_footprint_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily apply ``LOW_FOOTPRINT_CONF``, restoring the session config on exit."""
    return _override_conf(spark, LOW_FOOTPRINT_CONF)


def bucketed_join_conf(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let bucketed tables join without a shuffle even if the bucket key is only one of the join keys."""
    return _override_conf(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Eagerly write ``df`` to Parquet in the shared directory and read it back."""
    with low_footprint_conf(df.sparkSession):
        return storage.stage(df, name)


def stage_bucketed(df: DataFrame, name: str, key: str, num_buckets: int) -> DataFrame:
    """Like ``stage``, but bucket the table by ``key`` so that joins on that key do not shuffle it."""
    with low_footprint_conf(df.sparkSession):
        return storage.stage_in_buckets(df, name, key, num_buckets)
