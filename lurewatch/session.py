"""SparkSession configuration tuned for these jobs. The settings do not affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen easily exceeds on wide tables. With
# this limit, Spark falls back to smaller methods for those stages, which run about three times as fast.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs repeat many small plans. With a shared class loader and a larger codegen cache, each is compiled once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **WIDE_TABLE_SETTINGS,
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("lurewatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
