"""Increase parallelism for tables that have too few input splits to use all cores."""

import math
from urllib.parse import unquote

from pyspark.sql import DataFrame

from lurewatch.sources.files import count_row_groups, get_size_bytes

# Minimum on-disk bytes per task for expensive work (parsing, scoring, explaining) and cheap work (statistics).
EXPENSIVE_ROWS_PER_TASK = 16 * 2**10
CHEAP_ROWS_PER_TASK = 2**20

_TEXT_SPLIT_BYTES = 4 * 2**20


def spread(scan: DataFrame, bytes_per_task: int = EXPENSIVE_ROWS_PER_TASK) -> DataFrame:
    """Repartition a file scan if doing so more than doubles its task count.

    A Parquet row group is read by a single task, regardless of downstream cost. A table with about as
    many files, row groups or text splits as there are cores is returned unchanged, without a shuffle.
    """
    spark = scan.sparkSession
    files = scan.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    if 2 * len(files) >= num_cores:
        return scan
    file_sizes = {file: get_size_bytes(spark, file) for file in map(unquote, files)}
    num_splits = sum(
        (
            count_row_groups(spark, file)
            if file.endswith(".parquet")
            else math.ceil(size / _TEXT_SPLIT_BYTES)
        )
        for file, size in file_sizes.items()
    )
    num_partitions = min(num_cores, sum(file_sizes.values()) // bytes_per_task)
    return scan.repartition(num_partitions) if num_partitions > 2 * num_splits else scan


def estimate_task_count(df: DataFrame) -> int:
    """Return the task count for expensive work on a checkpoint or micro-batch, at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )
