"""File utilities built on the Hadoop FileSystem API, so paths can be on HDFS or in an object store."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and return its fully qualified URI. Fails if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{path} already exists")
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written folder to its final path. Fails if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _get_status_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in a Hadoop FileStatus array, fetched from the JVM in one call rather than one per file."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    return (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _get_status_paths(spark, fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        path.rpartition("/")[2]
        for path in _get_status_paths(spark, fs.listStatus(hadoop_path))
    )


def list_partition_values(
    spark: SparkSession, folder: str, partition_column: str
) -> list[int]:
    """Return the integer values of the ``<partition_column>=<value>`` subfolders, in descending order."""
    entries = (entry.partition("=") for entry in list_names(spark, folder))
    return sorted(
        (int(value) for column, _, value in entries if column == partition_column),
        reverse=True,
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    _, hadoop_path = _resolve_hadoop_path(spark, parquet_file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return (
        reader.readFooter(spark._jsc.hadoopConfiguration(), hadoop_path)
        .getBlocks()
        .size()
    )
