"""Save and load a train/test split so that downstream jobs evaluate on the same rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.sources.storage import load_table, replace_table


def save_split(df: DataFrame, path: str) -> None:
    """Write ``df`` partitioned by its ``split`` column, replacing any previous split."""
    if df.isEmpty():
        # A partitioned write of an empty DataFrame produces no files, so there would be no schema to load.
        replace_table(df, path)
    else:
        replace_table(df, path, partition_by=["split"])


def load_split(
    spark: SparkSession, path: str, split_name: str | None = None
) -> DataFrame:
    """Load both partitions, or only ``split_name``. Raise ``FileNotFoundError`` if no split was saved."""
    df = load_table(spark, path)
    return df if split_name is None else df.filter(col("split") == split_name)
