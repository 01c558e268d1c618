"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from lurewatch.sources.storage import checkpoint


def with_preceding_sum(
    df: DataFrame, group_cols: Sequence[str], order_col: str, weight: Column
) -> DataFrame:
    """Add ``below``, the sum of ``weight`` over all preceding rows in the group (an exclusive prefix sum).

    Rows must be unique on ``group_cols`` and ``order_col``, so aggregate ties first. A plain window would
    sort each group in a single task. Instead, rows are range-partitioned; each partition is summed
    independently and offset by the totals of the preceding partitions. Partition bounds come from a
    random sample, so the partitioned data is checkpointed to keep both sides of the join consistent.
    """
    ranged_df = checkpoint(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]

    def preceding_sum(
        value: Column, partition_cols: Sequence[str], order_by: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(value).over(window) - value

    totals_df = ranged_df.groupBy(*keys).agg(F.sum(weight).alias("_total"))
    offsets_df = totals_df.select(
        *keys, preceding_sum(col("_total"), group_cols, "_range").alias("_offset")
    )
    local_sums_df = ranged_df.withColumn(
        "below", preceding_sum(weight, keys, order_col)
    )
    return local_sums_df.join(offsets_df, keys).select(
        *df.columns, (col("below") + col("_offset")).alias("below")
    )
