"""An incrementally refreshed threat lookup table, pre-partitioned so that joins shuffle only the request batch."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lurewatch.operators import verdicts
from lurewatch.session import get_shuffle_partitions
from lurewatch.sources.files import literal_pattern
from lurewatch.sources.storage import checkpoint
from lurewatch.sources.tables import read_table


class ThreatTable:
    """Caches ``threat_status``, partitioned and sorted by URL. Lost partitions are recovered from a checkpoint."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark, self._data_dir = spark, data_dir
        self._files, self._status = set(), None

    def current(self) -> DataFrame:
        """Return the latest threat status across all existing lookup files, reading only the new ones."""
        lookups_df = read_table(self._spark, self._data_dir, "threat_lookups")
        files = set(lookups_df.inputFiles())
        if self._status is None or not files >= self._files:
            self._hold(verdicts.parse_threat_responses(lookups_df), files)
        elif new_files := files - self._files:
            df = self._spark.read.schema(lookups_df.schema).parquet(
                *(literal_pattern(unquote(f)) for f in new_files)
            )
            self._hold(self._status.union(verdicts.parse_threat_responses(df)), files)
        return self._status

    def _hold(self, df: DataFrame, files: set[str]) -> None:
        latest_df = checkpoint(verdicts.latest_answers(df)).repartition(
            get_shuffle_partitions(self._spark), "url"
        )
        self.close()
        self._files, self._status = (
            files,
            latest_df.sortWithinPartitions("url").persist(),
        )
        # The planner uses a cached table's partitioning only after the cache is materialized.
        self._status.count()

    def close(self) -> None:
        if self._status is not None:
            self._status.unpersist()
