"""Tables that persist drift monitoring state between runs."""

import datetime
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lurewatch.sources.storage import (
    checkpoint,
    current_version,
    load_table,
    replace_table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DriftStore:
    """Storage for the baseline, drift metric history by ``period`` and current alerts, each updated independently."""

    spark: SparkSession
    folder: str

    def has_baseline(self) -> bool:
        return current_version(self.spark, f"{self.folder}/baseline") is not None

    def baseline(self) -> DataFrame:
        return load_table(self.spark, f"{self.folder}/baseline")

    def replace_baseline(self, baseline_df: DataFrame) -> DataFrame:
        return replace_table(baseline_df, f"{self.folder}/baseline")

    def record(self, metrics_df: DataFrame, baseline_column: str) -> DataFrame:
        """Upsert drift metrics into the history and return them. ``baseline_column`` identifies the baseline used.

        Existing rows with the same period and baseline are replaced.
        """
        path = f"{self.folder}/history"
        join_keys = ["period", baseline_column]
        metrics_df = checkpoint(metrics_df)
        history_df = metrics_df.limit(0)
        if current_version(self.spark, path):
            history_df = history_df.unionByName(
                load_table(self.spark, path), allowMissingColumns=True
            )
        replace_table(
            metrics_df.unionByName(
                history_df.join(metrics_df, join_keys, "anti"), allowMissingColumns=True
            ),
            path,
        )
        return metrics_df

    def raise_alerts(self, metrics_df: DataFrame, period: datetime.date | None) -> None:
        """Overwrite the alerts table with the features that drifted in ``period``."""
        drifted_df = metrics_df.filter(col("drifted") & (col("period") == lit(period)))
        alerts_df = replace_table(drifted_df, f"{self.folder}/alerts")
        if drifted_features := sorted(
            feature for (feature,) in alerts_df.select("feature").collect()
        ):
            log.warning("Drift in %s: %s", period, ", ".join(drifted_features))
