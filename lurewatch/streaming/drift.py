"""Streaming drift monitoring for page scans."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from lurewatch.inputs import BASELINE_END, split_by_date
from lurewatch.operators.drift import (
    DRIFT_STATE_SCHEMA,
    count_feature_values,
    update_drift_state,
)
from lurewatch.plans.drift import store_baseline
from lurewatch.sources.drift_store import DriftStore
from lurewatch.sources.storage import cached, resolve_output_dir
from lurewatch.sources.tables import MEASURES, read_table, stream_table
from lurewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from lurewatch.streaming.sinks import AppendTable, MergeTable, keep_latest_by

_COUNTS_SCHEMA = "period date, feature string, value double, n bigint"


def drift_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    baseline_end: datetime.date = BASELINE_END,
) -> DataFrame:
    """Incrementally update the monthly drift metrics and ``drifted`` alerts in the ``figures`` table.

    Each micro-batch increments its months' bin counts. A scan that extends a month's value range shifts every bin,
    so value counts are also stored in ``counts`` and reread for only that month and feature. The stream uses the
    baseline in the output directory, creating it first if it is missing.
    """
    job_dir = resolve_output_dir(spark, "drift_monitor_stream", output_dir)
    store = DriftStore(spark, job_dir)
    if not store.has_baseline():
        store_baseline(
            store,
            split_by_date(read_table(spark, data_dir, "page_scans"), baseline_end)[0],
        )
    baseline = store.baseline()
    counts = AppendTable(spark, f"{job_dir}/counts", _COUNTS_SCHEMA)
    metrics = MergeTable(
        spark,
        f"{job_dir}/figures",
        DRIFT_STATE_SCHEMA,
        keep_latest_by("period", "feature"),
    )

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        with cached(count_feature_values(batch_df, MEASURES, "period")) as delta_df:
            counts.append(delta_df, batch_id, ["period"])
            updated_df = update_drift_state(
                baseline,
                metrics.read(batch_id),
                delta_df,
                lambda: counts.read(batch_id),
            )
            metrics.upsert(updated_df, batch_id)

    _, scans_df = split_by_date(
        stream_table(spark, data_dir, "page_scans", pace.files_per_batch), baseline_end
    )
    run_stream(scans_df, update_metrics, job_dir, pace)
    return metrics.read().selectExpr(
        "period AS month_start", "feature", "n_values", "kl", "psi", "drifted"
    )
