"""Streaming jobs for user feedback.

The aggregations have no watermark because late feedback must still be counted. Their state is one row per day.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.operators.feedback import (
    count_daily_detections,
    validate_feedback,
    weekly_quality,
)
from lurewatch.sources.storage import resolve_output_dir
from lurewatch.sources.tables import stream_table
from lurewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from lurewatch.streaming.sinks import AppendTable, MergeTable, keep_latest_by


def append_feedback_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid feedback to ``log`` and invalid feedback, with a reason, to ``rejected``; return their union."""
    job_dir = resolve_output_dir(spark, "append_feedback_stream", output_dir)
    feedback_df = validate_feedback(
        stream_table(spark, data_dir, "feedback_log", pace.files_per_batch)
    )
    accepted_table = AppendTable(
        spark, f"{job_dir}/log", feedback_df.drop("reject_reason").schema
    )
    rejected_table = AppendTable(spark, f"{job_dir}/rejected", feedback_df.schema)
    is_valid = col("reject_reason").isNull()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_table.append(batch_df.filter(is_valid).drop("reject_reason"), batch_id)
        rejected_table.append(batch_df.filter(~is_valid), batch_id)

    run_stream(feedback_df, write_batch, job_dir, pace)
    combined_df = accepted_table.read().unionByName(
        rejected_table.read(), allowMissingColumns=True
    )
    return combined_df.select(
        *accepted_table.schema.names, is_valid.alias("accepted"), "reject_reason"
    )


def _upsert_daily_totals(
    df: DataFrame, date_col: str, job_dir: str, table_name: str, pace: Pace
) -> DataFrame:
    table = MergeTable(
        df.sparkSession, f"{job_dir}/{table_name}", df.schema, keep_latest_by(date_col)
    )
    run_stream(df, table.upsert, job_dir, pace, mode="update")
    return table.read()


def daily_detections_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert daily counts of feedback records and phishing verdicts into ``daily_counts``."""
    totals_df = count_daily_detections(
        stream_table(spark, data_dir, "feedback_log", pace.files_per_batch)
    )
    job_dir = resolve_output_dir(spark, "daily_detections_stream", output_dir)
    return _upsert_daily_totals(totals_df, "log_day", job_dir, "daily_counts", pace)


def feedback_quality_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the service's rolling seven-day accuracy, precision and recall into ``weekly_quality``."""
    metrics_df = weekly_quality(
        stream_table(spark, data_dir, "feedback_log", pace.files_per_batch)
    )
    job_dir = resolve_output_dir(spark, "feedback_quality_stream", output_dir)
    return _upsert_daily_totals(metrics_df, "end_day", job_dir, "weekly_quality", pace)
