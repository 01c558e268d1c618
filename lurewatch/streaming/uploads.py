"""Streaming jobs for user-uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.operators import upload_values, uploads, workspaces
from lurewatch.sources.csv_text import parse_csv_column
from lurewatch.sources.parallelism import estimate_task_count
from lurewatch.sources.storage import cached, resolve_output_dir
from lurewatch.sources.tables import stream_table
from lurewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from lurewatch.streaming.sinks import AppendTable, MergeTable


def store_uploads_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest upload for each path into ``files``, ignoring older uploads that arrive late."""
    job_dir = resolve_output_dir(spark, "store_uploads_stream", output_dir)
    uploads_df = stream_table(
        spark, data_dir, "upload_files", pace.files_per_batch
    ).selectExpr(
        *workspaces.PATH,
        "upload_id",
        "uploaded_at",
        "coalesce(octet_length(csv_text), 0L) AS n_bytes",
        "csv_text",
    )
    table = MergeTable(
        spark, f"{job_dir}/files", uploads_df.schema, workspaces.latest_versions
    )
    run_stream(
        uploads_df,
        lambda batch_df, batch_id: table.upsert(table.merge(batch_df), batch_id),
        job_dir,
        pace,
    )
    return table.read()


def clean_uploads_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Parse, cast and median-impute each incoming file, and return a summary of every cleaned column.

    Appends each column with its ``values`` to ``cleaned``, and files that fail to parse to ``unreadable``.
    """
    job_dir = resolve_output_dir(spark, "clean_uploads_stream", output_dir)
    uploads_df = stream_table(spark, data_dir, "upload_files", pace.files_per_batch)
    template_df = parse_csv_column(uploads_df)
    cleaned_table = AppendTable(
        spark,
        f"{job_dir}/cleaned",
        upload_values.impute_numeric_columns(template_df).schema,
    )
    unreadable_table = AppendTable(
        spark, f"{job_dir}/unreadable", uploads.filter_failed_files(template_df).schema
    )

    def clean_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Repartition to balance the load: parsing is far more expensive than the shuffle.
        with cached(
            parse_csv_column(batch_df.repartition(estimate_task_count(batch_df)))
        ) as parsed_df:
            cleaned_table.append(
                upload_values.impute_numeric_columns(parsed_df), batch_id
            )
            unreadable_table.append(uploads.filter_failed_files(parsed_df), batch_id)

    run_stream(uploads_df, clean_batch, job_dir, pace)
    return cleaned_table.read().drop("values")
