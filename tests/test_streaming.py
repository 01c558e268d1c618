"""Tests that streaming results are independent of micro-batch boundaries, input order and restarts."""

import time
from collections import Counter
from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lurewatch.concurrency import job_pool
from lurewatch.plans.drift import drift_monitor_job
from lurewatch.sources.storage import current_version, load_table
from lurewatch.streaming import drift, feedback, requests, sinks, uploads
from lurewatch.streaming.runner import Pace
from tests.support import (
    add_file,
    assert_matches_definition,
    assert_rows_equal,
    make_df,
    load,
    pairwise_auc,
    to_pandas,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
EVERY_SECOND = Pace(interval="1 second")


def split_into_random_thirds(table):
    return [
        table.take(indices)
        for indices in np.array_split(
            np.random.default_rng(0).permutation(table.num_rows), 3
        )
    ]


def run_with_batch_failure(job, spark, tmp_path, monkeypatch, table_name: str, table):
    """Run a stream on one file, then two more; fail the second batch once after it writes output, then restart."""
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    first_part, *remaining_parts = split_into_random_thirds(table)
    add_file(input_dir, table_name, first_part)
    job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    for part in remaining_parts:
        add_file(input_dir, table_name, part)

    def fail_after(write):
        def wrapper(*args):
            write(*args)
            raise OSError("lost power")

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost power"
    ):
        patch.setattr(sinks.AppendTable, "append", fail_after(sinks.AppendTable.append))
        patch.setattr(sinks.MergeTable, "upsert", fail_after(sinks.MergeTable.upsert))
        job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)
    return job(spark, str(input_dir), output_dir, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize(
    "job, name",
    [
        (feedback.append_feedback_stream, "feedback_log"),
        (feedback.daily_detections_stream, "feedback_log"),
        (feedback.feedback_quality_stream, "feedback_log"),
        (uploads.store_uploads_stream, "upload_files"),
        (requests.threat_table_stream, "threat_lookups"),
        (requests.score_url_requests_stream, "url_requests"),
    ],
)
def test_stream_recovers_from_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch, job, name
):
    if name == "url_requests":
        add_file(tmp_path / "in", "threat_lookups", load(awkward_dir, "threat_lookups"))
    result_df = run_with_batch_failure(
        job, spark, tmp_path, monkeypatch, name, load(awkward_dir, name)
    )
    assert_matches_definition(result_df, awkward_dir, job.__name__)


def test_clean_uploads_stream_recovers_from_batch_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = uploads.clean_uploads_stream
    files = load(awkward_dir, "upload_files")
    assert_rows_equal(
        run_with_batch_failure(
            job, spark, tmp_path, monkeypatch, "upload_files", files
        ),
        job(spark, awkward_dir),
    )


def test_late_arriving_scans_update_monthly_drift(
    spark, small_dir, tmp_path, monkeypatch
):
    scans = load(small_dir, "page_scans")
    is_baseline = pc.field("scanned_at") < datetime(2025, 3, 1)
    add_file(tmp_path / "in", "page_scans", scans.filter(is_baseline))
    new_rows = scans.filter(~is_baseline)
    result_df = run_with_batch_failure(
        drift.drift_monitor_stream, spark, tmp_path, monkeypatch, "page_scans", new_rows
    )
    assert_matches_definition(result_df, small_dir, "drift_monitor_stream")


def test_scoring_stream_reuses_model_across_restarts(
    spark, data_dir, tmp_path, monkeypatch
):
    for name in ("labelled_urls", "threat_lookups"):
        add_file(tmp_path / "in", name, load(data_dir, name))
    fit_calls = []
    fit_scorer = requests.fit_scorer
    url_requests = load(data_dir, "url_requests")
    monkeypatch.setattr(
        requests, "fit_scorer", lambda *args: fit_calls.append(1) or fit_scorer(*args)
    )
    job = requests.url_model_scoring_stream
    result_df = run_with_batch_failure(
        job, spark, tmp_path, monkeypatch, "url_requests", url_requests
    )

    requests_pdf = (
        url_requests.filter(pc.field("url") != "")
        .to_pandas()
        .drop_duplicates("request_id")
    )
    scores_pdf = to_pandas(result_df, "request_id").merge(
        requests_pdf, validate="one_to_one"
    )
    assert (
        len(fit_calls) == 1
        and len(scores_pdf) == len(requests_pdf) == result_df.count()
    )
    assert scores_pdf.groupby("url").p1.nunique().max() == 1
    labelled_pdf = scores_pdf.dropna(subset="known_threat").drop_duplicates("url")
    assert pairwise_auc(labelled_pdf.known_threat, labelled_pdf.p1) >= 0.7
    assert load_table(spark, f"{tmp_path}/out/held_out").first().roc_auc > 0.8


def run_with_incremental_input(
    job, spark, tmp_path, table_name: str, write_input: Callable[[int], None]
):
    """Start a stream on an initial input batch, then write a second batch while it is running."""

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while not current_version(
            spark, f"{tmp_path}/out/{table_name}/batch={batch_id}"
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    write_input(1)
    with job_pool(spark, 1) as submit:
        future = submit(job, spark, f"{tmp_path}/in", f"{tmp_path}/out", EVERY_SECOND)
        try:
            wait_for_batch(0)
            write_input(2)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    return future.result()


def test_processing_time_trigger_ingests_new_files(spark, tmp_path):
    def write_input(line_no: int) -> None:
        add_file(
            tmp_path / "in",
            "feedback_log",
            [{"line_no": line_no, "logged_at": "2025-01-01", "prediction": "1"}],
        )

    counts = run_with_incremental_input(
        feedback.daily_detections_stream, spark, tmp_path, "daily_counts", write_input
    )
    assert_rows_equal(counts.drop("log_day"), [(2, 2)])


def test_running_stream_picks_up_new_threat_lookups(spark, tmp_path):
    def write_input(n: int) -> None:
        response = {
            "checked_at": datetime(2025, 1, n),
            "http_status": 200,
            "in_database": True,
            "valid": n > 1,
        }
        add_file(tmp_path / "in", "threat_lookups", [{"url": "a.example", **response}])
        add_file(
            tmp_path / "in", "url_requests", [{"url": "a.example", "request_id": n}]
        )

    scores = run_with_incremental_input(
        requests.score_url_requests_stream, spark, tmp_path, "without_url", write_input
    )
    assert_rows_equal(
        scores.select("request_id", "known_threat"), [(1, False), (2, True)]
    )


def test_historical_value_counts_are_read_only_when_range_widens(
    spark, tmp_path, monkeypatch
):
    calls = []
    read = sinks.AppendTable.read
    input_dir = tmp_path / "in"
    monkeypatch.setattr(
        sinks.AppendTable,
        "read",
        lambda table, before: calls.append(before) or read(table, before),
    )
    add_file(
        input_dir,
        "page_scans",
        ({"scanned_at": datetime(2025, 1, 1), "numdots": n} for n in range(30)),
    )
    for values in ([0, 5, 20], [5, 7, 20], [3, 41]):
        add_file(
            input_dir,
            "page_scans",
            ({"scanned_at": datetime(2025, 4, 1), "numdots": n} for n in values),
        )
        metrics_df = drift.drift_monitor_stream(
            spark, str(input_dir), f"{tmp_path}/out"
        )
    assert calls == [2]
    assert_rows_equal(
        metrics_df.drop("n_values"),
        drift_monitor_job(spark, str(input_dir)).drop("alert"),
    )


def test_append_table_reads_committed_batches_without_per_batch_version_lookup(
    spark, tmp_path, monkeypatch
):
    table = sinks.AppendTable(spark, f"{tmp_path}/my log", "n bigint")
    (tmp_path / "my log/batch=1/version=1").mkdir(parents=True)
    for batch_id in range(3):
        table.append(make_df(spark, 1, n=[batch_id]), batch_id)
    (tmp_path / "my log/batch=3/version=1").mkdir(parents=True)
    monkeypatch.setattr(sinks, "current_version", None)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


def test_merge_table_applies_each_batch_exactly_once(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = sinks.MergeTable(spark, str(tmp_path), "key bigint, n bigint", sum_by_key)
    totals = Counter()
    assert table.read().isEmpty()
    for batch_id in range(13):
        totals.update({batch_id % 3: 2**batch_id})
        table.upsert(make_df(spark, 1, key=[batch_id % 3], n=[2**batch_id]), batch_id)
        assert_rows_equal(table.read(), totals.items())
    (tmp_path / "batch=13").mkdir()
    assert_rows_equal(table.read(), totals.items())
