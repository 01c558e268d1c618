"""Tests for drift metrics, persisted drift history and the dashboard."""

import datetime

import numpy as np
import pytest

from lurewatch.operators import drift
from lurewatch.plans import drift as jobs
from lurewatch.plans import serving
from lurewatch.sources.drift_store import DriftStore
from lurewatch.sources.storage import load_table
from tests.support import assert_rows_equal, make_df, load, to_pandas


def test_location_shift_is_detected_only_by_shared_range_kl_and_psi(spark):
    values = np.random.default_rng(0).poisson(20, 500)
    baseline = drift.count_feature_values(make_df(spark, x=values), ["x"])
    current_df = make_df(
        spark,
        x=np.append(values, values + 10),
        batch=["same"] * 500 + ["shifted"] * 500,
    )
    counts = drift.count_feature_values(current_df, ["x"], by="batch")
    divergences = to_pandas(drift.kl_divergences(baseline, counts), "period")
    metrics = to_pandas(
        drift.measure_drift(drift.describe_baseline(baseline), counts), "period"
    )
    np.testing.assert_allclose(
        [*divergences.kl, divergences.kl_shared[0], metrics.psi[0]], 0, atol=1e-12
    )
    assert divergences.kl_shared[1] > 1 and list(metrics.drifted) == [False, True]


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approximate_psi_is_consistent_with_reported_deciles(spark, request, tables):
    folder = request.getfixturevalue(tables)
    scans = load(folder, "page_scans").to_pandas().replace([np.inf, -np.inf], np.nan)
    months = scans.scanned_at.dt.to_period("M").dt.start_time
    rows = jobs.approx_psi_drift(spark, folder).collect()
    assert len(rows) == jobs.psi_drift(spark, folder).count()
    for row in rows:
        baseline = np.sort(scans[row.feature][months < "2025-03-01"].dropna())
        current = scans[row.feature][months == str(row.month_start)].dropna()
        lower, upper = (
            np.clip(np.arange(11) / 10 + error, 0, 1) * (len(baseline) - 1)
            for error in (-0.001, 0.001)
        )
        assert (baseline[np.floor(lower).astype(int)] <= row.deciles).all()
        assert (baseline[np.ceil(upper).astype(int)] >= row.deciles).all()
        edges = (
            np.unique(row.deciles) if baseline[0] < baseline[-1] else [baseline[0]] * 2
        )
        e, a = (
            np.maximum(np.histogram(sample, edges)[0] / len(sample), 1e-8)
            for sample in (baseline, current)
        )
        assert (row.n_values, row.psi) == pytest.approx(
            (len(current), sum((a - e) * np.log(a / e))), abs=1e-9
        )


def test_drift_monitor_is_idempotent(spark, small_dir, tmp_path):
    first_run = jobs.drift_monitor_job(spark, small_dir, str(tmp_path)).toArrow()
    second_run = jobs.drift_monitor_job(spark, small_dir, str(tmp_path))
    assert_rows_equal(second_run, first_run)
    alerts = load_table(spark, f"{tmp_path}/alerts").select("period", "feature")
    assert not alerts.isEmpty()
    assert_rows_equal(
        alerts, second_run.where("alert").select("month_start", "feature")
    )


def test_changing_baseline_excludes_stale_months_and_preserves_history(
    spark, small_dir, tmp_path
):
    baseline_end = datetime.date(2025, 5, 1)
    jobs.drift_monitor_job(spark, small_dir, str(tmp_path))
    result = jobs.drift_monitor_job(spark, small_dir, str(tmp_path), baseline_end)
    assert_rows_equal(
        result, jobs.drift_monitor_job(spark, small_dir, None, baseline_end)
    )
    months = (
        load_table(spark, f"{tmp_path}/history")
        .selectExpr("month(baseline_end)", "month(period)")
        .distinct()
    )
    assert_rows_equal(months, [(3, 3), (3, 4), (3, 5), (3, 6), (5, 5), (5, 6)])


def test_rolling_baseline_advances_to_latest_month_and_preserves_history(
    spark, small_dir, tmp_path
):
    history = jobs.rolling_baseline_drift(spark, small_dir, str(tmp_path)).toArrow()
    scans = load(small_dir, "page_scans").to_pandas()
    store = DriftStore(spark, str(tmp_path))
    n_latest = scans.urllength[scans.scanned_at >= "2025-06-01"].count()
    assert store.baseline().where("feature = 'urllength'").first().n_values == n_latest

    jobs.baseline_histograms(spark, small_dir, str(tmp_path))
    assert store.baseline().where("feature = 'urllength'").first().n_values != n_latest
    assert load_table(spark, f"{tmp_path}/history").count() == history.num_rows


def test_dashboard_shows_zeros_when_log_is_missing(spark, tmp_path):
    expected = [("detections", day, f"2030-01-0{day}", 0) for day in range(1, 8)]
    assert_rows_equal(
        serving.dashboard_stats(spark, str(tmp_path), datetime.date(2030, 1, 7)),
        expected,
    )


def test_requests_are_either_scored_or_quarantined(spark, awkward_dir, tmp_path):
    serving.score_url_requests(spark, awkward_dir, str(tmp_path))
    verdicts_df, quarantined_df = (
        load_table(spark, f"{tmp_path}/{name}") for name in ("verdicts", "without_url")
    )
    assert {"url", "entropy", "reasons"} <= set(
        verdicts_df.columns
    ) and quarantined_df.count() == 4
    assert verdicts_df.count() + 4 == len(
        load(awkward_dir, "url_requests")["request_id"].unique()
    )
