"""Tests for ROC AUC, probability calibration and run reports."""

import numpy as np
import pandas as pd
import pytest

from lurewatch.operators import bounded, calibration, metrics
from lurewatch.plans import evaluation as jobs
from tests.support import assert_rows_equal, make_df, load, pairwise_auc, to_pandas


@pytest.fixture(scope="module")
def predictions() -> pd.DataFrame:
    """Return predictions for models with well-spread, tied, extreme, near-constant and perfectly separated scores."""
    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 1500)
    p1 = 1 / (1 + np.exp(-rng.normal(label - 0.5)))
    distributions = [p1, p1.round(1), p1**200, 0.4 + p1 * 1e-9, (label + p1) / 2]
    return pd.concat(
        pd.DataFrame({"model_id": i, "label": label, "p1": p})
        for i, p in enumerate(distributions)
    )


def test_exact_and_approximate_roc_auc(spark, many_tasks, predictions):
    expected = [
        (model_id, pairwise_auc(rows.label, rows.p1))
        for model_id, rows in predictions.groupby("model_id")
    ]
    scored_df = metrics.with_prediction(spark.createDataFrame(predictions))
    assert_rows_equal(
        metrics.evaluate(scored_df).select("model_id", "roc_auc"), expected
    )
    assert_rows_equal(
        metrics.estimate_roc_auc(scored_df).select("model_id", "roc_auc"),
        expected,
        0.002,
    )


def load_logged_scores(folder: str) -> pd.DataFrame:
    """Load deduplicated scores with a non-null probability, for models with at least one labelled score."""
    scores = (
        load(folder, "model_scores").to_pandas().drop_duplicates().dropna(subset="p1")
    )
    return scores.groupby("model_id").filter(lambda rows: rows.label.notna().any())


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_approximate_roc_auc_job(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = [
        (
            model_id,
            sum(r.label == 1),
            sum(r.label == 0),
            pairwise_auc(r.label, r.p1) if r.label.nunique() > 1 else 0.0,
        )
        for model_id, r in load_logged_scores(folder).dropna().groupby("model_id")
    ]
    assert_rows_equal(jobs.approx_roc_auc(spark, folder), expected, 0.002)


def reference_isotonic_fit(rows: pd.DataFrame) -> np.ndarray:
    """Fit isotonic regression as the max over interval starts of the min over interval ends of the mean label."""
    points = rows.dropna(subset="label").groupby("p1").label.agg(["sum", "count"])
    sums, counts = (np.append(0, points[name].cumsum()) for name in ("sum", "count"))
    fit = np.zeros(len(points))
    for start in range(len(points)):
        means = (sums[start + 1 :] - sums[start]) / (
            counts[start + 1 :] - counts[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return np.interp(rows.p1, points.index, fit)


def assert_isotonic(result: pd.DataFrame) -> None:
    for _, rows in result.groupby("model_id"):
        np.testing.assert_allclose(
            rows.calibrated, reference_isotonic_fit(rows), atol=1e-9
        )


def assert_best_sigmoid(result: pd.DataFrame) -> None:
    """Assert that each fit is a sigmoid with zero loss gradient, which is optimal because the loss is convex."""
    for _, rows in result.groupby("model_id"):
        x = (rows.p1 - rows.p1.mean()) / (np.ptp(rows.p1) or 1)
        design = np.column_stack([x, np.ones(len(x))])
        log_odds = np.log(rows.calibrated / (1 - rows.calibrated))
        # Exclude probabilities near 1, where double precision is too coarse to recover the log-odds.
        coefficients = np.linalg.lstsq(design[log_odds < 15], log_odds[log_odds < 15])[
            0
        ]
        np.testing.assert_allclose(
            1 / (1 + np.exp(-design @ coefficients)), rows.calibrated, rtol=1e-6
        )
        n_positive = sum(rows.label == 1)
        n_negative = sum(rows.label == 0)
        target = rows.label.map(
            {1: (n_positive + 1) / (n_positive + 2), 0: 1 / (n_negative + 2)}
        )
        np.testing.assert_allclose(
            (rows.calibrated - target).fillna(0) @ design / len(rows), 0, atol=1e-8
        )


def test_calibration_across_many_partitions(spark, many_tasks, predictions):
    scores = spark.createDataFrame(predictions)
    isotonic = to_pandas(
        calibration.apply_isotonic(scores, calibration.fit_isotonic(scores)), "p1"
    )
    sigmoid = to_pandas(
        calibration.apply_sigmoid(scores, calibration.fit_sigmoid(scores)), "p1"
    )
    assert len(isotonic) == len(sigmoid) == len(predictions)
    assert_isotonic(isotonic)
    assert_best_sigmoid(sigmoid)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
@pytest.mark.parametrize(
    "job, check",
    [
        (jobs.isotonic_calibration, assert_isotonic),
        (jobs.sigmoid_calibration, assert_best_sigmoid),
    ],
)
def test_calibration_jobs(spark, request, tables, job, check):
    folder = request.getfixturevalue(tables)
    scores = load_logged_scores(folder)
    result = to_pandas(job(spark, folder), "model_id")
    assert len(result) == len(scores) == len(scores.merge(result))
    check(scores.merge(result))


@pytest.mark.parametrize("broadcast_bytes", [0, bounded.MAX_BROADCAST_BYTES])
def test_isotonic_interpolates_linearly_and_clips_out_of_range_scores(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", broadcast_bytes)
    steps = calibration.fit_isotonic(
        make_df(spark, model_id=[1, 1], label=[0, 1], p1=[0.2, 0.6])
    )
    test_df = make_df(spark, model_id=[1, 1, 1, 2], p1=[0.0, 0.3, 1.0, 0.5])
    assert_rows_equal(
        calibration.apply_isotonic(test_df, steps),
        [(1, 0.0, 0.0), (1, 0.3, 0.25), (1, 1.0, 1.0)],
    )


def test_run_report_includes_results_and_errors(spark, small_dir, tmp_path):
    jobs.run_report(spark, small_dir, str(tmp_path))
    text = "".join(part.read_text() for part in (tmp_path / "report").glob("*/part-*"))
    for model in load(small_dir, "saved_models").to_pylist():
        assert (model["error_text"] or f"{model['training_seconds']:.2f} s") in text
