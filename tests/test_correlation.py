import logging

import numpy as np
import pandas as pd
import pytest

from lurewatch.operators import kendall, spearman
from lurewatch.operators.cleaning import has_nonzero_feature
from lurewatch.operators.correlation import flag_redundant_features
from lurewatch.operators.pearson import pearson
from lurewatch.plans import correlation as jobs
from lurewatch.sources.storage import load_table
from lurewatch.sources.tables import CHECKS, MEASURES, read_table
from tests.support import assert_rows_equal, make_df, load, impute_median

PAIR_COLUMNS = ["feature_a", "feature_b", "correlation"]


def tau_b(pdf: pd.DataFrame) -> pd.DataFrame:
    """Compute the Kendall tau-b matrix by brute force over all row pairs."""
    first, second = np.triu_indices(len(pdf), 1)
    signs = np.sign(pdf.to_numpy(float)[first] - pdf.to_numpy(float)[second])
    scores = pd.DataFrame(signs.T @ signs, pdf.columns, pdf.columns)
    return scores / np.sqrt(np.outer(np.diag(scores), np.diag(scores)))


def flatten_upper_triangle(matrix: pd.DataFrame, offset: int = 0) -> list[tuple]:
    names = matrix.columns
    cells = zip(*np.triu_indices(len(matrix), offset))
    return [
        (
            names[a],
            names[b],
            None if np.isnan(matrix.iat[a, b]) else float(matrix.iat[a, b]),
        )
        for a, b in cells
    ]


def make_mixed_table(n: int) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    x = rng.normal(size=n)
    return pd.DataFrame(
        {
            "x": x,
            "flag": (x + rng.normal(size=n) > 0).astype(int),
            "against.x": -(x**3) + rng.normal(size=n),
            "constant": 0.1,
            "mostly_zero": np.maximum(x + rng.normal(size=n) - 1, 0),
            "rare": (x > np.sort(x)[-3]).astype(int),
            "counts": rng.poisson(np.exp(x + 3)),
        }
    )


def test_pearson_uses_pairwise_finite_rows(spark):
    pdf = make_mixed_table(900).assign(far=lambda t: t.x + 1e6, nothing=np.nan)
    pdf.loc[::2, "x"], pdf.loc[1::2, "counts"], pdf.loc[::7, "against.x"] = (
        np.nan,
        np.nan,
        np.inf,
    )
    pdf["constant_beside_x"] = np.where(pdf.x.isna(), pdf.far, 0.3)
    result = pearson(
        make_df(spark, 5, **{name: pdf[name].to_numpy() for name in pdf}), list(pdf)
    )
    assert_rows_equal(
        result.select(PAIR_COLUMNS), flatten_upper_triangle(pdf.corr()), 1e-8
    )


@pytest.mark.parametrize("shipped_ranks", [0, 10, spearman.MAX_SHIPPED_RANKS])
def test_spearman_join_and_lookup_paths_match_pandas(
    spark, many_tasks, monkeypatch, shipped_ranks
):
    monkeypatch.setattr(spearman, "MAX_SHIPPED_RANKS", shipped_ranks)
    pdf = make_mixed_table(900)
    result = spearman.spearman(
        spearman.rank_features(spark.createDataFrame(pdf), list(pdf))
    )
    assert_rows_equal(
        result.select(PAIR_COLUMNS), flatten_upper_triangle(pdf.rank().corr())
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"FEW_VALUES": 8}, {"FEW_VALUES": 0, "BAND_ROWS": 20, "TASK_CELLS": 600}],
)
def test_kendall_is_exact_regardless_of_task_size(
    spark, many_tasks, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(kendall, name, value)
    pdf = make_mixed_table(900)
    result = kendall.kendall(
        spearman.rank_features(spark.createDataFrame(pdf), list(pdf))
    )
    assert_rows_equal(result.select(PAIR_COLUMNS), flatten_upper_triangle(tau_b(pdf)))


def test_approximate_rank_correlations_are_accurate_for_rare_flags(spark):
    pdf = make_mixed_table(2500)
    result = kendall.estimate_rank_correlations(
        spark.createDataFrame(pdf), list(pdf)
    ).toArrow()
    assert_rows_equal(
        result.drop_columns("kendall"),
        flatten_upper_triangle(pdf.rank().corr(), 1),
        0.01,
    )
    assert_rows_equal(
        result.drop_columns("spearman"), flatten_upper_triangle(tau_b(pdf), 1), 0.01
    )


def test_filter_on_all_features_does_not_stall_optimizer(spark, small_dir):
    scans = read_table(spark, small_dir, "page_scans")
    assert pearson(
        scans.where(has_nonzero_feature(scans, MEASURES)), MEASURES
    ).first().correlation == pytest.approx(1)


def test_dropped_feature_still_makes_later_features_redundant(spark):
    a, noise_b, noise_c = np.random.default_rng(0).normal(size=(3, 4000))
    df = make_df(
        spark,
        a=a,
        b=a + 0.6 * noise_b,
        c=a + 0.6 * noise_b + 0.7 * noise_c,
        constant=np.ones(4000),
    )
    flags_df = flag_redundant_features(pearson(df, df.columns)).select(
        "feature", "kept"
    )
    assert_rows_equal(
        flags_df, [("a", True), ("b", False), ("c", False), ("constant", True)]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_kendall_jobs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    expected = flatten_upper_triangle(
        tau_b(impute_median(load(folder, "page_scans").select(MEASURES).to_pandas())), 1
    )
    assert_rows_equal(jobs.kendall_matrix(spark, folder), expected)
    assert_rows_equal(
        jobs.approx_rank_correlations(spark, folder).drop("spearman"), expected, 0.02
    )


def test_report_stores_full_matrices_and_lists_strong_pairs(spark, small_dir, tmp_path):
    scans = impute_median(load(small_dir, "page_scans").select(MEASURES).to_pandas())
    matrices = {
        "pearson": scans.corr(),
        "spearman": scans.rank().corr(),
        "kendall": tau_b(scans),
    }
    expected = [
        (method, a, b, r)
        for method, m in matrices.items()
        for a, b, r in flatten_upper_triangle(m, 1)
        if abs(r or 0) > 0.8
    ]
    assert_rows_equal(
        jobs.correlation_report_job(spark, small_dir, str(tmp_path)), expected
    )
    assert (
        load_table(spark, f"{tmp_path}/correlations").count() == 3 * len(MEASURES) ** 2
    )


def test_network_stores_each_edge_once(spark, data_dir, tmp_path):
    jobs.correlation_network(spark, data_dir, str(tmp_path))
    weights = (
        impute_median(load(data_dir, "site_checks").to_pandas()[list(CHECKS)])
        .corr()
        .abs()
        .to_numpy()
    )
    edges = [
        (CHECKS[a], CHECKS[b], float(weights[a, b]))
        for a, b in np.argwhere(np.triu(weights > 0.7, 1))
    ]
    assert edges
    assert_rows_equal(load_table(spark, f"{tmp_path}/edges"), edges)


def test_report_logs_10x10_preview_of_each_matrix(spark, small_dir, caplog):
    with caplog.at_level(logging.INFO, "lurewatch.plans.correlation"):
        jobs.correlation_report_job(spark, small_dir)
    preview = impute_median(
        load(small_dir, "page_scans").to_pandas()[list(MEASURES[:10])]
    ).corr()
    log_args = [
        record.args
        for record in caplog.records
        if record.name == "lurewatch.plans.correlation"
    ]
    methods = ("kendall", "pearson", "spearman")
    assert [args[:2] for args in log_args] == [
        (method, feature) for method in methods for feature in preview
    ]
    np.testing.assert_allclose(
        [values for method, _, values in log_args if method == "pearson"],
        preview.round(2),
    )
