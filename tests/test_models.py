"""Tests for individual classifiers and end-to-end training runs."""

import time

import numpy as np
import pandas as pd
import pytest

from lurewatch.models import classifiers, naive_bayes
from lurewatch.models.portable import (
    DECISION_TREE,
    LOGISTIC_REGRESSION,
    MODEL_NAMES,
    NAIVE_BAYES,
)
from lurewatch.operators.cleaning import Scaler
from lurewatch.operators.sampling import with_split
from lurewatch.plans import classification as jobs
from lurewatch.plans import training as runs
from lurewatch.plans.evaluation import model_leaderboard
from lurewatch.sources.storage import load_table
from lurewatch.sources.tables import MEASURES, read_table
from tests.support import (
    add_file,
    assert_rows_equal,
    make_df,
    load,
    impute_median,
    pairwise_auc,
    to_pandas,
)


def load_scan_features_and_labels(folder: str) -> tuple[pd.DataFrame, pd.Series]:
    scans = load(folder, "page_scans").sort_by("scan_id").to_pandas()
    return impute_median(scans[list(MEASURES)]), scans.class_label.eq(1).astype(int)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_cross_validation_returns_out_of_fold_predictions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    (x, y), result = load_scan_features_and_labels(folder), to_pandas(
        jobs.cross_validate_naive_bayes(spark, folder), "scan_id"
    )
    for fold, rows in result.groupby("fold"):
        train_mask = result.fold != fold
        joint_log_likelihoods = []
        for _, class_rows in x[train_mask].groupby(y):
            variance = class_rows.var(ddof=0) + 1e-9 * x[train_mask].var(ddof=0).max()
            distances = (
                np.log(variance) + (x[~train_mask] - class_rows.mean()) ** 2 / variance
            )
            joint_log_likelihoods.append(
                np.log(len(class_rows)) - distances.sum(axis=1) / 2
            )
        assert list(rows.prediction) == list(
            joint_log_likelihoods[1] > joint_log_likelihoods[0]
        )
    accuracies = result.prediction.eq(y).groupby(result.fold).mean()
    np.testing.assert_allclose(result.fold_accuracy, accuracies[result.fold])
    np.testing.assert_allclose(result.cv_mean, accuracies.mean())
    np.testing.assert_allclose(result.cv_std, accuracies.std(ddof=0))


def test_naive_bayes_trained_on_single_class_predicts_that_class(spark):
    df = make_df(spark, label=[1, 1], x=[0.0, 1.0])
    assert_rows_equal(
        naive_bayes.fit_and_score(df, df, ["x"]).select("log_odds", "prediction"),
        [(None, 1)] * 2,
    )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_logistic_regression_converges_to_optimum(spark, request, tables):
    folder = request.getfixturevalue(tables)
    x, y = load_scan_features_and_labels(folder)
    design = ((x - x.mean()) / x.std(ddof=0).replace(0, 1)).assign(
        **{"(intercept)": 1.0}
    )
    z = design.to_numpy()
    penalty = np.append(np.ones(len(MEASURES)), 0)
    weights = np.zeros(len(MEASURES) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-z @ weights))
        weights -= np.linalg.solve(
            (z.T * p * (1 - p)) @ z + np.diag(penalty),
            z.T @ (p - y) + penalty * weights,
        )
    assert_rows_equal(
        jobs.logistic_regression_fit(spark, folder), zip(design, weights.tolist()), 3e-4
    )


def test_logistic_regression_requires_both_classes(spark):
    assert classifiers.fit_logistic_weights(
        make_df(spark, id=[1, 2], label=[0, 0], x=[0.0, 1.0]), "id", ["x"]
    ).isEmpty()


@pytest.mark.parametrize(
    "job, least_area",
    [
        (jobs.decision_tree_scores, 0.7),
        (jobs.random_forest_scores, 0.85),
        (jobs.gradient_boosting_scores, 0.85),
    ],
)
def test_tree_models_generalise_and_score_raw_rows_after_reloading(
    spark, data_dir, tmp_path, job, least_area
):
    result = to_pandas(job(spark, data_dir, str(tmp_path)), "scan_id")
    held_out = result[result.split == "test"]
    assert pairwise_auc(held_out.label, held_out.p1) >= least_area
    assert result.p1.between(0, 1).all() and list(result.prediction) == list(
        result.p1 > 0.5
    )
    scorer = classifiers.load_scorer(spark, f"{tmp_path}/model")
    rescored_df = classifiers.apply_scorer(
        scorer, read_table(spark, data_dir, "page_scans")
    )
    assert list(to_pandas(rescored_df, "scan_id").p1) == list(result.p1)


def test_random_forest_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    add_file(
        tmp_path,
        "page_scans",
        load(awkward_dir, "page_scans").sort_by([("scan_id", "descending")]),
    )
    assert_rows_equal(
        jobs.random_forest_scores(spark, str(tmp_path)),
        jobs.random_forest_scores(spark, awkward_dir),
    )


@pytest.fixture
def toy_rows(spark):
    a, b, noise = np.random.default_rng(0).normal(size=(3, 600))
    df = make_df(
        spark,
        id=range(600),
        label=(a - b + noise > 0).astype("int32"),
        a=a,
        b=b,
        constant=np.zeros(600),
    )
    return with_split(df, "id")


@pytest.fixture
def project(small_dir, tmp_path) -> str:
    """Create a project directory with the sample scans and site checks as CSV files, plus one malformed CSV."""
    raw_dir = tmp_path / "project/data/raw"
    raw_dir.mkdir(parents=True)
    scans = (
        load(small_dir, "page_scans")
        .to_pandas()
        .drop(columns=["scan_id", "scanned_at"])
    )
    scans.rename(columns=str.upper).to_csv(raw_dir / "pages.csv", index=False)
    load(small_dir, "site_checks").to_pandas().drop(columns="check_id").to_csv(
        raw_dir / "sites.csv", index=False
    )
    (raw_dir / "ragged.csv").write_text("a\n1,2\n")
    return str(tmp_path / "project")


def test_process_project_matches_pandas(spark, project, tmp_path):
    pages, sites = (
        pd.read_csv(f"{project}/data/raw/{n}.csv").rename(columns=str.lower)
        for n in ("pages", "sites")
    )
    labels = [*pages.pop("class_label").eq(1), *sites.pop("result").eq(1)]
    features = list(dict.fromkeys([*pages, *sites]))
    pdf = impute_median(
        pd.concat(
            table.reindex(columns=features, fill_value=0) for table in (pages, sites)
        )
    )
    for a, b in zip(features[:3], features[1:]):
        pdf[f"{a}_{b}_ratio"], pdf[f"{a}_{b}_diff"] = (
            pdf[a] / (pdf[b] + 1e-8),
            pdf[a] - pdf[b],
        )
    keep_mask = ~np.triu(pdf.corr().abs() > 0.8, 1).any(axis=0)
    expected = [
        (name, i + 1, bool(keep_mask[i]), len(pdf), pdf[name].mean())
        for i, name in enumerate(pdf)
    ]
    assert_rows_equal(runs.process_project(spark, project, f"{tmp_path}/out"), expected)
    stored = load_table(spark, f"{tmp_path}/out/processed").toPandas()
    assert set(stored) == {"label", *pdf.columns[keep_mask]} and sorted(
        stored.label
    ) == sorted(labels)


def test_pairwise_features_are_added_for_wide_csv(spark, tmp_path):
    pdf = pd.DataFrame(np.random.default_rng(0).integers(0, 9, (30, 150))).add_prefix(
        "f"
    )
    pdf.assign(label=[0, 1] * 15).to_csv(tmp_path / "wide.csv", index=False)
    assert (
        runs.process_project(spark, str(tmp_path))
        .where("feature RLIKE '_(ratio|diff)$'")
        .count()
        == 6
    )


def test_nonstandard_label_encoding_requires_lowest_is_legitimate(
    spark, tmp_path, caplog
):
    def get_labels(target: list[int], **options) -> list[int]:
        processed = runs.process_tables(
            [make_df(spark, x=[1, 2, 3], result=target)], str(tmp_path), **options
        )
        return list(to_pandas(processed.table.rows, "x").label)

    assert (
        get_labels([1, 2, 2], lowest_is_legitimate=True) == [0, 1, 1]
        and "Every row" not in caplog.text
    )
    assert (
        get_labels([2, 3, 3]) == [0, 0, 0]
        and "Every row has the label 0" in caplog.text
    )
