"""Tests for random forests and gradient-boosted trees trained on blocks of binned rows."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from lurewatch.models import classifiers, ensembles
from lurewatch.models.portable import GRADIENT_BOOSTING, RANDOM_FOREST
from tests.support import make_df, pairwise_auc, to_pandas

FEATURES = ["a", "b", "flag", "level", "constant"]
LARGE_ROW_COUNT = 3_000_000


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(ensembles, "_MIN_BOOSTING_ROWS", 1500)
    rng = np.random.default_rng(0)
    (a, b, noise), flag, level = (
        rng.normal(size=(3, 3001)),
        rng.integers(0, 2, 3001),
        rng.integers(-1, 2, 3001),
    )
    label = (a * level - b + flag + noise > 0).astype("int32")
    return make_df(
        spark,
        id=range(3001),
        label=label,
        a=a,
        b=b,
        flag=flag,
        level=level,
        constant=np.zeros(3001),
    )


def scores(model, vectors):
    p1 = vector_to_array("probability")[1].alias("p1")
    return to_pandas(model.transform(vectors).select("id", "label", p1), "id")


def test_binned_gbt_matches_spark_ml(rows):
    vectors = classifiers.build_training_vectors(rows, "id", FEATURES, 3001, ["id"])
    native, binned = (
        classifiers.build_classifier(GRADIENT_BOOSTING, n_rows)
        for n_rows in (3001, LARGE_ROW_COUNT)
    )
    assert isinstance(binned, ensembles.BinnedBoosting) and ensembles._extract_params(
        binned
    ) == ensembles._extract_params(native)
    expected, actual = (
        estimator.setParams(maxIter=4, maxDepth=3).fit(vectors)
        for estimator in (native, binned)
    )
    np.testing.assert_allclose(
        scores(actual, vectors).p1, scores(expected, vectors).p1, atol=1e-6
    )
    np.testing.assert_allclose(
        actual.featureImportances.toArray(),
        expected.featureImportances.toArray(),
        atol=1e-6,
    )


def test_binned_random_forest_is_deterministic_and_comparable_to_spark_ml(rows):
    vectors = classifiers.build_training_vectors(rows, "id", FEATURES, 3001, ["id"])
    train_df = vectors.where("id % 3 > 0")
    test_df = vectors.where("id % 3 = 0")
    native, binned = (
        classifiers.build_classifier(RANDOM_FOREST, n_rows)
        for n_rows in (2000, LARGE_ROW_COUNT)
    )
    assert isinstance(binned, ensembles.BinnedForest) and ensembles._extract_params(
        binned
    ) == ensembles._extract_params(native)
    expected, actual, rerun = (
        scores(e.setParams(maxDepth=4).fit(train_df), test_df)
        for e in (native, binned, binned)
    )
    assert (
        list(actual.p1) == list(rerun.p1)
        and (actual.p1 - expected.p1).abs().mean() < 0.02
    )
    assert (
        pairwise_auc(actual.label, actual.p1)
        > pairwise_auc(expected.label, expected.p1) - 0.01
    )
