"""Tests for train/test splitting, sampling, scaling and outlier capping."""

import logging
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from lurewatch.operators.cleaning import Scaler
from lurewatch.operators.engineering import with_pair_features
from lurewatch.operators.sampling import (
    sample_strata,
    with_content_key,
    with_folds,
    with_split,
)
from lurewatch.plans import preparation as jobs
from lurewatch.sources.splits import load_split
from lurewatch.sources.storage import load_table
from lurewatch.sources.tables import MEASURES, read_table
from tests.support import assert_rows_equal, make_df, load, impute_median, to_pandas

LABEL_COUNTS = {0: 5003, 1: 12, 2: 1, None: 7}


@pytest.fixture
def labelled(spark):
    labels = list(Counter(LABEL_COUNTS).elements())
    return make_df(spark, id=range(len(labels)), label=labels)


def test_split_holds_out_20_percent_per_label_and_balances_folds(labelled):
    counts = Counter(
        with_split(labelled, "id", folds=5).select("label", "fold").collect()
    )
    for label, n in LABEL_COUNTS.items():
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert counts[label, -1] == round(n / 5)
        assert (
            sum(fold_sizes) == n - round(n / 5)
            and max(fold_sizes) - min(fold_sizes) <= 1
        )


def test_split_depends_on_seed_but_not_row_order(labelled):
    def get_test_ids(df, **options) -> set[int]:
        return {
            row.id
            for row in with_split(df, "id", **options).where("split = 'test'").collect()
        }

    baseline_ids = get_test_ids(labelled)
    assert baseline_ids == get_test_ids(labelled.orderBy(-labelled.id).coalesce(1))
    assert baseline_ids != get_test_ids(labelled, seed=1)
    assert np.mean(list(baseline_ids)) == pytest.approx(2511, abs=200)
    assert len(get_test_ids(labelled, label=None, test_share=0.5)) == round(
        sum(LABEL_COUNTS.values()) / 2
    )


def test_fold_sizes_per_label_differ_by_at_most_one(labelled):
    counts = Counter(with_folds(labelled, "id").select("label", "fold").collect())
    assert all(
        counts[label, fold] in (n // 5, n // 5 + 1)
        for label, n in LABEL_COUNTS.items()
        for fold in range(5)
    )


def test_content_keys_are_unique_for_duplicate_rows(spark):
    df = make_df(
        spark, a=[1] * 25_000 + [None, 1, None], b=[2] * 25_000 + [1, None, None]
    )
    keyed_df = with_content_key(df, "key")
    assert keyed_df.select("key").distinct().count() == 25_003
    assert_rows_equal(keyed_df.drop("key"), df)
    assert_rows_equal(keyed_df, with_content_key(df.repartition(7), "key"))


def test_saved_split_round_trips_and_is_replaced(
    spark, small_dir, awkward_dir, tmp_path
):
    jobs.save_and_reload_split(spark, small_dir, str(tmp_path))
    split_df = jobs.save_and_reload_split(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        split_df.drop("label", "split"),
        load(awkward_dir, "page_scans").select(["scan_id", *MEASURES]),
    )
    n_test = split_df.where("split = 'test'").count()
    assert load_split(spark, f"{tmp_path}/split", "test").count() == n_test
    assert (
        spark.read.parquet(f"{tmp_path}/split/version=2/split=test").count() == n_test
    )
    with pytest.raises(FileNotFoundError):
        load_split(spark, f"{tmp_path}/other")


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_scaler_is_fit_on_training_split(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    result_pdf = to_pandas(
        jobs.prepare_training_table(spark, folder, str(tmp_path)), "scan_id"
    )
    features = list(result_pdf.columns[3:])
    assert len(features) == 32
    imputed_pdf = impute_median(
        load(folder, "page_scans").sort_by("scan_id").select(features).to_pandas()
    )
    train_pdf = imputed_pdf[result_pdf.split == "train"]
    expected_pdf = (imputed_pdf - train_pdf.mean()) / train_pdf.std(ddof=0).replace(
        0, 1
    )
    np.testing.assert_allclose(result_pdf[features], expected_pdf, atol=1e-9)

    scaler = Scaler.from_table(load_table(spark, f"{tmp_path}/scaler"))
    rescaled_pdf = to_pandas(
        scaler.apply(read_table(spark, folder, "page_scans")), "scan_id"
    )
    pd.testing.assert_frame_equal(rescaled_pdf[features], result_pdf[features])


def test_imputation_logs_fill_counts(spark, awkward_dir, caplog):
    with caplog.at_level(logging.INFO, "lurewatch"):
        jobs.impute_median(spark, awkward_dir)
    assert {"Filled 2 values in atsymbol", "Filled 0 values in numhash"} <= set(
        caplog.messages
    )


def test_approx_quartiles_and_outlier_bounds(spark, awkward_dir):
    stats = {
        row.feature: row[1:]
        for row in jobs.approx_cleaning_quantiles(spark, awkward_dir).collect()
    }
    assert stats["numhash"] == (0, None, None, None, None, None)
    assert stats["atsymbol"] == (90, 3, 3, 3, 3, 3)
    _, q1, q2, q3, lower, upper = stats["pctextresourceurls"]
    assert q1 < q2 < q3 and (lower, upper) == pytest.approx(
        (4 * q1 - 3 * q3, 4 * q3 - 3 * q1)
    )


def test_pair_features_require_two_features_and_handle_division_by_zero(spark):
    df = make_df(spark, a=[1.0], b=[-1e-8], c=[2.0])
    assert with_pair_features(df, ["a"])[1] == []
    assert with_pair_features(df, ["a", "b"])[1] == ["a_b_ratio", "a_b_diff"]
    result_df, added_cols = with_pair_features(df, ["a", "b", "c"])
    assert added_cols == ["a_b_ratio", "a_b_diff", "b_c_ratio", "b_c_diff"]
    assert result_df.first().a_b_ratio == 0


def test_random_sample(spark, data_dir, small_dir):
    sample = to_pandas(jobs.random_sample(spark, data_dir), "sample_no")
    assert list(sample.sample_no) == list(range(1, 1001)) and sample.url_id.is_unique
    assert len(sample.merge(load(data_dir, "labelled_urls").to_pandas())) == 1000
    assert sample.url_id.mean() == pytest.approx(2000, abs=150)
    assert (
        jobs.random_sample(spark, small_dir).count()
        == load(small_dir, "labelled_urls").num_rows
    )


def test_stratified_sample_meets_per_category_quota(spark, data_dir):
    sample = to_pandas(jobs.stratified_sample(spark, data_dir), "sample_no")
    counts = load(data_dir, "labelled_urls").to_pandas().category.value_counts()
    assert (
        sample.category.value_counts().to_dict()
        == counts.clip(upper=1000 // len(counts)).to_dict()
    )
    assert sample.category.is_monotonic_increasing and list(sample.sample_no) == list(
        range(1, len(sample) + 1)
    )


def test_stratified_sample_with_few_rows_or_too_many_strata(spark):
    df = make_df(spark, id=[1, 2, 3, 4], kind=[None, "b", "", "a"])
    assert_rows_equal(
        sample_strata(df, "id", "kind", 4),
        [(1, 3, ""), (2, 4, "a"), (3, 2, "b"), (4, 1, None)],
    )
    assert sample_strata(df, "id", "kind", 2).isEmpty()
