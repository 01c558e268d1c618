"""Tests for reading and harmonising CSV sources, and for auditing and merging the raw tables."""

import logging

import numpy as np
import pandas as pd
import pytest

from lurewatch.functions.urls import ENGINEERED_FEATURES, URL_FEATURES
from lurewatch.operators import harmonize, profiling
from lurewatch.operators.consolidate import (
    CANONICAL_FEATURES,
    FLAGS,
    clean_canonical,
    to_canonical,
)
from lurewatch.plans import sources as jobs
from lurewatch.sources import csv_files
from lurewatch.sources.storage import load_table
from lurewatch.sources.tables import RAW_SOURCES, read_table
from tests.support import (
    add_file,
    assert_rows_equal,
    run_sql_definition,
    make_df,
    load,
    to_pandas,
)


def test_reads_first_folder_with_csv_files_and_skips_malformed_files(spark, tmp_path):
    (tmp_path / "data/raw").mkdir(parents=True)
    (tmp_path / "data/raw/notes.txt").write_text("no CSV")
    (tmp_path / "ignored.csv").write_text("a\n1\n")
    (tmp_path / "data/good.csv").write_text(
        '\N{BYTE ORDER MARK}a,"b, ""c""",a\r\n1,"x,y",3\r\n4\r\n', "utf-8"
    )
    (tmp_path / "data/empty.csv").write_text("")
    (tmp_path / "data/ragged.csv").write_text("a,b\n1,2\n1,2,3\n")
    sources = csv_files.read_project(spark, str(tmp_path))
    assert set(sources.errors) == {"empty.csv", "ragged.csv"} and sources.loaded == [
        "good.csv"
    ]
    [df] = sources.tables.values()
    assert df.columns == ["a", 'b, "c"', "a"]
    assert_rows_equal(df.collect(), [("1", "x,y", "3"), ("4", None, None)])
    requested_sources = csv_files.read_csv_folder(
        spark, f"{tmp_path}/data", ["absent.csv"]
    )
    assert not requested_sources.tables and list(requested_sources.errors) == [
        "absent.csv"
    ]


def test_files_with_same_header_share_scan_and_failures_are_isolated(spark, tmp_path):
    for day in range(7):
        (tmp_path / f"day{day}.csv").write_text(f"a,b\n{day},x\n")
    assert len(csv_files.read_csv_folder(spark, str(tmp_path)).tables) == 1
    (tmp_path / "day4.csv").write_text("a,b\n4,x,surplus\n")
    sources = csv_files.read_csv_folder(spark, str(tmp_path))
    assert list(sources.errors) == ["day4.csv"]
    assert_rows_equal(
        harmonize.union_tables(list(sources.tables.values())),
        [(day, "x") for day in "012356"],
    )


def test_read_project_raises_without_readable_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        csv_files.read_project(spark, str(tmp_path))
    (tmp_path / "empty.csv").write_text("")
    with pytest.raises(csv_files.UnreadableFileError):
        csv_files.read_project(spark, str(tmp_path))


def test_csv_round_trip(spark, tmp_path):
    df = make_df(
        spark,
        id=list("1234"),
        text=[" padded ", 'a "quote", a comma', "two\nlines \\ é", None],
    )
    csv_files.write_csv(df, f"{tmp_path}/out.csv")
    assert_rows_equal(csv_files.read_csv(spark, f"{tmp_path}/out.csv"), df)


@pytest.mark.parametrize("line_break", ["", "\n"])
@pytest.mark.parametrize(
    "row, error",
    [("3,4,,9", "more fields"), ("3,4,", "more fields"), ('3,"4', "never closed")],
)
def test_read_csv_raises_on_malformed_rows(spark, tmp_path, line_break, row, error):
    (tmp_path / "bad.csv").write_text(f'a,b\n"x,{line_break}""y""",2\n{row}\n5,6\n')
    with pytest.raises(csv_files.UnreadableFileError, match=error):
        csv_files.read_csv(spark, f"{tmp_path}/bad.csv")


def test_only_multiline_csv_files_are_unsplittable(spark, tmp_path):
    (tmp_path / "broken lines.csv").write_text('a,b\n"1\n,,",2\n')
    (tmp_path / "plain.csv").write_text("a,b\n" + f'"x,y",5" {"z" * 1000}\n' * 13_000)
    [df] = csv_files.read_csv_folder(spark, str(tmp_path)).tables.values()
    assert_rows_equal(df.groupBy("a").count(), [("1\n,,", 1), ("x,y", 13_000)])
    assert df.rdd.getNumPartitions() > 2


def test_csv_and_parquet_sources_match_and_missing_source_is_skipped(
    spark, awkward_dir, tmp_path, caplog
):
    for name in ("page_scans", "reported_urls", "labelled_urls"):
        csv_files.write_csv(
            read_table(spark, awkward_dir, name), f"{tmp_path}/{name}.csv"
        )
        add_file(tmp_path, name, load(awkward_dir, name))
    csv_df, parquet_df = (
        job(spark, str(tmp_path))
        for job in (jobs.combine_csv_sources, jobs.combine_sources)
    )
    assert (
        csv_df.columns == parquet_df.columns
        and caplog.text.count("Skipped site_checks") == 2
    )
    assert_rows_equal(csv_df.fillna(""), parquet_df.fillna(""))


def test_standardize_table_coalesces_aliases_and_parses_numbers(spark):
    columns = {
        " Class ": [None, "0"],
        "RESULT": [1, 1],
        "Site": ["a", "7"],
        "Risk.Score": [" 1e3 ", "1d"],
    }
    df = harmonize.standardize_table(make_df(spark, **columns))
    assert df.columns == ["label", "url", "risk.score"]
    assert_rows_equal(df, [(1.0, "a", 1000.0), (0.0, "7", None)])


def test_text_columns_can_be_encoded_or_dropped(spark):
    categories = ["web", " cloud ", "NULL", "7"] * 15
    codes = [3.0, 1.0, 2.0, 0.0] * 15
    df = make_df(
        spark,
        n=list(map(str, range(60))),
        hosting=categories,
        token=[f"k{i}" for i in range(60)],
    )
    assert_rows_equal(
        harmonize.standardize_table(df, encode_text=True),
        zip(map(float, range(60)), codes),
    )


def test_union_fills_only_missing_columns(spark):
    first_df = make_df(
        spark, a=[None, 1.5], source=["x", "x"], url=["u", "u"], mixed=[1, 2]
    )
    union_df = harmonize.union_tables([first_df, make_df(spark, b=[2], mixed=["t"])])
    assert union_df.columns == ["a", "source", "url", "mixed", "b"]
    assert_rows_equal(
        union_df,
        [
            (None, "x", "u", "1", 0),
            (1.5, "x", "u", "2", 0),
            (0.0, "unknown", None, "t", 2),
        ],
    )


@pytest.mark.parametrize(
    "values, expected", [([0, 1], [0, 1]), ([-1, 1], [0, 1]), ([3, 5, 4], [0, 1, 1])]
)
def test_lowest_target_value_maps_to_legitimate(spark, values, expected):
    assert_rows_equal(
        harmonize.with_binary_label(make_df(spark, was=values, label=values)),
        zip(values, expected),
    )


def test_invalid_targets_and_missing_features_raise(spark):
    for values in ([1, 1], [1, 2, 3, 4]):
        with pytest.raises(ValueError, match="2 or 3"):
            harmonize.with_binary_label(make_df(spark, label=values))
    with pytest.raises(ValueError, match=r"\['a', 'b'\]"):
        harmonize.require_label(make_df(spark, a=[1], b=[2]))
    with pytest.raises(ValueError, match="No feature"):
        harmonize.model_features(["urllength", "label", "hyperlinks"])


def test_infers_column_roles_from_content_and_skips_unusable_sources(spark):
    unnamed_df = make_df(
        spark,
        n=range(12),
        where=["x"] * 11 + ["WWW.a.example"],
        mark=["ham", "spam"] * 6,
    )
    assert (
        harmonize.find_url_column(unnamed_df),
        harmonize.find_label_column(unnamed_df),
    ) == ("where", "mark")
    unusable_df = make_df(spark, n=[5, 6])
    combined_df = harmonize.combine_labelled_sources(
        {"unnamed": unnamed_df, "useless": unusable_df}
    )
    assert_rows_equal(
        combined_df.groupBy("source", "label").count(),
        [("unnamed", 0, 6), ("unnamed", 1, 6)],
    )
    with pytest.raises(ValueError, match="None of the sources"):
        harmonize.combine_labelled_sources({"useless": unusable_df})


def test_combine_sources_preserves_labels_and_features(spark, awkward_dir):
    combined = jobs.combine_sources(spark, awkward_dir).toArrow().to_pandas()
    counts = (
        run_sql_definition(awkward_dir, "label_distribution")
        .to_pandas()
        .query("source != 'all'")
    )
    keys = ["source", "label"]
    assert (
        combined.value_counts(keys).to_dict() == counts.set_index(keys).n_rows.to_dict()
    )
    assert np.isfinite(combined.select_dtypes("number")).all(axis=None)
    features = [*URL_FEATURES, *ENGINEERED_FEATURES]
    expected = combined[["url"]].merge(
        run_sql_definition(awkward_dir, "engineered_by_url").to_pandas(), how="left"
    )
    np.testing.assert_allclose(
        combined[features], expected[features].fillna(0), atol=1e-9
    )


@pytest.mark.parametrize("cap_sparse", [False, True])
def test_clean_consolidated_table(spark, small_dir, cap_sparse):
    features = list(CANONICAL_FEATURES)
    expected_pdf = run_sql_definition(small_dir, "consolidate_features").to_pandas()
    expected_pdf = expected_pdf[expected_pdf[features].ne(0).any(axis=1)].copy()
    q1 = expected_pdf[features].quantile(0.25)
    q3 = expected_pdf[features].quantile(0.75)
    iqr_margin = 3 * (q3 - q1).where((q1 < q3) | cap_sparse, np.inf)
    expected_pdf[features] = expected_pdf[features].clip(
        q1 - iqr_margin, q3 + iqr_margin, axis=1
    )
    expected_pdf[FLAGS] = expected_pdf[FLAGS].gt(0).astype(int)
    cleaned_df = jobs.clean_consolidated_table(spark, small_dir, cap_sparse=cap_sparse)
    assert_rows_equal(
        cleaned_df.select(*expected_pdf), expected_pdf.itertuples(index=False)
    )
    assert (
        cap_sparse
        or min(expected_pdf.entropy.nunique(), expected_pdf.ssl_state.nunique()) > 1
    )
    assert_rows_equal(
        cleaned_df.dropna(subset=["url", "target"]).select("source").distinct(),
        [("reported_urls",)],
    )


def test_outlier_capping_can_preserve_sparse_flags(spark):
    canonical_df = to_canonical(
        make_df(spark, UrlLength=range(1, 11), IpAddress=[1] + [0] * 9)
    )
    assert [
        clean_canonical(canonical_df, cap).where("has_ip = 1").count()
        for cap in (True, False)
    ] == [0, 1]


@pytest.mark.parametrize(
    "job, unscaled",
    [
        (jobs.combined_training_table, "combined"),
        (jobs.consolidated_training_table, "cleaned"),
    ],
)
def test_merged_training_tables_are_split_and_scaled(
    spark, small_dir, tmp_path, job, unscaled
):
    result_pdf = to_pandas(job(spark, small_dir, str(tmp_path)), "row_id")
    assert len(result_pdf) == load_table(spark, f"{tmp_path}/{unscaled}").count()
    assert all(
        sum(group.split == "test") == round(len(group) / 5)
        for _, group in result_pdf.groupby("label")
    )
    train_pdf = result_pdf[result_pdf.split == "train"].iloc[:, 4:]
    np.testing.assert_allclose(train_pdf.mean(), 0, atol=1e-9)
    assert set(train_pdf.std(ddof=0).round(9)) == {0, 1}


def test_scaler_can_be_fit_on_all_rows(spark, small_dir):
    result_pdf = to_pandas(
        jobs.consolidated_training_table(spark, small_dir, learn_from_all=True),
        "row_id",
    )
    np.testing.assert_allclose(result_pdf.iloc[:, 4:].mean(), 0, atol=1e-9)
    np.testing.assert_allclose(result_pdf[["entropy", "ssl_state"]].std(ddof=0), 1)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_audit_and_distinct_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    audit, distinct_counts = [], []
    for source in RAW_SOURCES:
        pdf = load(folder, source).to_pandas()
        n_missing = (pdf.isna() | pdf.eq("")).sum()
        for position, name in enumerate(pdf, 1):
            kind = {"O": "text", "M": "other"}.get(pdf[name].dtype.kind, "numeric")
            ratio = float(n_missing[name] / len(pdf))
            is_valid = bool(n_missing.max() <= len(pdf) / 2)
            audit.append(
                (
                    source,
                    name,
                    position,
                    kind,
                    len(pdf),
                    int(n_missing[name]),
                    ratio,
                    ratio > 0.5,
                    is_valid,
                )
            )
            n_distinct = pd.Series(pdf[name]).nunique()
            distinct_counts.append(
                (source, name, n_distinct, n_distinct <= 10, n_distinct <= 50)
            )
    assert_rows_equal(jobs.audit_sources_job(spark, folder), audit)
    assert_rows_equal(jobs.approx_distinct_profile(spark, folder), distinct_counts)


def test_single_source_audit_logs_every_error(spark, awkward_dir, caplog):
    with caplog.at_level(logging.ERROR, "lurewatch"):
        assert jobs.audit_sources_job(spark, awkward_dir, "reported_urls").count() == 6
    assert len(caplog.messages) >= 2 and all(
        "missing" in message for message in caplog.messages
    )
    assert jobs.audit_sources_job(spark, awkward_dir, "unheard_of").isEmpty()


def test_empty_table_fails_validation(spark):
    profile = [
        row.asDict()
        for row in profiling.profile_columns(make_df(spark, a=[1]).limit(0)).collect()
    ]
    assert profiling.validation_errors(profile, ["label"]) == [
        "the table is empty",
        "required column label is absent",
    ]


def test_high_cardinality_distinct_count_is_within_tolerance(spark):
    assert profiling.distinct_counts(
        spark.range(1_000_000)
    ).first().n_distinct == pytest.approx(1_000_000, rel=0.03)
