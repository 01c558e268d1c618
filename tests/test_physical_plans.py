"""Tests for the physical plan properties that determine job performance at scale."""

import re
from contextlib import closing

import pytest

from lurewatch.operators.sampling import with_content_key
from lurewatch.plans import (
    classification,
    explanation,
    preparation,
    serving,
    sources,
    uploads,
    urls,
)
from lurewatch.sources.parallelism import spread
from lurewatch.sources.tables import SCHEMAS, read_table
from lurewatch.streaming.threats import ThreatTable
from tests.support import add_file, load


@pytest.fixture(scope="module")
def many_files(spark, data_dir, tmp_path_factory) -> str:
    """Write each table as more files than there are cores, so that it is treated as a large table."""
    folder = tmp_path_factory.mktemp("many-files")
    n_files = spark.sparkContext.defaultParallelism + 1
    for name in SCHEMAS:
        table = load(data_dir, name)
        rows_per_file = table.num_rows // n_files + 1
        for part in range(n_files):
            add_file(folder, name, table.slice(part * rows_per_file, rows_per_file))
    return str(folder)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        urls.url_feature_table,
        uploads.coerce_numeric_cells,
        uploads.standardize_headers,
        uploads.upload_target_stats,
        uploads.coalesce_labels,
        preparation.prepare_training_table,
        sources.composite_scores,
        classification.naive_bayes_scores,
        explanation.tree_shap,
        explanation.probability_path,
    ],
)
def test_row_wise_jobs_do_not_shuffle(spark, many_files, plan, job):
    assert "Exchange" not in plan(job(spark, many_files))


def test_repartitions_only_with_few_partitions_and_enough_rows(
    spark, small_dir, data_dir, many_files, plan
):
    for folder, expected in [(data_dir, True), (small_dir, False), (many_files, False)]:
        assert (
            "Exchange" in plan(spread(read_table(spark, folder, "url_requests")))
        ) == expected


def test_permutation_importance_shuffles_table_once(spark, many_files, plan):
    physical_plan = plan(explanation.permutation_importance(spark, many_files))
    assert len(re.findall(r"Arguments: .*_block.*plan_id", physical_plan)) == 1


def test_only_entropy_uses_python_udf(spark, many_files, plan):
    assert "Python" not in plan(urls.url_host_features(spark, many_files))
    assert (
        plan(urls.url_feature_table(spark, many_files)).count("Arguments: [entropy(")
        == 1
    )


def test_csv_text_is_parsed_once(spark, many_files, plan):
    assert (
        plan(uploads.coerce_numeric_cells(spark, many_files)).count(
            "regexp_extract_all(csv_text"
        )
        == 1
    )


def test_filters_and_projections_are_pushed_down(spark, small_dir, plan):
    assert "GreaterThanOrEqual(logged_at,2025-06-24)" in plan(
        serving.dashboard_stats(spark, small_dir)
    )
    assert "ReadSchema: struct<url_id:bigint,url:string>" in plan(
        urls.url_parts(spark, small_dir)
    )
    assert "numdots" not in plan(preparation.pair_features(spark, small_dir))


def test_three_tree_models_are_explained_in_one_scan(spark, many_files, plan):
    assert plan(explanation.tree_shap(spark, many_files)).count("ReadSchema") == 1


def test_content_key_shuffles_unskewed_rows_once(spark, many_files, plan):
    keyed_df = with_content_key(
        read_table(spark, many_files, "site_checks").drop("check_id"), "key"
    )
    keyed_df.collect()
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)\)\n.*- Exchange", plan(keyed_df)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) <= keyed_df.count()


def test_threat_table_join_shuffles_only_batch_side(spark, small_dir):
    with closing(ThreatTable(spark, small_dir)) as threats:
        joined_df = (
            spark.range(9)
            .selectExpr("string(id) AS url")
            .join(threats.current().hint("merge"), "url", "left")
        )
        uncached_plan = (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("InMemoryTableScan")[0]
        )
    assert "SortMergeJoin" in uncached_plan and uncached_plan.count("Exchange") == 1


def test_read_table_does_not_modify_session_config(spark, small_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.codegen.hugeMethodLimit")
    original_conf = session.conf.getAll
    read_table(session, small_dir, "site_checks")
    assert session.conf.getAll == original_conf


def test_content_key_limits_rows_per_task_and_numbers_all_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("lurewatch.operators.sampling._VALUES_PER_TASK", 2_000)
    monkeypatch.setattr("lurewatch.operators.sampling._COPIES_PER_ROW", 100)
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "greatest(id div 2, 2499) AS a", "double(null) AS b"
    )
    keyed_pdf = (
        with_content_key(df, "key")
        .selectExpr("key", "spark_partition_id() AS task")
        .toPandas()
    )
    row_number_expr = "bigint(row_number() OVER (PARTITION BY a ORDER BY a))"
    expected_df = df.selectExpr(
        f"xxhash64(a, b, array(false, true), {row_number_expr})"
    )
    assert sorted(keyed_pdf.key) == sorted(key for (key,) in expected_df.collect())
    assert keyed_pdf.task.value_counts().max() < 2_000
