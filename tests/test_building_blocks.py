"""Tests for quantiles, running totals, lookups and size checks, including code paths used only for large inputs."""

import math
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, spark_partition_id

from lurewatch.operators import bounded
from lurewatch.operators.encoding import with_sorted_codes
from lurewatch.operators.lookups import LookupTable
from lurewatch.operators.moments import Moments, grouped_moments, merge_moments
from lurewatch.operators.quantiles import DECILES, MEDIAN, feature_quantiles
from lurewatch.operators.ranking import with_preceding_sum
from lurewatch.sources.storage import load_table, replace_table, ensure_checkpoint_dir
from tests.support import assert_rows_equal, make_df


@pytest.fixture
def nothing_fits_broadcast(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def make_edge_case_columns(n: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=n),
        "mostly zero": np.where(rng.random(n) < 0.7, 0.0, rng.random(n)),
        "crowded.far`out": 1.7e9 + rng.random(n) * 1e-3,
        "all magnitudes": rng.choice([-1, 1], n) * 10.0 ** rng.uniform(-300, 300, n),
        "with gaps": rng.choice([np.nan, np.inf, -np.inf, -0.0, 0.0, 1.0, 2.5], n),
    }


def test_exact_quantiles(spark):
    columns = make_edge_case_columns(5003)
    actual = feature_quantiles(make_df(spark, **columns), list(columns), DECILES)
    for name, values in columns.items():
        finite = values[np.isfinite(values)]
        assert actual[name].n == len(finite)
        np.testing.assert_allclose(
            actual[name].values, np.quantile(finite, np.arange(11) / 10), rtol=1e-9
        )


def test_quantiles_omit_features_without_values(spark):
    df = make_df(spark, gaps=[math.nan, None], pair=[1, 2])
    assert feature_quantiles(df, ["gaps", "pair"], [MEDIAN]) == {"pair": (2, [1.5])}
    assert feature_quantiles(df.limit(0), ["pair"], [MEDIAN]) == {}


def test_approximate_quantiles_are_within_rank_error(spark):
    columns = make_edge_case_columns(60_000)
    actual = feature_quantiles(
        make_df(spark, 8, **columns), list(columns), DECILES, rank_error=0.001
    )
    for name, column in columns.items():
        values, (n, (minimum, *estimates, maximum)) = (
            np.sort(column[np.isfinite(column)]),
            actual[name],
        )
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for probability, estimate in zip(DECILES[1:], estimates):
            min_rank, max_rank = (
                (probability + error) * (n - 1) for error in (-0.001, 0.001)
            )
            assert (
                values[math.floor(min_rank)] <= estimate <= values[math.ceil(max_rank)]
            )


def test_merged_moments_match_global_moments(spark):
    values = np.random.default_rng(0).normal(1e6, 1, 999)
    groups = grouped_moments(
        make_df(spark, part=np.arange(999) % 4, x=values, c=[0.1] * 999),
        ["x", "c"],
        ["part"],
    )
    assert merge_moments(x for x, _ in groups.values()) == pytest.approx(
        (999, values.mean(), values.var())
    )
    assert merge_moments(c for _, c in groups.values()) == Moments(999, 0.1, 0.0)


def test_running_totals_continue_across_partitions(spark, many_tasks):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"group": rng.choice(3, 2000, p=[0.9, 0.09, 0.01]), "x": np.arange(2000)}
    )
    pdf["weight"] = rng.integers(0, 9, 2000)
    result = with_preceding_sum(
        spark.createDataFrame(pdf), ["group"], "x", col("weight")
    )
    pdf["below"] = pdf.groupby("group").weight.cumsum() - pdf.weight
    assert_rows_equal(result, pdf.values.tolist())


def test_large_lookup_salts_hot_keys_and_preserves_rows(spark, nothing_fits_broadcast):
    keys = ["hot"] * 3000 + [None] * 3000 + [f"k{i}" for i in range(3000)]
    mapping = {"hot": -1} | {f"k{i}": i for i in range(0, 3000, 2)}
    lookup = LookupTable(
        make_df(spark, key=list(mapping), answer=list(mapping.values())), ["key"]
    )
    joined_df = lookup.attach(
        make_df(spark, row=range(len(keys)), key=keys), identity=col("row")
    )
    assert_rows_equal(
        joined_df.select("row", "answer"),
        [(row, mapping.get(key)) for row, key in enumerate(keys)],
    )
    partition_sizes = [
        n
        for _, n in joined_df.groupBy(spark_partition_id()).agg(count("row")).collect()
    ]
    assert max(partition_sizes) < 0.2 * len(keys)


def test_lookup_salts_only_hot_keys(spark):
    df = spark.range(9000).selectExpr("if(id < 3000, 0, id) AS key")
    assert_rows_equal(
        df.where(
            LookupTable(df.distinct(), ["key"])._hot_keys(df, salts=128)
        ).distinct(),
        [(0,)],
    )


def test_sorted_codes_without_broadcast(spark, nothing_fits_broadcast):
    texts = [
        None,
        "nan",
        "",
        "\N{LOCK}",
        "\N{FULLWIDTH DIGIT SEVEN}",
        *["same"] * 500,
        *map(str, range(500)),
    ]
    codes = {text: code for code, text in enumerate(sorted(set(texts) - {None}))}
    expected = [(text, codes["nan" if text is None else text]) for text in texts]
    assert_rows_equal(
        with_sorted_codes(make_df(spark, text=texts), {"text": "code"}), expected
    )


def test_collect_summary_raises_above_max_rows(spark):
    assert bounded.collect_summary(spark.range(5), max_rows=5).num_rows == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        bounded.collect_summary(spark.range(5), max_rows=4)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_replace_preserves_previous_table(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path))
    with pytest.raises(PySparkException, match="broken"):
        replace_table(
            spark.range(5).where("assert_true(id < 4, 'broken') IS NULL"), str(tmp_path)
        )
    assert load_table(spark, str(tmp_path)).count() == 3
    replace_table(spark.range(7), str(tmp_path))
    assert load_table(spark, str(tmp_path)).count() == 7


def test_loading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_table(spark, f"{tmp_path}/absent")
