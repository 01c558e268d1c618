"""Helpers for building small test tables and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lurewatch.definitions import load_definition
from lurewatch.sources.tables import SCHEMAS, table_path


def make_df(spark: SparkSession, n_partitions: int = 3, **columns) -> DataFrame:
    """Build a DataFrame from the given columns, preserving NaN and mapping None to null."""
    return spark.createDataFrame(pa.table(columns)).repartition(n_partitions)


def add_file(
    data_dir: Path, table_name: str, rows: pa.Table | Iterable[Mapping]
) -> None:
    """Append a Parquet file to an input table. Columns missing from dict rows are written as null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    table = (
        rows if isinstance(rows, pa.Table) else pa.Table.from_pylist(list(rows), schema)
    )
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    # Spark ignores underscore-prefixed files, so a running stream never reads a partially written file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(target_path)


def load(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, table_name))


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def impute_median(df: pd.DataFrame) -> pd.DataFrame:
    values = df.astype(float).replace([np.inf, -np.inf], np.nan)
    return values.fillna(values.median()).fillna(0.0)


def pairwise_auc(labels: Sequence, scores: Sequence[float]) -> float:
    labels, scores = np.asarray(labels, bool), np.asarray(scores)
    return (
        float(
            np.mean(
                [np.mean(np.sign(score - scores[~labels])) for score in scores[labels]]
            )
            + 1
        )
        / 2
    )


def run_sql_definition(data_dir: str | Path, job_name: str) -> pa.Table:
    """Run a job's SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if (path := Path(table_path(str(data_dir), table))).exists():
                conn.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(conn.sql(load_definition(job_name)))


def _to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )

    def sort_key(row: Sequence) -> tuple:
        rounded_floats = [
            round(value, 6) if math.isfinite(value) else 0
            for value in row
            if isinstance(value, float)
        ]
        return [
            repr(value) if not isinstance(value, float) else "" for value in row
        ], rounded_floats

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results contain the same rows, ignoring row order."""
    actual = _to_sorted_rows(actual)
    expected = _to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_definition(
    result: DataFrame, data_dir: str | Path, job_name: str
) -> None:
    expected = run_sql_definition(data_dir, job_name)
    assert result.columns == expected.column_names
    assert_rows_equal(result, expected)
