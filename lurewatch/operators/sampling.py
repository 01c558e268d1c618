"""Deterministic train/test splits, folds and samples.

All assignments are derived from a hash of each row's unique key, so they do not depend on row order,
partitioning or task retries.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    pmod,
    when,
)

from lurewatch.functions.expressions import quoted
from lurewatch.functions.numeric import SEED, deterministic_uniform
from lurewatch.operators.quantiles import select_ranks

TEST_FRACTION = 0.2
NUM_FOLDS = 5

_COPIES_PER_ROW = 10_000
_HOT_KEY_FRACTION = 0.001
_VALUES_PER_TASK = 4_000_000
_SAMPLE_SALTS = 32


def _detect_hot_keys(df: DataFrame) -> tuple[Column, int]:
    """Return a predicate for hot ``_content`` hashes (frequent by both fraction and count) and the total row count."""

    def build_hash_filter(hashes: Sequence[int]) -> Column:
        return expr(
            f"_content IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )

    if (n_rows := df.count()) <= _COPIES_PER_ROW:
        return build_hash_filter([]), n_rows
    [(candidates,)] = df.freqItems(["_content"], _HOT_KEY_FRACTION).collect()
    counts = (
        df.groupBy(when(build_hash_filter(candidates), col("_content")))
        .count()
        .collect()
    )
    return (
        build_hash_filter(
            [
                row_hash
                for row_hash, n in counts
                if row_hash is not None and n > _COPIES_PER_ROW
            ]
        ),
        n_rows,
    )


def with_content_key(df: DataFrame, key: str) -> DataFrame:
    """Add a surrogate key by hashing each row's content with a sequence number that distinguishes duplicates.

    Rows are shuffled once, with the partition count based on their uncompressed size; duplicates are then counted and
    expanded again. To avoid skew, only hot keys are counted before the shuffle and distributed across tasks in
    chunks.
    """
    columns = [quoted(column) for column in df.columns]
    # Hash functions skip nulls, so include a null mask to distinguish (null, 1) from (1, null).
    hash_inputs = f"{', '.join(columns)}, array({', '.join(f'{column} IS NULL' for column in columns)})"
    hashed_df = df.selectExpr(f"xxhash64({hash_inputs}) AS _content", *columns)
    is_hot_key, n_rows = _detect_hot_keys(hashed_df)
    n_partitions = max(
        math.ceil(n_rows * len(columns) / _VALUES_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )

    def count_duplicates(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy("_content", *columns).agg(count("*").alias("_copies"))

    non_hot_df = count_duplicates(
        hashed_df.filter(~is_hot_key).repartition(n_partitions, "_content")
    )
    hot_chunks_df = count_duplicates(hashed_df.filter(is_hot_key)).selectExpr(
        "*", f"explode(sequence(1, _copies, {_COPIES_PER_ROW})) _first"
    )
    chunk_end_sql = f"least(_first + {_COPIES_PER_ROW - 1}, _copies) AS _last"
    hot_df = hot_chunks_df.repartition(n_partitions, "_content", "_first").selectExpr(
        *columns, "_first", chunk_end_sql
    )
    copy_ranges_df = hot_df.union(non_hot_df.selectExpr(*columns, "1L", "_copies"))
    numbered_df = copy_ranges_df.withColumn(
        "_copy", expr("explode(sequence(_first, _last))")
    )
    return numbered_df.selectExpr(
        f"xxhash64({hash_inputs}, _copy) AS {quoted(key)}", *columns
    )


def _assign_stratified_bucket(
    df: DataFrame,
    key: str,
    label: str | None,
    seed: int,
    get_boundaries: Callable[[int], list[int]],
) -> Column:
    """Bucket each label's rows by seeded random value, at the ranks ``get_boundaries`` returns for its row count.

    Only the values at the boundaries are looked up. The rows themselves are neither sorted nor shuffled.
    """
    stratum = coalesce(col(label).cast("string"), lit("")) if label else lit("")
    value = deterministic_uniform(key, seed)
    values_df = df.select(
        stratum.alias("stratum"), value.alias("value"), lit(1).alias("n")
    )
    bucket = lit(0)
    for (stratum_name,), (n, thresholds) in select_ranks(
        values_df, ["stratum"], get_boundaries
    ).items():
        stratum_bucket = sum(
            (
                (value >= thresholds[rank]).cast("int")
                for rank in get_boundaries(n)
                if rank < n
            ),
            lit(0),
        )
        bucket = when(stratum == stratum_name, stratum_bucket).otherwise(bucket)
    return bucket


def _fold_starts(start_rank: int, n: int, folds: int) -> list[int]:
    return [n - (n - start_rank) * (folds - fold) // folds for fold in range(1, folds)]


def with_split(
    df: DataFrame,
    key: str,
    label: str | None = "label",
    test_share: float = TEST_FRACTION,
    folds: int = 0,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split``: 'test' for ``test_share`` of each label, to the nearest row, otherwise 'train'.

    With ``label=None``, the split is not stratified. If ``folds`` is set, training rows are also
    assigned a ``fold`` as in ``with_folds``; test rows get -1.
    """

    def get_boundaries(n: int) -> list[int]:
        n_test = round(n * test_share)
        return [n_test, *_fold_starts(n_test, n, folds)]

    bucket = _assign_stratified_bucket(df, key, label, seed, get_boundaries)
    split_df = df.withColumn("split", when(bucket == 0, "test").otherwise("train"))
    return split_df.withColumn("fold", bucket - 1) if folds else split_df


def with_folds(
    df: DataFrame,
    key: str,
    label: str = "label",
    folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a zero-based, stratified ``fold``. Within each label, fold sizes differ by at most one row."""
    return df.withColumn(
        "fold",
        _assign_stratified_bucket(
            df, key, label, seed, lambda n: _fold_starts(0, n, folds)
        ),
    )


def _top_k_with_row_number(
    df: DataFrame, k: int, *order_cols: Column | str
) -> DataFrame:
    """Select the top ``k`` rows before numbering them, so the unpartitioned window sees at most ``k`` rows."""
    top_k_df = df.orderBy(*order_cols).limit(k)
    return top_k_df.select(
        F.row_number().over(Window.orderBy(*order_cols)).alias("sample_no"), "*"
    )


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer, and add a one-based ``sample_no``."""
    return _top_k_with_row_number(
        df.withColumn("_draw", deterministic_uniform(key, seed)), size, "_draw", key
    ).drop("_draw")


def sample_strata(
    df: DataFrame, key: str, stratum_col: str, size: int, seed: int = SEED
) -> DataFrame:
    """Sample at most ``size`` rows with an equal quota per non-null stratum, numbered in stratum order.

    A table with at most ``size`` rows is returned in full. Unused quota is not redistributed.
    """
    [(n_rows, n_strata)] = df.agg(count("*"), count_distinct(stratum_col)).collect()
    sample_df = df.withColumn("_draw", deterministic_uniform(key, seed))
    if n_rows > size:
        sample_df = sample_df.filter(col(stratum_col).isNotNull())
        quota = size // max(n_strata, 1)
        # Prefilter per salt bucket to limit skew: a row in its stratum's top-k is also in its bucket's top-k.
        for partition_cols in (
            [stratum_col, pmod(F.hash(key), lit(_SAMPLE_SALTS))],
            [stratum_col],
        ):
            row_number = F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy("_draw", key)
            )
            sample_df = (
                sample_df.withColumn("_place", row_number)
                .filter(col("_place") <= quota)
                .drop("_place")
            )
    return _top_k_with_row_number(
        sample_df, size, asc_nulls_last(stratum_col), "_draw", key
    ).drop("_draw")
