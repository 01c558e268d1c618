"""Compute quantiles by iterative histogram refinement, without sorting the data.

Spark's ``percentile`` collects all distinct values of a group in one task. Here, each pass only counts
values per ordered bucket. The counts identify the bucket containing a target rank, and the next pass
subdivides that bucket, until its minimum and maximum are equal. Counts and flags need one pass,
continuous values need two to eight, and each pass shuffles only its histograms.

With a ``rank_error``, the search stops once a bucket contains at most that fraction of the values,
usually after the first pass. The estimate is deterministic and is always a value from the data.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.values import unpivot_finite_values

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))
DECILES = tuple(Fraction(k, 10) for k in range(11))
DEFAULT_RANK_ERROR = 0.001

# Each pass divides its bucket budget among the unresolved ranges, subject to a per-range minimum and maximum.
_BUCKETS_PER_PASS = 500_000
_MIN_BUCKETS = 16
_MAX_BUCKETS = 4096


class OrderStatistics(NamedTuple):
    """A group's value count and its values at the requested zero-based ranks."""

    n: int
    at: dict[int, float]


class Quantiles(NamedTuple):
    n: int
    values: list[float]


@dataclass(frozen=True)
class _SearchRange:
    """A range [lo, hi] of ``n`` values containing the target ``ranks``; ``below`` counts the group's smaller values."""

    group: tuple
    ranks: list[int]
    below: int
    n: int
    lo: float
    hi: float

    def nearer_end(self, rank: int) -> float:
        return self.lo if rank - self.below < self.n / 2 else self.hi


def _initial_bucket_sql(value: str) -> str:
    """Map any double to one of 41,000 ordered single-sign buckets: 2,300 for [0, 1], one per count below 960."""
    return f"int(signum({value})) * int(20481 - 4096 / (abs({value}) + 1) - 1048576 / (abs({value}) + 64))"


def _refined_bucket_sql(n_buckets: int) -> str:
    """Split [lo, hi] into equal-width buckets, or log-scale buckets if it spans many orders of magnitude."""
    log_scale_sql = "(ln(abs(value)) - ln(abs(lo))) / (ln(abs(hi)) - ln(abs(lo)))"
    return f"int({n_buckets} * if(hi / lo BETWEEN 0.001 AND 1000, (value - lo) / (hi - lo), {log_scale_sql}))"


def _collect_histograms(
    df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> dict[tuple, list[tuple]]:
    counts_df = df.groupBy(*keys, expr(bucket_sql).alias("bucket")).agg(
        F.min("value"), F.max("value"), F.sum("n")
    )
    histograms = defaultdict(list)
    for *key, lo, hi, n in zip(
        *collect_summary(counts_df.drop("bucket")).to_pydict().values()
    ):
        histograms[tuple(key)].append((lo, hi, n))
    return histograms


def _narrow_search_ranges(
    group: tuple, ranks: list[int], n_below: int, histogram: list[tuple]
) -> Iterator[_SearchRange]:
    for lo, hi, n in sorted(histogram):
        if bucket_ranks := ranks[
            bisect_left(ranks, n_below) : bisect_left(ranks, n_below + n)
        ]:
            yield _SearchRange(group, bucket_ranks, n_below, n, lo, hi)
        n_below += n


def _refine_searches(
    df: DataFrame, keys: Sequence[str], searches: list[_SearchRange]
) -> list[_SearchRange]:
    fields = [
        *(df.schema[key] for key in keys),
        *StructType.fromDDL("search int, lo double, hi double"),
    ]
    rows = [
        (*search.group, i, search.lo, search.hi) for i, search in enumerate(searches)
    ]
    ranges_df = create_local_df(df.sparkSession, rows, StructType(fields)).selectExpr(
        "*", f"{_initial_bucket_sql('lo')} AS area"
    )
    in_range_df = (
        df.selectExpr("*", f"{_initial_bucket_sql('value')} AS area")
        .join(broadcast(ranges_df), [*keys, "area"])
        .filter("value BETWEEN lo AND hi")
    )
    n_buckets = min(max(_BUCKETS_PER_PASS // len(searches), _MIN_BUCKETS), _MAX_BUCKETS)
    histograms = _collect_histograms(
        in_range_df, ["search"], _refined_bucket_sql(n_buckets)
    )
    return [
        subrange
        for i, search in enumerate(searches)
        for subrange in _narrow_search_ranges(
            search.group, search.ranks, search.below, histograms[i,]
        )
    ]


def select_ranks(
    df: DataFrame,
    keys: Sequence[str],
    get_ranks: Callable[[int], Iterable[int]],
    rank_error: float = 0.0,
    scan_groups: Callable[[set[tuple]], DataFrame] | None = None,
) -> dict[tuple, OrderStatistics]:
    """Find the values at the requested ranks in each group. Intended for a modest number of groups.

    ``df`` must have non-null ``keys``, a finite ``value`` and its frequency ``n``. ``get_ranks`` returns
    the target ranks for a given group size; a group's minimum and maximum are always exact. ``scan_groups``
    optionally provides a cheaper scan of the groups that remain unresolved after a pass.
    """
    stats, searches = {}, []
    for group, histogram in _collect_histograms(
        df, keys, _initial_bucket_sql("value")
    ).items():
        stats[group] = OrderStatistics(sum(n for _, _, n in histogram), {})
        searches += _narrow_search_ranges(
            group, sorted(get_ranks(stats[group].n)), 0, histogram
        )
    while True:
        unresolved = []
        for search in searches:
            if search.lo == search.hi or search.n <= rank_error * stats[search.group].n:
                stats[search.group].at.update(
                    {rank: search.nearer_end(rank) for rank in search.ranks}
                )
            else:
                unresolved.append(search)
        if not unresolved:
            return stats
        searches = _refine_searches(
            scan_groups({search.group for search in unresolved}) if scan_groups else df,
            keys,
            unresolved,
        )


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    probabilities: Sequence[Fraction],
    rank_error: float = 0.0,
    scan_groups: Callable[[set[tuple]], DataFrame] | None = None,
) -> dict[tuple, Quantiles]:
    """Compute quantiles per group, with linear interpolation when exact. See ``select_ranks`` for the input schema."""

    def get_quantile_ranks(n: int) -> list[Fraction | int]:
        return [
            round(p * (n - 1)) if rank_error else p * (n - 1) for p in probabilities
        ]

    def get_bounding_ranks(n: int) -> set[int]:
        return {
            round_fn(rank)
            for rank in get_quantile_ranks(n)
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(values_by_rank: dict[int, float], rank: Fraction | int) -> float:
        lower = Fraction(values_by_rank[math.floor(rank)])
        upper = Fraction(values_by_rank[math.ceil(rank)])
        return float(lower + (upper - lower) * (rank % 1))

    return {
        group: Quantiles(
            n, [interpolate(values_by_rank, rank) for rank in get_quantile_ranks(n)]
        )
        for group, (n, values_by_rank) in select_ranks(
            df, keys, get_bounding_ranks, rank_error, scan_groups
        ).items()
    }


def feature_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[Fraction],
    rank_error: float = 0.0,
) -> dict[str, Quantiles]:
    """Compute quantiles of each feature's finite values, if any. Later passes scan only unresolved features."""

    def scan_groups(groups: Iterable[tuple]) -> DataFrame:
        positions = sorted(position for (position,) in groups)
        values_df = unpivot_finite_values(
            df, [features[position] for position in positions]
        )
        original_position_sql = (
            f"array({', '.join(map(str, positions))})[position] AS position"
        )
        return values_df.selectExpr(original_position_sql, "value", "1L AS n")

    values_df = unpivot_finite_values(df, features).withColumn("n", lit(1))
    quantiles_by_group = grouped_quantiles(
        values_df, ["position"], probabilities, rank_error, scan_groups
    )
    return {
        features[position]: quantiles
        for (position,), quantiles in quantiles_by_group.items()
    }
