"""Compare feature distributions between a baseline and later periods.

All metrics are computed from *value counts*: rows of (period, feature, value, n), without ``period``
for a baseline. Counts require a single scan of a wide table, are small for discrete features, and are
additive across micro-batches, so streaming and batch jobs produce the same metrics.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, size, struct
from pyspark.sql.types import StructType

from lurewatch.functions.expressions import name_at, with_expressions
from lurewatch.functions.numeric import EPSILON
from lurewatch.operators.bounded import (
    broadcast_if_small,
    collect_summary,
    create_local_df,
)
from lurewatch.operators.quantiles import (
    DECILES,
    DEFAULT_RANK_ERROR,
    feature_quantiles,
    grouped_quantiles,
)
from lurewatch.operators.values import unpivot_finite_values, value_counts
from lurewatch.sources.storage import checkpoint

HISTOGRAM_BINS = 20
KL_THRESHOLD = 0.1
PSI_THRESHOLD = 0.1

# Streaming state per period and feature: the value range, bin counts, and derived drift metrics.
DRIFT_STATE_SCHEMA = (
    "period date, feature string, n_values bigint, kl double, psi double, drifted boolean, "
    "lo double, hi double, histogram_counts array<bigint>, decile_counts array<bigint>"
)

# Maximum bins per binning scheme. "histogram" is equal-width over one distribution's range, "shared" is
# equal-width over the combined range of both, and "decile" uses the baseline's deciles as edges.
_MAX_BINS = {
    "histogram": HISTOGRAM_BINS,
    "shared": HISTOGRAM_BINS,
    "decile": len(DECILES) - 1,
}


def count_feature_values(
    df: DataFrame,
    features: Sequence[str],
    by: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Return value counts for a wide table, with ``by`` as ``period`` and rows weighted by ``weight_col``."""
    counts = value_counts(df, features, [by] if by else [], weight_col)
    period_cols = [col(by).alias("period")] if by else []
    return counts.select(
        *period_cols, name_at(features, "position").alias("feature"), "value", "n"
    )


def _keys(*dfs: DataFrame) -> list[str]:
    """Return the distribution key columns present in all of the DataFrames."""
    return [
        key for key in ("period", "feature") if all(key in df.columns for df in dfs)
    ]


def _equal_width_edges(lo: str, hi: str) -> Column:
    """Build equal-width bin edges from lo to hi. If they are equal, center a range of width 1 on that value."""
    start = f"if({lo} = {hi}, {lo} - 0.5D, {lo})"
    end = f"if({lo} = {hi}, {hi} + 0.5D, {hi})"
    edge_sql = f"if(i = {HISTOGRAM_BINS}, {end}, {start} + i * (({end} - {start}) / {HISTOGRAM_BINS}))"
    return expr(f"transform(sequence(0, {HISTOGRAM_BINS}), i -> {edge_sql})")


def _value_ranges(counts: DataFrame) -> DataFrame:
    return counts.groupBy(_keys(counts)).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def _bin_counts(counts: DataFrame, edges_df: DataFrame, *schemes: str) -> DataFrame:
    """Add ``n_values`` to ``edges_df``, plus ``<scheme>_counts`` computed from each ``<scheme>_edges`` column.

    Bins include their lower edge, and the last also includes its upper edge. A single edge defines one bin.
    Out-of-range values count only toward ``n_values``. Bin counts are differences of cumulative counts at
    adjacent edges, because computing a bin index could misplace values that fall exactly on an edge.
    """
    agg_exprs = [F.sum("n").alias("n_values")]
    bin_exprs = []
    for scheme in schemes:
        edges_col, cumulative_col, overflow_col = (
            f"{scheme}_edges",
            f"{scheme}_reaching",
            f"{scheme}_beyond",
        )
        edge_sums = (
            f"sum(if(value >= get({edges_col}, {i}), n, 0))"
            for i in range(_MAX_BINS[scheme])
        )
        agg_exprs.append(expr(f"array({', '.join(edge_sums)}) AS {cumulative_col}"))
        agg_exprs.append(
            expr(
                f"sum(if(value > element_at({edges_col}, -1), n, 0)) AS {overflow_col}"
            )
        )
        last_bin = f"greatest(size({edges_col}) - 2, 0)"
        bin_count_sql = f"{cumulative_col}[i] - if(i = {last_bin}, {overflow_col}, {cumulative_col}[i + 1])"
        bin_exprs.append(
            f"transform(sequence(0, {last_bin}), i -> {bin_count_sql}) AS {scheme}_counts"
        )
    joined_df = counts.join(edges_df, _keys(counts, edges_df))
    aggregated_df = (
        joined_df.groupBy(_keys(joined_df))
        .agg(*agg_exprs)
        .join(edges_df, _keys(edges_df))
    )
    return aggregated_df.selectExpr(
        *joined_df.drop("value", "n").columns, "n_values", *bin_exprs
    )


def _sum_over_bins(baseline_col: str, current_col: str, term: str) -> Column:
    """Sum the SQL expression ``term`` over bins, with ``old`` and ``new`` bound to the baseline and current counts."""
    return expr(
        f"reduce(zip_with({baseline_col}, {current_col}, (old, new) -> {term}), 0D, (sum, x) -> sum + x)"
    )


def _kl_divergence(scheme: str) -> Column:
    def smooth(proportion: str) -> str:
        return f"(({proportion} + {EPSILON}) / {1 + HISTOGRAM_BINS * EPSILON}D)"

    p = smooth("old / baseline_n")
    q = smooth("new / n_values")
    return _sum_over_bins(
        f"baseline_{scheme}_counts", f"{scheme}_counts", f"{p} * ln({p} / {q})"
    )


def _psi() -> Column:
    expected = f"if(old = 0, {EPSILON}, old / baseline_n)"
    actual = f"if(new = 0, {EPSILON}, new / n_values)"
    term = f"({actual} - {expected}) * ln({actual} / {expected})"
    return _sum_over_bins("baseline_decile_counts", "decile_counts", term)


def _as_baseline(binned_df: DataFrame) -> DataFrame:
    renames = {
        name: f"baseline_{name}"
        for name in binned_df.columns
        if name.endswith("_counts")
    }
    return binned_df.withColumnsRenamed({"n_values": "baseline_n", **renames})


def describe_baseline(counts: DataFrame) -> DataFrame:
    """Summarize a baseline for drift detection, with one row per feature (and period, if present).

    Each row holds ``n_values`` and the edges and counts of two binning schemes: ``histogram``
    (equal-width bins) and ``decile`` (bins between the distinct exact deciles).
    """
    keys = _keys(counts)
    rows = [
        (*key, sorted(set(q.values)))
        for key, q in grouped_quantiles(counts, keys, DECILES).items()
    ]
    schema = StructType(
        [
            *(counts.schema[key] for key in keys),
            *StructType.fromDDL("decile_edges array<double>"),
        ]
    )
    edges_df = create_local_df(counts.sparkSession, rows, schema).withColumn(
        "histogram_edges",
        _equal_width_edges("decile_edges[0]", "element_at(decile_edges, -1)"),
    )
    return _bin_counts(counts, broadcast(edges_df), "histogram", "decile")


def explode_histograms(baseline: DataFrame) -> DataFrame:
    """Explode the histograms from ``describe_baseline`` into one row per feature and bin."""
    return baseline.selectExpr(
        "*", "posexplode(histogram_counts) AS (bin, n)"
    ).selectExpr(
        "feature",
        "bin",
        "histogram_edges[bin] AS lower_edge",
        "histogram_edges[bin + 1] AS upper_edge",
        "n AS n_values",
        "n / n_values AS share",
    )


def measure_drift(
    baseline: DataFrame,
    counts: DataFrame,
    kl_threshold: float = KL_THRESHOLD,
    psi_threshold: float = PSI_THRESHOLD,
) -> DataFrame:
    """Return (period, feature, n_values, n_bins, kl, psi, drifted) for each feature with values in both inputs.

    ``baseline`` comes from ``describe_baseline`` and is also joined on ``period`` if it has that column.
    ``kl`` bins each distribution over its own range, so it compares shapes and misses a pure location
    shift. ``psi`` uses the baseline's ``n_bins`` decile bins and detects such shifts.
    """
    binned_df = _bin_against_baseline(baseline, counts, _value_ranges(counts))
    return _with_drift_metrics(binned_df, kl_threshold, psi_threshold).select(
        *_keys(counts),
        "n_values",
        size("decile_counts").alias("n_bins"),
        "kl",
        "psi",
        "drifted",
    )


def _bin_against_baseline(
    baseline: DataFrame, counts: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Aggregate counts into equal-width bins over ``ranges`` and baseline decile bins, joined to the baseline counts."""
    edges_df = ranges.join(_as_baseline(baseline), _keys(counts, baseline))
    edges_df = edges_df.withColumn("histogram_edges", _equal_width_edges("lo", "hi"))
    return _bin_counts(counts, broadcast_if_small(edges_df), "histogram", "decile")


def _with_drift_metrics(
    binned_df: DataFrame, kl_threshold: float, psi_threshold: float
) -> DataFrame:
    metrics_df = binned_df.withColumns(
        {"kl": _kl_divergence("histogram"), "psi": _psi()}
    )
    return metrics_df.withColumn(
        "drifted", (col("kl") > kl_threshold) | (col("psi") > psi_threshold)
    )


def update_drift_state(
    baseline: DataFrame,
    state_df: DataFrame,
    counts: DataFrame,
    load_previous_counts: Callable[[], DataFrame],
) -> DataFrame:
    """Return the rows to upsert into ``state_df`` (see ``DRIFT_STATE_SCHEMA``) for a new batch of ``counts``.

    Bin counts are updated incrementally while a distribution's range is unchanged. Its history is read with
    ``load_previous_counts`` and rebinned only when new values widen the range, which becomes rarer over time.
    """
    keys = ["period", "feature"]
    previous_state = state_df.select(
        *keys,
        struct("lo", "hi", "n_values", "histogram_counts", "decile_counts").alias(
            "known"
        ),
    )
    ranges = (
        _value_ranges(counts)
        .join(previous_state, keys, "left")
        .selectExpr(
            *keys,
            "least(lo, known.lo) AS lo",
            "greatest(hi, known.hi) AS hi",
            "lo < known.lo OR hi > known.hi AS widened",
            "if(lo < known.lo OR hi > known.hi, null, known) AS known",
        )
    )
    ranges = checkpoint(ranges)
    widened_df = ranges.filter("widened").select(*keys)
    if (widened_keys := collect_summary(widened_df)).num_rows:
        period_filter, feature_filter = (
            col(key).isin(widened_keys[key].unique().to_pylist()) for key in keys
        )
        counts = counts.unionByName(
            load_previous_counts()
            .filter(period_filter & feature_filter)
            .join(broadcast(widened_df), keys, "semi")
        )

    merge_exprs = {"n_values": "n_values + coalesce(known.n_values, 0)"}
    for counts_col in ("histogram_counts", "decile_counts"):
        merge_exprs[counts_col] = (
            f"transform({counts_col}, (n, i) -> n + coalesce(known.{counts_col}[i], 0))"
        )
    binned_df = with_expressions(
        _bin_against_baseline(baseline, counts, ranges), merge_exprs
    )
    return _with_drift_metrics(binned_df, KL_THRESHOLD, PSI_THRESHOLD).select(
        *state_df.columns
    )


def kl_divergences(baseline_counts: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (period, feature, kl, kl_shared), where ``kl_shared`` bins both inputs over their combined range."""
    ranges = _value_ranges(counts).join(
        _value_ranges(baseline_counts).toDF("feature", "base_lo", "base_hi"), "feature"
    )
    edges_df = broadcast_if_small(ranges).withColumn(
        "shared_edges",
        _equal_width_edges("least(lo, base_lo)", "greatest(hi, base_hi)"),
    )

    def build_histograms(df: DataFrame, lo: str, hi: str) -> DataFrame:
        binned_df = _bin_counts(
            df,
            edges_df.withColumn("histogram_edges", _equal_width_edges(lo, hi)),
            "histogram",
            "shared",
        )
        return binned_df.select(
            *_keys(counts), "n_values", "histogram_counts", "shared_counts"
        )

    baseline_bins = _as_baseline(
        build_histograms(baseline_counts, "base_lo", "base_hi")
    )
    joined_df = build_histograms(counts, "lo", "hi").join(baseline_bins, _keys(counts))
    return joined_df.select(
        *_keys(counts),
        _kl_divergence("histogram").alias("kl"),
        _kl_divergence("shared").alias("kl_shared"),
    )


def estimate_psi(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return (period, feature, n_values, deciles, psi) for two wide tables, using approximate deciles as bin edges.

    Values are aggregated directly into bins, so the shuffle size does not grow with the data.
    """

    def to_unit_counts(df: DataFrame, *id_cols: str) -> DataFrame:
        values = unpivot_finite_values(df, features, id_cols)
        return values.select(
            *id_cols,
            name_at(features, "position").alias("feature"),
            "value",
            lit(1).alias("n"),
        )

    deciles = feature_quantiles(baseline_df, features, DECILES, DEFAULT_RANK_ERROR)
    edge_rows = [
        (feature, q.values, sorted(set(q.values))) for feature, q in deciles.items()
    ]
    schema = "feature string, deciles array<double>, decile_edges array<double>"
    edges_df = broadcast(create_local_df(current_df.sparkSession, edge_rows, schema))
    baseline_bins = _bin_counts(to_unit_counts(baseline_df), edges_df, "decile").select(
        "feature", "n_values", "decile_counts"
    )
    joined_df = _bin_counts(
        to_unit_counts(current_df, "period"), edges_df, "decile"
    ).join(_as_baseline(baseline_bins), "feature")
    return joined_df.select(
        "period", "feature", "n_values", "deciles", _psi().alias("psi")
    )
