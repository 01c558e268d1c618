"""Jobs that monitor monthly feature drift and model decay against a baseline."""

import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from lurewatch.functions.expressions import with_expressions
from lurewatch.functions.urls import URL_FEATURES, with_url_features
from lurewatch.inputs import (
    BASELINE_END,
    split_by_date,
    load_labelled_scans,
    load_labelled_source,
    truncate_to_month,
)
from lurewatch.models import naive_bayes
from lurewatch.operators import drift
from lurewatch.operators.bounded import collect_summary, create_local_df
from lurewatch.operators.cleaning import fill_missing, medians
from lurewatch.operators.metrics import confusion_counts, with_rates
from lurewatch.operators.verdicts import filter_valid_requests
from lurewatch.sources.drift_store import DriftStore
from lurewatch.sources.storage import cached, checkpoint, resolve_output_dir
from lurewatch.sources.tables import MEASURES, read_table


def _scan_value_counts(
    spark: SparkSession, data_dir: str, baseline_end: datetime.date
) -> list[DataFrame]:
    """Return checkpointed feature value counts for the baseline and for the subsequent months."""
    baseline_scans, monitored_scans = split_by_date(
        load_labelled_scans(spark, data_dir), baseline_end
    )
    value_counts = drift.count_feature_values(
        baseline_scans, MEASURES
    ), drift.count_feature_values(monitored_scans, MEASURES, "period")
    return [checkpoint(counts) for counts in value_counts]


def _collect_months(scans: DataFrame) -> list[datetime.date]:
    return sorted(
        collect_summary(scans.select("period").distinct())["period"].to_pylist()
    )


def _select_monthly_metrics(metrics: DataFrame, *columns: str) -> DataFrame:
    return metrics.selectExpr("period AS month_start", *columns)


def store_baseline(store: DriftStore, scans: DataFrame) -> DataFrame:
    """Compute baseline statistics for the measures in ``scans`` and overwrite the stored baseline."""
    with cached(drift.count_feature_values(scans, MEASURES)) as counts:
        return store.replace_baseline(drift.describe_baseline(counts))


def baseline_histograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_end: datetime.date = BASELINE_END,
) -> DataFrame:
    """Overwrite the stored drift baseline and return its 20-bin histograms."""
    store = DriftStore(
        spark, resolve_output_dir(spark, "baseline_histograms", output_dir)
    )
    baseline_scans, _ = split_by_date(
        load_labelled_scans(spark, data_dir), baseline_end
    )
    return drift.explode_histograms(store_baseline(store, baseline_scans))


def kl_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime.date = BASELINE_END
) -> DataFrame:
    """Compute each measure's monthly Kullback-Leibler divergence, using both separate and shared bin ranges."""
    return _select_monthly_metrics(
        drift.kl_divergences(*_scan_value_counts(spark, data_dir, baseline_end)),
        "feature",
        "kl",
        "kl_shared",
    )


def psi_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime.date = BASELINE_END
) -> DataFrame:
    """Compute each measure's monthly population stability index over the baseline's exact deciles."""
    baseline_counts, monthly_counts = _scan_value_counts(spark, data_dir, baseline_end)
    return _select_monthly_metrics(
        drift.measure_drift(drift.describe_baseline(baseline_counts), monthly_counts),
        "feature",
        "n_bins",
        "psi",
    )


def approx_psi_drift(
    spark: SparkSession, data_dir: str, baseline_end: datetime.date = BASELINE_END
) -> DataFrame:
    """Compute the monthly population stability index over approximate deciles, shuffling only bin counts."""
    drift_metrics = drift.estimate_psi(
        *split_by_date(load_labelled_scans(spark, data_dir), baseline_end), MEASURES
    )
    return _select_monthly_metrics(
        drift_metrics, "feature", "n_values", "deciles", "psi"
    )


def drift_monitor_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    baseline_end: datetime.date = BASELINE_END,
) -> DataFrame:
    """Compare each month of scans with the baseline and raise alerts for the latest month.

    Writes ``baseline``, ``alerts`` and ``history``. The history records each month once per ``baseline_end``.
    """
    store = DriftStore(
        spark, resolve_output_dir(spark, "drift_monitor_job", output_dir)
    )
    baseline_scans, monitored_scans = split_by_date(
        load_labelled_scans(spark, data_dir), baseline_end
    )
    with cached(
        drift.count_feature_values(monitored_scans, MEASURES, "period")
    ) as counts:
        drift_metrics = drift.measure_drift(
            store_baseline(store, baseline_scans), counts
        )
        recorded_metrics = store.record(
            drift_metrics.withColumn("baseline_end", lit(baseline_end)), "baseline_end"
        )
    latest_month = max(_collect_months(monitored_scans), default=None)
    store.raise_alerts(recorded_metrics, latest_month)
    flagged = recorded_metrics.withColumn(
        "alert", col("drifted") & col("period").eqNullSafe(latest_month)
    )
    return _select_monthly_metrics(flagged, "feature", "kl", "psi", "drifted", "alert")


def rolling_baseline_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute month-over-month drift, as for a model that is retrained monthly.

    Compares all months at once, records the results in ``history`` and saves the latest month as ``baseline``.
    """
    store = DriftStore(
        spark, resolve_output_dir(spark, "rolling_baseline_drift", output_dir)
    )
    scans = load_labelled_scans(spark, data_dir).filter("scanned_at IS NOT NULL")
    scans = scans.withColumn("period", truncate_to_month("scanned_at"))
    months = _collect_months(scans)
    month_pairs = broadcast(
        create_local_df(spark, pairwise(months), "baseline_month date, period date")
    )
    with cached(drift.count_feature_values(scans, MEASURES, "period")) as counts:
        monthly_baselines = checkpoint(
            drift.describe_baseline(counts)
        ).withColumnRenamed("period", "baseline_month")
        drift_metrics = drift.measure_drift(
            monthly_baselines.join(month_pairs, "baseline_month"), counts
        )
        recorded_metrics = store.record(
            drift_metrics.join(month_pairs, "period"), "baseline_month"
        )
    latest_baseline = monthly_baselines.filter(
        col("baseline_month") == lit(max(months, default=None))
    )
    store.replace_baseline(latest_baseline.drop("baseline_month"))
    return _select_monthly_metrics(
        recorded_metrics, "feature", "baseline_month", "kl", "psi", "drifted"
    )


def _url_feature_counts(urls: DataFrame, group_col: str | None = None) -> DataFrame:
    """Count URL feature values, deduplicating repeated URLs before feature extraction.

    Doubles are rounded to nine decimal places so that equal entropies match despite floating-point error.
    """
    features = with_url_features(urls.groupBy(urls.columns).count())
    rounding_exprs = {
        name: f"rint({name} * 1e9) / 1e9"
        for name, dtype in features.dtypes
        if dtype == "double"
    }
    return checkpoint(
        drift.count_feature_values(
            with_expressions(features, rounding_exprs), URL_FEATURES, group_col, "count"
        )
    )


def url_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly feature drift of requested URLs relative to the labelled training URLs."""
    baseline = drift.describe_baseline(
        _url_feature_counts(
            load_labelled_source(spark, data_dir, "labelled_urls").select("url")
        )
    )
    requests = filter_valid_requests(read_table(spark, data_dir, "url_requests"))
    distinct_requests = requests.select(
        "request_id", "url", truncate_to_month("requested_at").alias("period")
    ).distinct()
    drift_metrics = drift.measure_drift(
        baseline, _url_feature_counts(distinct_requests.drop("request_id"), "period")
    )
    return _select_monthly_metrics(
        drift_metrics,
        "feature",
        "n_values",
        "psi",
        f"psi > {drift.PSI_THRESHOLD} AS drifted",
    )


def model_decay_by_month(
    spark: SparkSession, data_dir: str, baseline_end: datetime.date = BASELINE_END
) -> DataFrame:
    """Train naive Bayes on the baseline scans and compute its accuracy and F1 for each subsequent month."""
    baseline_scans, monitored_scans = split_by_date(
        load_labelled_scans(spark, data_dir), baseline_end
    )
    if baseline_scans.isEmpty():
        monitored_scans = monitored_scans.limit(0)
    fill_values = medians(baseline_scans, MEASURES)
    scored = naive_bayes.fit_and_score(
        fill_missing(baseline_scans, fill_values),
        fill_missing(monitored_scans, fill_values),
        MEASURES,
    )
    return _select_monthly_metrics(
        with_rates(confusion_counts(scored, ["period"])),
        "tp",
        "fp",
        "tn",
        "fn",
        "accuracy",
        "f1",
    )
