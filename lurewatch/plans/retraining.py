"""Jobs that persist training runs, score new rows with them and track them across months."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, lag, lit, struct, when

from lurewatch.concurrency import job_pool
from lurewatch.explain.importance import TREND_MODELS
from lurewatch.inputs import (
    BASELINE_END,
    split_by_date,
    load_labelled_source,
    truncate_to_month,
)
from lurewatch.models.preparation import FeatureTable
from lurewatch.models.run_store import RunDraft, RunStore
from lurewatch.models.training import train_models
from lurewatch.operators import harmonize
from lurewatch.operators.bounded import collect_summary
from lurewatch.sources.csv_files import read_csv
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import resolve_output_dir
from lurewatch.sources.tables import MEASURES, read_table

MAX_PARALLEL_RUNS = 6


def _train_on_scans(
    labelled: DataFrame, draft: RunDraft, month_start: datetime.date | None = None
) -> DataFrame:
    """Preprocess scans as in the main run, train and save a run, and return each scan's ``split`` and label."""
    feature_table, _ = FeatureTable.of(labelled, MEASURES).without_redundant()
    model_inputs, preprocessor = feature_table.model_inputs("scan_id")
    train_models(model_inputs, "scan_id", preprocessor, draft, month_start=month_start)
    return model_inputs.select("scan_id", "split", "label")


def apply_stored_run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime.date = BASELINE_END,
) -> DataFrame:
    """Train on the scans before ``training_end``, save the run, and score all raw scans using only the saved run.

    The target is binarised and must have two or three distinct values. Later and undated scans get the split 'new'
    and a null label, and do not affect training.
    """
    store = RunStore(
        spark, resolve_output_dir(spark, "apply_stored_run_job", output_dir)
    )
    scans = read_table(spark, data_dir, "page_scans")
    training_scans, _ = split_by_date(scans, training_end)
    labelled = harmonize.with_filled_binary_label(
        training_scans.withColumnRenamed("class_label", "label")
    )
    draft = store.begin()
    split_assignments = _train_on_scans(labelled, draft)
    scans_with_split = (
        spread(scans)
        .join(split_assignments, "scan_id", "left")
        .fillna({"split": "new"})
    )
    scores = store.score(scans_with_split, ["scan_id", "split", "label"], draft.run_id)
    return scores.select(
        "scan_id", "model_name", "split", "label", "p1", "prediction", "is_best"
    )


def score_csv(
    spark: SparkSession, csv_path: str, store_dir: str, run_id: int | None = None
) -> DataFrame:
    """Score raw CSV rows with a saved run (the latest by default), preserving the url and source columns."""
    standardized = harmonize.standardize_table(spread(read_csv(spark, csv_path)))
    return RunStore(spark, store_dir).score(
        standardized,
        [name for name, dtype in standardized.dtypes if dtype == "string"],
        run_id,
    )


def _best_model_trend(store: RunStore, n_runs: int) -> DataFrame:
    """Return the best model's importances for each of the latest ``n_runs`` monthly runs, with run-over-run deltas."""
    best_model = F.max(
        when(col("model_rank") == 1, struct("model_id", "model_name", "accuracy"))
    ).alias("best")
    runs = (
        store.table("run_results")
        .dropna(subset="month_start")
        .groupBy("run_id", "month_start", "n_rows")
        .agg(best_model)
    )
    runs = (
        runs.orderBy(desc("month_start"))
        .limit(n_runs)
        .select("run_id", "month_start", "n_rows", "best.*")
    )
    features = store.table("run_features").join(broadcast(runs), "run_id")
    importances = store.table("run_importances").select(
        "model_id", "feature", "importance"
    )
    history = features.join(importances, ["model_id", "feature"], "left")
    importance = coalesce("importance", lit(0.0))
    return history.select(
        "run_id",
        "month_start",
        "n_rows",
        col("model_name").alias("best_model"),
        "accuracy",
        "feature",
        "used",
        importance.alias("importance"),
        (
            importance
            - lag(importance).over(Window.partitionBy("feature").orderBy("month_start"))
        ).alias("delta"),
    )


def monthly_retraining_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: int = TREND_MODELS,
    parallel_runs: int = MAX_PARALLEL_RUNS,
) -> DataFrame:
    """Retrain on all scans up to the end of each month and track the best models' feature importances.

    Months that already have a run in ``output_dir`` are skipped. Returns the latest ``window`` runs.
    """
    store = RunStore(
        spark, resolve_output_dir(spark, "monthly_retraining_job", output_dir)
    )
    scans = load_labelled_source(spark, data_dir, "page_scans").withColumn(
        "month_start", truncate_to_month("scanned_at")
    )
    pending_months = (
        scans.select("month_start")
        .dropna()
        .subtract(store.table("run_results").select("month_start"))
    )
    with job_pool(spark, parallel_runs) as submit:
        for month in sorted(collect_summary(pending_months)["month_start"].to_pylist()):
            training_scans, _ = split_by_date(
                scans, (month + datetime.timedelta(days=31)).replace(day=1)
            )
            submit(_train_on_scans, training_scans, store.begin(), month)
    return _best_model_trend(store, window)
