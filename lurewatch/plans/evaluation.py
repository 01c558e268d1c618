"""Jobs that evaluate and recalibrate saved models using their logged test predictions."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.models.registry import rank_models, summarize_runs
from lurewatch.operators import calibration, metrics
from lurewatch.sources.storage import checkpoint, resolve_output_dir, replace_text
from lurewatch.sources.tables import read_table


def _read_logged_predictions(
    spark: SparkSession, data_dir: str, condition: str
) -> DataFrame:
    """Read and deduplicate the logged predictions that match ``condition``."""
    return read_table(spark, data_dir, "model_scores").filter(condition).distinct()


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, accuracy, precision, recall and F1."""
    return metrics.with_rates(
        metrics.confusion_counts(
            _read_logged_predictions(spark, data_dir, "label IS NOT NULL"), ["model_id"]
        )
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, falling back to hard predictions if it has no probabilities."""
    model_metrics = metrics.evaluate(
        _read_logged_predictions(spark, data_dir, "label IS NOT NULL")
    )
    return model_metrics.select(
        "model_id", "n_positive", "n_negative", "scored_by", "roc_auc"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 without sorting its scores."""
    return metrics.estimate_roc_auc(
        _read_logged_predictions(
            spark, data_dir, "label IS NOT NULL AND p1 IS NOT NULL"
        )
    )


def _load_ranked_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_models(
        read_table(spark, data_dir, "saved_models"),
        classification_metrics(spark, data_dir),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the successful models of each training run by accuracy and flag the best one."""
    ranked = _load_ranked_models(spark, data_dir).filter("model_rank IS NOT NULL")
    return ranked.select(
        "model_id",
        "run_id",
        "model_name",
        "accuracy",
        "model_rank",
        "is_best",
        "cv_mean",
        "cv_std",
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all five evaluation metrics for every successful model in long format for charting."""
    model_metrics = metrics.evaluate(
        _read_logged_predictions(spark, data_dir, "label IS NOT NULL")
    )
    ranked = rank_models(
        read_table(spark, data_dir, "saved_models"), model_metrics
    ).filter("model_rank IS NOT NULL")
    return ranked.unpivot(
        ["run_id", "model_id", "model_name"],
        [*metrics.RATE_METRICS, "roc_auc"],
        "metric",
        "value",
    )


def run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarise each training run: successes, failures, duration and best model.

    Writes a text ``report`` with each model's metrics and duration, or its error.
    """
    runs = checkpoint(summarize_runs(_load_ranked_models(spark, data_dir)))
    report = runs.sortWithinPartitions("run_id").select("text")
    replace_text(
        report, f"{resolve_output_dir(spark, 'run_report', output_dir)}/report"
    )
    return runs.drop("text")


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's probabilities with an isotonic regression fitted to the known labels."""
    scores = checkpoint(_read_logged_predictions(spark, data_dir, "p1 IS NOT NULL"))
    calibrated = calibration.apply_isotonic(scores, calibration.fit_isotonic(scores))
    return calibrated.select("model_id", "sample_id", "calibrated")


def sigmoid_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each model's probabilities with a sigmoid fitted to the known labels (Platt scaling)."""
    scores = checkpoint(_read_logged_predictions(spark, data_dir, "p1 IS NOT NULL"))
    calibrated = calibration.apply_sigmoid(scores, calibration.fit_sigmoid(scores))
    return calibrated.select("model_id", "sample_id", "calibrated")
