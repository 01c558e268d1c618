"""Jobs that train a single classifier on the page scans."""

from pyspark.sql import DataFrame, SparkSession

from lurewatch.inputs import (
    load_imputed_scans,
    load_labelled_scans,
    load_labelled_source,
)
from lurewatch.models import naive_bayes
from lurewatch.models.classifiers import (
    apply_scorer,
    fit_scorer,
    load_scorer,
    fit_logistic_weights,
    save_scorer,
)
from lurewatch.models.portable import DECISION_TREE, GRADIENT_BOOSTING, RANDOM_FOREST
from lurewatch.operators.cleaning import Scaler, medians
from lurewatch.operators.sampling import with_folds, with_split
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import resolve_output_dir
from lurewatch.sources.tables import MEASURES


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on all scans and return each scan's log-odds and prediction."""
    scans = load_imputed_scans(spark, data_dir)
    return naive_bayes.fit_and_score(scans, scans, MEASURES).select(
        "scan_id", "label", "log_odds", "prediction"
    )


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scan's out-of-fold prediction from stratified five-fold cross-validation."""
    return naive_bayes.cross_validate(
        with_folds(load_imputed_scans(spark, data_dir), "scan_id"), "scan_id", MEASURES
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an L2-regularised logistic regression to the standardised measures and return its weights."""
    scans = load_labelled_scans(spark, data_dir)
    return fit_logistic_weights(
        Scaler.fit(scans, medians(scans, MEASURES)).apply(scans), "scan_id", MEASURES
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, model_name: str, output_dir: str
) -> DataFrame:
    """Train on 80% of the scans, save the ``model``, then reload it and score all scans."""
    fill_values = medians(load_labelled_scans(spark, data_dir), MEASURES)
    scans = with_split(load_labelled_source(spark, data_dir, "page_scans"), "scan_id")
    save_scorer(
        spark,
        fit_scorer(model_name, scans.filter("split = 'train'"), "scan_id", fill_values),
        f"{output_dir}/model",
    )
    scored = apply_scorer(load_scorer(spark, f"{output_dir}/model"), spread(scans))
    return scored.select("scan_id", "label", "split", "p1", "prediction")


def decision_tree_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a decision tree, then score the training and held-out scans."""
    return _train_and_score(
        spark,
        data_dir,
        DECISION_TREE,
        resolve_output_dir(spark, "decision_tree", output_dir),
    )


def random_forest_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a random forest, then score the training and held-out scans."""
    return _train_and_score(
        spark,
        data_dir,
        RANDOM_FOREST,
        resolve_output_dir(spark, "random_forest", output_dir),
    )


def gradient_boosting_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save gradient-boosted trees, then score the training and held-out scans."""
    return _train_and_score(
        spark,
        data_dir,
        GRADIENT_BOOSTING,
        resolve_output_dir(spark, "boosting", output_dir),
    )
