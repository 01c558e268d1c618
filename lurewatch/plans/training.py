"""End-to-end pipelines that train, evaluate, persist and explain classifiers from raw feature files."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lurewatch.concurrency import job_pool
from lurewatch.explain.importance import adjusted_importances
from lurewatch.explain.paths import top_contribution_steps
from lurewatch.explain.risk import risk_by_cluster
from lurewatch.explain.shapley import mean_abs_shap, shapley_values
from lurewatch.functions.labels import label_from_code
from lurewatch.models.portable import Model
from lurewatch.models.preparation import FeatureTable
from lurewatch.models.run_store import RunStore
from lurewatch.models.training import PARALLEL_FITS, TrainingRun, train_models
from lurewatch.operators import correlation, drift, harmonize
from lurewatch.operators.bounded import create_local_df
from lurewatch.operators.metrics import CONFUSION_CELLS, RATE_METRICS
from lurewatch.operators.pearson import pearson
from lurewatch.operators.sampling import NUM_FOLDS
from lurewatch.sources.csv_files import CsvSources, read_csv, read_project
from lurewatch.sources.parallelism import spread
from lurewatch.sources.storage import (
    cached,
    checkpoint,
    resolve_output_dir,
    replace_table,
    replace_text,
)
from lurewatch.sources.tables import read_table

log = logging.getLogger(__name__)

_KEY_COLUMN = "row_id"


class ProcessedDataset(NamedTuple):
    """The persisted feature ``table``, a ``summary`` of all candidate features, and row counts per label."""

    table: FeatureTable
    summary: DataFrame
    label_counts: dict[int, int]


def process_tables(
    tables: Iterable[DataFrame], folder: str, lowest_is_legitimate: bool = False
) -> ProcessedDataset:
    """Standardise and union raw tables, impute missing values, add pairwise features and drop redundant features.

    A target of 1 or a word such as "phishing" maps to phishing; any other value maps to legitimate. With
    ``lowest_is_legitimate``, the target must have two or three distinct values, and all but the lowest map to phishing.
    Logs a warning if only one class remains. Overwrites the ``processed`` table in ``folder``.
    """
    combined_df = harmonize.union_tables(
        [harmonize.standardize_table(table) for table in tables]
    )
    harmonize.require_label(combined_df)
    with cached(combined_df):
        if lowest_is_legitimate:
            labelled_df = harmonize.with_filled_binary_label(combined_df)
        else:
            labelled_df = combined_df.withColumn("label", label_from_code(col("label")))
        table, summary_df = FeatureTable.of(
            labelled_df, harmonize.numeric_features(combined_df)
        ).without_redundant()
        processed_df = replace_table(table.rows, f"{folder}/processed")
    label_counts = dict(processed_df.groupBy("label").count().collect())
    if len(label_counts) == 1:
        log.warning(
            "Every row has the label %d; check how the target is coded", *label_counts
        )
    return ProcessedDataset(replace(table, rows=processed_df), summary_df, label_counts)


def _store_correlations(table: FeatureTable, path: str) -> None:
    replace_table(
        correlation.symmetrize(
            correlation.compute_correlation_matrices(table.rows, table.features)
        ),
        path,
    )


def _store_holdout_drift(
    rows: DataFrame, features: Sequence[str], path: str
) -> list[str]:
    """Write drift metrics for the holdout set against the full dataset, and return the drifted features."""
    with cached(drift.count_feature_values(rows, features, by="split")) as counts_df:
        metrics_df = drift.measure_drift(
            drift.describe_baseline(counts_df.drop("period")),
            counts_df.filter("period = 'test'"),
        )
        stored_df = replace_table(metrics_df.drop("period"), path)
    return sorted(
        feature
        for (feature,) in stored_df.filter("drifted").select("feature").collect()
    )


def _compute_explanations(
    model: Model, rows: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the holdout set's Shapley values, the adjusted importances and the feature correlation matrix."""
    correlation_df = checkpoint(pearson(rows, [*model.features, "label"]))
    shap_df = checkpoint(
        shapley_values(model, spread(rows.filter("split = 'test'")), _KEY_COLUMN)
    )
    mean_abs_shap_df = mean_abs_shap(shap_df, model.features).withColumn(
        "model_name", lit(model.name)
    )
    return (
        shap_df,
        checkpoint(adjusted_importances([model], mean_abs_shap_df, correlation_df)),
        correlation.drop_label_pairs(correlation_df),
    )


def _format_training_report(
    sources: CsvSources,
    label_counts: dict[int, int],
    rows: DataFrame,
    run: TrainingRun,
    drifted_features: list[str],
) -> str:
    lines = [f"Files found: {len(sources.loaded) + len(sources.errors)}"]
    lines += [f"  {name}" for name in sources.loaded]
    lines += [
        f"  {name}: skipped: {error}" for name, error in sorted(sources.errors.items())
    ]
    lines += [
        f"Rows: {label_counts.get(1, 0)} phishing, {label_counts.get(0, 0)} legitimate"
    ]
    lines += ["Only one class occurs, so the results below mean nothing"] * (
        len(label_counts) == 1
    )
    lines += [
        run.summary(),
        f"Drift between held-out and all rows: {', '.join(drifted_features) or 'none'}",
    ]
    if best_model := run.best():
        _, importances_df, _ = _compute_explanations(best_model, rows)
        top_features = (
            importances_df.dropna(subset="top_rank")
            .select("top_rank", "feature", "adjusted")
            .collect()
        )
        lines += [f"Leading features of {best_model.name}:"]
        lines += [
            f"  {rank}. {feature}: {importance:.4f}"
            for rank, feature, importance in sorted(top_features)
        ]
    return "\n".join(lines)


def process_project(
    spark: SparkSession,
    project_dir: str,
    output_dir: str | None = None,
    lowest_is_legitimate: bool = False,
) -> DataFrame:
    """Build the ``processed`` table from a project's CSV files and return the feature selection summary."""
    folder = resolve_output_dir(spark, "process_project", output_dir)
    tables = map(spread, read_project(spark, project_dir).tables.values())
    return process_tables(tables, folder, lowest_is_legitimate).summary


def train_and_report(
    spark: SparkSession,
    project_dir: str,
    output_dir: str | None = None,
    lowest_is_legitimate: bool = False,
    parallel_fits: int = PARALLEL_FITS,
) -> DataFrame:
    """Run the main pipeline: process a project's CSV files, then train, cross-validate and rank five classifiers.

    Adds a run to the store in ``output_dir`` and overwrites ``processed``, ``correlations``, ``drift`` and the text
    ``report`` there. Fails if the project has no readable file. A target of 1 or a word such as "phishing" maps to
    phishing; for other encodings, such as 1 and 2, set ``lowest_is_legitimate``.
    """
    folder = resolve_output_dir(spark, "train_and_report", output_dir)
    sources = read_project(spark, project_dir)
    processed = process_tables(
        map(spread, sources.tables.values()), folder, lowest_is_legitimate
    )
    model_input_df, recipe = processed.table.model_inputs(_KEY_COLUMN, NUM_FOLDS)
    with job_pool(spark, threads=2) as submit:
        submit(_store_correlations, processed.table, f"{folder}/correlations")
        drift_future = submit(
            _store_holdout_drift, model_input_df, recipe.used, f"{folder}/drift"
        )
        run = train_models(
            model_input_df,
            _KEY_COLUMN,
            recipe,
            RunStore(spark, folder).begin(),
            parallel_fits=parallel_fits,
        )

    report = _format_training_report(
        sources, processed.label_counts, model_input_df, run, drift_future.result()
    )
    replace_text(create_local_df(spark, [[report]], "text string"), f"{folder}/report")
    log.info("%s", report)
    shape_exprs = [
        f"{sum(processed.label_counts.values())}L AS n_rows",
        f"{len(recipe.used)} AS n_features",
    ]
    return run.board.selectExpr(
        "model_name",
        "status",
        *shape_exprs,
        *CONFUSION_CELLS,
        *RATE_METRICS,
        "roc_auc",
        "cv_mean",
        "cv_std",
        "model_rank",
    )


def upload_leaderboard(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    encode_text: bool = False,
) -> DataFrame:
    """Train five classifiers on one large uploaded CSV file and return the leaderboard with the upload's statistics.

    With ``encode_text``, string columns with up to 50 categories are also encoded as features.
    Fails if the file has no target column with two or three distinct values, or if no model can be trained.
    """
    upload_df = read_csv(spark, csv_path)
    standardized_df = harmonize.standardize_table(spread(upload_df), encode_text)
    harmonize.require_label(standardized_df)
    with cached(standardized_df):
        labelled_df = harmonize.with_filled_binary_label(standardized_df)
        model_input_df, recipe = FeatureTable.of(
            labelled_df, harmonize.numeric_features(standardized_df)
        ).model_inputs(_KEY_COLUMN)
    run = train_models(
        model_input_df,
        _KEY_COLUMN,
        recipe,
        RunStore(
            spark, resolve_output_dir(spark, "upload_leaderboard", output_dir)
        ).begin(),
    )
    if not run.models:
        raise RuntimeError(f"No model could be trained:\n{run.summary()}")
    [(n_rows, n_phishing)] = model_input_df.agg(count("*"), F.sum("label")).collect()
    return run.board.filter(col("model_name").isin(*run.models)).selectExpr(
        "model_name",
        "model_rank",
        *RATE_METRICS,
        "roc_auc",
        f"{n_rows}L AS total_rows",
        f"{len(upload_df.columns)} AS n_columns",
        f"{n_phishing}L AS phishing_count",
        f"{n_rows - n_phishing}L AS legitimate_count",
    )


def _build_report_section(
    name: str, df: DataFrame, position_expr: str, item_expr: str, metrics: list[str]
) -> DataFrame:
    section_df = df.selectExpr(
        f"'{name}' AS section",
        f"int({position_expr}) AS position",
        f"{item_expr} AS item",
        *metrics,
    )
    return section_df.unpivot(
        ["section", "position", "item"], metrics, "metric", "value"
    )


def build_explanation_report(model: Model, rows: DataFrame) -> DataFrame:
    """Explain a model on the holdout set in long format: (section, position, item, metric, value).

    The sections are 'importance' (all features), 'top_features', 'undefined' (features with a null
    adjusted importance), 'probability_path' (for the row with the smallest key), 'cluster_risk' and 'total_risk'.
    """
    shap_df, importances_df, correlation_df = _compute_explanations(model, rows)
    steps_df = top_contribution_steps(
        shap_df.orderBy(_KEY_COLUMN).limit(1), _KEY_COLUMN, model.features
    )
    cluster_risk_df = checkpoint(risk_by_cluster(importances_df, correlation_df))
    sections = [
        _build_report_section(
            "importance",
            importances_df,
            "null",
            "feature",
            ["mean_abs_shap", "adjusted"],
        ),
        _build_report_section(
            "top_features",
            importances_df.dropna(subset="top_rank"),
            "top_rank",
            "feature",
            ["adjusted"],
        ),
        _build_report_section(
            "undefined",
            importances_df.filter("adjusted IS NULL"),
            "null",
            "feature",
            ["mean_abs_shap"],
        ),
        _build_report_section(
            "probability_path",
            steps_df,
            "step",
            "feature",
            ["base_value", "contribution", "running", "p1"],
        ),
        _build_report_section(
            "cluster_risk", cluster_risk_df, "null", "cluster_name", ["weight", "score"]
        ),
        _build_report_section(
            "total_risk",
            cluster_risk_df.select("total_risk").distinct(),
            "null",
            "'all clusters'",
            ["total_risk"],
        ),
    ]
    return reduce(DataFrame.union, sections)


def explain_best_model_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train five classifiers on the union of scans and site checks, and explain the most accurate one.

    Returns that model's name with a 'leaderboard' section and the sections from ``build_explanation_report``.
    Also writes the result to the ``explanation`` table.
    """
    folder = resolve_output_dir(spark, "explain_best_model_job", output_dir)
    scans_df = read_table(spark, data_dir, "page_scans").drop("scan_id", "scanned_at")
    processed = process_tables(
        [scans_df, read_table(spark, data_dir, "site_checks").drop("check_id")], folder
    )
    model_input_df, recipe = processed.table.model_inputs(_KEY_COLUMN)
    run = train_models(
        model_input_df, _KEY_COLUMN, recipe, RunStore(spark, folder).begin()
    )
    if (best_model := run.best()) is None:
        raise RuntimeError(f"There is no model to explain:\n{run.summary()}")
    leaderboard_df = _build_report_section(
        "leaderboard", run.board, "model_rank", "model_name", ["accuracy", "roc_auc"]
    )
    report_df = leaderboard_df.union(
        build_explanation_report(best_model, model_input_df)
    )
    return replace_table(
        report_df.select(lit(best_model.name).alias("model_name"), "*"),
        f"{folder}/explanation",
    )
