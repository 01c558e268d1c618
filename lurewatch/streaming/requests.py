"""Streaming jobs that score URL requests and ingest threat service responses."""

import logging
from collections.abc import Callable
from contextlib import closing

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lurewatch.functions.urls import URL_FEATURES, with_url_features
from lurewatch.models.classifiers import (
    apply_scorer,
    fit_scorer,
    load_scorer,
    save_scorer,
)
from lurewatch.models.portable import RANDOM_FOREST
from lurewatch.operators import verdicts
from lurewatch.operators.metrics import evaluate, with_prediction
from lurewatch.operators.sampling import with_split
from lurewatch.plans.serving import VERDICT_COLUMNS
from lurewatch.plans.urls import url_feature_table
from lurewatch.sources.storage import (
    cached,
    checkpoint,
    current_version,
    resolve_output_dir,
    replace_table,
)
from lurewatch.sources.tables import read_table, stream_table
from lurewatch.streaming.deduplication import deduplicate_stream, state_on_disk
from lurewatch.streaming.runner import AVAILABLE_NOW, Pace, run_stream
from lurewatch.streaming.sinks import AppendTable, MergeTable
from lurewatch.streaming.threats import ThreatTable

log = logging.getLogger(__name__)

_Transform = Callable[[DataFrame], DataFrame]


def threat_table_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest threat service response for each URL into ``threats``, regardless of arrival order."""
    job_dir = resolve_output_dir(spark, "threat_table_stream", output_dir)
    parsed_df = verdicts.parse_threat_responses(
        stream_table(spark, data_dir, "threat_lookups", pace.files_per_batch)
    )
    table = MergeTable(
        spark, f"{job_dir}/threats", parsed_df.schema, verdicts.latest_answers
    )
    run_stream(
        parsed_df,
        lambda batch_df, batch_id: table.upsert(table.merge(batch_df), batch_id),
        job_dir,
        pace,
    )
    return table.read()


def _process_requests(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    pace: Pace,
    describe: _Transform,
    decide: _Transform,
) -> DataFrame:
    """Append scored requests to ``answers`` and invalid ones to ``without_url``; return all scored requests.

    ``describe`` adds columns to the distinct URLs. ``decide`` adds columns to the requests after they are joined
    with those URL columns. Each micro-batch uses the threat lookups available at processing time.
    """
    requests_df = deduplicate_stream(
        stream_table(spark, data_dir, "url_requests", pace.files_per_batch),
        "request_id",
    )
    threats = ThreatTable(spark, data_dir)
    template_df = decide(
        describe(
            read_table(spark, data_dir, "url_requests").join(
                threats.current(), "url", "left"
            )
        )
    )
    responses_table = AppendTable(spark, f"{folder}/answers", template_df.schema)
    rejected_table = AppendTable(spark, f"{folder}/without_url", requests_df.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            valid_df = verdicts.filter_valid_requests(batch_df)
            url_lookup = verdicts.build_url_lookup(
                valid_df, threats.current(), describe
            )
            responses_table.append(
                decide(url_lookup.attach(valid_df, identity=col("request_id"))),
                batch_id,
            )
            rejected_table.append(verdicts.filter_invalid_requests(batch_df), batch_id)

    with closing(threats), state_on_disk(spark):
        run_stream(requests_df, process_batch, folder, pace)
    return responses_table.read()


def score_url_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each incoming request exactly once, returning its URL features, verdict, reasons and threat status."""
    job_dir = resolve_output_dir(spark, "score_url_requests_stream", output_dir)
    responses_df = _process_requests(
        spark, data_dir, job_dir, pace, with_url_features, verdicts.with_verdicts
    )
    return responses_df.selectExpr(*VERDICT_COLUMNS, *URL_FEATURES)


def _load_or_train_url_forest(
    spark: SparkSession, data_dir: str, folder: str
) -> PipelineModel:
    """Load ``model`` from ``folder``. If it is missing, first train it and write its test metrics to ``held_out``."""
    if current_version(spark, f"{folder}/model") is None:
        urls_df = checkpoint(
            with_split(url_feature_table(spark, data_dir), "url_id").drop("url")
        )
        model = fit_scorer(
            RANDOM_FOREST,
            urls_df.filter("split = 'train'"),
            "url_id",
            dict.fromkeys(URL_FEATURES, 0.0),
        )
        scored_df = apply_scorer(model, urls_df.filter("split = 'test'")).withColumn(
            "model_name", lit(RANDOM_FOREST)
        )
        for metrics in replace_table(
            evaluate(scored_df, "model_name"), f"{folder}/held_out"
        ).take(1):
            log.info(
                "Held-out URLs: accuracy %.4f, ROC AUC %.4f",
                metrics.accuracy,
                metrics.roc_auc,
            )
        save_scorer(spark, model, f"{folder}/model")
    return load_scorer(spark, f"{folder}/model")


def url_model_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score each request exactly once with a random forest trained on labelled URLs and reused across restarts."""
    job_dir = resolve_output_dir(spark, "url_model_scoring_stream", output_dir)
    model = _load_or_train_url_forest(spark, data_dir, job_dir)

    def score_urls(urls_df: DataFrame) -> DataFrame:
        return apply_scorer(model, with_url_features(urls_df)).select(
            *urls_df.columns, "p1"
        )

    responses_df = _process_requests(
        spark, data_dir, job_dir, pace, score_urls, with_prediction
    )
    return responses_df.select("request_id", "p1", "prediction", "known_threat")
