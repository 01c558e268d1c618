"""Jobs for the URL-checking service: verdicts, threat checks, feedback and the dashboard."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lurewatch.functions.feedback import feedback_verdict
from lurewatch.functions.urls import with_url_features
from lurewatch.operators.bounded import create_local_df
from lurewatch.operators.feedback import build_dashboard
from lurewatch.operators.lookups import LookupTable
from lurewatch.operators.verdicts import (
    filter_valid_requests,
    threat_status,
    filter_invalid_requests,
    build_url_lookup,
    with_verdicts,
)
from lurewatch.sources.files import exists
from lurewatch.sources.storage import resolve_output_dir, replace_table
from lurewatch.sources.tables import SCHEMAS, read_table, table_path

VERDICT_COLUMNS = [
    "request_id",
    "prediction",
    "prediction_label",
    "reasons",
    "known_threat",
]
# Default end date of the dashboard's reporting window.
REPORTING_DAY = datetime.date(2025, 6, 30)


def threat_intel_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each request as a known threat, not a known threat or uncheckable, based on its URL's latest lookup."""
    raw_requests = read_table(spark, data_dir, "url_requests").select(
        "request_id", "url"
    )
    threat_lookup = LookupTable(
        threat_status(read_table(spark, data_dir, "threat_lookups")), ["url"]
    )
    checked = threat_lookup.attach(
        raw_requests.distinct(), identity=col("request_id"), key_source=raw_requests
    )
    return checked.select("request_id", "known_threat", "checked_at")


def score_url_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a verdict, human-readable reasons and a threat status for every requested URL.

    Writes the results, including each URL and its features, to ``verdicts`` and invalid requests to ``without_url``.
    """
    output_path = resolve_output_dir(spark, "score_url_requests", output_dir)
    raw_requests = read_table(spark, data_dir, "url_requests")
    replace_table(
        filter_invalid_requests(raw_requests).distinct(), f"{output_path}/without_url"
    )
    valid_requests = filter_valid_requests(raw_requests)
    url_lookup = build_url_lookup(
        valid_requests,
        threat_status(read_table(spark, data_dir, "threat_lookups")),
        with_url_features,
    )
    verdicts = with_verdicts(
        url_lookup.attach(
            valid_requests.distinct(),
            identity=col("request_id"),
            key_source=valid_requests,
        )
    )
    return replace_table(verdicts, f"{output_path}/verdicts").select(VERDICT_COLUMNS)


def feedback_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feedback record as a true or false positive or negative."""
    verdict = feedback_verdict(col("prediction"), col("user_label"))
    return read_table(spark, data_dir, "feedback_log").select(
        "line_no", verdict.alias("verdict")
    )


def dashboard_stats(
    spark: SparkSession, data_dir: str, today: datetime.date = REPORTING_DAY
) -> DataFrame:
    """Return phishing verdict counts for the last seven days and the three latest feedback records.

    All counts are 0 if no feedback has been logged yet.
    """
    if exists(spark, table_path(data_dir, "feedback_log")):
        return build_dashboard(read_table(spark, data_dir, "feedback_log"), today)
    return build_dashboard(create_local_df(spark, [], SCHEMAS["feedback_log"]), today)
