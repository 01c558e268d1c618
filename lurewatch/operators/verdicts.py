"""Enrich URL requests with threat service status, a keyword-based verdict and its reasons."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
    when,
)

from lurewatch.functions.text import has_text
from lurewatch.operators.bounded import fits_broadcast
from lurewatch.operators.lookups import LookupTable
from lurewatch.sources.parallelism import estimate_task_count
from lurewatch.sources.storage import checkpoint

# A URL containing any of these keywords (case-sensitive) is classified as phishing.
SUSPICIOUS_KEYWORDS = ("login", "secure")
# Certificates less than this many days old trigger a warning.
NEW_CERTIFICATE_DAYS = 30

# User-facing reasons in display order, each mapped to the SQL condition that triggers it.
REASON_RULES = {
    **{
        f"Contains suspicious keyword: '{word}'": f"contains(url, '{word}')"
        for word in SUSPICIOUS_KEYWORDS
    },
    "Uses IP address instead of domain": "has_ip = 1",
    "Uses URL shortener service": "has_shortener = 1",
    "Does not use HTTPS": "has_https = 0",
    "SSL certificate is very new": f"cert_age < {NEW_CERTIFICATE_DAYS}",
}
NO_REASON = "No suspicious patterns detected"


def parse_threat_responses(lookups_df: DataFrame) -> DataFrame:
    """Return (url, checked_at, known_threat) per lookup; ``known_threat`` is true if confirmed, null if no response."""
    is_confirmed = "coalesce(http_status = 200 AND in_database AND valid, false)"
    return lookups_df.selectExpr(
        "url",
        "checked_at",
        f"if(http_status IS NULL, null, {is_confirmed}) AS known_threat",
    )


def latest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest response for each URL. Timestamp ties prefer true, then false, then null."""
    # Taking the max of plain timestamps allows a hash aggregation; the max of a struct would force a sort.
    latest_df = answers.groupBy("url").agg(
        F.max("checked_at").alias("checked_at"),
        expr("max(if(known_threat, checked_at, null)) AS confirmed_at"),
        expr("max(if(NOT known_threat, checked_at, null)) AS cleared_at"),
    )
    known_threat_sql = "CASE checked_at WHEN confirmed_at THEN true WHEN cleared_at THEN false END AS known_threat"
    return latest_df.selectExpr("url", "checked_at", known_threat_sql)


def threat_status(lookups_df: DataFrame) -> DataFrame:
    """Return the latest (url, checked_at, known_threat) for every URL in the lookup history."""
    return latest_answers(parse_threat_responses(lookups_df))


def build_url_lookup(
    requests: DataFrame, threats_df: DataFrame, enrich: Callable[[DataFrame], DataFrame]
) -> LookupTable:
    """Build a lookup table of the requested URLs with their ``threat_status`` and the columns added by ``enrich``.

    URLs repeat often and enrichment costs far more than a join, so they are deduplicated first. If they are small
    enough to broadcast, as in a micro-batch, a semi join filters the threat table before it is shuffled.
    """
    urls_df = checkpoint(requests.select("url").distinct())
    if fits_broadcast(urls_df):
        threats_df = threats_df.join(broadcast(urls_df), "url", "semi")
    url_status_df = urls_df.join(threats_df, "url", "left").repartition(
        estimate_task_count(urls_df), "url"
    )
    return LookupTable(enrich(url_status_df), ["url"])


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(has_text(col("url")))


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(~has_text(col("url")))


def with_verdicts(requests: DataFrame) -> DataFrame:
    """Add ``prediction``, ``prediction_label`` and ``reasons``. Requires url, cert_age and the URL feature columns."""
    is_suspicious = expr(
        " OR ".join(f"contains(url, '{word}')" for word in SUSPICIOUS_KEYWORDS)
    )
    reasons = concat_ws(
        "; ",
        *(when(expr(condition), reason) for reason, condition in REASON_RULES.items()),
    )
    return requests.withColumns(
        {
            "prediction": is_suspicious.cast("int"),
            "prediction_label": when(is_suspicious, "Phishing").otherwise("Legitimate"),
            "reasons": coalesce(nullif(reasons, lit("")), lit(NO_REASON)),
        }
    )
