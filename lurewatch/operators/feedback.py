"""Validate and aggregate user feedback on predictions. Everything except the dashboard also supports streaming."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    row_number,
    substring,
    when,
)

from lurewatch.functions.feedback import feedback_verdict, log_day, parse_strict_integer
from lurewatch.functions.text import has_text
from lurewatch.operators.bounded import create_local_df
from lurewatch.operators.metrics import confusion_counts, with_rates

WEEK_DAYS = 7
RECENT_LINE_COUNT = 3


def validate_feedback(feedback: DataFrame) -> DataFrame:
    """Parse ``prediction`` and ``user_label`` as integers and set ``reject_reason`` to the first invalid field, if any."""
    parsed_df = feedback.withColumns(
        {name: parse_strict_integer(col(name)) for name in ("prediction", "user_label")}
    )
    reject_reason = (
        when(~has_text(col("url")), "url")
        .when(col("prediction").isNull(), "prediction")
        .when(col("user_label").isNull(), "user_label")
    )
    return parsed_df.withColumn("reject_reason", reject_reason)


def _with_log_day(feedback: DataFrame) -> DataFrame:
    return feedback.withColumn("log_day", log_day(col("logged_at"))).filter(
        "log_day IS NOT NULL"
    )


def count_daily_detections(feedback: DataFrame) -> DataFrame:
    agg_exprs = count("*").alias("n_feedback"), count_if(
        col("prediction") == "1"
    ).alias("detections")
    return _with_log_day(feedback).groupBy("log_day").agg(*agg_exprs)


def weekly_quality(feedback: DataFrame) -> DataFrame:
    """Compute rolling seven-day confusion counts and rates per ``end_day``, using user labels as ground truth."""
    labelled_df = _with_log_day(feedback).filter(
        "prediction IN ('0', '1') AND user_label IN ('0', '1')"
    )
    windowed_df = labelled_df.select(
        explode(
            array(*(date_add("log_day", offset) for offset in range(WEEK_DAYS)))
        ).alias("end_day"),
        (col("prediction") == "1").cast("int").alias("prediction"),
        (col("user_label") == "1").cast("int").alias("label"),
    )
    return with_rates(confusion_counts(windowed_df, ["end_day"])).drop("f1")


def build_dashboard(feedback: DataFrame, today: datetime.date) -> DataFrame:
    """Return (section, position, item, detections) for the last seven days of detections and the latest log lines."""
    *days, tomorrow = (
        (today + datetime.timedelta(offset)).isoformat()
        for offset in range(1 - WEEK_DAYS, 2)
    )
    calendar_df = create_local_df(
        feedback.sparkSession, enumerate(days, 1), "position int, item string"
    )
    # ISO dates sort lexicographically, so this predicate is pushed down to Parquet and skips older row groups.
    week_df = feedback.filter(
        col("logged_at").between(days[0], tomorrow) & (col("prediction") == "1")
    )
    day = substring("logged_at", 1, 10)
    daily_counts = week_df.filter(day.isin(days)).groupBy(day.alias("item")).count()
    detections_df = calendar_df.join(
        broadcast(daily_counts), "item", "left"
    ).selectExpr(
        "'detections' AS section",
        "position",
        "item",
        "coalesce(count, 0) AS detections",
    )
    verdict = feedback_verdict(col("prediction"), col("user_label"))
    recent_df = (
        feedback.orderBy(desc("line_no"))
        .limit(RECENT_LINE_COUNT)
        .select(
            lit("recent").alias("section"),
            row_number().over(Window.orderBy("line_no")).alias("position"),
            concat(coalesce("url", lit("")), lit(": "), verdict).alias("item"),
        )
    )
    return detections_df.unionByName(recent_df, allowMissingColumns=True)
