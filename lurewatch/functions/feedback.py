"""Parse the string fields of the feedback log."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, substring, when

_ISO_DAY = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SMALL_INTEGER = r"^-?[0-9]{1,9}\z"


def log_day(logged_at: Column) -> Column:
    """Parse the leading yyyy-MM-dd date of a timestamp string, or return null if it is invalid."""
    return when(logged_at.rlike(_ISO_DAY), substring(logged_at, 1, 10).try_cast("date"))


def parse_strict_integer(text: Column) -> Column:
    """Parse a string containing only an integer. Return null for values such as ' 1', '1.0' or '+1'."""
    return when(text.rlike(_SMALL_INTEGER), text.try_cast("int"))


def feedback_verdict(prediction: Column, user_label: Column) -> Column:
    """Classify a prediction against the user's label. Strings are compared exactly, with null treated as empty."""
    predicted = coalesce(prediction, lit(""))
    reported = coalesce(user_label, lit(""))
    return (
        when((predicted == "1") & (reported == "1"), "True Positive")
        .when(
            (predicted == "1") & (reported == "0"),
            "False Positive (user reported legitimate)",
        )
        .when(
            (predicted == "0") & (reported == "1"),
            "False Negative (user reported phishing)",
        )
        .when(predicted == reported, "True Negative")
        .otherwise("Feedback")
    )
