"""Normalise raw labels to 1 (phishing) and 0 (legitimate)."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Known label strings for each class. Matching is sensitive to case and whitespace.
PHISHING_WORDS = ("phishing", "bad", "malicious", "unsafe", "spam", "yes", "True", "1")
LEGITIMATE_WORDS = (
    "legitimate",
    "good",
    "benign",
    "safe",
    "ham",
    "no",
    "False",
    "0",
    "-1",
)


def label_from_code(code: Column) -> Column:
    """Map code 1 to 1 and everything else, including 0, -1 and null, to 0."""
    return code.eqNullSafe(1).cast("int")


def label_from_word(raw_label: Column) -> Column:
    """Map known phishing labels to 1 and everything else to 0."""
    return when(raw_label.isin(*PHISHING_WORDS), 1).otherwise(0)


def is_known_label(raw_label: Column) -> Column:
    """Return whether a label is recognised, to distinguish legitimate labels from unknown ones that default to 0."""
    return raw_label.isNotNull() & raw_label.isin(*PHISHING_WORDS, *LEGITIMATE_WORDS)
