"""Rules for standardising and classifying column names.

Names appear either in a DataFrame's schema, or as values when a table holds data from many files.
The rules are implemented for both forms and share the same word lists.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, lower, try_element_at

from lurewatch.functions.text import WHITE_SPACE, trim_whitespace

# Headers that are renamed to "label" and to "url".
ALIASES = {
    "label": ("class", "class_label", "result", "phishing", "target", "classification"),
    "url": ("website", "domain", "site", "link"),
}
# Standard names of the columns that are kept as strings.
TEXT_COLUMNS = ("url", "source")
# Columns whose names contain any of these are excluded from model features.
EXCLUDED_WORDS = ("url", "domain", "website", "link", "source")

# Header names and content patterns used to detect the URL and label columns.
URL_HEADERS = ("url", "website", "link", "address", "domain")
URL_CONTENT = r"(?i)http|www|\.com|\.org|\.net"
LABEL_HEADERS = "CLASS_LABEL result verified label class target phishing legitimate type category".split()
LABEL_CONTENT = "0 1 true false phishing legitimate good bad yes no ham spam".split()

# Maximum cardinality of label columns and categorical columns.
MAX_LABEL_VALUES = 10
MAX_CATEGORIES = 50


def standard_name(header: str) -> str:
    """Lower-case and trim a header, then resolve its alias."""
    name = header.lower().strip(WHITE_SPACE)
    return next(
        (standard for standard, aliases in ALIASES.items() if name in aliases), name
    )


def standard_name_of(header: Column) -> Column:
    """Column-expression equivalent of ``standard_name``."""
    name = trim_whitespace(lower(header))
    pairs = [
        text
        for standard, aliases in ALIASES.items()
        for alias in aliases
        for text in (alias, standard)
    ]
    return coalesce(try_element_at(create_map(*map(lit, pairs)), name), name)


def is_feature_name(name: str) -> bool:
    """Return whether a column with this standard name can be used as a model feature."""
    return name != "label" and not any(word in name for word in EXCLUDED_WORDS)


def is_feature_name_of(name: Column) -> Column:
    """Column-expression equivalent of ``is_feature_name``."""
    return (name != "label") & ~name.rlike("|".join(EXCLUDED_WORDS))
