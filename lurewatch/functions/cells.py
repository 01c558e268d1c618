"""Parse numbers from CSV cells, ignoring leading and trailing whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_element_at, when

from lurewatch.functions.text import trim_whitespace

# Strings treated as missing values.
NULL_STRINGS = ("", "nan", "NaN", "null", "NULL", "None")

# Stricter than Spark's cast, which also accepts "1d", "2f" and hexadecimal floats.
_DECIMAL = r"^[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Fast path: most cells match this pattern and need no trimming or overflow check.
_PLAIN_DECIMAL = r"^-?+[0-9]{1,18}+\.?+[0-9]{0,18}+\z"
_INFINITY = r"(?i)^[+-]?inf(?:inity)?\z"


def is_missing(cell: Column) -> Column:
    return cell.isNull() | trim_whitespace(cell).isin(*NULL_STRINGS)


def cell_number(cell: Column) -> Column:
    """Parse a cell as a finite double, mapping True to 1 and False to 0. Return null for anything else."""
    trimmed = trim_whitespace(cell)
    value = trimmed.try_cast("double")
    return (
        when(cell.rlike(_PLAIN_DECIMAL), cell.try_cast("double"))
        .when(trimmed.rlike(_DECIMAL), when(F.abs(value) < float("inf"), value))
        .otherwise(try_element_at(expr("map('True', 1D, 'False', 0D)"), trimmed))
    )


def classify_cell(cell: Column, parsed_value: Column) -> Column:
    """Classify a cell as number, missing, infinite or text, given its ``parsed_value`` from ``cell_number``."""
    return (
        when(parsed_value.isNotNull(), "number")
        .when(is_missing(cell), "missing")
        .when(trim_whitespace(cell).rlike(f"{_DECIMAL}|{_INFINITY}"), "infinite")
        .otherwise("text")
    )
