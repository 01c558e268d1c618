"""Parse CSV files stored as values of a string column, each with its own header.

``from_csv`` requires a single schema for all rows and one record per value, so records and fields are split with
regular expressions instead. Possessive quantifiers keep matching time linear and stack usage constant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from lurewatch.functions.expressions import with_columns_evaluated_once

_QUOTED = r'"((?:[^"]++|"")*+)"'
# Mid-field quotes, text after a closing quote and a lone carriage return are treated as literal text.
_FIELD = rf'(?:{_QUOTED}|(?!"))(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_WHOLE_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"


def _unquote(field: Column) -> Column:
    unescaped = replace(regexp_extract(field, f"^{_QUOTED}", 1), lit('""'), lit('"'))
    trailing_text = regexp_replace(field, f"^{_QUOTED}", "")
    return when(field.startswith('"'), concat(unescaped, trailing_text)).otherwise(
        field
    )


def _fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_column(files_df: DataFrame, column: str = "csv_text") -> DataFrame:
    """Parse the CSV text in ``column`` and replace it with ``status``, ``error``, ``header`` and ``rows``.

    ``status`` is 'loaded', 'empty' (no header) or 'broken' (an unclosed quote, or a row with more fields than
    the header), so a malformed file never fails the job. ``rows`` contains the data rows as arrays of untrimmed
    cells; short rows are not padded. A leading byte order mark and empty lines are skipped.
    """
    csv_text = regexp_replace(coalesce(column, lit("")), "^\N{BYTE ORDER MARK}", "")
    tokenized_df = with_columns_evaluated_once(
        files_df.withColumn(column, csv_text),
        records=transform(regexp_extract_all(column, lit(_RECORD), 0), _fields),
        unclosed=col(column).contains('"') & ~col(column).rlike(_WHOLE_FILE),
    )
    error_expr = """
        CASE WHEN unclosed THEN 'a quote is never closed'
             WHEN size(records) = 0 THEN 'there is no header'
             WHEN exists(records, r -> size(r) > size(records[0])) THEN 'a row is longer than the header'
        END"""
    return tokenized_df.selectExpr(
        *(name for name in files_df.columns if name != column),
        f"{error_expr} AS error",
        "if(error IS NULL, 'loaded', if(unclosed OR size(records) > 0, 'broken', 'empty')) AS status",
        "get(records, 0) AS header",
        "slice(records, 2, size(records)) AS rows",
    )
