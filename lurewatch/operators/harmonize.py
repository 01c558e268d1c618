"""Standardize column names, types and labels across data sources."""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, lower, transform, when
from pyspark.sql.types import BooleanType, NumericType, StringType

from lurewatch.functions import headers
from lurewatch.functions.cells import cell_number
from lurewatch.functions.expressions import (
    quoted,
    string,
    with_columns_evaluated_once,
    with_expressions,
)
from lurewatch.functions.labels import is_known_label, label_from_code, label_from_word
from lurewatch.functions.text import has_text, trim_whitespace
from lurewatch.functions.urls import (
    URL_FEATURES,
    with_engineered_features,
    with_url_features,
)
from lurewatch.operators.bounded import collect_summary
from lurewatch.operators.cleaning import fill_with_median, fill_with_zero
from lurewatch.operators.encoding import encode_or_drop_text
from lurewatch.operators.profiling import distinct_counts

log = logging.getLogger(__name__)

# Non-feature columns added by the jobs. Uploaded columns with these names get a trailing underscore.
RESERVED_NAMES = ("row_id", "split", "fold", "p1", "base_value")
METADATA_COLUMNS = ("source", "label", *RESERVED_NAMES)


def numeric_features(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns, excluding metadata columns."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in METADATA_COLUMNS
    ]


def model_features(columns: Sequence[str]) -> list[str]:
    """Return the columns that are valid model inputs. Raise ``ValueError`` if there are none."""
    features = [
        name
        for name in columns
        if headers.is_feature_name(name) and name not in METADATA_COLUMNS
    ]
    if not features:
        raise ValueError(f"No feature is left among {list(columns)}")
    return features


def _parse_label(col: Column) -> Column:
    normalized = lower(trim_whitespace(col))
    return coalesce(
        cell_number(col), when(is_known_label(normalized), label_from_word(normalized))
    )


def standardize_table(df: DataFrame, encode_text: bool = False) -> DataFrame:
    """Standardize column names and cast every column except url and source to double.

    Strings that are not finite numbers become null, unless ``encode_text`` enables ``encode_or_drop_text``.
    Labels such as phishing and legitimate map to 1 and 0. Columns of unsupported types, such as timestamps,
    are dropped. Columns with the same standardized name are coalesced from left to right.
    """
    standard_names = map(headers.standard_name, df.columns)
    renames = {
        f"_c{i}": f"{name}_" if name in RESERVED_NAMES else name
        for i, name in enumerate(standard_names)
    }
    staged_df = df.toDF(*renames)
    string_label_cols = [
        c
        for c, dtype in staged_df.dtypes
        if dtype == "string" and renames[c] == "label"
    ]
    staged_df = staged_df.withColumns(
        {column: _parse_label(F.col(column)) for column in string_label_cols}
    )

    def get_unparsed_cols() -> list[str]:
        return [
            c
            for c, dtype in staged_df.dtypes
            if dtype == "string" and renames[c] not in headers.TEXT_COLUMNS
        ]

    if encode_text and get_unparsed_cols():
        staged_df = encode_or_drop_text(staged_df, get_unparsed_cols())
    unparsed_cols = get_unparsed_cols()
    exprs_by_name = defaultdict(list)
    for field in staged_df.schema:
        if renames[field.name] in headers.TEXT_COLUMNS:
            exprs_by_name[renames[field.name]].append(f"string({field.name})")
        elif field.name in unparsed_cols:
            exprs_by_name[renames[field.name]].append(
                f"_numbers[{unparsed_cols.index(field.name)}]"
            )
        elif isinstance(field.dataType, NumericType | BooleanType):
            exprs_by_name[renames[field.name]].append(f"double({field.name})")
    if unparsed_cols:
        staged_df = with_columns_evaluated_once(
            staged_df,
            _numbers=transform(expr(f"array({', '.join(unparsed_cols)})"), cell_number),
        )
    return staged_df.selectExpr(
        *(
            f"coalesce({', '.join(exprs)}) AS {quoted(name)}"
            for name, exprs in exprs_by_name.items()
        )
    )


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, preserving first-seen column order and existing nulls.

    Missing columns are filled with 0 if numeric, 'unknown' for source, and null otherwise.
    A column that is numeric in only some inputs is cast to string.
    """
    column_types = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            column_types[field.name].add(
                NumericType
                if isinstance(field.dataType, NumericType)
                else field.dataType
            )

    def align_column(name: str, df: DataFrame) -> str:
        column = quoted(name)
        if name in df.columns:
            return (
                column
                if len(column_types[name]) == 1
                else f"string({column}) AS {column}"
            )
        if column_types[name] == {NumericType}:
            return f"0 AS {column}"
        return "'unknown' AS source" if name == "source" else f"null AS {column}"

    return reduce(
        DataFrame.union,
        (
            df.selectExpr(*(align_column(name, df) for name in column_types))
            for df in dfs
        ),
    )


def require_label(df: DataFrame) -> None:
    """Raise ``ValueError`` if a standardized DataFrame has no ``label`` column."""
    if "label" not in df.columns:
        raise ValueError(f"No target column among {df.columns}")


def with_binary_label(df: DataFrame) -> DataFrame:
    """Binarize a two- or three-class ``label``: the lowest value becomes 0 (legitimate), the rest 1 (phishing)."""
    classes = [value for (value,) in df.select("label").dropna().distinct().take(4)]
    if len(classes) not in (2, 3):
        class_count = "more than 3" if len(classes) > 3 else len(classes)
        raise ValueError(
            f"The target must have 2 or 3 distinct values, but has {class_count}"
        )
    return df.withColumn("label", (F.col("label") > min(classes)).cast("int"))


def with_filled_binary_label(df: DataFrame) -> DataFrame:
    """Impute missing labels with the median, then apply ``with_binary_label``."""
    return with_binary_label(fill_with_median(df, ["label"]))


def _find_matching_column(
    df: DataFrame, columns: Sequence[str], predicate: str
) -> str | None:
    """Return the first column with a value matching ``predicate``, a SQL template with one column placeholder."""
    if not columns:
        return None
    [matches] = df.selectExpr(
        *(f"bool_or({predicate.format(quoted(name))})" for name in columns)
    ).collect()
    return next((name for name, has_match in zip(columns, matches) if has_match), None)


def find_url_column(df: DataFrame) -> str | None:
    """Return the first column with a known URL header, or else the first string column containing a URL."""
    header_match = next(
        (name for name in df.columns if name.lower() in headers.URL_HEADERS), None
    )
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return header_match or _find_matching_column(
        df, string_cols, "{} RLIKE " + string(headers.URL_CONTENT)
    )


def find_label_column(df: DataFrame) -> str | None:
    """Return the first column with a known label header, or else the first low-cardinality one with a label value."""
    label_names = {header.lower() for header in headers.LABEL_HEADERS}
    if header_match := next(
        (name for name in df.columns if name.lower() in label_names), None
    ):
        return header_match
    low_cardinality_cols = collect_summary(distinct_counts(df).filter("label_sized"))[
        "column_name"
    ].to_pylist()
    label_predicate = (
        "lower(string({})) IN (" + ", ".join(map(string, headers.LABEL_CONTENT)) + ")"
    )
    return _find_matching_column(
        df,
        [name for name in df.columns if name in low_cardinality_cols],
        label_predicate,
    )


def _label_from_column(df: DataFrame, name: str | None) -> Column:
    if name is None:
        return lit(0)
    is_string = isinstance(df.schema[name].dataType, StringType)
    return (
        label_from_word(df[quoted(name)])
        if is_string
        else label_from_code(df[quoted(name)].cast("double"))
    )


def _standardize_source(df: DataFrame, all_phishing: bool) -> DataFrame:
    url_col = find_url_column(df)
    label_col = None if all_phishing else find_label_column(df)
    if url_col is None and label_col is None:
        raise ValueError("it has neither a URL column nor a label column")
    labelled_df = df.withColumn(
        "_label", lit(1) if all_phishing else _label_from_column(df, label_col)
    )
    if url_col is not None:
        labelled_df = with_url_features(
            labelled_df.withColumnRenamed(url_col, "url").filter(has_text(F.col("url")))
        )
    return labelled_df.drop(label_col or "label", "label").withColumnRenamed(
        "_label", "label"
    )


def combine_labelled_sources(
    sources: Mapping[str, DataFrame], phishing_feeds: Collection[str] = ()
) -> DataFrame:
    """Union URL lists and precomputed feature tables into one DataFrame with ``source`` and a 0/1 ``label``.

    Each source's URL and label columns are detected by name or content. All rows from ``phishing_feeds``
    are labelled as phishing. URL features are computed for URL lists and default to 0 for other tables.
    Missing numeric values are filled with 0. Unusable sources are logged and skipped.
    """
    dfs = []
    for name, df in sources.items():
        try:
            dfs.append(
                _standardize_source(df, name in phishing_feeds).withColumn(
                    "source", lit(name)
                )
            )
        except (ValueError, AnalysisException) as error:
            log.warning("Skipped %s: %s", name, error)
    if not dfs:
        raise ValueError(f"None of the sources {list(sources)} can be used")
    combined_df = union_tables(dfs)
    combined_df = with_expressions(
        combined_df,
        {name: "0" for name in URL_FEATURES if name not in combined_df.columns},
    )
    return with_engineered_features(
        fill_with_zero(combined_df, numeric_features(combined_df))
    ).fillna(0)
