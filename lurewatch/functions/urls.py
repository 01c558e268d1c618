"""Parse URLs into components and extract lexical features.

Phishing URLs are often malformed on purpose, and ``parse_url`` rejects those. This parser does no
validation or decoding, so any string yields components and features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lurewatch.functions.expressions import (
    quoted,
    string,
    with_columns_evaluated_once,
    with_expressions,
)
from lurewatch.functions.text import WHITE_SPACE, entropy

# Keywords commonly used in phishing lures.
PHISHING_KEYWORDS = (
    "secure account update confirm login signin banking paypal ebay amazon microsoft apple verify "
    "suspended limited security notification urgent immediate expires click winner prize"
).split()
# Top-level domains that are free or cheap to register.
SUSPICIOUS_TLDS = (".tk", ".ml", ".ga", ".cf", ".online", ".click", ".download")
# Link-shortening services.
SHORTENERS = ("bit.ly", "tinyurl.com", "t.co", "goo.gl", "ow.ly", "short.link")
# Executables and archives.
RISKY_EXTENSIONS = (".exe", ".zip", ".rar", ".bat", ".cmd", ".scr", ".jar")
# Schemes that allow ";parameters" in the last path segment. URLs without a scheme allow them too.
PARAMETER_SCHEMES = "http https shttp ftp sftp hdl prospero imap rtsp rtsps rtspu sip sips mms tel".split()

# A value's size category is the number of thresholds it exceeds.
SIZE_THRESHOLDS = {
    "domain_length": (10, 20, 50),
    "url_length": (30, 75, 150),
    "entropy": (2, 4, 6),
}
# An entropy exactly at a threshold must not exceed it because of floating-point error.
_THRESHOLD_TOLERANCE = 1e-12

URL_PARTS = ("parsed", "scheme", "domain", "path", "query")

# Intermediate expressions for parsing a trimmed URL. Each may reference earlier ones.
_PARSE_EXPRS = {
    "_body": r"replace(replace(replace(substring_index(_trimmed, '#', 1), '\t'), '\r'), '\n')",
    "_address": "substring_index(_body, '?', 1)",
    "_lead": "lower(regexp_extract(_address, '^([A-Za-z][A-Za-z0-9+.-]*+):', 1))",
    "_rest": "if(_lead = '', _address, substr(_address, length(_lead) + 2))",
    "_host": "if(startswith(_rest, '//'), substring_index(substr(_rest, 3), '/', 1), '')",
    "_route": "if(startswith(_rest, '//'), substr(_rest, length(_host) + 3), _rest)",
    "_has_parameters": f"contains(_route, ';') AND _lead IN ('', {', '.join(map(string, PARAMETER_SCHEMES))})",
    "_usable": "_trimmed != '' AND contains(_host, '[') = contains(_host, ']')",
}
_PART_EXPRS = {
    "_parsed": "_usable",
    "_text": "if(_usable, _trimmed, '')",
    "_scheme": "if(_usable, _lead, '')",
    "_domain": "if(_usable, lower(_host), '')",
    "_path": "if(_usable, if(_has_parameters, regexp_extract(_route, '(?s)^(?:.*/)?[^;]*', 0), _route), '')",
    "_query": "if(_usable, substr(_body, length(_address) + 2), '')",
}
# Subexpressions shared by several features.
_SHARED_EXPRS = {
    "_length": "length(_text)",
    "_folded": "lower(_text)",
    "_folded_path": "lower(_path)",
}


def _count_occurrences_sql(text_expr: str, ascii_substring: str) -> str:
    removed_bytes = f"octet_length({text_expr}) - octet_length(replace({text_expr}, {string(ascii_substring)}))"
    return f"int(({removed_bytes}) div {len(ascii_substring)})"


def _any_match_sql(predicate: str, text_expr: str, values: Sequence[str]) -> str:
    return (
        "int("
        + " OR ".join(f"{predicate}({text_expr}, {string(value)})" for value in values)
        + ")"
    )


def _count_chars_sql(character_class: str) -> str:
    return f"(_length - length(regexp_replace(_text, r'{character_class}+', '')))"


_DIGIT_COUNT = _count_chars_sql(r"\p{Nd}")
_SPECIAL_CHAR_COUNT = _count_chars_sql(r"[^\p{L}\p{N}./_-]")
_VOWEL_COUNT = _count_chars_sql("[aeiouAEIOU]")

_FEATURE_EXPRS = {
    "url_length": "_length",
    "domain_length": "length(_domain)",
    "path_length": "length(_path)",
    "query_length": "length(_query)",
    "num_dots": _count_occurrences_sql("_text", "."),
    "num_hyphens": _count_occurrences_sql("_text", "-"),
    "num_underscores": _count_occurrences_sql("_text", "_"),
    "num_slashes": _count_occurrences_sql("_text", "/"),
    "num_params": f"if(_query = '', 0, {_count_occurrences_sql('_query', '&')} + 1)",
    "num_digits": _DIGIT_COUNT,
    "has_https": "int(_scheme = 'https')",
    "has_ip": r"int(_domain RLIKE r'^(\p{Nd}{1,3}\.){3}\p{Nd}{1,3}\z')",
    "has_port": "int(contains(_domain, ':') AND NOT startswith(_domain, '['))",
    "subdomain_count": f"greatest({_count_occurrences_sql('_domain', '.')} - 1, 0)",
    "domain_has_digits": r"int(_domain RLIKE r'\p{Nd}')",
    "suspicious_words": " + ".join(
        f"int(contains(_folded, {string(keyword)}))" for keyword in PHISHING_KEYWORDS
    ),
    "suspicious_tld": _any_match_sql("endswith", "_domain", SUSPICIOUS_TLDS),
    "entropy": "_entropy",
    "digit_ratio": f"{_DIGIT_COUNT} / greatest(_length, 1)",
    "special_char_ratio": f"{_SPECIAL_CHAR_COUNT} / greatest(_length, 1)",
    "vowel_ratio": f"{_VOWEL_COUNT} / greatest(_length, 1)",
    "has_www": "int(contains(_folded, 'www.'))",
    "has_shortener": _any_match_sql("contains", "_domain", SHORTENERS),
    "double_slash_count": f"{_count_occurrences_sql('_text', '//')} - int(_parsed)",
    "at_symbol_count": _count_occurrences_sql("_text", "@"),
    "percent_encoding": _count_occurrences_sql("_text", "%"),
    "path_depth": "size(array_remove(split(_path, '/'), ''))",
    "has_extension": "int(contains(substring_index(_path, '/', -1), '.'))",
    "suspicious_extension": _any_match_sql(
        "endswith", "_folded_path", RISKY_EXTENSIONS
    ),
}
_ENGINEERED_EXPRS = {
    "length_entropy_ratio": "try_divide(url_length, entropy + 1)",
    "suspicious_ratio": "try_divide(suspicious_words, url_length + 1)",
    "complexity_score": "try_divide(num_dots + num_slashes + num_params, url_length + 1)",
    "digit_density": "try_divide(num_digits, url_length + 1)",
    "special_char_density": "try_divide(num_hyphens + num_underscores + at_symbol_count, url_length + 1)",
} | {
    f"{feature}_category": " + ".join(
        f"int({feature} > {threshold + _THRESHOLD_TOLERANCE}D)"
        for threshold in thresholds
    )
    for feature, thresholds in SIZE_THRESHOLDS.items()
}

URL_FEATURES = tuple(_FEATURE_EXPRS)
ENGINEERED_FEATURES = tuple(_ENGINEERED_EXPRS)


def _with_parts(df: DataFrame, url: str) -> DataFrame:
    """Add the ``_PART_EXPRS`` columns, evaluated once so that downstream filters do not re-parse the URL."""
    trim_exprs = {
        "_trimmed": f"btrim(coalesce({quoted(url)}, ''), {string(WHITE_SPACE)})"
    }
    parsed_df = with_expressions(df, trim_exprs | _PARSE_EXPRS)
    return with_columns_evaluated_once(
        parsed_df, **{name: F.expr(expr) for name, expr in _PART_EXPRS.items()}
    ).drop(*trim_exprs, *_PARSE_EXPRS)


def with_url_parts(df: DataFrame, url: str = "url") -> DataFrame:
    """Add the ``URL_PARTS`` columns. The domain includes userinfo and port; missing parts are empty strings.

    If the URL is blank or its domain has an unmatched bracket, ``parsed`` is false and all parts are empty.
    """
    return with_expressions(
        _with_parts(df, url), {name: f"_{name}" for name in URL_PARTS}
    ).drop(*_PART_EXPRS)


def with_url_features(
    df: DataFrame, url: str = "url", exact_shorteners: bool = False
) -> DataFrame:
    """Add the 29 ``URL_FEATURES`` columns. They are never null, and are all 0 for an unparseable URL.

    Shorteners are matched as substrings of the domain, which catches ``bit.ly.example`` but also
    ``tablet.com``. Set ``exact_shorteners`` to require an exact domain match.
    """
    feature_exprs = dict(_FEATURE_EXPRS)
    if exact_shorteners:
        feature_exprs["has_shortener"] = _any_match_sql(
            "equal_null", "_domain", SHORTENERS
        )
    prepared_df = with_expressions(
        _with_parts(df, url).withColumn("_entropy", entropy("_text")), _SHARED_EXPRS
    )
    return with_expressions(prepared_df, feature_exprs).drop(
        *_PART_EXPRS, *_SHARED_EXPRS, "_entropy"
    )


def with_engineered_features(df: DataFrame) -> DataFrame:
    """Add five interaction ratios and three size categories. Requires the ``URL_FEATURES`` columns."""
    return with_expressions(df, _ENGINEERED_EXPRS)
