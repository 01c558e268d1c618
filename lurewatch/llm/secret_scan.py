"""Find and redact credentials using only built-in Spark functions.

Each rule's pattern is compiled into a trigram query. The index selects candidate documents, and only those are checked
against the pattern. A rule without a required trigram, such as a bare run of hex digits, needs a full scan.

A *span* is a struct of ``start``, ``rule`` (its index in the rule list), ``end`` and ``kind``. It covers only the
secret value, without any preceding key name, unless whole matches are requested. Offsets are zero-based and count code
points, and end offsets are exclusive.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    element_at,
    floor,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from lurewatch.functions.expressions import with_columns_evaluated_once
from lurewatch.llm.trigram_index import build_trigram_index, with_candidate_flags
from lurewatch.llm.trigram_query import MATCH_ALL, build_trigram_query


@dataclass(frozen=True)
class Rule:
    """A detection rule: a Java regex that must not match the empty string. Matches are leftmost and non-overlapping.

    The capture group ``secret_group`` holds the secret value and must end where the match ends. Matches whose secret
    is shorter than ``min_length`` are dropped.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\sA-Za-z0-9+/=]+)(?=-----END)",
        1,
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
)
REDACTED = "[REDACTED]"

_SPANS_TYPE = "array<struct<start int, rule int, end int, kind string>>"
_TOTALS_CHUNK_SIZE = 512
_PAGE_CHARACTERS = 1024


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _running_totals(steps: Column) -> Column:
    """Return the prefix sums of ``steps``, starting at 0. Works in chunks because appending copies the array."""

    def append_chunk(totals: Column, start: Column) -> Column:
        chunk = F.slice(steps, start, _TOTALS_CHUNK_SIZE)
        last_total = F.slice(totals, -1, 1)
        chunk_totals = aggregate(
            chunk,
            last_total,
            lambda acc, step: array_append(acc, element_at(acc, -1) + step),
        )
        return concat(totals, F.slice(chunk_totals, 2, _TOTALS_CHUNK_SIZE))

    return aggregate(
        sequence(lit(1), size(steps), lit(_TOTALS_CHUNK_SIZE)),
        array(lit(0)),
        append_chunk,
    )


def _find_rule_spans(
    text: Column, rule: Rule, rule_idx: int, whole_matches: bool
) -> Column:
    """Return one rule's spans, or null. Spark reports no offsets, so they are summed from match and gap lengths."""

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    def get_group_lengths(group_idx: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group_idx))

    def build_spans(ends: Column) -> Column:
        def build_span(length: Column, match_idx: Column) -> Column:
            return struct(
                ends[match_idx + 1] - length,
                lit(rule_idx),
                ends[match_idx + 1],
                lit(rule.kind),
            )

        def build_valid_spans(secret_lengths: Column) -> Column:
            spans = transform(
                (
                    get_group_lengths(0)
                    if whole_matches and rule.secret_group
                    else secret_lengths
                ),
                build_span,
            ).cast(_SPANS_TYPE)
            return F.filter(
                spans, lambda _, match_idx: secret_lengths[match_idx] >= rule.min_length
            )

        return _let(get_group_lengths(rule.secret_group), build_valid_spans)

    steps = zip_with(
        get_lengths(split(text, rule.pattern)),
        get_group_lengths(0),
        lambda gap_len, match_len: gap_len + match_len,
    )
    return when(
        text.rlike(rule.pattern), _let(_let(steps, _running_totals), build_spans)
    )


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row of ``docs`` as the struct ``row``, with its secret ``spans`` sorted by start and then rule.

    Spans of different rules may overlap. Null and empty texts have no spans. Every row is checked on its own text,
    including duplicate rows and rows with null or duplicate ids. Empty input returns no rows. ``index`` may be a
    prebuilt trigram index of the same documents. With ``whole_matches``, each span covers the full match, including
    any key name such as ``password``.
    """
    queries = {
        rule_idx: build_trigram_query(rule.pattern)
        for rule_idx, rule in enumerate(rules)
    }
    indexed_rules = [
        rule_idx for rule_idx, query in queries.items() if query != MATCH_ALL
    ]
    rows = docs.select(struct("*").alias("row"))
    if indexed_rules:
        index = build_trigram_index(docs) if index is None else index
        rows = with_candidate_flags(
            docs, index, [queries[rule_idx] for rule_idx in indexed_rules]
        )

    def find_spans(rule_idx: int) -> Column:
        is_candidate = (
            col("is_candidate")[indexed_rules.index(rule_idx)]
            if rule_idx in indexed_rules
            else lit(True)
        )
        spans = _find_rule_spans(
            col("row.text").cast("string"), rules[rule_idx], rule_idx, whole_matches
        )
        return coalesce(when(is_candidate, spans), array().cast(_SPANS_TYPE))

    return with_columns_evaluated_once(
        rows, spans=sort_array(concat(*map(find_spans, queries)))
    ).select("row", "spans")


def redact_spans(text: Column, spans: Column, marker: str = REDACTED) -> Column:
    """Replace each span in ``text`` with ``marker``, merging overlapping or adjacent spans."""
    # With starts and ends sorted independently, the text between one end and the next start lies outside all spans.
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), F.length(text))
    gaps = zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    valid_gaps = F.filter(
        gaps, lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(spans))
    )

    def extract_gap_text(pages: Column, gap: Column) -> Column:
        """Extract a gap's text from only the pages it overlaps, because ``substring`` scans from the beginning."""
        first_page, last_page = (
            floor(gap[field] / _PAGE_CHARACTERS).cast("int")
            for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(
            page_text, gap["start"] % _PAGE_CHARACTERS + 1, gap["end"] - gap["start"]
        )

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARACTERS}}}+"), 0)
    parts = _let(
        text_pages,
        lambda pages: transform(valid_gaps, lambda gap: extract_gap_text(pages, gap)),
    )
    return when(size(spans) > 0, array_join(parts, marker)).otherwise(text)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, marker: str = REDACTED
) -> DataFrame:
    """Redact the secrets that ``find_secrets`` detects in ``text``, preserving all rows, columns and nulls."""
    redacted_row = col("row").withField(
        "text", redact_spans(col("row.text").cast("string"), col("spans"), marker)
    )
    return find_secrets(docs, rules).select(redacted_row.alias("row")).select("row.*")
