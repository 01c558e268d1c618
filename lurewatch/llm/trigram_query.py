"""Convert a regular expression into a Boolean query over lower-case trigrams, used to prefilter candidate texts.

This follows Cox, "Regular Expression Matching with a Trigram Index" (2012). The query may yield false positives but
never false negatives: unsupported constructs add no constraint.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Maximum number of exact strings to enumerate for a subexpression before falling back to a trigram query.
_MAX_EXACT_STRINGS = 16

# Syntax that Spark's regex engine parses differently from Python's: \v, nested classes, Unicode case and comment flags.
_UNSUPPORTED_SYNTAX = re.compile(
    r"\\v|&&|\[\^?\]?(?:\\.|[^\]\\])*?\[|\(\?[a-z-]*[ux]|\{,"
)


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or OR over ``parts``, each of which is a trigram or a subquery."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def any_of(parts: Iterable[Query | str]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _as_query(known: set[str] | Query) -> Query:
    """Convert a subexpression's analysis result, either its set of exact matches or a query, to a query."""
    if isinstance(known, Query):
        return known
    minimal_strings = [
        text
        for text in known
        if not any(other != text and other in text for other in known)
    ]
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _analyse_char_class(members: list) -> set[str] | Query:
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if max(last for _, last in ranges) > 127:
        return MATCH_ALL
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) <= _MAX_EXACT_STRINGS else MATCH_ALL


def _analyse_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and sum(map(len, branches)) <= _MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return any_of(map(_as_query, branches))


def _analyse_concatenation(parts: Iterable[set[str] | Query]) -> set[str] | Query:
    exact_strings, required = {""}, []
    for part in parts:
        if isinstance(part, Query):
            exact_strings, required = {""}, [*required, exact_strings, part]
        elif len(exact_strings) * len(part) > _MAX_EXACT_STRINGS:
            exact_strings, required = part, [*required, exact_strings]
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        all_of(map(_as_query, [*required, exact_strings]))
        if required
        else exact_strings
    )


def _analyse_repetition(
    min_repeats: int, max_repeats: int, part: set[str] | Query
) -> set[str] | Query:
    if (min_repeats, max_repeats) == (0, 1):
        return _analyse_alternation([{""}, part])
    n_unrolled = min(min_repeats, 3)
    return _analyse_concatenation(
        [part] * n_unrolled + [MATCH_ALL] * (max_repeats > n_unrolled)
    )


def _analyse_node(opcode, value) -> set[str] | Query:
    match opcode:
        case syntax.LITERAL:
            return _analyse_char_class([(opcode, value)])
        case syntax.IN:
            return _analyse_char_class(value)
        case syntax.BRANCH:
            return _analyse_alternation(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            return _analyse_repetition(value[0], value[1], _analyse_sequence(value[2]))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyse_sequence(nodes: Iterable[tuple]) -> set[str] | Query:
    return _analyse_concatenation(_analyse_node(*node) for node in nodes)


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a Java regex, or return ``MATCH_ALL`` if no required trigrams can be derived."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL
