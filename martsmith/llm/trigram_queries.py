"""Compile a regular expression into a Boolean query over the trigrams that any matching text must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. A query may produce false positives but
never false negatives. Trigrams are lowercase ASCII. Patterns are parsed with Python's regex parser; unsupported
constructs are treated as matching anything.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

# A subpattern is expanded into its exact matching strings only if there are at most this many.
MAX_EXACT_STRINGS = 12

# Syntax that Java, which runs the patterns, interprets differently from Python: nested and intersected character
# classes, vertical whitespace, octal escapes, and the Unicode case and comments flags.
JAVA_DIALECT = re.compile(
    r"(?<!\\)(?:\\\\)*\[\^?\]?(?:\\.|[^\]\\])*\[|&&|\\[v0]|\(\?[a-z-]*[ux]"
)


@dataclass(frozen=True)
class TrigramQuery:
    """An AND of ``terms`` if ``needs_all`` is set, otherwise an OR. Each term is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    @property
    def trigrams(self) -> set[str]:
        return {
            trigram
            for term in self.terms
            for trigram in ([term] if isinstance(term, str) else term.trigrams)
        }


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every text matching ``pattern`` satisfies, or `MATCH_ALL` if no trigram is required."""
    if JAVA_DIALECT.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> set[str] | TrigramQuery:
    """Return the exact strings a node sequence matches or, if there are too many, a query over its expandable parts."""
    exact_strings, subqueries = {""}, []
    for node in nodes:
        match_info = _analyze_node(*node)
        if isinstance(match_info, TrigramQuery):
            subqueries += [_as_query(exact_strings), match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > MAX_EXACT_STRINGS:
            subqueries.append(_as_query(exact_strings))
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _all_of([*subqueries, _as_query(exact_strings)])
        if subqueries
        else exact_strings
    )


def _analyze_node(opcode, argument) -> set[str] | TrigramQuery:
    match opcode.name:
        case "LITERAL":
            return _analyze_char_range(argument, argument)
        case "RANGE":
            return _analyze_char_range(*argument)
        case "IN":
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            # Repetitions beyond the third add no new trigrams.
            required = _analyze_sequence(list(body) * min(min_repeats, 3))
            return required if min_repeats == max_repeats <= 3 else _as_query(required)
    return MATCH_ALL


def _analyze_char_range(first: int, last: int) -> set[str] | TrigramQuery:
    if last > 127 or last - first >= MAX_EXACT_STRINGS:
        return MATCH_ALL
    return {chr(code_point).lower() for code_point in range(first, last + 1)}


def _analyze_alternation(
    branches: list[set[str] | TrigramQuery],
) -> set[str] | TrigramQuery:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(merged := set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return merged
    return _any_of([_as_query(branch) for branch in branches])


def _as_query(match_info: set[str] | TrigramQuery) -> TrigramQuery:
    if isinstance(match_info, TrigramQuery):
        return match_info
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(match_info)
        ]
    )


def _all_of(terms: list[str | TrigramQuery]) -> TrigramQuery:
    required = tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    return (
        required[0]
        if len(required) == 1 and isinstance(required[0], TrigramQuery)
        else TrigramQuery(True, required)
    )


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else TrigramQuery(False, tuple(queries))
