"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

Trigrams are lowercase ASCII. The analysis is conservative: unsupported syntax is assumed to match
anything, so a query can produce false positives but no false negatives.
"""

import re
import warnings
from collections.abc import Iterable, Iterator
from re import _constants as codes
from re import _parser
from typing import NamedTuple

# Stop expanding exact-match sets beyond this size to avoid combinatorial growth.
_MAX_STRINGS = 12
_REPEATS = (codes.MAX_REPEAT, codes.MIN_REPEAT, codes.POSSESSIVE_REPEAT)
_ZERO_WIDTH = (codes.AT, codes.ASSERT, codes.ASSERT_NOT)
# Java and Python interpret nested character classes, these escapes and these flags differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\[v0]|\(\?[a-z]*[ux]")


class Query(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a nested query."""

    needs_all: bool
    terms: tuple["str | Query", ...]

    def trigrams(self) -> Iterator[str]:
        """Yield every trigram in the query, including those in nested queries."""
        for term in self.terms:
            yield from [term] if isinstance(term, str) else term.trigrams()


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Return the query any match of ``pattern`` must satisfy, falling back to ``MATCH_ALL``."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="ignore"):
            parsed = _parser.parse(pattern)
    except re.error:
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def _analyze_sequence(items: Iterable) -> set[str] | Query:
    """Return the set of strings ``items`` can match if it is small enough, otherwise a query."""
    strings, required = {""}, []
    for item in map(_analyze_item, items):
        if isinstance(item, set) and len(strings) * len(item) <= _MAX_STRINGS:
            strings = {prefix + suffix for prefix in strings for suffix in item}
        elif isinstance(item, set):
            required, strings = [*required, strings], item
        else:
            required, strings = [*required, strings, item], {""}
    return (
        _combine_terms(True, map(_as_query, [*required, strings]))
        if required
        else strings
    )


def _analyze_item(item: tuple) -> set[str] | Query:
    opcode, value = item
    if opcode is codes.LITERAL and value < 0x80:
        return {chr(value).lower()}
    if opcode is codes.RANGE and value[1] < 0x80:
        return {chr(code_point).lower() for code_point in range(value[0], value[1] + 1)}
    if opcode is codes.IN:
        return _merge_alternatives([_analyze_item(member) for member in value])
    if opcode is codes.BRANCH:
        return _merge_alternatives([_analyze_sequence(branch) for branch in value[1]])
    if opcode is codes.SUBPATTERN:
        return _analyze_sequence(value[3])
    if opcode in _ZERO_WIDTH:
        return {""}
    if opcode in _REPEATS:
        min_count, max_count, body = value
        if min_count == 0:
            return (
                _merge_alternatives([{""}, _analyze_sequence(body)])
                if max_count == 1
                else MATCH_ALL
            )
        required = _analyze_sequence(list(body) * min(min_count, 3))
        return required if min_count == max_count <= 3 else _as_query(required)
    return MATCH_ALL


def _merge_alternatives(alternatives: list[set[str] | Query]) -> set[str] | Query:
    if all(isinstance(alternative, set) for alternative in alternatives):
        strings = set().union(*alternatives)
        if len(strings) <= _MAX_STRINGS:
            return strings
    return _combine_terms(False, map(_as_query, alternatives))


def _as_query(known: set[str] | Query) -> Query:
    if isinstance(known, Query):
        return known
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(known)
    )
    return _combine_terms(
        False, (_combine_terms(True, trigrams) for trigrams in trigram_lists)
    )


def _combine_terms(needs_all: bool, terms: Iterable[str | Query]) -> Query:
    terms = list(dict.fromkeys(terms))
    if not needs_all and MATCH_ALL in terms:
        return MATCH_ALL
    terms = [term for term in terms if term != MATCH_ALL]
    if len(terms) == 1 and isinstance(terms[0], Query):
        return terms[0]
    return Query(needs_all, tuple(terms))
