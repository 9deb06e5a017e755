"""Detect licence text with a generalised suffix automaton.

Each text is scanned by a single automaton built from all phrases and templates. Long matches are
chained per template, so a notice is detected even if a name, year or clause has been changed.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aerostrata.llm.frames import select_id_and_text, map_chunks
from aerostrata.llm.licence_texts import KEY_PHRASES, TEMPLATES
from aerostrata.llm.suffix_automaton import Match, SuffixAutomaton
from aerostrata.llm.words import Words, build_byte_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_BYTES = build_byte_table(_WORD_PATTERN)
_SPANS_TYPE = "array<struct<start: long, end: long, label: string, coverage: double>>"
# Templates shorter than this must match in full, because every word matters (e.g. "version 2").
_MIN_PARTIAL_WORDS = 10


class Span(NamedTuple):
    """A word range ``start:end`` matching the fraction ``coverage`` of a pattern with ``label``."""

    start: int
    end: int
    label: str
    coverage: float


def scan_licences(
    documents: DataFrame,
    phrases: Sequence[tuple[str, str]] = KEY_PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Return ``doc_id, n_words, phrases, notices`` for every input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Both arrays
    hold sorted word spans. ``phrases`` lists every exact match of a ``label, text`` phrase.
    ``notices`` lists chains of matches that cover at least ``min_coverage`` of a template, where
    matches are at least ``min_match`` words long and at most ``max_gap`` words apart. When notices
    overlap, the one with the most matching words is kept.

    Null and empty texts produce zero words and empty arrays. Rows are scanned independently, so
    null ids and duplicate rows need no special handling.
    """
    scanner = _LicenceScanner(phrases, templates, min_match, max_gap, min_coverage)
    schema = f"doc_id long, n_words long, phrases {_SPANS_TYPE}, notices {_SPANS_TYPE}"
    return map_chunks(select_id_and_text(documents), scanner.scan, schema)


class _LicenceScanner:
    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ):
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._n_phrases = len(phrases)
        self._labels = [label for label, _ in (*phrases, *templates)]
        token_ids: dict[bytes, int] = {}
        patterns = [
            [token_ids.setdefault(word, len(token_ids)) for word in _split_words(text)]
            for _, text in (*phrases, *templates)
        ]
        self._sizes = [len(pattern) for pattern in patterns]
        if min([min_match, *self._sizes]) < 2:
            raise ValueError("Phrases, templates and matches need at least two words")
        self._vocabulary = pa.array(list(token_ids), pa.large_binary())
        self._pairs = np.unique(
            [a << 32 | b for pattern in patterns for a, b in pairwise(pattern)]
        )
        self._automaton = SuffixAutomaton(patterns)

    def scan(self, chunk: pa.RecordBatch) -> dict:
        words = Words.of(pc.ascii_lower(chunk["text"]), _WORD_BYTES)
        phrases = [[]] * len(chunk)
        notices = [[]] * len(chunk)
        for row, matches in self._matches(words).items():
            phrases[row] = sorted(
                Span(
                    match.start,
                    match.start + match.length,
                    self._labels[match.template],
                    1.0,
                )
                for match in matches
                if match.template < self._n_phrases
                and match.length == self._sizes[match.template]
            )
            notices[row] = self._notices(matches)
        return {"n_words": words.counts, "phrases": phrases, "notices": notices}

    def _matches(self, words: Words) -> dict[int, list[Match]]:
        """Return matches by row, scanning only segments whose bigrams each occur in some pattern.

        Outside these segments the automaton cannot match more than one word.
        """
        token_ids = pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1)
        tokens = token_ids.to_numpy().astype(np.int64)[words.codes]
        in_vocab = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        ends_bigram = np.zeros(len(tokens) + 1, bool)
        ends_bigram[in_vocab + 1] = np.isin(
            tokens[in_vocab] << 32 | tokens[in_vocab + 1], self._pairs
        )
        ends_bigram[words.bounds] = False
        starts, lasts = (
            np.flatnonzero(ends_bigram[1:] != ends_bigram[:-1]).reshape(-1, 2).T
        )
        rows = np.searchsorted(words.bounds, starts, side="right") - 1

        matches_by_row = defaultdict(list)
        match_cache = {}
        for row, start, last in zip(rows.tolist(), starts.tolist(), lasts.tolist()):
            segment = tuple(tokens[start : last + 1].tolist())
            if segment not in match_cache:
                match_cache[segment] = [
                    match
                    for match in self._automaton.maximal_matches(segment, 2)
                    if match.length >= min(self._min_match, self._sizes[match.template])
                ]
            for match in match_cache[segment]:
                offset = start - int(words.bounds[row])
                matches_by_row[row].append(match._replace(start=match.start + offset))
        return matches_by_row

    def _notices(self, matches: list[Match]) -> list[Span]:
        candidates = []
        for template, template_matches in groupby(
            sorted(matches), attrgetter("template")
        ):
            size = self._sizes[template]
            min_covered = (
                size if size < _MIN_PARTIAL_WORDS else self._min_coverage * size
            )
            for covered, start, end in self._chains(list(template_matches)):
                if template >= self._n_phrases and covered >= min_covered:
                    span = Span(start, end, self._labels[template], covered / size)
                    candidates.append((-covered, -span.coverage, span))
        used_positions, notices = set(), []
        for *_, span in sorted(candidates):
            if used_positions.isdisjoint(range(span.start, span.end)):
                used_positions.update(range(span.start, span.end))
                notices.append(span)
        return sorted(notices)

    def _chains(self, matches: list[Match]) -> Iterator[tuple[int, int, int]]:
        """Yield the covered word count, start and end of each match's best chain, in text order."""
        chains: list[tuple[Match, int, int]] = []
        for match in matches:
            earliest_end = match.start - self._max_gap
            chains = [
                chain
                for chain in chains
                if chain[0].start + chain[0].length >= earliest_end
            ]
            best = (match.length, match.start)
            for prev, covered, start in chains:
                deltas = (
                    match.start - prev.start,
                    match.template_start - prev.template_start,
                )
                gain = min(match.length, min(deltas) + match.length - prev.length)
                if (
                    min(deltas) > 0
                    and gain > 0
                    and max(deltas) - prev.length <= self._max_gap
                ):
                    best = max(best, (covered + gain, start))
            chains.append((match, *best))
            yield *best, match.start + match.length


def _split_words(text: str) -> list[bytes]:
    return re.findall(_WORD_PATTERN.encode(), text.encode().lower())
