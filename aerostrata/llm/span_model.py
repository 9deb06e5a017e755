"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) for PII span detection.

A text is split into segments: single tokens outside any entity, and entities of a bounded number of
tokens. Features cover a whole segment, so they can use its shape, digit count or checksum, and a
single dynamic programming pass jointly selects the boundaries and the entity kinds.

Every segment of every text is scored. Decoding then prunes segments that score lower than labelling
their tokens as outside, regardless of their neighbours. This cannot change the best segmentation.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

from aerostrata.llm.span_features import (
    MAX_ENTITY_TOKENS,
    TextChunk,
    TokenBatch,
    iter_chunk_batches,
)

_SEGMENT_WIDTHS = range(1, MAX_ENTITY_TOKENS + 1)
# Features seen fewer times than this share the weights for unknown features.
_MIN_FEATURE_COUNT = 4
# Number of segment start positions scored per step. This only affects memory usage.
_TOKENS_PER_STEP = 1 << 15


class Entity(NamedTuple):
    """A PII entity of the given ``kind`` at the code points ``start:end``."""

    kind: str
    start: int
    end: int


class Segment(NamedTuple):
    """A candidate entity at tokens ``first:end``, and its score gain with no adjacent entity."""

    first: int
    end: int
    kind: int
    gain: float


class SpanModel(NamedTuple):
    """Feature weights per entity kind, and transition weights between kinds. Kind 0 is "outside".

    The first row of ``weights`` is for unknown features, and the rest align with ``features``.
    """

    kinds: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[str, Sequence[Entity]]],
        epochs: int = 3,
        learning_rate: float = 0.5,
    ) -> "SpanModel":
        """Train on short labelled texts in the given order, maximising likelihood with AdaGrad.

        Each entity must consist of one to ``MAX_ENTITY_TOKENS`` whole tokens.
        """
        kinds = (
            "",
            *sorted({entity.kind for _, entities in examples for entity in entities}),
        )
        tokens = TokenBatch([text for text, _ in examples])
        hashes, is_valid = _build_lattice(tokens)
        unique_hashes, counts = np.unique(hashes[is_valid], return_counts=True)
        features = pd.Index(unique_hashes[counts >= _MIN_FEATURE_COUNT])
        feature_ids = features.get_indexer(hashes.ravel()).reshape(hashes.shape) + 1
        training_data = [
            (
                slice(*bounds),
                list(
                    _labelled_path(tokens, text_index, examples[text_index][1], kinds)
                ),
            )
            for text_index, bounds in enumerate(pairwise(tokens.bounds))
        ]

        parameters = np.zeros((1 + len(features) + len(kinds), len(kinds)))
        weights, transitions = np.split(parameters, [-len(kinds)])
        squared_grad_sums = np.full_like(parameters, 0.1)
        transition_rows = len(weights) + np.arange(len(kinds))
        for token_slice, gold_path in training_data * epochs:
            scores = weights[feature_ids[token_slice]].sum(axis=2)
            scores[~is_valid[token_slice], 1:] = scores[:, 1:, 0] = -np.inf
            segment_grad, transition_grad = _log_likelihood_gradients(
                scores, transitions, gold_path
            )
            rows, inverse = np.unique(feature_ids[token_slice], return_inverse=True)
            gradient = np.zeros((len(rows), len(kinds)))
            np.add.at(
                gradient,
                inverse.reshape(feature_ids[token_slice].shape),
                segment_grad[:, :, None],
            )
            rows = np.append(rows, transition_rows)
            gradient = np.vstack([gradient, transition_grad])
            squared_grad_sums[rows] += gradient**2
            parameters[rows] += (
                learning_rate * gradient / np.sqrt(squared_grad_sums[rows])
            )
        return cls(
            kinds, features, weights.astype(np.float32), transitions.astype(np.float32)
        )

    def decode(
        self, texts: Sequence[str], batch_chars: int = 1 << 17
    ) -> list[list[Entity]]:
        """Return the entities in the highest-scoring segmentation of each full text, in order.

        About ``batch_chars`` characters are processed at a time, which does not affect the result.
        """
        entities: list[list[Entity]] = [[] for _ in texts]
        candidates = chain.from_iterable(
            map(self._candidates, iter_chunk_batches(texts, batch_chars))
        )
        for text_index, group in groupby(candidates, itemgetter(0)):
            for start, stop, kind, _ in select_best_segments(
                map(itemgetter(1), group), self.transitions
            ):
                end = start + len(texts[text_index][start:stop].rstrip())
                entities[text_index].append(Entity(self.kinds[kind], start, end))
        return entities

    def scores(self, tokens: TokenBatch, start: int, stop: int) -> np.ndarray:
        """Return ``scores[first - start, width - 1, kind]`` for spans starting in ``start:stop``.

        Text has few distinct shapes, so whole-span features are scored once per shape.
        """
        first_tokens = np.arange(start, stop)
        opening_scores = self._weigh(tokens.opening_features(first_tokens))
        closing_scores = self._weigh(
            tokens.closing_features(np.arange(start, stop + MAX_ENTITY_TOKENS))
        )
        scores = np.empty(
            (MAX_ENTITY_TOKENS, *opening_scores.shape), opening_scores.dtype
        )
        keys = np.zeros(len(first_tokens), np.uint64)
        for width, width_scores in zip(_SEGMENT_WIDTHS, scores):
            keys = tokens.longer_keys(keys, start + width - 1)
            codes, unique_keys = pd.factorize(keys)
            representatives = np.empty(len(unique_keys), np.intp)
            representatives[codes] = first_tokens
            inner_scores = self._weigh(tokens.inner_features(representatives, width))
            inner_scores[1:, ~tokens.within_one_text(representatives, width)] = -np.inf
            if width > 1:
                inner_scores[0] = -np.inf
            inner_scores.take(codes, axis=1, out=width_scores, mode="clip")
            width_scores += opening_scores
            width_scores += closing_scores[:, width - 1 : width - 1 + len(first_tokens)]
        return scores.transpose(2, 0, 1)

    def _candidates(self, chunks: Sequence[TextChunk]) -> Iterator[tuple[int, Segment]]:
        """Yield ``(text index, candidate)``, with token indices mapped to code point offsets."""
        tokens = TokenBatch([chunk.text for chunk in chunks])
        for first, end, kind, gain in self._promising(tokens):
            chunk_index = tokens.bounds.searchsorted(first, "right") - 1
            shift = chunks[chunk_index].offset - int(tokens.offsets[chunk_index])
            start = int(tokens.starts[first]) + shift
            stop = int(tokens.starts[end]) + shift
            if start in chunks[chunk_index].own:
                yield chunks[chunk_index].number, Segment(start, stop, kind, gain)

    def _promising(self, tokens: TokenBatch) -> Iterator[Segment]:
        for start in range(1, tokens.bounds[-1], _TOKENS_PER_STEP):
            stop = min(start + _TOKENS_PER_STEP, tokens.bounds[-1])
            scores = self.scores(tokens, start, stop + MAX_ENTITY_TOKENS - 1)
            for first, end, kind, gain in find_candidate_segments(
                scores, self.transitions
            ):
                if start + first < stop:
                    yield Segment(start + first, start + end, kind, gain)

    def _weigh(self, features: np.ndarray) -> np.ndarray:
        """Sum the weights for each column of ``features``, returning one row per kind."""
        feature_ids = (
            self.features.get_indexer(features.ravel()).reshape(features.shape) + 1
        )
        return np.ascontiguousarray(
            self.weights.take(feature_ids, axis=0).sum(axis=0).T
        )


def find_candidate_segments(
    scores: np.ndarray, transitions: np.ndarray
) -> list[Segment]:
    """Return the sorted entity segments whose gain is positive given best-case neighbours."""
    bonuses = _adjacency_gains(transitions)
    outside_transition = transitions[0, 0]
    isolated_gains = transitions[0] + transitions[:, 0] - outside_transition
    thresholds = -(isolated_gains + bonuses.max(axis=0) + bonuses.max(axis=1))
    thresholds[0] = np.inf
    segments = []
    outside_scores = np.zeros(len(scores) + 1, scores.dtype)
    for width in range(1, min(scores.shape[:2]) + 1):
        outside_scores = outside_scores[:-1] + (
            scores[width - 1 :, 0, 0] + outside_transition
        )
        margins = scores[: len(outside_scores), width - 1].T - outside_scores
        kinds, first_tokens = np.divmod(
            np.flatnonzero(margins > thresholds[:, None]), len(outside_scores)
        )
        columns = (
            first_tokens,
            first_tokens + width,
            kinds,
            margins[kinds, first_tokens] + isolated_gains[kinds],
        )
        segments += map(Segment, *(column.tolist() for column in columns))
    return sorted(segments)


def select_best_segments(
    candidates: Iterable[Segment], transitions: np.ndarray
) -> list[Segment]:
    """Select the non-overlapping subset of the sorted ``candidates`` with the highest total gain.

    Each path is a tuple of its total gain, its last segment and a backpointer to the previous path.
    """
    bonuses = _adjacency_gains(transitions).tolist()
    get_gain = itemgetter(0)
    best_completed = (0.0, None, None)
    paths_by_end = defaultdict(list)
    for segment in candidates:
        for end in [end for end in paths_by_end if end < segment.first]:
            best_completed = max(best_completed, *paths_by_end.pop(end), key=get_gain)
        predecessors = [(best_completed[0], best_completed)]
        for path in paths_by_end.get(segment.first, ()):
            predecessors.append((path[0] + bonuses[path[1].kind][segment.kind], path))
        gain, previous_path = max(predecessors, key=get_gain)
        paths_by_end[segment.end].append((gain + segment.gain, segment, previous_path))
    path = max(
        [best_completed, *(path for paths in paths_by_end.values() for path in paths)],
        key=get_gain,
    )
    selected = []
    while path[1]:
        _, segment, path = path
        selected.append(segment)
    return selected[::-1]


def segment_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute segment marginals and expected transition counts with forward-backward."""
    n_tokens, max_width, n_kinds = scores.shape
    logsumexp = np.logaddexp.reduce
    forward, backward = np.full((2, n_tokens + max_width + 1, n_kinds), -np.inf)
    forward[0, 0] = backward[n_tokens] = 0
    prefix_scores = np.empty((n_tokens, 1, n_kinds))
    suffix_scores = np.empty_like(scores)
    for first in range(n_tokens):
        ends = slice(first + 1, first + 1 + max_width)
        prefix_scores[first] = logsumexp(forward[first, :, None] + transitions)
        forward[ends] = np.logaddexp(
            forward[ends], prefix_scores[first] + scores[first]
        )
    for first in reversed(range(n_tokens)):
        suffix_scores[first] = (
            scores[first] + backward[first + 1 : first + 1 + max_width]
        )
        backward[first] = logsumexp(
            transitions + logsumexp(suffix_scores[first]), axis=1
        )
    suffix_scores -= backward[0, 0]
    transition_log_probs = (
        forward[:n_tokens, :, None]
        + transitions
        + logsumexp(suffix_scores, axis=1, keepdims=True)
    )
    return np.exp(prefix_scores + suffix_scores), np.exp(transition_log_probs).sum(
        axis=0
    )


def _adjacency_gains(transitions: np.ndarray) -> np.ndarray:
    """Return the score gain when two kinds are adjacent rather than separated by outside tokens."""
    return transitions - transitions[:, :1] - transitions[:1] + transitions[0, 0]


def _build_lattice(tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return segment features and a mask of valid entity spans, by first token and width."""
    first_tokens = np.arange(tokens.bounds[-1])
    opening = tokens.opening_features(first_tokens)
    features = [
        [
            *opening,
            *tokens.closing_features(first_tokens + w - 1),
            *tokens.inner_features(first_tokens, w),
        ]
        for w in _SEGMENT_WIDTHS
    ]
    is_valid = np.column_stack(
        [tokens.within_one_text(first_tokens, width) for width in _SEGMENT_WIDTHS]
    )
    return np.transpose(features, (2, 0, 1)), is_valid


def _labelled_path(
    tokens: TokenBatch,
    text_index: int,
    entities: Sequence[Entity],
    kinds: Sequence[str],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``first, end, kind`` for each segment in the gold segmentation of one text."""
    token_slice = slice(*tokens.bounds[text_index : text_index + 2])
    offset = tokens.offsets[text_index]
    starts = (tokens.starts[token_slice] - offset).tolist()
    ends = (tokens.ends[token_slice] - offset).tolist()
    entity_by_first_token = {starts.index(entity.start): entity for entity in entities}
    first = 0
    while first < len(starts):
        end, kind = first + 1, 0
        if entity := entity_by_first_token.get(first):
            end = ends.index(entity.end) + 1
            kind = kinds.index(entity.kind)
        yield first, end, kind
        first = end


def _log_likelihood_gradients(
    scores: np.ndarray,
    transitions: np.ndarray,
    gold_path: Sequence[tuple[int, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected counts for each segment and kind, and for each transition."""
    segment_counts, transition_counts = segment_marginals(scores, transitions)
    previous_kind = 0
    for first, end, kind in gold_path:
        segment_counts[first, end - first - 1, kind] -= 1
        transition_counts[previous_kind, kind] -= 1
        previous_kind = kind
    return -segment_counts, -transition_counts
