"""Line-level content/boilerplate classification with a linear-chain conditional random field (CRF).

Each label depends on both the line's features and the neighbouring labels (Lafferty, McCallum and
Pereira, 2001), so a short line is kept inside prose but dropped inside a menu. A document is
retained if a large enough fraction of its words is in content lines.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.frames import (
    select_id_and_text,
    sample_labelled_documents,
    to_list_array,
    map_chunks,
    bounds_to_segment_ids,
    segment_sums,
)
from aerostrata.llm.words import (
    CHARACTER_KINDS,
    Words,
    count_characters,
    count_per_text,
)

REPEAT_WINDOW = 8
# Initial feature weights before training, as log odds that a line is content.
_RULE_WEIGHTS = {
    "line": 0.5,
    "length": 4.0,
    "ends_sentence": 1.0,
    "duplicate": -6.0,
    "repeated": -3.0,
    "monotonous": -3.0,
    "capital": -4.0,
    "digit": -3.0,
    "symbol": -12.0,
    "exclamation": -6.0,
    "other": -3.0,
}
_RULE_STICKINESS = 1.0
# Training sequences concatenate runs of lines from different documents to include label changes.
_RUN_LINES, _CHAIN_LINES = 6, 24
_LABELLED_SCHEMA = """
    doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, content_lines array<boolean>, content string, content_share double
"""


class _LineBatch(NamedTuple):
    """Flattened lines of a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    texts: pa.Array
    bounds: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


class LineModel(NamedTuple):
    """A CRF with feature ``weights`` for the content label and a transition score.

    ``stickiness`` is the score added when adjacent lines have the same label. The defaults are
    hand-set heuristics, which :meth:`fit` uses as its starting point.
    """

    weights: tuple[float, ...] = tuple(_RULE_WEIGHTS.values())
    stickiness: float = _RULE_STICKINESS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = 4_000,
        max_lines: int = 24_000,
    ) -> "LineModel":
        """Train on the documents that have a ``label`` of 1 (good) or 0 in ``labels``.

        Lines of a good document are treated as content unless they duplicate an earlier line; all
        other lines are boilerplate. At most ``max_lines`` lines from ``max_documents`` documents
        are collected to the driver. Returns the default model if there are too few lines for one
        training sequence.
        """

        def featurize_chunk(chunk: pa.RecordBatch) -> dict:
            lines = _extract_line_features(chunk["text"])
            nonblank = np.flatnonzero(lines.counts["n_words"])
            row_indices = bounds_to_segment_ids(lines.bounds)[nonblank]
            is_positive = chunk["label"].to_numpy()[row_indices] == 1
            feature_bounds = np.arange(len(nonblank) + 1) * len(_RULE_WEIGHTS)
            return {
                "doc_id": chunk["doc_id"].take(row_indices),
                "line": nonblank - lines.bounds[row_indices],
                "content": is_positive & ~lines.counts["n_dup_lines"][nonblank],
                "features": to_list_array(
                    lines.features[nonblank].ravel(), feature_bounds
                ),
            }

        sample = sample_labelled_documents(
            select_id_and_text(documents), labels, max_documents
        )
        schema = "doc_id long, line long, content boolean, features array<double>"
        run_hash = F.xxhash64("doc_id", F.floor(F.col("line") / _RUN_LINES))
        lines = map_chunks(sample, featurize_chunk, schema).orderBy(
            run_hash, "doc_id", "line"
        )
        examples = lines.limit(max_lines).toArrow()
        n_chains = len(examples) // _CHAIN_LINES
        if not n_chains:
            return cls()
        examples = examples.slice(0, n_chains * _CHAIN_LINES)
        features = pc.list_flatten(examples["features"]).to_numpy()
        is_content = examples["content"].to_numpy().reshape(n_chains, _CHAIN_LINES)
        return cls().refined(features.reshape(n_chains, _CHAIN_LINES, -1), is_content)

    def refined(
        self,
        features: np.ndarray,
        is_content: np.ndarray,
        steps: int = 200,
        learning_rate: float = 1.0,
    ) -> "LineModel":
        """Fit equal-length labelled sequences with AdaGrad, using this model as the prior."""
        prior = np.array([*self.weights, self.stickiness])
        observed = np.append(
            features[is_content].sum(axis=0), (np.diff(is_content) == 0).sum()
        )
        parameters = prior.copy()
        grad_sq_sum = np.full(len(prior), 1e-6)
        for _ in range(steps):
            p_content, p_same_label = chain_marginals(
                features @ parameters[:-1], parameters[-1]
            )
            expected = np.append(
                np.tensordot(p_content, features, 2), p_same_label.sum()
            )
            gradient = observed - expected - (parameters - prior)
            grad_sq_sum += gradient**2
            parameters += learning_rate * gradient / np.sqrt(grad_sq_sum)
        return LineModel(tuple(parameters[:-1].tolist()), float(parameters[-1]))

    def label(self, documents: DataFrame, min_content_share: float = 0.5) -> DataFrame:
        """Label every line and flag the documents to retain; returns one row per input row.

        Lines are split on line feeds and words on ASCII whitespace. Columns besides ``doc_id``:

        - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (of ``#*$%&|<>``);
        - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
        - ``n_repeat_words``: words in 8-grams that occur more than once in the text;
        - ``content_lines``: the label of each line, false for blank lines;
        - ``content``: only the content lines, and ``content_share``, their fraction of all words;
        - ``retained``: whether ``content_share`` is at least ``min_content_share``.

        A null or empty text has one blank line, counts of 0 and a share of 0. Rows are processed
        independently, so null ids and duplicate rows need no special handling.
        """
        weights = np.array(self.weights)
        transition_score = self.stickiness

        def label_chunk(chunk: pa.RecordBatch) -> dict:
            lines = _extract_line_features(chunk["text"])
            nonblank = np.flatnonzero(lines.counts["n_words"])
            scores = (lines.features[nonblank] @ weights).tolist()
            is_content = np.zeros(len(lines.texts), bool)
            for start, end in pairwise(
                np.searchsorted(nonblank, lines.bounds).tolist()
            ):
                is_content[nonblank[start:end]] = viterbi(
                    scores[start:end], transition_score
                )
            totals = {
                name: segment_sums(counts, lines.bounds)
                for name, counts in lines.counts.items()
            }
            content_words = segment_sums(
                lines.counts["n_words"] * is_content, lines.bounds
            )
            indices = np.flatnonzero(is_content)
            content = to_list_array(
                lines.texts.take(indices), np.searchsorted(indices, lines.bounds)
            )
            return {
                **totals,
                "content_lines": to_list_array(is_content, lines.bounds),
                "content": pc.binary_join(content, "\n"),
                "content_share": content_words / np.maximum(totals["n_words"], 1),
            }

        labelled = map_chunks(
            select_id_and_text(documents), label_chunk, _LABELLED_SCHEMA
        )
        return labelled.withColumn(
            "retained", F.col("content_share") >= min_content_share
        )


def viterbi(scores: list[float], transition_score: float) -> list[bool]:
    """Decode the most likely labels from per-line content log odds. Ties resolve to content."""
    boilerplate_score = content_score = 0.0
    backpointers = []
    for score in scores:
        backpointers.append(
            (
                content_score >= boilerplate_score + transition_score,
                content_score + transition_score >= boilerplate_score,
            )
        )
        boilerplate_score, content_score = (
            max(boilerplate_score + transition_score, content_score),
            max(content_score + transition_score, boilerplate_score) + score,
        )
    label = content_score >= boilerplate_score
    labels = []
    for previous_labels in reversed(backpointers):
        labels.append(label)
        label = previous_labels[label]
    return labels[::-1]


def chain_marginals(
    scores: np.ndarray, transition_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return P(content) for each line and P(same label) for each pair of adjacent lines.

    Each row of ``scores`` is one sequence. Uses the forward-backward algorithm, with messages
    represented as log odds of content.
    """

    def message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + transition_score, 0) - np.logaddexp(
            log_odds, transition_score
        )

    forward, backward = scores.copy(), scores.copy()
    for line in range(1, scores.shape[1]):
        forward[:, line] += message(forward[:, line - 1])
        backward[:, -1 - line] += message(backward[:, -line])
    left, right = forward[:, :-1], backward[:, 1:]
    same_logits = (
        transition_score + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    return (1 + np.tanh((forward + backward - scores) / 2)) / 2, (
        1 + np.tanh(same_logits / 2)
    ) / 2


def _extract_line_features(texts: pa.Array) -> _LineBatch:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    bounds = line_lists.offsets.to_numpy().astype(np.int64)
    words = Words.of(lines)
    is_repeated = Words(
        words.vocabulary, words.codes, words.bounds[bounds]
    ).in_repeated_windows(REPEAT_WINDOW)
    char_counts = dict(zip(CHARACTER_KINDS, count_characters(lines).T))

    dedup_keys = (
        bounds_to_segment_ids(bounds) << 32
        | lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = words.counts > 0
    is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
    counts = {
        "n_words": words.counts,
        "word_chars": sum(char_counts.values()),
        "n_symbols": char_counts["symbol"],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": segment_sums(is_repeated, words.bounds),
    }

    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(counts["word_chars"], 1)
    n_distinct = np.bincount(
        count_per_text(words.codes, words.bounds)[0], minlength=len(lines)
    )
    ends_sentence = pc.ends_with(pc.ascii_rtrim_whitespace(lines), ".")
    features = {
        "line": np.ones(len(lines)),
        "length": np.minimum(np.log(n_words) / 4, 1),
        "ends_sentence": ends_sentence.to_numpy(zero_copy_only=False),
        "duplicate": is_duplicate,
        "repeated": counts["n_repeat_words"] / n_words,
        "monotonous": (1 - n_distinct / n_words) ** 2,
        "symbol": np.minimum(char_counts["symbol"] / n_words, 1),
        "exclamation": np.minimum(char_counts["exclamation"] / n_words, 1),
        **{
            kind: char_counts[kind] / n_characters
            for kind in ("capital", "digit", "other")
        },
    }
    return _LineBatch(
        lines, bounds, counts, np.column_stack([features[f] for f in _RULE_WEIGHTS])
    )
