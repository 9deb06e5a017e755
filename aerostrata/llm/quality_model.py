"""Document quality scoring with a factorisation machine (Rendle, 2010).

A document is a sparse vector of hashed words, structural statistics and hashed metadata. Every pair
of features interacts through the dot product of their latent vectors, so the model can learn, for
example, that the effect of repetition depends on text length.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.frames import (
    sizes_to_bounds,
    chunks,
    select_id_and_text,
    sample_labelled_documents,
    to_list_array,
    map_chunks,
    bounds_to_segment_ids,
    concat_ranges,
    segment_sums,
    normalized_text,
)
from aerostrata.llm.words import (
    CHARACTER_KINDS,
    Words,
    count_characters,
    count_per_text,
)

# Feature index layout: statistics, then metadata, then words.
_NUM_STATISTICS = len(CHARACTER_KINDS) + 8
_METADATA_SLOTS = 1 << 10
_WORD_SLOTS = 1 << 14
_NUM_FEATURES = _NUM_STATISTICS + _METADATA_SLOTS + _WORD_SLOTS
# Scale up the few statistics so that hundreds of word features do not dominate them.
_STATISTICS_SCALE = 3.0


class SparseRows(NamedTuple):
    """Sparse rows in CSR format; row ``i`` spans ``bounds[i]:bounds[i + 1]`` and is never empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return the rows at the given indices."""
        sizes = np.diff(self.bounds)[row_indices]
        positions = concat_ranges(self.bounds[row_indices], sizes)
        return SparseRows(
            self.features[positions], self.values[positions], sizes_to_bounds(sizes)
        )


class FactorisationMachine(NamedTuple):
    """A binary classifier with a linear weight and a column of latent ``factors`` per feature."""

    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        n_features: int,
        rank: int = 4,
        steps: int = 400,
        batch_size: int = 128,
        learning_rate: float = 0.1,
        l2_penalty: float = 3e-4,
    ) -> "FactorisationMachine":
        """Minimise the L2-regularised log loss with AdaGrad. Training is deterministic."""
        parameters = np.zeros((1 + rank, n_features))
        model = cls(parameters[0], parameters[1:])
        if not len(labels):
            return model
        rng = np.random.default_rng(0)
        parameters[1:] = rng.normal(0, 0.01, (rank, n_features))
        grad_sq_sum = np.full_like(parameters, 1e-3)
        for _ in range(steps):
            batch = rng.integers(len(labels), size=batch_size)
            gradient = (
                model.gradient(rows.take(batch), labels[batch])
                + l2_penalty * parameters
            )
            grad_sq_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(grad_sq_sum)
        return model

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Return the log odds, in time linear in the number of features present.

        Per factor, the sum of all pairwise products is ``(sum(x) ** 2 - sum(x ** 2)) / 2``.
        """
        starts = rows.bounds[:-1]
        logits = np.add.reduceat(self.weights[rows.features] * rows.values, starts)
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            logits += (
                np.add.reduceat(terms, starts) ** 2 - np.add.reduceat(terms**2, starts)
            ) / 2
        return logits

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: a row for the weights, then one per factor."""
        row_ids = bounds_to_segment_ids(rows.bounds)
        linear_grad = ((self.probabilities(rows) - labels) / len(labels))[
            row_ids
        ] * rows.values
        grads = [linear_grad]
        for factor in self.factors:
            terms = factor[rows.features] * rows.values
            grads.append(
                linear_grad
                * (np.add.reduceat(terms, rows.bounds[:-1])[row_ids] - terms)
            )
        return np.stack(
            [np.bincount(rows.features, grad, len(self.weights)) for grad in grads]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the ``metadata`` column expressions it was trained with.

    Null and empty texts are scored like any other, and a null metadata value is its own category.
    Rows are scored independently, so duplicate rows get the same score.
    """

    machine: FactorisationMachine
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        max_examples: int = 8_000,
    ) -> "QualityModel":
        """Train on the documents whose ``doc_id`` has a 0/1 ``label`` in ``labels``.

        Features for at most ``max_examples`` labelled documents are computed on the executors, and
        the model is fitted on the driver. With no labelled documents, every score is 0.5.
        """
        inputs = select_id_and_text(
            documents, _metadata_slots(metadata).alias("metadata")
        )

        def featurize_chunk(chunk: pa.RecordBatch) -> dict:
            features, values, bounds = _build_sparse_features(chunk)
            return {
                "features": to_list_array(features, bounds),
                "values": to_list_array(values, bounds),
            }

        schema = "doc_id long, label int, features array<smallint>, values array<float>"
        sample = map_chunks(
            sample_labelled_documents(inputs, labels, max_examples),
            featurize_chunk,
            schema,
        )
        examples = sample.toArrow().sort_by("doc_id")
        rows = SparseRows(
            pc.list_flatten(examples["features"]).to_numpy().astype(np.intp),
            pc.list_flatten(examples["values"]).to_numpy(),
            sizes_to_bounds(pc.list_value_length(examples["features"]).to_numpy()),
        )
        model = FactorisationMachine.fit(
            rows, examples["label"].to_numpy(), _NUM_FEATURES
        )
        return cls(model, metadata)

    def score(self) -> Column:
        """Return a column expression for each document's probability of label 1."""
        model = self.machine

        def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            batch = pa.record_batch([texts, metadata], ["text", "metadata"])
            scores = [
                model.probabilities(_build_sparse_features(chunk))
                for chunk in chunks([batch], "text")
            ]
            return pa.array(np.concatenate([[], *scores]))

        # Mark the UDF nondeterministic so the optimizer does not duplicate it into score filters.
        score_udf = F.arrow_udf(score_batch, "double").asNondeterministic()
        return score_udf(normalized_text(), _metadata_slots(self.metadata))

    def keep_good(self, documents: DataFrame, min_score: float = 0.7) -> DataFrame:
        """Keep the documents that score at least ``min_score``, preserving all columns."""
        return documents.filter(self.score() >= min_score)


def _metadata_slots(metadata: Sequence[Column]) -> Column:
    hashes = (F.xxhash64(F.lit(index), value) for index, value in enumerate(metadata))
    return F.array(*(F.pmod(value, F.lit(_METADATA_SLOTS)) for value in hashes)).cast(
        "array<int>"
    )


def _build_sparse_features(chunk: pa.RecordBatch) -> SparseRows:
    texts, n_rows = chunk["text"], len(chunk)
    words = Words.of(texts)
    row_ids, slots, counts = count_per_text(
        words.hashes() % np.uint64(_WORD_SLOTS), words.bounds
    )
    term_freqs = counts / words.counts[row_ids]
    statistics = (
        _compute_text_statistics(texts, words, row_ids, term_freqs) * _STATISTICS_SCALE
    )
    metadata = (
        chunk["metadata"].flatten().to_numpy().reshape(n_rows, -1) + _NUM_STATISTICS
    )

    fixed_features = np.column_stack(
        [np.tile(np.arange(_NUM_STATISTICS), (n_rows, 1)), metadata]
    )
    fixed_values = np.column_stack([statistics, np.ones(metadata.shape)])
    word_bounds = np.searchsorted(row_ids, np.arange(n_rows + 1))
    insert_at = np.repeat(word_bounds[:-1], fixed_features.shape[1])
    return SparseRows(
        np.insert(
            slots + _NUM_STATISTICS + _METADATA_SLOTS, insert_at, fixed_features.ravel()
        ),
        np.insert(np.sqrt(term_freqs), insert_at, fixed_values.ravel()).astype(
            np.float32
        ),
        word_bounds + np.arange(n_rows + 1) * fixed_features.shape[1],
    )


def _compute_text_statistics(
    texts: pa.Array, words: Words, row_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute structural features in [0, 1] for each text. The first is the model's intercept."""
    n_rows = len(texts)
    n_words = np.maximum(words.counts, 1)
    char_counts = count_characters(texts)
    n_characters = np.maximum(char_counts.sum(axis=1), 1)
    repeats_previous = np.append(words.codes == np.roll(words.codes, 1), False)
    repeats_previous[words.bounds] = False
    statistics = [
        np.ones(n_rows),
        *np.sqrt(char_counts.T / n_characters),
        np.log(n_words) / 12,
        n_characters / n_words / 16,
        pc.count_substring(texts, "\n").to_numpy() / n_words,
        np.bincount(row_ids, minlength=n_rows) / n_words,
        np.sqrt(np.bincount(row_ids, term_freqs**2, n_rows)),
        np.sqrt(segment_sums(repeats_previous, words.bounds) / n_words),
        segment_sums(words.in_repeated_windows(3), words.bounds) / n_words,
    ]
    return np.column_stack(statistics).clip(0, 1)
