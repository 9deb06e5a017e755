"""Tests for the factorisation machine and the quality scores built on it."""

import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostrata.llm.quality_model import FactorisationMachine, QualityModel, SparseRows
from aerostrata.llm.queries import quality_scores
from aerostrata.sources.tables import read_table
from tests.comparison import explain_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_folder,
    documents,
    random_text,
)
from tests.records import table, values

_ROWS = SparseRows(
    np.array([0, 2, 3, 1, 4]), np.array([1, 0.5, -2, 3, 1]), np.array([0, 3, 5])
)


@pytest.fixture
def parameters():
    return np.random.default_rng(1).normal(0, 0.5, (4, 5))


def test_linear_time_scoring_matches_pairwise_sum(parameters):
    weights, factors = parameters[0], parameters[1:]
    x = np.array([1, 0, 0.5, -2, 0])
    interactions = sum(
        factors[:, i] @ factors[:, j] * x[i] * x[j]
        for i, j in combinations(range(5), 2)
    )
    logit, _ = FactorisationMachine(weights, factors).logits(_ROWS)
    assert logit == pytest.approx(weights @ x + interactions)


def test_gradient_matches_finite_differences_of_log_loss(parameters):
    def log_loss(params):
        positive_prob, negative_prob = FactorisationMachine(
            params[0], params[1:]
        ).probabilities(_ROWS)
        return -(np.log(positive_prob) + np.log(1 - negative_prob)) / 2

    steps = np.eye(parameters.size).reshape(-1, *parameters.shape) * 1e-6
    numerical_gradient = [
        (log_loss(parameters + step) - log_loss(parameters - step)) / 2e-6
        for step in steps
    ]
    gradient = FactorisationMachine(parameters[0], parameters[1:]).gradient(
        _ROWS, np.array([1, 0])
    )
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_model_learns_word_metadata_interactions(spark):
    # No linear model can learn this: each word is positive in one language, negative in the other.
    docs_df = documents(spark, ["gift", "gift", "mist", "mist"] * 20)
    docs_df = docs_df.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "en"))
    labels_df = table(spark, "doc_id long, label int", enumerate([1, 0, 0, 1] * 20))
    retained_df = QualityModel.fit(docs_df, labels_df, [F.col("lang")]).keep_good(
        docs_df
    )
    assert sorted(values(retained_df, "doc_id")) == [
        n for n in range(80) if n % 4 in (0, 3)
    ]


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert explain_plan(scores_df).count("ArrowEvalPython") == 1
    held_out_df = scores_df.filter("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(values(held_out_df.groupBy("quality").avg("predicted")))
    assert positive_rates[1] >= 0.98 and positive_rates[0] <= 0.1


def test_scores_ignore_held_out_labels_sources_and_partitioning(
    spark, corpus_dir, tmp_path
):
    scores = collect_by_id(quality_scores(spark, corpus_dir))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in scores.items() if row.held_out]
    )
    flipped_label = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    docs_df, labels_df = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    modified_dir = write_data_folder(
        tmp_path,
        documents=docs_df.withColumn("source", F.lit("other")).repartition(7),
        labels=labels_df.withColumn("quality", flipped_label),
    )
    assert collect_by_id(quality_scores(spark, modified_dir)) == scores


def test_scores_default_to_one_half_without_usable_labels(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 50)])
    model = QualityModel.fit(
        docs_df, table(spark, "doc_id long, label int", [(0, None), (99, 1)])
    )
    assert set(values(docs_df.select(model.score()))) == {0.5}
