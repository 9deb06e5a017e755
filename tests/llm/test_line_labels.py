"""Tests for labelling lines as content or boilerplate."""

import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from aerostrata.llm.line_labels import LineModel, chain_marginals, viterbi
from aerostrata.llm.queries import line_quality
from tests.llm.texts import WORD, collect_by_id, documents, random_text
from tests.records import table, values


def sentence(seed, n_words=25):
    return " ".join(random_text(seed, n_words).split())


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(0, 2, 6)
    transition_weight = rng.normal(1, 1)
    labellings = np.array(list(product([False, True], repeat=6)))
    same_label = np.array(
        [[a == b for a, b in pairwise(labels)] for labels in labellings]
    )
    potentials = np.exp(
        labellings @ scores + transition_weight * same_label.sum(axis=1)
    )
    assert (
        viterbi(scores.tolist(), float(transition_weight))
        == labellings[potentials.argmax()].tolist()
    )
    content_probs, same_label_probs = chain_marginals(scores[None], transition_weight)
    assert content_probs[0] == pytest.approx(potentials @ labellings / potentials.sum())
    assert same_label_probs[0] == pytest.approx(
        potentials @ same_label / potentials.sum()
    )


def test_counts_match_brute_force(spark, corpus, corpus_dir):
    rows_by_id = collect_by_id(line_quality(spark, corpus_dir))
    for row in corpus:
        text = row["text"] or ""
        words, lines = WORD.findall(text), [
            line for line in text.split("\n") if WORD.search(line)
        ]
        ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        n_repeated_words = len(
            {
                pos + n
                for pos, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        )
        failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
        n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
            lines
        ) - len(set(lines))
        expected = (
            len(words),
            len("".join(words)),
            n_symbols,
            n_duplicate_lines,
            n_repeated_words,
            failed,
        )
        assert rows_by_id[row["doc_id"]][1:7] == expected
        assert not (failed and rows_by_id[row["doc_id"]].kept)


def test_ambiguous_line_gets_label_of_adjacent_lines(spark):
    menu = ["HOME | SHOP | CART", "<< BACK | NEXT >>"]
    ambiguous_line = "Part 2 of 3"
    body = [sentence(1), ambiguous_line, "", sentence(2)]
    texts = [
        "\n".join([menu[0], *body, menu[0]]),
        "\n".join([menu[0], ambiguous_line, menu[1]]),
        None,
    ]
    page, navigation, empty = (
        LineModel().label(documents(spark, texts)).sort("doc_id").collect()
    )
    assert page.content_lines == [False, True, True, False, True, False]
    assert page.content == "\n".join(filter(None, body))
    assert (page.content_share, page.retained) == (54 / 64, True)
    assert (navigation.content_lines, navigation.retained) == ([False] * 3, False)
    assert (empty.content_lines, empty.content, empty.retained) == ([False], "", False)


def test_training_overrides_default_heuristics(spark):
    texts = [sentence(n).upper() if n % 2 else sentence(n) for n in range(400)]
    docs_df = documents(spark, texts)
    labels_df = table(spark, "doc_id long, label int", [(n, n % 2) for n in range(300)])
    retained_df = (
        LineModel.fit(docs_df, labels_df)
        .label(docs_df)
        .filter("retained AND doc_id >= 300")
    )
    assert sorted(values(retained_df, "doc_id")) == list(range(301, 400, 2))


def test_held_out_predictions_match_quality_labels(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions_df = line_quality(spark, sample_dir).join(labels_df, "doc_id")
    held_out_df = predictions_df.filter(
        "NOT base_failed AND crc32(string(doc_id)) % 4 = 2"
    )
    assert set(values(held_out_df, "quality", "kept")) == {(0, False), (1, True)}
