"""Tests for substring deduplication."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerostrata.llm.queries import substring_dedup
from aerostrata.llm.specs import SUBSTRING_DEDUP_SQL
from aerostrata.llm.substrings import (
    Block,
    Factor,
    find_long_factors,
    remove_repeated_passages,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import WORD, collect_by_id, documents, random_text

_WORD_SEQUENCES = st.lists(st.sampled_from("ab"), max_size=25).map(tuple)


def duplicate_positions(words, previous_texts, width):
    seen_ngrams = {
        text[i : i + width] for text in previous_texts for i in range(len(text))
    }
    starts = [
        i for i in range(len(words) - width + 1) if words[i : i + width] in seen_ngrams
    ]
    return {pos for i in starts for pos in range(i, i + width)}


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        substring_dedup(spark, corpus_dir), SUBSTRING_DEDUP_SQL, corpus_dir
    )


@given(_WORD_SEQUENCES, st.lists(_WORD_SEQUENCES, max_size=3), st.integers(1, 6))
def test_factors_cover_exactly_the_duplicate_ngrams(words, previous_texts, width):
    blocks = [Block(doc_id, 0, text) for doc_id, text in enumerate(previous_texts)]
    factors = list(find_long_factors(words, blocks, width))
    assert {
        pos for f in factors for pos in range(f.start, f.end)
    } == duplicate_positions(words, previous_texts, width)


def test_finds_match_across_factor_boundary():
    blocks = [Block(1, 10, tuple("abcd")), Block(2, 0, tuple("xcde"))]
    factors = find_long_factors(tuple("abcdef"), blocks, 3)
    assert list(factors) == [Factor(0, 4, 1, 10), Factor(2, 5, 2, 1)]


@pytest.mark.parametrize("block_windows", [1, 5, 64])
def test_dense_duplicates_match_brute_force_at_any_block_size(spark, block_windows):
    rng = random.Random(4)
    texts = [tuple(rng.choices("abc", k=rng.randrange(150))) for _ in range(60)]
    docs_df = documents(spark, map(" ".join, texts))
    rows_by_id = collect_by_id(remove_repeated_passages(docs_df, 8, block_windows))
    for doc_id, words in enumerate(texts):
        removed_positions = duplicate_positions(words, texts[:doc_id], 8)
        assert rows_by_id[doc_id].text.split() == [
            w for pos, w in enumerate(words) if pos not in removed_positions
        ]
        assert rows_by_id[doc_id].n_removed == len(removed_positions)
        for start, end, source_id, source_start in rows_by_id[doc_id].factors:
            assert source_id < doc_id
            assert (
                words[start:end]
                == texts[source_id][source_start : source_start + end - start]
            )


def test_shared_passage_is_retained_only_in_first_document(spark):
    passage = random_text("shared", 60)
    texts = [f"own{n}\tstart\n{passage}\nown{n}  end" for n in range(3_000)]
    rows_by_id = collect_by_id(remove_repeated_passages(documents(spark, texts)))
    assert rows_by_id.pop(0).text == texts[0]
    assert all(row.text == f"own{n}\town{n}  end" for n, row in rows_by_id.items())


def test_deduplicates_only_against_documents_with_smaller_ids(spark):
    text = random_text(1, 100)
    short_text = " ".join(WORD.findall(random_text(1, 100))[:12])
    docs_df = documents(
        spark,
        [text, text, short_text, text, text, short_text],
        ids=[5, 5, 5, None, 6, 7],
    )
    assert_rows(
        remove_repeated_passages(docs_df).select("doc_id", "n_removed"),
        [(5, 0), (5, 0), (5, 0), (None, 0), (6, 100), (7, 0)],
    )
