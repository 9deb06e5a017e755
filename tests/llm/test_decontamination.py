"""Tests for benchmark contamination detection."""

import random

import pytest

from aerostrata.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from aerostrata.llm.queries import benchmark_contamination
from aerostrata.session import session_settings
from aerostrata.sources.tables import read_table
from tests.comparison import assert_rows
from tests.llm.texts import (
    WORD,
    collect_by_id,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.records import table, values

_BENCHMARK_ITEM = " ".join(WORD.findall(random_text("item", 30)))


def benchmark(spark, *texts):
    return table(spark, "item_id long, text string", enumerate(texts))


def test_overlaps_match_brute_force(spark):
    rng = random.Random(2)
    items = [rng.choices("ab", k=rng.randrange(5, 25)) for _ in range(8)]
    texts = [
        rng.choices("aaabbbc", k=size)
        for size in [0, 3, 11, 12, 255, 256, 257, 600] * 3
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        for item_id, item in enumerate(items):
            min_matches = min(11, len(item))
            for offset in range(-len(item), len(words)) if len(item) >= 7 else ():
                positions = range(max(offset, 0), min(offset + len(item), len(words)))
                matches = [pos for pos in positions if words[pos] == item[pos - offset]]
                spans = [
                    (a, b)
                    for a, b in zip(matches, matches[min_matches - 1 :])
                    if b - a < 13
                ]
                if spans:
                    start, end = spans[0][0], spans[-1][1] + 1
                    expected.append((doc_id, item_id, start, end, start - offset))
    docs_df = documents(spark, map(" ".join, texts))
    overlaps_df = find_overlaps(docs_df, benchmark(spark, *map(" ".join, items)))
    assert len(expected) > 20
    assert_rows(
        overlaps_df.select("doc_id", "item_id", "start", "end", "item_start"), expected
    )


def test_detection_tolerates_word_case_and_punctuation_changes(spark):
    expected_flags = {
        _BENCHMARK_ITEM: True,
        _BENCHMARK_ITEM.upper().replace(" ", "!! \n"): True,
        replace_words(_BENCHMARK_ITEM, range(2, 30, 5)): True,
        replace_words(_BENCHMARK_ITEM, range(0, 30, 3)): False,
        " ".join(_BENCHMARK_ITEM.split()[:10]): False,
    }
    texts = [
        f"{random_text(n, 250)} {passage} {random_text(-n, 9)}"
        for n, passage in enumerate(expected_flags)
    ]
    rows_by_id = collect_by_id(
        flag_contaminated(
            documents(spark, texts), benchmark(spark, _BENCHMARK_ITEM, _BENCHMARK_ITEM)
        )
    )
    assert [rows_by_id[n].contaminated for n in range(5)] == list(
        expected_flags.values()
    )
    assert (tuple(rows_by_id[0]), tuple(rows_by_id[4])) == (
        (0, True, 2, 30, 1.0),
        (4, False, 0, 0, 0.0),
    )


def test_drops_all_documents_with_frequent_passage_without_broadcast_joins(spark):
    texts = [f"own{n} {_BENCHMARK_ITEM}" for n in range(600)] + ["clean", "clean", None]
    docs_df = with_clashing_columns(
        documents(spark, texts, ids=[*range(600), 0, None, None])
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        clean_df = drop_contaminated(docs_df, benchmark(spark, _BENCHMARK_ITEM))
        assert clean_df.dtypes == docs_df.dtypes
        assert_rows(
            clean_df.select("doc_id", "text"),
            [(0, "clean"), (None, "clean"), (None, None)],
        )


def test_query_flags_documents_containing_benchmark_items(spark, corpus, corpus_dir):
    def normalize(text):
        return "".join(filter(str.isalnum, (text or "").lower()))

    items = list(
        map(normalize, values(read_table(spark, corpus_dir, "benchmark"), "text"))
    )
    texts = {row["doc_id"]: normalize(row["text"]) for row in corpus}
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = values(
        benchmark_contamination(spark, corpus_dir).filter("contaminated"), "doc_id"
    )
    assert expected_ids and set(flagged_ids) == expected_ids


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=["111111"])
