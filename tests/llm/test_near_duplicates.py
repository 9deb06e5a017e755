"""Tests for near-duplicate grouping."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from aerostrata.llm import near_duplicates
from aerostrata.llm.bloom import apply_bloom_filter
from aerostrata.llm.components import find_connected_components
from aerostrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
    shingle_sets,
    minhash_signatures,
)
from aerostrata.llm.queries import near_duplicate_groups
from aerostrata.llm.specs import NEAR_DUPLICATE_GROUPS_SQL
from aerostrata.session import session_settings
from tests.comparison import assert_matches_sql, assert_rows
from tests.llm.texts import (
    collect_by_id,
    write_data_folder,
    documents,
    replace_words,
    random_text,
    with_clashing_columns,
)
from tests.records import table, values


def numbered_words(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_query_matches_reference_sql(spark, corpus_dir):
    groups_df = near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(groups_df, NEAR_DUPLICATE_GROUPS_SQL, corpus_dir)


def test_chained_near_duplicates_match_reference_sql_without_broadcast_joins(
    spark, tmp_path
):
    rng = random.Random(5)
    texts = [random_text("family", 120)]
    for i in range(200):
        positions = rng.sample(range(120), rng.randrange(7))
        texts.append(replace_words(rng.choice(texts), positions, f"edit{i}-"))
    rng.shuffle(texts)
    data_dir = write_data_folder(tmp_path, documents=documents(spark, texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(
            near_duplicate_groups(spark, data_dir), NEAR_DUPLICATE_GROUPS_SQL, data_dir
        )


@pytest.mark.parametrize("size", [6, 60, 6_000])
def test_minhash_signatures_estimate_jaccard_similarity(size):
    starts = [
        start + offset
        for start in range(0, 60 * size, 2 * size)
        for offset in (0, size // 3)
    ]
    texts = pa.array([numbered_words(start, start + size) for start in starts])
    signatures = minhash_signatures(*shingle_sets(texts, 1), bins=240)
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.5, abs=0.03)


def test_shuffled_path_graph_is_one_connected_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = table(
        spark, "a long, b long", [*map(sorted, pairwise(nodes)), (400, 401)]
    )
    assert_rows(
        find_connected_components(edges_df),
        [*((node, 0) for node in range(1, 300)), (401, 400)],
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    retained_ids = set(
        values(
            apply_bloom_filter(spark.range(100_000), spark.range(0, 100_000, 10), "id")
        )
    )
    assert retained_ids >= set(range(0, 100_000, 10)) and len(retained_ids) < 10_010


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    texts = [
        numbered_words(0, 64),
        numbered_words(0, 100),
        numbered_words(0, 80).upper(),
        numbered_words(21, 100),
    ]
    rows_by_id = collect_by_id(
        group_near_duplicates(
            documents(spark, texts), SimilarityConfig(shingle_words=1)
        )
    )
    assert [rows_by_id[n].component_id for n in range(4)] == [0, 0, 0, 3]


def test_groups_near_duplicates_that_match_no_bucket_representative(spark):
    # Each word is also a document with a smaller ID, making it the representative of its buckets.
    texts = [
        *numbered_words(0, 10).split(),
        numbered_words(0, 10),
        numbered_words(0, 9),
    ]
    config = SimilarityConfig(shingle_words=1, bands=20, band_rows=1)
    groups_df = group_near_duplicates(documents(spark, texts), config)
    assert values(groups_df.filter("NOT kept"), "doc_id", "component_id") == [(11, 10)]


def test_comparison_count_is_linear_for_large_groups(spark, monkeypatch):
    pair_counts = []
    verify_pairs = near_duplicates._confirmed
    monkeypatch.setattr(
        near_duplicates,
        "_confirmed",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or verify_pairs(pairs_df, *args),
    )
    page = random_text("page", 100)
    boilerplate = random_text("boilerplate", 100)
    texts = [page] * 1_000 + [f"{page} own{n}" for n in range(1_000)]
    texts += [f"{boilerplate} {random_text(n, 25)}" for n in range(1_000)]
    retained_ids = values(
        group_near_duplicates(documents(spark, texts)).filter("kept"), "doc_id"
    )
    assert sorted(retained_ids) == [0, *range(2_000, 3_000)]
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplication_preserves_schema_and_rows_without_id_or_text(spark):
    text = random_text(1, 40)
    docs_df = documents(
        spark, [*[text] * 5, "", "", None], ids=[2, 2, 3, 3, None, 4, 5, 6]
    )
    docs_df = with_clashing_columns(docs_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id"), [(2,), (None,), (4,), (5,), (6,)])
