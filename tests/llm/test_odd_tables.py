"""Tests for every query on empty tables, duplicate rows and all-null rows."""

import re

import pytest

from aerostrata.llm import queries
from tests.comparison import explain_plan
from tests.llm.texts import write_data_folder, random_text, with_clashing_columns
from tests.records import table, values

_NATIVE_QUERIES = [
    queries.curriculum_mix,
    queries.benchmark_contamination,
    queries.secret_scan,
]
_QUERIES = [
    *_NATIVE_QUERIES,
    queries.substring_dedup,
    queries.quality_scores,
    queries.token_output,
    queries.licence_scan,
    queries.near_duplicate_groups,
    queries.personal_data_scan,
    queries.line_quality,
]


def write_corpus_tables(spark, path, documents=(), labels=(), benchmark=()):
    documents = table(spark, "doc_id long, text string, source string", documents)
    return write_data_folder(
        path,
        documents=with_clashing_columns(documents),
        labels=table(spark, "doc_id long, quality int", labels),
        benchmark=table(spark, "item_id long, text string", benchmark),
    )


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_corpus_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def repeats_dir(spark, tmp_path_factory):
    text = random_text(1, 60)
    return write_corpus_tables(
        spark,
        tmp_path_factory.mktemp("repeats"),
        documents=[
            (1, text, "a"),
            (1, text, "a"),
            (None, text, None),
            (None, None, None),
        ],
        labels=[(1, 1), (1, 0), (None, 1), (2, None)],
        benchmark=[(None, text), (None, text), (1, None), (2, "")],
    )


@pytest.mark.parametrize("query", _QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_produce_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", _QUERIES, ids=lambda query: query.__name__)
def test_duplicate_and_null_rows_each_produce_one_output_row(spark, repeats_dir, query):
    ids = [row[0] for row in values(query(spark, repeats_dir))]
    assert sorted(ids, key=str) == [1, 1, None, None]


@pytest.mark.parametrize("query", _NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_use_no_python_udfs_or_cross_joins(
    spark, repeats_dir, query, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        "aerostrata.llm.frames.materialize",
        lambda df: plans.append(explain_plan(df)) or df,
    )
    plans.append(explain_plan(query(spark, repeats_dir)))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans))
