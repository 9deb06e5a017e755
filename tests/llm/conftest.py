"""Shared corpus fixtures for the operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    write_data_folder,
    random_text,
    with_clashing_columns,
)
from tests.records import table


@pytest.fixture(scope="session")
def corpus(data_root) -> list[dict]:
    """The smallest sample corpus, plus two copies of each edge case and of a very long text."""
    sample = pq.read_table(f"{data_root}/sf0.001/documents.parquet")
    rows = sample.select(["doc_id", "text", "source"]).to_pylist()
    for i, text in enumerate([*EDGE_CASE_TEXTS, random_text("long", 30_000)] * 2):
        doc_id = (2**40 + i) * (-1) ** i
        rows.append({"doc_id": doc_id, "text": text, "source": [None, "é", "Z"][i % 3]})
    return rows


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus, data_root, tmp_path_factory) -> str:
    """Data directory containing the corpus, with extra columns to test name collisions."""
    docs_df = table(
        spark, "doc_id long, text string, source string", map(dict.values, corpus)
    )
    return write_data_folder(
        tmp_path_factory.mktemp("corpus"),
        documents=with_clashing_columns(docs_df).repartition(4),
        labels=spark.read.parquet(f"{data_root}/sf0.001/labels.parquet"),
        benchmark=spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet"),
    )
