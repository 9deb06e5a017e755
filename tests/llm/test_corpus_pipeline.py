"""Tests for the pipeline stages from raw documents to token files."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from aerostrata.session import session_settings
from corpus_pipeline import STAGES, run
from tests.llm.texts import write_data_folder, replace_words, with_clashing_columns
from tests.records import table, values

_COLUMNS = "doc_id long, text string, source string"
_NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def stored_ids(output_dir):
    files = sorted(Path(output_dir).glob("*.parquet"))
    return [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]


def test_stages_drop_expected_documents_and_tokens_keep_mix_order(
    spark, corpus_dir, tmp_path
):
    docs_df, labels_df, benchmark_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_df = (
        docs_df.join(labels_df, "doc_id")
        .filter("quality = 1 AND length(text) > 2000")
        .sort("doc_id")
    )
    first_text, second_text = (
        " ".join(text.split()[::-1]) for text in values(high_quality_df, "text")[:2]
    )
    clean_id, low_quality_id, duplicate_id, contaminated_id = range(10_000, 10_004)
    injected_texts = {
        clean_id: first_text,
        low_quality_id: "$$$ ".join(second_text.split()),
        duplicate_id: replace_words(first_text, [50]),
        contaminated_id: f"{second_text} {benchmark_df.first().text}",
    }
    injected_df = table(
        spark, _COLUMNS, [(*row, "planted") for row in injected_texts.items()]
    )
    docs_df = docs_df.unionByName(with_clashing_columns(injected_df))

    expected_dtypes, ids_by_stage = docs_df.dtypes, []
    for name, stage in STAGES:
        assert docs_df.dtypes == expected_dtypes
        with session_settings(spark, _NO_COALESCE_CONF):
            stage(spark, docs_df, corpus_dir).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        ids_by_stage.append(stored_ids(f"{tmp_path}/{name}"))

    retained_ids = [set(ids) & set(injected_texts) for ids in ids_by_stage]
    assert retained_ids == [
        {clean_id, duplicate_id, contaminated_id},
        {clean_id, contaminated_id},
        {clean_id},
        {clean_id},
        {clean_id},
    ]
    *_, decontaminated_ids, mixed_ids, _ = ids_by_stage
    assert (
        set(mixed_ids) <= set(decontaminated_ids)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert values(docs_df.sort("start"), "doc_id") == mixed_ids != sorted(mixed_ids)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        documents=table(spark, _COLUMNS, []),
        labels=table(spark, "doc_id long, quality int", []),
        benchmark=table(spark, "item_id long, text string", []),
    )
    assert run(spark, data_dir).collect() == []
