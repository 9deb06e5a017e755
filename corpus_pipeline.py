"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. All stages accept empty input, and all but the last preserve
the input columns regardless of their names. Null text is treated as empty and is dropped during
mixing if the classifier has not already removed it. Deduplication keeps one copy of duplicate
rows, and rows with a null ID are never treated as duplicates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm.curriculum import (
    schedule_documents,
    assign_schedules_round_robin,
    build_training_order,
)
from aerostrata.llm.decontamination import drop_contaminated
from aerostrata.llm.frames import store
from aerostrata.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from aerostrata.llm.queries import (
    MIN_QUALITY,
    SCHEDULES,
    fit_quality_model,
    write_and_audit_tokens,
)
from aerostrata.sources.scratch import scratch_dir
from aerostrata.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return fit_quality_model(docs, sf_dir).keep_good(docs, MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, min_percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, with one row each time the curriculum samples them."""
    scheduled_df = schedule_documents(
        docs, assign_schedules_round_robin(docs, SCHEDULES)
    )
    return build_training_order(scheduled_df).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the input's storage order and return an audit of their contents.

    The ``folder`` column contains the output directory.
    """
    storage_order = (
        F.length(F.input_file_name()).alias("digits"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    path = scratch_dir(spark, "tokens")
    return write_and_audit_tokens(docs, storage_order, path).withColumn(
        "folder", F.lit(path)
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
