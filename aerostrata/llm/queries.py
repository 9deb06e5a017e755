"""Queries that run each operator on a dataset's full ``documents`` table and return a summary."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.llm.curriculum import (
    schedule_documents,
    assign_schedules_round_robin,
    word_count,
)
from aerostrata.llm.decontamination import flag_contaminated
from aerostrata.llm.frames import store, normalized_text
from aerostrata.llm.licences import scan_licences
from aerostrata.llm.line_labels import LineModel
from aerostrata.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from aerostrata.llm.personal_data import PATTERN_KINDS, find_personal_data
from aerostrata.llm.quality_model import QualityModel
from aerostrata.llm.secrets import GENERIC_RULES, find_secrets
from aerostrata.llm.substrings import remove_repeated_passages
from aerostrata.llm.token_files import read_token_files, write_token_files
from aerostrata.sources.scratch import scratch_dir
from aerostrata.sources.tables import read_table

MIN_QUALITY = 0.7
# Mean weights of 5, 2 and 1. High-weight sources dominate early; low-weight ones ramp up late.
SCHEDULES = ((7.0, 5.0, 3.0), (2.0, 2.0), (0.5, 0.5, 2.5))
TOKENIZER_NAME, END_ID = "byte_bpe_50k.json", 2
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 13-grams seen in an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    single_spaced = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(single_spaced, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the 25% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    score = fit_quality_model(documents, data_dir).score()
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and positions in the mix, ordered by first use."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = store(documents.select("doc_id", "source", word_count().alias("size")))
    scheduled = schedule_documents(
        doc_sizes, assign_schedules_round_robin(doc_sizes, SCHEDULES), F.col("size")
    )
    sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    mix = scheduled.select(
        "document.doc_id", "size", "source_size", "target", sampled_words, "positions"
    )
    return mix.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in id order, then read them back and checksum them."""
    return write_and_audit_tokens(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a 13-gram with a benchmark item, allowing two changed words."""
    documents = read_table(spark, data_dir, "documents")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key licence phrases and licence notices matched in each document."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    matches = F.concat("phrases", "notices")

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels(F.col("phrases")).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["coverage"]), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    documents = read_table(spark, data_dir, "documents")
    return group_near_duplicates(
        documents, SimilarityConfig(shingle_words=4, min_percent=80)
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash the personal data spans matched by regexes, and list all detected spans."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))

    def with_sort_key(span: Column) -> Column:
        position = F.nullif(
            F.array_position(F.lit(list(PATTERN_KINDS)), span["kind"]), F.lit(0)
        )
        rank = F.coalesce(position, F.lit(len(PATTERN_KINDS) + 1))
        return F.struct(rank.alias("rank"), span.alias("span"))

    spans = F.array_sort(
        F.transform(F.concat("pattern_spans", "model_spans"), with_sort_key)
    )["span"]
    return _build_span_report(scanned, PATTERN_KINDS, F.col("pattern_spans"), spans)


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as kept if they are long enough, not repetitive, and mostly content lines."""
    documents = read_table(spark, data_dir, "documents")
    labelled = LineModel.fit(documents, _read_training_labels(spark, data_dir)).label(
        documents
    )
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return labelled.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & F.col("retained")).alias("kept"),
        "content_share",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash the secret spans matched by generic rules, and list all detected spans."""
    scanned = find_secrets(read_table(spark, data_dir, "documents"))
    kinds = [rule.kind for rule in GENERIC_RULES]
    generic_spans = F.filter("spans", lambda span: span["kind"].isin(kinds))
    return _build_span_report(scanned, kinds, generic_spans, F.col("spans"))


def fit_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train on the quality labels in ``data_dir``. The only metadata is the text's size bucket."""
    size_bucket = F.floor(F.log2(F.octet_length(normalized_text()) + 1))
    labels = _read_training_labels(documents.sparkSession, data_dir)
    return QualityModel.fit(documents, labels, metadata=[size_bucket])


def write_and_audit_tokens(
    documents: DataFrame,
    order_by: Sequence[Column | str] = ("doc_id",),
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and return ``doc_id, start, n_tokens, ids_crc32`` as read back from them.

    ``output_dir`` defaults to a new directory in shared storage, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    spark = documents.sparkSession
    output_dir = output_dir or scratch_dir(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_files(documents, output_dir, tokenizer_file, END_ID, order_by)
    tokens = read_token_files(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col("quality").cast("int").alias("label"))


def _build_span_report(
    scanned: DataFrame, kinds: Sequence[str], base_spans: Column, spans: Column
) -> DataFrame:
    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(base_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *map(count_spans, kinds), digest, format_spans(spans).alias("spans")
    )
