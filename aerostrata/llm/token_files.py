"""Token storage as Stream VByte-encoded frequency ranks, so that common tokens take one byte.

A dataset is a directory of three Parquet tables, all written through Spark's commit protocol:

- ``shards``: one row per document, in order, and one file per shard: ``shard``, ``doc_id``,
  ``offset`` (token offset within the shard), ``n_tokens``, and the ``control`` and ``data``
  bytes of the encoded ranks. Parquet stores control and data bytes in separate streams.
- ``ranks``: ``rank, token_id, count`` for every token in the corpus, by descending frequency.
- ``manifest``: ``shard, shard_start`` (the shard's global token offset). It is written last.
"""

from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.llm import stream_vbyte
from aerostrata.llm.frames import (
    to_binary_array,
    sizes_to_bounds,
    chunks,
    select_id_and_text,
    map_chunks,
    store,
)
from aerostrata.llm.tokenizing import TextEncoder, is_plain_byte_bpe

_ENCODED_SCHEMA = "n_tokens long, control binary, data binary"
_SHARD_SCHEMA = f"shard int, doc_id long, offset long, {_ENCODED_SCHEMA}"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> None:
    """Tokenize each full text, append ``end_id``, and write a new dataset sorted by ``order_by``.

    ``tokenizer_file`` is a ``tokenizers`` definition and is read only on the driver. No special
    tokens are added. A null or empty text is encoded as just ``end_id``, and duplicate rows are
    preserved. The sort is ascending with nulls first, and ties are broken by the encoded tokens.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    keyed_texts = select_id_and_text(documents, F.struct(*order_by).alias("key"))
    # Tokenization dominates the cost, so materialize the result to avoid recomputing it.
    encoded = store(_tokenize(keyed_texts, tokenizer_json, end_id))
    _rank_tokens_by_frequency(encoded).write.parquet(f"{path}/ranks")

    spark = documents.sparkSession
    token_ids = _token_ids_by_rank(spark, path)
    id_to_rank = np.zeros(token_ids.max(initial=0) + 1, np.uint32)
    id_to_rank[token_ids] = np.arange(len(token_ids))

    def encode_ranks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in chunks(batches, "data"):
            ids, bounds = _decode_tokens(chunk)
            with_offsets = chunk.select(["shard", "doc_id"]).append_column(
                "offset", pa.array(offset + bounds[:-1])
            )
            yield _with_encoded_tokens(with_offsets, id_to_rank[ids], bounds)
            offset += len(ids)

    ordered = encoded.repartitionByRange("key").sortWithinPartitions(
        "key", "control", "data"
    )
    shards = ordered.drop("key").withColumn("shard", F.spark_partition_id())
    shards.mapInArrow(encode_ranks, _SHARD_SCHEMA).write.parquet(
        f"{path}/shards", compression="zstd"
    )

    sizes = (
        _read_shards(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, ids`` for every document in a dataset.

    ``start`` is the document's global token offset, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    token_ids = _token_ids_by_rank(spark, path)

    def decode_ids(chunk: pa.RecordBatch) -> dict:
        ranks, bounds = _decode_tokens(chunk)
        return {"ids": to_binary_array(token_ids[ranks], bounds)}

    # The manifest is small enough to broadcast: one row per shuffle partition of the writing job.
    manifest = F.broadcast(spark.read.parquet(f"{path}/manifest"))
    df = _read_shards(spark, path).join(manifest, "shard")
    df = df.withColumn("start", F.col("shard_start") + F.col("offset"))
    return map_chunks(
        df, decode_ids, "doc_id long, start long, n_tokens long, ids binary", "data"
    )


def _tokenize(df: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    by_words = is_plain_byte_bpe(tokenizer_json)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunks(batches, "text"):
            encoder = encoder or TextEncoder(tokenizer_json, by_words)
            ids, bounds = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(ids, bounds[1:], end_id)
            yield _with_encoded_tokens(
                chunk.drop_columns("text"),
                ids_with_eos,
                bounds + np.arange(len(bounds)),
            )

    return df.mapInArrow(
        tokenize_batches, f"{df.drop('text').schema.toDDL()}, {_ENCODED_SCHEMA}"
    )


def _rank_tokens_by_frequency(encoded: DataFrame) -> DataFrame:
    """Rank tokens by descending corpus frequency. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for chunk in chunks(batches, "data"):
            counts = np.bincount(_decode_tokens(chunk)[0], minlength=len(totals))
            counts[: len(totals)] += totals
            totals = counts
        seen_ids = np.flatnonzero(totals)
        yield pa.record_batch([seen_ids, totals[seen_ids]], ["token_id", "count"])

    partial_counts = encoded.drop("key").mapInArrow(
        count_tokens, "token_id long, count long"
    )
    counts = partial_counts.groupBy("token_id").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(Window.orderBy(F.desc("count"), "token_id")) - 1
    return counts.select(rank.alias("rank"), "token_id", "count")


def _token_ids_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    ranks = spark.read.parquet(f"{path}/ranks").toArrow().sort_by("rank")
    return ranks["token_id"].to_numpy().astype("<u4")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")


def _with_encoded_tokens(
    batch: pa.RecordBatch, values: np.ndarray, bounds: np.ndarray
) -> pa.RecordBatch:
    control, data = (
        stream.cast(pa.binary()) for stream in stream_vbyte.encode(values, bounds)
    )
    columns = [*batch.columns, pa.array(np.diff(bounds)), control, data]
    return pa.record_batch(
        columns, [*batch.column_names, "n_tokens", "control", "data"]
    )


def _decode_tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    counts = chunk["n_tokens"].to_numpy()
    return stream_vbyte.decode(
        chunk["control"], chunk["data"], counts
    ), sizes_to_bounds(counts)
