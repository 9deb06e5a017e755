"""Move documents between Spark, Python workers and shared storage in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.session import default_conf
from aerostrata.sources.scratch import materialize

# NumPy needs about 30 bytes of working memory per byte of text.
CHUNK_BYTES = 2 << 20
_STORAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def normalized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` cast to long, the normalized ``text``, and any ``extra_cols``."""
    return df.select(
        F.col("doc_id").cast("long"), normalized_text().alias("text"), *extra_cols
    )


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
    payload_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows holding about ``chunk_bytes`` of ``payload_col``.

    ``func`` returns a mapping from the column names in ``schema`` to their values. Any column it
    omits is passed through from the input.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, payload_col, chunk_bytes):
            input_cols = dict(zip(chunk.column_names, chunk.columns))
            yield pa.RecordBatch.from_pydict(
                {**input_cols, **func(chunk)}, arrow_schema
            )

    return rows.mapInArrow(process_batches, spark_schema)


def chunks(
    batches: Iterable[pa.RecordBatch], payload_col: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that exceed ``chunk_bytes`` by less than their last row's size."""
    for batch in batches:
        sizes = pc.binary_length(batch[payload_col]).to_numpy().astype(np.int64)
        for start, end in pairwise(
            run_bounds(sizes_to_bounds(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage with compression and clean up the shuffle files."""
    with default_conf(rows.sparkSession, _STORAGE_SETTINGS):
        return materialize(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents by id hash and add their ``label``.

    ``labels`` holds ``doc_id`` and a 0/1 ``label``. Null labels are ignored, conflicting labels
    resolve to the minimum, and documents are deduplicated by id.
    """
    labels_df = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    matched_df = labels_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    sample_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    df = documents.join(F.broadcast(sample_df), "doc_id")
    return (
        df.groupBy("doc_id")
        .agg(F.min(F.struct(*df.columns)).alias("row"))
        .select("row.*")
    )


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert contiguous segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or Boolean ``values`` between consecutive bounds."""
    return np.diff(sizes_to_bounds(values)[bounds])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for all pairs."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_bytes_and_bounds(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View ``values`` as an Arrow binary array with one element per segment of ``bounds``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """View ``values`` as an Arrow list array with one list per segment of ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
