"""Sinks and checkpointing for streaming jobs.

Each job takes a stream and an output directory and returns a writer. The caller sets a trigger and
calls ``start()``. Results go to ``<output>/table`` and checkpoints to ``<output>/checkpoint``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from aerostrata.operators.merging import upsert
from aerostrata.sources.datasets import VersionedFolder, distinct_partitions


def result_table(spark: SparkSession, output_dir: str) -> VersionedFolder:
    """Return the result table of the streaming aggregation in ``output_dir``."""
    return VersionedFolder(spark, f"{output_dir}/table")


def create_result_table(
    spark: SparkSession, output_dir: str, schema: StructType
) -> VersionedFolder:
    """Return :func:`result_table`, created empty if needed so it is readable before any batch."""
    table = result_table(spark, output_dir)
    if not table.latest():
        table.write(table.read(schema))
    return table


def checkpointed_writer(
    stream_df: DataFrame, output_dir: str, mode: str = "append"
) -> DataStreamWriter:
    """Return a stream writer with its checkpoint location under ``output_dir``."""
    writer = stream_df.writeStream.outputMode(mode)
    return writer.option("checkpointLocation", f"{output_dir}/checkpoint")


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Temporarily persist a micro-batch so repeated actions do not rerun stateful operators."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def upsert_partitions(
    table: VersionedFolder,
    batch_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
) -> set[int]:
    """Upsert ``batch_df`` into ``table`` on ``keys`` and return the affected partitions."""
    with held(batch_df):
        partitions = distinct_partitions(batch_df, partition_expr)
        table.update_parts(
            partitions,
            lambda df: upsert(df, batch_df, keys),
            partition_expr,
            batch_df.schema,
        )
    return partitions


def upsert_sink(
    agg_df: DataFrame, keys: Sequence[str], partition_expr: Column, output_dir: str
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregate, rewriting only affected partitions.

    Each micro-batch contains the full totals of its updated groups, so replaying it is idempotent.
    """
    table = create_result_table(agg_df.sparkSession, output_dir, agg_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_partitions(table, batch_df, keys, partition_expr)

    return checkpointed_writer(agg_df, output_dir, "update").foreachBatch(upsert_batch)
