"""Streaming jobs that load raw records into the silver table and monitor data quality."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.parsing import (
    DEFAULT_DATE_FORMATS,
    try_parse_date,
    try_parse_number,
)
from aerostrata.functions.periods import year_partition_key
from aerostrata.plans.cleaning import HAS_IDS, conformed_column_sql, raw_to_silver
from aerostrata.sources.csv_files import read_csv_batch
from aerostrata.sources.datasets import BATCH_COLUMN, append_once, read_dataset
from aerostrata.sources.folders import Folder
from aerostrata.sources.tables import RAW_FLIGHTS, read_table
from aerostrata.streaming.replay import replay
from aerostrata.streaming.sinks import checkpointed_writer, result_table, upsert_sink


def append_to_silver(
    arrivals: DataFrame,
    output_dir: str,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
    read: Callable[[DataFrame], DataFrame] | None = None,
) -> DataStreamWriter:
    """Clean and conform incoming raw records and append them to a Parquet table.

    If the stream contains file paths, ``read`` loads the records for each micro-batch. Appends are
    idempotent per batch ID, so replaying a batch creates no duplicates.
    """
    table_dir = f"{output_dir}/table"
    Folder(arrivals.sparkSession, table_dir).create()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver_df = raw_to_silver(
            read(batch_df) if read else batch_df, date_formats=date_formats
        )
        append_once(silver_df, table_dir, f"batch-{batch_id}", [BATCH_COLUMN])

    return checkpointed_writer(arrivals, output_dir).foreachBatch(append_batch)


def count_delivery_errors(raw: DataFrame) -> DataFrame:
    """Count records and errors by type per delivery day, without failing on malformed values."""

    def in_range_sql(column: str, max_value: int) -> str:
        return f"{try_parse_number(column, 'int')} BETWEEN 1 AND {max_value}"

    valid_period = f"{in_range_sql('nr_trimestre_referencia', 4)} AND {in_range_sql('nr_mes_referencia', 12)}"
    error_checks = {
        "missing_id": f"NOT ({HAS_IDS})",
        "bad_date": f"{try_parse_date('dt_referencia')} IS NULL",
        "missing_airport": "id_aerodromo_origem IS NULL OR id_aerodromo_destino IS NULL",
        "bad_period": f"({valid_period}) IS NOT TRUE",
        "negative_passengers": f"rint({conformed_column_sql('nr_passag_pagos')}) < 0",
    }
    return raw.groupBy(F.expr("left(dt_sistema, 10) AS delivery_day")).agg(
        F.expr("count(*) AS registros"),
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in error_checks.items()
        ),
    )


def monitor_quality(raw: DataFrame, output_dir: str) -> DataStreamWriter:
    """Upsert the :func:`count_delivery_errors` metrics for a raw stream after each micro-batch."""
    year = year_partition_key("try_cast(left(delivery_day, 4) AS int)")
    return upsert_sink(count_delivery_errors(raw), ["delivery_day"], year, output_dir)


def stream_raw_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table as a stream of CSV files and return the resulting silver table."""
    raw_df = read_table(spark, data_dir, RAW_FLIGHTS)
    job = partial(
        append_to_silver, read=partial(read_csv_batch, columns=raw_df.columns)
    )
    output_dir = replay(raw_df, job, as_csv=True)
    return read_dataset(spark, f"{output_dir}/table", raw_to_silver(raw_df).schema)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table and return the error counts per delivery day."""
    output_dir = replay(read_table(spark, data_dir, RAW_FLIGHTS), monitor_quality)
    return result_table(spark, output_dir).read()
