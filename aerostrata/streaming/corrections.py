"""Monthly carrier totals over a stream that contains duplicate and corrected records.

The state store holds each record's latest version and the months of all its versions. A journal,
partitioned by month, tracks each record's contribution to the totals. New records need no journal
lookup, and a correction reads only that record's months to retract its previous contribution.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.parsing import round_to_int
from aerostrata.functions.periods import month_partition_key, year_partition_key
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.merging import merge_totals, negate_totals
from aerostrata.plans.cleaning import VERSION_ORDER, raw_to_silver
from aerostrata.session import default_conf
from aerostrata.sources.datasets import BATCH_COLUMN, append_once, distinct_partitions
from aerostrata.sources.folders import Folder
from aerostrata.sources.tables import RAW_FLIGHTS, read_table
from aerostrata.streaming.replay import replay
from aerostrata.streaming.sinks import (
    checkpointed_writer,
    create_result_table,
    held,
    result_table,
)

# Per-record state outgrows the JVM heap, so start the job with the RocksDB state store.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
}
_KEYS = ("id_empresa", "month_start")
_ENTRY_KEYS = ("id_basica", *_KEYS)


def maintain_corrected_totals(raw: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain totals that include only the latest delivered version of each record.

    The journal and totals are each written once per batch, so replaying a batch is idempotent.
    """
    spark = raw.sparkSession
    journal_dir = f"{output_dir}/journal"
    latest_df = (
        raw_to_silver(raw, "dt_sistema")
        .groupBy("id_basica")
        .agg(
            F.max(F.struct(*VERSION_ORDER)).alias("version"),
            F.collect_set(month_partition_key("dt_referencia")).alias("months"),
            F.count("*").alias("deliveries"),
        )
    )
    template_df = _record_contributions(latest_df)
    totals_schema = template_df.drop("id_basica").schema
    totals_table = create_result_table(spark, output_dir, totals_schema)
    month = month_partition_key("month_start")
    year = year_partition_key("year(month_start)")

    def read_journal(months: set[int], batch: str) -> DataFrame:
        """Read earlier batches' entries for ``months``, without listing other partitions' files."""
        partition_dirs = set(Folder(spark, journal_dir).names()) & {
            f"month={m}" for m in months
        }
        reader = spark.read.schema(
            template_df.withColumn(BATCH_COLUMN, F.lit("")).schema
        )
        journal_df = reader.parquet(
            *(f"{journal_dir}/{name}" for name in partition_dirs)
        )
        return journal_df.filter(F.col(BATCH_COLUMN) != batch).drop(BATCH_COLUMN)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = f"batch-{batch_id}"
        with held(batch_df):
            resent_df = batch_df.filter("deliveries > 1")
            journal_df = read_journal(
                distinct_partitions(resent_df, F.explode("months")), batch
            )
            prior_df = lookup_join(
                journal_df, resent_df.select("id_basica"), ["id_basica"], "left_semi"
            )
            with held(
                journal_entries(_record_contributions(batch_df), prior_df)
            ) as deltas_df:
                partitioned_df = deltas_df.withColumn("month", month).hint(
                    "rebalance", "month"
                )
                append_once(partitioned_df, journal_dir, batch, ["month"])
                update_totals = partial(
                    _apply_deltas, movements=deltas_df.drop("id_basica")
                )
                years = distinct_partitions(deltas_df, year)
                totals_table.update_parts(
                    years, update_totals, year, totals_schema, batch
                )

    return checkpointed_writer(latest_df, output_dir, "update").foreachBatch(
        process_batch
    )


def journal_entries(current_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Return the nonzero deltas between each record's current and prior contributions."""
    deltas_df = merge_totals(
        current_df, negate_totals(prior_df, _ENTRY_KEYS), _ENTRY_KEYS
    )
    return deltas_df.filter(
        "registros != 0 OR total_passageiros != 0 OR total_carga_kg != 0"
    )


def read_corrected_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the totals, casting cargo to double. It is stored as decimal for exact retractions."""
    totals_df = result_table(spark, output_dir).read()
    return totals_df.withColumn(
        "total_carga_kg", F.col("total_carga_kg").cast("double")
    )


def _record_contributions(latest_df: DataFrame) -> DataFrame:
    versions_df = latest_df.select("id_basica", "version.*").filter(
        "dt_referencia IS NOT NULL"
    )
    return versions_df.selectExpr(
        "id_basica",
        "id_empresa",
        "trunc(dt_referencia, 'month') AS month_start",
        "1L AS registros",
        f"coalesce({round_to_int('nr_passag_pagos')}, 0L) AS total_passageiros",
        "CAST(coalesce(kg_carga_paga, 0) AS decimal(30,9)) AS total_carga_kg",
    )


def _apply_deltas(totals: DataFrame, movements: DataFrame) -> DataFrame:
    return merge_totals(totals, movements, _KEYS).filter("registros > 0")


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw table and return monthly carrier totals with all corrections applied."""
    with default_conf(spark, ROCKSDB_STATE_CONF):
        output_dir = replay(
            read_table(spark, data_dir, RAW_FLIGHTS), maintain_corrected_totals
        )
    return read_corrected_totals(spark, output_dir)
