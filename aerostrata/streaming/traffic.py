"""Streaming jobs that incrementally maintain traffic aggregates.

No watermark is set, because records arrive months late and must still be counted. State is one row
per group, so it grows with the number of periods and dimension keys, not the number of records.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from aerostrata.functions.periods import year_partition_key
from aerostrata.operators.merging import upsert
from aerostrata.plans.marts import CARRIER_MART, traffic_counts
from aerostrata.plans.staging import stage_flights
from aerostrata.plans.star import (
    AIRPORTS,
    CARRIERS,
    DATES,
    FACTS,
    FOREIGN_KEYS,
    join_dimension,
    filter_known_region,
)
from aerostrata.sources.datasets import VersionedFolder
from aerostrata.sources.tables import SILVER_FLIGHTS, read_table
from aerostrata.streaming.replay import replay
from aerostrata.streaming.sinks import (
    checkpointed_writer,
    create_result_table,
    result_table,
    upsert_partitions,
    upsert_sink,
)


def maintain_carrier_mart(silver: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain the carrier mart from a stream of silver records."""
    mart_df = CARRIER_MART.build(stage_flights(silver))
    return upsert_sink(
        mart_df, CARRIER_MART.keys, year_partition_key("ano"), output_dir
    )


def maintain_weekly_departures(silver: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain departure totals per known origin airport and flight week (Monday to Sunday)."""
    departures_df = stage_flights(silver).filter("id_aerodromo_origem != 0")
    week_start = F.expr("date_sub(dt_referencia, weekday(dt_referencia)) AS week_start")
    weekly_df = departures_df.groupBy("id_aerodromo_origem", week_start).agg(
        *traffic_counts()
    )
    keys = ["id_aerodromo_origem", "week_start"]
    return upsert_sink(
        weekly_df, keys, year_partition_key("year(week_start)"), output_dir
    )


def maintain_region_leaders(
    facts: DataFrame, output_dir: str, dimensions: Mapping[str, DataFrame]
) -> DataStreamWriter:
    """Maintain the top carrier name by passengers per origin region and year from streaming facts.

    Facts are joined only to the date dimension before being aggregated by ID, which avoids join
    skew on carriers and airports. A negative correction can promote a carrier that is not in the
    batch, so the totals are stored and the top carriers are recomputed for each affected year.
    """
    joined_df = join_dimension(facts, DATES, dimensions[DATES])
    keys = ["ano", "empresa_id", "aeroporto_origem_id"]
    year = year_partition_key("ano")
    totals_df = joined_df.groupBy(keys).agg(
        F.expr("sum(coalesce(passageiros, 0)) AS passengers")
    )
    schema = _top_carrier_per_region(totals_df, dimensions).schema
    table = create_result_table(facts.sparkSession, output_dir, schema)
    totals_table = VersionedFolder(facts.sparkSession, f"{output_dir}/totals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        years = upsert_partitions(totals_table, batch_df, keys, year)
        leaders_df = _top_carrier_per_region(
            totals_table.read(batch_df.schema, years), dimensions
        )
        table.update_parts(
            years, lambda df: upsert(df, leaders_df, ["ano", "regiao"]), year, schema
        )

    return checkpointed_writer(totals_df, output_dir, "update").foreachBatch(
        process_batch
    )


def _top_carrier_per_region(
    totals_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    for name in (CARRIERS, AIRPORTS):
        totals_df = join_dimension(totals_df, name, dimensions[name])
    grouped = filter_known_region(totals_df).groupBy("ano", "regiao", "nome_empresa")
    carrier_totals_df = grouped.agg(F.sum("passengers").alias("passengers"))
    sort_key = "struct(-passengers, nome_empresa IS NULL, nome_empresa)"
    return carrier_totals_df.groupBy("ano", "regiao").agg(
        F.expr("sum(passengers) AS total_passageiros"),
        F.expr(f"min({sort_key}).nome_empresa AS nome_empresa"),
        F.expr("max(passengers) AS leader_passageiros"),
    )


def stream_carrier_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the silver table and return the resulting carrier mart."""
    output_dir = replay(
        read_table(spark, data_dir, SILVER_FLIGHTS), maintain_carrier_mart
    )
    return result_table(spark, output_dir).read()


def stream_weekly_airport_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the silver table and return weekly departures per airport, including late data."""
    output_dir = replay(
        read_table(spark, data_dir, SILVER_FLIGHTS), maintain_weekly_departures
    )
    return result_table(spark, output_dir).read()


def stream_region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table and return the top carrier per origin region and year."""
    dimensions = {name: read_table(spark, data_dir, name) for name in FOREIGN_KEYS}
    job = partial(maintain_region_leaders, dimensions=dimensions)
    return result_table(spark, replay(read_table(spark, data_dir, FACTS), job)).read()
