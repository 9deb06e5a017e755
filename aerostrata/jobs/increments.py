"""Incremental mart updates that apply a batch without rescanning the mart's source records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.periods import year_partition_key
from aerostrata.jobs.gold import publish_staging, rebuild_mart
from aerostrata.jobs.warehouse import Warehouse, create_warehouse_from_silver
from aerostrata.operators.joins import lookup_join
from aerostrata.operators.merging import merge_totals, negate_totals, filter_by_keys
from aerostrata.plans.cleaning import latest_record_versions, raw_to_silver
from aerostrata.plans.marts import CARRIER_MART, ROUTE_MART, Mart
from aerostrata.plans.staging import stage_flights
from aerostrata.schemas import ROUTE
from aerostrata.session import run_concurrently
from aerostrata.sources.datasets import distinct_partitions
from aerostrata.sources.scratch import materialize
from aerostrata.sources.tables import RAW_FLIGHTS, read_table


def update_mart(
    warehouse: Warehouse,
    mart: Mart,
    batch_id: str,
    added: DataFrame,
    withdrawn: DataFrame | None = None,
) -> DataFrame:
    """Merge ``added`` silver records into a mart, retract ``withdrawn`` ones and return the table.

    The result matches a full rebuild: rounded measures are recomputed from exact totals, and groups
    with no remaining records are dropped. Only affected groups are recomputed, and only their year
    partitions are rewritten. The update is idempotent: reapplying a ``batch_id`` is a no-op.
    """
    deltas = mart.totals(stage_flights(added))
    if withdrawn is not None:
        retractions = negate_totals(mart.totals(stage_flights(withdrawn)), mart.keys)
        deltas = deltas.unionByName(retractions)
    deltas = materialize(deltas)

    def apply_deltas(existing: DataFrame) -> DataFrame:
        affected = filter_by_keys(existing, deltas, mart.keys).select(deltas.columns)
        totals = merge_totals(affected, deltas, mart.keys).filter("registros > 0")
        unchanged = filter_by_keys(existing, deltas, mart.keys, present=False)
        return unchanged.unionByName(
            mart.publish(totals, keep_totals=True).to(existing.schema)
        )

    gold = warehouse.gold
    year_key = year_partition_key("ano")
    versions = gold.versions(mart.table)
    versions.update_parts(
        distinct_partitions(deltas, year_key), apply_deltas, year_key, batch=batch_id
    )
    gold.attach(mart.table, versions.location(), gold.read(mart.table).schema)
    return gold.read(mart.table)


def filter_new_records(incoming: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the materialized ``incoming`` records whose id is not in the larger ``silver`` table."""
    join_keys = ["id_basica"]
    existing_ids = lookup_join(
        silver.select(join_keys),
        incoming.select(join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    return lookup_join(
        incoming, materialize(existing_ids.distinct()), join_keys, "left_anti"
    )


def find_superseded_records(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the silver records with a non-null reference date whose id appears in ``changes``.

    The first scan reads only the id and date columns. Full records are then read from the earliest
    matching date onward, which skips most of the table for recent corrections.
    """
    id_dates = silver.select("id_basica", "dt_referencia").dropna()
    matches = lookup_join(
        id_dates, changes.select("id_basica"), ["id_basica"], "left_semi"
    )
    first_dates = materialize(
        matches.groupBy("id_basica").agg(F.min("dt_referencia").alias("first_day"))
    )
    (min_date,) = first_dates.select(F.min("first_day").cast("string")).first()
    recent = silver.filter(F.col("dt_referencia") >= F.lit(min_date).cast("date"))
    return lookup_join(
        recent, first_dates.select("id_basica"), ["id_basica"], "left_semi"
    )


def find_changed_route_years(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the route-years whose record or passenger counts differ between two route marts."""

    def select_measures(mart_df: DataFrame, suffix: str) -> DataFrame:
        measures = (
            f"registros AS registros_{suffix}",
            f"total_passageiros AS passageiros_{suffix}",
        )
        return mart_df.selectExpr(*ROUTE, "ano", *measures)

    combined = select_measures(before, "before").unionByName(
        select_measures(after, "after"), allowMissingColumns=True
    )
    columns = (
        "registros_before",
        "registros_after",
        "passageiros_before",
        "passageiros_after",
    )
    totals = combined.groupBy(*ROUTE, "ano").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns)
    )
    return totals.filter(
        "registros_before != registros_after OR passageiros_before != passageiros_after"
    )


def incremental_carrier_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier mart from silver, then add the raw records whose ids are not in silver.

    The batch is submitted twice to simulate a retry. Returns the updated mart.
    """
    warehouse = create_warehouse_from_silver(spark, data_dir)
    publish_staging(warehouse)
    incoming = raw_to_silver(read_table(spark, data_dir, RAW_FLIGHTS))
    _, new_records = run_concurrently(
        spark,
        lambda: rebuild_mart(warehouse, CARRIER_MART, by_year=True),
        lambda: filter_new_records(materialize(incoming), warehouse.read_silver()),
    )
    update_mart(warehouse, CARRIER_MART, "new-records", new_records)
    return update_mart(warehouse, CARRIER_MART, "new-records", new_records)


def route_mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the route mart from silver, apply the latest raw record versions and return the diff."""
    warehouse = create_warehouse_from_silver(spark, data_dir)
    publish_staging(warehouse)
    _, changes = run_concurrently(
        spark,
        lambda: rebuild_mart(warehouse, ROUTE_MART, by_year=True),
        lambda: materialize(latest_record_versions(spark, data_dir)),
    )
    before = warehouse.gold.versions(ROUTE_MART.table).read()
    superseded = find_superseded_records(warehouse.read_silver(), changes)
    after = update_mart(
        warehouse, ROUTE_MART, "corrections", changes, withdrawn=superseded
    )
    return find_changed_route_years(before, after)
