"""Gold layer job: build and validate marts from the silver table and release them to dashboards."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.periods import year_partition_key
from aerostrata.jobs.warehouse import (
    SILVER_TABLE,
    STAGING_VIEW,
    Warehouse,
    create_warehouse_from_silver,
)
from aerostrata.plans.marts import CARRIER_MART, MARTS, ROUTE_MART, Mart
from aerostrata.plans.staging import staging_query
from aerostrata.plans.star import (
    FACTS,
    FOREIGN_KEYS,
    enrich_facts,
    dimension_entries,
    dimension_tables,
    fact_table,
)
from aerostrata.quality.suite import check_layers
from aerostrata.session import run_concurrently
from aerostrata.sources.catalog import Namespace
from aerostrata.sources.database import Database
from aerostrata.sources.scratch import materialize

log = logging.getLogger(__name__)

MART_TAGS = ("gold", "bi_ready")
CHECK_RESULTS_TABLE = "check_results"


@dataclass(frozen=True)
class GoldRun:
    """Data quality check results for a run, and whether all checks passed."""

    checks: DataFrame
    passed: bool


def build_gold(warehouse: Warehouse) -> GoldRun:
    """Publish staging, rebuild both marts, validate all layers and release the marts on success.

    If a check fails, the new marts stay in gold for inspection, while dashboards keep reading the
    last released versions.
    """
    build_marts(warehouse)
    result = check_warehouse(warehouse)
    if result.passed:
        release_marts(warehouse)
    return result


def build_marts(warehouse: Warehouse) -> None:
    """Publish the staging view and rebuild both marts from it."""
    publish_staging(warehouse)
    run_concurrently(
        warehouse.spark, *(partial(rebuild_mart, warehouse, mart) for mart in MARTS)
    )


def publish_staging(warehouse: Warehouse) -> DataFrame:
    """Validate the silver table's required columns, then publish and return the staging view."""
    warehouse.read_silver()
    query = staging_query(warehouse.silver.qualify(SILVER_TABLE))
    warehouse.staging.replace_view(STAGING_VIEW, query)
    return warehouse.staging.read(STAGING_VIEW)


def rebuild_mart(warehouse: Warehouse, mart: Mart, by_year: bool = False) -> DataFrame:
    """Fully refresh a gold mart from the staging view and return the table.

    The files also store unrounded totals for incremental updates; the table schema omits them.
    ``by_year`` partitions the mart by year up front, so the first update does not have to.
    """
    totals = mart.totals(warehouse.staging.read(STAGING_VIEW))
    versions = warehouse.gold.versions(mart.table)
    mart_df = mart.publish(totals, keep_totals=True)
    if by_year:
        versions.write_parts(
            mart_df.hint("rebalance", "ano"), year_partition_key("ano")
        )
    else:
        versions.write(mart_df)
    warehouse.gold.attach(
        mart.table, versions.location(), mart.publish(totals).schema, MART_TAGS
    )
    return warehouse.gold.read(mart.table)


def read_layers(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the silver table, the staging view and both marts from the catalog, keyed by layer."""
    return {
        layer: ns.read(table)
        for layer, (ns, table) in _get_layer_tables(warehouse).items()
    }


def check_warehouse(warehouse: Warehouse) -> GoldRun:
    """Run data quality checks on the published layers and write the results to gold."""
    warehouse.gold.replace_table(
        CHECK_RESULTS_TABLE, check_layers(read_layers(warehouse))
    )
    checks = warehouse.gold.read(CHECK_RESULTS_TABLE)
    failed_count = checks.filter("failures > 0").count()
    log.log(
        logging.WARNING if failed_count else logging.INFO,
        "%d data checks failed",
        failed_count,
    )
    return GoldRun(checks, passed=not failed_count)


def release_marts(warehouse: Warehouse) -> None:
    """Point the dashboards' ``released_*`` tables at the files of the current marts."""
    for mart in MARTS:
        path = warehouse.gold.versions(mart.table).location()
        schema = warehouse.gold.read(mart.table).schema
        warehouse.dashboard.attach(_released_table_name(mart), path, schema)


def read_released_mart(warehouse: Warehouse, mart: Mart) -> DataFrame:
    """Read the latest version of a mart that passed all checks."""
    return warehouse.dashboard.read(_released_table_name(mart))


def export_marts(
    warehouse: Warehouse, database: Database, schema: str = "gold"
) -> None:
    """Export the current marts to a database, whether or not they passed their checks."""
    database.create_schema(warehouse.spark, schema)
    for mart in MARTS:
        database.reload_table(f"{schema}.{mart.table}", warehouse.gold.read(mart.table))


def export_released_marts(
    warehouse: Warehouse, database: Database, schema: str = "gold"
) -> None:
    """Export the released marts to a database, for dashboards that cannot read from Spark."""
    database.create_schema(warehouse.spark, schema)
    for mart in MARTS:
        if warehouse.dashboard.has(_released_table_name(mart)):
            database.reload_table(
                f"{schema}.{mart.table}", read_released_mart(warehouse, mart)
            )
        else:
            log.warning("%s has never been released and is not exported", mart.table)


def summarize_run(warehouse: Warehouse, result: GoldRun) -> DataFrame:
    """Summarize each layer's namespace, table type, row count and check results."""
    layers = _get_layer_tables(warehouse)

    def lookup_by_layer(values: list[str]):
        return F.map_from_arrays(F.lit(list(layers)), F.lit(values))[F.col("layer")]

    return result.checks.groupBy(
        "layer",
        lookup_by_layer([ns.name for ns, _ in layers.values()]).alias("namespace"),
        lookup_by_layer([ns.kind(table) for ns, table in layers.values()]).alias(
            "kind"
        ),
        "row_count",
    ).agg(
        F.expr("count(*) AS checks"),
        F.expr("count_if(failures > 0) AS failed_checks"),
        F.lit(result.passed).alias("released"),
    )


def build_star_schema(warehouse: Warehouse) -> DataFrame:
    """Rebuild the four star schema tables in gold and return the facts joined to the dimensions."""
    gold = warehouse.gold
    staged = publish_staging(warehouse)

    def replace_dimensions() -> None:
        tables = dimension_tables(materialize(dimension_entries(staged))).items()
        run_concurrently(
            warehouse.spark, *(partial(gold.replace_table, *item) for item in tables)
        )

    run_concurrently(
        warehouse.spark,
        replace_dimensions,
        partial(gold.replace_table, FACTS, fact_table(staged)),
    )
    return enrich_facts(
        gold.read(FACTS), {name: gold.read(name) for name in FOREIGN_KEYS}
    )


def _get_layer_tables(warehouse: Warehouse) -> dict[str, tuple[Namespace, str]]:
    return {
        "silver": (warehouse.silver, SILVER_TABLE),
        "staging": (warehouse.staging, STAGING_VIEW),
        "carrier_mart": (warehouse.gold, CARRIER_MART.table),
        "route_mart": (warehouse.gold, ROUTE_MART.table),
    }


def _released_table_name(mart: Mart) -> str:
    return f"released_{mart.table}"


def _build_scratch_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    warehouse = create_warehouse_from_silver(spark, data_dir)
    publish_staging(warehouse)
    return rebuild_mart(warehouse, mart)


def staging_flights_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``staging.stg_voos`` view over the silver table and return it."""
    return publish_staging(create_warehouse_from_silver(spark, data_dir))


def carrier_quarter_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table of traffic, mean distance and load factor per carrier and quarter."""
    return _build_scratch_mart(spark, data_dir, CARRIER_MART)


def route_year_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the gold table of traffic, cargo and mean distance per directed route and year."""
    return _build_scratch_mart(spark, data_dir, ROUTE_MART)


def build_and_test_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full gold job on the silver table and return one summary row per layer."""
    warehouse = create_warehouse_from_silver(spark, data_dir)
    return summarize_run(warehouse, build_gold(warehouse))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from silver and return the facts joined to the dimensions."""
    return build_star_schema(create_warehouse_from_silver(spark, data_dir))
