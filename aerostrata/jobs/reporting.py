"""Reporting job: build dashboard cards and business metrics from a published warehouse."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.analytics import dashboards
from aerostrata.jobs.gold import build_marts, build_star_schema
from aerostrata.jobs.warehouse import Warehouse, create_warehouse_from_silver
from aerostrata.plans import metrics
from aerostrata.plans.marts import CARRIER_MART, ROUTE_MART
from aerostrata.plans.star import AIRPORTS, CARRIERS, DATES, FACTS
from aerostrata.session import run_concurrently
from aerostrata.sources.datasets import VersionedFolder


def build_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the three cards and five metrics keyed by name, without modifying the gold tables."""
    tables = (CARRIER_MART.table, ROUTE_MART.table, FACTS, DATES, CARRIERS, AIRPORTS)
    carrier_mart, route_mart, facts, dates, carriers, airports = map(
        warehouse.gold.read, tables
    )
    region_inputs = (facts, dates, airports)
    return {
        "dashboard_top_carriers_by_distance": dashboards.top_carriers_by_distance(
            carrier_mart
        ),
        "dashboard_top_destination_cities": dashboards.top_destination_cities(
            route_mart
        ),
        "dashboard_cargo_by_carrier_year": dashboards.cargo_by_carrier_year(
            carrier_mart
        ),
        "metric_top_carrier_per_year": metrics.top_carrier_per_year(
            facts, dates, carriers
        ),
        "metric_passengers_by_year_region": metrics.passengers_by_year_region(
            *region_inputs
        ),
        "metric_passengers_by_quarter": metrics.passengers_by_quarter(facts, dates),
        "metric_passengers_per_flight": metrics.passengers_per_flight(facts, carriers),
        "metric_region_passenger_series": metrics.region_passenger_series(
            *region_inputs
        ),
    }


def write_reports(warehouse: Warehouse, reports_dir: str) -> list[str]:
    """Write each report under ``<reports_dir>/<name>`` and return the output paths."""
    write_tasks = [
        partial(VersionedFolder(warehouse.spark, f"{reports_dir}/{name}").write, df)
        for name, df in build_reports(warehouse).items()
    ]
    return run_concurrently(warehouse.spark, *write_tasks)


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame with columns ``dataset, label, ano, trimestre, value``.

    ``label`` is a report's first string column, if any, and ``value`` is its last column.
    """

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        string_columns = (
            df[column] for column, dtype in df.dtypes if dtype == "string"
        )
        period_exprs = {
            key: key if key in df.columns else "NULL" for key in ("ano", "trimestre")
        }
        return df.select(
            F.lit(name).alias("dataset"),
            next(string_columns, F.lit(None)).cast("string").alias("label"),
            *(F.expr(f"int({expr}) AS {key}") for key, expr in period_exprs.items()),
            df[-1].cast("double").alias("value"),
        )

    return reduce(DataFrame.union, map(normalize_report, reports, reports.values()))


def warehouse_cards_and_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts and star schema from silver and return the union of all reports."""
    warehouse = create_warehouse_from_silver(spark, data_dir)
    build_marts(warehouse)
    build_star_schema(warehouse)
    return union_reports(build_reports(warehouse))
