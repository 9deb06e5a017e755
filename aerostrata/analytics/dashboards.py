"""Datasets for the three dashboard cards, built only from the gold marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.measures import rounded_ratio
from aerostrata.jobs.gold import carrier_quarter_mart, route_year_mart
from aerostrata.operators.joins import join_null_safe
from aerostrata.operators.ranking import top_k


def top_carriers_by_distance(carrier_mart: DataFrame) -> DataFrame:
    """Return the top ten carrier names by mean distance, weighting quarters by record count."""
    carrier_distances = carrier_mart.groupBy("nm_empresa").agg(
        rounded_ratio("sum(media_distancia_km * registros)", "sum(registros)").alias(
            "media_distancia_km"
        )
    )
    return top_k(carrier_distances, "media_distancia_km", "nm_empresa")


def top_destination_cities(route_mart: DataFrame) -> DataFrame:
    """Return the top ten destination city names by passengers across all years."""
    city_totals = route_mart.groupBy("nm_municipio_destino").agg(
        F.sum("total_passageiros").alias("total_passageiros")
    )
    return top_k(city_totals, "total_passageiros", "nm_municipio_destino")


def cargo_by_carrier_year(carrier_mart: DataFrame) -> DataFrame:
    """Return yearly cargo for the top ten carrier names by total cargo."""
    # Sum as decimals so that carriers with equal cargo tie regardless of summation order.
    yearly_totals = carrier_mart.groupBy("nm_empresa", "ano").agg(
        F.expr("sum(CAST(total_carga_kg AS decimal(30,9))) AS cargo")
    )
    carrier_totals = yearly_totals.groupBy("nm_empresa").agg(
        F.sum("cargo").alias("cargo")
    )
    top_carriers = top_k(carrier_totals, "cargo", "nm_empresa").select("nm_empresa")
    top_yearly_totals = join_null_safe(
        yearly_totals, top_carriers, ["nm_empresa"], "left_semi"
    )
    return top_yearly_totals.selectExpr(
        "nm_empresa", "ano", "double(cargo) AS total_carga_kg"
    )


def dashboard_top_carriers_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the carrier mart and return the top ten carriers by mean distance."""
    return top_carriers_by_distance(carrier_quarter_mart(spark, data_dir))


def dashboard_top_destination_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the route mart and return the top ten destination cities by passengers."""
    return top_destination_cities(route_year_mart(spark, data_dir))


def dashboard_cargo_by_carrier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the carrier mart and return yearly cargo for the top ten carriers by total cargo."""
    return cargo_by_carrier_year(carrier_quarter_mart(spark, data_dir))
