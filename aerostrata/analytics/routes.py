"""Reports on routes. A route is a directed pair of known airport ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.measures import percentage, ratio
from aerostrata.operators.joins import join_null_safe
from aerostrata.operators.overlap import set_overlaps
from aerostrata.operators.ranking import top_k_per_group
from aerostrata.plans.staging import (
    AIRPORT_PAIR,
    HAS_ROUTE,
    HAS_DISTINCT_AIRPORTS,
    read_staged,
)
from aerostrata.schemas import ROUTE


def compute_market_concentration(staged: DataFrame) -> DataFrame:
    """Compute the leading carrier, its share and the Herfindahl-Hirschman index per route and year.

    Only carriers with a positive passenger total are included. A monopoly has an index of 10,000.
    """
    carrier_totals = _aggregate_carrier_routes(staged).filter("passengers > 0")
    return carrier_totals.groupBy(*ROUTE, "ano").agg(
        F.expr("count(*) AS carriers"),
        F.expr("sum(passengers) AS total_passageiros"),
        F.expr("min(struct(-passengers, id_empresa)).id_empresa AS leader_id"),
        percentage("max(passengers)", "sum(passengers)").alias("leader_share_pct"),
        F.expr("1e4 * (sum(pow(passengers, 2)) / pow(sum(passengers), 2)) AS hhi"),
    )


def get_busiest_routes(staged: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` routes by passengers per carrier and year, with their traffic shares."""
    keys = ["id_empresa", "ano"]
    route_totals = _aggregate_carrier_routes(staged)
    carrier_totals = route_totals.groupBy(*keys).agg(
        F.sum("passengers").alias("network")
    )
    top_routes = top_k_per_group(route_totals, keys, "passengers", ROUTE, k)
    return join_null_safe(top_routes, carrier_totals, keys).select(
        *keys,
        "posicao",
        *ROUTE,
        F.col("passengers").alias("total_passageiros"),
        percentage("passengers", "network").alias("share_pct"),
    )


def compute_direction_imbalance(staged: DataFrame) -> DataFrame:
    """Compare both directions of each airport pair per year; ``ab`` departs from the lower id."""
    legs = staged.filter(HAS_DISTINCT_AIRPORTS).selectExpr(
        "*", *AIRPORT_PAIR, "id_aerodromo_origem < id_aerodromo_destino AS is_ab"
    )
    pair_totals = legs.groupBy("ano", "airport_a", "airport_b").agg(
        F.expr("sum(IF(is_ab, passageiros, 0)) AS passageiros_ab"),
        F.expr("sum(IF(is_ab, 0, passageiros)) AS passageiros_ba"),
        F.expr("sum(IF(is_ab, carga_kg, 0)) AS carga_ab"),
        F.expr("sum(IF(is_ab, 0, carga_kg)) AS carga_ba"),
    )
    imbalance = ratio(
        "passageiros_ab - passageiros_ba", "passageiros_ab + passageiros_ba"
    )
    return pair_totals.withColumn("imbalance", imbalance)


def count_openings_and_closures(staged: DataFrame) -> DataFrame:
    """Count the routes each carrier opened, kept and closed in each calendar year of the data."""
    flights = staged.filter(HAS_DISTINCT_AIRPORTS)
    route_years = flights.selectExpr(
        "id_empresa", *ROUTE, "year(dt_referencia) AS served"
    ).distinct()
    # Emit each route for its service year and the next, to compare consecutive years.
    route_flags = (
        route_years.withColumn("ano", F.expr("explode(array(served, served + 1))"))
        .groupBy("id_empresa", "ano", *ROUTE)
        .agg(F.expr("max(served) = ano AS now"), F.expr("min(served) < ano AS before"))
    )
    changes = route_flags.groupBy("id_empresa", "ano").agg(
        F.expr("count_if(now AND NOT before) AS opened"),
        F.expr("count_if(now AND before) AS kept"),
        F.expr("count_if(NOT now) AS closed"),
    )
    return changes.filter(F.col("ano") <= route_years.select(F.max("served")).scalar())


def compute_network_overlap(staged: DataFrame) -> DataFrame:
    """Compute the yearly Jaccard similarity of carrier networks that share an airport pair."""
    flights = staged.filter(HAS_DISTINCT_AIRPORTS).selectExpr(
        "ano", "id_empresa", *AIRPORT_PAIR
    )
    overlaps = set_overlaps(flights, ["ano"], "id_empresa", ["airport_a", "airport_b"])
    return overlaps.selectExpr(
        "ano",
        "owner_a AS carrier_a",
        "owner_b AS carrier_b",
        "size_a AS routes_a",
        "size_b AS routes_b",
        "shared AS shared_routes",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def _aggregate_carrier_routes(staged: DataFrame) -> DataFrame:
    grouped = staged.filter(HAS_ROUTE).groupBy("id_empresa", "ano", *ROUTE)
    return grouped.agg(F.sum("passageiros").alias("passengers"))


def route_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market concentration per route and year."""
    return compute_market_concentration(read_staged(spark, data_dir))


def top_routes_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's three busiest routes per year and their shares of its traffic."""
    return get_busiest_routes(read_staged(spark, data_dir))


def route_direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic in both directions per airport pair and year, to identify imbalances."""
    return compute_direction_imbalance(read_staged(spark, data_dir))


def route_openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of routes each carrier opened, kept and closed year over year."""
    return count_openings_and_closures(read_staged(spark, data_dir))


def carrier_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly route overlap between competing carriers."""
    return compute_network_overlap(read_staged(spark, data_dir))
