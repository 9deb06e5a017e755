"""Reachability in the route network, overall and per carrier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.components import connected_components
from aerostrata.operators.paths import shortest_path_costs
from aerostrata.plans.staging import AIRPORT_PAIR, HAS_DISTINCT_AIRPORTS, read_staged
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize


def yearly_components(staged: DataFrame) -> DataFrame:
    """Compute the connected components of the route network for each calendar year."""
    flights = staged.filter(HAS_DISTINCT_AIRPORTS).selectExpr(
        "year(dt_referencia)", *AIRPORT_PAIR
    )
    edges = flights.toDF("ano", "a", "b").distinct()
    return connected_components(edges, ["ano"]).selectExpr(
        "ano",
        "node AS id_aerodromo",
        "component AS component_id",
        "size AS component_size",
    )


def reach_from_hubs(staged: DataFrame) -> DataFrame:
    """Compute the minimum legs and distance to each airport from each carrier's busiest origin.

    Only records with a positive distance are used. A leg's length is its minimum recorded distance.
    """
    flights = staged.filter(f"{HAS_DISTINCT_AIRPORTS} AND distancia_km > 0")
    routes = flights.groupBy("id_empresa", *ROUTE).agg(
        F.min("distancia_km"), F.count("*")
    )
    legs = materialize(
        routes.toDF("id_empresa", "src", "dst", "distancia_km", "records")
    )
    origins = legs.groupBy("id_empresa", "src").agg(F.sum("records").alias("records"))
    hubs = origins.groupBy("id_empresa").agg(
        F.expr("min(struct(-records, src)).src AS hub_id")
    )
    costs = shortest_path_costs(
        edges=legs.withColumn("legs", F.lit(1)),
        starts=hubs.withColumnRenamed("hub_id", "node"),
        graph=["id_empresa"],
        measures=["legs", "distancia_km"],
    )
    return costs.join(hubs, "id_empresa").selectExpr(
        "id_empresa", "node AS id_aerodromo", "hub_id", "legs", "distancia_km"
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's connected components of airports, which reveal isolated subnetworks."""
    return yearly_components(read_staged(spark, data_dir))


def shortest_paths_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum legs and kilometres from a carrier's hub to each airport it can reach."""
    return reach_from_hubs(read_staged(spark, data_dir))
