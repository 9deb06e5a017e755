"""Airport centrality and community detection.

Records are aggregated by airport pair first, so graph algorithms never process individual flights.
"""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.operators.communities import (
    find_modularity_communities,
    node_weights,
    find_self_contained_groups,
)
from aerostrata.operators.pagerank import pagerank
from aerostrata.plans.staging import AIRPORT_PAIR, HAS_DISTINCT_AIRPORTS, read_staged
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize


def rank_airports(staged: DataFrame) -> DataFrame:
    """Score airports by PageRank over all years, with routes weighted by record count."""
    routes = staged.filter(HAS_DISTINCT_AIRPORTS).groupBy(*ROUTE).count()
    return pagerank(routes.toDF("src", "dst", "weight")).withColumnRenamed(
        "node", "id_aerodromo"
    )


def airport_markets(staged: DataFrame) -> DataFrame:
    """Cluster airports into communities by passenger traffic, then merge those into markets.

    Airports in a community exchange more passengers than expected for their size, as a region's
    hubs and spokes do. Communities are merged until each market's ``internal_passageiros`` exceeds
    its ``external_passageiros`` (traffic to and from the rest of the network). A community whose
    own totals already meet this condition remains a separate market unless others need to merge
    with it. Each community and market uses one of its airports' ids as its id.
    """
    legs = staged.filter(HAS_DISTINCT_AIRPORTS).selectExpr(*AIRPORT_PAIR, "passageiros")
    pairs = (
        legs.groupBy("airport_a", "airport_b")
        .sum("passageiros")
        .toDF("a", "b", "weight")
    )
    edges = pairs.filter("weight > 0").selectExpr(
        "stack(2, a, b, b, a) AS (src, dst)", "weight"
    )
    communities = find_modularity_communities(materialize(edges))
    markets = find_self_contained_groups(communities.edges)
    market_traffic = node_weights(markets.edges).toDF(
        "market_id", "internal_passageiros", "external_passageiros"
    )
    market_members = markets.members.toDF("community_id", "market_id").join(
        market_traffic, "market_id"
    )
    community_traffic = node_weights(communities.edges).toDF(
        "community_id",
        "community_internal_passageiros",
        "community_external_passageiros",
    )
    community_stats = market_members.join(community_traffic, "community_id")
    airports = communities.members.toDF("id_aerodromo", "community_id")
    return airports.join(community_stats, "community_id").select(
        "id_aerodromo", *community_traffic.columns, *market_traffic.columns
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's PageRank over the full route network."""
    return rank_airports(read_staged(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's community and market, with their internal and external traffic."""
    return airport_markets(read_staged(spark, data_dir))
