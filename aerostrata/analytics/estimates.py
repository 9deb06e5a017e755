"""Approximate reports that use fixed-size sketches at the cost of a small, bounded error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.labels import CITY_PAIR
from aerostrata.operators.sketches import frequent_values
from aerostrata.plans.staging import HAS_ROUTE, read_usable_silver
from aerostrata.schemas import ROUTE
from aerostrata.sources.datasets import VersionedFolder
from aerostrata.sources.scratch import scratch_dir

_MEASURES = ("nr_passag_pagos", "kg_carga_paga", "nr_horas_voadas", "km_distancia")
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_quantiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the median and tail quantiles of each carrier's measures, ignoring nulls.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    probabilities = f"array({', '.join(map(str, _QUANTILES.values()))})"
    summaries_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS n_values,"
        f" percentile_approx({name}, {probabilities}, {accuracy}) AS quantiles)"
        for name in _MEASURES
    )
    carrier_stats = silver.groupBy("id_empresa").agg(
        F.expr(f"array({summaries_sql}) AS summaries")
    )
    measure_stats = carrier_stats.selectExpr("id_empresa", "inline(summaries)").filter(
        "n_values > 0"
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(_QUANTILES)
    ]
    return measure_stats.selectExpr(
        "id_empresa", "column_name", "n_values", *quantile_exprs
    )


def build_route_sketches(silver: DataFrame, precision: int = 14) -> DataFrame:
    """Build a record count and a HyperLogLog route sketch per carrier and calendar year."""
    flights = silver.filter(HAS_ROUTE).withColumn("ano", F.year("dt_referencia"))
    # Pre-aggregate by route, because Spark sorts its input when building many sketches at once.
    route_counts = flights.groupBy(
        "id_empresa", "ano", F.xxhash64(*ROUTE).alias("route")
    ).count()
    return route_counts.groupBy("id_empresa", "ano").agg(
        F.sum("count").alias("registros"),
        F.hll_sketch_agg("route", precision).alias("routes"),
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes per carrier and year, per carrier, per year and overall."""
    grain_sql = "elt(int(grouping_id()) + 1, 'carrier_year', 'carrier', 'year', 'all')"
    estimates = sketches.cube("id_empresa", "ano").agg(
        F.expr(f"{grain_sql} AS grain"),
        F.expr("sum(registros) AS registros"),
        F.expr("hll_sketch_estimate(hll_union_agg(routes)) AS routes_estimate"),
    )
    return estimates.select(
        "grain", "id_empresa", "ano", "registros", "routes_estimate"
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of passengers, cargo, hours and distance per carrier."""
    return estimate_quantiles(read_usable_silver(spark, data_dir))


def approx_frequent_city_pairs(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025
) -> DataFrame:
    """Return frequent directed city pairs and their estimated record counts."""
    pairs = frequent_values(
        read_usable_silver(spark, data_dir), F.expr(CITY_PAIR), min_share
    )
    return pairs.selectExpr("item AS rota", "count AS len_estimate")


def approx_routes_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write route sketches per carrier and year, then merge them to estimate routes per grain."""
    sketches = build_route_sketches(read_usable_silver(spark, data_dir))
    sketch_store = VersionedFolder(spark, scratch_dir(spark, "route-summaries"))
    sketch_store.write(sketches)
    return estimate_distinct_routes(sketch_store.read(sketches.schema))
