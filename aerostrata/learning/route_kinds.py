"""Cluster routes with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.plans.staging import HAS_DISTINCT_AIRPORTS, read_usable_silver
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize

_FEATURES = ("registros", "mean_km", "mean_passageiros", "mean_carga_kg")


def segment_routes(
    silver_df: DataFrame, n_clusters: int = 6, seed: int = 7
) -> DataFrame:
    """Compute frequency, distance, passenger and cargo features per route and add a ``cluster``.

    The features differ by orders of magnitude, so they are log-transformed and standardised.
    """
    flights_df = silver_df.filter(f"{HAS_DISTINCT_AIRPORTS} AND km_distancia > 0")
    routes_df = materialize(
        flights_df.groupBy(*ROUTE).agg(
            F.expr("count(*) AS registros"),
            F.expr("avg(km_distancia) AS mean_km"),
            F.expr("avg(greatest(nr_passag_pagos, 0)) AS mean_passageiros"),
            F.expr("avg(greatest(kg_carga_paga, 0)) AS mean_carga_kg"),
        )
    )
    feature_stats = routes_df.selectExpr(
        *(f"array(avg(log1p({name})), stddev_pop(log1p({name})))" for name in _FEATURES)
    ).first()
    # Skip near-constant features, since scaling them would only amplify rounding error.
    scaled_features = [
        (F.log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats)
        if stddev and stddev > 1e-12
    ]
    if not scaled_features:
        return routes_df.withColumn("cluster", F.lit(0))
    features_df = routes_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(k=n_clusters, seed=seed, maxIter=1_000, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")


def cluster_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the routes in the silver layer into six clusters."""
    return segment_routes(read_usable_silver(spark, data_dir))
