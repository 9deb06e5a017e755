"""Anomaly detection for records whose measures are unusual for their carrier and route."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.joins import lookup_join
from aerostrata.plans.staging import HAS_ROUTE, read_usable_silver
from aerostrata.schemas import ROUTE
from aerostrata.sources.scratch import materialize

_CARRIER_ROUTE_KEYS = ("id_empresa", *ROUTE)
_MEASURES = (
    "nr_horas_voadas",
    "km_distancia",
    "nr_assentos_ofertados",
    "nr_passag_pagos",
    "kg_carga_paga",
)

# Ratio features catch values that are normal individually but anomalous in combination. asinh
# behaves like a log transform, but is also defined for zero and negative values.
_FEATURES = {
    "distance": "asinh(km_distancia)",
    "hours_per_km": "asinh(1e4 * nr_horas_voadas / IF(km_distancia > 0, km_distancia, NULL))",
    "seats": "asinh(nr_assentos_ofertados)",
    "passengers_per_seat": "asinh(nr_passag_pagos / (abs(nr_assentos_ofertados) + 1))",
    "cargo": "asinh(kg_carga_paga / 100)",
}
# A variance prior of a few pseudo-observations keeps small or uniform groups from inflating scores.
_PRIOR_RECORDS = 4
_PRIOR_VARIANCE = 0.25**2


def score_records(
    silver: DataFrame, threshold: float = 5.0, min_route_records: int = 3
) -> DataFrame:
    """Return each record's anomaly ``score``, top feature (``reason``) and ``implausible`` flag.

    The score is the largest deviation of any feature from the peer group mean, in standard
    deviations. Peers are the carrier's other records on the route, or all its other records if the
    route is unknown or has fewer than ``min_route_records``. The mean and variance are
    leave-one-out, so an outlier cannot mask itself. A record without peers scores 0.
    """
    feature_exprs = [f"{expr} AS {name}" for name, expr in _FEATURES.items()]
    base_columns = ("id_basica", *_CARRIER_ROUTE_KEYS, "dt_referencia", *_MEASURES)
    records = silver.selectExpr(*base_columns, *feature_exprs)
    peer_stats = materialize(_compute_peer_statistics(records, min_route_records))
    with_stats = lookup_join(records, peer_stats, _CARRIER_ROUTE_KEYS, null_safe=True)
    scores_sql = ", ".join(
        f"struct(coalesce({_studentized_residual_sql(name)}, 0) AS score, '{name}' AS reason)"
        for name in _FEATURES
    )
    return with_stats.withColumn("worst", F.expr(f"greatest({scores_sql})")).selectExpr(
        *base_columns,
        "worst.score",
        "IF(worst.score > 0, worst.reason, NULL) AS reason",
        f"worst.score >= {threshold} AS implausible",
    )


def _compute_peer_statistics(records: DataFrame, min_route_records: int) -> DataFrame:
    """Compute peer count, mean, sum of squares and degrees of freedom by carrier, route and feature.

    Within-route variance is pooled across the carrier's routes, as most have too few records for a
    reliable estimate of their own.
    """
    moments_sql = ", ".join(
        f"struct('{name}' AS trait, count({name}) AS n, avg({name}) AS mean,"
        f" var_pop({name}) * count({name}) AS squares)"
        for name in _FEATURES
    )
    route_moments = records.groupBy(*_CARRIER_ROUTE_KEYS).agg(
        F.expr(f"array({moments_sql}) AS moments")
    )
    route_stats = materialize(
        route_moments.selectExpr(*_CARRIER_ROUTE_KEYS, "inline(moments)")
    )
    between_ss_sql = (
        "greatest(sum(n * pow(mean, 2)) - try_divide(pow(sum(n * mean), 2), sum(n)), 0)"
    )
    carrier_stats = route_stats.groupBy("id_empresa", "trait").agg(
        F.expr(f"sum(squares) FILTER (WHERE {HAS_ROUTE}) AS pooled_squares"),
        F.expr(f"sum(n - 1) FILTER (WHERE {HAS_ROUTE} AND n > 0) AS pooled_freedom"),
        F.expr(
            "struct(sum(n) AS n, try_divide(sum(n * mean), sum(n)) AS mean,"
            f" sum(squares) + {between_ss_sql} AS squares, sum(n) - 1 AS freedom) AS carrier"
        ),
    )
    route_stats_sql = (
        "struct(n, mean, pooled_squares AS squares, pooled_freedom AS freedom)"
    )
    peer_stats_sql = (
        f"IF({HAS_ROUTE} AND n >= {min_route_records}, {route_stats_sql}, carrier)"
    )
    feature_aggs = [
        F.expr(
            f"first({peer_stats_sql}) FILTER (WHERE trait = '{name}') AS {name}_peers"
        )
        for name in _FEATURES
    ]
    return (
        route_stats.join(carrier_stats, ["id_empresa", "trait"])
        .groupBy(*_CARRIER_ROUTE_KEYS)
        .agg(*feature_aggs)
    )


def _studentized_residual_sql(feature: str) -> str:
    """Return a SQL expression for the feature's absolute externally studentized residual."""
    stats_col = f"{feature}_peers"
    record_ss_sql = f"pow({feature} - {stats_col}.mean, 2) * try_divide({stats_col}.n, {stats_col}.n - 1)"
    peer_ss_sql = f"greatest({stats_col}.squares - {record_ss_sql}, 0) + {_PRIOR_RECORDS * _PRIOR_VARIANCE}"
    return f"sqrt({record_ss_sql} * ({stats_col}.freedom - 1 + {_PRIOR_RECORDS}) / ({peer_ss_sql}))"


def score_implausible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every usable silver record."""
    return score_records(read_usable_silver(spark, data_dir))
