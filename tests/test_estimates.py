"""Tests that approximate aggregations stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from aerostrata.analytics.estimates import (
    approx_frequent_city_pairs,
    approx_routes_served,
    estimate_quantiles,
)
from aerostrata.operators.sketches import distinct_estimates, frequent_values
from aerostrata.session import session_settings
from aerostrata.sources.tables import SILVER_FLIGHTS, table_path
from tests.records import leg, record_on, silver, values


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_ignore_duplicates_and_count_empty_strings(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS many",
        "elt(int(id % 3) + 1, '', ' ', NULL) AS blank",
        "date(NULL) AS none",
    )
    unique_stats, blank_stats, null_stats = estimates = values(distinct_estimates(df))
    assert unique_stats[:2] == ("many", 200_000) and is_close(unique_stats[2], 200_000)
    assert (blank_stats, null_stats) == (("blank", 133_334, 2), ("none", 0, 0))
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        union_estimates = values(distinct_estimates(df.union(df).repartition(3)))
    assert union_estimates == [
        (name, 2 * count, estimate) for name, count, estimate in estimates
    ]


def test_frequent_values_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    item_expr = (
        "CASE WHEN id % 1000 < 12 THEN -1 WHEN id % 1000 < 20 THEN -2 ELSE id END"
    )
    (row,) = frequent_values(
        spark.range(300_000), F.expr(item_expr), min_share=0.01
    ).collect()
    assert row.item == -1 and abs(row["count"] - 3_600) <= 300
    assert row.share == row["count"] / 300_000


def test_frequent_city_pairs(spark, tmp_path):
    cities = (
        ["Big"] * 700
        + ["big"] * 7
        + ["Rare"] * 3
        + [None] * 500
        + [*map(str, range(1_290))]
    )
    records = [{"nm_municipio_origem": city} for city in cities] + [
        {"id_empresa": None}
    ] * 50
    silver(spark, *records).write.parquet(table_path(str(tmp_path), SILVER_FLIGHTS))
    actual = dict(values(approx_frequent_city_pairs(spark, str(tmp_path))))
    assert actual == {"Big -> Porto Vinte": 700, "big -> Porto Vinte": 7}


def test_quantile_estimates_are_input_values_within_rank_error(spark):
    cargo = np.random.default_rng(1).lognormal(5, 2, 8_000).round() - 20
    nulls = dict.fromkeys(
        ("nr_passag_pagos", "kg_carga_paga", "nr_horas_voadas", "km_distancia")
    )
    records = [{**nulls, "kg_carga_paga": kg} for kg in [*cargo, None]]
    df = silver(
        spark, *records, {**nulls, "id_empresa": 2, "km_distancia": -1}
    ).repartition(9)
    large_group, single_row_group = values(estimate_quantiles(df).sort("id_empresa"))
    assert single_row_group == (2, "km_distancia", 1, -1, -1, -1, -1)
    assert large_group[:3] == (1, "kg_carga_paga", len(cargo))
    for quantile, estimate in zip(
        (0.05, 0.5, 0.95, 0.99), large_group[3:], strict=True
    ):
        assert estimate in cargo
        assert (
            (cargo < estimate).mean() - 0.005
            <= quantile
            <= (cargo <= estimate).mean() + 0.005
        )


def test_approx_routes_served_counts_distinct_routes_at_every_grain(spark, tmp_path):
    rng = random.Random(2)
    route_counts = defaultdict(Counter)
    records = [leg(0, 1), leg(1, None)]
    for _ in range(12_000):
        carrier = rng.randrange(3)
        year = rng.randrange(2020, 2023)
        route = rng.randrange(1, 90), rng.randrange(1, 90)
        records.append(record_on(f"{year}-01-01", **leg(*route, id_empresa=carrier)))
        grains = [("carrier_year", carrier, year), ("carrier", carrier, None)]
        for grain in [*grains, ("year", None, year), ("all", None, None)]:
            route_counts[grain][route] += 1
    silver(spark, *records).write.parquet(table_path(str(tmp_path), SILVER_FLIGHTS))
    actual = {
        row[:3]: row[3:] for row in values(approx_routes_served(spark, str(tmp_path)))
    }
    assert actual.keys() == route_counts.keys()
    for grain, (count, estimate) in actual.items():
        assert count == route_counts[grain].total() and is_close(
            estimate, len(route_counts[grain])
        )
