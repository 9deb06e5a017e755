"""Detailed reports of data quality check failures, for use in remediation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.hashing import row_hash
from aerostrata.operators.checks import (
    Relationship,
    missing_keys,
    null_cells,
    unaccepted_values,
)
from aerostrata.plans.cleaning import clean_flights, conformed_column_sql
from aerostrata.plans.marts import ROUTE_MART
from aerostrata.plans.staging import read_staged, stage_flights
from aerostrata.plans.star import FACTS, FOREIGN_KEYS
from aerostrata.quality.suite import (
    INVALID_ROUTES,
    NEGATIVE_PASSENGERS,
    REQUIRED_COLUMNS,
    VALID_PERIODS,
)
from aerostrata.schemas import ROUTE
from aerostrata.sources.tables import RAW_FLIGHTS, SILVER_FLIGHTS, read_table

_RECORD_COLUMNS = ("id_basica", "id_empresa", "dt_referencia")
# Carrier-reported traffic units mapped to SQL expressions for their expected values.
_TRAFFIC_UNITS = {
    "nr_ask": "km_distancia * nr_assentos_ofertados",
    "nr_rpk": f"km_distancia * {conformed_column_sql('nr_passag_pagos')}",
    "nr_atk": "km_distancia * kg_payload / 1000",
    "nr_rtk": "km_distancia * kg_peso / 1000",
}


def null_rows(silver_df: DataFrame) -> DataFrame:
    """Return one row for each null value in a required silver or staging column."""

    def find_nulls(layer: str, df: DataFrame) -> DataFrame:
        nulls_df = null_cells(df, REQUIRED_COLUMNS[layer], _RECORD_COLUMNS)
        return nulls_df.select(F.lit(layer).alias("layer"), "*")

    return find_nulls("silver", silver_df).unionByName(
        find_nulls("staging", stage_flights(silver_df))
    )


def find_inconsistent_periods(staged_df: DataFrame) -> DataFrame:
    """Return each reported year, quarter and month that does not match the record's date."""
    comparisons_df = staged_df.selectExpr(
        *_RECORD_COLUMNS,
        """stack(3,
            'ano', ano, year(dt_referencia),
            'trimestre', trimestre, quarter(dt_referencia),
            'mes', mes, month(dt_referencia)
        ) AS (column_name, stated, expected)""",
    )
    return comparisons_df.filter("stated != expected")


def find_duplicate_ids(silver_df: DataFrame) -> DataFrame:
    """Return duplicate record IDs with the number of distinct versions of each.

    Versions are compared by a 128-bit row hash to avoid shuffling the wide rows.
    """
    row_hashes = [row_hash(silver_df.columns, seed) for seed in (0, 1)]
    with_id_df = silver_df.filter("id_basica IS NOT NULL")
    versions_df = with_id_df.groupBy("id_basica", "dt_referencia", *row_hashes).count()
    id_stats_df = versions_df.groupBy("id_basica").agg(
        F.expr("sum(count) AS n_records"),
        F.expr("count(*) AS n_versions"),
        F.expr("min(dt_referencia) AS first_date"),
        F.expr("max(dt_referencia) AS last_date"),
    )
    return id_stats_df.filter("n_records > 1")


def find_inconsistent_traffic_units(
    cleaned_df: DataFrame, abs_tolerance: float = 1.0, rel_tolerance: float = 0.01
) -> DataFrame:
    """Return reported seat-, passenger- or tonne-kilometres that do not match distance times load.

    A value may differ by up to ``abs_tolerance + rel_tolerance * abs(expected)``. Nulls pass.
    """
    stack_args = ", ".join(
        f"'{name}', {name}, {expr}" for name, expr in _TRAFFIC_UNITS.items()
    )
    comparisons_df = cleaned_df.selectExpr(
        *_RECORD_COLUMNS,
        f"stack({len(_TRAFFIC_UNITS)}, {stack_args}) AS (column_name, filed, expected)",
    )
    tolerance = abs_tolerance + rel_tolerance * F.abs("expected")
    return comparisons_df.filter(F.abs(F.col("filed") - F.col("expected")) > tolerance)


def check_filed_traffic_units(
    spark: SparkSession,
    data_dir: str,
    abs_tolerance: float = 1.0,
    rel_tolerance: float = 0.01,
) -> DataFrame:
    """Return reported traffic units that are inconsistent with the record's load and distance."""
    cleaned_df = clean_flights(read_table(spark, data_dir, RAW_FLIGHTS))
    return find_inconsistent_traffic_units(cleaned_df, abs_tolerance, rel_tolerance)


def check_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and staging records that fail a not-null check."""
    return null_rows(read_table(spark, data_dir, SILVER_FLIGHTS))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged quarters, months and seasons outside their accepted values, with counts."""
    return unaccepted_values(read_staged(spark, data_dir), VALID_PERIODS)


def check_negative_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged records whose rounded passenger count is negative."""
    failures_df = NEGATIVE_PASSENGERS.failures(read_staged(spark, data_dir))
    return failures_df.select(*_RECORD_COLUMNS, "passageiros")


def check_invalid_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return route mart rows without take-offs or without a positive mean distance."""
    failures_df = INVALID_ROUTES.failures(
        ROUTE_MART.build(read_staged(spark, data_dir))
    )
    return failures_df.select(*ROUTE, "ano", "total_voos", "distancia_media_km")


def check_fact_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned foreign keys in the fact table, which the metrics exclude."""
    checks = [
        Relationship(fact_key, read_table(spark, data_dir, dim_name), dim_key)
        for dim_name, (fact_key, dim_key) in FOREIGN_KEYS.items()
    ]
    orphaned_df = missing_keys(read_table(spark, data_dir, FACTS), checks)
    return orphaned_df.withColumnRenamed("value", "missing_id")


def check_period_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported periods that do not match the date, causing marts and metrics to differ."""
    return find_inconsistent_periods(read_staged(spark, data_dir))


def check_repeated_record_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate silver record IDs; ``n_versions = 1`` indicates exact duplicates."""
    return find_duplicate_ids(read_table(spark, data_dir, SILVER_FLIGHTS))
