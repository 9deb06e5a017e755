"""The five business metrics over the star schema.

Individual fact rows are joined only to the date dimension, which Spark broadcasts while it is
small. Facts are pre-aggregated by period and id before joining the carrier or airport dimension,
so a dominant carrier or airport cannot skew the join. Facts with no dimension match are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators.ranking import top_k_per_group
from aerostrata.plans.star import (
    AIRPORTS,
    CARRIERS,
    DATES,
    FACTS,
    FOREIGN_KEYS,
    join_dimension,
    filter_known_region,
)
from aerostrata.sources.tables import read_table


def top_carrier_per_year(
    facts: DataFrame, dates: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Return the carrier name with the most passengers in each year."""
    totals = _aggregate_passengers(
        facts, {DATES: dates, CARRIERS: carriers}, ["ano", "nome_empresa"]
    )
    top_carriers = top_k_per_group(
        totals, ["ano"], "total_passageiros", ["nome_empresa"], 1
    )
    return top_carriers.drop("posicao").orderBy("ano")


def passengers_by_year_region(
    facts: DataFrame, dates: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return passengers per year and origin region, with each year's busiest region first."""
    totals = _aggregate_passengers(
        facts,
        {DATES: dates, AIRPORTS: filter_known_region(airports)},
        ["ano", "regiao"],
    )
    return totals.orderBy("ano", F.desc("total_passageiros"), "regiao")


def region_passenger_series(
    facts: DataFrame, dates: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the yearly passenger time series for each origin region."""
    totals = _aggregate_passengers(
        facts,
        {DATES: dates, AIRPORTS: filter_known_region(airports)},
        ["regiao", "ano"],
    )
    return totals.orderBy("regiao", "ano")


def passengers_by_quarter(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return passengers per calendar year and quarter."""
    return _aggregate_passengers(facts, {DATES: dates}, ["ano", "trimestre"]).orderBy(
        "ano", "trimestre"
    )


def passengers_per_flight(
    facts: DataFrame, carriers: DataFrame, fractional: bool = False
) -> DataFrame:
    """Return average passengers per take-off by carrier name, truncated unless ``fractional``.

    Results are sorted in descending order. Carriers with no take-offs get null and sort first.
    """
    division_op = "/" if fractional else "div"
    averages = _aggregate_totals(
        facts, {CARRIERS: carriers}, ["nome_empresa"]
    ).selectExpr(
        "nome_empresa",
        f"total_passageiros {division_op} nullif(total_voos, 0) AS media_passageiros_por_voo",
    )
    return averages.orderBy(
        F.desc_nulls_first("media_passageiros_por_voo"),
        F.asc_nulls_last("nome_empresa"),
    )


def _aggregate_totals(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    non_date_dims = {
        name: dimension for name, dimension in dimensions.items() if name != DATES
    }
    keys = [FOREIGN_KEYS[name][0] for name in non_date_dims]
    if DATES in dimensions:
        facts = join_dimension(facts, DATES, dimensions[DATES])
        keys += [name for name in group_cols if name in dimensions[DATES].columns]
    totals = facts.groupBy(*keys).agg(
        F.expr("sum(coalesce(passageiros, 0)) AS passageiros"),
        F.expr("sum(coalesce(quantidade_voos, 0)) AS voos"),
    )
    for name, dim_df in non_date_dims.items():
        totals = join_dimension(totals, name, dim_df)
    return totals.groupBy(*group_cols).agg(
        F.expr("sum(passageiros) AS total_passageiros"),
        F.expr("sum(voos) AS total_voos"),
    )


def _aggregate_passengers(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    return _aggregate_totals(facts, dimensions, group_cols).drop("total_voos")


def _read_star_tables(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in (FACTS, *dimensions)]


def metric_top_carrier_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier with the most passengers in each year."""
    return top_carrier_per_year(*_read_star_tables(spark, data_dir, DATES, CARRIERS))


def metric_passengers_by_year_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers per year and origin region."""
    return passengers_by_year_region(
        *_read_star_tables(spark, data_dir, DATES, AIRPORTS)
    )


def metric_region_passenger_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly passenger time series for each origin region."""
    return region_passenger_series(*_read_star_tables(spark, data_dir, DATES, AIRPORTS))


def metric_passengers_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passengers per calendar year and quarter."""
    return passengers_by_quarter(*_read_star_tables(spark, data_dir, DATES))


def metric_passengers_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average passengers per take-off by carrier name, truncated to an integer."""
    return passengers_per_flight(*_read_star_tables(spark, data_dir, CARRIERS))
