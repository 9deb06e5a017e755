"""Reports on carriers.

Each report aggregates before applying window functions. Window partition sizes are therefore
bounded by the number of periods or carriers, however skewed the records are toward one carrier.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import exact_sum, load_factor, percentage, ratio
from aerostrata.functions.periods import SEASON_LABELS, month_start
from aerostrata.plans.cleaning import HAS_IDS, cleaned_column_sql
from aerostrata.plans.series import monthly_traffic
from aerostrata.plans.staging import read_staged
from aerostrata.sources.tables import RAW_FLIGHTS, read_table


def compute_market_shares(staged: DataFrame) -> DataFrame:
    """Compute each carrier's passengers, share and rank per reported year. Ties share a rank."""
    totals = staged.groupBy("ano", "id_empresa").agg(
        F.sum("passageiros").alias("total_passageiros")
    )
    year_window = Window.partitionBy("ano")
    return totals.withColumn(
        "market", F.sum("total_passageiros").over(year_window)
    ).select(
        *totals.columns,
        percentage("total_passageiros", "market").alias("share_pct"),
        F.rank()
        .over(year_window.orderBy(F.desc("total_passageiros")))
        .alias("posicao"),
    )


def compute_monthly_trend(staged: DataFrame) -> DataFrame:
    """Build a zero-filled monthly series per carrier with YoY growth and a rolling 12-month sum."""
    window = Window.partitionBy("id_empresa").orderBy("month")
    monthly = monthly_traffic(staged).withColumn("next", F.lead("month").over(window))
    gap_filled = monthly.selectExpr(
        "id_empresa",
        "passageiros",
        "posexplode(sequence(month, coalesce(next - 1, month))) AS (months_silent, month)",
    ).withColumn("passageiros", F.expr("IF(months_silent = 0, passageiros, 0)"))
    trend = gap_filled.withColumns(
        {
            "year_before": F.lag("passageiros", 12).over(window),
            "trailing_12": F.sum("passageiros").over(window.rowsBetween(-11, 0)),
        }
    )
    return trend.select(
        "id_empresa",
        month_start("month").alias("month_start"),
        "passageiros",
        "year_before",
        percentage("passageiros - year_before", "year_before").alias("growth_pct"),
        "trailing_12",
    )


def find_reporting_gaps(staged: DataFrame) -> DataFrame:
    """Find ranges of missing months between each carrier's first and last reported month."""
    window = Window.partitionBy("id_empresa").orderBy("month")
    monthly = monthly_traffic(staged).withColumn("next", F.lead("month").over(window))
    return monthly.filter("next > month + 1").select(
        "id_empresa",
        month_start("month + 1").alias("gap_start"),
        month_start("next - 1").alias("gap_end"),
        F.expr("next - month - 1 AS months"),
    )


def build_name_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of carrier names, with an exclusive ``valid_to``.

    If a carrier has several spellings on one day, the lexicographically greatest is used.
    """
    named = staged.filter("nm_empresa IS NOT NULL")
    name_counts = named.groupBy("id_empresa", "dt_referencia", "nm_empresa").count()
    daily_names = name_counts.groupBy(
        "id_empresa", F.col("dt_referencia").alias("valid_from")
    ).agg(F.max("nm_empresa").alias("nm_empresa"))
    window = Window.partitionBy("id_empresa").orderBy("valid_from")
    changes = daily_names.withColumn(
        "previous", F.lag("nm_empresa").over(window)
    ).filter("nm_empresa IS DISTINCT FROM previous")
    return changes.select(
        "id_empresa",
        F.row_number().over(window).alias("version"),
        "nm_empresa",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def compute_seasonal_load_factor(staged: DataFrame) -> DataFrame:
    """Compute quarterly and annual load factors per carrier. Quarters without records are null."""
    quarterly_totals = staged.groupBy("id_empresa", "ano", "trimestre").agg(
        F.sum("passageiros").alias("passengers"),
        exact_sum("assentos_ofertados").alias("seats"),
    )
    period_filters = {
        f"ocupacao_q{quarter}": f"trimestre = {quarter}" for quarter in SEASON_LABELS
    }
    period_filters["ocupacao_ano"] = "true"
    load_factors = [
        load_factor(
            f"sum(passengers) FILTER (WHERE {predicate})",
            f"sum(seats) FILTER (WHERE {predicate})",
        ).alias(name)
        for name, predicate in period_filters.items()
    ]
    return quarterly_totals.groupBy("id_empresa", "ano").agg(*load_factors)


def compute_capacity_and_fuel_metrics(raw: DataFrame) -> DataFrame:
    """Compute distance-weighted seat and weight utilisation and fuel burn per carrier and month.

    Each ratio includes only records where both the numerator and denominator are non-null.
    """

    def build_ratio_sums(numerator: str, denominator: str) -> tuple[str, str]:
        non_null_filter = (
            f"FILTER (WHERE {numerator} IS NOT NULL AND {denominator} IS NOT NULL)"
        )
        return (
            f"sum({numerator}) {non_null_filter}",
            f"sum({denominator}) {non_null_filter}",
        )

    numeric_columns = (
        "id_empresa",
        "nr_rpk",
        "nr_ask",
        "nr_rtk",
        "nr_atk",
        "lt_combustivel",
    )
    typed = raw.filter(HAS_IDS).selectExpr(
        "nr_ano_mes_referencia",
        *(f"{cleaned_column_sql(name)} AS {name}" for name in numeric_columns),
    )
    return typed.groupBy("id_empresa", "nr_ano_mes_referencia").agg(
        F.count("*").alias("registros"),
        percentage(*build_ratio_sums("nr_rpk", "nr_ask")).alias("seat_load_pct"),
        percentage(*build_ratio_sums("nr_rtk", "nr_atk")).alias("weight_load_pct"),
        ratio(*build_ratio_sums("lt_combustivel", "nr_rtk")).alias("litres_per_rtk"),
    )


def carrier_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carriers ranked by passengers per year, with their market shares."""
    return compute_market_shares(read_staged(spark, data_dir))


def monthly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly passengers per carrier with YoY growth and a rolling 12-month sum."""
    return compute_monthly_trend(read_staged(spark, data_dir))


def carrier_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of months missing from each carrier's reporting history."""
    return find_reporting_gaps(read_staged(spark, data_dir))


def carrier_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return carrier name history, which explains why a carrier is split across mart rows."""
    return build_name_history(read_staged(spark, data_dir))


def seasonal_load_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's seasonal and annual load factors."""
    return compute_seasonal_load_factor(read_staged(spark, data_dir))


def carrier_capacity_and_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly utilisation and fuel burn per carrier, from raw columns not in silver."""
    return compute_capacity_and_fuel_metrics(read_table(spark, data_dir, RAW_FLIGHTS))
