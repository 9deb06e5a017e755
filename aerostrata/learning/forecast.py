"""Forecast monthly passengers per carrier one year ahead.

A single carrier's series is too noisy to estimate trend or seasonality, so the forecast is
top-down: total market traffic is forecast using medians, which are robust to downturns, and then
allocated by market share. All prior years are used, with recent years weighted most heavily.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.periods import month_start
from aerostrata.plans.series import monthly_traffic
from aerostrata.plans.staging import read_staged
from aerostrata.sources.scratch import materialize

_MARKET_HALF_LIFE_YEARS = 6
_SHARE_HALF_LIFE_MONTHS = 12
# Prior probability that a carrier has ceased operations.
_PRIOR_EXIT = 0.05


def forecast_passengers(staged_df: DataFrame, year: int) -> DataFrame:
    """Forecast each month of ``year`` from prior data, for carriers active in the previous year.

    The ``actual`` column holds the recorded passengers for the same months, for comparison.
    """
    first_month = year * 12
    traffic_df = materialize(
        monthly_traffic(staged_df.filter(f"year(dt_referencia) <= {year}"))
    )
    history_df = traffic_df.filter(f"month < {first_month}")
    market_df = history_df.groupBy("month").agg(
        F.expr("sum(greatest(passageiros, 0)) AS market")
    )

    forecast_months = F.expr(f"explode(sequence({first_month}, {first_month + 11}))")
    return (
        _estimate_carrier_shares(history_df.join(market_df, "month"), first_month)
        .withColumn("month", forecast_months)
        .join(_forecast_market(market_df, year), "month", "left")
        .join(traffic_df, ["id_empresa", "month"], "left")
        .select(
            "id_empresa",
            month_start("month").alias("month_start"),
            F.expr("coalesce(passageiros, 0) AS actual"),
            F.expr("coalesce(share * expected_market, 0) AS forecast"),
        )
    )


def _forecast_market(market_df: DataFrame, year: int) -> DataFrame:
    """Scale the previous year's total by the weighted median growth rate and seasonal share."""
    totals_df = market_df.selectExpr(
        "month div 12 AS ano",
        "month % 12 AS season",
        "market",
        "sum(market) OVER (PARTITION BY month div 12) AS total",
    )
    prev_year_window = Window.partitionBy("season").orderBy("ano").rangeBetween(-1, -1)
    yoy_df = totals_df.withColumn("total_before", F.max("total").over(prev_year_window))
    prev_year_total = f"max(total) FILTER (WHERE ano = {year - 1})"
    weight = f"ceil(1000 * pow(0.5, ({year} - ano) / {_MARKET_HALF_LIFE_YEARS}))"
    growth = f"coalesce(percentile(try_divide(total, total_before), 0.5, {weight}), 1)"
    seasonal_share = f"percentile(try_divide(market, total), 0.5, {weight})"
    return yoy_df.groupBy(F.expr(f"{year * 12} + season AS month")).agg(
        F.expr(f"{prev_year_total} * {growth} * {seasonal_share} AS expected_market")
    )


def _estimate_carrier_shares(history_df: DataFrame, first_month: int) -> DataFrame:
    """Estimate each carrier's recency-weighted market share, discounted if it appears inactive."""
    recency_weight = F.expr(
        f"pow(0.5, ({first_month} - month) / {_SHARE_HALF_LIFE_MONTHS})"
    )
    decay = 0.5 ** (1 / _SHARE_HALF_LIFE_MONTHS)
    total_weight = f"(max(recency) - min(recency) * {decay}) / {1 - decay}"
    carriers_df = (
        history_df.withColumn("recency", recency_weight)
        .groupBy("id_empresa")
        .agg(
            F.expr("sum(recency * greatest(passageiros, 0)) AS own"),
            F.expr("sum(recency * market) AS market"),
            F.expr(f"try_divide(sum(recency), {total_weight}) AS reporting_rate"),
            F.expr(f"{first_month - 1} - max(month) AS months_silent"),
        )
    )
    # Likelihood of a reporting gap this long for an active carrier. The monthly rate has a floor
    # because any carrier may miss a month.
    p_gap = "pow(greatest(1 - reporting_rate, 0.2), months_silent)"
    p_active = f"IF(months_silent = 0, 1, {p_gap} / ({p_gap} + {_PRIOR_EXIT}))"
    return carriers_df.filter("months_silent < 12").selectExpr(
        "id_empresa", f"try_divide(own, market) * reporting_rate * {p_active} AS share"
    )


def forecast_monthly_passengers(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Return forecast and actual passengers per carrier for each month of ``year``."""
    return forecast_passengers(read_staged(spark, data_dir), year)
