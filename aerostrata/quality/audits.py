"""Data loss, reconciliation and latency audits for the records feeding the marts and metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.parsing import try_parse_date
from aerostrata.operators.quantiles import exact_percentiles
from aerostrata.plans.cleaning import HAS_IDS, cleaned_column_sql, conformed_column_sql
from aerostrata.plans.staging import HAS_ROUTE, IS_USABLE, read_staged
from aerostrata.schemas import LENIENT_COLUMNS, ROUTE
from aerostrata.sources.tables import RAW_FLIGHTS, read_table


def count_cast_losses(raw_df: DataFrame) -> DataFrame:
    """Count the raw dates, years and passenger counts that the load silently casts to null."""
    cast_exprs = {name: conformed_column_sql(name) for name in LENIENT_COLUMNS}
    cast_exprs["dt_referencia"] = cleaned_column_sql("dt_referencia")
    losses_df = raw_df.filter(HAS_IDS).selectExpr(
        f"{cleaned_column_sql('id_empresa')} AS id_empresa",
        *(
            f"IF({expr} IS NULL, {name}, NULL) AS {name}"
            for name, expr in cast_exprs.items()
        ),
    )
    values_df = losses_df.unpivot("id_empresa", None, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return values_df.groupBy("column_name", "value").agg(
        F.expr("count(*) AS n_records"),
        F.expr("count(DISTINCT id_empresa) AS n_carriers"),
    )


def reconcile_layers(raw_df: DataFrame) -> DataFrame:
    """Count the records that each layer retains and drops, per reported month.

    Uses the same filter predicates as the layers, so the counts reconcile with the marts.
    """
    dated_df = raw_df.withColumn(
        "dt_referencia", F.expr(cleaned_column_sql("dt_referencia"))
    )
    typed_df = dated_df.withColumns(
        {
            name: F.expr(f"IF({IS_USABLE}, {cleaned_column_sql(name)}, NULL)")
            for name in ROUTE
        }
    )
    layer_counts_df = typed_df.groupBy("nr_ano_mes_referencia").agg(
        F.expr("count(*) AS raw_rows"),
        F.expr(f"count_if({HAS_IDS}) AS silver_rows"),
        F.expr(f"count_if({IS_USABLE}) AS staged_rows"),
        F.expr(f"count_if({HAS_ROUTE}) AS route_rows"),
    )
    return layer_counts_df.selectExpr(
        "nr_ano_mes_referencia",
        "raw_rows",
        "raw_rows - silver_rows AS missing_id",
        "silver_rows",
        "silver_rows - staged_rows AS missing_date",
        "staged_rows",
        "staged_rows - route_rows AS missing_airport",
        "route_rows",
    )


def reconcile_periods(staged_df: DataFrame) -> DataFrame:
    """Compare quarterly totals by reported period (used in marts) and by date (used in metrics)."""
    unpivoted_df = staged_df.selectExpr(
        "passageiros",
        """stack(2,
            true, ano, trimestre,
            false, year(dt_referencia), quarter(dt_referencia)
        ) AS (as_reported, ano, trimestre)""",
    )
    quarterly_df = unpivoted_df.groupBy("ano", "trimestre").agg(
        F.expr("count_if(as_reported) AS registros_reported"),
        F.expr("count_if(NOT as_reported) AS registros_dated"),
        F.expr("sum(IF(as_reported, passageiros, 0)) AS passageiros_reported"),
        F.expr("sum(IF(as_reported, 0, passageiros)) AS passageiros_dated"),
    )
    difference = F.col("passageiros_reported") - F.col("passageiros_dated")
    return quarterly_df.withColumn("passageiros_difference", difference)


def filing_delays(raw_df: DataFrame) -> DataFrame:
    """Compute the median, p95 and maximum days from flight to delivery for each carrier."""
    delivery_date = try_parse_date(
        r"regexp_extract(dt_sistema, r'^\d{4}-\d\d-\d\d', 0)"
    )
    delays_df = raw_df.filter(HAS_IDS).selectExpr(
        f"{cleaned_column_sql('id_empresa')} AS id_empresa",
        f"datediff({delivery_date}, {cleaned_column_sql('dt_referencia')}) AS delay",
    )
    percentiles = {"median_days": 50, "p95_days": 95, "max_days": 100}
    return exact_percentiles(
        delays_df, ["id_empresa"], "delay", percentiles, count_as="registros"
    )


def lenient_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw values that lenient casts turn into null, with record and carrier counts."""
    return count_cast_losses(read_table(spark, data_dir, RAW_FLIGHTS))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw records each layer drops, and why."""
    return reconcile_layers(read_table(spark, data_dir, RAW_FLIGHTS))


def period_basis_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quarterly differences between the marts and the star-schema metrics."""
    return reconcile_periods(read_staged(spark, data_dir))


def filing_delay_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report filing delays per carrier, which determine the lookback window for reloads."""
    return filing_delays(read_table(spark, data_dir, RAW_FLIGHTS))
