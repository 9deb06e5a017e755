"""Reports on airports, cities and regions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostrata.functions.labels import blank_to_null
from aerostrata.functions.measures import percentage
from aerostrata.plans.staging import read_staged
from aerostrata.schemas import AIRPORT_COLUMNS, DESTINATION_COLUMNS, ORIGIN_COLUMNS

_ORIGIN_HIERARCHY = ("ano", "nm_regiao_origem", "sg_uf_origem", "nm_municipio_origem")


def explode_airport_endpoints(staged: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each record into one row per known origin or destination, flagged by ``is_origin``."""
    stack_args = ", ".join(("true", *ORIGIN_COLUMNS, "false", *DESTINATION_COLUMNS))
    aliases = ", ".join(("is_origin", *AIRPORT_COLUMNS))
    return staged.selectExpr(
        f"stack(2, {stack_args}) AS ({aliases})", *extra_columns
    ).filter("id_aerodromo != 0")


def build_airport_master(staged: DataFrame) -> DataFrame:
    """Select the most frequent non-null value of each airport attribute, or the smallest on a tie."""
    attributes = AIRPORT_COLUMNS[1:]
    variants = (
        explode_airport_endpoints(staged)
        .groupBy(*AIRPORT_COLUMNS)
        .agg(F.count("*").alias("n"))
    )
    value_counts = (
        variants.unpivot(["id_aerodromo", "n"], list(attributes), "attribute", "value")
        .groupBy("id_aerodromo", "attribute", "value")
        .agg(F.expr("sum(n) AS mentions"), F.expr("count(*) AS variants"))
    )
    mode_exprs = [
        F.expr(
            "min_by(value, struct(-mentions, value))"
            f" FILTER (WHERE attribute = '{name}' AND value IS NOT NULL) AS {name}"
        )
        for name in attributes
    ]
    # After the unpivot, each mention and variant is counted once per attribute.
    count_exprs = [
        F.expr(f"sum({name}) div {len(attributes)} AS {name}")
        for name in ("mentions", "variants")
    ]
    return value_counts.groupBy("id_aerodromo").agg(*mode_exprs, *count_exprs)


def compute_throughput(staged: DataFrame) -> DataFrame:
    """Aggregate departing and arriving traffic and count distinct carriers per airport and year."""
    measures = ("quantidade_voos", "passageiros", "carga_kg")
    endpoints = explode_airport_endpoints(staged, "ano", "id_empresa", *measures)
    return endpoints.groupBy("id_aerodromo", "ano").agg(
        F.expr("sum(IF(is_origin, quantidade_voos, 0)) AS departures"),
        F.expr("sum(IF(is_origin, 0, quantidade_voos)) AS arrivals"),
        F.expr("sum(IF(is_origin, passageiros, 0)) AS passageiros_out"),
        F.expr("sum(IF(is_origin, 0, passageiros)) AS passageiros_in"),
        F.expr("sum(carga_kg) AS carga_kg"),
        F.expr("count(DISTINCT id_empresa) AS carriers"),
    )


def rollup_origin_traffic(staged: DataFrame) -> DataFrame:
    """Roll up departing traffic by year, region, state and city, with subtotals per ``depth``."""
    # Pre-aggregate, because a rollup duplicates each input row once per level.
    city_totals = staged.groupBy(*_ORIGIN_HIERARCHY, "id_empresa").agg(
        F.expr("count(*) AS registros"),
        F.expr("sum(passageiros) AS passageiros"),
        F.expr("sum(carga_kg) AS carga_kg"),
    )
    subtotals = city_totals.rollup(*_ORIGIN_HIERARCHY).agg(
        F.expr(f"{len(_ORIGIN_HIERARCHY)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(registros) AS registros"),
        F.expr("sum(passageiros) AS total_passageiros"),
        F.expr("sum(carga_kg) AS total_carga_kg"),
        F.expr("count(DISTINCT id_empresa) AS carriers"),
    )
    return subtotals.selectExpr("depth", "* EXCEPT (depth)")


def compute_region_flows(staged: DataFrame) -> DataFrame:
    """Compute yearly passenger flows and shares between regions. Blank regions are abroad."""
    flows = staged.groupBy(
        "ano",
        blank_to_null("nm_regiao_origem").alias("regiao_origem"),
        blank_to_null("nm_regiao_destino").alias("regiao_destino"),
    ).agg(
        F.expr("count(*) AS registros"), F.expr("sum(passageiros) AS total_passageiros")
    )
    origin_total = F.sum("total_passageiros").over(
        Window.partitionBy("ano", "regiao_origem")
    )
    return flows.withColumn("departing", origin_total).select(
        *flows.columns, percentage("total_passageiros", "departing").alias("share_pct")
    )


def airport_master_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical row per airport, resolving conflicting origin and destination values."""
    return build_airport_master(read_staged(spark, data_dir))


def airport_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departing and arriving flights, passengers and cargo per airport and year."""
    return compute_throughput(read_staged(spark, data_dir))


def origin_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departing traffic at every level from grand total to city, for drill-down."""
    return rollup_origin_traffic(read_staged(spark, data_dir))


def region_passenger_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly passenger flows between regions as shares of each origin region's total."""
    return compute_region_flows(read_staged(spark, data_dir))
