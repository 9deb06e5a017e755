"""Staging model: valid silver records with business-facing column names.

The model is defined in SQL so that the catalog view and the DataFrame function share the same logic.
"""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.functions.parsing import round_to_int
from aerostrata.functions.periods import season_label
from aerostrata.plans.cleaning import HAS_IDS
from aerostrata.schemas import CARRIER_COLUMNS, DESTINATION_COLUMNS, ORIGIN_COLUMNS
from aerostrata.sources.tables import SILVER_FLIGHTS, read_table

IS_USABLE = f"{HAS_IDS} AND dt_referencia IS NOT NULL"
# Airport ID 0 means unknown. These predicates also filter out null IDs.
HAS_ROUTE = "id_aerodromo_origem != 0 AND id_aerodromo_destino != 0"
HAS_DISTINCT_AIRPORTS = f"{HAS_ROUTE} AND id_aerodromo_origem != id_aerodromo_destino"
# Undirected route key.
AIRPORT_PAIR = (
    "least(id_aerodromo_origem, id_aerodromo_destino) AS airport_a",
    "greatest(id_aerodromo_origem, id_aerodromo_destino) AS airport_b",
)

# Staging column names mapped to their silver source expressions.
REPORTED_PERIODS = {
    "ano": "nr_ano_referencia",
    "trimestre": "nr_trimestre_referencia",
    "mes": "nr_mes_referencia",
}
_MEASURES = {
    "quantidade_voos": "nr_decolagem",
    "passageiros": round_to_int("nr_passag_pagos"),
    "carga_kg": "kg_carga_paga",
    "horas_voadas": "nr_horas_voadas",
    "distancia_km": "km_distancia",
    "assentos_ofertados": "nr_assentos_ofertados",
}
_PROJECTION = (
    "id_basica",
    *CARRIER_COLUMNS,
    *ORIGIN_COLUMNS,
    *DESTINATION_COLUMNS,
    "dt_referencia",
    *(f"{source} AS {name}" for name, source in REPORTED_PERIODS.items()),
    *(f"coalesce({source}, 0) AS {name}" for name, source in _MEASURES.items()),
    f"{season_label('nr_trimestre_referencia')} AS periodo_sazonal",
)


def stage_flights(silver_df: DataFrame) -> DataFrame:
    """Keep records with both IDs and a date, fill null measures with 0 and add the season.

    Year, quarter and month use the reported values, even if they do not match the date.
    """
    return silver_df.filter(IS_USABLE).selectExpr(*_PROJECTION)


def staged_or_null() -> list[str]:
    """Return SQL expressions for the staging columns, all null for records that staging drops."""
    parts = (column.rpartition(" AS ") for column in _PROJECTION)
    return [
        f"IF({IS_USABLE}, {expr or name}, NULL) AS {name}" for expr, _, name in parts
    ]


def staging_query(silver_table: str) -> str:
    """Return the SQL equivalent of :func:`stage_flights` for ``silver_table``."""
    return f"SELECT {', '.join(_PROJECTION)} FROM {silver_table} WHERE {IS_USABLE}"


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver table from ``data_dir`` and apply the staging model."""
    return stage_flights(read_table(spark, data_dir, SILVER_FLIGHTS))


def read_usable_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the silver records that pass the staging filter, preserving null measures."""
    return read_table(spark, data_dir, SILVER_FLIGHTS).filter(IS_USABLE)
