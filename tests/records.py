"""Helpers for building small test DataFrames. All carriers, airports and flights are synthetic."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import date
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerostrata.plans.staging import stage_flights
from aerostrata.schemas import RAW_COLUMNS, SILVER_TYPES

INJECTED_FAILURE_MESSAGE = "made-up breakdown"

# A record that passes every check.
FLIGHT = {
    "id_basica": "r1",
    "id_empresa": 1,
    "nm_empresa": "Aérea Um",
    "sg_empresa_iata": "A1",
    "nm_pais": "BRASIL",
    "id_aerodromo_origem": 10,
    "nm_aerodromo_origem": "Campo Dez",
    "nm_municipio_origem": "São Dez",
    "sg_uf_origem": "SP",
    "nm_regiao_origem": "SUDESTE",
    "id_aerodromo_destino": 20,
    "nm_aerodromo_destino": "Campo Vinte",
    "nm_municipio_destino": "Porto Vinte",
    "sg_uf_destino": "RS",
    "nm_regiao_destino": "SUL",
    "dt_referencia": date(2024, 3, 7),
    "nr_ano_referencia": 2024,
    "nr_trimestre_referencia": 1,
    "nr_mes_referencia": 3,
    "nr_decolagem": 1,
    "nr_passag_pagos": 100.0,
    "kg_carga_paga": 500.0,
    "nr_horas_voadas": 1.5,
    "km_distancia": 800.0,
    "nr_assentos_ofertados": 150.0,
}
RAW_FLIGHT = {
    **dict.fromkeys(RAW_COLUMNS),
    **{name: str(value) for name, value in FLIGHT.items()},
    "dt_sistema": "2024-04-01 08:00:00",
}


def table(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def silver(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a silver DataFrame with one row per mapping of overrides to ``FLIGHT``."""
    ddl = ", ".join(f"{name} {data_type}" for name, data_type in SILVER_TYPES.items())
    return table(spark, ddl, [(FLIGHT | change).values() for change in changes])


def make_staged(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a silver DataFrame and apply the staging transformation."""
    return stage_flights(silver(spark, *changes))


def raw(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Build a raw DataFrame with one row per mapping of overrides to ``RAW_FLIGHT``."""
    ddl = ", ".join(f"{name} string" for name in RAW_COLUMNS)
    return table(spark, ddl, [(RAW_FLIGHT | change).values() for change in changes])


def csv_text(*changes: Mapping, header: Sequence[str] = RAW_COLUMNS) -> str:
    """Return raw records as CSV text with every non-null value quoted."""

    def quote_field(value: str | None) -> str:
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    lines = [
        ",".join(quote_field((RAW_FLIGHT | c)[name]) for name in header)
        for c in changes
    ]
    return "\n".join([",".join(header), *lines]) + "\n"


def leg(origin: int | None, destination: int | None, **changes) -> dict:
    """Return record overrides that set the origin and destination airports."""
    return {
        "id_aerodromo_origem": origin,
        "id_aerodromo_destino": destination,
        **changes,
    }


def record_on(iso_date: str, **changes) -> dict:
    """Return silver record overrides that set the date and its matching reporting period."""
    reference_date = date.fromisoformat(iso_date)
    return {
        "dt_referencia": reference_date,
        "nr_ano_referencia": reference_date.year,
        "nr_trimestre_referencia": (reference_date.month + 2) // 3,
        "nr_mes_referencia": reference_date.month,
        **changes,
    }


def inject_failure(df: DataFrame, column: str, condition: str) -> DataFrame:
    """Make ``column`` raise an error when evaluated for a row matching ``condition``."""
    failing_col = F.when(
        F.expr(condition), F.raise_error(INJECTED_FAILURE_MESSAGE)
    ).otherwise(F.col(column))
    return df.repartition(2).withColumn(column, failing_col)


@contextmanager
def stopping_after(spark: SparkSession, statements: int) -> Iterator[None]:
    """Allow ``statements`` calls to ``spark.sql``, then silently abort the block on the next."""
    original_sql = spark.sql
    remaining_calls = iter(range(statements))

    def run_or_interrupt(statement: str) -> DataFrame:
        if next(remaining_calls, None) is None:
            raise InterruptedError(INJECTED_FAILURE_MESSAGE)
        return original_sql(statement)

    with patch.object(spark, "sql", run_or_interrupt), suppress(InterruptedError):
        yield


def values(df: DataFrame, *columns: str) -> list:
    """Collect a single column as scalars or multiple columns as tuples, preserving row order."""
    rows = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]
