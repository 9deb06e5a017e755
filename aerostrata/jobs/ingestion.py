"""Ingestion of unvalidated files from a landing folder, without failing the run on bad input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.parsing import DEFAULT_DATE_FORMATS
from aerostrata.jobs.warehouse import SILVER_TABLE, create_scratch_warehouse
from aerostrata.plans.cleaning import (
    HAS_BAD_VALUE,
    HAS_IDS,
    cleaned_column_sql,
    conform_flights,
)
from aerostrata.schemas import NUMERIC_TYPES, SILVER_COLUMNS
from aerostrata.sources.catalog import Namespace
from aerostrata.sources.deliveries import DeliveryFolder, split_records
from aerostrata.sources.landing import FILE_NAME, land_files
from aerostrata.sources.scratch import scratch_dir
from aerostrata.sources.tables import DELIVERY_ARCHIVE, read_table

QUARANTINE_TABLE = "quarantine"

_QUARANTINE_COLUMNS = (FILE_NAME, "outcome", "record_id", "header", "fields")
_OUTCOME_SQL = f"""CASE
    WHEN ragged THEN 'ragged'
    WHEN {HAS_BAD_VALUE} THEN 'bad_value'
    WHEN NOT ({HAS_IDS}) THEN 'missing_id'
    ELSE 'loaded'
END"""


def select_well_formed_records(chunks: DataFrame) -> DataFrame:
    """Drop ragged records and return the file name and silver columns as strings."""
    records = split_records(chunks, SILVER_COLUMNS).filter("NOT ragged")
    return records.selectExpr(FILE_NAME, *SILVER_COLUMNS)


def load_with_quarantine(
    chunks: DataFrame,
    namespace: Namespace,
    date_formats: Sequence[str] = DEFAULT_DATE_FORMATS,
) -> DataFrame:
    """Overwrite the silver table with valid records and the quarantine table with invalid ones.

    A quarantined record keeps its file name, the rejection reason in ``outcome`` and its raw
    fields. Returns the rows of both tables.
    """
    records = split_records(
        chunks, list(dict.fromkeys([*SILVER_COLUMNS, *NUMERIC_TYPES]))
    )
    cleaning_exprs = {
        name: cleaned_column_sql(name, date_formats) for name in SILVER_COLUMNS
    }
    classified = records.withColumn("outcome", F.expr(_OUTCOME_SQL)).selectExpr(
        FILE_NAME,
        "outcome",
        *(
            f"IF(outcome = 'loaded', {expr}, NULL) AS {name}"
            for name, expr in cleaning_exprs.items()
        ),
        "IF(outcome IN ('loaded', 'ragged'), NULL, id_basica) AS record_id",
        "IF(outcome = 'loaded', NULL, header) AS header",
        "IF(outcome = 'loaded', NULL, fields) AS fields",
    )
    return namespace.replace_tables(
        "deliveries",
        conform_flights(classified, *_QUARANTINE_COLUMNS),
        F.when(F.col("outcome") == "loaded", SILVER_TABLE).otherwise(QUARANTINE_TABLE),
        {SILVER_TABLE: SILVER_COLUMNS, QUARANTINE_TABLE: _QUARANTINE_COLUMNS},
    )


def _land_archive(spark: SparkSession, data_dir: str) -> DeliveryFolder:
    landing_dir = scratch_dir(spark, "landing")
    land_files(read_table(spark, data_dir, DELIVERY_ARCHIVE), landing_dir)
    return DeliveryFolder(spark, landing_dir)


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived files and parse each using its own header, preserving raw values."""
    return select_well_formed_records(_land_archive(spark, data_dir).chunks())


def csv_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archived files, load or quarantine each record, and return the outcomes."""
    chunks = _land_archive(spark, data_dir).chunks()
    return load_with_quarantine(
        chunks, create_scratch_warehouse(spark).silver
    ).selectExpr(
        FILE_NAME,
        "outcome",
        "coalesce(id_basica, record_id) AS id_basica",
        "id_empresa",
        "dt_referencia",
        "nr_ano_referencia",
        "nr_passag_pagos",
        "kg_carga_paga",
        "nr_horas_voadas",
    )
