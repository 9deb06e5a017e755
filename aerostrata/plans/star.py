"""Star schema: a flight fact table with date, carrier and airport dimensions."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import lookup_join

FACTS = "fato_voos"
DATES = "dim_data"
CARRIERS = "dim_empresa"
AIRPORTS = "dim_aeroporto"

# Dimension name -> (fact foreign key, dimension primary key).
FOREIGN_KEYS = {
    DATES: ("data_id", "data_id"),
    CARRIERS: ("empresa_id", "empresa_id"),
    AIRPORTS: ("aeroporto_origem_id", "aeroporto_id"),
}

_DATE_ID = (
    "year(dt_referencia) * 10000L + month(dt_referencia) * 100 + day(dt_referencia)"
)


def star_tables(staged_df: DataFrame) -> dict[str, DataFrame]:
    """Build the fact and dimension tables from staged records, keyed by table name."""
    return {
        FACTS: fact_table(staged_df),
        **dimension_tables(dimension_entries(staged_df)),
    }


def fact_table(staged_df: DataFrame) -> DataFrame:
    """Build one fact row per staged record, with three foreign keys and two measures."""
    return staged_df.selectExpr(
        f"{_DATE_ID} AS data_id",
        "bigint(id_empresa) AS empresa_id",
        "bigint(id_aerodromo_origem) AS aeroporto_origem_id",
        "passageiros",
        "quantidade_voos",
    )


def dimension_entries(staged_df: DataFrame) -> DataFrame:
    """Return one row per ``(dimension, id)`` with its maximum ``spelling``, in a single scan."""
    unpivoted_df = staged_df.selectExpr(f"""stack(4,
            '{DATES}', {_DATE_ID}, string(NULL),
            '{CARRIERS}', bigint(id_empresa), nm_empresa,
            '{AIRPORTS}', bigint(id_aerodromo_origem), nm_regiao_origem,
            '{AIRPORTS}', bigint(id_aerodromo_destino), nm_regiao_destino
        ) AS (dimension, id, spelling)""")
    # max() on strings uses a sort aggregate, so deduplicate with a hash aggregate first.
    spellings_df = (
        unpivoted_df.filter("id IS NOT NULL").groupBy(unpivoted_df.columns).count()
    )
    grouped_by_id = spellings_df.filter("count > 0").groupBy("dimension", "id")
    return grouped_by_id.agg(F.max("spelling").alias("spelling"))


def dimension_tables(entries_df: DataFrame) -> dict[str, DataFrame]:
    """Build the three dimensions from :func:`dimension_entries`, keyed by table name.

    Each dimension has one row per ID, using the lexicographically greatest spelling, to prevent
    join fan-out. Year and quarter are derived from the date, not from the reported columns.
    """
    quarter_expr = "int((pmod(id, 10000) div 100 + 2) div 3) AS trimestre"
    projections = {
        DATES: ("id AS data_id", "int(floor(id / 10000)) AS ano", quarter_expr),
        CARRIERS: ("id AS empresa_id", "spelling AS nome_empresa"),
        AIRPORTS: ("id AS aeroporto_id", "spelling AS regiao"),
    }
    return {
        name: entries_df.filter(F.col("dimension") == name).selectExpr(*exprs)
        for name, exprs in projections.items()
    }


def join_dimension(fact_df: DataFrame, dim_name: str, dim_df: DataFrame) -> DataFrame:
    """Inner join facts or aggregates to the named dimension, dropping unmatched rows."""
    fact_key, dim_key = FOREIGN_KEYS[dim_name]
    return fact_df.join(dim_df.withColumnRenamed(dim_key, fact_key), fact_key)


def enrich_facts(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join facts to the stored dimensions, leaving attributes null for unmatched rows."""
    columns = list(fact_df.columns)
    for dim_name, dim_df in dimensions.items():
        fact_key, dim_key = FOREIGN_KEYS[dim_name]
        fact_df = lookup_join(
            fact_df, dim_df.withColumnRenamed(dim_key, fact_key), [fact_key], "left"
        )
        columns += [column for column in dim_df.columns if column != dim_key]
    return fact_df.select(*columns)


def filter_known_region(airports_df: DataFrame) -> DataFrame:
    """Keep the rows of the airport dimension whose region is neither null nor blank."""
    return airports_df.filter("trim(regiao) != ''")
