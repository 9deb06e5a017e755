"""Expressions for seasons, calendar months and date partition keys."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.sql_text import literal

# The Brazilian travel season of each quarter.
SEASON_LABELS = {
    1: "Q1 - Verão/Carnaval",
    2: "Q2 - Outono",
    3: "Q3 - Inverno/Férias",
    4: "Q4 - Primavera/Natal",
}


def year_partition_key(year: str) -> Column:
    """Return the partition key for a year. Null and out-of-range years map to partition 0."""
    return F.expr(f"IF({year} BETWEEN 1900 AND 2099, int({year}), 0)")


def month_partition_key(date: str) -> Column:
    """Return a date's ``yyyyMM`` partition key. Null and out-of-range dates map to partition 0."""
    return F.expr(
        f"IF(year({date}) BETWEEN 1900 AND 2099, year({date}) * 100 + month({date}), 0)"
    )


def season_label(quarter: str) -> str:
    """Return a SQL expression mapping a quarter to its season label, and other values to null."""
    cases = " ".join(
        f"WHEN {n} THEN {literal(label)}" for n, label in SEASON_LABELS.items()
    )
    return f"CASE {quarter} {cases} END"


def register_season_label(spark: SparkSession) -> None:
    """Register ``season_label(quarter)`` as a temporary SQL function in the session."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION season_label(quarter INT) RETURNS STRING "
        f"RETURN {season_label('quarter')}"
    )


def month_index(date: str) -> Column:
    """Return a date's month index. Consecutive months differ by one, even across years."""
    return F.expr(f"year({date}) * 12 + month({date}) - 1")


def month_start(index: str) -> Column:
    """Return the first day of the month for an ``index`` produced by :func:`month_index`."""
    return F.expr(f"add_months(DATE'0001-01-01', ({index}) - 12)")
