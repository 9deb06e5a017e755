"""Upserts and incremental updates for tables with one row per key. Key matching is null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.sql_text import quoted
from aerostrata.operators.joins import join_null_safe


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matching target rows and insert new ones. Keys must be unique in both inputs.

    ``changes`` is read only once, which matters when it comes from a stateful streaming query.
    """

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        key_sql, row_sql = (
            ", ".join(map(quoted, columns)) for columns in (keys, target.columns)
        )
        return df.selectExpr(
            f"struct({key_sql}) AS key", f"struct({row_sql}) AS {alias}"
        )

    joined = pack_rows(target, "stored").join(
        pack_rows(changes, "changed"), "key", "full"
    )
    return joined.selectExpr("coalesce(changed, stored) AS current").select("current.*")


def filter_by_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], present: bool = True
) -> DataFrame:
    """Return target rows with a key in ``changes``, or those without if ``present`` is false."""
    how = "left_semi" if present else "left_anti"
    return join_null_safe(target, changes.select(*keys), keys, how)


def merge_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``increments`` to ``totals`` by key, preserving column types."""
    sums = [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in increments.dtypes
        if name not in keys
    ]
    return totals.unionByName(increments).groupBy(*keys).agg(*sums)


def negate_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Negate all non-key columns, producing increments that retract ``totals``."""
    return totals.withColumns(
        {name: -F.col(name) for name in totals.columns if name not in keys}
    )
