"""Global and per-group top-k selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, measure: str, tiebreaker: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by ``measure``; ties sort by ascending tiebreaker, nulls last."""
    return df.orderBy(F.desc(measure), F.asc_nulls_last(tiebreaker)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Apply :func:`top_k` within each group and add a 1-based row number as ``posicao``.

    Spark limits each group to ``k`` rows before the shuffle, so large groups add no shuffle cost.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc(measure), *map(F.asc_nulls_last, tiebreakers)
    )
    return df.withColumn("posicao", F.row_number().over(window)).filter(
        f"posicao <= {k}"
    )


def max_row_per_key(
    df: DataFrame, key: str, order_cols: Sequence[str], count_as: str
) -> DataFrame:
    """Return the maximum row and the row count for each key. Nulls sort lowest.

    ``order_cols`` lists all non-key columns by sort priority. This uses an aggregate rather than a
    window, so the rows of a hot key are reduced map-side.
    """
    max_rows = df.groupBy(key).agg(
        F.expr(f"max(struct({', '.join(order_cols)})) AS greatest"),
        F.count("*").alias(count_as),
    )
    columns = [name if name == key else f"greatest.{name}" for name in df.columns]
    return max_rows.selectExpr(*columns, count_as)
