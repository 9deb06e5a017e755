"""Exact percentiles without shuffling all of a group's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    count_as: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col`` for each group.

    ``percents`` maps output column names to percentages. Nulls are ignored. Only a histogram is
    sorted, so this suits low-cardinality values such as day counts.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy(value_col)),
            "in_all": F.sum("count").over(window),
        }
    )
    percentiles = [
        F.min(
            F.when(F.expr(f"100 * up_to >= {percent} * in_all"), F.col(value_col))
        ).alias(name)
        for name, percent in percents.items()
    ]
    return cumulative.groupBy(*keys).agg(F.sum("count").alias(count_as), *percentiles)
