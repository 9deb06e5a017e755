"""Approximate table statistics from fixed-size sketches.

Each task sketches its own rows. The sketches are merged in two stages, through ``_SKETCH_BUCKETS``
intermediate buckets, so no single task has to merge the sketches of the whole cluster.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.sql_text import literal, quoted

_SKETCH_BUCKETS = 256


def distinct_estimates(df: DataFrame, precision: int = 14) -> DataFrame:
    """Return ``column_name, non_null_rows, distinct_estimate`` for every column.

    A theta sketch keeps the ``2 ** precision`` smallest hashes. It is exact up to that many values,
    has a standard error of 0.8 percent beyond that, and is unaffected by row order or duplicates.
    """
    hashes, agg_exprs, profiles = [], [], []
    for index, column in enumerate(df.columns):
        name = quoted(column)
        # Hash first so the sketch accepts any type, and empty strings, which it would otherwise skip.
        hashes.append(f"IF({name} IS NULL, NULL, xxhash64({name})) AS hash_{index}")
        agg_exprs.append(f"count(hash_{index}) AS rows_{index}")
        agg_exprs.append(
            f"theta_sketch_agg(hash_{index}, {precision}) AS sketch_{index}"
        )
        estimate = (
            f"theta_sketch_estimate(theta_union_agg(sketch_{index}, {precision}))"
        )
        profiles.append(
            f"struct({literal(column)} AS column_name,"
            f" coalesce(sum(rows_{index}), 0) AS non_null_rows, {estimate} AS distinct_estimate)"
        )
    partial_sketches = (
        _with_sketch_bucket(df.selectExpr(*hashes))
        .groupBy("lane")
        .agg(*map(F.expr, agg_exprs))
    )
    merged = partial_sketches.selectExpr(f"array({', '.join(profiles)}) AS profiles")
    return merged.select(F.inline("profiles"))


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return ``item, count, share`` for values in at least ``min_share`` of the non-null rows.

    Counts are approximate, with an error of at most ``min_share / 10`` of the row count.
    """
    num_candidates = math.ceil(1.2 / min_share)
    # The sketch's error is at most 3.5 * row count / max_tracked.
    max_tracked = math.ceil(35 / min_share)
    values = _with_sketch_bucket(
        df.select(value.alias("item")).filter("item IS NOT NULL")
    )
    partial_sketches = values.groupBy("lane").agg(
        F.expr("count(*) AS total"),
        F.expr(f"approx_top_k_accumulate(item, {max_tracked}) AS sketch"),
    )
    # Group by a constant; otherwise a task with no sketches would still attempt a merge and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr("sum(total) AS total"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    ranked = merged.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {num_candidates}))"
    )
    shares = ranked.selectExpr("item", "count", "count / total AS share")
    return shares.filter(F.col("share") >= min_share)


def _with_sketch_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("lane", F.spark_partition_id() % _SKETCH_BUCKETS)
