"""Mix sources with weights that vary over training, using only DataFrame operations.

A source's schedule is a piecewise linear function, given as weights at evenly spaced times from 0
(the start of training) to 1. Its total integral determines how much of the source is sampled, and
its integral up to a given time is the cumulative demand at that time. Inverting the cumulative
demand gives each document its position in training.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.llm.frames import get_shuffle_partitions, store
from aerostrata.llm.words import WORD_PATTERN
from aerostrata.operators.joins import join_null_safe

# Split each source into this many hash buckets (lanes) per shuffle partition to avoid skew.
_LANES_PER_PARTITION = 8


def word_count() -> Column:
    """Count the words in the ``text`` column, returning 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Return ``source, schedule``, assigned round-robin in code point order with nulls last."""
    sources_df = documents.select("source").distinct()
    order = F.col("source").asc_nulls_last()
    ranged_df = store(
        sources_df.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    # The counts and offsets have only one row per shuffle partition.
    counts_df = ranged_df.groupBy("part").count()
    offsets_df = counts_df.select(
        "part", _exclusive_running_sum("count", Window.orderBy("part")).alias("before")
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule = choices[(rank % len(schedules)).cast("int")]
    return ranged_df.join(F.broadcast(offsets_df), "part").select(
        "source", schedule.alias("schedule")
    )


def schedule_documents(
    documents: DataFrame,
    schedules_df: DataFrame,
    size: Column | None = None,
    budget_share: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which training positions, each document is sampled.

    ``schedules_df`` has one ``source, schedule`` row per source; a schedule is an array of two or
    more non-negative weights. The overall budget is ``budget_share`` times the total ``size``,
    which defaults to word count. Each source is capped at ``max_epochs`` times its own size, and
    any excess is redistributed to the other sources by weight.

    Returns one row per input row: the original row as the ``document`` struct, its ``size``, its
    source's ``source_size`` and ``target``, and its training ``positions`` between 0 and 1. Each
    source is cycled through in a deterministic pseudo-random order, and a document is sampled if
    its midpoint falls within the target, so each source is within half a document of its target.

    A null source is treated as a regular source. Documents of size 0 (such as null texts) and
    sources without a schedule are never sampled. Duplicate rows and rows with a null id count as
    separate documents.
    """
    size = word_count() if size is None else F.coalesce(size, F.lit(0)).cast("long")
    bucket_bits = (
        _LANES_PER_PARTITION * get_shuffle_partitions(documents)
    ).bit_length()
    doc_hash = F.xxhash64(F.lit(seed), "document.doc_id", "size")
    # Buckets are contiguous hash ranges, so the bucket count does not affect the result.
    bucket = F.struct(
        "document.source", F.shiftright(doc_hash, 64 - bucket_bits).alias("number")
    )
    df = documents.select(F.struct("*").alias("document"), size.alias("size"))
    df = df.withColumn("lane", bucket)

    buckets_df = store(df.groupBy("lane").agg(F.sum("size").alias("lane_size")))
    buckets_df = buckets_df.withColumn("source", F.col("lane.source"))
    sizes_df = buckets_df.groupBy("source").agg(F.sum("lane_size").alias("source_size"))
    sources_df = store(join_null_safe(sizes_df, schedules_df, ["source"], "left"))
    targets_df = _with_targets(sources_df, budget_share, max_epochs)

    bucket_start = _exclusive_running_sum(
        "lane_size", Window.partitionBy("source").orderBy("lane.number")
    )
    buckets_df = join_null_safe(
        buckets_df.withColumn("lane_start", bucket_start), targets_df, ["source"]
    )
    offset_in_bucket = _exclusive_running_sum(
        "size", Window.partitionBy("lane").orderBy(doc_hash)
    )
    midpoint = F.col("lane_start") + offset_in_bucket + F.col("size") / 2
    # Cast the join key to the exact materialized type so the window can reuse the join's shuffle.
    df = df.withColumn("lane", bucket.cast(buckets_df.schema["lane"].dataType))
    joined_df = df.join(buckets_df, "lane").withColumn("middle", midpoint)

    epochs = F.sequence(F.lit(0), F.lit(max_epochs - 1))
    offsets = F.transform(
        epochs, lambda epoch: F.col("middle") + epoch * F.col("source_size")
    )
    sampled = F.filter(
        offsets, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled, lambda offset: _time_at_share(offset / F.col("target"))
    )
    return joined_df.select(
        "document", "size", "source_size", "target", positions.alias("positions")
    )


def build_training_order(scheduled_df: DataFrame) -> DataFrame:
    """Return one ``document, position`` row per sample, globally sorted by position."""
    samples_df = scheduled_df.select(
        "document", F.explode("positions").alias("position")
    )
    return samples_df.orderBy("position", "document.doc_id")


def _with_targets(
    sources_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``areas`` (the schedule's cumulative integral at each knot) and the ``target`` size."""
    schedule = F.coalesce("schedule", F.lit([0.0, 0.0]))
    areas = F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1, F.lit(1)),
        F.lit([0.0]),
        lambda acc, i: F.array_append(
            acc,
            acc[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / (F.size(schedule) - 1),
        ),
    )
    sources_df = sources_df.withColumn("areas", areas)
    weight = F.element_at("areas", -1)
    cap = F.col("source_size").cast("double") * max_epochs

    # Water-filling: raise the allocation per unit of weight until no more sources reach their cap.
    level, n_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        allocated = F.when(is_capped, cap).otherwise(0)
        totals = sources_df.agg(
            F.count_if(is_capped).alias("n_full"),
            F.sum(budget_share * F.col("source_size") - allocated).alias("left"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.n_full == n_capped or not totals.weight:
            return sources_df.withColumn("target", F.least(weight * level, cap))
        level = max(level, totals.left / totals.weight)
        n_capped = totals.n_full


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source's cumulative demand reaches ``share`` (0 < share < 1)."""
    schedule = F.col("schedule")
    areas = F.col("areas")
    n_segments = F.size(schedule) - 1
    target_area = share * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    w0 = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    remainder = (target_area - areas[segment]) * n_segments
    # Solve w0 * t + slope * t**2 / 2 = remainder, using the form that is also valid for slope 0.
    t = (
        2
        * remainder
        / (w0 + F.sqrt(F.greatest(w0 * w0 + 2 * slope * remainder, F.lit(0.0))))
    )
    return (segment + t) / n_segments


def _exclusive_running_sum(column: str, window: Window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - F.col(column)
