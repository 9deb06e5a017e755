"""Tests for mixing sources according to their curriculum schedules."""

import math
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from aerostrata.llm.curriculum import (
    schedule_documents,
    assign_schedules_round_robin,
    build_training_order,
)
from aerostrata.llm.queries import curriculum_mix
from aerostrata.session import session_settings
from tests.comparison import explain_plan
from tests.llm.texts import WORD, collect_by_id
from tests.records import table, values


def place(spark, doc_sizes, schedules, **options):
    rows = [(doc_id, *row) for doc_id, row in enumerate(doc_sizes)]
    return schedule_documents(
        table(spark, "doc_id long, source string, tokens int", rows),
        table(spark, "source string, schedule array<double>", schedules.items()),
        F.col("tokens"),
        **options,
    )


def test_targets_and_sampled_sizes_match_bisection(spark, corpus, corpus_dir):
    rows_by_id = collect_by_id(curriculum_mix(spark, corpus_dir))
    rows_by_source = defaultdict(list)
    for row in corpus:
        assert rows_by_id[row["doc_id"]].size == len(WORD.findall(row["text"] or ""))
        rows_by_source[row["source"]].append(rows_by_id[row["doc_id"]])
    weights = dict(
        zip(
            sorted(rows_by_source, key=lambda name: (name is None, name)),
            cycle([5, 2, 1]),
        )
    )
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    low, high = 0, 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(2 * size, scale * weights[source])
            for source, size in sizes.items()
        }
        is_under_budget = sum(targets.values()) < 1.5 * sum(sizes.values())
        low, high = (scale, high) if is_under_budget else (low, scale)

    for source, rows in rows_by_source.items():
        assert all(row.source_size == sizes[source] for row in rows)
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        deviation = sum(row.taken for row in rows) - targets[source]
        assert abs(deviation) <= max(row.size for row in rows) / 2 + 1e-6
    with session_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert collect_by_id(curriculum_mix(spark, corpus_dir)) == rows_by_id


def test_positions_follow_inverse_cdf_of_schedule(spark):
    doc_sizes = [("rising", 1), ("flat", 1), ("late", 1)] * 4
    schedules = {"rising": [0, 2], "flat": [1, 1], "late": [0, 0, 4]}
    order = values(
        build_training_order(place(spark, doc_sizes, schedules, budget_share=1))
    )
    quantiles = [1 / 8, 3 / 8, 5 / 8, 7 / 8]
    expected = {
        "flat": quantiles,
        "rising": [math.sqrt(quantile) for quantile in quantiles],
        "late": [(1 + math.sqrt(quantile)) / 2 for quantile in quantiles],
    }
    assert [pos for _, pos in order] == sorted(pos for _, pos in order)
    for source, positions in expected.items():
        assert [pos for row, pos in order if row.source == source] == pytest.approx(
            positions
        )


def test_excess_budget_of_capped_source_is_redistributed_by_weight(spark):
    doc_sizes = [
        ("small", 10),
        ("a", 95),
        (None, 95),
        ("blank", None),
        ("unplanned", 0),
    ]
    schedules = {"small": [9, 9], "a": [3, 3], None: [2, 2], "blank": [5, 5]}
    targets = dict(
        values(place(spark, doc_sizes, schedules), "document.source", "target")
    )
    assert targets == {"small": 20, "a": 168, None: 112, "blank": 0, "unplanned": 0}


def test_budget_above_caps_uses_max_epochs_and_skips_empty_documents(spark):
    doc_sizes = [("a", 3), ("a", 0), ("unplanned", 5)]
    scheduled_df = place(spark, doc_sizes, {"a": [1, 1]}, budget_share=9, max_epochs=3)
    assert sorted(values(scheduled_df.selectExpr("size", "size(positions)"))) == [
        (0, 0),
        (3, 3),
        (5, 0),
    ]


def test_skewed_source_is_balanced_across_partitions(spark):
    scheduled_df = place(spark, [("hot", 1)] * 4_000, {"hot": [1, 1]})
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        counts_df = scheduled_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.size("positions")).alias("n")
        )
        partition_counts = values(counts_df, "n")
    assert sum(partition_counts) == 6_000 and max(partition_counts) < 1_500


def test_scheduling_shuffles_documents_once(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = explain_plan(place(spark, [("a", 1)], {"a": [1, 1]}))
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]


def test_assigns_schedules_round_robin_to_many_sources(spark):
    names = [*sorted(f"{prefix}{n}" for prefix in "Zaé🛫" for n in range(50)), None]
    sources_df = table(spark, "source string", [(name,) for name in names * 2])
    assignments = dict(
        values(assign_schedules_round_robin(sources_df, [(1, 1), (2, 2), (3, 0, 3)]))
    )
    assert assignments == dict(zip(names, cycle([[1, 1], [2, 2], [3, 0, 3]])))
