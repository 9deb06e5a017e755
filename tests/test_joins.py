"""Tests comparing lookups, merges and set overlaps with plain Python or a standard join."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from aerostrata.operators.joins import measure_size_bytes, join_null_safe, lookup_join
from aerostrata.operators.merging import merge_totals, negate_totals, upsert
from aerostrata.operators.overlap import set_overlaps
from aerostrata.operators.quantiles import exact_percentiles
from aerostrata.session import session_settings
from tests.comparison import assert_rows, explain_plan
from tests.records import table, values

_NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a hot join key in a third of the rows and a null in another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN int(id) END AS key"
    return spark.range(6_000, numPartitions=24).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    keys = [None, 7, *range(100, 3_000)]
    return table(
        spark, "key bigint, name string", [(key, f"name {key}") for key in keys]
    )


@pytest.mark.parametrize("settings", [{}, _NO_BROADCAST], ids=["broadcast", "salted"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, names, how, settings):
    standard_df = skewed.join(names, "key", how)
    null_safe_df = join_null_safe(skewed, names, ["key"], how)
    with session_settings(spark, settings):
        assert_rows(lookup_join(skewed, names, ["key"], how), values(standard_df))
        assert_rows(
            lookup_join(skewed, names, ["key"], how, null_safe=True),
            values(null_safe_df),
        )


def test_lookup_join_distributes_hot_keys_across_partitions(spark, skewed, names):
    with session_settings(
        spark, {**_NO_BROADCAST, "spark.sql.adaptive.enabled": False}
    ):
        joined_df = lookup_join(skewed, names, ["key"], "left")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < 2_000


def test_lookup_join_broadcasts_only_when_measured_size_is_within_threshold(
    spark, skewed, names
):
    size_bytes = measure_size_bytes(names)
    cases = {f"{size_bytes}b": True, size_bytes - 1: False, "1m": True, "1KB": False}
    for threshold, is_broadcast in cases.items():
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert (
                "salt" not in explain_plan(lookup_join(skewed, names, ["key"]))
            ) == is_broadcast


def test_lookup_join_handles_empty_inputs(spark, skewed, names):
    with session_settings(spark, _NO_BROADCAST):
        assert lookup_join(skewed.filter("id < 0"), names, ["key"]).isEmpty()
        assert (
            lookup_join(skewed, names.limit(0), ["key"], "left_anti").count() == 6_000
        )


def test_measure_size_bytes_includes_strings_nested_in_structs(spark):
    df = table(spark, "n int, s struct<t: string>", [(1, {"t": "ação"}), (2, None)])
    assert measure_size_bytes(df) == 2 * 3 * 8 + len("ação".encode())


def test_upsert_matches_null_keys_and_overwrites_with_nulls(spark):
    target_df = table(spark, "key int, x int", [(None, 1), (1, 1), (2, 2)])
    updates_df = table(spark, "key int, x int", [(None, 5), (1, None), (3, 3)])
    assert_rows(
        upsert(target_df, updates_df, ["key"]), [(None, 5), (1, None), (2, 2), (3, 3)]
    )


def test_merging_negated_totals_returns_zero(spark):
    df = table(spark, "key int, n bigint", [(None, 4), (1, 2)])
    assert_rows(
        merge_totals(df, negate_totals(df, ["key"]), ["key"]), [(None, 0), (1, 0)]
    )


def test_exact_percentiles_use_nearest_rank_per_group(spark):
    df = table(
        spark, "g int, x int", [*((1, x) for x in range(1, 21)), (1, None), (2, -3)]
    )
    result_df = exact_percentiles(
        df, ["g"], "x", {"p50": 50, "p95": 95, "p96": 96}, count_as="n"
    )
    assert_rows(result_df, [(1, 20, 10, 19, 20), (2, 1, -3, -3, -3)])


@pytest.mark.parametrize(
    "tile", [(20_000, 512), (25, 4)], ids=["one tile", "many tiles"]
)
def test_set_overlaps_match_python_set_intersections(spark, tile):
    rng = random.Random(5)
    rows = [(group, rng.randrange(12), rng.randrange(40)) for group in [1, None] * 75]
    rows += [(1, set_id, 99) for set_id in range(12)]
    sets_by_group = defaultdict(lambda: defaultdict(set))
    for group, set_id, item in rows:
        sets_by_group[group][set_id].add(item)
    expected = [
        (group, a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for group, sets in sets_by_group.items()
        for a, b in itertools.combinations(sorted(sets), 2)
        if sets[a] & sets[b]
    ]
    members_df = table(spark, "g int, who long, item int", rows)
    assert_rows(set_overlaps(members_df, ["g"], "who", ["item"], *tile), expected)
