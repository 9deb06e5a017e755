"""Community detection on weighted, undirected graphs.

A graph is a table of ``src, dst, weight`` edges with positive weights, each listed in both
directions, so a self-loop stores twice its weight. Both algorithms use graph contraction. In each
pass, every node selects the neighbour with the highest modularity gain, nodes that meet the merge
condition merge into that neighbour, and edge weights are summed over the merged nodes.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import lookup_join
from aerostrata.session import run_concurrently, limit_shuffle_partitions
from aerostrata.sources.scratch import materialize

_MERGE_CONDITION = "gain > 0 AND is_smaller"
# Local moving stops after _IDLE_TURNS consecutive iterations with modularity gain < _LEAST_GAIN.
_IDLE_TURNS, _LEAST_GAIN = 2, 1e-3


class Grouping(NamedTuple):
    """A mapping of ``node`` to ``group`` (the id of one member), and the edges between groups."""

    members: DataFrame
    edges: DataFrame


def find_modularity_communities(edges: DataFrame) -> Grouping:
    """Merge nodes until no two groups are more strongly connected than their degrees predict.

    Lower-degree nodes merge into higher-degree ones, so a hub absorbs all its spokes in one pass.
    Merging cannot undo an early assignment, so a local moving phase then reassigns individual
    nodes while modularity improves, and the resulting groups are merged once more.
    """
    with limit_shuffle_partitions(edges):
        refined = _move_nodes(edges, _contract(edges, _MERGE_CONDITION))
    merged = _contract(refined.edges, _MERGE_CONDITION)
    members = _relabel(refined.members, "group", merged.members).select("node", "group")
    return Grouping(members, merged.edges)


def find_self_contained_groups(edges: DataFrame) -> Grouping:
    """Merge nodes until each group's internal edge weight exceeds its external edge weight.

    Groups that are not yet self-contained merge with each other first. A group with no such
    neighbour left prefers one that remains self-contained after the merge.
    """
    dst_needs_merge = "3 * dst_internal <= dst_degree"
    merged_is_contained = "3 * (internal + dst_internal + weight) > degree + dst_degree"
    return _contract(
        edges,
        "internal <= external",
        prefer=f"{dst_needs_merge}, {merged_is_contained}",
    )


def node_weights(edges: DataFrame) -> DataFrame:
    """Return the ``internal`` (self-loop) and ``external`` edge weight of each ``node``."""
    return edges.groupBy(F.col("src").alias("node")).agg(
        F.expr("sum(IF(src = dst, weight, 0)) div 2 AS internal"),
        F.expr("sum(IF(src = dst, 0, weight)) AS external"),
    )


def _move_nodes(edges: DataFrame, grouping: Grouping) -> Grouping:
    """Reassign half the nodes per iteration, keeping only iterations that improve modularity."""
    (total_weight,) = edges.select(F.sum("weight")).first()
    degrees = materialize(
        edges.groupBy("src").agg(F.expr("double(sum(weight)) AS degree"))
    )
    best_modularity = _modularity(grouping.edges, total_weight)
    stalled_iterations = 0
    for iteration in count():
        members = materialize(
            _assign_best_groups(edges, degrees, grouping, total_weight, iteration)
        )
        relabelled = _relabel(_relabel(edges, "src", members), "dst", members)
        group_edges = materialize(
            relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        modularity = _modularity(group_edges, total_weight)
        stalled_iterations = (
            stalled_iterations + 1 if modularity < best_modularity + _LEAST_GAIN else 0
        )
        if modularity > best_modularity:
            best_modularity = modularity
            grouping = Grouping(members, group_edges)
        if stalled_iterations == _IDLE_TURNS:
            # Relabel the groups, since the node used as a group's id may have moved out of it.
            return _merge(
                grouping, grouping.members.groupBy("group").agg(F.min("node"))
            )


def _assign_best_groups(
    edges: DataFrame,
    degrees: DataFrame,
    grouping: Grouping,
    total_weight: int | None,
    iteration: int,
) -> DataFrame:
    """Return ``node, group`` after moving this iteration's nodes. Ties keep the current group."""
    current_groups = grouping.members.toDF("src", "home")
    active_edges = edges.filter(
        f"src != dst AND pmod(xxhash64(src, {iteration // 2}), 2) = {iteration % 2}"
    )
    no_op_moves = current_groups.selectExpr("src", "home AS dst", "0 AS weight")
    moves = _relabel(active_edges, "dst", grouping.members).unionByName(no_op_moves)
    group_degrees = grouping.edges.groupBy("dst").agg(F.sum("weight").alias("size"))
    candidates = moves.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    candidates = (
        lookup_join(candidates, group_degrees, ["dst"])
        .join(degrees, "src")
        .join(current_groups, "src")
    )
    gain = F.col("weight") - F.expr(
        "degree * (size - IF(dst = home, degree, 0))"
    ) / F.lit(total_weight)
    best_group = F.max(F.struct(gain, F.col("dst") == F.col("home"), "dst"))["dst"]
    return candidates.groupBy(F.col("src").alias("node")).agg(best_group.alias("group"))


def _modularity(group_edges: DataFrame, total_weight: int | None) -> float:
    internal_share = 2 * F.col("internal") / F.lit(total_weight)
    degree_share = internal_share + F.col("external") / F.lit(total_weight)
    return (
        node_weights(group_edges)
        .select(F.sum(internal_share - degree_share * degree_share))
        .first()[0]
        or 0.0
    )


def _contract(edges: DataFrame, merge_condition: str, prefer: str = "true") -> Grouping:
    (total_weight,) = edges.select(F.sum("weight")).first()
    members = edges.selectExpr("src AS node", "src AS group").distinct()
    with limit_shuffle_partitions(edges):
        while True:
            candidates = _best_neighbors(edges, total_weight, prefer)
            proposals = materialize(
                candidates.filter(merge_condition).select("src", "dst")
            )
            if proposals.isEmpty():
                return Grouping(members, edges)
            members, edges = _merge(
                Grouping(members, edges), _accepted_merges(proposals)
            )


def _merge(grouping: Grouping, mapping: DataFrame) -> Grouping:
    """Merge each ``src`` group in ``mapping`` into its ``dst`` group."""
    members = _relabel(grouping.members, "group", mapping).select("node", "group")
    relabelled = _relabel(_relabel(grouping.edges, "src", mapping), "dst", mapping)
    edges = relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    writes = (partial(materialize, df) for df in (members, edges))
    return Grouping(*run_concurrently(mapping.sparkSession, *writes))


def _best_neighbors(
    edges: DataFrame, total_weight: int | None, prefer: str
) -> DataFrame:
    """Return the best ``dst`` per ``src`` and its ``gain`` (actual minus expected edge weight).

    Neighbours that meet the ``prefer`` conditions rank first. Ties are broken by hash: breaking
    them by id would make all proposals along a chain point the same way and block each other.
    """
    nodes = node_weights(edges).withColumn(
        "degree", F.expr("double(2 * internal + external)")
    )
    dst_nodes = nodes.selectExpr(
        "node AS dst", "degree AS dst_degree", "internal AS dst_internal"
    )
    candidates = (
        edges.filter("src != dst")
        .join(nodes.withColumnRenamed("node", "src"), "src")
        .join(dst_nodes, "dst")
        .withColumn(
            "gain",
            F.col("weight") - F.expr("degree * dst_degree") / F.lit(total_weight),
        )
    )
    best = candidates.groupBy("src", "degree", "internal", "external").agg(
        F.expr(
            f"max(struct({prefer}, gain, xxhash64(dst) AS lot, dst, dst_degree)) AS pick"
        )
    )
    is_smaller = "IF(degree = pick.dst_degree, xxhash64(src) < pick.lot, degree < pick.dst_degree)"
    return best.selectExpr(
        "src",
        "internal",
        "external",
        "pick.dst",
        "pick.gain",
        f"{is_smaller} AS is_smaller",
    )


def _accepted_merges(proposals: DataFrame) -> DataFrame:
    """Accept proposals whose target is not moving. Mutual proposals merge into the lower id."""
    target_proposals = proposals.selectExpr("src AS dst", "dst AS onward")
    joined = proposals.join(target_proposals, "dst", "left")
    return joined.filter("onward IS NULL OR (onward = src AND dst < src)").select(
        "src", "dst"
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    labelled = df.join(mapping.toDF(column, "host"), column, "left")
    return labelled.withColumn(column, F.coalesce("host", column)).drop("host")
