"""Shortest paths in many directed graphs at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.session import limit_shuffle_partitions
from aerostrata.sources.scratch import materialize


def shortest_path_costs(
    edges: DataFrame,
    starts: DataFrame,
    graph: Sequence[str],
    measures: Sequence[str],
    hops_per_pass: int = 5,
) -> DataFrame:
    """Return the minimum path cost per measure for every ``node`` reachable from a start node.

    ``edges`` has ``src, dst`` and a non-negative cost in each of the ``measures`` columns; each
    measure is minimised independently. ``starts`` has ``node``. Both also have the non-null
    ``graph`` columns, which identify independent graphs.

    Uses Bellman-Ford: one join and one aggregation per hop, until no cost improves. Costs are
    materialized every ``hops_per_pass`` hops to keep the query plan short.
    """
    zeros = [
        F.lit(0).cast(edges.schema[name].dataType).alias(name) for name in measures
    ]
    nodes = starts.select(*graph, "node").union(edges.select(*graph, "dst")).distinct()
    # Zero-cost self-loops carry each node's cost forward, so each hop reads the costs only once.
    self_loops = nodes.select(*graph, "node", F.col("node").alias("dst"), *zeros)
    non_loop_edges = edges.filter("src != dst").select(*graph, "src", "dst", *measures)
    transitions = materialize(
        self_loops.union(non_loop_edges).withColumnsRenamed(
            {m: f"{m}_step" for m in measures}
        )
    )

    costs = starts.select(*graph, "node", *zeros, F.lit(True).alias("improved"))
    with limit_shuffle_partitions(transitions):
        while True:
            for _ in range(hops_per_pass):
                costs = _relax_edges(costs, transitions, graph, measures)
            costs = materialize(costs)
            if costs.filter("improved").isEmpty():
                return costs.drop("improved")


def _relax_edges(
    costs: DataFrame,
    transitions: DataFrame,
    graph: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Relax the outgoing edges of nodes that just improved, keeping each node's minimum costs."""
    candidates = costs.join(transitions, [*graph, "node"]).filter(
        "improved OR node = dst"
    )
    min_costs = {name: f"min({name} + {name}_step)" for name in measures}
    improved = " OR ".join(
        f"{cost_sql} IS DISTINCT FROM min({name}) FILTER (WHERE node = dst)"
        for name, cost_sql in min_costs.items()
    )
    cost_exprs = [
        F.expr(f"{cost_sql} AS {name}") for name, cost_sql in min_costs.items()
    ]
    new_costs = candidates.groupBy(*graph, "dst").agg(
        *cost_exprs, F.expr(f"{improved} AS improved")
    )
    return new_costs.withColumnRenamed("dst", "node")
