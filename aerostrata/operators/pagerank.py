"""Weighted PageRank, iterated to convergence."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.session import limit_shuffle_partitions
from aerostrata.sources.scratch import materialize


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    hops_per_pass: int = 7,
) -> DataFrame:
    """Score each ``node`` of the directed ``src, dst, weight`` edges. Scores sum to 1.

    Solves ``rank = 1 + damping * inflow(rank)`` and normalises the result. Teleportation is
    uniform, so normalising also accounts for dangling nodes (those with no outgoing edges).
    Iteration stops when the relative L1 change from another hop is within ``tolerance``.

    Each hop is one join and one aggregation. Plain iteration would need well over a hundred hops,
    so each pass combines its iterates using reduced rank extrapolation (Sidi, 2008). This collects
    only a fixed number of global sums to the driver.
    """
    transitions = materialize(_build_transitions(materialize(edges), damping))
    ranks = transitions.filter("stays").select(
        "node", F.lit(1 / (1 - damping)).alias("rank_0")
    )
    with limit_shuffle_partitions(transitions):
        residual = math.inf
        while residual > tolerance:
            for hop in range(hops_per_pass):
                ranks = _propagate_ranks(ranks, transitions, hop)
            ranks, residual = _extrapolate(materialize(ranks), hops_per_pass)
    score = F.col("rank_0") / ranks.select(F.sum("rank_0")).scalar()
    return ranks.select("node", score.alias("score"))


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute the ``share`` of its rank that each ``node`` contributes to ``dst``.

    Each node also gets a zero-weight self-loop, flagged by ``stays``. It carries the node's
    previous ranks forward, so each hop reads the ranks only once.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("out_weight"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src AS node",
        "dst",
        f"weight / out_weight * {damping} AS share",
        "false AS stays",
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS node").distinct()
    return transitions.union(nodes.selectExpr("node", "node", "0D", "true"))


def _propagate_ranks(ranks: DataFrame, transitions: DataFrame, hop: int) -> DataFrame:
    prev_ranks = [
        f"sum(rank_{n}) FILTER (WHERE stays) AS rank_{n}" for n in range(hop + 1)
    ]
    next_rank = f"1 + sum(rank_{hop} * share) AS rank_{hop + 1}"
    contributions = ranks.join(transitions, "node").groupBy("dst")
    return contributions.agg(*map(F.expr, [*prev_ranks, next_rank])).withColumnRenamed(
        "dst", "node"
    )


def _extrapolate(history: DataFrame, hops: int) -> tuple[DataFrame, float]:
    """Return the best rank estimate from a pass's iterates, and its relative L1 residual."""
    rank_cols = [f"rank_{hop + 1}" for hop in range(hops)]
    deltas = [f"(rank_{hop + 1} - rank_{hop})" for hop in range(hops)]
    weights = _min_residual_weights(history, deltas)
    extrapolated_residual, last_residual = history.selectExpr(
        f"coalesce(sum(abs({_weighted_sum_sql(weights, deltas)})) / sum({rank_cols[-1]}), 0)",
        f"coalesce(sum(abs({deltas[-1]})) / sum({rank_cols[-1]}), 0)",
    ).first()
    # Fall back to the last iterate so a pass never does worse than plain iteration.
    rank_sql = (
        _weighted_sum_sql(weights, rank_cols)
        if extrapolated_residual < last_residual
        else rank_cols[-1]
    )
    return history.selectExpr("node", f"{rank_sql} AS rank_0"), min(
        last_residual, extrapolated_residual
    )


def _min_residual_weights(history: DataFrame, deltas: Sequence[str]) -> list[float]:
    """Find weights that sum to 1 and minimise the L2 norm of the weighted sum of ``deltas``."""
    upper = np.triu_indices(len(deltas))
    products = [f"coalesce(sum({deltas[i]} * {deltas[j]}), 0)" for i, j in zip(*upper)]
    gram = np.zeros((len(deltas), len(deltas)))
    gram[upper] = gram.T[upper] = history.selectExpr(*products).first()
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return [0.0] * (len(deltas) - 1) + [1.0]
    # The deltas are nearly collinear; a small ridge term keeps the system non-singular.
    cosines = gram / np.outer(norms, norms) + 1e-14 * np.eye(len(deltas))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return (weights / weights.sum()).tolist()


def _weighted_sum_sql(weights: Sequence[float], terms: Sequence[str]) -> str:
    return " + ".join(f"{weight!r}D * {term}" for weight, term in zip(weights, terms))
