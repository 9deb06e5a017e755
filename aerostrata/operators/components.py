"""Connected components of many undirected graphs at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import lookup_join
from aerostrata.session import limit_shuffle_partitions
from aerostrata.sources.scratch import materialize


def connected_components(
    links: DataFrame, graph_keys: Sequence[str], hops_per_pass: int = 4
) -> DataFrame:
    """Label each ``node`` with its ``component`` (smallest node id) and the component's ``size``.

    ``links`` has integer node ids in ``a, b``. The non-null ``graph_keys`` columns identify
    independent graphs.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each pass labels every node with
    the minimum hash within a few hops, then merges nodes with the same label. This shrinks a
    component by a constant factor, so even a long chain needs few passes. The hash is a
    permutation of the 64-bit integers, so distinct nodes never collide.
    """
    endpoints = links.selectExpr(*graph_keys, "bigint(a) AS a", "bigint(b) AS b")
    directed = endpoints.selectExpr(
        *graph_keys, "stack(4, a, b, b, a, a, a, b, b) AS (node, dst)"
    )
    edges = materialize(directed.distinct())
    label_history = []
    with limit_shuffle_partitions(edges):
        while not (label_history and edges.filter("node != dst").isEmpty()):
            labels = materialize(_propagate_min_hash(edges, graph_keys, hops_per_pass))
            label_history.append(labels)
            for endpoint in ("node", "dst"):
                edges = _relabel(edges, endpoint, labels, graph_keys)
            edges = materialize(edges.distinct())

    # Resolve labels in reverse pass order so the small tables are joined before the large one.
    members = label_history.pop()
    for labels in reversed(label_history):
        members = _relabel(labels, "label", members, graph_keys)
    components = members.groupBy(*graph_keys, "label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(members, materialize(components), [*graph_keys, "label"]).drop(
        "label"
    )


def _propagate_min_hash(
    edges: DataFrame, graph_keys: Sequence[str], hops: int
) -> DataFrame:
    messages = edges.withColumn("label", F.xxhash64("node"))
    for _ in range(hops):
        labels = (
            messages.groupBy(*graph_keys, "dst")
            .min("label")
            .toDF(*graph_keys, "node", "label")
        )
        messages = labels.join(edges, [*graph_keys, "node"])
    return labels


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, graph_keys: Sequence[str]
) -> DataFrame:
    mapping = labels.selectExpr(*graph_keys, f"node AS {column}", "label AS renamed")
    return (
        df.join(mapping, [*graph_keys, column])
        .drop(column)
        .withColumnRenamed("renamed", column)
    )
