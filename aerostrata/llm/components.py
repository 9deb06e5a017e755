"""Connected components for graphs made of star subgraphs, whose hubs may have any degree."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.llm.frames import store
from aerostrata.operators.joins import lookup_join


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``doc_id, component`` for every node except the smallest in each component.

    ``edges_df`` must be materialized and satisfy ``a < b``. Each pass links every node to its
    smallest neighbour and contracts each resulting tree to its root. This resolves a star in one
    pass and at least halves the node count every two passes.
    """
    roots_df = _find_roots(
        store(edges_df.groupBy("b").agg(F.min("a")).toDF("doc_id", "component"))
    )
    cross_edges_df = _relabel(
        store(_relabel(edges_df, "a", roots_df)), "b", roots_df
    ).filter("a != b")
    contracted_df = store(
        cross_edges_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    )
    if contracted_df.isEmpty():
        return roots_df
    merged_df = find_connected_components(contracted_df)
    return store(merged_df.unionByName(_relabel(roots_df, "component", merged_df)))


def _find_roots(parents_df: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, halving the tree depth per iteration."""
    while True:
        previous_df = parents_df.withColumn("before", F.col("component"))
        parents_df = store(_relabel(previous_df, "component", parents_df))
        if parents_df.filter("component != before").isEmpty():
            return parents_df.select("doc_id", "component")


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    mapping_df = labels_df.selectExpr(f"doc_id AS {column}", "component AS renamed")
    joined_df = lookup_join(df, mapping_df, [column], "left")
    return joined_df.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
