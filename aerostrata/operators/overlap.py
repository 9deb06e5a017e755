"""Exact pairwise intersection sizes of many sets."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import join_null_safe
from aerostrata.session import register_module_by_value
from aerostrata.sources.scratch import materialize

register_module_by_value(__name__)


def set_overlaps(
    df: DataFrame,
    group_cols: Sequence[str],
    owner_col: str,
    item_cols: Sequence[str],
    members_per_tile: int = 20_000,
    owners_per_tile: int = 512,
) -> DataFrame:
    """Return ``owner_a, owner_b, shared, size_a, size_b`` per group for owners that share items.

    A self-join would emit every owner pair once per shared item. Instead, the item-by-owner matrix
    is split into tiles of bounded size, which also splits the owners of a very popular item. Each
    tile is multiplied by its transpose to produce one count per overlapping pair.
    """
    members = materialize(
        df.select(*group_cols, F.col(owner_col).alias("owner"), *item_cols).distinct()
    )
    sizes = members.groupBy(*group_cols, "owner").agg(F.count("*").alias("size"))
    group_stats = sizes.groupBy(*group_cols).agg(
        F.expr("sum(size) AS members"), F.expr("count(*) AS owners")
    )
    max_members, max_owners = group_stats.selectExpr(
        "max(members)", "max(owners)"
    ).first()
    item_slices = math.ceil((max_members or 1) / members_per_tile)
    owner_slices = math.ceil((max_owners or 1) / owners_per_tile)

    tiled_members = members.select(
        *group_cols,
        "owner",
        F.to_json(F.struct(*item_cols)).alias("item"),
        F.pmod(F.xxhash64(*item_cols), item_slices).alias("item_slice"),
        F.pmod(F.xxhash64("owner"), owner_slices).alias("own_slice"),
        F.expr(f"explode(sequence(0L, {owner_slices - 1})) AS other_slice"),
    ).withColumn("slices", F.expr("sort_array(array(own_slice, other_slice))"))
    output_template = members.selectExpr(
        *group_cols, "owner AS owner_a", "owner AS owner_b", "0L AS shared"
    )
    tiles = tiled_members.groupBy(*group_cols, "item_slice", "slices")
    partial_counts = tiles.applyInArrow(
        lambda tile: _count_shared(tile, group_cols),
        output_template.schema.toNullable(),
    )

    per_pair = partial_counts.groupBy(*group_cols, "owner_a", "owner_b")
    pairs = per_pair.agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        side_sizes = sizes.withColumnsRenamed(
            {"owner": f"owner_{side}", "size": f"size_{side}"}
        )
        pairs = join_null_safe(pairs, side_sizes, [*group_cols, f"owner_{side}"])
    return pairs


def _count_shared(tile: pa.Table, group_cols: Sequence[str]) -> pa.Table:
    owners, first_row, owner_index = np.unique(
        tile["owner"], return_index=True, return_inverse=True
    )
    items = tile["item"].combine_chunks().dictionary_encode()
    matrix = np.zeros((len(items.dictionary), len(owners)), np.float32)
    matrix[items.indices.to_numpy(), owner_index] = 1
    shared_items = matrix[matrix.sum(axis=1) > 1]
    counts = np.triu(shared_items.T @ shared_items, k=1).astype(np.int64)

    low_slice, high_slice = tile["slices"][0].as_py()
    if low_slice != high_slice:
        # Pairs within a slice are already counted in that slice's diagonal tile.
        owner_slice = tile["own_slice"].to_numpy()[first_row]
        counts[owner_slice[:, None] == owner_slice] = 0
    a, b = np.nonzero(counts)
    keys = {name: pa.repeat(tile[name][0], len(a)) for name in group_cols}
    return pa.table(
        {**keys, "owner_a": owners[a], "owner_b": owners[b], "shared": counts[a, b]}
    )
