"""Bloom filter joins that avoid shuffling a whole large table when few of its rows match.

A bounded-size Bloom filter is broadcast as a table of its non-zero cells. The false positive rate
is about 1% at five million keys and increases beyond that.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.joins import fits_broadcast, join_null_safe, lookup_join

# Maximum number of 64-bit cells in the filter, regardless of the number of keys.
_NUM_FILTER_CELLS = 1 << 20


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows of ``df`` whose ``key`` appears in ``keys_df``, plus a few false positives."""
    return _probe_bloom_filter(df, keys_df, key, "left_semi")


def bloom_filtered_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Perform a null-safe ``left`` or ``left_anti`` join against a materialized ``lookup_df``.

    If ``lookup_df`` is too large to broadcast, ``df`` is scanned twice and only the rows that pass
    the Bloom filter are shuffled.
    """
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), [key], how)
    joined_df = lookup_join(
        apply_bloom_filter(df, lookup_df, key), lookup_df, [key], how, null_safe=True
    )
    return joined_df.unionByName(
        _probe_bloom_filter(df, lookup_df, key, "left_anti"), allowMissingColumns=True
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = f"xxhash64({key})"
    cell = F.expr(f"{key_hash} & {_NUM_FILTER_CELLS - 1}")
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))"
        for n in (32, 40, 48, 56)
    )
    mask = F.expr(" | ".join(bit_exprs))
    bloom_df = keys_df.groupBy(cell.alias("bloom_cell")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    is_set = (cell == bloom_df["bloom_cell"]) & (
        bloom_df["bloom_bits"].bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_df), is_set, how)
