"""Null-safe joins and skew-resistant lookup joins."""

import math
import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from aerostrata.functions.sql_text import quoted
from aerostrata.operators.sketches import frequent_values

# Minimum share of rows for a key to count as hot. This allows at most 500 hot keys.
_HOT_KEY_MIN_SHARE = 0.002
# Salt buckets are this many times smaller than a partition, so they distribute evenly.
_SALT_BUCKETS_PER_PARTITION = 16
_SALT_COLUMN = "lookup_salt"


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"{key}_right" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup table's size is
    measured first, so it should be cheap to read twice. It is broadcast if it fits within
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled, with the hot keys
    of ``df`` salted and their lookup rows replicated to every salt bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    join = join_null_safe if null_safe else _join
    if fits_broadcast(lookup):
        return join(df, F.broadcast(lookup), keys, how)

    num_buckets = _salt_buckets_per_key(df, keys)
    # Salt by input partition id: unlike a random number, it is stable across task retries.
    salted_df = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_buckets)
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join(salted_df, salted_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a table, and tell whether it is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return measure_size_bytes(df) <= _broadcast_limit(df.sparkSession)


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate uncompressed size: eight bytes per value, plus variable-length values as text."""
    row_bytes = sum(_value_bytes(F.struct("*"), df.schema), F.lit(0).cast("bigint"))
    return df.select(F.sum(row_bytes)).first()[0] or 0


def _salt_buckets_per_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Detect hot keys with a sketch and return an expression for each key's salt bucket count."""
    # Cast to string so an int key on one side hashes the same as a bigint key on the other.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    hot_keys = frequent_values(df, key_hash, _HOT_KEY_MIN_SHARE).collect()
    if not hot_keys:
        return F.lit(1)
    total_buckets = _SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashes = [key.item for key in hot_keys]
    bucket_counts = [math.ceil(key.share * total_buckets) for key in hot_keys]
    buckets_by_hash = F.map_from_arrays(F.lit(hashes), F.lit(bucket_counts))
    return F.when(key_hash.isin(hashes), buckets_by_hash[key_hash]).otherwise(1)


def _value_bytes(row: Column, schema: StructType) -> Iterator[Column | int]:
    yield 8 * len(schema)
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _value_bytes(row[field.name], field.dataType)
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            yield F.coalesce(F.octet_length(row[field.name].cast("string")), F.lit(0))


def _broadcast_limit(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(right, list(keys), how)
