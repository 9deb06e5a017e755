"""Cleaned flights dataset: zstd-compressed Parquet partitioned by flight date."""

from pyspark.sql import DataFrame

from aerostrata.session import default_conf
from aerostrata.sources.datasets import VersionedFolder, append_once

DAY_COLUMN = "dt_referencia"

# Even small files have write overhead, so avoid coalescing all small partitions into one task.
_SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def write_daily_partitions(
    cleaned_df: DataFrame, folder: VersionedFolder, batch: str | None = None
) -> str:
    """Write ``cleaned_df`` as a new version and return its path. Idempotent per ``batch``."""
    with default_conf(cleaned_df.sparkSession, _SMALL_PARTITION_CONF):
        return folder.write(_rebalance_by_day(cleaned_df), [DAY_COLUMN], batch)


def append_daily_partitions(cleaned_df: DataFrame, path: str, batch: str) -> None:
    """Idempotently append a batch of cleaned rows to daily partitions without rewriting files."""
    with default_conf(cleaned_df.sparkSession, _SMALL_PARTITION_CONF):
        append_once(_rebalance_by_day(cleaned_df), path, batch, [DAY_COLUMN])


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by date to reduce the number of files per day and split skewed partitions."""
    return df.hint("rebalance", DAY_COLUMN)
