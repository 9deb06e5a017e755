"""Input tables, each stored as ``<name>.parquet`` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

RAW_FLIGHTS = "voos_raw"
SILVER_FLIGHTS = "voos_silver"
DELIVERY_ARCHIVE = "arquivos_csv"


class SchemaError(ValueError):
    """Raised when a required table or column is missing."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise :class:`SchemaError` listing any ``columns`` that are missing from ``df``."""
    actual_columns = set(df.columns)
    missing = [name for name in columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{description} lacks the columns {', '.join(missing)}")
