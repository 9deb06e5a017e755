"""Catalog namespaces and storage locations of the warehouse layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerostrata.schemas import SILVER_COLUMNS
from aerostrata.sources.catalog import Namespace
from aerostrata.sources.scratch import scratch_dir
from aerostrata.sources.tables import (
    SILVER_FLIGHTS,
    read_table,
    require_columns,
    table_path,
)

SILVER_TABLE = "voos"
STAGING_VIEW = "stg_voos"


@dataclass(frozen=True)
class LayerNames:
    """The catalog namespace of each layer; ``None`` means the session's current namespace."""

    silver: str | None = "silver"
    staging: str | None = "staging"
    gold: str | None = "gold"
    dashboard: str | None = "dashboard"


class Warehouse:
    """The four namespaces, with silver files in ``silver_dir`` and the rest in ``output_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        silver_dir: str,
        output_dir: str,
        names: LayerNames = LayerNames(),
    ):
        self.spark = spark
        self.silver = Namespace(spark, names.silver, f"{silver_dir}/tables")
        self.staging = Namespace(spark, names.staging, f"{output_dir}/staging")
        self.gold = Namespace(spark, names.gold, f"{output_dir}/gold")
        self.dashboard = Namespace(spark, names.dashboard, f"{output_dir}/dashboard")

    def read_silver(self) -> DataFrame:
        """Read the silver table, or raise :class:`SchemaError` if it or a column is missing."""
        df = self.silver.read(SILVER_TABLE)
        require_columns(df, SILVER_COLUMNS, self.silver.qualify(SILVER_TABLE))
        return df.selectExpr(*SILVER_COLUMNS)

    def namespaces(self) -> list[Namespace]:
        """Return the namespaces in pipeline order, from silver to dashboard."""
        return [self.silver, self.staging, self.gold, self.dashboard]


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse backed by a new folder in the shared scratch directory."""
    root = scratch_dir(spark, "warehouse")
    return Warehouse(spark, f"{root}/silver", root)


def create_warehouse_from_silver(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the silver data in ``data_dir`` as an external table."""
    warehouse = create_scratch_warehouse(spark)
    schema = read_table(spark, data_dir, SILVER_FLIGHTS).schema
    warehouse.silver.attach(SILVER_TABLE, table_path(data_dir, SILVER_FLIGHTS), schema)
    return warehouse
