"""Data dictionary with the description, checks and null count of each published column."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from aerostrata.functions.sql_text import literal, quoted
from aerostrata.jobs.gold import build_marts, read_layers
from aerostrata.jobs.warehouse import Warehouse, create_warehouse_from_silver
from aerostrata.operators.checks import Check
from aerostrata.quality.suite import layer_checks


def build_data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Describe every column of the four layers, scanning each layer once.

    Types and descriptions come from the catalog, so they match what SQL users see.
    """
    layers = read_layers(warehouse)
    layer_dfs = []
    for layer, checks in layer_checks(layers["staging"]).items():
        fields = enumerate(layers[layer].schema, start=1)
        entries = ", ".join(
            _column_entry_sql(position, field, checks) for position, field in fields
        )
        column_stats = layers[layer].selectExpr(f"array({entries}) AS entries")
        layer_dfs.append(
            column_stats.selectExpr(f"{literal(layer)} AS layer", "inline(entries)")
        )
    return reduce(DataFrame.unionByName, layer_dfs)


def _column_entry_sql(position: int, field: StructField, checks: list[Check]) -> str:
    check_names = ", ".join(check.name for check in checks if field.name in check.reads)
    return f"""struct(
        {position} AS position,
        {literal(field.name)} AS column_name,
        {literal(field.dataType.simpleString())} AS data_type,
        string({literal(field.metadata.get("comment"))}) AS description,
        string({literal(check_names or None)}) AS checks,
        count(*) AS total_rows,
        count(*) - count({quoted(field.name)}) AS null_rows
    )"""


def layer_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the layers from the silver records and return their data dictionary."""
    warehouse = create_warehouse_from_silver(spark, data_dir)
    build_marts(warehouse)
    return build_data_dictionary(warehouse)
