"""Audit of the precision lost by downcasting measures to narrower floating-point types.

Downcasting can reduce the size of flight data. The audit shows which columns are safe to downcast,
and explains why totals from a store that uses narrower types differ from those computed here.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.plans.cleaning import clean_flights
from aerostrata.sources.tables import RAW_FLIGHTS, read_table

# The IEEE 754 half-precision format.
_HALF_FRACTION_BITS = 10
_HALF_MIN_EXPONENT = -14
_HALF_MAX_VALUE = 65_504


def half_precision(value: Column) -> Column:
    """Round to the nearest float16 value, with ties to even. Return null on overflow."""
    exponent = F.greatest(F.floor(F.log2(F.abs(value))), F.lit(_HALF_MIN_EXPONENT))
    spacing = F.pow(2, exponent - _HALF_FRACTION_BITS)
    rounded = F.rint(value / spacing) * spacing
    return F.when(F.abs(rounded) <= _HALF_MAX_VALUE, rounded)


def precision_losses(df: DataFrame) -> DataFrame:
    """Count values per double column that change in float32, or change or overflow in float16.

    ``half_max_error`` and ``half_total_error`` are the maximum and total absolute error of the
    values that do not overflow float16. Columns with no non-null values are omitted.
    """
    measures = [name for name, data_type in df.dtypes if data_type == "double"]
    values_df = df.unpivot([], measures, "column_name", "value")
    rounded_df = values_df.withColumn("half", half_precision(F.col("value")))
    losses_df = rounded_df.groupBy("column_name").agg(
        F.expr("count(value) AS n_values"),
        F.expr("count_if(double(float(value)) != value) AS single_changed"),
        F.expr("count_if(half != value) AS half_changed"),
        F.expr("count(value) - count(half) AS half_overflows"),
        F.expr("max(abs(half - value)) AS half_max_error"),
        F.expr("sum(abs(half - value)) AS half_total_error"),
    )
    return losses_df.filter("n_values > 0")


def float_precision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report float32 and float16 precision loss for each measure in the cleaned raw records."""
    return precision_losses(clean_flights(read_table(spark, data_dir, RAW_FLIGHTS)))
