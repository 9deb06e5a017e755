"""Time series of staged records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.periods import month_index


def monthly_traffic(staged: DataFrame) -> DataFrame:
    """Sum passengers by carrier and calendar ``month`` index, omitting months with no records."""
    grouped = staged.groupBy("id_empresa", month_index("dt_referencia").alias("month"))
    return grouped.agg(F.sum("passageiros").alias("passageiros"))
