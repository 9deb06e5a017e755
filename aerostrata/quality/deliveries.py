"""Pre-load validation of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.sql_text import literal
from aerostrata.plans.cleaning import HAS_BAD_VALUE, is_bad_value
from aerostrata.schemas import NUMERIC_TYPES, RAW_COLUMNS
from aerostrata.sources.deliveries import archive_chunks, split_records
from aerostrata.sources.landing import FILE_NAME
from aerostrata.sources.tables import DELIVERY_ARCHIVE, read_table


def validate_files(chunks_df: DataFrame) -> DataFrame:
    """Validate each file's header, count invalid records and flag if a strict load accepts it."""
    expected_header = f"array({', '.join(map(literal, RAW_COLUMNS))})"
    header_status = f"""CASE
        WHEN header IS NULL THEN 'missing'
        WHEN header = {expected_header} THEN 'ok'
        WHEN sort_array(header) = sort_array({expected_header}) THEN 'reordered'
        ELSE 'different'
    END"""
    with_status_df = chunks_df.withColumn("header_status", F.expr(header_status))
    records_df = split_records(with_status_df, list(NUMERIC_TYPES), keep_empty=True)
    file_stats_df = records_df.groupBy(FILE_NAME, "header_status").agg(
        F.expr("count(ragged) AS records"),
        F.expr("count_if(ragged) AS ragged_records"),
        F.expr(f"sum(IF(NOT ragged AND {HAS_BAD_VALUE}, 1, 0)) AS bad_records"),
    )
    is_loadable = "header_status = 'ok' AND ragged_records = 0 AND bad_records = 0"
    return file_stats_df.withColumn("loadable", F.expr(is_loadable))


def count_bad_values(chunks_df: DataFrame) -> DataFrame:
    """Count records and files for each value that cannot be cast to its column's numeric type."""
    records_df = split_records(chunks_df, list(NUMERIC_TYPES)).filter("NOT ragged")
    invalid_df = records_df.selectExpr(
        FILE_NAME,
        *(
            f"IF({is_bad_value(name)}, {name}, NULL) AS {name}"
            for name in NUMERIC_TYPES
        ),
    )
    values_df = invalid_df.unpivot(FILE_NAME, None, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    file_counts_df = values_df.groupBy("column_name", "value", FILE_NAME).count()
    return file_counts_df.groupBy("column_name", "value").agg(
        F.expr("sum(count) AS n_records"),
        F.expr("count(*) AS n_files"),
        F.expr(f"min({FILE_NAME}) AS first_file"),
    )


def csv_file_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived file for header mismatches, ragged rows and values that fail a load."""
    return validate_files(archive_chunks(read_table(spark, data_dir, DELIVERY_ARCHIVE)))


def csv_bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid numeric values in the archive by column, with record and file counts."""
    return count_bad_values(
        archive_chunks(read_table(spark, data_dir, DELIVERY_ARCHIVE))
    )
