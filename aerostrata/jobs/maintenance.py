"""Daily dataset maintenance: appending late-arriving records and compacting small files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.hashing import checksum
from aerostrata.jobs.processing import process_raw_flights
from aerostrata.operators.joins import lookup_join
from aerostrata.plans.cleaning import clean_flights
from aerostrata.sources.daily import (
    DAY_COLUMN,
    append_daily_partitions,
    write_daily_partitions,
)
from aerostrata.sources.datasets import VersionedFolder, read_dataset
from aerostrata.sources.scratch import materialize, scratch_dir
from aerostrata.sources.tables import RAW_FLIGHTS, read_table

MONTH = "month_start"


class CompactionError(RuntimeError):
    """The compacted output does not contain the same rows as the daily dataset."""


def compact_by_month(
    daily: DataFrame, output_folder: VersionedFolder, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Compact a daily dataset into monthly partitions and verify row counts and checksums.

    Output that fails verification never becomes the current version. Returns
    ``days, registros, carga_kg, files`` per month.
    """
    columns = daily.columns
    with_month = daily.withColumn(MONTH, F.trunc(DAY_COLUMN, "month"))
    expected = materialize(
        with_month.groupBy(MONTH).agg(
            F.count("*").alias("registros"), checksum(columns).alias("digest")
        )
    )
    summaries = []

    def verify(path: str) -> None:
        compacted = read_dataset(daily.sparkSession, path, with_month.schema)
        summaries.append(materialize(_summarize_months(compacted, columns)))
        actual = summaries[-1].select(*expected.columns)
        if not actual.exceptAll(expected).union(expected.exceptAll(actual)).isEmpty():
            raise CompactionError(f"{path} differs from the daily dataset")

    output_folder.write(
        _repartition_for_output(with_month, expected, rows_per_file),
        [MONTH],
        verify=verify,
    )
    return summaries[-1].drop("digest")


def _repartition_for_output(
    df: DataFrame, row_counts: DataFrame, rows_per_file: int
) -> DataFrame:
    """Repartition so that each month has one partition per output file.

    Large months are salted with a hash of each row's source file path and row index. This spreads
    even identical rows uniformly and is deterministic across task retries.
    """
    file_counts = row_counts.select(
        MONTH, F.ceil(F.col("registros") / rows_per_file).alias("files")
    )
    num_partitions = file_counts.select(F.sum("files")).first()[0] or 1
    salted = df.withColumn(
        "place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    # A month's partition ids are consecutive, so each of its files is written by a different task.
    partition_id = F.pmod(
        F.hash(MONTH) + F.pmod("place", "files"), num_partitions
    ).cast("int")
    repartitioned = lookup_join(
        salted, file_counts, [MONTH], null_safe=True
    ).repartitionById(num_partitions, partition_id)
    return repartitioned.drop("place", "files")


def _summarize_months(monthly: DataFrame, columns: list[str]) -> DataFrame:
    partial_totals = monthly.groupBy(MONTH, DAY_COLUMN, "_metadata.file_path").agg(
        F.expr("count(*) AS registros"),
        F.expr("sum(kg_carga_paga) AS carga_kg"),
        checksum(columns).alias("digest"),
    )
    return partial_totals.groupBy(MONTH).agg(
        F.expr(f"count(DISTINCT {DAY_COLUMN}) AS days"),
        F.expr("sum(registros) AS registros"),
        F.expr("sum(carga_kg) AS carga_kg"),
        F.expr("count(DISTINCT file_path) AS files"),
        F.expr("sum(digest) AS digest"),
    )


def reconcile_daily_counts(
    before: DataFrame, added: DataFrame, after: DataFrame
) -> DataFrame:
    """Count each day's rows before a late batch, in the batch and after it."""

    def tag_days(df: DataFrame, side: str) -> DataFrame:
        return df.select(DAY_COLUMN, F.lit(side).alias("side"))

    tagged = (
        tag_days(before, "before")
        .union(tag_days(added, "added"))
        .union(tag_days(after, "after"))
    )
    return tagged.groupBy(DAY_COLUMN).agg(
        F.expr("count_if(side = 'before') AS rows_before"),
        F.expr("count_if(side = 'added') AS rows_added"),
        F.expr("count_if(side = 'after') AS rows_after"),
        F.expr("bool_or(side = 'added') AS touched"),
    )


def reload_changed_days(
    spark: SparkSession, data_dir: str, late_cutoff: str = "2025-12-01"
) -> DataFrame:
    """Write on-time records to a daily dataset, then append those delivered since ``late_cutoff``.

    The batch is submitted twice to simulate a retry. Returns a daily row count reconciliation.
    """
    cleaned = clean_flights(read_table(spark, data_dir, RAW_FLIGHTS))
    is_late = (F.col("dt_sistema") >= late_cutoff).eqNullSafe(True)
    existing = cleaned.filter(~is_late)
    late = cleaned.filter(is_late)
    path = write_daily_partitions(
        existing, VersionedFolder(spark, scratch_dir(spark, "days"))
    )
    for _ in range(2):
        append_daily_partitions(late, path, batch=f"since-{late_cutoff}")
    return reconcile_daily_counts(
        existing, late, read_dataset(spark, path, cleaned.schema)
    )


def compact_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the raw table into a daily dataset, compact it and return a summary per month."""
    output_folder = VersionedFolder(spark, scratch_dir(spark, "months"))
    return compact_by_month(process_raw_flights(spark, data_dir), output_folder)
