"""Incremental, exactly-once ingestion from a landing folder, deduplicating files by content."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.jobs.ingestion import select_well_formed_records
from aerostrata.operators.joins import lookup_join
from aerostrata.schemas import SILVER_COLUMNS
from aerostrata.sources.datasets import VersionedFolder, append_once, is_appended
from aerostrata.sources.deliveries import DeliveryFolder
from aerostrata.sources.folders import Folder
from aerostrata.sources.landing import FILE_NAME, land_files
from aerostrata.sources.scratch import materialize, scratch_dir
from aerostrata.sources.tables import DELIVERY_ARCHIVE, read_table

_LEDGER_SCHEMA = (
    f"{FILE_NAME} string, run int, copy_of string, rows_loaded bigint, digest string"
)
_RECORDS_SCHEMA = (
    ", ".join(f"{name} string" for name in (FILE_NAME, *SILVER_COLUMNS)) + ", run int"
)
_MIN_MODIFIED_TIME_SQL = "min(unix_micros(modified))"


class IncrementalFileIngestor:
    """Appends records from new files to ``<target_dir>/records`` and tracks the files in a ledger.

    Each run first persists a plan listing the new files and which of them are duplicates by
    content. It then loads the files and updates the ledger according to that plan. An interrupted
    run is resumed from its persisted plan before any newer files are considered.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, target_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self._plans_dir = f"{target_dir}/plans"
        self._records_dir = f"{target_dir}/records"
        self._ledger_dir = f"{target_dir}/ledger"
        for path in (self._records_dir, self._ledger_dir):
            Folder(spark, path).create()

    def ledger(self) -> DataFrame:
        """Return one row per processed file: its run, the file it duplicates and the rows loaded."""
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self._ledger_dir)

    def records(self) -> DataFrame:
        """Return the loaded records as strings, with their file name and run id."""
        return self.spark.read.schema(_RECORDS_SCHEMA).parquet(self._records_dir)

    def ingest(self) -> None:
        """Load the files that are not in the ledger yet. Nothing is written if there are none."""
        landing_folder = DeliveryFolder(self.spark, self.landing_dir)
        run_id = max(map(int, Folder(self.spark, self._plans_dir).names()), default=1)
        if self._plan(run_id).latest():
            self._carry_out(run_id, landing_folder)
            run_id += 1
        new_files = landing_folder.listing().join(self.ledger(), FILE_NAME, "left_anti")
        file_count, min_mtime = new_files.selectExpr(
            "count(*)", _MIN_MODIFIED_TIME_SQL
        ).first()
        if file_count:
            self._plan(run_id).write(
                self._find_copies(new_files, landing_folder.digests(min_mtime))
            )
            self._carry_out(run_id, landing_folder)

    def _find_copies(self, new_files: DataFrame, digests: DataFrame) -> DataFrame:
        """Flag duplicates by setting ``copy_of`` to the first file received with the same digest."""
        files = materialize(
            new_files.join(digests, FILE_NAME, "left").fillna("empty", ["digest"])
        )
        # Originals from the ledger have a null received timestamp, so they sort before new files.
        loaded = self.ledger().filter("copy_of IS NULL").select(FILE_NAME, "digest")
        candidates = files.unionByName(loaded, allowMissingColumns=True)
        originals = candidates.groupBy("digest").agg(
            F.expr(f"min(struct(recebido_em, {FILE_NAME})).{FILE_NAME} AS original")
        )
        return lookup_join(files, originals, ["digest"]).selectExpr(
            FILE_NAME, "digest", "modified", f"nullif(original, {FILE_NAME}) AS copy_of"
        )

    def _carry_out(self, run_id: int, landing_folder: DeliveryFolder) -> None:
        if not is_appended(self.spark, self._ledger_dir, f"run-{run_id}"):
            plan = self._plan(run_id).read().withColumn("run", F.lit(run_id))
            (min_mtime,) = plan.selectExpr(_MIN_MODIFIED_TIME_SQL).first()
            self._load(plan, run_id, landing_folder.chunks(min_mtime))
            self._record(plan, run_id)

    def _load(self, plan: DataFrame, run_id: int, chunks: DataFrame) -> None:
        originals = plan.filter("copy_of IS NULL").select(FILE_NAME)
        chunks_to_load = lookup_join(chunks, originals, [FILE_NAME], "left_semi")
        records = select_well_formed_records(chunks_to_load).withColumn(
            "run", F.lit(run_id)
        )
        append_once(records, self._records_dir, f"run-{run_id}", ["run"])

    def _record(self, plan: DataFrame, run_id: int) -> None:
        row_counts = (
            self.records().filter(F.col("run") == run_id).groupBy(FILE_NAME).count()
        )
        entries = plan.join(row_counts, FILE_NAME, "left").selectExpr(
            FILE_NAME, "run", "copy_of", "coalesce(count, 0) AS rows_loaded", "digest"
        )
        append_once(entries, self._ledger_dir, f"run-{run_id}")

    def _plan(self, run_id: int) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self._plans_dir}/{run_id}")


def ingest_new_files_once(
    spark: SparkSession, data_dir: str, batch_cutoff: datetime = datetime(2025, 9, 1)
) -> DataFrame:
    """Land and ingest the archived files in two batches, rerun ingestion and return the ledger."""
    root = scratch_dir(spark, "ingest")
    ingestor = IncrementalFileIngestor(spark, f"{root}/landing", f"{root}/target")
    archive = read_table(spark, data_dir, DELIVERY_ARCHIVE)
    is_first_batch = F.col("recebido_em") < F.lit(batch_cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    for batch in (archive.filter(is_first_batch), archive.filter(~is_first_batch)):
        land_files(batch, ingestor.landing_dir)
        ingestor.ingest()
    ingestor.ingest()
    return ingestor.ledger().drop("digest")
