"""Run the flight data jobs. The exit status is 3 if a job finished but a data check failed."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from aerostrata.config import PipelineConfig
from aerostrata.jobs.gold import (
    GoldRun,
    build_gold,
    build_star_schema,
    export_released_marts,
)
from aerostrata.jobs.ingestion import load_with_quarantine
from aerostrata.jobs.ledger import IncrementalFileIngestor
from aerostrata.jobs.loading import export_silver, import_silver
from aerostrata.jobs.maintenance import compact_by_month
from aerostrata.jobs.refresh import Refresh
from aerostrata.jobs.reporting import write_reports
from aerostrata.jobs.retention import find_unreferenced_versions
from aerostrata.jobs.screening import screen_silver
from aerostrata.jobs.upserts import MergeableSilver
from aerostrata.plans.cleaning import latest_versions
from aerostrata.quality.deliveries import validate_files
from aerostrata.queries import find_queries
from aerostrata.schemas import RAW_COLUMNS
from aerostrata.session import build_session
from aerostrata.sources.csv_files import (
    CSV_FILES,
    read_csv_batch,
    read_csv_folder,
    stream_csv_files,
)
from aerostrata.sources.database import Database
from aerostrata.sources.datasets import VersionedFolder, write_dataset
from aerostrata.sources.deliveries import DeliveryFolder
from aerostrata.sources.scratch import materialize
from aerostrata.sources.tables import SchemaError
from aerostrata.streaming.silver import append_to_silver

EXIT_CHECKS_FAILED = 3
_MAX_DISPLAY_ROWS = 50


def refresh(
    spark: SparkSession, config: PipelineConfig, run_ts: datetime | None
) -> int:
    """Rebuild every layer from the raw CSV files."""
    return _report_check_results(Refresh(spark, config, run_ts).run())


def gold(spark: SparkSession, config: PipelineConfig) -> int:
    """Rebuild, check and release the marts from the silver table."""
    return _report_check_results(build_gold(config.warehouse(spark)))


def star(spark: SparkSession, config: PipelineConfig) -> None:
    """Rebuild the fact and dimension tables from the silver table."""
    build_star_schema(config.warehouse(spark))


def report(spark: SparkSession, config: PipelineConfig) -> None:
    """Write the dashboard cards and business metrics from the published marts and star."""
    for path in write_reports(config.warehouse(spark), config.reports_dir):
        print(path)


def merge(spark: SparkSession, config: PipelineConfig, batch_dir: str) -> None:
    """Merge a folder of raw CSV files with new and corrected records into the silver table."""
    changes = latest_versions(read_csv_folder(spark, batch_dir), config.date_formats)
    batch = f"{datetime.now():%Y%m%dT%H%M%S.%f}"
    MergeableSilver(config.warehouse(spark).silver).merge(materialize(changes), batch)


def screen(spark: SparkSession, config: PipelineConfig) -> None:
    """Move the silver records that fail a check to the rejected table."""
    screen_silver(config.warehouse(spark))


def validate(spark: SparkSession, config: PipelineConfig, output: str | None) -> int:
    """Show the raw files with another header, ragged records or unreadable numbers."""
    chunks = DeliveryFolder(spark, config.raw_dir, CSV_FILES).chunks()
    verdicts = materialize(validate_files(chunks))
    if output:
        write_dataset(verdicts, output)
    faulty = verdicts.filter("NOT loadable")
    faulty.orderBy("nm_arquivo").show(_MAX_DISPLAY_ROWS, truncate=False)
    n_faulty = faulty.count()
    print(f"{n_faulty} of {verdicts.count()} files cannot be loaded")
    return EXIT_CHECKS_FAILED if n_faulty else 0


def quarantine(spark: SparkSession, config: PipelineConfig) -> None:
    """Load the silver table from the raw files, setting unreadable records aside."""
    chunks = DeliveryFolder(spark, config.raw_dir, CSV_FILES).chunks()
    records = load_with_quarantine(
        chunks, config.warehouse(spark).silver, config.date_formats
    )
    records.groupBy("outcome").count().show()


def ingest(spark: SparkSession, config: PipelineConfig) -> None:
    """Append the records of raw files that have not been seen before."""
    IncrementalFileIngestor(
        spark, config.raw_dir, f"{config.silver_dir}/ingested"
    ).ingest()


def stream(spark: SparkSession, config: PipelineConfig, every: str | None) -> None:
    """Clean the raw files that have landed since the last run into a streamed silver table."""
    files = stream_csv_files(spark, config.raw_dir)
    read = partial(read_csv_batch, columns=RAW_COLUMNS)
    writer = append_to_silver(
        files, f"{config.silver_dir}/streamed", config.date_formats, read
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def compact(spark: SparkSession, config: PipelineConfig) -> None:
    """Copy the daily dataset into a few verified files per month."""
    daily = VersionedFolder(spark, config.days_dir).read()
    months = compact_by_month(daily, VersionedFolder(spark, config.months_dir))
    months.orderBy("month_start", ascending=False).show(months.count())


def export(spark: SparkSession, config: PipelineConfig) -> None:
    """Copy the silver table and the released marts to the configured database."""
    database = _require_database(config)
    warehouse = config.warehouse(spark)
    export_silver(warehouse.read_silver(), database)
    export_released_marts(warehouse, database)


def pull(spark: SparkSession, config: PipelineConfig, table: str) -> None:
    """Replace the silver table by a table of the configured database."""
    import_silver(config.warehouse(spark), _require_database(config), table)


def superseded(
    spark: SparkSession, config: PipelineConfig, stream_dirs: list[str]
) -> None:
    """Print the folders of old versions that no table reads any more."""
    for path in find_unreferenced_versions(spark, config, stream_dirs):
        print(path)


def query(spark: SparkSession, name: str, data_dir: str, output: str | None) -> None:
    """Run a query on a folder of Parquet tables."""
    result = find_queries()[name](spark, data_dir)
    if output:
        write_dataset(result, output)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def queries() -> None:
    """List the queries and what they return."""
    for name, function in find_queries().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> int:
    """Run the command that the arguments name, and return its exit status."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aerostrata").setLevel(logging.INFO)
    if command is not queries:
        options["spark"] = build_session(
            options["config"].spark if "config" in options else None
        )
    try:
        return command(**options) or 0
    except SchemaError as error:
        raise SystemExit(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aerostrata", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__, help=command.__doc__)
        own.set_defaults(command=command)
        return own

    def add_job(command: Callable) -> argparse.ArgumentParser:
        own = add(command)
        own.add_argument("config", type=_read_config, help="the pipeline's TOML file")
        return own

    add_job(refresh).add_argument(
        "--run-ts",
        type=datetime.fromisoformat,
        help="time of the run to start or resume",
    )
    add_job(stream).add_argument(
        "--every", help="keep running at this interval, as '5 minutes'"
    )
    add_job(merge).add_argument("batch_dir", help="folder with the CSV files to merge")
    add_job(pull).add_argument("table", help="the database table, with its schema")
    add_job(validate).add_argument(
        "--output", help="new folder for the verdicts on all files"
    )
    add_job(superseded).add_argument(
        "stream_dirs", nargs="*", help="output folders of streams"
    )
    for job in (gold, star, report, screen, quarantine, ingest, compact, export):
        add_job(job)
    run = add(query)
    run.add_argument(
        "name", choices=find_queries(), metavar="name", help="as listed by 'queries'"
    )
    run.add_argument("data_dir", help="folder that holds the input tables")
    run.add_argument(
        "--output", help="new folder for the whole result; without it rows are shown"
    )
    add(queries)
    return parser


def _read_config(path: str) -> PipelineConfig:
    try:
        return PipelineConfig.from_toml(path)
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot use {path}: {error}") from error


def _require_database(config: PipelineConfig) -> Database:
    if config.database is None:
        raise SystemExit("The configuration has no [database] table")
    return config.database


def _report_check_results(run: GoldRun) -> int:
    report = run.checks.orderBy("status", "layer", "check_name", "column_name")
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0 if run.passed else EXIT_CHECKS_FAILED
