"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Sequence
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aerostrata.session import default_conf
from aerostrata.sources.folders import Folder

_INTERMEDIATE_FOLDERS: ContextVar[list[Folder]] = ContextVar("steps")


def scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below the shared one that ``spark.checkpoint.dir`` points to."""
    return f"{_checkpoint_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read the result back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size
    statistics, so only small results are broadcast. The files are deleted on application exit.
    """
    spark = rows.sparkSession
    path = scratch_dir(spark, "step")
    folder = Folder(spark, path)
    folder.create_temporary()
    _INTERMEDIATE_FOLDERS.get([]).append(folder)
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    with default_conf(spark):
        writer.partitionBy(*partition_by).parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    build: Callable[[], DataFrame], keep: Callable[[DataFrame], DataFrame] = materialize
) -> DataFrame:
    """Save the result of ``build`` using ``keep``, then delete its materialized intermediates."""
    intermediate_folders: list[Folder] = []
    token = _INTERMEDIATE_FOLDERS.set(intermediate_folders)
    try:
        df = build()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    result_df = keep(df)
    for folder in intermediate_folders:
        folder.remove_temporary()
    return result_df


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_folder = Folder(
        spark, f"file:{Path(tempfile.gettempdir()) / f'aerostrata-{uuid4().hex}'}"
    )
    temp_folder.create_temporary()
    sc.setCheckpointDir(temp_folder.uri)
    return sc.getCheckpointDir()
