"""Parquet datasets that support overwrite and append without deleting files."""

import json
import re
import time
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.session import default_conf
from aerostrata.sources.folders import Folder

BATCH_COLUMN = "appended_by"
_LISTING_PARALLELISM = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_PART, _MANIFEST = "part", "_parts.json"
_MAX_ACTIVE_VERSIONS = 32
_VERSION_NAME = re.compile(r"v(?P<number>\d{8})(?:-(?P<batch>.+))?")


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all Parquet files under ``path``, with partition discovery."""
    reader = spark.read.schema(schema) if schema else spark.read
    # By default Spark starts one listing task per partition directory.
    with default_conf(
        spark, {_LISTING_PARALLELISM: 2 * spark.sparkContext.defaultParallelism}
    ):
        df = reader.parquet(path)
    return df.to(schema.toNullable()) if schema else df.drop(BATCH_COLUMN)


def write_dataset(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    append: bool = False,
    mark_complete: bool = True,
) -> None:
    """Write ``df`` as zstd-compressed Parquet. Fail if ``path`` exists, unless appending."""
    options = {
        "compression": "zstd",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": mark_complete,
        # A distinct attempt ID makes the committer ignore task output left by a killed job.
        "mapreduce.job.application.attempt.id": int(time.time()) % 2**31,
    }
    writer = df.write.options(**options).partitionBy(*partition_by)
    with default_conf(df.sparkSession):
        writer.parquet(path, mode="append" if append else "errorifexists")


class VersionedFolder:
    """A versioned dataset in which each write creates a new numbered subdirectory.

    A version is committed once its ``_SUCCESS`` marker exists. Failed writes are therefore never
    visible, concurrent readers are unaffected, and a job can read the dataset it is overwriting.
    Assumes a single writer.

    The dataset can be partitioned by an integer expression, such as the year. Each version then
    stores only the changed partitions, plus a manifest that locates all current partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        batch: str | None = None,
        verify: Callable[[str], None] | None = None,
    ) -> str:
        """Write a new version and return the path of the latest committed version.

        The write is skipped if ``batch`` has already been committed.
        ``verify`` is called with the new path before the commit, and can raise to abort it.
        """
        if self.has_batch(batch):
            return self.latest()
        versions = self._versions()
        number = int(versions[0]["number"]) + 1 if versions else 1
        path = f"{self.root}/v{number:08d}" + (
            f"-{_validate_batch_name(batch)}" if batch else ""
        )
        write_dataset(df, path, partition_by, mark_complete=False)
        if verify:
            verify(path)
        Folder(self.spark, path).touch("_SUCCESS")
        return path

    def write_parts(self, df: DataFrame, partition_expr: Column) -> None:
        """Overwrite the dataset with ``df``, partitioned by ``partition_expr`` with no shuffle."""
        self._write_parts(df.withColumn(_PART, partition_expr), {}, None)

    def update_parts(
        self,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        partition_expr: Column,
        schema: StructType | None = None,
        batch: str | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform``, at most once per ``batch``.

        Files of other partitions are retained. ``transform`` must pass unrelated rows through,
        because it also receives all rows of a dataset that is not yet partitioned, and the rows of
        any version being compacted to limit the number of active versions.
        """
        if not partitions or self.has_batch(batch):
            return
        retained = _filter_manifest(self._manifest(), lambda p: p not in partitions)
        if len(retained) >= _MAX_ACTIVE_VERSIONS:
            partitions = {
                *partitions,
                *retained.pop(min(retained, key=lambda v: len(retained[v]))),
            }
        updated_df = transform(self.read(schema, partitions)).withColumn(
            _PART, partition_expr
        )
        self._write_parts(updated_df.hint("rebalance", _PART), retained, batch)

    def has_batch(self, batch: str | None) -> bool:
        """Return whether a committed version exists for ``batch``."""
        versions = self._versions() if batch else ()
        return any(
            version["batch"] == batch and self._is_complete(version)
            for version in versions
        )

    def latest(self) -> str | None:
        """Return the path of the latest committed version, if any."""
        committed = (
            version for version in self._versions() if self._is_complete(version)
        )
        return next((f"{self.root}/{version[0]}" for version in committed), None)

    def location(self) -> str | None:
        """Return a path or glob pattern that covers exactly the current data files, if any."""
        manifest, latest = self._manifest(), self.latest()
        all_in_latest = all(f"{self.root}/{version}" == latest for version in manifest)
        return latest if all_in_latest else self._pattern(manifest)

    def read(
        self,
        schema: StructType | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the latest version, pruning to ``partitions`` if it has a partition manifest.

        If ``schema`` is given and no version has been committed, return an empty DataFrame.
        """
        path, metadata = self.latest(), self._listed()
        if metadata:
            schema = schema or StructType.fromJson(metadata["schema"])
            selected = _filter_manifest(
                metadata["parts"], lambda p: partitions is None or p in partitions
            )
            path = selected and self._pattern(selected)
        if path:
            return read_dataset(self.spark, path, schema)
        if schema is None:
            raise FileNotFoundError(f"{self.root} holds no complete version")
        return self.spark.read.schema(schema).parquet()

    def superseded(self) -> list[str]:
        """Return the paths of older versions, committed or not, that hold no current partition."""
        paths = [f"{self.root}/{version[0]}" for version in self._versions()]
        latest = self.latest()
        active_paths = {f"{self.root}/{name}" for name in self._manifest()}
        older_paths = paths[paths.index(latest) + 1 :] if latest in paths else []
        return [path for path in older_paths if path not in active_paths]

    def _write_parts(
        self, df: DataFrame, retained: dict[str, list[int]], batch: str | None
    ) -> None:
        def write_manifest(path: str) -> None:
            folder = Folder(self.spark, path)
            written = [
                int(name.partition("=")[2]) for name in folder.names() if "=" in name
            ]
            manifest = (
                {**retained, path.rpartition("/")[2]: written} if written else retained
            )
            metadata = {"schema": df.drop(_PART).schema.jsonValue(), "parts": manifest}
            folder.write_text(_MANIFEST, json.dumps(metadata))

        self.write(df, [_PART], batch, write_manifest)

    def _listed(self) -> dict:
        folder = Folder(self.spark, self.latest() or self.root)
        return (
            json.loads(folder.read_text(_MANIFEST))
            if folder.contains(_MANIFEST)
            else {}
        )

    def _manifest(self) -> dict[str, list[int]]:
        """Return a mapping from version name to the current partitions it stores."""
        return self._listed().get("parts", {})

    def _pattern(self, manifest: Mapping[str, list[int]]) -> str:
        version_globs = (
            f"{version.partition('-')[0]}*/{_PART}={{{','.join(map(str, partitions))}}}"
            for version, partitions in manifest.items()
        )
        return f"{self.root}/{{{','.join(version_globs)}}}"

    def _versions(self) -> list[re.Match]:
        matches = map(_VERSION_NAME.fullmatch, reversed(self._folder.names()))
        return [match for match in matches if match]

    def _is_complete(self, version: re.Match) -> bool:
        return self._folder.contains(f"{version[0]}/_SUCCESS")


def distinct_partitions(df: DataFrame, partition_expr: Column) -> set[int]:
    """Collect the distinct partition values. These are calendar periods, so the set is small."""
    return {value for (value,) in df.select(partition_expr).distinct().collect()}


def append_once(
    df: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()
) -> None:
    """Append ``df`` idempotently, using ``batch`` as the idempotency key.

    Marker files distinguish completed batches, which are skipped, from interrupted ones. Each row
    is tagged with its batch name, so a retry writes only the missing rows.
    """
    spark = df.sparkSession
    if is_appended(spark, path, batch):
        return
    markers = _batch_marker_folder(spark, path)
    pending_df = df.withColumn(BATCH_COLUMN, F.lit(batch))
    if markers.contains(f"{batch}.started"):
        existing_df = read_dataset(spark, path, pending_df.schema)
        pending_df = pending_df.exceptAll(
            existing_df.filter(F.col(BATCH_COLUMN) == batch)
        )
        pending_df = pending_df.hint("rebalance", *partition_by)
    markers.touch(f"{batch}.started")
    write_dataset(pending_df, path, partition_by, append=True)
    markers.touch(f"{batch}.done")


def is_appended(spark: SparkSession, path: str, batch: str) -> bool:
    """Return whether :func:`append_once` has completed ``batch``."""
    return _batch_marker_folder(spark, path).contains(
        f"{_validate_batch_name(batch)}.done"
    )


def _filter_manifest(
    manifest: Mapping[str, list[int]], predicate: Callable[[int], bool]
) -> dict[str, list[int]]:
    filtered = {
        version: list(filter(predicate, values)) for version, values in manifest.items()
    }
    return {version: values for version, values in filtered.items() if values}


def _batch_marker_folder(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/_batches")


def _validate_batch_name(batch: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch):
        raise ValueError(f"A batch name must be usable as a file name: {batch!r}")
    return batch
