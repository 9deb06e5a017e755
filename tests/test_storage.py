"""Tests for versioned folders, appends, the catalog, the database and shared scratch storage."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType
from aerostrata.session import run_concurrently, session_settings, default_conf
from aerostrata.sources.catalog import Namespace
from aerostrata.sources.daily import append_daily_partitions, write_daily_partitions
from aerostrata.sources.datasets import VersionedFolder, append_once, read_dataset
from aerostrata.sources.folders import Folder
from aerostrata.sources.scratch import materialize, materialize_with_cleanup
from tests.comparison import assert_rows
from tests.records import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    record_on,
    silver,
    table,
    values,
)

_ID_SCHEMA = StructType().add("id", "long")


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    first_version = folder.write(spark.range(3))
    with pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE):
        folder.write(inject_failure(spark.range(100), "id", "id = 99"))
    assert (folder.latest(), folder.read().count(), folder.superseded()) == (
        first_version,
        3,
        [],
    )
    folder.write(folder.read().union(folder.read()))
    assert folder.read().count() == 6
    assert first_version in folder.superseded()


def test_named_batch_write_is_idempotent(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    assert folder.write(spark.range(1), batch="a") == folder.write(
        spark.range(2), batch="a"
    )
    with pytest.raises(ValueError, match="file name"):
        folder.write(spark.range(1), batch="../elsewhere")


def test_missing_dataset_reads_as_empty_only_with_schema(spark, tmp_path):
    folder = VersionedFolder(spark, f"{tmp_path}/nothing")
    assert folder.read(spark.range(1).schema).isEmpty()
    with pytest.raises(FileNotFoundError):
        folder.read()


def test_retry_completes_interrupted_append_and_preserves_duplicates(
    spark, tmp_path, monkeypatch
):
    df = table(spark, "x int", [(1,), (1,), (1,), (None,), (2,)])
    path = str(tmp_path)
    append_once(df.limit(1), path, "earlier")
    touch = Folder.touch
    with monkeypatch.context() as patch:
        # Simulate a crash after two of the batch's rows are written but before its done marker.
        patch.setattr(
            Folder, "touch", lambda self, name: "done" in name or touch(self, name)
        )
        append_once(df.limit(2), path, "late")
    for _ in range(2):
        append_once(df, path, "late")
    assert_rows(read_dataset(spark, path), [(1,)] * 4 + [(None,), (2,)])


def test_appending_late_records_does_not_rewrite_existing_files(spark, tmp_path):
    existing_df = silver(
        spark, record_on("2024-01-01"), record_on("2024-01-02"), {"dt_referencia": None}
    )
    late_df = silver(
        spark, record_on("2024-01-02"), record_on("2024-01-03"), {"dt_referencia": None}
    )
    path = write_daily_partitions(existing_df, VersionedFolder(spark, str(tmp_path)))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(path).rglob("*.zstd.parquet")
    }
    append_daily_partitions(late_df, path, "late")
    assert len(original_mtimes) == 3
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    assert len(list(Path(path, "dt_referencia=2024-01-01").glob("*.parquet"))) == 1
    assert_rows(
        read_dataset(spark, path, existing_df.schema),
        values(existing_df.union(late_df)),
    )


def test_unnamed_namespace_defaults_to_current_namespace(spark, tmp_path):
    Namespace(spark, None, f"{tmp_path}/with space").replace_table(
        "in_default", spark.range(1)
    )
    assert spark.table("default.in_default").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cleanup_removes_only_its_own_intermediate_results(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    intermediates = []
    result_df = materialize_with_cleanup(
        lambda: intermediates.append(materialize(existing_df)) or intermediates[0]
    )
    assert existing_df.count() == result_df.count() == 3
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediates[0].inputFiles()
    )
    Folder(spark, str(tmp_path)).remove_temporary()
    assert tmp_path.exists()


def test_default_conf_preserves_explicit_settings_and_reverts_on_exit(spark):
    explicit_key = "spark.sql.files.openCostInBytes"
    unset_key = "spark.sql.files.maxPartitionBytes"
    with session_settings(spark, {explicit_key: 5}), default_conf(
        spark, {explicit_key: 6, unset_key: 7}
    ):
        assert (spark.conf.get(explicit_key), spark.conf.get(unset_key)) == ("5", "7")
    assert (spark.conf.get(explicit_key, None), spark.conf.get(unset_key, None)) == (
        None,
        None,
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(4).count())
        )
    assert results == [4]
