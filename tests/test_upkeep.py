"""Tests for merges, incremental marts, compaction and file ingestion, including interrupted runs."""

from datetime import date

import pytest
from aerostrata.jobs.increments import find_superseded_records, filter_new_records
from aerostrata.jobs.ledger import IncrementalFileIngestor
from aerostrata.jobs.maintenance import CompactionError, compact_by_month
from aerostrata.sources.daily import write_daily_partitions
from aerostrata.sources.datasets import VersionedFolder
from tests.records import (
    record_on,
    silver,
    table,
    values,
)

_EXISTING_RECORDS = [
    record_on("2020-01-01", id_basica="untouched"),
    record_on("2021-01-01", id_basica="moved"),
    record_on("2022-01-01", id_basica="moved"),
    record_on("2022-01-01", id_basica=None),
    record_on("2022-01-01", id_basica=None),
]
_CHANGES = [
    record_on("2023-01-01", id_basica="moved", nm_pais=None),
    {"dt_referencia": None},
]


def test_filter_new_records_preserves_duplicates(spark):
    incoming_df = silver(
        spark, *({"id_basica": record_id} for record_id in ("old", "new", "new", "OLD"))
    )
    existing_df = silver(
        spark, {"id_basica": "old"}, {"id_basica": "old"}, {"id_basica": None}
    )
    assert sorted(
        values(filter_new_records(incoming_df, existing_df), "id_basica")
    ) == ["OLD", "new", "new"]


def test_superseded_records_include_all_dated_rows_for_changed_id(spark):
    existing_df = silver(
        spark,
        *_EXISTING_RECORDS,
        _EXISTING_RECORDS[1],
        {"id_basica": "moved", "dt_referencia": None},
    )
    superseded_df = find_superseded_records(existing_df, silver(spark, *_CHANGES))
    assert sorted(values(superseded_df, "nr_ano_referencia")) == [2021, 2021, 2022]
    assert find_superseded_records(
        existing_df, silver(spark, {"id_basica": "new"})
    ).isEmpty()


@pytest.fixture
def daily(spark, tmp_path):
    records = [record_on("2024-01-01")] * 300
    records += [
        record_on("2024-02-01"),
        record_on("2024-02-02"),
        {"dt_referencia": None},
    ]
    folder = VersionedFolder(spark, f"{tmp_path}/days")
    write_daily_partitions(silver(spark, *records), folder)
    return folder.read()


def test_compaction_splits_only_large_months(spark, tmp_path, daily):
    folder = VersionedFolder(spark, f"{tmp_path}/months")
    summary_df = compact_by_month(daily, folder, rows_per_file=100)
    undated, january, february = values(summary_df.sort("month_start"))
    assert (undated, february) == (
        (None, 0, 1, 500, 1),
        (date(2024, 2, 1), 2, 2, 1000, 1),
    )
    assert january == (date(2024, 1, 1), 1, 300, 150_000, 3)


def test_compaction_detects_data_corruption(spark, tmp_path, daily):
    class FaultyFolder(VersionedFolder):
        def write(self, df, *args, **kwargs):
            return super().write(df.replace("SUL", "NORTE"), *args, **kwargs)

    folder = FaultyFolder(spark, f"{tmp_path}/months")
    with pytest.raises(CompactionError):
        compact_by_month(daily, folder)
    assert folder.latest() is None


@pytest.fixture
def ingest(spark, tmp_path):
    return IncrementalFileIngestor(spark, f"{tmp_path}/landing", f"{tmp_path}/target")
