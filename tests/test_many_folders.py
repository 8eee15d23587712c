"""Datasets partitioned by store and month have low per-partition overhead. All rows are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from cuadre.queries.records import (
    build_charge_datasets,
    build_from_workbooks,
    build_status,
)
from cuadre.queries.streams import stream_workbook_upsert
from cuadre.sources.datasets import Dataset
from tests.support import list_data_files, count_discovered_files, garbled, values

PARTITION_VALUES = [
    None,
    "",
    "007",
    "x/y",
    "a}b{",
    "50% +1",
    "ñ=*?",
    "it's [1]:",
    "a\\b",
    '"#^',
    "%2F",
]


@pytest.fixture
def things(spark):
    rows = [
        (n, part, "2026-07", None if n % 2 else (n,))
        for n, part in enumerate(PARTITION_VALUES * 2)
    ]
    return spark.createDataFrame(
        rows, "id int, part string, month string, extra struct<n: int not null>"
    )


def assert_compact_without_partition_discovery(
    dataset: Dataset, folders: list[str]
) -> None:
    """Assert that each partition holds exactly one file and that reads skip partition discovery on the driver."""
    assert dataset.layout().folders == folders
    assert [len(list(Path(dataset.path, folder).iterdir())) for folder in folders] == [
        1
    ] * len(folders)
    scan = dataset.read()._jdf.queryExecution().analyzed().collectLeaves().head()
    assert scan.relation().partitionSchema().isEmpty()


def test_partition_filter_prunes_other_partitions(spark, tmp_path, things):
    target = Dataset(spark, tmp_path, "things", ["part", "month"], many_folders=True)
    target.write(things)
    with garbled(
        list_data_files(tmp_path) - list_data_files(tmp_path / "things" / "part=x%2Fy")
    ):
        assert values(target.read().filter("part = 'x/y'"), "id") == [3, 14]


def test_task_retries_do_not_duplicate_rows(spark, tmp_path, things, monkeypatch):
    def collect_twice(df: DataFrame, original_collect=type(things).collect):
        original_collect(df)
        return original_collect(df)

    target = Dataset(spark, tmp_path, "things", ["part", "month"], many_folders=True)
    monkeypatch.setattr(type(things), "collect", collect_twice)
    target.write(things)
    assert target.read().count() == things.count()


@pytest.mark.parametrize("columns", ["id part month extra", "part", "note", "note id"])
def test_reading_selected_columns_skips_file_listing_on_driver(
    spark, tmp_path, things, columns
):
    target = Dataset(
        spark, tmp_path / "root [1]", "things", ["part", "month"], many_folders=True
    )
    target.write(things)
    target.upsert(
        things.filter("id = 3").selectExpr("*", "'a later column' AS note"), ["id"]
    )
    expected = values(target.read(), columns)
    discovered_before = count_discovered_files(spark)
    assert values(target.read(*columns.split()), columns) == expected
    assert count_discovered_files(spark) == discovered_before


@pytest.mark.parametrize("count", [0, 25_000])
def test_bulk_read_preserves_rows_and_types_for_empty_and_large_datasets(
    spark, tmp_path, count
):
    df = spark.range(count).selectExpr(
        "id", "int(id % 2) AS part", "decimal(id) AS sum", "timestamp(id) AS seen"
    )
    target = Dataset(spark, tmp_path, "things", ["part"], many_folders=True)
    target.write(df)
    assert target.read(*df.columns).dtypes == df.dtypes
    assert sorted(target.read(*df.columns).collect()) == df.collect()


def test_building_and_reading_charges_lists_only_two_input_files(spark, samples):
    discovered_before = count_discovered_files(spark)
    assert set(values(build_charge_datasets(spark, samples / "sf0.001"), "doc")) == {
        "FAC",
        "NC",
    }
    assert count_discovered_files(spark) - discovered_before == 2


def get_monthly_input_files(df: DataFrame) -> list[str]:
    """Return the monthly partition files in the DataFrame's driver-side file index."""
    return [file for file in df.inputFiles() if "_month=" in file]


def test_streamed_records_are_read_back_in_bulk(spark, samples):
    records = stream_workbook_upsert(spark, samples / "sf0.001")
    assert not get_monthly_input_files(records) and not records.isEmpty()


def test_records_built_from_workbooks_are_read_back_in_bulk(spark, samples):
    records = build_from_workbooks(spark, samples / "sf0.001")
    assert not get_monthly_input_files(records) and not records.isEmpty()


def test_build_status_counts_records_in_bulk(spark, samples):
    status = build_status(spark, samples / "sf0.001")
    assert (
        not get_monthly_input_files(status)
        and status.filter("store IS NULL").first().records > 0
    )
