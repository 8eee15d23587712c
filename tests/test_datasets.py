"""Tests for dataset overwrites, upserts, crash recovery and scratch storage."""

from __future__ import annotations

from contextlib import contextmanager
from itertools import count
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from cuadre.filesystem import Location
from cuadre.scratch import scratch_scope, get_scratch_root, materialize
from cuadre.session import run_concurrently
from cuadre.sources.datasets import Dataset, UnfinishedBuildError
from tests.support import list_data_files, values


@pytest.fixture
def things(spark):
    def create_df(*rows: tuple):
        return spark.createDataFrame(
            pa.table(
                [pa.array(c, pa.string()) for c in zip(*rows)], ["id", "part", "note"]
            )
        )

    return create_df


@pytest.fixture
def dataset(spark, tmp_path, things):
    target = Dataset(spark, tmp_path, "things", ["part"])
    target.write(
        things(
            ("a", "007", "old"),
            ("b", "007", "old"),
            ("c", None, "old"),
            ("d", "x/y", "old"),
        )
    )
    return target


def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path, things):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Dataset(spark, tmp_path, "sales").write(things(("a", "1", "new")))
    assert (tmp_path / "sales" / "notes.txt").read_text() == "keep"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_dfs = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
    assert [
        Location(spark, df.inputFiles()[0]).exists() for df in (outer_df, *inner_dfs)
    ] == [True, False, False]


def test_upsert_moves_rows_and_skips_unaffected_partitions(
    spark, tmp_path, dataset, things
):
    unaffected_files = list_data_files(tmp_path / "things" / "part=x%2Fy")
    dataset.upsert(things(("a", "007", "new"), ("c", "9", "moved")), ["id"])
    expected = [
        ("a", "007", "new"),
        ("b", "007", "old"),
        ("c", "9", "moved"),
        ("d", "x/y", "old"),
    ]
    assert values(dataset.read(), "id part note") == expected
    assert values(spark.read.parquet(dataset.path), "id") == ["a", "b", "c", "d"]
    assert (
        unaffected_files
        and list_data_files(tmp_path / "things" / "part=x%2Fy") == unaffected_files
    )


def test_upsert_across_many_partitions_preserves_unmatched_rows(
    spark, tmp_path, things
):
    partitions = [None, *map(str, range(12))]
    target = Dataset(spark, tmp_path, "things", ["part", "note"])
    target.write(things(*((f"old {part}", part, None) for part in partitions)))
    target.upsert(things(*((f"new {part}", part, None) for part in partitions)), ["id"])
    assert target.read().count() == 2 * len(partitions)


@contextmanager
def stopped_after(moves: int):
    """Simulate a crash by interrupting the block after `moves` entries have been moved."""
    original_move = Location.move
    move_counter = count()

    def move_until_interrupted(folder, entries, target):
        for entry in entries:
            if next(move_counter) == moves:
                raise InterruptedError
            original_move(folder, [entry], target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move", move_until_interrupted)
        yield


@pytest.mark.parametrize("moves", [0, 1, 3, 5, 6])
def test_interrupted_upsert_is_readable_and_recovers(dataset, things, moves):
    # One partition is rewritten, one is emptied, and one is only appended to.
    with stopped_after(moves):
        dataset.upsert(things(("a", "007", "new"), ("c", "x/y", "moved")), ["id"])
    assert values(dataset.read(), "note", "id") == ["new", "old", "moved", "old"]
    dataset.upsert(things(("e", "9", "later")), ["id"])
    assert values(dataset.read(), "note", "id") == [
        "new",
        "old",
        "moved",
        "old",
        "later",
    ]


def test_upsert_writes_each_row_once_and_drops_emptied_partitions(
    spark, tmp_path, things, monkeypatch
):
    target = Dataset(spark, tmp_path, "things", ["part"])
    target.write(
        things(("stays", "0", "old"), *((str(n), str(n), "old") for n in range(25)))
    )
    written_row_counts = []
    for name in ("save", "parquet"):

        def count_and_write(
            writer, path, original_write=getattr(DataFrameWriter, name)
        ):
            written_row_counts.append(writer._df.count())
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, name, count_and_write)
    target.upsert(things(*((str(n), "all", "new") for n in range(25))), ["id"])
    assert written_row_counts == [25, 1]
    assert (
        sorted(folder.name for folder in tmp_path.glob("things/part=*"))
        == target.layout().folders
    )
    assert target.layout().folders == ["part=0", "part=all"]
    assert len(list_data_files(tmp_path / "_replaced")) == 25 and not list_data_files(
        tmp_path / "_journal"
    )


def test_indexed_dataset_supports_moved_keys_null_keys_and_compaction(
    spark, tmp_path, things, small_segments
):
    target = Dataset(spark, tmp_path, "things", ["part"], index_by=["id"])
    expected = {}
    for batch_id, keys in enumerate(
        [[None, *map(str, range(10, 50))], ["11", "49", "50"], [None], ["49", "9"]]
    ):
        batch = {key: (key, str(batch_id % 2), str(batch_id)) for key in keys}
        target.upsert(things(*batch.values()), ["id"])
        expected |= batch
    rows = sorted(expected.values(), key=lambda row: row[0] or "")
    assert values(target.read(), "id part note") == rows
    assert values(target.read_near(things(("49", None, None)), ["id"]), "id") == [
        "49",
        "9",
    ]
    folder_count_before = len(target.layout().folders)
    Dataset(spark, tmp_path, "things").compact()
    assert (
        values(target.read(), "id part note") == rows
        and len(target.layout().folders) < folder_count_before
    )
    assert "49" in values(target.read_near(things(("49", None, None)), ["id"]), "id")


def test_failed_overwrite_preserves_existing_rows(dataset, things):
    failing_df = things(("z", "1", "new")).selectExpr(
        "id", "part", "concat(note, raise_error('stopped')) AS note"
    )
    with pytest.raises(Exception, match="stopped"):
        dataset.write(failing_df)
    assert values(dataset.read(), "id") == ["a", "b", "c", "d"]


@pytest.mark.parametrize("moves", [0, 1])
def test_overwrite_interrupted_during_commit_is_readable_and_recovers(
    dataset, things, moves
):
    with stopped_after(moves):
        dataset.write(things(("y", "1", "new"), ("z", "2", "new")))
    assert values(dataset.read(), "id") == ["y", "z"]
    dataset.upsert(things(("e", "9", "later")), ["id"])
    assert values(dataset.read(), "id") == ["e", "y", "z"]


def test_upsert_raises_after_incomplete_initial_build(spark, tmp_path, things):
    dataset = Dataset(spark, tmp_path, "things", ["part"])
    with pytest.raises(Exception, match="stopped"):
        dataset.write(
            things(("y", "1", "new")).selectExpr(
                "part", "concat(note, raise_error('stopped')) AS note"
            )
        )
    with pytest.raises(UnfinishedBuildError):
        dataset.upsert(things(("e", "9", "later")), ["id"])


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
    assert (
        get_scratch_root(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
