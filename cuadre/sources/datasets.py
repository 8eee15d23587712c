"""Partitioned output datasets that support full overwrites and incremental upserts.

The cost of an upsert scales with the data it changes. New rows are written once, to staged partition folders. Existing
partitions that contain their keys are rewritten without the replaced rows, and the staged folders are then swapped in.
No other partition is written or listed.

When the key does not determine the partition, a dataset can be *indexed*. Each write then creates its own *segments*:
key ranges with a bounded row count. Frequently updated records therefore collect in recent segments, and cold data is
not rewritten. A narrow index stores each segment's keys in sorted order. Parquet statistics let a batch of recent keys
skip the index files of all older ranges.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from glob import glob

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cuadre.filesystem import FILE_PATH, Location, without_wildcards
from cuadre.functions.sql import aliased_columns
from cuadre.operators.skew import Keys, join_null_safe, force_shuffle_join
from cuadre.scratch import materialize
from cuadre.sources.folders import (
    parse_partition_values,
    listing_in_bulk,
    partition_value_expr,
    read_partitions,
    write_partitions,
)
from cuadre.sources.switch import JOURNAL, StagedCommit

# Session config key: approximate maximum row count per segment of an indexed dataset.
SEGMENT_ROWS = "spark.cuadre.segmentRows"
DEFAULT_SEGMENT_ROWS = 500_000
SEGMENT_COLUMN = "key_segment"

_LAYOUT = "_layout.json"
_INDEX = "_index"
_FOLDER = "_folder"

# A stored row's position is its file plus its bit in one of that file's bitmaps (4 KB each).
_BITMAP_ROWS = 32_768
_MAX_BROADCAST_BITMAPS = 16_384
_ROW_POSITION_EXPRS = {
    "_file": "_metadata.file_name",
    "_bitmap": f"_metadata.row_index DIV {_BITMAP_ROWS}",
    "_bit": f"int(_metadata.row_index % {_BITMAP_ROWS})",
}


class UnfinishedBuildError(RuntimeError):
    """A dataset's initial build was interrupted, so an upsert would make partial data appear complete."""


@dataclass(frozen=True)
class DatasetLayout:
    """Storage metadata for a dataset. ``folders`` lists its non-empty partitions, or just ``""`` if unpartitioned."""

    file_format: str
    partition_by: Sequence[str]
    index_by: Sequence[str]
    columns: dict | None = None
    folders: Sequence[str] = ()
    version: str = ""
    many_folders: bool = False

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    def values(self, folder: str) -> dict[str, str | None]:
        """Parse the partition values from a folder name."""
        return parse_partition_values(folder, self.partition_by)


class Dataset:
    """A single-writer dataset stored at ``<root>/<name>`` and readable as plain partitioned files.

    Its :class:`DatasetLayout` is stored in ``_layout.json``, so numeric-looking IDs stay strings and partitions are
    known without a directory listing. ``index_by`` enables indexing; every upsert key must include these columns.
    ``many_folders`` is for Parquet datasets whose partition count grows with the data; see :mod:`cuadre.sources.folders`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        index_by: Sequence[str] = (),
        many_folders: bool = False,
    ):
        self.spark = spark
        self.name = name
        self._root = str(root).rstrip("/")
        self.path = f"{self._root}/{name}"
        self._layout_file = Location(spark, f"{self.path}/{_LAYOUT}")
        partition_columns = (
            [*partition_by, SEGMENT_COLUMN] if index_by else partition_by
        )
        self._design = DatasetLayout(
            file_format, partition_columns, index_by, many_folders=many_folders
        )

    def exists(self) -> bool:
        return self._layout_file.exists() or self.is_switching()

    def is_switching(self) -> bool:
        """Return whether a commit is recorded but not fully applied. If so, only :meth:`read` returns all rows."""
        return self._unfinished() is not None

    def layout(self) -> DatasetLayout:
        """Return the layout that :meth:`read` uses, reflecting any pending commit."""
        if pending_commit := self._unfinished():
            return DatasetLayout(**json.loads(pending_commit.note))
        if not self._layout_file.exists():
            raise FileNotFoundError(
                f"No complete dataset has been written to {self.path}"
            )
        return DatasetLayout(**json.loads(self._layout_file.read_text()))

    def has_rows(self) -> bool:
        """Return whether the dataset exists and is not empty."""
        if not self.exists():
            return False
        layout = self.layout()
        return (
            bool(layout.folders) if layout.partition_by else not self.read().isEmpty()
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the current rows, treating any interrupted commit as fully applied.

        Pass ``columns`` for a full scan. A ``many_folders`` dataset is then read in bulk, without partition pruning.
        """
        layout = self.layout()
        pending_commit = self._unfinished()
        if columns:
            if (
                layout.many_folders
                and pending_commit is None
                and (mounted_path := Location(self.spark, self.path).mounted_path())
            ):
                read_schema = StructType([layout.schema[name] for name in columns])
                return read_partitions(
                    self.spark,
                    mounted_path,
                    layout.folders,
                    layout.partition_by,
                    read_schema,
                )
            return self.read().select(*(f"`{name}`" for name in columns))
        if pending_commit is None:
            return self._scan(self._root, layout).drop(SEGMENT_COLUMN, _FOLDER)
        superseded = pending_commit.superseded()
        live_folders = [
            f
            for f in self._folders(self._root, layout)
            if superseded.isdisjoint((self.name, f"{self.name}/{f}"))
        ]
        staged_df = self._scan(
            pending_commit.prepared,
            layout,
            self._folders(pending_commit.prepared, layout),
        )
        return (
            self._scan(self._root, layout, live_folders)
            .union(staged_df)
            .drop(SEGMENT_COLUMN, _FOLDER)
        )

    def read_near(self, df: DataFrame, key_columns: Keys) -> DataFrame:
        """Read the rows that may share a key with ``df``: all rows, unless the key has partition or index columns."""
        self.recover()
        layout = self.layout()
        return self._stored(
            layout, self._folders_near(df.select(*key_columns), layout)
        ).drop(SEGMENT_COLUMN, _FOLDER)

    def write(self, df: DataFrame) -> None:
        """Overwrite the dataset. Existing rows remain until all new rows are written.

        Refuses to overwrite a non-empty folder that is not a dataset. Indexed datasets evaluate ``df`` several times.
        """
        if self.exists():
            self._replace(df, self._design)
            return
        self._refuse_foreign_folder()
        self._claim().write_text("build")
        self._replace(df, self._design)
        self._claim().write_text("done")

    def upsert(
        self, df: DataFrame, key_columns: Keys, delete_keys_df: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing stored rows with the same key. New columns are added to the schema.

        Pass ``delete_keys_df`` with the full set of keys to delete when it extends beyond the keys in ``df``.
        """
        if not self.exists():
            if self._claim().exists() and self._claim().read_text() == "build":
                raise UnfinishedBuildError(
                    f"The build of {self.path} was cut short. Run it again before any update."
                )
            self._refuse_foreign_folder()
            self._replace(df, self._design)
            return
        self.recover()
        current_layout = self.layout()
        with StagedCommit.begin(self.spark, self._root, self.name) as staged_commit:
            layout = self._prepare(
                staged_commit,
                _align_to_stored_schema(df, current_layout.schema),
                current_layout,
            )
            key_source_df = (
                self._scan(staged_commit.prepared, layout)
                if delete_keys_df is None
                else delete_keys_df
            )
            keys_df = key_source_df.select(*key_columns).distinct()
            if set(key_columns) <= set(layout.partition_by):
                outgoing = self._folders_near(keys_df, layout)
            else:
                outgoing = self._carry_over(
                    staged_commit,
                    keys_df if delete_keys_df is None else materialize(keys_df),
                    layout,
                )
            self._commit(staged_commit, layout, outgoing)

    def compact(self) -> None:
        """Rewrite the dataset to merge the small files and segments left behind by frequent small upserts."""
        self.recover()
        self._replace(self.read(), self.layout())

    def recover(self) -> None:
        """Finish any interrupted commit. This operation is idempotent."""
        if pending_commit := self._unfinished():
            pending_commit.finish()

    def _replace(self, df: DataFrame, layout: DatasetLayout) -> None:
        self.recover()
        with StagedCommit.begin(self.spark, self._root, self.name) as staged_commit:
            self._commit(
                staged_commit, self._prepare(staged_commit, df, layout), outgoing=None
            )

    def _prepare(
        self, staged_commit: StagedCommit, df: DataFrame, layout: DatasetLayout
    ) -> DatasetLayout:
        """Stage the new rows and return the layout updated with their schema and the commit version."""
        df = (
            self._in_segments(df, layout, staged_commit.name)
            if layout.index_by
            else _rebalance_partitions(df, layout)
        )
        self._append(staged_commit.prepared, df, layout)
        return replace(
            layout,
            columns=df.schema.toNullable().jsonValue(),
            version=staged_commit.name,
        )

    def _in_segments(
        self, df: DataFrame, layout: DatasetLayout, commit_id: str
    ) -> DataFrame:
        max_segment_rows = int(
            self.spark.conf.get(SEGMENT_ROWS, str(DEFAULT_SEGMENT_ROWS))
        )
        if (num_segments := -(-df.count() // max_segment_rows)) <= 1:
            return _rebalance_partitions(
                df.withColumn(SEGMENT_COLUMN, F.lit(commit_id)), layout
            )
        partitioned_df = df.repartitionByRange(
            num_segments, *layout.partition_by[:-1], *layout.index_by
        )
        return partitioned_df.withColumn(
            SEGMENT_COLUMN, F.expr(f"concat('{commit_id}-', spark_partition_id())")
        )

    def _carry_over(
        self, staged_commit: StagedCommit, keys_df: DataFrame, layout: DatasetLayout
    ) -> list[str]:
        """Stage the unmatched rows of the partitions that contain any of the keys, and return those partitions."""
        candidate_folders = self._folders_near(keys_df, layout)
        if candidate_folders and layout.index_by and layout.file_format == "parquet":
            outgoing, retained_df = self._sift_segments(
                keys_df, layout, candidate_folders
            )
        else:
            outgoing = _find_partitions_with_keys(
                keys_df, self._stored(layout, candidate_folders)
            )
            retained_df = join_null_safe(
                self._stored(layout, outgoing), keys_df, keys_df.columns, "left_anti"
            )
        if outgoing:
            self._append(
                staged_commit.prepared,
                _rebalance_partitions(retained_df.drop(_FOLDER), layout),
                layout,
            )
        return outgoing

    def _sift_segments(
        self,
        keys_df: DataFrame,
        layout: DatasetLayout,
        candidate_folders: Sequence[str],
    ) -> tuple[list[str], DataFrame]:
        """Return the segments that contain any of the keys, along with their unmatched rows.

        The join uses only keys and produces deletion bitmaps (one bit per row), which filter out replaced rows on read.
        """
        bitmap_key = [_FOLDER, "_file", "_bitmap"]
        stored_df = self._scan(
            self._root, layout, candidate_folders, **_ROW_POSITION_EXPRS
        )
        grouped_matches = join_null_safe(
            stored_df, force_shuffle_join(keys_df), keys_df.columns, "left_semi"
        ).groupBy(*bitmap_key)
        bitmaps_df = materialize(
            grouped_matches.agg(*aliased_columns(_marks="bitmap_construct_agg(_bit)"))
        )
        bitmap_counts = dict(bitmaps_df.groupBy(_FOLDER).count().collect())
        if not bitmap_counts:
            return [], self._scan(self._root, layout, [])
        bitmaps_df = bitmaps_df.hint(
            "broadcast"
            if sum(bitmap_counts.values()) <= _MAX_BROADCAST_BITMAPS
            else "merge"
        )
        joined_df = join_null_safe(
            self._scan(
                self._root, layout, sorted(bitmap_counts), **_ROW_POSITION_EXPRS
            ),
            bitmaps_df,
            bitmap_key,
        )
        deletion_bit = "getbit(int(conv(hex(substr(_marks, _bit DIV 8 + 1, 1)), 16, 10)), _bit % 8)"
        return sorted(bitmap_counts), joined_df.filter(
            f"NOT {deletion_bit} <=> 1"
        ).drop("_marks", *_ROW_POSITION_EXPRS)

    def _commit(
        self,
        staged_commit: StagedCommit,
        layout: DatasetLayout,
        outgoing: Sequence[str] | None,
    ) -> None:
        """Commit the staged partitions and their index, replacing ``outgoing``, or the whole dataset if it is None."""
        incoming = self._folders(staged_commit.prepared, layout)
        base_dirs = [self.name]
        if layout.index_by:
            base_dirs.append(f"{_INDEX}/{self.name}")
            columns = list(dict.fromkeys([*layout.partition_by, *layout.index_by]))
            index_df = (
                self._scan(staged_commit.prepared, layout)
                .select(*columns)
                .repartition(*layout.partition_by)
                .distinct()
            )
            self._append(
                f"{staged_commit.prepared}/{_INDEX}",
                index_df.sortWithinPartitions(*columns),
                layout,
            )
        unchanged_folders = (
            set() if outgoing is None else set(layout.folders).difference(outgoing)
        )
        layout_json = json.dumps(
            asdict(replace(layout, folders=sorted(unchanged_folders.union(incoming))))
        )
        Location(
            self.spark, f"{staged_commit.prepared}/{self.name}/{_LAYOUT}"
        ).write_text(layout_json)

        def get_commit_paths(folders: Sequence[str]) -> list[str]:
            return [
                *(
                    f"{base_dir}/{folder}".rstrip("/")
                    for base_dir in base_dirs
                    for folder in folders
                ),
                f"{self.name}/{_LAYOUT}",
            ]

        if outgoing is None:
            existing_dirs = [
                base_dir
                for base_dir in base_dirs
                if Location(self.spark, f"{self._root}/{base_dir}").exists()
            ]
            staged_commit.commit(existing_dirs, base_dirs, layout_json)
        else:
            staged_commit.commit(
                get_commit_paths(outgoing), get_commit_paths(incoming), layout_json
            )

    def _folders_near(self, keys_df: DataFrame, layout: DatasetLayout) -> Sequence[str]:
        """Return the partitions that may contain any of the keys. Collected data is bounded by the partition count."""
        folders = layout.folders
        if folders and (
            partition_keys := [
                name for name in layout.partition_by if name in keys_df.columns
            ]
        ):
            key_values = set(
                keys_df.selectExpr(
                    *(f"nullif(string({name}), '')" for name in partition_keys)
                )
                .distinct()
                .collect()
            )
            folders = [
                folder
                for folder in folders
                if tuple(map(layout.values(folder).get, partition_keys)) in key_values
            ]
        if not (
            folders and layout.index_by and set(layout.index_by) <= set(keys_df.columns)
        ):
            return folders
        keys_df = keys_df.select(*layout.index_by)
        index_df = self._stored(layout, folders, f"{self._root}/{_INDEX}")
        key_ranges = keys_df.select(
            *(F.struct(F.min(name), F.max(name)) for name in layout.index_by)
        ).first()
        for name, (low, high) in zip(layout.index_by, key_ranges):
            index_df = index_df.filter(
                F.col(name).between(low, high) | F.col(name).isNull()
            )
        return _find_partitions_with_keys(
            force_shuffle_join(keys_df.distinct()), index_df
        )

    def _stored(
        self, layout: DatasetLayout, folders: Sequence[str], root: str | None = None
    ) -> DataFrame:
        return self._scan(
            root or self._root,
            layout,
            None if folders and folders == layout.folders else folders,
        )

    def _scan(
        self,
        root: str,
        layout: DatasetLayout,
        folders: Sequence[str] | None = None,
        **extra_columns: str,
    ) -> DataFrame:
        """Scan the dataset under ``root``, or only ``folders``, adding the folder name and any ``extra_columns``."""
        path = f"{root}/{self.name}"
        if folders is not None and not folders:
            return (
                self.spark.createDataFrame([], layout.schema)
                .limit(0)
                .withColumn(_FOLDER, F.lit(""))
            )
        paths = (
            [path] if folders is None else [f"{path}/{folder}" for folder in folders]
        )
        path_columns = layout.partition_by if layout.many_folders else ()
        scan_schema = StructType(
            [field for field in layout.schema if field.name not in path_columns]
        )
        reader = self.spark.read.schema(scan_schema).options(
            basePath=path, recursiveFileLookup=layout.many_folders
        )
        column_exprs = {name: f"`{name}`" for name in layout.schema.names}
        for name in path_columns:
            data_type = layout.schema[name].dataType.simpleString()
            column_exprs[name] = (
                f"CAST({partition_value_expr(name, path_columns)} AS {data_type}) AS `{name}`"
            )
        depth = len(layout.partition_by)
        folder_expr = f"substring_index(substring_index({FILE_PATH}, '/', {-depth - 1}), '/', {depth}) AS {_FOLDER}"
        with listing_in_bulk(self.spark) if layout.many_folders else nullcontext():
            df = reader.load(list(map(without_wildcards, paths)), layout.file_format)
        return df.selectExpr(
            *column_exprs.values(),
            folder_expr,
            *(f"{sql} AS {name}" for name, sql in extra_columns.items()),
        )

    def _append(self, root: str, df: DataFrame, layout: DatasetLayout) -> None:
        path = f"{root}/{self.name}"
        if layout.many_folders and (
            mounted_path := Location(self.spark, path).mounted_path()
        ):
            Location(self.spark, path).make_folder()
            write_partitions(df, mounted_path, layout.partition_by)
        else:
            df.write.partitionBy(*layout.partition_by).mode("append").format(
                layout.file_format
            ).save(path)

    def _folders(self, root: str, layout: DatasetLayout) -> list[str]:
        location = Location(self.spark, f"{root}/{self.name}")
        if not layout.partition_by:
            return [""] if location.exists() else []
        pattern = "/".join(f"{name}=*" for name in layout.partition_by)
        if layout.many_folders and (mounted_path := location.mounted_path()):
            return sorted(glob(pattern, root_dir=mounted_path))
        return location.matches(pattern)

    def _unfinished(self) -> StagedCommit | None:
        return StagedCommit.unfinished(self.spark, self._root, self.name)

    def _claim(self) -> Location:
        return Location(self.spark, f"{self._root}/{JOURNAL}/{self.name}.claimed")

    def _refuse_foreign_folder(self) -> None:
        if Location(self.spark, self.path).children():
            raise FileExistsError(
                f"{self.path} is not a dataset and will not be overwritten"
            )


def _rebalance_partitions(df: DataFrame, layout: DatasetLayout) -> DataFrame:
    """Rebalance so that small partitions are written as one file and large ones are split across tasks."""
    return df.hint("rebalance", *layout.partition_by)


def _align_to_stored_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Cast ``df`` to the stored schema, filling missing columns with null and appending any new columns."""
    input_columns = {name: F.col(f"`{name}`") for name in df.columns}
    aligned_columns = [
        input_columns.pop(field.name, F.lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in stored_schema
    ]
    return df.select(*aligned_columns, *input_columns.values()).drop(SEGMENT_COLUMN)


def _find_partitions_with_keys(keys_df: DataFrame, scanned_df: DataFrame) -> list[str]:
    partitions_df = (
        join_null_safe(scanned_df, keys_df, keys_df.columns, "left_semi")
        .select(_FOLDER)
        .distinct()
    )
    return sorted(row[0] for row in partitions_df.collect())
