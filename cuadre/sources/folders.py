"""Read and write Parquet datasets with very many small partitions, such as one per seller and month.

The directory layout matches ``partitionBy``; only the overhead differs. Spark parses and commits every partition
on the driver, and on a mounted filesystem its writer may spawn a process for each file and folder it creates.
Its scan keeps every file's status on the driver and spends far longer opening a small file than reading its rows.
"""

from __future__ import annotations

import os
import re
import sys
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import batched, chain, groupby
from operator import itemgetter
from threading import Lock
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from cuadre.filesystem import FILE_PATH

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's placeholder for null in partition folder names, and the characters it escapes in them.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_BATCHES_PER_ROW_GROUP = 8
# In files below this row count, dictionary encoding and statistics cost more to write and parse than they save.
_SMALL_ROW_COUNT = 128
_FOLDERS_PER_TASK, _BATCH_ROWS = 2000, 10_000
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_LISTING_LOCK = Lock()


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism, unless already set, so that each task lists many folders."""
    with _LISTING_LOCK:
        if is_unset := spark.conf.get(_LISTING_TASKS, None) is None:
            spark.conf.set(
                _LISTING_TASKS,
                _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            )
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_LISTING_TASKS)


def partition_value_expr(column: str, partition_by: Sequence[str]) -> str:
    """Return a SQL expression for a partition column's string value in the file path. Filters on it prune files."""
    depth = len(partition_by) - partition_by.index(column)
    encoded_value = f"substr(substring_index(substring_index({FILE_PATH}, '/', {-depth - 1}), '/', 1), {len(column) + 2})"
    return (
        f"nullif(url_decode(replace({encoded_value}, '+', '%2B')), '{NULL_PARTITION}')"
    )


def parse_partition_values(
    folder: str, partition_by: Sequence[str]
) -> dict[str, str | None]:
    """Parse the partition values from a folder name."""
    encoded_values = (part.partition("=")[2] for part in folder.split("/"))
    return dict(
        zip(
            partition_by,
            (
                None if value == NULL_PARTITION else unquote(value)
                for value in encoded_values
            ),
        )
    )


def write_partitions(
    df: DataFrame, mounted_path: str, partition_by: Sequence[str]
) -> None:
    """Append each task's rows to their partition folders under a path mounted on all executors.

    Files are renamed into place once complete, and task retries reuse the same names, so no rows are duplicated.
    The write as a whole is not atomic: read the output only after this function returns.
    """
    data_schema = df.drop(*partition_by).schema
    arrow_schema = to_arrow_schema(data_schema.toNullable())
    job_id = uuid.uuid4()
    writer_options = {
        "store_schema": False,
        "store_decimal_as_integer": True,
        "write_page_checksum": True,
    }

    def split_by_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
        for batch in batches:
            data_batch = batch.select(arrow_schema.names).cast(arrow_schema)
            start = 0
            for partition_values, group in groupby(
                zip(*(batch[name].to_pylist() for name in partition_by))
            ):
                length = len(list(group))
                yield partition_values, data_batch.slice(start, length)
                start += length

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for file_index, (partition_values, group) in enumerate(
            groupby(split_by_partition(batches), itemgetter(0))
        ):
            encoded_values = (
                _ESCAPE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
                for value in partition_values
            )
            folder = os.path.join(
                mounted_path, *map("=".join, zip(partition_by, encoded_values))
            )
            file_name = f"part-{task_context.partitionId():05d}-{job_id}-{file_index}.snappy.parquet"
            temp_path = f"{folder}/.{file_name}.{task_context.taskAttemptId()}"
            os.makedirs(folder, exist_ok=True)
            row_groups = map(
                pa.Table.from_batches,
                batched(map(itemgetter(1), group), _BATCHES_PER_ROW_GROUP),
            )
            first_row_group = next(row_groups)
            file_options = dict.fromkeys(
                ("use_dictionary", "write_statistics"),
                len(first_row_group) >= _SMALL_ROW_COUNT,
            )
            with pa.OSFile(temp_path, "wb") as file, pa.BufferedOutputStream(
                file, 2**16
            ) as stream:
                with pq.ParquetWriter(
                    stream, arrow_schema, **writer_options, **file_options
                ) as writer:
                    for row_group in chain([first_row_group], row_groups):
                        writer.write_table(row_group)
            os.replace(temp_path, f"{folder}/{file_name}")
        yield from ()

    partition_exprs = (
        f"coalesce(nullif(string(`{name}`), ''), '{NULL_PARTITION}') AS `{name}`"
        for name in partition_by
    )
    keyed_df = df.selectExpr(
        *partition_exprs, *(f"`{name}`" for name in data_schema.names)
    )
    keyed_df.sortWithinPartitions(*partition_by).mapInArrow(
        write_batches, "nothing boolean"
    ).collect()


def read_partitions(
    spark: SparkSession,
    mounted_path: str,
    folders: Sequence[str],
    partition_by: Sequence[str],
    read_schema: StructType,
) -> DataFrame:
    """Read the ``read_schema`` columns from the folders under a mounted path. Columns missing from a file are null.

    Executors list the folders and the file paths are then repartitioned, so a large folder is read by many tasks.
    """
    data_schema = StructType(
        [field for field in read_schema if field.name not in partition_by]
    )
    path_columns = [name for name in partition_by if name in read_schema.names]
    scan_schema = StructType(
        [*data_schema, *(StructField(name, StringType()) for name in path_columns)]
    )
    arrow_data_schema = to_arrow_schema(data_schema)
    arrow_scan_schema = to_arrow_schema(scan_schema)

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = (
                (folder, name)
                for folder in batch["folder"].to_pylist()
                for name in os.listdir(f"{mounted_path}/{folder}")
            )
            paths = [
                f"{folder}/{name}"
                for folder, name in entries
                if not name.startswith((".", "_"))
            ]
            yield pa.record_batch({"path": pa.array(paths, pa.string())})

    def combine_chunks(chunks: list[tuple[dict, pa.RecordBatch]]) -> pa.RecordBatch:
        data_columns = pa.concat_batches([chunk for _, chunk in chunks]).columns
        partition_columns = (
            list(
                chain.from_iterable(
                    [partition[name]] * len(chunk) for partition, chunk in chunks
                )
            )
            for name in path_columns
        )
        return pa.record_batch(
            [
                *data_columns,
                *(pa.array(values, pa.string()) for values in partition_columns),
            ],
            schema=arrow_scan_schema,
        )

    def iter_file_batches(path: str) -> Iterator[pa.RecordBatch]:
        with pa.OSFile(f"{mounted_path}/{path}") as file:
            reader = pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            for batch in reader.iter_batches(
                _BATCH_ROWS, columns=arrow_data_schema.names, use_threads=False
            ):
                if batch.schema != arrow_data_schema:
                    for field in (
                        field
                        for field in arrow_data_schema
                        if field.name not in reader.schema_arrow.names
                    ):
                        batch = batch.append_column(
                            field, pa.nulls(len(batch), field.type)
                        )
                    batch = batch.select(arrow_data_schema.names).cast(
                        arrow_data_schema
                    )
                yield batch

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, row_count = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in iter_file_batches(path):
                chunks.append((parse_partition_values(path, partition_by), chunk))
                if (row_count := row_count + len(chunk)) >= _BATCH_ROWS:
                    yield combine_chunks(chunks)
                    chunks, row_count = [], 0
        if chunks:
            yield combine_chunks(chunks)

    num_tasks = max(
        len(folders) // _FOLDERS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    folders_df = spark.createDataFrame(
        pa.table({"folder": pa.array(folders, pa.string())})
    )
    df = (
        folders_df.mapInArrow(list_files, "path string")
        .repartition(num_tasks, "path")
        .mapInArrow(read_files, scan_schema)
    )
    return df.select(
        *(df[f"`{field.name}`"].cast(field.dataType) for field in read_schema)
    )
