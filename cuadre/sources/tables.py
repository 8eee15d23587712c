"""Access to the decoded downloads as the input tables for every job."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cuadre.glossary import Glossary
from cuadre.keys import ROW_KEY
from cuadre.lazy import Steps, step
from cuadre.session import tune_shuffle_partitions
from cuadre.sources.datasets import Dataset
from cuadre.sources.schemas import SCHEMAS, require_columns

# By default a file stream ignores files over a week older than the newest one, which could skip copied downloads.
KEEP_OLD_FILES_OPTIONS = {"maxFileAge": "36500d"}

# Tables whose rows are much more expensive to parse than to read.
_PARSE_HEAVY_TABLES = ("order_rows", "charge_rows", "cash_lines", "storage_rows")
_RAW_FILE_TABLES = ("workbooks", "download_files")
# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 * 2**20


class Tables(Steps, ABC):
    """Provides the tables in :mod:`cuadre.sources.schemas` by name, e.g. ``tables["order_rows"]``."""

    def __getitem__(self, name: str) -> DataFrame:
        return self.once(f"table {name}", lambda: self._open(name))

    @step
    def glossary(self) -> Glossary:
        return Glossary.load(self["glossary"])

    @abstractmethod
    def _open(self, name: str) -> DataFrame:
        """Load the named table, or raise an error listing its missing columns."""


def _get_scan_size(df: DataFrame) -> tuple[int, int]:
    """Return the file count and size in bytes of a plain scan, reusing Spark's existing file listing."""
    scan = df._jdf.queryExecution().optimizedPlan().collectLeaves().head()
    compression_factor = float(
        df.sparkSession.conf.get("spark.sql.sources.fileCompressionFactor")
    )
    return len(df._jdf.inputFiles()), int(
        scan.stats().sizeInBytes() / compression_factor
    )


class ParquetTables(Tables):
    """Tables stored as ``<folder>/<name>.parquet``, each a file or a folder of files."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self._folder = str(folder).rstrip("/")

    def _open(self, name: str) -> DataFrame:
        """Read the table, repartitioning it if expensive parsing would otherwise run in too few tasks."""
        dataset = Dataset(self.spark, self._folder, f"{name}.parquet")
        df = require_columns(
            (
                dataset.read()
                if dataset.exists()
                else self.spark.read.parquet(dataset.path)
            ),
            name,
        )
        num_files, size_bytes = _get_scan_size(df)
        tune_shuffle_partitions(self.spark, size_bytes)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_splits = size_bytes // _MIN_SPLIT_BYTES
        if name in _RAW_FILE_TABLES and num_files < num_cores:
            return df.repartition(max(num_cores, num_splits), "source_file")
        if name in _PARSE_HEAVY_TABLES and num_files + num_splits < num_cores / 2:
            return df.repartition(num_cores, *ROW_KEY)
        return df

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, processing existing files and then new ones as they arrive."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).options(
            **KEEP_OLD_FILES_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A stream's path must be a folder or a glob. The braces make a glob that also matches a single file.
        return reader.parquet(f"{self._folder}/{{{name}}}.parquet")


class FrameTables(Tables):
    """Tables backed by caller-supplied DataFrames. Tables that are not supplied are empty."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame]):
        super().__init__(spark)
        self._frames = frames

    def _open(self, name: str) -> DataFrame:
        if name in self._frames:
            return require_columns(self._frames[name], name)
        return self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
