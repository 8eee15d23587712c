"""Shared helpers for the predefined queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadre.plans.close import Close
from cuadre.plans.downloads import USER_DICTIONARIES, DownloadTables
from cuadre.sources.schemas import SCHEMAS
from cuadre.sources.tables import ParquetTables, Tables


def build_close_plan(spark: SparkSession, data_dir: str) -> Close:
    """Build the close plan for every store and month in a directory of input tables."""
    return Close(ParquetTables(spark, data_dir))


def load_dictionaries(tables: Tables) -> dict[str, DataFrame]:
    """Load the user's dictionary tables, keyed by name."""
    return {name: tables[name] for name in USER_DICTIONARIES}


def load_undecoded_files(tables: Tables) -> DataFrame:
    """Union the undecoded files in ``download_files`` and ``workbooks``, preferring the former for duplicate paths."""
    download_files = tables["download_files"].select(*SCHEMAS["workbooks"].names)
    extra_workbooks = tables["workbooks"].join(
        download_files, "source_file", "left_anti"
    )
    return download_files.union(extra_workbooks.select(*download_files.columns))


def load_download_tables(
    spark: SparkSession, data_dir: str, *reports: str
) -> DownloadTables:
    """Return the input tables decoded from the raw files, optionally limited to the given reports."""
    tables = ParquetTables(spark, data_dir)
    return DownloadTables(
        load_undecoded_files(tables), reports=reports, **load_dictionaries(tables)
    )


def columns(df: DataFrame, names: str) -> DataFrame:
    """Select the columns listed in a whitespace-separated string."""
    return df.selectExpr(*names.split())
