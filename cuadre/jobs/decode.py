"""Decode a directory tree of downloaded files into the input tables used by all other jobs."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from cuadre.functions import paths
from cuadre.functions.numbers import loose_amount, to_money, total
from cuadre.functions.sql import exprs, aliased_columns
from cuadre.jobs.build import screen_workbooks
from cuadre.keys import RUN_MONTH
from cuadre.plans.downloads import ROW_TABLES, USER_DICTIONARIES, DownloadTables
from cuadre.scratch import materialize
from cuadre.session import run_concurrently
from cuadre.sources import feeds
from cuadre.sources.datasets import Dataset
from cuadre.sources.tables import FrameTables, Tables
from cuadre.sources.tree import DownloadTree
from cuadre.sources.workbooks import get_ingest_outcome

_FILE_KEY = (RUN_MONTH, "source_file")
_LISTING_FILE = "export_files.parquet"


def _with_run_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        exprs(**{RUN_MONTH: paths.run_month(paths.run_folder("source_file"))})
    )


def decode_downloads(tables: DownloadTables, output: str) -> str:
    """Write each table to ``<output>/<name>.parquet``, partitioned by download month, and quarantine unreadable files.

    If ``tables`` is filtered by run or report, only rows from those files are overwritten. Existing unit costs are
    preserved if none are provided. Returns ``all``, ``partial`` or ``nothing``, depending on how many files were read.
    """
    spark, exports = tables.spark, tables.exports
    listing = Dataset(spark, output, _LISTING_FILE, [RUN_MONTH])
    files_to_replace = None
    if tables.runs or tables.reports:
        # Include previously listed files so that rows from files no longer in the tree are deleted.
        listings = [
            tables["export_files"],
            *([tables.narrow(listing.read())] if listing.exists() else []),
        ]
        files_to_replace = materialize(
            _with_run_month(
                reduce(DataFrame.union, (df.select("source_file") for df in listings))
            )
        )

    def write_or_upsert(target: Dataset, df: DataFrame) -> None:
        if files_to_replace is None:
            target.write(_with_run_month(df))
        else:
            target.upsert(_with_run_month(df), _FILE_KEY, files_to_replace)

    def write_row_table(name: str) -> None:
        target = Dataset(spark, output, f"{name}.parquet", [RUN_MONTH])
        if set(exports.reports) & set(ROW_TABLES[name]) or not target.exists():
            write_or_upsert(target, getattr(exports, name))

    def copy_lookup_table(name: str) -> None:
        target = Dataset(spark, output, f"{name}.parquet")
        if not (target.exists() and tables[name].isEmpty()):
            target.write(tables[name])

    run_concurrently(
        spark,
        partial(screen_workbooks, exports, output, files_to_replace),
        *(partial(write_row_table, name) for name in ROW_TABLES),
        *(
            partial(copy_lookup_table, name)
            for name in (*USER_DICTIONARIES, "unit_costs")
        ),
    )
    # Write the listing last: closes are selected from it, so a run must not be visible before its rows are written.
    write_or_upsert(listing, tables["export_files"])
    return get_ingest_outcome(exports.verdicts)


def decode_new_runs(
    spark: SparkSession, root: str, output: str, **input_tables: DataFrame
) -> tuple[list[str], str]:
    """Incrementally decode the runs added or changed since the stored listing. Return those runs and the ingest outcome.

    Among existing runs, only each store's latest is rescanned; older runs must be requested explicitly to be reprocessed.
    A run is added to the listing only after its rows are written, so an interrupted run is still treated as new.
    """
    listing = Dataset(spark, output, _LISTING_FILE)
    previous_listing = (
        listing.read() if listing.exists() else FrameTables(spark, {})["export_files"]
    )
    downloads = DownloadTree.since(root, previous_listing)
    runs = downloads.changed_runs(previous_listing)
    return runs, (
        decode_downloads(
            DownloadTables.from_tree(downloads, runs, **input_tables), output
        )
        if runs
        else "all"
    )


def compute_file_totals(verdicts: DataFrame, decoded_tables: Tables) -> DataFrame:
    """Add each file's ``row_count`` and total ``amount``, computed from the written tables, to its verdict."""
    amount_sources = (
        (decoded_tables["order_rows"], loose_amount("total")),
        *(
            (decoded_tables[name], "amount")
            for name in ("charge_rows", "payment_rows", "warehouse_fee_rows")
        ),
        (feeds.unpivot_daily_storage(decoded_tables["storage_rows"]), "cost"),
        (feeds.parse_cash_movements(decoded_tables["cash_lines"]), "net"),
        *((decoded_tables[name], "0") for name in ("inspection_rows", "stock_rows")),
    )
    amounts = reduce(
        DataFrame.union,
        (
            df.select("source_file", *aliased_columns(amount=to_money(expr)))
            for df, expr in amount_sources
        ),
    )
    file_totals = amounts.groupBy("source_file").agg(
        *aliased_columns(row_count="count(*)", amount=total("amount"))
    )
    return (
        verdicts.drop("row_count")
        .join(file_totals, "source_file", "left")
        .fillna(0, ["row_count", "amount"])
    )
