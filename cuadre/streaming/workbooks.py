"""Upsert incoming workbooks into the sales, invoice and credit-note datasets."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.paths import extract_run_path
from cuadre.functions.sql import exprs, literal, aliased_columns
from cuadre.glossary import Glossary
from cuadre.jobs import build
from cuadre.operators.skew import join_null_safe
from cuadre.plans.workbooks import Exports
from cuadre.scratch import materialize
from cuadre.session import run_concurrently
from cuadre.sources import tree
from cuadre.sources.datasets import Dataset
from cuadre.sources.workbooks import RECORD_REPORTS
from cuadre.streaming.runner import start_stream

_RUN_PATH = extract_run_path("source_file")


def _with_record_key(report: str, df: DataFrame) -> DataFrame:
    return df.withColumns(
        exprs(record_key=f"to_json(struct({', '.join(build.RECORD_KEYS[report])}))")
    )


class WorkbookUpsert:
    """Incrementally updates the three datasets to match a full build, regardless of file arrival order."""

    def __init__(self, spark: SparkSession, glossary: Glossary, output: str):
        self.glossary = glossary
        self.output = output
        self.datasets = {
            report: build.record_dataset(spark, output, report)
            for report in RECORD_REPORTS
        }
        self.quarantine = build.quarantine(spark, output)
        # Tracks the record keys in each source file. A redelivered file replaces its previous entries.
        self.sightings = Dataset(spark, output, "sightings", index_by=["source_file"])

    def start(self, workbooks: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream with the schema of the ``workbooks`` table."""
        return start_stream(workbooks, self.apply, self.output, "workbooks", every)

    def watch(self, root: str, every: str | None = None) -> StreamingQuery:
        """Start ingesting workbooks from a download folder.

        The file stream source skips empty files, so they are scanned for separately: in the whole tree at startup,
        then after each batch in that batch's run folders and any new ones.
        """
        spark = self.quarantine.spark
        scanned_folders = set(tree.run_folders(spark, root))
        self._quarantine_empty_files(tree.DownloadTree(spark, root))

        def process_batch(files: DataFrame, batch_id: int) -> None:
            validation_df = self.apply(files, batch_id)
            scanned_folders.difference_update(
                row[0]
                for row in validation_df.selectExpr(_RUN_PATH).distinct().collect()
            )
            pending_folders = [
                folder
                for folder in tree.run_folders(spark, root)
                if folder not in scanned_folders
            ]
            self._quarantine_empty_files(
                tree.DownloadTree(spark, root, pending_folders)
            )
            scanned_folders.update(pending_folders)

        return start_stream(
            tree.stream_workbooks(spark, root),
            process_batch,
            self.output,
            "workbooks",
            every,
        )

    def _quarantine_empty_files(self, downloads: tree.DownloadTree) -> None:
        empty_exports = Exports(downloads.empty_files, self.glossary)
        if not empty_exports.files.isEmpty():
            self.quarantine.upsert(empty_exports.verdicts, ["source_file"])

    def apply(self, files: DataFrame, batch_id: int) -> DataFrame:
        """Ingest one batch of files and return their validation results. Every step is idempotent."""
        exports = Exports(files.dropDuplicates(["source_file"]), self.glossary)
        exports.keep("order_rows", "charge_rows")
        report_dfs = build.sale_copies(exports.order_rows) | build.charge_copies(
            exports.charge_rows, self.glossary
        )
        report_dfs["sales"] = materialize(report_dfs["sales"])
        record_counts = (
            _with_record_key(report, df)
            .groupBy(
                *aliased_columns(report=literal(report)),
                "store",
                "source_file",
                "record_key",
            )
            .agg(*aliased_columns(copies="count(*)"))
            for report, df in report_dfs.items()
        )
        failed_df = exports.verdicts.filter("failure IS NOT NULL")
        run_concurrently(
            exports.spark,
            *(partial(self._merge, report, df) for report, df in report_dfs.items()),
            lambda: self.sightings.upsert(
                materialize(reduce(DataFrame.union, record_counts)), ["source_file"]
            ),
            partial(
                self.quarantine.upsert, failed_df, ["source_file"], exports.verdicts
            ),
        )
        return exports.verdicts

    def _merge(self, report: str, df: DataFrame) -> None:
        build.merge_records(
            self.datasets[report], materialize(build.newest_records(report, df))
        )

    def records(self) -> DataFrame:
        """Return a summary of each stored record, with its occurrence count across accepted files as ``copies``."""
        counts = (
            self.sightings.read()
            .groupBy("report", "record_key")
            .agg(*aliased_columns(copies="sum(copies)"))
        )
        stored = {
            name: build.read_for_outline(dataset, *build.RECORD_KEYS[name])
            for name, dataset in self.datasets.items()
        }
        summaries = (
            build.record_outline(
                report, _with_record_key(report, records), "record_key"
            )
            for report, records in stored.items()
        )
        counts = counts.withColumnRenamed("report", "dataset")
        return join_null_safe(
            reduce(DataFrame.union, summaries), counts, ["dataset", "record_key"]
        ).drop("record_key")
