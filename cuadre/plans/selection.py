"""Select the closes to process from the download directory listing."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from cuadre.functions.paths import run_month
from cuadre.functions.sql import exprs, is_in, literal
from cuadre.keys import STORE_MONTH_KEY, RUN_MONTH
from cuadre.lazy import Steps, step
from cuadre.operators.close import billing, provenance, selection
from cuadre.scratch import materialize
from cuadre.sources import catalog
from cuadre.sources.tables import Tables


@dataclass(frozen=True)
class Scope:
    """Filters for the closes to process: months as ``YYYY-MM``, stores and countries. An empty list means all."""

    periods: Sequence[str] = ()
    stores: Sequence[str] = ()
    sites: Sequence[str] = ()

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to rows in scope, using whichever of ``period``, ``store`` and ``site`` are present."""
        for column, allowed_values in (
            ("period", self.periods),
            ("store", self.stores),
            ("site", self.sites),
        ):
            if allowed_values and column in df.columns:
                df = df.filter(is_in(column, allowed_values))
        return df


class Selection(Steps):
    """Catalog the downloaded files and select the run for each close."""

    def __init__(self, tables: Tables, scope: Scope = Scope()):
        super().__init__(tables.spark)
        self.tables = tables
        self.scope = scope

    def table(self, name: str) -> DataFrame:
        """Return an input table, filtering out stores not in scope and pruning partitions that no close reads."""
        df = self.scope.narrow(self.tables[name])
        return (
            df.filter(is_in(RUN_MONTH, self.run_months)).drop(RUN_MONTH)
            if RUN_MONTH in df.columns
            else df
        )

    @step
    def run_months(self) -> list[str]:
        """Download months of the selected runs. Safe to collect: there is at most one row per calendar month."""
        return [
            row[0]
            for row in self.closes.selectExpr(run_month("run_id")).distinct().collect()
        ]

    @step
    def downloaded(self) -> DataFrame:
        """All files with path metadata and notice flags, including failed files, manifests and unrecognized files."""
        files_with_metadata = catalog.with_path_metadata(
            self.tables["export_files"], self.tables.glossary
        )
        return catalog.with_notice_flags(
            catalog.with_data_loss_flags(files_with_metadata)
        )

    @step
    def files(self) -> DataFrame:
        """Downloaded files, with failed files treated as missing reports."""
        return catalog.mark_failed_as_missing(self.downloaded)

    @step
    def exports(self) -> DataFrame:
        return self.files.filter("is_export")

    @step
    def runs(self) -> DataFrame:
        return catalog.runs(self.files)

    @step
    def missing_exports(self) -> DataFrame:
        return catalog.missing_exports(self.runs, self.exports)

    @step
    def unusable_downloads(self) -> DataFrame:
        return self.scope.narrow(selection.unusable_downloads(self.runs))

    @step
    def stranded_months(self) -> DataFrame:
        return self.scope.narrow(selection.stranded_months(self.runs))

    @step
    def months_in_scope(self) -> DataFrame:
        """Store-months whose stored results a job overwrites: its closes and months that can no longer be closed."""
        return materialize(
            self.closes.select(*STORE_MONTH_KEY, "site").unionByName(
                self.stranded_months
            )
        )

    @step
    def may_have_failures(self) -> bool:
        """Whether the listing has validation results, which exist only if it was built by decoding the files."""
        return "failure" in self.tables["export_files"].columns

    @step
    def chosen_runs(self) -> DataFrame:
        """The selected run for each store and month in scope, ignoring the country filter."""
        return materialize(
            replace(self.scope, sites=()).narrow(selection.select_runs(self.runs))
        )

    @step
    def failed_downloads(self) -> DataFrame:
        preferred_runs = self.chosen_runs
        if self.may_have_failures:
            preferred_runs = selection.select_runs(catalog.runs(self.downloaded))
        return self.scope.narrow(
            provenance.failed_downloads(
                self.downloaded, self.chosen_runs, preferred_runs
            )
        )

    @step
    def closes(self) -> DataFrame:
        """One row per close in scope, with any failed preferred run. Materialized because nearly every step joins it."""
        selected_runs = self.scope.narrow(self.chosen_runs)
        if not self.may_have_failures:
            return selected_runs.withColumns(
                exprs(lost_run=literal(None), lost_files="0L")
            )
        self.keep("failed_downloads")
        return materialize(
            provenance.with_failed_preferred_run(selected_runs, self.failed_downloads)
        )

    @step
    def dated_closes(self) -> DataFrame:
        """Closes with each store's billing cycle start day."""
        return billing.with_cycle_day(
            self.closes, self.table("charge_rows"), self.exports
        )
