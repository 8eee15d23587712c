"""Apply the accounting rules to raw Mexican sales and invoices to produce validated rows and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.paths import matches_name_or_path
from cuadre.keys import LINEAGE_COLUMNS, RUN
from cuadre.lazy import Steps, step
from cuadre.operators.charges import (
    CREDIT_NOTE,
    INVOICE,
    clean_charges,
    normalise_charges,
)
from cuadre.operators.rules import controls, fees, summaries, validation
from cuadre.operators.sales import AMOUNTS, clean_sales, is_from_site
from cuadre.operators.skew import join_null_safe
from cuadre.sources.tables import Tables

# Only the columns needed for accounting. The buyer's personal and invoicing details are never read.
ACCOUNTING_COLUMNS = (
    *LINEAGE_COLUMNS,
    *(
        "order_id",
        "pack_id",
        "sold_at",
        "status",
        "sku",
        "listing_id",
        "title",
        "units",
        "unit_price",
    ),
    *AMOUNTS,
)


class Validation(Steps):
    """Apply the accounting rules to all Mexican runs, or only to those containing the named sales export."""

    def __init__(self, tables: Tables, export: str | None = None):
        super().__init__(tables.spark)
        self.tables = tables
        self.export = export

    @step
    def source(self) -> DataFrame:
        df = (
            self.tables["order_rows"]
            .filter(is_from_site("mx"))
            .selectExpr(*ACCOUNTING_COLUMNS)
        )
        if self.export is None:
            return df
        selected_runs = (
            df.filter(matches_name_or_path("source_file", self.export))
            .select(*RUN)
            .distinct()
        )
        if selected_runs.isEmpty():
            raise FileNotFoundError(f"No Mexican sales export is named {self.export}")
        return join_null_safe(df, selected_runs, RUN, "left_semi")

    @step
    def allocated(self) -> DataFrame:
        return validation.allocate_packages(self.source)

    @step
    def checked(self) -> DataFrame:
        return validation.apply_row_rules(self.allocated)

    @step
    def validated(self) -> DataFrame:
        return validation.with_sales_channel(
            self.checked, normalise_charges(self.invoice_rows)
        )

    @step
    def invoice_rows(self) -> DataFrame:
        return self.tables["charge_rows"].filter(f"doc = '{INVOICE}'")

    @step
    def invoices(self) -> DataFrame:
        return clean_charges(self.invoice_rows, self.tables.glossary)

    @step
    def credit_notes(self) -> DataFrame:
        return clean_charges(
            self.tables["charge_rows"].filter(f"doc = '{CREDIT_NOTE}'"),
            self.tables.glossary,
        )

    @step
    def control_totals(self) -> DataFrame:
        return controls.control_totals(clean_sales(self.source), self.checked)

    @step
    def row_accounting(self) -> DataFrame:
        return controls.row_accounting(self.source, self.checked)

    @step
    def review_lists(self) -> DataFrame:
        return controls.review_lists(self.checked, self.source)

    @step
    def listings(self) -> DataFrame:
        return fees.listing_sku_map(self.checked)

    @step
    def fees_by_sku(self) -> DataFrame:
        return fees.fees_by_sku(self.invoices, self.listings)

    @step
    def account_costs(self) -> DataFrame:
        return fees.account_costs(self.invoices)

    @step
    def cost_breakdown(self) -> DataFrame:
        return fees.cost_breakdown(self.invoices)

    @step
    def charge_detail(self) -> DataFrame:
        return fees.charge_detail(
            self.of_validated_runs(self.invoices), self.listings, self.invoice_rows
        )

    @step
    def credit_note_lines(self) -> DataFrame:
        return self.of_validated_runs(
            self.tables["charge_rows"].filter(f"doc = '{CREDIT_NOTE}'")
        )

    @step
    def monthly_summary(self) -> DataFrame:
        return summaries.monthly_summary(self.checked, self.account_costs)

    @step
    def sku_summary(self) -> DataFrame:
        return summaries.sku_summary(self.checked, self.fees_by_sku)

    @step
    def runs(self) -> DataFrame:
        return self.source.select(*RUN).distinct()

    def of_validated_runs(self, df: DataFrame) -> DataFrame:
        """Filter to rows from runs whose sales are being validated."""
        return join_null_safe(df, self.runs, RUN, "left_semi")
