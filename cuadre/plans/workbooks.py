"""Parse binary workbooks into sales and charge rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuadre.functions.paths import has_extension
from cuadre.functions.sql import exprs, is_in, lookup
from cuadre.glossary import Glossary
from cuadre.lazy import Steps, step
from cuadre.operators.skew import join_null_safe
from cuadre.sources import sheets, workbooks
from cuadre.sources.catalog import with_path_metadata
from cuadre.sources.xlsx import decode_workbooks


class Sheets(Steps):
    """Extract rows, headers and field names from arbitrary workbooks. Each file is decoded once."""

    def __init__(self, files: DataFrame):
        super().__init__(files.sparkSession)
        self.files = files

    @step
    def rows(self) -> DataFrame:
        return decode_workbooks(self.files.filter(has_extension("source_file", "xlsx")))

    @step
    def headers(self) -> DataFrame:
        return sheets.detect_header_rows(self.rows)

    @step
    def fields(self) -> DataFrame:
        self.keep("headers")
        return sheets.derive_field_names(self.rows, self.headers)

    @step
    def body(self) -> DataFrame:
        self.keep("headers")
        return sheets.get_body_rows(self.rows, self.headers)


class Exports(Sheets):
    """Validate Mexican sales exports and bills, and extract raw rows from the valid files."""

    # SQL predicate: the sheet is the one expected to contain the data for this report type.
    is_main_sheet = (
        f"sheet = IF(report = 'sales', '{sheets.SALES_SHEET}', '{sheets.BILL_SHEET}')"
    )

    def __init__(
        self,
        files: DataFrame,
        glossary: Glossary,
        reports: Sequence[str] = workbooks.RECORD_REPORTS,
    ):
        super().__init__(
            with_path_metadata(files, glossary).filter(is_in("report", reports))
        )
        self.glossary = glossary
        self.reports = reports

    @step
    def verdicts(self) -> DataFrame:
        self.keep("headers")
        return self._screen(
            self.files, self.headers.withColumns(exprs(has_header="method = 'anchor'"))
        )

    @step
    def order_rows(self) -> DataFrame:
        return self._by_glossary("order_rows", self._accepted("sales"), "sales_column")

    @step
    def charge_rows(self) -> DataFrame:
        body = self._accepted(*workbooks.DOCUMENT_TYPES)
        doc_type = lookup("report", workbooks.DOCUMENT_TYPES)
        return self._by_glossary("charge_rows", body, "charge_column", doc=doc_type)

    def _screen(self, files: DataFrame, headers: DataFrame) -> DataFrame:
        main_sheets = headers.join(
            files.select("source_file", "report"), "source_file"
        ).filter(self.is_main_sheet)
        non_xlsx_files = files.filter(f"NOT {has_extension('source_file', 'xlsx')}")
        errors = self.rows.filter("sheet IS NULL").select("source_file", "error")
        errors = errors.union(
            non_xlsx_files.selectExpr(
                "source_file", "'Only .xlsx workbooks can be read.'"
            )
        )
        return workbooks.validate_files(
            files,
            main_sheets.withColumns(exprs(row_count="filled_rows - head_rows")),
            errors,
        )

    def _accepted(self, *reports: str) -> DataFrame:
        self.keep("verdicts", "fields")
        valid_files = self.verdicts.filter(
            f"failure IS NULL AND {is_in('report', reports)}"
        )
        return join_null_safe(
            self.body,
            valid_files.select(*sheets.SHEET_KEY, "report"),
            sheets.SHEET_KEY,
            "inner",
        )

    def _by_glossary(
        self, table_name: str, body: DataFrame, kind: str, **column_exprs: str
    ) -> DataFrame:
        """Build an input table with every column in the glossary, including those missing from the table's schema."""
        field_mapping = self.fields.withColumns(
            exprs(target=self.glossary.meaning(kind, "field"))
        )
        return workbooks.build_input_table(
            table_name,
            body,
            field_mapping,
            sorted(set(self.glossary.terms(kind).values())),
            **column_exprs,
        )
