"""Parse sales, bill and stock workbooks into the input tables, and flag files that fail validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cuadre.functions import paths
from cuadre.functions.dates import (
    cell_day,
    parse_local_timestamp,
    parse_excel_timestamp,
)
from cuadre.functions.numbers import (
    loose_amount,
    plain_amount,
    plain_count,
    sum_or_zero,
)
from cuadre.functions.sql import (
    exprs,
    case_when,
    is_in,
    literal,
    lookup,
    aliased_columns,
    only,
)
from cuadre.functions.text import matches, trim_whitespace, trim_to_null
from cuadre.glossary import Glossary
from cuadre.keys import RUN
from cuadre.operators.charges import CREDIT_NOTE, INVOICE
from cuadre.operators.skew import join_null_safe
from cuadre.sources.feeds import parse_cash_headers
from cuadre.sources.schemas import SCHEMAS, STOCK_STATES
from cuadre.sources.sheets import SHEET_KEY, select_mapped_columns

# The document type of each billing report, and the reports whose rows are stored as records.
DOCUMENT_TYPES = {"invoice": INVOICE, "credit_note": CREDIT_NOTE}
RECORD_REPORTS = ("sales", *DOCUMENT_TYPES)

# Sentinel run name that selects the latest run of each store.
LATEST_RUNS = "latest"

# The stock report's file name prefix, sheet name, and the label that marks the first of its three header rows.
STOCK_PREFIX = "stock_general_full"
STOCK_SHEET = "Resumen"
STOCK_ANCHOR = "código ml"
# Two stock columns share a name. Only the one under the inbound ("camino") group counts units in transit.
INBOUND_LABEL = "pendientes de ingreso"
INBOUND_GROUP = "camino"

_STOCK_LABELS_EXPR = (
    "transform(cells, cell -> lower("
    + trim_to_null("substring_index(cell, '\\n', 1)")
    + "))"
)
IS_STOCK_HEADER_START = f"array_contains({_STOCK_LABELS_EXPR}, '{STOCK_ANCHOR}')"

_LINEAGE_EXPRS = {
    "source_file": "source_file",
    "row_index": "row_index",
    "store": paths.store_folder("source_file"),
    "run_id": paths.run_folder("source_file"),
    "source_modified_at": "modified_at",
    "sheet": "sheet",
}
_FAILURE_MESSAGES = {
    "no_sheet": "The workbook lacks the sheet of its report.",
    "no_header": "No row near the top holds the expected column names.",
}


def _parse_cell_timestamp(text: str) -> str:
    return f"coalesce({parse_excel_timestamp(text)}, {parse_local_timestamp(trim_whitespace(text))})"


_CELL_PARSERS = {
    "string": str,
    "timestamp_ntz": _parse_cell_timestamp,
    "date": cell_day,
    "decimal": loose_amount,
    "long": plain_count,
    "double": lambda text: f"try_cast({text} AS DOUBLE)",
}
# Amounts in sales and bills may include a currency symbol. In these tables such values are not valid amounts.
_PLAIN_AMOUNT_TABLES = ("payment_rows", "warehouse_fee_rows")


def build_input_table(
    table_name: str,
    body: DataFrame,
    mapped_fields: DataFrame,
    extra_columns: Sequence[str] = (),
    **overrides: str,
) -> DataFrame:
    """Build the named input table from sheet rows, including any ``extra_columns`` as strings.

    ``overrides`` supplies SQL expressions for columns that are not read from cells.
    """
    if invalid_names := [name for name in extra_columns if not name.isidentifier()]:
        raise ValueError(
            f"Headers cannot feed {invalid_names}: a column name has only letters, digits and underscores."
        )
    derived_exprs = _LINEAGE_EXPRS | overrides
    schema = SCHEMAS[table_name]
    parsers = _CELL_PARSERS | (
        {"decimal": plain_amount} if table_name in _PLAIN_AMOUNT_TABLES else {}
    )
    columns = {
        field.name: derived_exprs.get(field.name)
        or parsers[field.dataType.typeName()](field.name)
        for field in schema
    }
    columns |= {name: name for name in extra_columns if name not in columns}
    return select_mapped_columns(
        body, mapped_fields, [name for name in columns if name not in derived_exprs]
    ).select(*aliased_columns(**columns))


def validate_files(
    file_metadata: DataFrame, tables: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return each file's validation result: its table's ``sheet`` and ``row_count``, or the ``failure`` reason.

    ``tables`` has one row per candidate table location in a file, with the columns ``has_header``,
    ``sheet`` and ``row_count``. ``errors`` has the ``error`` for each unreadable file.
    """
    best_candidates = tables.groupBy("source_file").agg(
        *aliased_columns(best="max(struct(has_header, sheet, row_count))")
    )
    failure_cases = {
        "error IS NOT NULL": "unreadable",
        "best IS NULL": "no_sheet",
        "NOT best.has_header": "no_header",
    }
    return (
        file_metadata.select("source_file", *RUN, "report")
        .join(errors.select("source_file", "error"), "source_file", "left")
        .join(best_candidates, "source_file", "left")
        .select(
            *("source_file", "best.sheet", *RUN, "report"),
            *aliased_columns(
                failure=case_when(failure_cases),
                message=f"coalesce(error, {lookup('failure', _FAILURE_MESSAGES)})",
                row_count="IF(failure IS NULL, best.row_count, 0)",
            ),
        )
    )


def validate_cash_files(file_metadata: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate settlement and release files, which must be UTF-8 and have the payment ID column in their first line."""
    file_stats = lines.groupBy("source_file").agg(
        *aliased_columns(
            is_text="bool_and(is_valid_utf8(line_text))",
            row_count="count_if(row_index > 1 AND line_text <> '')",
        )
    )
    files = file_metadata.select("source_file").join(file_stats, "source_file", "left")
    error_cases = {
        "is_text IS NULL": "The file is empty.",
        "NOT is_text": "The file is not UTF-8 text.",
    }
    tables = file_stats.join(
        parse_cash_headers(lines), "source_file", "left"
    ).withColumns(
        exprs(sheet=literal(None), has_header="coalesce(offsets.SOURCE_ID >= 0, false)")
    )
    return validate_files(
        file_metadata, tables, files.withColumns(exprs(error=case_when(error_cases)))
    )


def get_ingest_outcome(file_results: DataFrame) -> str:
    """Return ``all`` if every file was read successfully, ``nothing`` if none was, otherwise ``partial``."""
    num_files, num_failed = file_results.selectExpr(
        "count(*)", "count(failure)"
    ).first()
    return (
        "all"
        if num_failed == 0
        else "nothing" if num_failed == num_files else "partial"
    )


def with_latest_run_flag(file_results: DataFrame) -> DataFrame:
    """Add ``is_current``, true for files from their store's latest run. Failures in older runs are superseded."""
    latest_runs = file_results.groupBy("store").agg(
        *aliased_columns(latest_run="max(run_id)")
    )
    flagged = join_null_safe(file_results, latest_runs, ["store"]).withColumns(
        exprs(is_current="coalesce(run_id = latest_run, false)")
    )
    return flagged.drop("latest_run")


def with_current_run_flag(file_results: DataFrame, runs: Sequence[str]) -> DataFrame:
    """Add ``is_current``, true for files from ``runs`` (folder names or paths), or for all files if ``runs`` is empty."""
    predicates = [
        is_in("run_id", runs),
        *(
            paths.ends(paths.extract_run_path("source_file"), run)
            for run in runs
            if "/" in run
        ),
    ]
    if LATEST_RUNS in runs:
        file_results = with_latest_run_flag(file_results)
        predicates = [*predicates, "is_current"]
    return file_results.withColumns(
        exprs(is_current=f"({' OR '.join(predicates)}) IS TRUE" if runs else "true")
    )


def compute_build_status(file_results: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the build status for each store, plus an overall row with a null store.

    The state is ``failed`` if no file could be read and ``partial`` if a current file failed. Older failures leave it
    ``ok``. ``records`` has the ``source_file`` of each retained record.
    """

    def failed_files_expr(condition: str) -> str:
        return f"sort_array(collect_list({only('source_file', f'failure IS NOT NULL AND {condition}')}))"

    aggregations = aliased_columns(
        files_ok="count_if(failure IS NULL)",
        records=sum_or_zero("records"),
        failed_current=failed_files_expr("is_current"),
        failed_older=failed_files_expr("NOT is_current"),
    )
    files = file_results.join(
        records.groupBy("source_file").agg(*aliased_columns(records="count(*)")),
        "source_file",
        "left",
    )
    store_summary = (
        files.filter("store IS NOT NULL").groupBy("store").agg(*aggregations)
    )
    state_expr = case_when(
        {"files_ok = 0": "failed", "size(failed_current) > 0": "partial"}, "ok"
    )
    summary = store_summary.unionByName(
        files.agg(*aggregations), allowMissingColumns=True
    )
    return summary.withColumns(
        exprs(state=state_expr, older_only="state = 'ok' AND size(failed_older) > 0")
    )


def is_stock_file(path: str = "source_file") -> str:
    """Return a SQL predicate that checks whether the file is a stock report."""
    return f"startswith({paths.file_name(path)}, '{STOCK_PREFIX}')"


def stock_rows(rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Parse listings from stock workbooks, using the sheet row number as ``row_index``.

    The header spans three rows. A column's name is its bottom label, and its group is forward-filled from
    the top header row. The first line above the header that contains a date gives the snapshot time.
    """
    sheet_rows = rows.filter(
        f"sheet = '{STOCK_SHEET}' AND {is_stock_file()}"
    ).withColumns(exprs(labels=_STOCK_LABELS_EXPR))
    header_starts = (
        sheet_rows.filter(f"array_contains(labels, '{STOCK_ANCHOR}')")
        .groupBy(*SHEET_KEY)
        .agg(*aliased_columns(top="min(row_no)"))
    )
    rows_with_header_start = join_null_safe(
        sheet_rows, header_starts, SHEET_KEY, "inner"
    )

    group_label_expr = (
        "last(top_label, true) OVER (PARTITION BY source_file, sheet ORDER BY col_no)"
    )
    mapped_fields = (
        rows_with_header_start.filter("row_no BETWEEN top AND top + 2")
        .selectExpr(
            *SHEET_KEY, "row_no", "top", "posexplode(labels) AS (offset, label)"
        )
        .filter("label IS NOT NULL")
        .groupBy(*SHEET_KEY, *aliased_columns(col_no="offset + 1"))
        .agg(
            *aliased_columns(
                name="max_by(label, row_no)",
                top_label=f"max({only('label', 'row_no = top')})",
            )
        )
        .withColumns(
            exprs(
                group_label=group_label_expr,
                target=glossary.meaning("stock_column", "name"),
            )
        )
        .filter(
            f"name <> {literal(INBOUND_LABEL)} OR contains(group_label, '{INBOUND_GROUP}')"
        )
    )
    title_lines = (
        rows_with_header_start.filter("row_no < top")
        .withColumns(exprs(line="array_join(cells, ' ')"))
        .filter(matches("line", r"(?iU)[0-9]\s+de\s"))
        .groupBy(*SHEET_KEY)
        .agg(*aliased_columns(title_line="min_by(line, row_no)"))
    )
    body = join_null_safe(
        rows_with_header_start.filter("row_no > top"), title_lines, SHEET_KEY
    )
    listings = build_input_table(
        "stock_rows",
        body,
        mapped_fields,
        row_index="CAST(row_no AS BIGINT)",
        updated_text="title_line",
    )
    return listings.filter("listing_code IS NOT NULL")


def normalize_stock_listings(stock_rows: DataFrame) -> DataFrame:
    """Trim listing codes and SKUs, fill null counts with 0, and sum each listing's units across all stock states."""
    count_columns = (*STOCK_STATES, "aged", "sales30_units")
    return stock_rows.withColumns(
        exprs(
            row_no="CAST(row_index AS INT)",
            listing_code=trim_whitespace("listing_code"),
            sku=trim_to_null("sku"),
            total_units=" + ".join(f"coalesce({state}, 0)" for state in STOCK_STATES),
            **{name: f"coalesce({name}, 0)" for name in count_columns},
        )
    )
