"""Catalog of the download directory: its exports, its runs and the reports missing from each run."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions import paths
from cuadre.functions.dates import (
    parse_local_timestamp,
    month_of,
    month_start,
    add_months,
    parse_numeric_date,
)
from cuadre.functions.sql import (
    array,
    exprs,
    case_when,
    is_in,
    literal,
    aliased_columns,
    only,
    named_struct,
    with_pushdown_barrier,
)
from cuadre.functions.text import extract, matches, mentions, trim_whitespace
from cuadre.glossary import Glossary
from cuadre.keys import RUN
from cuadre.operators.skew import join_null_safe
from cuadre.sites import site_config_expr

# Notices that the platform prints at the top of incomplete sales exports and of bills that are still open.
INCOMPLETE_NOTICE = "no pudimos mostrar algunos datos"
OPEN_BILL_NOTICE = "podr[ií]a tener cambios hasta el cierre"

MANIFEST_NAME = "run_meta.json"
DEFAULT_SITE = "mx"

# Expected file count per report type in a complete run, excluding bills.
EXPECTED_REPORT_COUNTS = dict.fromkeys(
    (
        "sales",
        "settlement",
        "release",
        "collection",
        "withdraw",
        "after_collection",
        "account_statement",
    ),
    1,
)
EXPECTED_WAREHOUSE_REPORT_COUNTS = {
    "storage": 2,
    "stock": 1,
    "stock_movements": 1,
    "inspections": 1,
}
EXPECTED_BILL_COUNT = 3

# Reports that are retained for reference but not used in any calculation.
REPORTS_UNUSED_BY_CLOSE = (
    "collection",
    "withdraw",
    "after_collection",
    "account_statement",
    "stock_movements",
)

_MANIFEST_SCHEMA = "site STRING, month STRING, downloaded_at STRING, sales_window_months VARIANT, broken STRING"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"


def with_path_metadata(files_df: DataFrame, glossary: Glossary) -> DataFrame:
    """Add columns parsed from each file path: store, run, report type, seller and the period covered.

    ``report`` is null if the file is not an export or its name contains no glossary marker.
    """
    range_start, range_end = paths.parse_date_range("name")
    named_df = with_pushdown_barrier(
        files_df, "name", f"lower({paths.file_name('source_file')})"
    )
    return named_df.withColumns(
        exprs(
            is_export=paths.is_export("source_file"),
            store=paths.store_folder("source_file"),
            run_id=paths.run_folder("source_file"),
            report=only(glossary.longest_inside("file", "name"), "is_export"),
            seller_id=paths.extract_seller_id("name"),
            bill_month=only(paths.parse_bill_month("name"), "is_export"),
            range_start=range_start,
            range_end=range_end,
        )
    ).drop("name")


def resolve_export_path(
    files_df: DataFrame, name_or_path: str, export_type: str
) -> str:
    """Resolve a file name, stem, relative path or absolute path to a relative path. Ties go to the greatest path."""
    match_length = (
        f"IF({paths.ends('source_file', name_or_path)}, length(source_file), 0)"
    )
    matching_df = files_df.filter(
        paths.matches_name_or_path("source_file", name_or_path)
    )
    path = matching_df.selectExpr(
        f"max_by(source_file, struct({match_length}, source_file))"
    ).first()[0]
    if path is None:
        raise FileNotFoundError(f"No {export_type} is named {name_or_path}")
    return path


def mark_incomplete_as_failed(files_df: DataFrame) -> DataFrame:
    """Set ``failure`` for files that are empty or have an incomplete-data notice, keeping any existing value."""
    existing_failure = "failure" if "failure" in files_df.columns else "NULL"
    detected_failure = case_when(
        {
            "size_bytes <= 0": "empty",
            mentions("head_text", INCOMPLETE_NOTICE): "incomplete",
        }
    )
    return files_df.withColumns(
        exprs(failure=f"coalesce({existing_failure}, {detected_failure})")
    )


def with_data_loss_flags(files_df: DataFrame) -> DataFrame:
    """Add the ``feeds_close`` and ``lost_records`` flags. The ``failure`` input column is optional.

    ``lost_records`` marks failed sales exports and bills. Any close of the file's run is incomplete without them.
    """
    status_df = (
        files_df
        if "failure" in files_df.columns
        else files_df.withColumns(exprs(failure=literal(None)))
    )
    return status_df.withColumns(
        exprs(
            feeds_close=f"NOT {is_in('report', REPORTS_UNUSED_BY_CLOSE)}",
            lost_records="failure IS NOT NULL AND report IN ('sales', 'invoice', 'credit_note')",
        )
    )


def mark_failed_as_missing(files_df: DataFrame) -> DataFrame:
    """Treat files with a ``failure`` as missing so that they are never read as all-zero reports."""
    return files_df.withColumns(
        exprs(
            **{name: only(name, "failure IS NULL") for name in ("report", "bill_month")}
        )
    )


def with_notice_flags(files_df: DataFrame) -> DataFrame:
    """Flag the files whose ``head_text`` warns that rows are missing or that the bill may still change."""
    return files_df.withColumns(
        exprs(
            incomplete=mentions("head_text", INCOMPLETE_NOTICE),
            still_open=mentions("head_text", OPEN_BILL_NOTICE),
        )
    )


def get_incomplete_notices(catalog_df: DataFrame) -> DataFrame:
    """Return one ``notice`` per run with incomplete sales: the last notice line of its first incomplete export."""
    notice_line = f"element_at(filter(split(head_text, '\\n'), line -> {mentions('line', INCOMPLETE_NOTICE)}), -1)"
    incomplete_df = catalog_df.filter("report = 'sales' AND incomplete")
    return incomplete_df.groupBy(*RUN).agg(
        *aliased_columns(notice=f"min_by({trim_whitespace(notice_line)}, source_file)")
    )


def runs(files_df: DataFrame) -> DataFrame:
    """Return one row per download folder, with its manifest and a summary of its exports.

    The month arrays hold distinct months only, so they stay small regardless of a run's file count.
    """

    def collect_months(condition: str | None = None) -> str:
        return f"collect_set({only('bill_month', condition)})"

    is_manifest = f"source_file = concat_ws('/', store, run_id, '{MANIFEST_NAME}')"
    runs_df = (
        files_df.filter("startswith(run_id, '20')")
        .groupBy(*RUN)
        .agg(
            *aliased_columns(
                text=f"max({only('head_text', is_manifest)})",
                sales_files="count_if(report = 'sales')",
                incomplete_files="count_if(report = 'sales' AND incomplete)",
                failed_files="count_if(lost_records)",
                invoice_files="count_if(report = 'invoice')",
                bill_months=collect_months(),
                invoice_months=collect_months("report = 'invoice'"),
                open_months=collect_months("report = 'invoice' AND still_open"),
                payment_months=collect_months("report = 'payments'"),
                warehouse_months=collect_months("report = 'warehouse_fees'"),
            )
        )
    )
    return _with_manifest(runs_df)


def _with_manifest(runs_df: DataFrame) -> DataFrame:
    """Parse each run's manifest ``text``, treating it as empty if it is missing or not a valid JSON object.

    In that case the site defaults to Mexico and the period to the month before the run date.
    """
    is_single_object = (
        matches("text", r"(?s)^\s*\{.*\}\s*\z")
        + " AND json_array_length(concat('[', text, ']')) = 1"
    )
    manifest_period = extract(
        "manifest.month", r"^(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])\z", 0
    )
    manifest_window = extract(
        "to_json(manifest.sales_window_months)", r"^[1-9][0-9]*\z", 0
    )
    is_window_in_range = "window_months <= 12 * (year(downloaded_at) - 1)"
    return runs_df.withColumns(
        exprs(
            run_date=parse_numeric_date(
                "run_id", "(?s)^([0-9]{4})([0-9]{2})([0-9]{2}).*", "$1-$2-$3"
            ),
            parsed=f"from_json(text, {literal(_MANIFEST_SCHEMA)}, {_STRICT_JSON_OPTIONS})",
            has_manifest=f"coalesce({is_single_object} AND parsed.broken IS NULL, false)",
            manifest=only("parsed", "has_manifest"),
            site=f"IF(manifest.site <> '', lower(manifest.site), '{DEFAULT_SITE}')",
            period=f"coalesce({manifest_period}, {month_of('add_months(run_date, -1)')})",
            downloaded_at=parse_local_timestamp("manifest.downloaded_at"),
            window_months=f"try_cast({manifest_window} AS INT)",
            window_start=only(
                "add_months(downloaded_at, -window_months)", is_window_in_range
            ),
        )
    ).drop("text", "parsed", "manifest")


def missing_exports(runs_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Return the expected reports that are missing from each run. Empty files count as missing.

    A run requires bills for its period and the next two months, excluding months that start after the run date.
    """

    def build_expectation(
        report: str, file_count: int = 1, month: str | None = None, due: str = "true"
    ) -> str:
        return named_struct(
            report=literal(report),
            bill_month=month or literal(None),
            expected=f"{file_count}L",
            due=due,
        )

    has_warehouse = f"coalesce({site_config_expr('has_warehouse')}, true)"
    bill_months = [
        add_months("period", offset) for offset in range(EXPECTED_BILL_COUNT)
    ]
    expectations = [
        *(
            build_expectation(report, count)
            for report, count in EXPECTED_REPORT_COUNTS.items()
        ),
        *(
            build_expectation(report, count, due=has_warehouse)
            for report, count in EXPECTED_WAREHOUSE_REPORT_COUNTS.items()
        ),
        *(
            build_expectation(
                "invoice", month=month, due=f"{month_start(month)} <= run_date"
            )
            for month in bill_months
        ),
    ]
    dated_runs_df = runs_df.filter("period IS NOT NULL AND run_date IS NOT NULL")
    expected_df = (
        dated_runs_df.selectExpr(*RUN, f"inline({array(expectations)})")
        .filter("due")
        .drop("due")
    )
    actual_df = catalog_df.groupBy(
        *RUN,
        "report",
        *aliased_columns(bill_month=only("bill_month", "report = 'invoice'")),
    ).agg(
        *aliased_columns(
            found="count_if(size_bytes > 0)", empty_files="count_if(size_bytes <= 0)"
        )
    )
    return (
        join_null_safe(expected_df, actual_df, [*RUN, "report", "bill_month"])
        .fillna(0, ["found", "empty_files"])
        .filter("found < expected")
        .withColumns(
            exprs(affects_close=f"NOT {is_in('report', REPORTS_UNUSED_BY_CLOSE)}")
        )
    )
