"""Parse the smaller reports into typed tables: cash feeds, warehouse inspections and storage costs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import parse_day_first_date, parse_utc_timestamp
from cuadre.functions.numbers import to_money, plain_amount
from cuadre.functions.sql import exprs, literal, aliased_columns, only, named_struct
from cuadre.functions.text import normalize_id, substitute
from cuadre.glossary import Glossary
from cuadre.keys import LINEAGE_COLUMNS
from cuadre.operators.skew import join_null_safe

RELEASE_MARKER = "reserve-release-"

# Fields read from settlement files, followed by those read from release files.
CASH_FIELDS = (
    "SOURCE_ID",
    "TRANSACTION_DATE",
    "TRANSACTION_TYPE",
    "TRANSACTION_AMOUNT",
    "FEE_AMOUNT",
    "TAXES_AMOUNT",
    "REAL_AMOUNT",
    "DATE",
    "NET_CREDIT_AMOUNT",
    "NET_DEBIT_AMOUNT",
)

# The storage report's daily detail and summary sheet names, and the header row index of both.
STORAGE_DETAIL = "Detalle"
STORAGE_SUMMARY = "Resumen"
STORAGE_HEADER_ROW = 5

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def _split_line(line: str) -> str:
    """Return a SQL expression that splits a semicolon-delimited line into fields, preserving their quotes."""
    quote_aware_split = f"regexp_extract_all(concat(';', {line}), {literal(f';((?:{_QUOTED_FIELD_PATTERN})?[^;]*+)')}, 1)"
    return f"""IF(contains({line}, '"'), {quote_aware_split}, split({line}, ';'))"""


def _unquote(field: str) -> str:
    unquoted = substitute(field, f"^{_QUOTED_FIELD_PATTERN}", "$1")
    return f"""IF(startswith({field}, '"'), replace({unquoted}, '""', '"'), {field})"""


def cash_feed_expr(path: str = "source_file") -> str:
    """Return a SQL expression that classifies a cash file as ``release`` or ``settlement`` by its path."""
    return f"IF(contains({path}, '{RELEASE_MARKER}'), 'release', 'settlement')"


def parse_cash_headers(
    cash_lines_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Return each cash file's header offsets for the known fields (-1 if absent), plus any ``passthrough_columns``."""
    names = f"transform({_split_line('line_text')}, name -> {_unquote('name')})"
    offsets = named_struct(
        **{
            name: f"CAST(array_position(names, '{name}') - 1 AS INT)"
            for name in CASH_FIELDS
        }
    )
    headers_df = cash_lines_df.filter("row_index = 1 AND line_text <> ''")
    return headers_df.select(
        "source_file",
        *passthrough_columns,
        *aliased_columns(names=names, offsets=offsets),
    ).drop("names")


def parse_cash_movements(
    cash_lines_df: DataFrame, headers_df: DataFrame | None = None
) -> DataFrame:
    """Parse each line using its file's header. Timestamps are converted to UTC and unparseable amounts default to 0.

    ``headers_df`` is only needed when the input does not include the header rows, as in a stream.
    """

    def parse_amount(field: str) -> str:
        return f"coalesce({plain_amount(field)}, 0)"

    def choose_by_feed(settlement_expr: str, release_expr: str) -> str:
        return f"IF(feed = 'settlement', {settlement_expr}, {release_expr})"

    data_lines_df = cash_lines_df.filter("row_index > 1 AND line_text <> ''")
    net_released = (
        f"{parse_amount('NET_CREDIT_AMOUNT')} - {parse_amount('NET_DEBIT_AMOUNT')}"
    )
    return (
        join_null_safe(
            data_lines_df,
            parse_cash_headers(cash_lines_df) if headers_df is None else headers_df,
            ["source_file"],
            "inner",
        )
        .withColumns(exprs(fields=_split_line("line_text")))
        .select(
            *LINEAGE_COLUMNS,
            *aliased_columns(
                **{
                    name: _unquote(f"get(fields, offsets.{name})")
                    for name in CASH_FIELDS
                }
            ),
        )
        .select(
            *LINEAGE_COLUMNS,
            *aliased_columns(
                feed=cash_feed_expr(),
                payment_id=normalize_id("SOURCE_ID"),
                movement_type=only(
                    "TRANSACTION_TYPE", "feed = 'settlement' AND TRANSACTION_TYPE <> ''"
                ),
                moved_at=parse_utc_timestamp(
                    choose_by_feed("TRANSACTION_DATE", "`DATE`")
                ),
                gross=choose_by_feed(parse_amount("TRANSACTION_AMOUNT"), "0"),
                fee=choose_by_feed(parse_amount("FEE_AMOUNT"), "0"),
                tax=choose_by_feed(parse_amount("TAXES_AMOUNT"), "0"),
                net=to_money(choose_by_feed(parse_amount("REAL_AMOUNT"), net_released)),
            ),
        )
    )


def parse_return_inspections(
    inspections_df: DataFrame, glossary: Glossary
) -> DataFrame:
    """Parse inspection rows and translate known English values to Spanish. Unknown values pass through."""
    columns_to_translate = ("product_state", "review_result", "money_state")
    return inspections_df.withColumns(
        exprs(
            order_id=normalize_id("order_id"),
            reviewed_on=parse_day_first_date("reviewed_on", "-"),
            **{
                name: f"coalesce({glossary.meaning('english', name)}, {name})"
                for name in columns_to_translate
            },
        )
    )


def unpivot_daily_storage(storage_df: DataFrame) -> DataFrame:
    """Unpivot the storage reports, which have one column per day, into cost per SKU and day."""
    detail_df = storage_df.filter(f"sheet = '{STORAGE_DETAIL}'")
    header_dates_df = detail_df.filter(f"row_index = {STORAGE_HEADER_ROW}").select(
        "source_file",
        *aliased_columns(
            days=f"transform(cells, cell -> {parse_day_first_date('cell', '/')})"
        ),
    )
    return (
        join_null_safe(
            detail_df.filter(f"row_index > {STORAGE_HEADER_ROW}"),
            header_dates_df,
            ["source_file"],
            "inner",
        )
        .selectExpr(
            *LINEAGE_COLUMNS,
            "days",
            "get(cells, 0) AS sku",
            "posexplode(cells) AS (offset, cell)",
        )
        .select(
            *LINEAGE_COLUMNS,
            "sku",
            *aliased_columns(
                col_no="offset + 1",
                stored_on="get(days, offset)",
                cost=plain_amount("cell"),
            ),
        )
        .filter("stored_on IS NOT NULL AND cost IS NOT NULL")
    )


def extract_storage_totals(storage_df: DataFrame) -> DataFrame:
    """Return each storage report's grand total: the last number in the summary sheet's ``Total`` column.

    Falls back to the last column if there is no ``Total`` header.
    """
    summary_df = storage_df.filter(f"sheet = '{STORAGE_SUMMARY}'")
    total_offset = "CAST(coalesce(nullif(array_position(cells, 'Total'), 0), size(cells)) - 1 AS INT)"
    offsets_df = summary_df.filter(f"row_index = {STORAGE_HEADER_ROW}").select(
        "source_file", *aliased_columns(offset=total_offset)
    )
    return (
        join_null_safe(
            summary_df.filter(f"row_index > {STORAGE_HEADER_ROW}"),
            offsets_df,
            ["source_file"],
            "inner",
        )
        .withColumns(exprs(figure=plain_amount("get(cells, offset)")))
        .filter("figure IS NOT NULL")
        .groupBy("source_file")
        .agg(*aliased_columns(accrued="max_by(figure, row_index)"))
    )
