"""Parse raw sales rows into typed columns. Missing values stay null and are never imputed here."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import (
    month_of,
    infer_nearest_year,
    parse_partial_timestamp,
    spanish_time,
)
from cuadre.functions.numbers import loose_amount, loose_count, sum_non_null
from cuadre.functions.paths import extract_seller_id
from cuadre.functions.sql import exprs, case_when, named_struct
from cuadre.functions.text import clean_text, extract, flag, mentions, substitute
from cuadre.sites import SITES

# The signed components of a sale, with costs negative. They should sum to its payout, ``total``.
COMPONENTS = (
    "revenue",
    "fee_and_tax",
    "ship_income",
    "ship_cost",
    "exchange_ship_cost",
    "declared_ship_cost",
    "dimension_adjustment",
    "discount",
    "refund",
)
AMOUNTS = (*COMPONENTS, "total")
MARGIN_COMPONENTS = (
    "revenue",
    "fee_and_tax",
    "ship_income",
    "ship_cost",
    "discount",
    "refund",
)

# Columns that hold the buyer's identity and billing details.
BUYER_IDENTITY = (
    "invoice_note",
    "tax_document",
    "tax_use",
    "buyer_name",
    "buyer_address",
    "buyer_state",
)

# Word stems in the status of a sale that was returned, disputed, cancelled, exchanged or not delivered.
AFTER_SALES_KEYWORDS = (
    "devoluci",
    "mediaci",
    "cancel",
    "reclamo",
    "cambio",
    "no entregado",
    "rechaz",
)

_TEXT_COLUMNS = (
    *("order_id", "pack_id", "status", "status_detail"),
    *("sku", "listing_id", "title", "variant_text", "carrier"),
    *("review_result", "review_destination", "review_reason"),
    *BUYER_IDENTITY,
)
_COLUMN_PARSERS = {
    **dict.fromkeys(_TEXT_COLUMNS, clean_text),
    **dict.fromkeys((*AMOUNTS, "unit_price"), loose_amount),
    "package_flag": flag,
    "ad_sale": flag,
    "units": loose_count,
    "sold_at": spanish_time,
    # The kit, tracking, return and claim columns are only present in some exports.
    **dict.fromkeys(
        ("ship_method", "tracking_no", "tracking_url", "money_favours"), clean_text
    ),
    **dict.fromkeys(
        (
            "return_method",
            "return_carrier",
            "return_tracking_no",
            "return_tracking_url",
        ),
        clean_text,
    ),
    **dict.fromkeys(("in_kit", "claim_open", "mediated"), flag),
    **dict.fromkeys(("returned_units", "claim_units", "claims_closed"), loose_count),
}
_SHIPPING_DATE_COLUMNS = (
    "shipped_at",
    "delivered_at",
    "return_shipped_at",
    "return_delivered_at",
)


def is_abnormal(status: str = "status") -> str:
    """Return a SQL predicate that matches statuses with an after-sales event, such as a return or dispute."""
    return mentions(status, *AFTER_SALES_KEYWORDS)


def is_from_site(site: str) -> str:
    """Return a SQL predicate that matches rows from the given country's sales exports."""
    return f"contains(source_file, 'Ventas_{site.upper()}')"


def clean_sales(order_rows: DataFrame) -> DataFrame:
    """Parse the export columns that are present, and derive the seller ID and currency from the file name."""
    return order_rows.withColumns(
        exprs(
            **{
                name: _COLUMN_PARSERS[name](name)
                for name in order_rows.columns
                if name in _COLUMN_PARSERS
            },
            seller_id=extract_seller_id("source_file"),
            currency=case_when(
                {is_from_site(code): site.currency for code, site in SITES.items()}
            ),
        )
    )


def with_sale_month(sales: DataFrame) -> DataFrame:
    """Add the year and month of the sale."""
    return sales.withColumns(
        exprs(sale_year="year(sold_at)", sale_month=month_of("sold_at"))
    )


def with_delivery_and_margin(sales: DataFrame) -> DataFrame:
    """Parse the shipping dates, inferring the year that the export omits, and derive delivery time and net margin."""
    date_columns = [name for name in _SHIPPING_DATE_COLUMNS if name in sales.columns]
    delivery_days = "bround(timestampdiff(MINUTE, sold_at, delivered_at) / 1440.0, 2)"
    return (
        sales.withColumns(
            exprs(**{name: parse_partial_timestamp(name) for name in date_columns})
        )
        .withColumns(
            exprs(
                **{name: infer_nearest_year(name, "sold_at") for name in date_columns}
            )
        )
        .withColumns(
            exprs(
                days_to_deliver=f"CAST({delivery_days} AS DECIMAL(9,2))",
                net_margin=sum_non_null(MARGIN_COMPONENTS),
            )
        )
    )


def split_composite_fields(sales: DataFrame) -> DataFrame:
    """Parse the composite fields into separate columns: tax ID, tax use, invoice note and product variant.

    ``attributes`` holds the variant's ``name : value`` pairs sorted by name, keeping the last value for duplicate names.
    """
    tax_use_pattern = r"^([A-Z][0-9]{2}) (.+)\z"
    pair_expr = named_struct(
        name="trim(substring_index(part, ':', 1))",
        value="trim(substr(part, instr(part, ':') + 1))",
    )
    last_pair_for_name = (
        "name -> element_at(filter(pairs, pair -> pair.name = name), -1)"
    )
    return sales.withColumns(
        exprs(
            tax_id=f"trim({substitute('tax_document', '^RFC:')})",
            tax_use_code=extract("tax_use", tax_use_pattern, 1),
            tax_use_label=f"trim(TRAILING '.' FROM {extract('tax_use', tax_use_pattern, 2)})",
            invoice_attached=case_when(
                {
                    mentions("invoice_note", "no adjunta"): False,
                    mentions("invoice_note", "adjunta"): True,
                }
            ),
            pairs=f"transform(filter(split(variant_text, '[|]'), part -> contains(part, ':')), part -> {pair_expr})",
            attributes=f"transform(sort_array(array_distinct(pairs.name)), {last_pair_for_name})",
        )
    ).drop("pairs")
