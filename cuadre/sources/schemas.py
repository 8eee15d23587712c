"""Explicit schemas for the input tables. Nothing is inferred, and validation errors name any missing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Possible states of a unit in the platform's warehouse.
STOCK_STATES = (
    "in_transit",
    "transfer",
    "returned",
    "sellable",
    "unsellable",
    "lost",
    "in_review",
    "cancelled",
)

_TEXT = StringType()
_COUNT = LongType()
_MONEY = DecimalType(18, 2)
_DAY = DateType()
_TIME = TimestampNTZType()


def _table(*field_groups: tuple[DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, data_type)
            for data_type, names in field_groups
            for name in names.split()
        ]
    )


_LINEAGE_FIELDS = (
    (_TEXT, "source_file"),
    (_COUNT, "row_index"),
    (_TEXT, "store run_id"),
)
_FILE_FIELDS = ((_TEXT, "source_file"), (_TIME, "modified_at"))

SCHEMAS = {
    "order_rows": _table(
        *_LINEAGE_FIELDS,
        (_TIME, "source_modified_at"),
        (_TEXT, "order_id sold_at status status_detail package_flag units"),
        (
            _TEXT,
            "revenue fee_and_tax ship_income ship_cost exchange_ship_cost declared_ship_cost",
        ),
        (_TEXT, "dimension_adjustment discount refund total"),
        (_TEXT, "pack_id ad_sale sku listing_id title variant_text unit_price"),
        (
            _TEXT,
            "invoice_note tax_document tax_use buyer_name buyer_address buyer_state",
        ),
        (
            _TEXT,
            "shipped_at delivered_at carrier reviewed_at review_result review_destination review_reason",
        ),
    ),
    "charge_rows": _table(
        *_LINEAGE_FIELDS,
        (_TIME, "source_modified_at charged_at sold_at"),
        (_TEXT, "doc invoice_no charge_id detail channel status reverses_id"),
        (_TEXT, "sale_key pack_key payment_id sales_channel listing_id"),
        (_MONEY, "amount sale_total"),
    ),
    "cash_lines": _table(*_LINEAGE_FIELDS, (_TEXT, "line_text")),
    "payment_rows": _table(
        *_LINEAGE_FIELDS,
        (_TEXT, "sheet pay_type"),
        (_COUNT, "payment_no credit_note_no"),
        (_DAY, "paid_on charged_on"),
        (_MONEY, "amount"),
    ),
    "warehouse_fee_rows": _table(
        *_LINEAGE_FIELDS,
        (_TEXT, "sheet size_class"),
        (_DAY, "charged_on"),
        (_MONEY, "amount"),
    ),
    "storage_rows": _table(
        *_LINEAGE_FIELDS, (_TEXT, "sheet"), (ArrayType(_TEXT), "cells")
    ),
    "inspection_rows": _table(
        *_LINEAGE_FIELDS,
        (_TEXT, "order_id sku reviewed_on product_state review_result money_state"),
    ),
    "stock_rows": _table(
        *_LINEAGE_FIELDS,
        (_TEXT, "updated_text listing_code sku title listing_status"),
        (_COUNT, " ".join(STOCK_STATES)),
        (_COUNT, "aged good boost to_list to_discard sales30_units"),
        (_MONEY, "sales30_amount"),
        (DoubleType(), "avg_stock"),
    ),
    "export_files": _table(*_FILE_FIELDS, (_COUNT, "size_bytes"), (_TEXT, "head_text")),
    "workbooks": _table(*_FILE_FIELDS, (BinaryType(), "file_bytes")),
    "download_files": _table(*_FILE_FIELDS, (BinaryType(), "file_bytes")),
    "unit_costs": _table((_TEXT, "store sku"), (_MONEY, "unit_cost")),
    "glossary": _table((_TEXT, "term kind meaning")),
    "export_headers": _table((_TEXT, "header report column_name")),
}

# String columns added during decoding. Externally produced tables may omit them.
OPTIONAL_COLUMNS = {
    "order_rows": (
        *(
            "in_kit",
            "ship_method",
            "tracking_no",
            "tracking_url",
            "returned_units",
            "return_method",
        ),
        *(
            "return_shipped_at",
            "return_delivered_at",
            "return_carrier",
            "return_tracking_no",
            "return_tracking_url",
        ),
        *("money_favours", "claim_units", "claim_open", "claims_closed", "mediated"),
    ),
    "charge_rows": (
        "shipment_id",
        "category_rate",
        "quantity",
        "unit_price",
        "title",
        "listing_type",
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required for correct results."""


def require_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return the DataFrame unchanged, or raise an error listing every required column that is missing."""
    actual_columns = set(df.columns)
    missing_columns = [
        name for name in SCHEMAS[table_name].names if name not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df
