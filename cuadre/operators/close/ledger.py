"""Classify each close's charges by fee and match them to sales."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import is_in_month, truncate_to_month
from cuadre.functions.sql import exprs, case_when, is_in, aliased_columns, only
from cuadre.functions.text import mentions, normalize_id
from cuadre.glossary import ORDER_BUCKETS, Glossary
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY, ROW_KEY
from cuadre.operators.charges import CHARGE_IDS, is_reversal
from cuadre.operators.close.selection import join_to_closes
from cuadre.operators.skew import (
    filter_by_keys,
    left_join_salting_nulls,
    force_shuffle_join,
)

UNCLASSIFIED = "unclassified"

# The commission billed on a sale, before reversals.
GROSS_COMMISSION = "bucket = 'commission' AND NOT is_reversal"

IS_CANCELLED = mentions("status", "cancel")

_KEY_ATTRIBUTES = ("known", "in_month", "cancelled", "owner", "months")


def charge_lines(charge_rows: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the invoice and credit-note lines of each close's run that have a non-null amount.

    ``in_period`` is based on the charge date.
    """
    return join_to_closes(charge_rows.filter("amount IS NOT NULL"), closes).select(
        *CLOSE_KEY,
        *ROW_KEY,
        *(
            "doc",
            "invoice_no",
            "detail",
            "channel",
            "status",
            "charged_at",
            "sold_at",
            "amount",
        ),
        *aliased_columns(**{name: normalize_id(name) for name in CHARGE_IDS}),
        *aliased_columns(
            in_period=is_in_month("charged_at"), is_reversal=is_reversal()
        ),
    )


def build_charge_ledger(lines: DataFrame, glossary: Glossary) -> DataFrame:
    """Classify charge lines by an exact match on their ``fee`` name.

    A reversal inherits the fee and channel of the charge it references (the last one if the id is duplicated).
    With no match, its fee is looked up from its own name. Names missing from the glossary are kept as unclassified.
    """
    reversed_ids = lines.filter("is_reversal").selectExpr(
        *STORE_MONTH_KEY, "reverses_id AS charge_id"
    )
    parents = (
        filter_by_keys(
            lines.filter("charge_id IS NOT NULL"),
            reversed_ids,
            [*STORE_MONTH_KEY, "charge_id"],
        )
        .groupBy(*STORE_MONTH_KEY, *aliased_columns(reverses_id="charge_id"))
        .agg(
            *aliased_columns(
                parent="max_by(struct(detail, channel), struct(source_file, row_index))"
            )
        )
    )
    reversals = left_join_salting_nulls(
        lines.filter("is_reversal"),
        force_shuffle_join(parents),
        STORE_MONTH_KEY,
        "reverses_id",
    )
    reversals = glossary.with_meaning(
        reversals, "reversal", "detail", "named_fee"
    ).withColumns(
        exprs(
            fee="IF(parent IS NULL, named_fee, parent.detail)",
            parent_channel="parent.channel",
        )
    )
    fees = lines.filter("NOT is_reversal").withColumns(exprs(fee="detail"))
    charges = fees.unionByName(
        reversals.drop("parent", "named_fee"), allowMissingColumns=True
    )
    level_cases = {
        is_in("bucket", ORDER_BUCKETS): "order",
        f"bucket <> '{UNCLASSIFIED}'": "bill",
    }
    classified = glossary.with_meaning(charges, "fee", "fee", "bucket", UNCLASSIFIED)
    return classified.withColumns(exprs(fee_level=case_when(level_cases)))


def explode_join_keys(
    df: DataFrame, first_key: str, second_key: str, output_col: str
) -> DataFrame:
    """Emit each row once per distinct, non-null value of its two keys, turning an OR join into an equi-join."""
    key_array = (
        f"array({first_key}, {only(second_key, f'NOT {first_key} <=> {second_key}')})"
    )
    return df.selectExpr("*", f"explode({key_array}) AS {output_col}").filter(
        f"{output_col} IS NOT NULL"
    )


def order_keys(sales: DataFrame) -> DataFrame:
    """Return one row per distinct order or pack id in each close's export.

    ``in_month`` is true if an in-period row has the id, and ``owner`` identifies the last such row.
    ``cancelled`` is true if any of those rows was cancelled.
    ``months`` lists the months with a sale for the id, as month start dates.
    """
    return (
        explode_join_keys(sales, "order_id", "pack_id", "order_key")
        .groupBy(*STORE_MONTH_KEY, "order_key")
        .agg(
            *aliased_columns(
                known="true",
                in_month="bool_or(in_period)",
                cancelled=f"bool_or(in_period AND {IS_CANCELLED})",
                owner=f"max({only('struct(source_file, row_index)', 'in_period')})",
                months=f"collect_set({truncate_to_month('sold_at')})",
            )
        )
    )


def match_charges(ledger: DataFrame, key_lookup: DataFrame) -> DataFrame:
    """Enrich charges that reference an order with each key's export attributes (``sale_known``, ``pack_owner``, etc.).

    Either key of a charge may equal either key of a sale. Joining both to a lookup table of unique keys
    keeps one row per charge, avoiding fan-out when several sales share a key.
    """
    matched = ledger.filter("sale_key IS NOT NULL OR pack_key IS NOT NULL")
    # Fewer pack keys match than sale keys, so joining on them first shuffles less data in the second join.
    for key_type in ("pack", "sale"):
        attribute_cols = (
            f"{attribute} AS {key_type}_{attribute}" for attribute in _KEY_ATTRIBUTES
        )
        prefixed_lookup = key_lookup.selectExpr(
            *STORE_MONTH_KEY, f"order_key AS {key_type}_key", *attribute_cols
        )
        matched = left_join_salting_nulls(
            matched,
            force_shuffle_join(prefixed_lookup),
            STORE_MONTH_KEY,
            f"{key_type}_key",
        )
    return matched


def linked_charges(matched: DataFrame) -> DataFrame:
    """Return the charges of any date that match the month's sales. The sale key takes precedence over the pack key."""
    return matched.filter("sale_in_month OR pack_in_month").withColumns(
        exprs(
            order_key="IF(sale_in_month, sale_key, pack_key)",
            matched_on="IF(sale_in_month, 'sale_key', 'pack_key')",
        )
    )


def commission_by_order(linked: DataFrame) -> DataFrame:
    """Sum the gross commission billed for each of the month's order keys."""
    return (
        linked.filter(GROSS_COMMISSION)
        .groupBy(*STORE_MONTH_KEY, "order_key")
        .agg(*aliased_columns(billed="sum(amount)"))
    )
