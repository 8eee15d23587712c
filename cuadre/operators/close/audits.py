"""Audit the bill against the sales export to find amounts the platform may owe the seller."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.numbers import divide_to_cents, to_money, total, totals
from cuadre.functions.sql import array, exprs, aliased_columns, only, named_struct
from cuadre.functions.text import mentions
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY, ROW_KEY, RUN
from cuadre.operators.charges import CREDIT_NOTE
from cuadre.operators.close.ledger import IS_CANCELLED, explode_join_keys
from cuadre.operators.skew import filter_by_keys, join_null_safe, force_shuffle_join
from cuadre.sites import within_tolerance

# Charge description of the standard sales commission.
COMMISSION_FEE = "Cargo por venta"

# The join key that matches a charge to the sales export.
_KNOWN_KEY = "IF(sale_known, sale_key, pack_key)"
_PARTLY_REFUNDED = f"doc <> '{CREDIT_NOTE}' AND detail = '{COMMISSION_FEE}' AND amount > 0 AND {mentions('status', 'parcial')}"
_EXCEEDS_TOLERANCE = f"NOT {within_tolerance('order_tolerance', 'amount')}"


def prune_unaudited_text(ledger: DataFrame) -> DataFrame:
    """Prune the ledger for order-level totals and audits. Only partly refunded charges keep their audit text columns."""
    base_columns = (
        "doc",
        "sale_key",
        "pack_key",
        "payment_id",
        "charged_at",
        "amount",
        "bucket",
        "is_reversal",
    )
    text_exprs = {
        name: only(name, _PARTLY_REFUNDED)
        for name in ("source_file", "charge_id", "detail", "status")
    }
    return ledger.select(
        *CLOSE_KEY, "row_index", *base_columns, *aliased_columns(**text_exprs)
    )


def orphan_charges(matched_charges: DataFrame) -> DataFrame:
    """Return fees, net of reversals, billed for orders that are missing from the sales export."""
    return (
        matched_charges.filter("sale_known IS NULL AND pack_known IS NULL")
        .groupBy(*CLOSE_KEY, *aliased_columns(order_key="coalesce(pack_key, sale_key)"))
        .agg(*aliased_columns(charges="count(*)", amount=total("amount")))
        .filter(_EXCEEDS_TOLERANCE)
    )


def _explode_key_sets(df: DataFrame, first_key: str, second_key: str) -> DataFrame:
    """Explode each row into one row per distinct non-null key, plus one for the key pair if the keys differ."""
    key_pair = named_struct(
        low=f"least({first_key}, {second_key})",
        high=f"greatest({first_key}, {second_key})",
    )
    key_sets = array(
        [
            named_struct(low=first_key, high=first_key),
            named_struct(low=second_key, high=second_key),
            key_pair,
        ]
    )
    return df.selectExpr("*", f"inline(array_distinct({key_sets}))").filter(
        "low IS NOT NULL"
    )


def unreversed_cancellations(
    month_sales: DataFrame, matched_charges: DataFrame
) -> DataFrame:
    """Return cancelled sales that have unreversed fees and no credit note.

    By inclusion-exclusion, a sale's charges are those on its first key, plus those on its second, minus those
    on both. Pre-aggregating these three counts each charge once without a row-level join of sales to charges.
    """
    join_keys = [*STORE_MONTH_KEY, "low", "high"]
    charge_totals = (
        _explode_key_sets(
            matched_charges.filter("sale_cancelled OR pack_cancelled"),
            "sale_key",
            "pack_key",
        )
        .groupBy(*join_keys)
        .agg(
            *aliased_columns(
                charges="count(*)",
                amount="sum(amount)",
                credited=f"bool_or(doc = '{CREDIT_NOTE}' AND low = high AND low <=> {_KNOWN_KEY})",
            )
        )
    )
    sale_columns = [*CLOSE_KEY, *ROW_KEY, "order_id", "status"]
    cancelled = month_sales.filter(IS_CANCELLED).select(*sale_columns, "pack_id")
    sign = "IF(low = high, 1, -1)"
    return (
        join_null_safe(
            _explode_key_sets(cancelled, "order_id", "pack_id"),
            force_shuffle_join(charge_totals),
            join_keys,
            "inner",
        )
        .groupBy(*sale_columns)
        .agg(
            *aliased_columns(
                charges=f"sum({sign} * charges)",
                amount=total(f"{sign} * amount"),
                credited="bool_or(credited)",
            )
        )
        .filter(f"NOT credited AND {_EXCEEDS_TOLERANCE}")
        .drop("credited")
    )


def find_partial_refund_candidates(matched_charges: DataFrame) -> DataFrame:
    """Return the commissions that the bill marks as partly refunded, as input to :func:`partial_refund_audit`."""
    return matched_charges.filter(_PARTLY_REFUNDED).selectExpr(
        *CLOSE_KEY,
        *ROW_KEY,
        "charge_id",
        "payment_id",
        "amount AS commission",
        f"{_KNOWN_KEY} AS order_key",
    )


def partial_refund_audit(
    month_sales: DataFrame, charges: DataFrame, candidates: DataFrame, cash: DataFrame
) -> DataFrame:
    """Audit partly refunded sales for a commission that the export deducts twice, as a fee and within the refund.

    A finding is ``accepted``, and its commission added back to profit, if the cash exceeds the payout by
    that commission, or if the refund matches the amount expected from a double deduction, within tolerance.
    """
    orders = (
        filter_by_keys(
            explode_join_keys(month_sales, "order_id", "pack_id", "order_key"),
            candidates,
            [*STORE_MONTH_KEY, "order_key"],
        )
        .groupBy(*STORE_MONTH_KEY, "order_key")
        .agg(*aliased_columns(**totals("gmv", "fee_and_tax", "refund", "payout")))
    )
    reversals = (
        charges.filter("reverses_id IS NOT NULL")
        .groupBy(*STORE_MONTH_KEY, *aliased_columns(charge_id="reverses_id"))
        .agg(*aliased_columns(given_back=total("-amount")))
    )
    enriched = join_null_safe(
        candidates, force_shuffle_join(orders), [*STORE_MONTH_KEY, "order_key"], "inner"
    )
    enriched = join_null_safe(
        enriched, force_shuffle_join(reversals), [*STORE_MONTH_KEY, "charge_id"]
    )
    enriched = join_null_safe(
        enriched,
        force_shuffle_join(cash.select(*RUN, "payment_id", "cash")),
        [*RUN, "payment_id"],
    )
    return enriched.withColumns(
        exprs(
            reversed=to_money("coalesce(given_back, 0)"),
            expected_refund=divide_to_cents(
                "reversed * (gmv - fee_and_tax) + commission * commission", "commission"
            ),
            by_cash=f"coalesce({within_tolerance('order_tolerance', 'cash - payout - commission')}, false)",
            accepted=f"by_cash OR {within_tolerance('order_tolerance', 'refund - expected_refund')}",
        )
    )
