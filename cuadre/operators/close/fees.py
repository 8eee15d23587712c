"""Monthly order-level and account-level fees."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.numbers import to_money, ratio, total, sum_or_zero, totals
from cuadre.functions.sql import (
    array,
    exprs,
    case_when,
    is_in,
    literal,
    aliased_columns,
    named_struct,
)
from cuadre.glossary import ORDER_BUCKETS, WAREHOUSE_BUCKETS, Glossary
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY
from cuadre.operators.charges import CREDIT_NOTE, INVOICE
from cuadre.operators.close.ledger import UNCLASSIFIED
from cuadre.operators.close.selection import aggregate_per_close, join_close_tables
from cuadre.operators.skew import join_null_safe
from cuadre.sites import site_config_expr

# How a charge is settled: deducted from the payout, invoiced at month end, or cancelled.
SETTLEMENT_CHANNELS = {"deducted": "Si", "invoiced": "No", "cancelled": "No aplica"}

_UNREGISTERED = f"bucket = '{UNCLASSIFIED}'"
_REPORTED_BUCKETS = ("ads", "storage", "penalty", "subscription", "misc")


def linked_fee_metrics(
    linked: DataFrame, sales_totals: DataFrame, closes: DataFrame
) -> DataFrame:
    """Add the fees billed on the month's orders, and the implied withheld tax, to the sales totals.

    The export combines commission and withheld tax in one amount, so the tax is that amount minus the billed
    commission. Commission stays gross, because the export's refunds are already net of reversed fees.
    """
    reversible_fees = ("commission", "shipping")
    billed = aggregate_per_close(
        closes,
        linked,
        **{
            fee: total("amount", f"bucket = '{fee}' AND NOT is_reversal")
            for fee in reversible_fees
        },
        **{
            f"{fee}_reversed": total("amount", f"bucket = '{fee}' AND is_reversal")
            for fee in reversible_fees
        },
        return_fee=total("amount", "bucket = 'returns'"),
    )
    vat = site_config_expr("vat")
    return join_close_tables(sales_totals, billed).withColumns(
        exprs(
            withheld=to_money("fee_and_tax - commission"),
            withheld_rate=ratio("withheld", "gmv"),
            vat_in_gmv=to_money(f"bround(gmv * {vat} / (1 + {vat}), 2)"),
        )
    )


def payable_aggregates() -> dict[str, str]:
    """Return aggregate expressions for the amount payable: a group's invoiced charges net of their reversals.

    Reversals are identified by their parent charge's channel. Only if no reversal in the whole group
    matches that way are they identified ``by_name``, as reversals of account fees.
    """
    invoiced_total = total("amount", f"channel = '{SETTLEMENT_CHANNELS['invoiced']}'")
    has_invoiced_parent = f"parent_channel = '{SETTLEMENT_CHANNELS['invoiced']}'"
    is_account_fee_reversal = "is_reversal AND fee_level = 'bill'"
    match_by_name = f"count_if({has_invoiced_parent}) = 0"
    reversed_total = f"IF({match_by_name}, {total('amount', is_account_fee_reversal)}, {total('amount', has_invoiced_parent)})"
    return {
        "reversed": reversed_total,
        "by_name": match_by_name,
        "payable": to_money(f"{invoiced_total} + {reversed_total}"),
    }


def bill_metrics(month_charges: DataFrame, closes: DataFrame) -> DataFrame:
    """Aggregate the charges dated in each close's month into its billing metrics, in a single pass.

    ``bill_fees`` is the net of charges that reference no sale, and ``unknown_bill`` the part of it that is not
    an account fee. ``billed_account`` is the net of account fees across all charges.
    """

    def sum_account_charges(condition: str) -> str:
        return total("amount", f"sold_at IS NULL AND {condition}")

    return aggregate_per_close(
        closes,
        month_charges,
        charges="count(amount)",
        billed=total("amount"),
        **{
            name: total("amount", f"channel = '{channel}'")
            for name, channel in SETTLEMENT_CHANNELS.items()
        },
        **{
            f"{name}_rows": f"count_if(channel = '{channel}')"
            for name, channel in SETTLEMENT_CHANNELS.items()
        },
        **payable_aggregates(),
        noted=total("-amount", f"doc = '{CREDIT_NOTE}'"),
        bill_fees=total("amount", "sold_at IS NULL"),
        billed_account=total("amount", "fee_level = 'bill'"),
        **{
            bucket: sum_account_charges(f"bucket = '{bucket}'")
            for bucket in _REPORTED_BUCKETS
        },
        warehouse=sum_account_charges(is_in("bucket", WAREHOUSE_BUCKETS)),
        unknown_bill=sum_account_charges("NOT fee_level <=> 'bill'"),
        unknown_order=total("amount", f"sold_at IS NOT NULL AND {_UNREGISTERED}"),
        **{
            f"billed_{bucket}": total("amount", f"bucket = '{bucket}'")
            for bucket in (*ORDER_BUCKETS, UNCLASSIFIED)
        },
        receipts_only="count_if(startswith(invoice_no, 'B')) > 0 AND count_if(startswith(invoice_no, 'F')) = 0",
    )


def account_fees(
    month_charges: DataFrame, closes: DataFrame, glossary: Glossary
) -> DataFrame:
    """Return one row per close and account fee, including zero totals, numbered by ``fee_no`` in name order.

    ``amount`` is the net of the fee's charges that reference no sale; ``billed`` is the net of all its charges.
    """
    account_charges = month_charges.filter("fee_level = 'bill'").select(
        *CLOSE_KEY, "fee", "bucket", "sold_at", "amount"
    )
    return (
        account_charges.unionByName(
            glossary.with_each_bill_fee(closes.select(*CLOSE_KEY)),
            allowMissingColumns=True,
        )
        .groupBy(*CLOSE_KEY, "fee", "bucket")
        .agg(
            *aliased_columns(
                fee_no="max(fee_no)",
                billed=total("amount"),
                amount=total("amount", "sold_at IS NULL"),
            )
        )
    )


def bill_level_fees(fees: DataFrame, bills: DataFrame) -> DataFrame:
    """Return the :func:`account_fees` with bucket totals, plus two rows per close for unattributed amounts."""
    unknown_cols = ("unknown_bill", "unknown_order")
    unknown_structs = (
        named_struct(fee=literal(name), bucket=literal(name), amount=name)
        for name in unknown_cols
    )
    lines = fees.select(*CLOSE_KEY, "fee", "bucket", "amount").union(
        bills.selectExpr(*CLOSE_KEY, f"inline({array(unknown_structs)})")
    )
    return lines.withColumns(
        exprs(
            bucket_total=to_money(
                "sum(amount) OVER (PARTITION BY store, period, bucket)"
            )
        )
    )


def unknown_fees(month_charges: DataFrame) -> DataFrame:
    """Find fee names missing from the glossary, and registered fees billed at the wrong level."""
    finding_cases = {
        _UNREGISTERED: "unregistered",
        "NOT is_reversal AND fee_level = 'order'": "order_fee_without_sale",
        "NOT is_reversal AND sold_at IS NOT NULL": "bill_fee_with_sale",
    }
    return (
        month_charges.withColumns(exprs(finding=case_when(finding_cases)))
        .filter("finding IS NOT NULL")
        .groupBy(*CLOSE_KEY, "finding", "detail")
        .agg(
            *aliased_columns(
                charges="count(*)",
                amount=total("amount"),
                channels="sort_array(collect_set(channel))",
                with_sale="count(sold_at)",
            )
        )
        .filter("finding <> 'order_fee_without_sale' OR with_sale = 0")
        .drop("with_sale")
    )


def fee_detail(month_charges: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Sum the month's charges by description and channel, with channel and store subtotals and share of sales."""
    grouping_sets = [
        [*CLOSE_KEY, "channel", "detail"],
        [*CLOSE_KEY, "channel"],
        list(CLOSE_KEY),
    ]
    amount_aggs = {
        "amount": total("amount"),
        "invoice_reversals": total("amount", f"is_reversal AND doc = '{INVOICE}'"),
        "note_reversals": total("amount", f"is_reversal AND doc = '{CREDIT_NOTE}'"),
    }
    by_fee = month_charges.groupBy(*grouping_sets[0]).agg(
        *aliased_columns(charges="count(*)", **amount_aggs)
    )
    grouped = by_fee.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *aliased_columns(
            scope=case_when(
                {"grouping(channel) = 1": "store", "grouping(detail) = 1": "channel"},
                "fee",
            ),
            charges=sum_or_zero("charges"),
            **totals(*amount_aggs),
        )
    )
    with_sales = join_null_safe(
        grouped, sales_totals.select(*STORE_MONTH_KEY, "gmv"), STORE_MONTH_KEY
    )
    return with_sales.withColumns(exprs(gmv_share=ratio("amount", "gmv"))).drop("gmv")


def fee_basis_compare(metrics: DataFrame, fees: DataFrame) -> DataFrame:
    """Compare each fee line on the statement (order basis) with the bill (charge-date basis)."""
    items = [
        ("commission", "commission", "billed_commission"),
        ("shipping", "ship_cost", "billed_shipping"),
        ("returns", "return_fee", "billed_returns"),
        ("rest", "unknown_bill", "billed_unclassified"),
    ]
    item_structs = (
        named_struct(item=literal(item), statement=statement, billed=billed)
        for item, statement, billed in items
    )
    account_lines = fees.select(*CLOSE_KEY, "fee", "amount", "billed")
    comparison = metrics.selectExpr(*CLOSE_KEY, f"inline({array(item_structs)})").union(
        account_lines
    )
    return comparison.withColumns(exprs(difference=to_money("billed - statement")))
