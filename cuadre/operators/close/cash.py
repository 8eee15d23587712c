"""Cash reconciliation. Sales have no payment id, so they are joined to cash movements through their charges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import is_in_month, month_of
from cuadre.functions.numbers import to_money, ratio, total, sum_or_null, totals
from cuadre.functions.sql import exprs, case_when, aliased_columns, only
from cuadre.functions.text import matches
from cuadre.keys import CLOSE_KEY, STORE_MONTH_KEY, ROW_KEY, RUN
from cuadre.operators.close.ledger import explode_join_keys
from cuadre.operators.close.selection import join_to_closes
from cuadre.operators.components import connected_components
from cuadre.operators.skew import (
    GroupOperations,
    filter_by_keys,
    join_null_safe,
    transform_by_group_size,
    force_shuffle_join,
)
from cuadre.sites import site_config_expr, within_tolerance

MAX_LISTED_DIFFERENCES = 15

_IS_SETTLEMENT = "movement_type = 'SETTLEMENT'"
_PAYMENT_KEY = (*RUN, "payment_id")


def month_settlements(movements: DataFrame, closes: DataFrame) -> DataFrame:
    """Return the settlement feed rows from each close's run whose UTC date falls in the close's month."""
    return join_to_closes(movements.filter("feed = 'settlement'"), closes).filter(
        is_in_month("moved_at")
    )


def settlement_totals(settlements: DataFrame) -> DataFrame:
    """Compute monthly cash totals for the closes that have a settlement feed."""
    return settlements.groupBy(*CLOSE_KEY).agg(
        *aliased_columns(
            settlements=f"count_if({_IS_SETTLEMENT})",
            **totals("gross", "fee", "tax", "net", where=_IS_SETTLEMENT),
            refunds=total("net", "movement_type IN ('REFUND', 'DISPUTE')"),
            net_all=total("net"),
        )
    )


def withholding_rate_stats(settlements: DataFrame) -> DataFrame:
    """Summarise per-payment withholding rates: mean, standard deviation, exact median and count at the median.

    The median is computed from ranks because the built-in aggregate would collect a store's rates in one task.
    """

    def with_median(rates: DataFrame, group_ops: GroupOperations) -> DataFrame:
        ranked = group_ops.totals(
            group_ops.number(rates, STORE_MONTH_KEY, ["rate", *ROW_KEY], "place"),
            STORE_MONTH_KEY,
            rated="count(*)",
        )
        return group_ops.totals(
            ranked,
            STORE_MONTH_KEY,
            median=f"avg({only('rate', 'abs(2 * place - rated - 1) <= 1')})",
        )

    positive_settlements = settlements.filter(f"{_IS_SETTLEMENT} AND gross > 0")
    return (
        transform_by_group_size(
            positive_settlements.select(
                *CLOSE_KEY, *ROW_KEY, *aliased_columns(rate=ratio("-tax", "gross"))
            ),
            STORE_MONTH_KEY,
            with_median,
        )
        .groupBy(*CLOSE_KEY)
        .agg(
            *aliased_columns(
                rated="count(*)",
                rate_mean="avg(rate)",
                rate_stddev="IF(count(*) = 1, 0, stddev_samp(rate))",
                rate_median="max(median)",
                at_median="count_if(bround(rate, 4) = bround(round(median, 15), 4))",
            )
        )
    )


def cash_by_payment(
    movements: DataFrame, payment_keys: DataFrame | None = None
) -> DataFrame:
    """Sum net cash per payment. A run uses its release feed if it has one, otherwise its settlement feed, never both.

    If ``payment_keys`` is given, only those payments are summed. The feed is still selected using all payments in the run.
    """
    payment_movements = movements.filter("payment_id IS NOT NULL")
    payment_totals = (
        (
            payment_movements
            if payment_keys is None
            else filter_by_keys(payment_movements, payment_keys, _PAYMENT_KEY)
        )
        .groupBy(*_PAYMENT_KEY, "feed")
        .agg(*aliased_columns(movements="count(*)", cash=total("net")))
    )
    preferred_feed = payment_movements.groupBy(*RUN).agg(
        *aliased_columns(feed="IF(bool_or(feed = 'release'), 'release', 'settlement')")
    )
    return join_null_safe(payment_totals, preferred_feed, [*RUN, "feed"], "left_semi")


def settled_payments(movements: DataFrame) -> DataFrame:
    """Aggregate the settlement feed by payment: net cash over all dates and types, and the first settlement time."""
    return (
        movements.filter("feed = 'settlement' AND payment_id IS NOT NULL")
        .groupBy(*_PAYMENT_KEY)
        .agg(
            *aliased_columns(
                cash="sum(net)", settled_at=f"min({only('moved_at', _IS_SETTLEMENT)})"
            )
        )
    )


def reconcile_cash(
    month_sales: DataFrame, matched_charges: DataFrame, payment_totals: DataFrame
) -> DataFrame:
    """Reconcile each of the month's sales against the cash from the payments that its charges reference.

    A key shared by several rows is attributed to the last one, and a payment counts once per row. A package's
    product rows have no amounts and are skipped. Where no tax is withheld, shipping income is paid separately,
    so a shortfall matching that amount is marked as explained.
    """
    payments = (
        explode_join_keys(matched_charges, "sale_owner", "pack_owner", "owner")
        .groupBy(
            *STORE_MONTH_KEY,
            "run_id",
            "owner.source_file",
            "owner.row_index",
            "payment_id",
        )
        .agg(
            *aliased_columns(billed_at=f"min({only('charged_at', 'NOT is_reversal')})")
        )
    )
    cash_by_sale = (
        join_null_safe(payments, force_shuffle_join(payment_totals), _PAYMENT_KEY)
        .groupBy(*STORE_MONTH_KEY, *ROW_KEY)
        .agg(
            *aliased_columns(
                payments="count(payment_id)",
                cash=sum_or_null("cash"),
                billed_at="min(billed_at)",
                settled_at="min(settled_at)",
            )
        )
    )
    in_package = matches("package_flag", r"(?iU)^\s*s[ií]\s*\z")
    outcomes = {
        "payments IS NULL OR payments = 0": "unlinked",
        f"{in_package} AND {within_tolerance('order_tolerance', 'payout')} AND {within_tolerance('order_tolerance', 'gmv')}": "skipped",
        "cash IS NULL": "no_cash",
        within_tolerance("order_tolerance", "difference"): "agree",
    }
    shipping_paid_separately = f"NOT {site_config_expr('withholds_tax')} AND ship_income > {site_config_expr('order_tolerance')}"
    shortfall_matches_shipping = within_tolerance(
        "order_tolerance", "ship_income + difference"
    )
    # The row key is never null or skewed, so this join can reuse the partitioning of the per-row aggregation.
    joined = month_sales.join(
        force_shuffle_join(cash_by_sale), [*STORE_MONTH_KEY, *ROW_KEY], "left"
    )
    return joined.withColumns(
        exprs(
            payments="coalesce(payments, 0)",
            difference=to_money("cash - payout"),
            outcome=case_when(outcomes, "differ"),
            shipping_explained=f"outcome = 'differ' AND {shipping_paid_separately} AND {shortfall_matches_shipping}",
        )
    )


def top_cash_differences(
    mismatches: DataFrame, limit: int = MAX_LISTED_DIFFERENCES
) -> DataFrame:
    """Return each close's largest differences between payout and cash, plus one row that sums the remainder.

    The remainder is the total minus the top rows. This keeps the query a plain top-k, which Spark prunes before the shuffle.
    """
    amount_columns = ("payout", "cash", "difference")
    rank_expr = "row_number() OVER (PARTITION BY store, period ORDER BY abs(difference) DESC, source_file, row_index)"
    ranked = mismatches.selectExpr(
        *CLOSE_KEY,
        "order_id",
        "1L AS row_count",
        *amount_columns,
        f"{rank_expr} AS place",
    )
    top_k = ranked.filter(f"place <= {limit}")
    remainder = (
        mismatches.selectExpr(*CLOSE_KEY, "1L AS row_count", *amount_columns)
        .union(
            top_k.selectExpr(
                *CLOSE_KEY, "-row_count", *(f"-{name}" for name in amount_columns)
            )
        )
        .groupBy(*CLOSE_KEY)
        .agg(
            *aliased_columns(
                row_count="sum(row_count)",
                **totals(*amount_columns),
                place=str(limit + 1),
            )
        )
        .filter("row_count > 0")
    )
    return top_k.unionByName(remainder, allowMissingColumns=True)


def order_to_cash_lag(reconciled: DataFrame) -> DataFrame:
    """Aggregate the month's sales by the months in which they were first billed and first settled."""
    return (
        reconciled.filter("outcome <> 'skipped'")
        .groupBy(
            *CLOSE_KEY,
            *aliased_columns(
                charge_month=month_of("billed_at"), cash_month=month_of("settled_at")
            ),
        )
        .agg(*aliased_columns(row_count="count(*)", payout=total("payout")))
        .withColumns(
            exprs(
                payout_share=ratio(
                    "payout", "sum(payout) OVER (PARTITION BY store, period)"
                )
            )
        )
    )


def _order_node(key: str) -> str:
    """Prefix an order key to avoid collisions with payment ids. Order nodes sort first, so one becomes the cluster id."""
    return f"concat('o', {key})"


def _payment_node(payment_id: str) -> str:
    return f"concat('p', {payment_id})"


def _build_edges(sales: DataFrame, charges: DataFrame) -> DataFrame:
    """Build graph edges between the order keys and payment ids that appear on the same sale or charge."""
    sale_edges = sales.selectExpr(
        *STORE_MONTH_KEY,
        f"{_order_node('order_id')} AS node",
        f"{_order_node('pack_id')} AS neighbour",
    )
    neighbours = (
        f"explode(array({_order_node('pack_key')}, {_payment_node('payment_id')}))"
    )
    return sale_edges.union(
        charges.selectExpr(
            *STORE_MONTH_KEY, _order_node("coalesce(sale_key, pack_key)"), neighbours
        )
    )


def payment_clusters(
    sales: DataFrame, charges: DataFrame, payment_totals: DataFrame
) -> DataFrame:
    """Reconcile connected components of sales that are linked transitively by shared packs and payments.

    A payment covering two orders produces two differences at row level, but none at component level.
    """
    components = connected_components(_build_edges(sales, charges), STORE_MONTH_KEY)
    sale_nodes = sales.select(
        *CLOSE_KEY,
        "in_period",
        "payout",
        *aliased_columns(node=_order_node("coalesce(order_id, pack_id)")),
    )
    payments = (
        charges.filter("payment_id IS NOT NULL")
        .select(*CLOSE_KEY, "payment_id")
        .distinct()
    )
    payment_nodes = join_null_safe(payments, payment_totals, _PAYMENT_KEY).withColumns(
        exprs(node=_payment_node("payment_id"))
    )
    return (
        join_null_safe(
            sale_nodes.unionByName(payment_nodes, allowMissingColumns=True),
            components,
            [*STORE_MONTH_KEY, "node"],
        )
        .groupBy(*CLOSE_KEY, *aliased_columns(cluster="coalesce(component, node)"))
        .agg(
            *aliased_columns(
                in_period="bool_or(in_period)",
                sale_rows="count(payout)",
                payments="count(payment_id)",
                payout=total("payout"),
                cash=sum_or_null("cash"),
            )
        )
        .filter("in_period AND cluster IS NOT NULL")
        .withColumns(
            exprs(
                cluster_key="substr(cluster, 2)",
                agrees=within_tolerance("order_tolerance", "cash - payout"),
            )
        )
        .drop("cluster", "in_period")
    )
