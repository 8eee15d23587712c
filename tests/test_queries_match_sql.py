"""Compare every query that has a SQL equivalent against it, on the sample tables and a corrupted copy."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest

from cuadre.cli import QUERIES
from cuadre.operators.skew import DEFAULT_MAX_GROUP_ROWS, MAX_GROUP_ROWS
from cuadre.plans.close import Close
from cuadre.plans.validation import Validation
from cuadre.queries import common, rules, sql
from cuadre.sources.tables import ParquetTables
from tests.damage import write_corrupted_copy
from tests.support import SqlResults, settings

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# Low enough that some, but not all, files and runs in the corrupted copy count as oversized.
LOW_GROUP_LIMIT = 100


class Comparison(NamedTuple):
    actual: dict[str, Future]
    expected: SqlResults
    folder: Path


@pytest.fixture(scope="module", params=["sample", "damaged"])
def comparison(request, spark, samples, tmp_path_factory) -> Iterator[Comparison]:
    """Submit all queries to a thread pool using shared plans: lazy for the sample, staged for the corrupted copy."""
    folder, max_group_rows = samples / "sf0.001", DEFAULT_MAX_GROUP_ROWS
    if request.param == "damaged":
        folder, max_group_rows = (
            write_corrupted_copy(folder, tmp_path_factory.mktemp("damaged")),
            LOW_GROUP_LIMIT,
        )
    with settings(
        spark, {MAX_GROUP_ROWS: max_group_rows}
    ), pytest.MonkeyPatch.context() as patch:
        tables = ParquetTables(spark, folder)
        close = Close(tables)
        validation = Validation(tables)
        patch.setattr(common, "Close", lambda _: close)
        patch.setattr(rules, "Validation", lambda _: validation)
        with ThreadPoolExecutor(5) as pool:
            if request.param == "damaged":
                pool.submit(close.keep_books)
                pool.submit(validation.keep, "allocated")
            actual = {
                name: pool.submit(
                    lambda n=name: QUERIES[n](spark, str(folder)).toArrow()
                )
                for name in QUERIES_WITH_SQL
            }
            yield Comparison(actual, SqlResults(folder), folder)
            pool.shutdown(cancel_futures=True)


_MONEY_SUMS = "sum(gmv), sum(fee_and_tax), sum(ship_income), sum(ship_cost), sum(refund), sum(coupon)"
# Pairs of aggregates that are computed differently but must match for every store and period.
IDENTITIES = {
    "account fees cover the charges without a sale": (
        "sum(amount) FROM bill_level_fees WHERE fee <> 'unknown_order'",
        "sum(amount) FROM charge_ledger JOIN sale_dates USING (source_file, row_index) WHERE in_period AND no_sale",
    ),
    "billed fees cover the month's charges": (
        "sum(billed) FROM fee_basis_compare",
        "sum(amount) FROM charge_ledger WHERE in_period",
    ),
    "the billed statement ties to the bill": (
        "-sum(billed_basis) FROM profit_and_loss_billed WHERE line IN ('order_fees', 'bill_fees') AND store NOT NULL",
        "sum(amount) FROM charge_ledger SEMI JOIN monthly_close USING (store, period) WHERE in_period",
    ),
    "the profit bridge exceeds the contribution by the residual": (
        "sum(if(line = 'residual', -amount, amount)) FROM payout_bridges WHERE line IN ('contribution', 'residual')",
        "sum(contribution) FROM monthly_close",
    ),
    "both product tables have one total": (
        f"{_MONEY_SUMS}, sum(profit) FROM sku_true_profit WHERE kind = 'total'",
        f"{_MONEY_SUMS}, sum(profit) FROM sku_normal_profit WHERE kind = 'total'",
    ),
    "split commission adds up to the billed one": (
        "sum(commission)::DECIMAL(18,2) FROM split_commission",
        "sum(commission) FROM linked_fee_metrics",
    ),
    "splitting packages keeps the money": (
        f"{_MONEY_SUMS} FROM split_packages",
        f"{_MONEY_SUMS} FROM sales_metrics",
    ),
    "splitting exchanges keeps the money": (
        f"{_MONEY_SUMS} FROM split_exchanges",
        f"{_MONEY_SUMS} FROM sales_metrics",
    ),
    "the largest differences and the rest cover all": (
        "sum(row_count), sum(difference) FROM top_cash_differences",
        "count(*), sum(difference) FROM cash_reconciliation WHERE outcome = 'differ'",
    ),
}


@pytest.mark.parametrize("identity", IDENTITIES)
def test_totals_reconcile_across_queries(comparison, identity):
    conn = duckdb.connect()
    charges = conn.read_parquet(str(comparison.folder / "charge_rows.parquet"))
    charges.select(
        "source_file, row_index, sold_at IS NULL AS no_sale"
    ).distinct().create_view("sale_dates")
    for name in set(QUERIES_WITH_SQL).intersection(
        " ".join(IDENTITIES[identity]).split()
    ):
        conn.register(name, comparison.actual[name].result())
    results = (
        conn.sql(f"SELECT store, period, {side} GROUP BY ALL").fetchall()
        for side in IDENTITIES[identity]
    )
    left, right = ({row for row in rows if any(row[2:])} for rows in results)
    assert left == right
