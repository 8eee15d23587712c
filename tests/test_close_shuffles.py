"""A close runs row-level transformations once and shuffles only the rows and columns each metric needs."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame

from cuadre.functions.numbers import plain_amount
from cuadre.plans.close import Close
from cuadre.scratch import materialize
from cuadre.sources.tables import FrameTables
from tests.support import (
    COMMISSION,
    make_file_rows,
    reversal_of,
    settings,
    make_tables,
    values,
    written_plans,
)

ORDER_COUNT = 400
RUN = "norte/20261005"


@pytest.fixture(scope="module")
def tables(spark) -> FrameTables:
    """One month of synthetic store data, with order 1 cancelled and order 2 partially refunded."""
    order_ids = range(1, ORDER_COUNT + 1)
    day = datetime(2026, 9, 15)
    sales = [
        {
            "order_id": n,
            "sold_at": "15 de septiembre de 2026",
            "revenue": 10,
            "total": 9,
        }
        for n in order_ids
    ]
    sales[0]["status"] = "Cancelada"
    charge = {
        "doc": "FAC",
        "detail": COMMISSION,
        "charged_at": day,
        "sold_at": day,
        "amount": 1,
    }
    charges = [
        charge | {"charge_id": n, "sale_key": n, "payment_id": n} for n in order_ids
    ]
    charges[1]["status"] = "Anulado parcialmente"
    charges.append(
        charge
        | {
            "detail": reversal_of(COMMISSION),
            "reverses_id": 2,
            "sale_key": 2,
            "amount": -1,
        }
    )
    lines = [
        "SOURCE_ID;TRANSACTION_TYPE;REAL_AMOUNT",
        *(f"{n};SETTLEMENT;9" for n in order_ids),
    ]
    files = [
        {"source_file": f"{RUN}/{name}", "size_bytes": 1}
        for name in ("Ventas_MX.xlsx", "factura_Sept2026.xlsx")
    ]
    files.append(
        {
            "source_file": f"{RUN}/run_meta.json",
            "head_text": json.dumps({"site": "mx", "month": "2026-09"}),
        }
    )
    rows = {
        "order_rows": make_file_rows(f"{RUN}/Ventas_MX.xlsx", sales),
        "charge_rows": make_file_rows(f"{RUN}/factura_Sept2026.xlsx", charges),
        "cash_lines": make_file_rows(
            f"{RUN}/settlement.csv", ({"line_text": line} for line in lines)
        ),
        "export_files": files,
    }
    input_tables = make_tables(spark, **rows)
    return FrameTables(
        spark, {name: materialize(input_tables[name]) for name in (*rows, "glossary")}
    )


@pytest.fixture(scope="module")
def close(tables) -> Close:
    plan = Close(tables)
    plan.keep_books()
    return plan


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_trend_avoids_per_order_sums(close):
    assert not re.findall(
        r"keys=\[[^]]*order_id#.*sum\(", get_executed_plan(close.sale_months)
    )
    months = values(close.sale_months, "sale_month row_count gmv commission coverage")
    assert months == [("2026-09", ORDER_COUNT, 10 * ORDER_COUNT, ORDER_COUNT, 1)]


def test_fee_subtotals_aggregate_before_expand(close):
    with written_plans() as plans:
        detail = materialize(close.fee_detail)
    assert re.search(r"Expand .*\n.*HashAggregate", plans[0])
    assert values(
        detail.filter("scope = 'store'"), "charges amount invoice_reversals"
    ) == [(ORDER_COUNT + 1, ORDER_COUNT - 1, -1)]


def test_status_scans_file_names_once(tables):
    with written_plans() as plans:
        status = materialize(Close(tables).status.stores)
    lock_file_prefix = "~$"
    assert sum(lock_file_prefix in plan for plan in plans) == 1
    assert values(status, "store outcome") == [("norte", "checks_failed")]


def test_amount_parsing_is_excluded_from_whole_stage_codegen(tables):
    plan = Close(tables)
    for df, amount_alias in ((plan.sales, "AS gmv#"), (plan.movements, "AS net#")):
        df.collect()
        parse_nodes = [
            line for line in get_executed_plan(df).splitlines() if amount_alias in line
        ]
        assert parse_nodes and not any(
            re.search(r"\*\(\d+\) Project", line) for line in parse_nodes
        )


def test_plain_amount_parses_format_variants_and_nulls_invalid_values(spark):
    amounts = {
        "1.5": 1.5,
        "-007.10": -7.1,
        " 2.50 ": 2.5,
        "+3": 3,
        "0.125": 0.12,
        "0.135": 0.14,
    }
    amounts |= dict.fromkeys(
        ("", " ", "1.", ".5", "1e2", "1,000", "55 u", "9" * 17, None)
    )
    cells = spark.createDataFrame([(text,) for text in amounts], "cell string")
    assert (
        dict(
            values(
                cells.selectExpr("cell", f"{plain_amount('cell')} AS amount"),
                "cell amount",
            )
        )
        == amounts
    )


def test_action_items_do_not_materialize_unused_monthly_aggregates(spark, tables):
    with settings(
        spark, {"spark.sql.debug.maxToStringFields": 1000}
    ), written_plans() as plans:
        items = materialize(Close(tables).action_items)
    assert "is_partial" in "".join(plans) and "measured_tax" not in "".join(plans)
    assert "partial_months" not in values(items, "code")


def test_matching_retains_text_columns_only_for_partially_refunded_charges(close):
    assert values(
        close.matched.filter("source_file IS NOT NULL OR detail IS NOT NULL"),
        "charge_id",
    ) == ["2"]
    assert (
        close.matched.count()
        == close.linked.filter("source_file IS NOT NULL").count()
        == ORDER_COUNT + 1
    )


def test_cash_lines_join_headers_without_shuffle(spark, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        assert "hashpartitioning" not in get_executed_plan(Close(tables).movements)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of rows written by its shuffle stages."""
    df.collect()
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return int(
        sum(map(float, re.findall(r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan)))
    )


def test_cancellation_audit_shuffles_only_charges_of_cancelled_sales(close):
    assert 0 < count_shuffled_rows(close.unreversed_cancellations) < 10
    assert values(close.unreversed_cancellations, "order_id amount") == [("1", 1)]


def test_partial_refund_audit_shuffles_sales_and_payments_once(close):
    assert 0 < count_shuffled_rows(close.partial_refunds) < 2 * ORDER_COUNT + 50
    assert values(close.partial_refunds, "order_key commission reversed cash") == [
        ("2", 1, 1, 9)
    ]
