"""Tests that only small tables are broadcast through the driver, however well the large ones compress."""

from __future__ import annotations

import re
from cuadre.plans.close import Close
from cuadre.plans.validation import Validation
from cuadre.queries.records import after_sales_risk
from cuadre.scratch import materialize
from cuadre.sources.tables import ParquetTables
from tests.support import settings, written_plans


def test_money_checks_do_not_broadcast_orders_charges_or_payments(spark, samples):
    with written_plans() as plans:
        materialize(Close(ParquetTables(spark, samples / "sf0.001")).money_checks)
    assert not re.findall(
        r"BroadcastHashJoin .*(?:_key|reverses_id|charge_id|payment_id|row_index)#",
        "".join(plans),
    )


def test_raw_rows_join_to_closes_without_shuffle(spark, samples):
    close = Close(ParquetTables(spark, samples / "sf0.001"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        for df in (close.sales, close.charge_lines):
            assert (
                "hashpartitioning(store"
                not in df._jdf.queryExecution().executedPlan().toString()
            )


def test_validation_does_not_broadcast_order_sales_channels(spark, samples):
    validated_df = Validation(ParquetTables(spark, samples / "sf0.001")).validated
    assert (
        "Broadcast" not in validated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sku_summary_does_not_broadcast_charges(spark, samples):
    summary_df = Validation(ParquetTables(spark, samples / "sf0.001")).sku_summary
    assert "Broadcast" not in summary_df._jdf.queryExecution().executedPlan().toString()


def test_after_sales_risk_does_not_broadcast_store_or_sku_factors(spark, samples):
    with written_plans() as plans:
        after_sales_risk(spark, samples / "sf0.001")
    assert not re.findall(r"BroadcastHashJoin .*(?:store|sku)#", "".join(plans))
