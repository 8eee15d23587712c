"""Check that physical query plans scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from cuadre.operators.skew import MAX_GROUP_ROWS
from cuadre.plans.close import Close
from cuadre.plans.selection import Scope
from cuadre.plans.validation import Validation
from cuadre.scratch import materialize
from cuadre.session import (
    INPUT_BYTES_PER_PARTITION,
    apply_default_settings,
    tune_shuffle_partitions,
)
from cuadre.sources.tables import FrameTables, ParquetTables
from tests.support import settings, values

CLOSE_STEPS = (
    *(
        "missing_exports",
        "order_metrics",
        "bridge_invoice",
        "storage_accruals",
        "reconciled",
        "orphan_charges",
    ),
    *(
        "unreversed_cancellations",
        "partial_refunds",
        "product_sales",
        "sale_months",
        "valued_stock",
    ),
)
RULE_STEPS = ("validated", "review_lists", "charge_detail", "sku_summary")


def plan_of(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, samples):
    """Yield the sample tables with automatic broadcast joins disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 5000,
        },
    ):
        yield ParquetTables(spark, samples / "sf0.001")


@pytest.fixture(scope="module")
def plans(tables):
    return {
        **dict.fromkeys(CLOSE_STEPS, Close(tables)),
        **dict.fromkeys(RULE_STEPS, Validation(tables)),
    }


@pytest.mark.parametrize("step", [*CLOSE_STEPS, *RULE_STEPS])
def test_plan_has_no_cartesian_product_broadcast_single_partition_or_python_udf(
    plans, step
):
    plan = plan_of(getattr(plans[step], step))
    assert not re.findall("Cartesian|Broadcast|SinglePartition|EvalPython", plan)


def test_scan_prunes_columns_and_pushes_down_store_filter(tables):
    totals = Close(tables, Scope(stores=["norte"])).sales_totals.select("gmv")
    scan = next(line for line in plan_of(totals).splitlines() if "order_rows" in line)
    assert "EqualTo(store,norte)" in scan
    scanned_columns = set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))
    assert scanned_columns <= {
        "source_file",
        "row_index",
        "store",
        "run_id",
        "sold_at",
        "revenue",
    }


def test_top_cash_differences_apply_window_group_limit_before_shuffle(plans):
    plan = plan_of(plans["reconciled"].top_cash_differences)
    assert (
        len(re.findall("WindowGroupLimit.*Partial", plan))
        == len(re.findall(r"Window \[", plan))
        == 2
    )


def test_shuffle_partitions_grow_with_input_unless_set_explicitly(spark):
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    session = apply_default_settings(spark.newSession())
    tune_shuffle_partitions(session, 5000 * INPUT_BYTES_PER_PARTITION)
    assert session.conf.get(conf_key, None) is None
    session.conf.unset("spark.sql.shuffle.partitions")
    for num_partitions in (5000, 1):
        tune_shuffle_partitions(session, num_partitions * INPUT_BYTES_PER_PARTITION)
    assert session.conf.get(conf_key) == "5000"


def test_reading_table_does_not_modify_caller_session_config(spark, samples):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert ParquetTables(session, samples / "sf0.001")["order_rows"].columns
    tune_shuffle_partitions(session, 5000 * INPUT_BYTES_PER_PARTITION)
    assert session.conf.getAll == original_conf


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture every DataFrame written to staging or output during the test."""
    written_dfs = []
    for name in ("parquet", "save"):

        def record_write(writer, *args, original_write=getattr(DataFrameWriter, name)):
            written_dfs.append(writer._df)
            original_write(writer, *args)

        monkeypatch.setattr(DataFrameWriter, name, record_write)
    return written_dfs


@pytest.mark.parametrize(
    "step", ["bridge_tax", "fee_basis_compare", "partial_refunds", "order_metrics"]
)
def test_raw_tables_are_scanned_at_most_twice(tables, written, step):
    result = getattr(Close(tables), step)
    scans = [
        line
        for df in (result, *written)
        for line in plan_of(df).splitlines()
        if "FileScan" in line
    ]
    for table in ("order_rows", "charge_rows", "cash_lines"):
        assert sum(f"{table}.parquet" in scan for scan in scans) <= 2


@pytest.mark.parametrize(
    ("plan", "step"), [(Validation, "allocated"), (Close, "product_sales")]
)
def test_oversized_files_are_staged_at_most_three_times(
    spark, tables, written, plan, step
):
    with settings(spark, {MAX_GROUP_ROWS: 20}):
        getattr(plan(tables), step)
    assert (
        1 <= sum({"row_index", "unit_price"} <= set(df.columns) for df in written) <= 3
    )


def test_plan_size_does_not_grow_with_fee_catalog(spark, tables, written):
    def make_close_with_extra_fees(count: int) -> Close:
        fees = spark.range(count).selectExpr(
            "concat('Cargo ', id) AS term", "'fee' AS kind", "'misc' AS meaning"
        )
        inputs = {
            name: tables[name]
            for name in ("order_rows", "charge_rows", "cash_lines", "export_files")
        }
        return Close(
            FrameTables(
                spark,
                {
                    **inputs,
                    "glossary": materialize(tables["glossary"].unionByName(fees)),
                },
            )
        )

    baseline = Close(tables)
    medium = make_close_with_extra_fees(1000)
    large = make_close_with_extra_fees(6000)
    for step in ("bill_level_fees", "fee_basis_compare"):
        assert len(plan_of(getattr(large, step))) < 1.1 * len(
            plan_of(getattr(medium, step))
        )
    assert (
        large.bill_level_fees.count()
        == baseline.bill_level_fees.count() + 6000 * baseline.closes.count()
    )
    before, after = (
        close.bill_level_fees.filter("amount <> 0") for close in (baseline, large)
    )
    assert values(before, "store period fee bucket_total") == values(
        after, "store period fee bucket_total"
    )
    contribution = large.profit_and_loss.stores.filter(
        "line = 'contribution' AND line_no > 6000"
    )
    assert values(contribution, "store period order_basis") == values(
        large.metrics, "store period contribution"
    )
    fee_numbers = large.account_fees.select("fee", "fee_no").distinct()
    assert values(fee_numbers, "fee_no", "fee") == list(
        range(1, large.tables.glossary.bill_fee_count + 1)
    )
    assert not re.findall("SinglePartition|Subquery", "".join(map(plan_of, written)))
