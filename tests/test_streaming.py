"""Streaming jobs produce the same tables regardless of row order, micro-batch boundaries and restarts."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from cuadre.sources.tables import ParquetTables
from cuadre.streaming.fees import MonthlyFeeAggregator
from cuadre.streaming.orders import OrderStatusTracker
from cuadre.streaming.payments import PaymentMatcher
from cuadre.streaming.workbooks import WorkbookUpsert
from tests.spreadsheets import make_sales_workbook
from tests.support import (
    COMMISSION,
    GLOSSARY,
    SHIPPING,
    SqlResults,
    assert_same_rows,
    make_file_rows,
    corrupt_other_segments,
    read_rows,
    values,
    write_rows,
)


def write_random_splits(source_dir: Path, input_dir: Path, table: str) -> None:
    """Randomly split a table's rows into two files so that each export spans multiple micro-batches."""
    rows = read_rows(source_dir, table)
    Random(4).shuffle(rows)
    for part in range(2):
        write_rows(
            input_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::2]
        )


def run_with_restart(job, *streams) -> None:
    """Fail the job after the second batch is written but before Spark commits it, then restart the job."""
    original_apply = job.apply

    def apply_then_fail(batch_df, batch_id):
        assert batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped by the test")

    job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.start(*streams).awaitTermination()
    job.apply = original_apply
    job.start(*streams).awaitTermination()


@pytest.fixture
def check(spark, samples, tmp_path):
    def run_and_compare(job, output_table, query: str, *table_names: str) -> None:
        for table_name in table_names:
            write_random_splits(samples / "sf0.001", tmp_path / "inbox", table_name)
        input_tables = ParquetTables(spark, tmp_path / "inbox")
        run_with_restart(
            job,
            *(
                input_tables.stream(table_name, files_per_batch=1)
                for table_name in table_names
            ),
        )
        expected = SqlResults(samples / "sf0.001")[query]
        assert_same_rows(
            output_table.read().select(*expected.column_names).toArrow(), expected
        )

    return run_and_compare


def test_order_status(spark, tmp_path, check):
    job = OrderStatusTracker(spark, tmp_path)
    check(job, job.current, "stream_order_status", "order_rows")


def test_monthly_fees(spark, samples, tmp_path, check):
    job = MonthlyFeeAggregator(
        spark, ParquetTables(spark, samples / "sf0.001").glossary, tmp_path
    )
    check(job, job.totals, "stream_monthly_fees", "charge_rows")


def test_order_update_accesses_only_its_segment(spark, tmp_path, small_segments):
    def ingest_orders(month: int, order_ids: range) -> None:
        sales = ({"order_id": n, "total": month} for n in order_ids)
        rows = make_file_rows(f"s/{month}/v.xlsx", sales, datetime(2026, month, 1))
        write_rows(
            tmp_path / "order_rows.parquet" / f"{month}.parquet", "order_rows", rows
        )
        job.start(
            ParquetTables(spark, tmp_path).stream("order_rows")
        ).awaitTermination()

    job = OrderStatusTracker(spark, tmp_path)
    ingest_orders(8, range(60))
    with (
        corrupt_other_segments(spark, tmp_path / "order_snapshots", "order_id = '0'"),
        corrupt_other_segments(spark, tmp_path / "current_orders", "order_id = '0'"),
    ):
        ingest_orders(9, range(1))
    assert values(job.current.read(), "payout snapshots") == [(8, 1)] * 59 + [(9, 2)]


def test_restated_charge_accesses_only_its_segment_and_removes_stale_aggregate(
    spark, tmp_path, small_segments
):
    def ingest_charges(month: int, charges: list[dict]) -> None:
        rows = make_file_rows(
            f"s/{month}/f.xlsx",
            ({"doc": "FAC", **row} for row in charges),
            datetime(2026, month, 1),
        )
        write_rows(
            tmp_path / "charge_rows.parquet" / f"{month}.parquet", "charge_rows", rows
        )
        job.start(
            ParquetTables(spark, tmp_path).stream("charge_rows")
        ).awaitTermination()

    job = MonthlyFeeAggregator(spark, GLOSSARY, tmp_path)
    ingest_charges(
        8,
        [
            {"charge_id": n, "detail": COMMISSION if n else SHIPPING, "amount": 1}
            for n in range(60)
        ],
    )
    with corrupt_other_segments(spark, tmp_path / "current_charges", "charge_id = '0'"):
        ingest_charges(
            9,
            [{"charge_id": 0, "detail": COMMISSION, "status": "Anulado", "amount": 5}],
        )
    assert values(job.totals.read(), "category charges voided amount") == [
        ("commission", 60, 1, 64)
    ]


def test_payment_match_when_lines_arrive_before_header(spark, tmp_path, check):
    job = PaymentMatcher(spark, tmp_path)
    check(job, job.status, "stream_payment_match", "charge_rows", "cash_lines")
    assert job.waiting.read().count() == 0


def test_upsert_handles_late_corrupt_and_duplicate_workbooks(spark, tmp_path):
    def make_export(month: int, content: bytes) -> dict:
        path = f"s/{month}/Ventas_MX_700001.xlsx"
        return {
            "source_file": path,
            "modified_at": datetime(2026, month, 1),
            "file_bytes": content,
        }

    newer = make_export(9, make_sales_workbook([[1, None, "Devuelto"]]))
    older = make_export(
        8, make_sales_workbook([[1, None, "Entregado"], [2, None, "Entregado"]])
    )
    for part, files in enumerate(
        [[newer], [older, newer, make_export(7, b"made-up bytes")]]
    ):
        write_rows(
            tmp_path / "workbooks.parquet" / f"{part}.parquet", "workbooks", files
        )
    job = WorkbookUpsert(spark, GLOSSARY, tmp_path)
    run_with_restart(
        job, ParquetTables(spark, tmp_path).stream("workbooks", files_per_batch=1)
    )
    expected = [("1", newer["source_file"], 2), ("2", older["source_file"], 1)]
    assert values(job.records(), "order_id source_file copies") == expected
    assert values(job.quarantine.read(), "run_id failure") == [("7", "unreadable")]


def test_watch_quarantines_empty_downloads(spark, tmp_path):
    (tmp_path / "downloads" / "s" / "20260901").mkdir(parents=True)
    (tmp_path / "downloads" / "s" / "20260901" / "Ventas_MX.xlsx").touch()
    (tmp_path / "downloads" / "s" / "20260901" / "Ventas_MX_2.xlsx").write_bytes(
        make_sales_workbook([[1]])
    )
    job = WorkbookUpsert(spark, GLOSSARY, tmp_path)
    original_apply = job.apply

    def apply_with_failed_downloads(files_df, batch_id):
        for run_id in ("20260901", "20261001"):
            (tmp_path / "downloads" / "s" / run_id).mkdir(exist_ok=True)
            (tmp_path / "downloads" / "s" / run_id / "factura_Ago2026.xlsx").touch()
        return original_apply(files_df, batch_id)

    job.apply = apply_with_failed_downloads
    job.watch(tmp_path / "downloads").awaitTermination()
    expected = [("20260901", "invoice"), ("20260901", "sales"), ("20261001", "invoice")]
    assert (
        values(job.quarantine.read().filter("failure = 'unreadable'"), "run_id report")
        == expected
    )
