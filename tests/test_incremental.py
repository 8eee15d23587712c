"""Incremental update cost scales with batch size, not history size. All sales and charges are synthetic."""

from __future__ import annotations

from functools import partial

import pytest
from cuadre.session import run_concurrently
from cuadre.sources.schemas import SCHEMAS
from cuadre.sources.tables import ParquetTables
from cuadre.streaming.fees import MonthlyFeeAggregator
from cuadre.streaming.orders import OrderStatusTracker
from cuadre.streaming.workbooks import WorkbookUpsert
from tests.spreadsheets import make_sales_workbook
from tests.support import (
    COMMISSION,
    GLOSSARY,
    get_folder_size,
    list_data_files,
    make_df,
    garbled,
    values,
)

IDS_PER_MONTH = 10_000
_MONTHS = "split('enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre', ' ')"
_COLUMN_EXPRS = {
    "source_file": "concat('s/', run, '/Ventas_MX_700001.xlsx')",
    "source_modified_at": "make_date(2026, run + 2, 1)",
    "store": "'s'",
    "run_id": "run",
    "doc": "'FAC'",
    "detail": f"'{COMMISSION}'",
    "charged_at": "make_date(2026, month + 1, 3)",
    **dict.fromkeys(("row_index", "order_id", "charge_id"), "1000000 + id"),
    **dict.fromkeys(("total", "amount"), "pmod(hash(id, run), 9999)"),
}


def make_rows(spark, table: str, ids: range, run_expr: str = "month"):
    """Generate rows with 10,000 IDs per month. The run ID defaults to the month unless `run_expr` overrides it."""
    exprs = _COLUMN_EXPRS | (
        {"sold_at": f"concat('3 de ', {_MONTHS}[month], ' de 2026')"}
        if table == "order_rows"
        else {}
    )
    ids_df = spark.range(ids.start, ids.stop).selectExpr(
        "id", f"int(id DIV {IDS_PER_MONTH}) AS month", f"{run_expr} AS run"
    )
    columns = (
        f"CAST({exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in SCHEMAS[table]
    )
    return ids_df.selectExpr(*columns)


def follow_orders(spark, folder, *ids):
    make_rows(spark, "order_rows", *ids).write.parquet(
        str(folder / "order_rows.parquet"), "append"
    )
    job = OrderStatusTracker(spark, folder / "out")
    job.start(ParquetTables(spark, folder).stream("order_rows")).awaitTermination()
    return job.current


def follow_fees(spark, folder, *ids):
    make_rows(spark, "charge_rows", *ids).write.parquet(
        str(folder / "charge_rows.parquet"), "append"
    )
    job = MonthlyFeeAggregator(spark, GLOSSARY, folder / "out")
    job.start(ParquetTables(spark, folder).stream("charge_rows")).awaitTermination()
    return job.charges


@pytest.mark.parametrize(
    ("deliver", "run"),
    [(follow_orders, "month"), (follow_fees, "month")],
)
def test_bytes_written_for_recent_keys_do_not_grow_with_history(
    spark, tmp_path, deliver, run
):
    def measure_bytes_written(months: int) -> int:
        folder = tmp_path / str(months)
        end = 10 * IDS_PER_MONTH
        deliver(spark, folder, range(end - months * IDS_PER_MONTH, end), run)
        # Superseded files are retained, so the growth in output size equals the bytes written.
        size_before = get_folder_size(folder / "out")
        target = deliver(
            spark,
            folder,
            range(end - IDS_PER_MONTH // 2, end + IDS_PER_MONTH // 2),
            "10",
        )
        assert target.read().count() == months * IDS_PER_MONTH + IDS_PER_MONTH // 2
        return get_folder_size(folder / "out") - size_before

    one_month_bytes, ten_month_bytes = run_concurrently(
        spark, partial(measure_bytes_written, 1), partial(measure_bytes_written, 10)
    )
    assert ten_month_bytes < 1.1 * one_month_bytes


def test_workbook_upsert_does_not_read_or_rewrite_unaffected_months(spark, tmp_path):
    def ingest_workbook(run: int, month: str) -> None:
        content = make_sales_workbook([[run, f"3 de {month} de 2026"]])
        job.apply(
            make_df(
                spark,
                "workbooks",
                [{"source_file": f"s/{run}/Ventas_MX.xlsx", "file_bytes": content}],
            ),
            run,
        )

    job = WorkbookUpsert(spark, GLOSSARY, tmp_path)
    ingest_workbook(1, "julio")
    july_files = list_data_files(tmp_path / "sales")
    with garbled(list_data_files(tmp_path / "sightings")):
        ingest_workbook(2, "agosto")
    assert july_files < list_data_files(tmp_path / "sales")
    assert values(job.records(), "order_id copies") == [("1", 1), ("2", 1)]
