"""End-to-end tests for review packs and build status, running the CLI on synthetic exports."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

import duckdb
import pytest

from cuadre import cli
from cuadre.jobs.review import write_review_packs
from cuadre.queries.common import load_download_tables
from cuadre.queries.rules import accountant_review_pack
from cuadre.sources import workbooks
from cuadre.sources.catalog import resolve_export_path
from tests.spreadsheets import make_bill_workbook, make_sales_workbook
from tests.support import (
    COMMISSION,
    GLOSSARY_ROWS,
    HEADER_ROWS,
    STORAGE,
    SqlResults,
    read_rows,
    reversal_of,
    values,
    write_files,
    write_rows,
)

DAY = datetime(2026, 8, 3)


def make_sale(order_id: int, revenue, fee, total, status: str = "Entregado") -> list:
    return [
        order_id,
        "3 de agosto de 2026",
        status,
        1,
        revenue,
        fee,
        None,
        None,
        None,
        total,
        "A",
    ]


SALES = [
    make_sale(1, 116, -30, 86),
    make_sale(2, 232, -60, 170),
    make_sale(3, 58, -58, 0, "Cancelada"),
]
PACKAGE = [
    make_sale(4, 116, -16, 100, "Paquete de 1 producto"),
    make_sale(5, None, None, None),
]
BILL = make_bill_workbook(
    [[1, DAY, COMMISSION, "Si", 19.5, 1, None, DAY], [2, DAY, STORAGE, "No", 6]]
)
FILES = {
    "s/20260805/Ventas_MX_a.xlsx": make_sales_workbook(SALES[:1]),
    "s/20260805/factura_Jul2026.xlsx": b"made-up bytes",
    "s/20260905/Ventas_MX_a.xlsx": make_sales_workbook(SALES),
    "s/20260905/Ventas_MX_b.xlsx": make_sales_workbook(PACKAGE),
    "s/20260905/factura_Ago2026.xlsx": BILL,
    "s/20260905/nota_Ago2026.xlsx": make_bill_workbook(
        [[3, DAY, reversal_of(COMMISSION), "Si", -4]]
    ),
    "t/20260905/Ventas_MX_c.xlsx": make_sales_workbook([]),
}
SECTIONS_IN_SQL = {
    "control": ("control_totals", "if(metric = 'rows', 0, difference)"),
    "summary": ("row_accounting", "net_difference"),
    "months": ("monthly_summary", "net_after_costs"),
    "skus": ("sku_summary", "settlement"),
    "difference": ("validated_sales", "difference", "NOT matches"),
    "excluded": ("validated_sales", "revenue", "NOT counted"),
    "package": ("allocate_packages", "total", "package_id IS NOT NULL"),
    "sales": ("validated_sales", "total"),
    "costs": ("cost_breakdown", "if(is_total, amount, 0)"),
    "ledger": ("charge_detail", "amount"),
    "credit_notes": ("clean_charges", "amount", "doc = 'NC'"),
}


@pytest.fixture
def root(tmp_path):
    write_rows(tmp_path / "glossary", "glossary", GLOSSARY_ROWS)
    write_rows(tmp_path / "headers", "export_headers", HEADER_ROWS)
    return write_files(tmp_path / "downloads", FILES)


def run(command: str, root, *options) -> int:
    return cli.main(
        list(
            map(
                str,
                (
                    command,
                    root,
                    root.parent,
                    "--glossary",
                    root.parent / "glossary",
                    *options,
                ),
            )
        )
    )


def test_sample_review_packs_match_reference_sql_per_export(spark, samples, tmp_path):
    folder = samples / "sf0.001"
    tables = load_download_tables(spark, folder, *workbooks.RECORD_REPORTS)
    sales, charges = (
        tables[name].toArrow().to_pylist() for name in ("order_rows", "charge_rows")
    )
    files = tables.exports.verdicts.collect()
    failure_counts = Counter(
        (file.store, file.run_id)
        for file in files
        if file.failure and file.report != "sales"
    )
    readable_files = (
        file
        for file in files
        if file.run_id and not file.failure and "Ventas_MX" in file.source_file
    )
    runs = {file.source_file: (file.store, file.run_id) for file in readable_files}
    billed = (
        row | {"run_id": path}
        for path in runs
        for row in charges
        if (row["store"], row["run_id"]) == runs[path]
    )
    write_rows(
        tmp_path / "order_rows.parquet",
        "order_rows",
        (row | {"run_id": row["source_file"]} for row in sales),
    )
    write_rows(
        tmp_path / "charge_rows.parquet",
        "charge_rows",
        (r | {"row_index": n} for n, r in enumerate(billed)),
    )
    write_rows(tmp_path / "glossary.parquet", "glossary", read_rows(folder, "glossary"))

    sql_results = SqlResults(tmp_path)
    conn = duckdb.connect()
    expected = {
        (path, None): (failure_counts[run], None, None)
        for path, run in runs.items()
        if failure_counts[run]
    }
    for section, (query_name, amount_expr, *filters) in SECTIONS_IN_SQL.items():
        rows = conn.from_arrow(sql_results[query_name]).filter(*filters or ["true"])
        totals = {
            path: aggs
            for path, *aggs in rows.aggregate(
                f"run_id, count(*), sum({amount_expr})"
            ).fetchall()
        }
        for path in (path for path, run in runs.items() if not failure_counts[run]):
            row_count, total_amount = totals.get(path, (0, 0))
            if row_count or section not in ("costs", "ledger", "credit_notes"):
                expected[path, section] = (0, row_count, total_amount or 0)
    actual = accountant_review_pack(spark, folder).collect()
    assert (
        {
            (r.source_file, r.section): (r.failed_bills, r.row_count, r.amount)
            for r in actual
        }
        == expected
        != {}
    )


def test_build_succeeds_with_note_when_only_older_run_failed(spark, root, capsys):
    assert run("build", root, "--current", root / "s" / "20260905") == cli.SUCCESS
    note, summary_json = capsys.readouterr().out.splitlines()
    assert note.startswith("note: s/20260805/factura_Jul2026.xlsx: Not a readable")
    summary = json.loads(summary_json)
    assert [
        (entry["failure"], entry["is_current"]) for entry in summary.pop("failures")
    ] == [("unreadable", False)]
    expected_stats = {
        "files_ok": 6,
        "records": 8,
        "views": ["sales", "invoice", "credit_note"],
    }
    assert summary == {
        "state": "ok",
        "older_only": True,
        "current_runs": ["s/20260905"],
        **expected_stats,
    }


@pytest.mark.parametrize(
    ("runs", "overall", "states"),
    [
        ([], (["a/1/x", "b/2/x", "x"], []), ["partial", "partial", "failed"]),
        (["latest"], (["b/2/x"], ["a/1/x", "x"]), ["partial", "ok", "failed"]),
        (["1"], (["a/1/x"], ["b/2/x", "x"]), ["partial", "partial", "failed"]),
        (["/data/a/2/", "xb/2"], ([], ["a/1/x", "b/2/x", "x"]), ["ok", "ok", "failed"]),
    ],
)
def test_current_runs_affect_build_state_but_not_counts(spark, runs, overall, states):
    files = [
        ("a/1/x", "a", "1", "bad"),
        ("a/2/x", "a", "2", None),
        ("b/2/x", "b", "2", "bad"),
    ]
    files.append(("x", None, None, "bad"))
    files_df = spark.createDataFrame(
        files, "source_file string, store string, run_id string, failure string"
    )
    records = spark.range(3).selectExpr("'a/2/x' AS source_file")
    status = (
        workbooks.compute_build_status(
            workbooks.with_current_run_flag(files_df, runs), records
        )
        .sort("store")
        .collect()
    )
    assert [(row.store, row.files_ok, row.records) for row in status] == [
        (None, 1, 3),
        ("a", 1, 3),
        ("b", 0, 0),
    ]
    assert (status[0].failed_current, status[0].failed_older) == overall
    assert [(row.state, row.older_only) for row in status] == [
        (state, state == "ok") for state in states
    ]


def test_resolves_export_by_name_stem_or_path(spark):
    files = spark.sql(
        "SELECT explode(array('a/1/v.2.xlsx', 'a/2/v.2.xlsx', 'aa/1/w.xlsx', 'a/1/w.xlsx')) source_file"
    )
    expected = {"v.2.xlsx": "a/2/v.2.xlsx", "v.2": "a/2/v.2.xlsx"}
    expected |= {"a/1/w.xlsx": "a/1/w.xlsx", "/aa/1/w.xlsx": "aa/1/w.xlsx"}
    assert {
        name: resolve_export_path(files, name, "export") for name in expected
    } == expected
    with pytest.raises(FileNotFoundError, match="No export is named v"):
        resolve_export_path(files, "v", "export")
