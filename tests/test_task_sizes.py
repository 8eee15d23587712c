"""The number of rows sorted per task stays bounded as exports accumulate. All sales data is synthetic."""

from __future__ import annotations

import pytest

from cuadre.operators.rules.validation import allocate_packages
from cuadre.operators.skew import TASK_ROWS
from cuadre.queries.records import sales_restatements
from tests.support import make_file_rows, settings, values, write_rows


def test_sales_restatements_partition_sizes_are_bounded(spark, tmp_path):
    exports = {
        run_id: [{"order_id": n, "total": run_id} for n in range(600)]
        for run_id in (1, 2)
    }
    rows = (
        row
        for run_id, sales in exports.items()
        for row in make_file_rows(f"s/{run_id}/Ventas_MX_700001.xlsx", sales)
    )
    write_rows(tmp_path / "order_rows.parquet", "order_rows", rows)
    with settings(spark, {TASK_ROWS: 40}):
        partition_counts_df = (
            sales_restatements(spark, tmp_path)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == 600 and max(partition_sizes) <= 40
