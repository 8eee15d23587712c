"""Merges minimize full-row shuffles. All sales are synthetic."""

from __future__ import annotations

import pytest
from cuadre.sources.datasets import Dataset
from tests.support import make_file_rows, make_df, settings, values, written_plans

SHEET = [
    {"order_id": 1, "status": "Paquete de 1 producto"},
    {"order_id": 2},
    {"order_id": 3},
    {"order_id": 3},
    {},
]
FILES = (
    "a/1/V_700001.xlsx",
    "a/2/V_700001.xlsx",
    "b/1/V_700001.xlsx",
    "c/1/V_700002.xlsx",
    "d/1/V.xlsx",
    "e/1/V.xlsx",
)


@pytest.fixture
def order_rows(spark):
    df = make_df(
        spark,
        "order_rows",
        (row for path in FILES for row in make_file_rows(path, SHEET)),
    )
    return df.select(
        "source_file",
        "row_index",
        "source_modified_at",
        "order_id",
        "sku",
        "status",
        "sold_at",
    )


def test_upsert_drops_replaced_rows_without_shuffling_them(spark, tmp_path):
    target = Dataset(spark, tmp_path, "things", index_by=["id"])
    ids_df = spark.range(70_000)
    target.write(ids_df.selectExpr("id", "'old' AS note"))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), written_plans() as plans:
        target.upsert(
            ids_df.filter("id % 3 = 0 AND id < 60000").selectExpr(
                "id", "'new' AS note"
            ),
            ["id"],
        )
    assert not [
        plan
        for plan in plans
        if "note:string" in plan and "hashpartitioning(coalesce(id" in plan
    ]
    correct_count_expr = "count_if((note = 'new') = (id % 3 = 0 AND id < 60000))"
    assert (
        target.read()
        .selectExpr("count(*)", "count(DISTINCT id)", correct_count_expr)
        .first()
        == (70_000,) * 3
    )
