"""Helpers for building test inputs and comparing results. All stores, orders and products are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre.glossary import Glossary
from cuadre.queries import sql
from cuadre.sources.datasets import SEGMENT_COLUMN
from cuadre.sources.schemas import SCHEMAS
from cuadre.sources.tables import FrameTables

COMMISSION = "Cargo por venta"
SHIPPING = "Cargo por envíos"
RETURN_FEE = "Cargo por devolución"
ADS = "Cargo por publicidad"
STORAGE = "Cargo por almacenamiento"
PAGE_FEE = "Cargo por vitrina"
RELISTED_STATUS = "Devolución cerrada. De nuevo en venta"


def reversal_of(fee_name: str) -> str:
    return fee_name.replace("Cargo", "Anulación del cargo")


_FEES = {
    COMMISSION: "commission",
    SHIPPING: "shipping",
    RETURN_FEE: "returns",
    ADS: "ads",
    STORAGE: "storage",
    PAGE_FEE: "subscription",
}
_TERMS = {
    "fee": _FEES,
    "reversal": {reversal_of(fee): fee for fee in _FEES},
    "phrase": {
        "cargo por venta": "commission",
        "anulacion del cargo por venta": "commission_reversal",
        "cargo por envios": "shipping",
        "cargo por almacenamiento": "storage",
        "cargo por colecta": "pickup",
    },
    "stock_to": {RELISTED_STATUS: "relisted"},
    "english": {"Back on sale": "De nuevo a la venta"},
    "file": {
        **dict.fromkeys(("ventas_mx", "ventas_cl", "ventas_pe"), "sales"),
        "factura_": "invoice",
        "nota_": "credit_note",
        "pagos_": "payments",
        "bodega_": "warehouse_fees",
        "almacenamiento": "storage",
        "returns_": "inspections",
        "stock_general_full": "stock",
        "settlement": "settlement",
        "reserve-release-": "release",
    },
    "sales_column": {
        "ventas__de_venta": "order_id",
        "ventas__fecha_de_venta": "sold_at",
        "ventas__estado": "status",
        "ventas__unidades": "units",
        "ventas__ingresos_mxn": "revenue",
        "ventas__cargos_mxn": "fee_and_tax",
        "ventas__ingresos_por_envio_mxn": "ship_income",
        "ventas__costos_de_envio_mxn": "ship_cost",
        "ventas__descuentos": "discount",
        "ventas__total_mxn": "total",
        "publicaciones__sku": "sku",
    },
    "charge_column": {
        "numero_del_cargo": "charge_id",
        "fecha_del_cargo": "charged_at",
        "detalle": "detail",
        "descontado": "channel",
        "valor_del_cargo": "amount",
        "numero_de_venta": "sale_key",
        "pago": "payment_id",
        "fecha_de_venta": "sold_at",
        "cargo_que_bonifica": "reverses_id",
    },
    "stock_column": {
        "código ml": "listing_code",
        "sku": "sku",
        "pendientes de ingreso": "in_transit",
        "aptas para vender": "sellable",
        "unidades vendidas": "sales30_units",
    },
}
GLOSSARY_ROWS = [
    {"term": term, "kind": kind, "meaning": meaning}
    for kind, terms in _TERMS.items()
    for term, meaning in terms.items()
]
GLOSSARY = Glossary(tuple(row.values()) for row in GLOSSARY_ROWS)

_BILL_HEADERS = _TERMS["charge_column"] | {
    "porcentaje": "category_rate",
    "numero_de_envio": "shipment_id",
}
_HEADERS = {
    "sales": {
        **{
            header.replace("mxn", currency): column
            for header, column in _TERMS["sales_column"].items()
            for currency in ("mxn", "pen")
        },
        "envios__numero_de_seguimiento": "tracking_no",
        "devoluciones__numero_de_seguimiento": "return_tracking_no",
        "devoluciones__unidades": "returned_units",
        "devoluciones__fecha_en_camino": "return_shipped_at",
        "reclamos__con_mediacion": "mediated",
        "reclamos__motivo": "claim_reason",
    },
    "invoice": _BILL_HEADERS,
    "credit_note": _BILL_HEADERS,
    "payments": {
        "numero_de_pago": "payment_no",
        "tipo_de_pago": "pay_type",
        "fecha_de_pago_emision_de_nc": "paid_on",
        "importe_total": "amount",
    },
    "warehouse_fees": {
        "fecha_de_cargo": "charged_on",
        "tamano": "size_class",
        "monto_del_cargo": "amount",
    },
    "inspections": {
        "order": "order_id",
        "sku": "sku",
        "review_date": "reviewed_on",
        "review_result": "review_result",
    },
}
HEADER_ROWS = [
    {"header": header, "report": report, "column_name": column}
    for report, headers in _HEADERS.items()
    for header, column in headers.items()
]


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema, casting numbers given for string and decimal columns."""
    schema = to_arrow_schema(SCHEMAS[table])

    def convert(value: object, dtype: pa.DataType) -> object:
        if value is not None and pa.types.is_decimal(dtype):
            return Decimal(str(value))
        return str(value) if value is not None and pa.types.is_string(dtype) else value

    return pa.Table.from_pylist(
        [{f.name: convert(row.get(f.name), f.type) for f in schema} for row in rows],
        schema,
    )


def make_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def make_tables(spark: SparkSession, **rows: Iterable[dict]) -> FrameTables:
    """Build input tables from lists of rows, using the test glossary by default."""
    rows_by_table = {"glossary": GLOSSARY_ROWS, **rows}
    return FrameTables(
        spark,
        {
            table: make_df(spark, table, records)
            for table, records in rows_by_table.items()
        },
    )


def make_lookup_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the test glossary and header mapping DataFrames, keyed by table name."""
    rows_by_table = {"glossary": GLOSSARY_ROWS, "export_headers": HEADER_ROWS}
    return {
        table: make_df(spark, table, records)
        for table, records in rows_by_table.items()
    }


def write_files(root: Path, contents: dict[str, bytes]) -> Path:
    """Write each file to its path relative to ``root``, and return ``root``."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return root


def make_file_rows(
    path: str, rows: Iterable[dict], modified_at: datetime = datetime(2026, 10, 5)
) -> list[dict]:
    """Add source file metadata and a 1-based row index to each row."""
    store, run_id, _ = path.split("/")
    metadata = {
        "source_file": path,
        "store": store,
        "run_id": run_id,
        "source_modified_at": modified_at,
    }
    return [
        {**metadata, "row_index": row_index, **row}
        for row_index, row in enumerate(rows, 1)
    ]


def read_rows(folder: Path, table: str) -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path)


def values(df: DataFrame, columns: str, order_by: str = "") -> list:
    """Collect the space-separated ``columns`` as tuples, or as scalars for a single column.

    Decimals are converted to floats. Rows are sorted by ``order_by``, which defaults to the selected columns.
    """
    collected = (
        df.orderBy(*(order_by or columns).split()).select(*columns.split()).collect()
    )
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in collected
    ]
    return [row[0] for row in rows] if len(columns.split()) == 1 else rows


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


def count_discovered_files(spark: SparkSession) -> int:
    """Return the cumulative number of files Spark has listed."""
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def get_folder_size(folder: Path) -> int:
    return sum(file.stat().st_size for file in folder.rglob("*") if file.is_file())


@contextmanager
def garbled(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files to verify that the enclosed block neither reads nor replaces them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"made-up bytes")
    yield
    assert all(file.exists() for file in original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


def corrupt_other_segments(
    spark: SparkSession, folder: Path, predicate: str
) -> AbstractContextManager[None]:
    """Temporarily corrupt the data files outside the segment of the first row matching ``predicate``."""
    segment = spark.read.parquet(str(folder)).where(predicate).first()[SEGMENT_COLUMN]
    return garbled(
        file
        for file in list_data_files(folder)
        if file.parent.name != f"{SEGMENT_COLUMN}={segment}"
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance; other values must match exactly."""

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    ):
        approx_floats = {
            name: pytest.approx(v, rel=1e-9, abs=1e-7)
            for name, v in expected_row.items()
            if isinstance(v, float)
        }
        assert actual_row == expected_row | approx_floats


class SqlResults:
    """Lazily materialized DuckDB query results over a folder of input tables."""

    def __init__(self, folder: Path):
        self._database = duckdb.connect()
        for file in folder.glob("*.parquet"):
            if file.stem in SCHEMAS:
                self._database.read_parquet(str(file)).create_view(file.stem)
        self._built: set[str] = set()

    def __getitem__(self, name: str) -> pa.Table:
        for step in sql.resolve_build_order(name):
            if step not in self._built:
                self._database.execute(f"CREATE TABLE {step} AS {sql.statement(step)}")
                self._built.add(step)
        return self._database.table(name).to_arrow_table()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame staged or saved inside the block."""
    plans = []
    with pytest.MonkeyPatch.context() as patch:
        for method_name in ("parquet", "save"):

            def capture_and_write(
                writer, *args, write=getattr(DataFrameWriter, method_name)
            ):
                plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
                write(writer, *args)

            patch.setattr(DataFrameWriter, method_name, capture_and_write)
        yield plans
