"""Packages: several products bought together.

An export represents a package as a parent row with the amounts, followed by one child row per product. There is
no join key; only row order links them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import exprs, case_when, only
from cuadre.functions.text import extract
from cuadre.operators.skew import GroupOperations, Keys

# Matches the status of a package's parent row and captures the number of child rows that follow.
PACKAGE_STATUS = r"(?i)^Paquete de ([0-9]+) productos?\z"


def _with_package_size(
    sales: DataFrame, group_ops: GroupOperations, sheet_key: Keys, status_pattern: str
) -> DataFrame:
    """Add ``place``, the descending row number within each sheet, and ``package_size``, null except on parent rows.

    A parent is a row with a package status that is followed by at least the declared number of rows.
    """
    declared_size = f"try_cast({extract('status', status_pattern)} AS BIGINT)"
    numbered = group_ops.number(sales, sheet_key, [F.desc("row_index")], "place")
    return numbered.withColumn(
        "package_size", F.expr(only(declared_size, f"{declared_size} < place"))
    )


def max_package_rows(status: str = "status") -> str:
    """Return SQL for an upper bound on the package size in a raw status, regardless of spacing; 0 for non-packages."""
    declared_size = extract(status, r"(?i)^\W*paquete\W+de\W+0*([0-9]{1,9})")
    return f"coalesce(try_cast({declared_size} AS BIGINT), 0)"


def with_package_claims(
    sales: DataFrame,
    group_ops: GroupOperations,
    sheet_key: Keys,
    status_pattern: str,
    child: Keys,
) -> DataFrame:
    """Append a narrow row per parent and product in its range, for rules that allocate from all overlapping parents.

    Appended rows have ``is_taker`` set, the product's ``place`` and ``child`` columns, and the parent's row index
    as ``parent_row``. Original rows use their own index as ``parent_row``, and parents have ``is_payer`` set.
    """
    sales_with_size = _with_package_size(sales, group_ops, sheet_key, status_pattern)
    child_struct = only(f"struct({', '.join(child)})", "package_size IS NULL")
    return group_ops.with_claims(
        sales_with_size, sheet_key, "place - package_size", "row_index", child_struct
    ).withColumns(
        exprs(
            is_taker="claimant IS NOT NULL",
            is_payer="package_size IS NOT NULL",
            parent_row="coalesce(claimant, row_index)",
            **{name: f"IF(claimant IS NULL, {name}, claimed.{name})" for name in child},
        )
    )


def with_package_roles(
    sales: DataFrame, group_ops: GroupOperations, sheet_key: Keys = ("source_file",)
) -> DataFrame:
    """Classify rows as package parent, child or standalone. A row belongs to the nearest parent whose range covers it."""
    sales_with_size = _with_package_size(sales, group_ops, sheet_key, PACKAGE_STATUS)
    parent_struct = "struct(row_index, order_id, package_size)"
    role_cases = {
        "parent IS NULL": "standalone",
        "parent.row_index = row_index": "package_parent",
    }
    return (
        group_ops.claim(
            sales_with_size, sheet_key, "place - package_size", parent_struct, "parent"
        )
        .withColumns(
            exprs(
                row_role=case_when(role_cases, "package_child"),
                package_id="parent.order_id",
                parent_row="parent.row_index",
                package_size="parent.package_size",
            )
        )
        .drop("place", "parent")
    )


def with_record_seq(
    sales: DataFrame, group_ops: GroupOperations, sheet_key: Keys = ("source_file",)
) -> DataFrame:
    """Add a zero-based ``record_seq`` per file, order, SKU and role, so that duplicate rows remain distinct records."""
    numbered = group_ops.number(
        sales, [*sheet_key, "order_id", "sku", "row_role"], ["row_index"], "record_seq"
    )
    return numbered.withColumn("record_seq", F.expr("record_seq - 1"))
