"""Reconciliation checks that show the accountant that the rules preserved rows and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.numbers import to_money, total, totals
from cuadre.functions.sql import array, exprs, literal, aliased_columns, only
from cuadre.keys import LINEAGE_COLUMNS, ROW_KEY, RUN
from cuadre.operators.sales import AMOUNTS
from cuadre.operators.skew import GroupOperations, transform_by_group_size

_REVIEW_FILTERS = {
    "difference": "NOT matches",
    "excluded": "NOT counted",
    "package": "package_id IS NOT NULL",
}


def control_totals(source: DataFrame, output: DataFrame) -> DataFrame:
    """Compare each download's row count and ten monetary totals before and after the rules, one row per metric."""

    def compute_metrics(sales: DataFrame, value_column: str) -> DataFrame:
        wide = sales.groupBy(*RUN).agg(
            *aliased_columns(rows=to_money("count(*)"), **totals(*AMOUNTS))
        )
        return wide.unpivot(list(RUN), None, "metric", value_column)

    return (
        compute_metrics(source, "source_value")
        .join(compute_metrics(output, "output_value"), [*RUN, "metric"])
        .withColumns(exprs(difference=to_money("output_value - source_value")))
    )


def row_accounting(source: DataFrame, validated: DataFrame) -> DataFrame:
    """Reconcile each download's input and output row counts, and count the output rows that match their payout."""
    output_stats = validated.groupBy(*RUN).agg(
        *aliased_columns(
            rows_out="count(*)",
            parents_kept="count_if(row_role = 'package_parent')",
            matching="count_if(matches)",
            differing="count_if(NOT matches)",
            unchecked="count_if(matches IS NULL)",
            net_difference=total("difference"),
            largest_difference=to_money("coalesce(max(abs(difference)), 0)"),
        )
    )
    input_counts = source.groupBy(*RUN).agg(*aliased_columns(rows_in="count(*)"))
    return input_counts.join(output_stats, list(RUN)).withColumns(
        exprs(parents_removed="rows_in - rows_out")
    )


def review_lists(validated: DataFrame, source: DataFrame) -> DataFrame:
    """Build three ranked review lists per download: payout mismatches, excluded sales, and package rows.

    Mismatches are sorted largest first, exclusions newest first and packages in file order. ``source`` holds
    the raw rows, whose count is an upper bound on the length of any list.
    """
    list_names = array(
        only(literal(name), condition) for name, condition in _REVIEW_FILTERS.items()
    )
    review_rows = validated.selectExpr(
        *LINEAGE_COLUMNS,
        *("order_id", "sku", "status", "sold_at", "revenue", "total", "difference"),
        *("exclusion_reason", "package_id", "package_note"),
        f"explode({list_names}) AS list_name",
    ).filter("list_name IS NOT NULL")
    sort_order = [
        F.expr(only("abs(difference)", "list_name = 'difference'")).desc(),
        F.expr(only("sold_at", "list_name = 'excluded'")).desc_nulls_last(),
        *ROW_KEY,
    ]

    def add_list_rank(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return group_ops.number(df, [*RUN, "list_name"], sort_order, "list_rank")

    return transform_by_group_size(review_rows, RUN, add_list_rank, census=source)
