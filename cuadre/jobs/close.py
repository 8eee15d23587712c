"""Run month-end closes, write their statements, and publish the closes that pass their checks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cuadre.functions.dates import add_months
from cuadre.functions.numbers import to_money, sum_or_zero, totals
from cuadre.functions.sql import exprs, aliased_columns
from cuadre.keys import COUNTRY_MONTH_KEY, STORE_MONTH_KEY
from cuadre.operators.close import statements
from cuadre.operators.close.checks import apply_publish_gate, with_combined_decision
from cuadre.operators.close.countries import CountryTable
from cuadre.plans.close import Close
from cuadre.plans.selection import Selection
from cuadre.scratch import materialize
from cuadre.session import run_concurrently
from cuadre.sources.datasets import Dataset


def _union_out_of_scope_stores(
    close: Selection, target: Dataset, rows: DataFrame
) -> DataFrame:
    """Union ``rows`` with the existing rows of out-of-scope stores, for the countries and months in scope."""
    if not (close.scope.stores and target.exists()):
        return rows
    in_scope = close.months_in_scope
    existing = target.read_near(in_scope, COUNTRY_MONTH_KEY).filter("store IS NOT NULL")
    out_of_scope = existing.join(in_scope, list(COUNTRY_MONTH_KEY), "left_semi").join(
        in_scope, list(STORE_MONTH_KEY), "left_anti"
    )
    return materialize(rows.unionByName(out_of_scope.select(*rows.columns)))


def _replace(
    close: Selection, target: Dataset, rows: DataFrame, key: tuple[str, ...]
) -> None:
    target.upsert(rows, key, close.months_in_scope if target.exists() else None)


def write_by_country(
    close: Selection, output: str, results: Mapping[str, CountryTable]
) -> list[Dataset]:
    """Write each result partitioned by country and month, overwriting existing rows for the closes in scope.

    Rows with a null store are country-level rollups. They include every store in the dataset, in scope or not.
    """

    def write_table(target: Dataset) -> None:
        table = results[target.name]
        merged_table = replace(
            table, stores=_union_out_of_scope_stores(close, target, table.stores)
        )
        _replace(close, target, merged_table.rows(), COUNTRY_MONTH_KEY)

    datasets = [
        Dataset(close.spark, output, name, COUNTRY_MONTH_KEY) for name in results
    ]
    run_concurrently(
        close.spark, *(partial(write_table, target) for target in datasets)
    )
    return datasets


def report_unusable(close: Selection, output: str) -> Dataset:
    """Write the stores with no usable run and the runs from an unknown country, preserving out-of-scope stores."""
    dataset = Dataset(close.spark, output, "unusable_downloads")
    if close.scope.stores:
        stores = close.spark.createDataFrame(
            [(store,) for store in close.scope.stores], "store string"
        )
        dataset.upsert(close.unusable_downloads, ["store"], stores)
    else:
        dataset.write(close.unusable_downloads)
    return dataset


def _write_by_month(close: Close, output: str, name: str) -> None:
    _replace(
        close,
        Dataset(close.spark, output, name, ["period"]),
        getattr(close, name),
        STORE_MONTH_KEY,
    )


def _write_failed_downloads(close: Close, output: str) -> None:
    if close.may_have_failures:
        _write_by_month(close, output, "failed_downloads")


def close_months(close: Close, output: str) -> Dataset:
    """Write each close's earnings metrics as a JSON record, leaving other store-months unchanged.

    Also writes the check results, the evidence for failed checks, and the unreadable files that affect any month.
    """

    def write_checks() -> None:
        close.keep("checks")
        run_concurrently(
            close.spark,
            *(
                partial(_write_by_month, close, output, name)
                for name in ("checks", "check_evidence")
            ),
        )

    metrics = Dataset(close.spark, output, "metrics", ["period"], file_format="json")
    run_concurrently(
        close.spark,
        lambda: _replace(close, metrics, close.metrics, STORE_MONTH_KEY),
        write_checks,
        partial(_write_failed_downloads, close, output),
        partial(report_unusable, close, output),
    )
    return metrics


def upsert_metrics_library(
    close: Close, output: str, build_date: date | None = None
) -> Dataset:
    """Upsert each usable close's full record into the metrics library. ``build_date`` defaults to today."""
    library = Dataset(close.spark, output, "metrics_library", ["period"])
    library.upsert(
        close.full_metrics.withColumns(
            exprs(built_on=f"DATE '{build_date or date.today()}'")
        ),
        STORE_MONTH_KEY,
    )
    return library


def with_monthly_changes(metrics: DataFrame) -> DataFrame:
    """Add month-over-month changes in GMV and contribution; null if the previous calendar month has no record."""
    metric_cols = ("gmv", "contribution")
    previous_month = metrics.selectExpr(
        "store",
        "site",
        f"{add_months('period', 1)} AS period",
        f"struct({', '.join(metric_cols)}) AS earlier",
    )
    changes = exprs(
        **{
            f"{name}_change": to_money(f"{name} - earlier.{name}")
            for name in metric_cols
        }
    )
    return (
        metrics.join(previous_month, [*STORE_MONTH_KEY, "site"], "left")
        .withColumns(changes)
        .drop("earlier")
    )


def write_statements(close: Close, output: str) -> Dataset:
    """Write the order-basis profit and loss statements and their memo items."""
    lines = statements.on_order_basis(close.profit_and_loss)
    memos = statements.statement_memos(close.profit)
    return write_by_country(
        close, output, {"profit_and_loss": lines, "statement_memos": memos}
    )[0]


def write_billed_statements(close: Close, output: str) -> Dataset:
    """Write the billing-basis statements, including the order-basis amount for each line."""
    return write_by_country(
        close, output, {"profit_and_loss_billed": close.profit_and_loss}
    )[0]


def write_country_rates(close: Close, output: str) -> Dataset:
    """Write the country-level rates (rows with a null store) and each store's contribution to them."""
    return write_by_country(close, output, {"country_rates": close.country_rates})[0]


def publish(close: Close, output: str, strict: bool = True) -> Dataset:
    """Check every close, write the metrics of those that pass the publish gate, and log every decision.

    Nothing is written until all checks have run. A country total includes all its published stores, and is withheld
    if any store is blocked, in scope or not. Previously published rows are retained even if they are now blocked.
    """
    publication_log, published_metrics, published_totals = (
        Dataset(close.spark, output, name, ["period"])
        for name in ("publication_log", "published_metrics", "published_totals")
    )
    decisions, metrics = run_concurrently(
        close.spark,
        lambda: materialize(apply_publish_gate(close.checks, strict)),
        lambda: close.metrics,
    )
    published_metrics.upsert(
        metrics.join(
            decisions.filter("decision = 'published'"),
            list(STORE_MONTH_KEY),
            "left_semi",
        ),
        STORE_MONTH_KEY,
    )

    decisions = with_combined_decision(
        _union_out_of_scope_stores(close, publication_log, decisions)
    )
    counts = {name: sum_or_zero(name) for name in statements.RECORDED_COUNTS}
    country_totals = (
        published_metrics.read_near(decisions, STORE_MONTH_KEY)
        .join(
            decisions.filter("decision = 'published' AND combined_published"),
            list(STORE_MONTH_KEY),
            "left_semi",
        )
        .groupBy(*COUNTRY_MONTH_KEY)
        .agg(
            *aliased_columns(
                stores="count(*)", **counts, **totals(*statements.RECORDED_AMOUNTS)
            )
        )
    )
    run_concurrently(
        close.spark,
        partial(published_totals.upsert, country_totals, COUNTRY_MONTH_KEY),
        partial(_replace, close, publication_log, decisions, COUNTRY_MONTH_KEY),
        partial(_write_failed_downloads, close, output),
    )
    return publication_log
