"""Apply the accounting rules and write the results with their supporting evidence."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from cuadre.keys import RUN
from cuadre.plans.validation import Validation
from cuadre.session import run_concurrently
from cuadre.sources.datasets import Dataset


def _upsert_runs(
    rules: Validation, output: str, results: Mapping[str, DataFrame]
) -> list[Dataset]:
    """Overwrite the validated runs' rows in each dataset, leaving other stores' partitions unchanged."""
    datasets = [
        Dataset(rules.spark, output, name, ["store"], many_folders=True)
        for name in results
    ]
    run_concurrently(
        rules.spark,
        *(
            partial(target.upsert, results[target.name], RUN, rules.runs)
            for target in datasets
        ),
    )
    return datasets


def validate_sales(rules: Validation, output: str) -> Dataset:
    """Write the validated rows (without buyer identifiers), their control totals and the rows that fail to reconcile."""
    rules.keep("checked")
    results = {
        "validated_sales": rules.validated,
        "control_totals": rules.control_totals,
        "differing_rows": rules.checked.filter("NOT matches"),
    }
    return _upsert_runs(rules, output, results)[0]


def write_charge_ledger(rules: Validation, output: str) -> Dataset:
    """Write the accounting ledger of invoice lines, along with the credit-note lines as exported."""
    results = {
        "charge_detail": rules.charge_detail,
        "credit_note_lines": rules.credit_note_lines,
    }
    return _upsert_runs(rules, output, results)[0]


def write_summaries(rules: Validation, output: str) -> list[Dataset]:
    """Write the monthly, SKU and fee summaries, the row reconciliation and the review lists."""
    rules.keep("checked")
    results = {
        "monthly_summary": rules.monthly_summary,
        "sku_summary": rules.sku_summary,
        "cost_breakdown": rules.of_validated_runs(rules.cost_breakdown),
        "row_accounting": rules.row_accounting,
        "review_lists": rules.review_lists,
    }
    return _upsert_runs(rules, output, results)
