"""Select the source run for each store's monthly close. Using one run avoids double-counting overlapping downloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import month_of, add_months
from cuadre.functions.sql import (
    array,
    case_when,
    is_in,
    aliased_columns,
    only,
    named_struct,
)
from cuadre.keys import CLOSE_KEY, COUNTRY_MONTH_KEY, STORE_MONTH_KEY, RUN
from cuadre.scratch import broadcast_if_small
from cuadre.sites import SITES, site_config_expr

# Run metadata required by a close; see :func:`cuadre.sources.catalog.runs`.
_RUN_COLUMNS = (
    *("run_id", "site", "run_date", "window_start", "incomplete_files", "failed_files"),
    *("invoice_months", "open_months", "payment_months", "warehouse_months"),
)
_USABLE = f"({is_in('site', SITES)} AND sales_files > 0 AND invoice_files > 0)"


def select_runs(runs: DataFrame) -> DataFrame:
    """Select the best usable run for each store and month targeted by any run.

    A usable run has sales, an invoice and a known country. Its tier for a month is 1 if it has both bills of an
    off-calendar billing cycle, 2 if it has the month's bill, 3 if its sales window overlaps the month, and 4
    otherwise. The lowest tier is selected, with ties broken by the latest run.

    To avoid joining every month to every run, each run emits candidate month ranges with a tier, which are
    deduplicated to the latest run. The arrays collected per store are thus bounded by the calendar, not the run count.
    """

    def build_candidate(first_month: str, last_month: str, tier: str) -> str:
        return named_struct(first_month=first_month, last_month=last_month, tier=tier)

    has_both_bills = f"{site_config_expr('cycle_day')} <> 1 AND array_contains(bill_months, {add_months('bill', 1)})"
    bill_candidates = f"transform(bill_months, bill -> {build_candidate('bill', 'bill', f'IF({has_both_bills}, 1, 2)')})"
    window_candidate = build_candidate(
        month_of("window_start"), month_of("downloaded_at"), "3"
    )
    fallbacks = array(
        [window_candidate, build_candidate("'0000-01'", "'9999-12'", "4")]
    )
    # Encode each run's target period as a candidate with a null tier. These determine which closes exist.
    target = array([build_candidate("period", "period", "CAST(NULL AS INT)")])
    candidates = (
        runs.selectExpr(
            "*",
            f"inline(IF({_USABLE}, concat({target}, {bill_candidates}, {fallbacks}), {target}))",
        )
        .groupBy("store", "first_month", "last_month", "tier")
        .agg(
            *aliased_columns(
                run=f"max_by(struct({', '.join(_RUN_COLUMNS)}), run_id)",
                run_count="count(*)",
            )
        )
    )
    store_candidates = candidates.groupBy("store").agg(
        *aliased_columns(
            periods=f"collect_list({only('first_month', 'tier IS NULL')})",
            offers=f"collect_list({only('struct(-tier AS merit, run, first_month, last_month)', 'tier IS NOT NULL')})",
            candidates=f"max({only('run_count', 'tier = 4')})",
        )
    )
    best_candidate = "array_max(filter(offers, offer -> period >= offer.first_month AND period <= offer.last_month))"
    return (
        store_candidates.filter("candidates > 0")
        .selectExpr("*", "explode(periods) AS period")
        .selectExpr("*", f"{best_candidate} AS best")
        .selectExpr(
            "store", "period", "best.run.*", "-best.merit AS tier", "candidates"
        )
    )


def unusable_downloads(runs: DataFrame) -> DataFrame:
    """Return runs from an unknown country, plus stores with no usable run (with a null ``run_id``)."""
    unknown_site_runs = runs.filter(f"NOT {is_in('site', SITES)}").select(
        *RUN, *aliased_columns(problem="'unknown_site'")
    )
    problem_cases = {
        "max(sales_files) = 0": "no_sales_export",
        "max(invoice_files) = 0": "no_invoice",
    }
    unusable_stores = (
        runs.groupBy("store")
        .agg(
            *aliased_columns(
                usable=f"bool_or({_USABLE})",
                problem=case_when(problem_cases, "no_usable_run"),
            )
        )
        .filter("NOT usable")
        .drop("usable")
    )
    return unknown_site_runs.unionByName(unusable_stores, allowMissingColumns=True)


def stranded_months(runs: DataFrame) -> DataFrame:
    """Return the target months of stores with no usable run, taking the site from each month's latest run."""
    unusable_runs = runs.filter("period IS NOT NULL").join(
        runs.filter(_USABLE).select("store"), "store", "left_anti"
    )
    return unusable_runs.groupBy(*STORE_MONTH_KEY).agg(
        *aliased_columns(site="max_by(site, run_id)")
    )


def join_to_closes(
    rows: DataFrame, closes: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join rows to closes on the run key, adding the close key and ``extra_columns``. A run may match several months."""
    return rows.join(
        broadcast_if_small(closes.selectExpr(*CLOSE_KEY, *extra_columns)), list(RUN)
    )


def aggregate_per_close(
    closes: DataFrame, rows: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate to exactly one row per close.

    Each close is padded with a row of nulls so that empty closes are included. Use ``count(column)``, not ``count(*)``.
    """
    padded = rows.unionByName(closes.select(*CLOSE_KEY), allowMissingColumns=True)
    return padded.groupBy(*CLOSE_KEY).agg(*aliased_columns(**aggregates))


def with_country_aggregates(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Add aggregates computed per country and month to each row.

    The aggregates are safe to broadcast: there is one row per known country and month, regardless of store count.
    """
    return rows.join(
        rows.groupBy(*COUNTRY_MONTH_KEY)
        .agg(*aliased_columns(**aggregates))
        .hint("broadcast"),
        list(COUNTRY_MONTH_KEY),
    )


def join_close_tables(base: DataFrame, *others: DataFrame) -> DataFrame:
    """Left-join tables with at most one row per close onto ``base``, keeping the first of any duplicate columns."""
    for other in others:
        duplicate_columns = (
            set(base.columns).intersection(other.columns).difference(CLOSE_KEY)
        )
        base = base.join(other.drop(*duplicate_columns), list(CLOSE_KEY), "left")
    return base
