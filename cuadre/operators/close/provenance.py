"""Track the impact of unreadable downloads on each close.

An unreadable file is treated as missing, so an older or less complete run may be selected instead. This fallback is
silent: a month closed from last month's download simply has no sales. To detect it, the runs are ranked a
second time as if every file had been readable, and the two selections are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.sql import exprs, case_when, aliased_columns
from cuadre.keys import STORE_MONTH_KEY, RUN

# Failure effects: missing sales export or bill; other missing report; fallback to a lower-ranked run; no close.
RECORDS_MISSING = "records_missing"
REPORT_MISSING = "report_missing"
RUN_PASSED_OVER = "run_passed_over"
NOT_CLOSED = "not_closed"


def failed_downloads(
    files: DataFrame, selected_runs: DataFrame, preferred_runs: DataFrame
) -> DataFrame:
    """Return each failed file that affects a store-month, with its ``effect``, ``used_run`` and ``best_run``.

    ``selected_runs`` holds the run used to close each month, and ``preferred_runs`` the one that would be used if no
    file had failed. For an unused run, only files that contain records or affect run ranking are included.
    """
    used_runs = selected_runs.selectExpr(
        *STORE_MONTH_KEY, "run_id AS used_run", "site AS used_site"
    )
    run_pairs = preferred_runs.selectExpr(
        *STORE_MONTH_KEY, "run_id AS best_run", "site"
    ).join(used_runs, list(STORE_MONTH_KEY), "left")
    relevant_runs = run_pairs.selectExpr(
        "*",
        "explode(array_distinct(array_compact(array(used_run, best_run)))) AS run_id",
    )
    effect_cases = {
        "run_id = used_run AND lost_records": RECORDS_MISSING,
        "run_id = used_run": REPORT_MISSING,
        "used_run IS NULL": NOT_CLOSED,
    }
    return (
        relevant_runs.join(files.filter("failure IS NOT NULL AND is_export"), list(RUN))
        .filter(
            "lost_records OR bill_month IS NOT NULL OR run_id = used_run AND feeds_close"
        )
        .select(
            *STORE_MONTH_KEY,
            *aliased_columns(site="coalesce(used_site, site)"),
            *("used_run", "best_run", "source_file", "report", "failure"),
            *aliased_columns(effect=case_when(effect_cases, RUN_PASSED_OVER)),
        )
    )


def with_failed_preferred_run(
    selected_runs: DataFrame, failures: DataFrame
) -> DataFrame:
    """Add ``lost_run``, the preferred run that was skipped (or null), and count its failures in ``failed_files``."""
    skipped_run_failures = failures.filter(f"effect = '{RUN_PASSED_OVER}'").groupBy(
        *STORE_MONTH_KEY
    )
    skipped_runs = skipped_run_failures.agg(
        *aliased_columns(lost_run="max(best_run)", lost_files="count(*)")
    )
    with_counts = selected_runs.join(
        skipped_runs, list(STORE_MONTH_KEY), "left"
    ).fillna(0, ["lost_files"])
    return with_counts.withColumns(exprs(failed_files="failed_files + lost_files"))


def with_failed_paths(closes: DataFrame, failures: DataFrame) -> DataFrame:
    """Add ``failed_paths``, the failed files that make each close's metrics unreliable.

    The collected list is bounded, as it holds files from at most two runs.
    """
    critical_failures = failures.filter(f"effect <> '{REPORT_MISSING}'")
    paths = critical_failures.groupBy(*STORE_MONTH_KEY).agg(
        *aliased_columns(failed_paths="sort_array(collect_list(source_file))")
    )
    return closes.join(paths, list(STORE_MONTH_KEY), "left").withColumns(
        exprs(failed_paths="coalesce(failed_paths, array())")
    )
