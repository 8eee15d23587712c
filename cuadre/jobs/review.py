"""Build the accountant's review pack: eleven sections of accounting validation results for one sales export."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import attrgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.numbers import to_money, total
from cuadre.functions.sql import array, exprs, is_in, literal, aliased_columns, only
from cuadre.keys import RUN
from cuadre.operators.sales import is_from_site
from cuadre.plans.downloads import DownloadTables
from cuadre.plans.validation import Validation
from cuadre.scratch import materialize
from cuadre.session import run_concurrently
from cuadre.sources.catalog import resolve_export_path, with_path_metadata
from cuadre.sources.datasets import Dataset
from cuadre.sources.tables import FrameTables
from cuadre.sources.workbooks import DOCUMENT_TYPES, RECORD_REPORTS

# Each pack is one partition, keyed by store, run, and the export's path within the run.
PACK_KEY = (*RUN, "export")

_IS_REVIEWED = f"(report = 'sales' AND run_id IS NOT NULL AND {is_from_site('mx')})"
_IS_BILL = is_in("report", DOCUMENT_TYPES)


@dataclass(frozen=True)
class Section:
    """A table in a review pack and the SQL expression summed for its control total. Optional sections may be omitted."""

    rows: Callable[[Validation], DataFrame]
    amount: str
    optional: bool = False


def _build_review_list_section(list_name: str, amount_expr: str) -> Section:
    return Section(
        lambda rules: rules.review_lists.filter(f"list_name = '{list_name}'").drop(
            "list_name"
        ),
        amount_expr,
    )


SECTIONS = {
    "control": Section(
        attrgetter("control_totals"),
        only("control.difference", "control.metric <> 'rows'"),
    ),
    "summary": Section(attrgetter("row_accounting"), "summary.net_difference"),
    "months": Section(attrgetter("monthly_summary"), "months.net_after_costs"),
    "skus": Section(attrgetter("sku_summary"), "skus.settlement"),
    "difference": _build_review_list_section("difference", "difference.difference"),
    "excluded": _build_review_list_section("excluded", "excluded.revenue"),
    "package": _build_review_list_section("package", "package.total"),
    "sales": Section(attrgetter("validated"), "sales.total"),
    "costs": Section(
        attrgetter("cost_breakdown"),
        only("costs.amount", "costs.is_total"),
        optional=True,
    ),
    "ledger": Section(attrgetter("charge_detail"), "ledger.amount", optional=True),
    "credit_notes": Section(
        attrgetter("credit_notes"), "credit_notes.amount", optional=True
    ),
}


@dataclass(frozen=True)
class ReviewPacks:
    """The output of a review job. Each row in ``dataset`` has a ``section`` name and populates the matching struct column.

    ``exports`` lists the readable exports with their ``failed_bills`` count; only those with a count of zero have a pack.
    ``failures`` holds the verdict for each file that prevented a pack from being written.
    """

    dataset: Dataset
    exports: DataFrame
    failures: DataFrame

    def section(self, name: str) -> DataFrame:
        """Read one section from all stored packs, flattening its struct into columns."""
        return (
            self.dataset.read()
            .filter(f"section = {literal(name)}")
            .select(*PACK_KEY, f"{name}.*")
        )

    def contents(self) -> DataFrame:
        """Return the stored ``row_count`` and ``amount`` per export and section. An export with no pack gets one null row."""
        written_exports = self.exports.filter("failed_bills = 0")
        amount_expr = f"coalesce({', '.join(to_money(section.amount) for section in SECTIONS.values())}) AS amount"
        df = self.dataset.read_near(written_exports, PACK_KEY).selectExpr(
            *PACK_KEY, "section", "1 AS one", amount_expr
        )
        required_sections = array(
            literal(name) for name, section in SECTIONS.items() if not section.optional
        )
        padded_df = df.unionByName(
            written_exports.selectExpr(
                *PACK_KEY, f"explode({required_sections}) AS section"
            ),
            allowMissingColumns=True,
        )
        totals = padded_df.groupBy(*PACK_KEY, "section").agg(
            *aliased_columns(row_count="count(one)", amount=total("amount"))
        )
        return self.exports.join(totals, list(PACK_KEY), "left")


def write_review_packs(
    files: DataFrame, output: str, export: str | None = None, **input_tables: DataFrame
) -> ReviewPacks:
    """Write a review pack for each Mexican sales export in the raw ``files``, or only for ``export`` if specified.

    Each export is validated independently against the bills from its run. It is skipped if any of those bills is
    unreadable, since its fees would be understated. Rewriting a pack overwrites it entirely and leaves other packs
    unchanged. Packs contain no buyer data. ``input_tables`` must include the user-defined lookup tables.
    """
    spark = files.sparkSession
    if export:
        files_with_metadata = with_path_metadata(
            files, FrameTables(spark, input_tables).glossary
        )
        path = resolve_export_path(
            files_with_metadata.filter(_IS_REVIEWED), export, "Mexican sales export"
        )
        is_same_run = (
            f"concat(store, '/', run_id) = substring_index({literal(path)}, '/', 2)"
        )
        files = files_with_metadata.filter(
            f"source_file = {literal(path)} OR {_IS_BILL} AND {is_same_run}"
        ).select(*files.columns)
    tables = DownloadTables(files, reports=RECORD_REPORTS, **input_tables)
    tables.exports.keep("verdicts")
    sales_files, failed_files = (
        tables.exports.verdicts.filter(condition)
        for condition in (_IS_REVIEWED, "failure IS NOT NULL")
    )

    failed_bill_counts = (
        failed_files.filter(_IS_BILL)
        .groupBy(*RUN)
        .agg(*aliased_columns(failed_bills="count(*)"))
    )
    readable_exports = sales_files.filter("failure IS NULL").select(
        "source_file", *aliased_columns(**_parse_pack_key("source_file"))
    )
    exports = materialize(
        readable_exports.join(failed_bill_counts, list(RUN), "left").fillna(
            0, ["failed_bills"]
        )
    )
    complete_exports = exports.filter("failed_bills = 0")

    dataset = Dataset(spark, output, "review_packs", PACK_KEY, many_folders=True)
    dataset.upsert(
        _union_pack_sections(_build_per_export_validation(tables, complete_exports)),
        PACK_KEY,
        complete_exports,
    )
    failures = failed_files.filter(f"{_IS_REVIEWED} OR {_IS_BILL}").join(
        sales_files, list(RUN), "left_semi"
    )
    return ReviewPacks(dataset, exports, failures)


def _parse_pack_key(path_col: str) -> dict[str, str]:
    return {
        name: f"get(split({path_col}, '/', 3), {depth})"
        for depth, name in enumerate(PACK_KEY)
    }


def _build_per_export_validation(
    tables: DownloadTables, exports: DataFrame
) -> Validation:
    """Validate each export separately. Rules apply per run, so use its path as ``run_id`` and replicate its run's bills."""
    sales, charges = run_concurrently(
        tables.spark, lambda: tables["order_rows"], lambda: tables["charge_rows"]
    )
    sales = sales.join(exports, "source_file", "left_semi").withColumns(
        exprs(run_id="source_file")
    )
    charges = charges.join(
        exports.selectExpr(*RUN, "source_file AS reviewed"), list(RUN)
    )
    charges = charges.withColumns(exprs(run_id="reviewed")).drop("reviewed")
    input_tables = {
        "order_rows": sales,
        "charge_rows": charges,
        "glossary": tables["glossary"],
    }
    return Validation(FrameTables(tables.spark, input_tables))


def _union_pack_sections(rules: Validation) -> DataFrame:
    def build_section(name: str) -> DataFrame:
        df = SECTIONS[name].rows(rules)
        section_struct = F.struct(
            *(column for column in df.columns if column not in RUN)
        ).alias(name)
        return df.select(
            *aliased_columns(**_parse_pack_key("run_id"), section=literal(name)),
            section_struct,
        )

    rules.keep("checked", "invoices")
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        map(build_section, SECTIONS),
    )
