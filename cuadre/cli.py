"""Month-end accounting for marketplace sellers. Each command is one Spark job."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadre.jobs import build, close, decode, reports, review, validate
from cuadre.operators.close.checks import EVIDENCE_TYPES, NOT_WRITTEN
from cuadre.operators.close.provenance import NOT_CLOSED
from cuadre.plans.close import Close
from cuadre.plans.downloads import DECODED_REPORTS, USER_DICTIONARIES, DownloadTables
from cuadre.plans.selection import Scope
from cuadre.plans.validation import Validation
from cuadre.queries import (
    analysis,
    books,
    ingestion,
    month_end,
    reconciliation,
    records,
    rules,
    streams,
)
from cuadre.scratch import scratch_scope, materialize
from cuadre.session import start_session
from cuadre.sources.datasets import Dataset, UnfinishedBuildError
from cuadre.sources.schemas import SCHEMAS, MissingColumnsError, require_columns
from cuadre.sources.tables import FrameTables, ParquetTables
from cuadre.sources.tree import DownloadTree
from cuadre.sources.views import run_sql
from cuadre.sources.workbooks import RECORD_REPORTS
from cuadre.streaming.fees import MonthlyFeeAggregator
from cuadre.streaming.orders import OrderStatusTracker
from cuadre.streaming.payments import PaymentMatcher
from cuadre.streaming.workbooks import WorkbookUpsert

# Exit codes let a scheduler distinguish partial success from failure. Month-end close commands
# exit with the worst status across their stores instead.
SUCCESS, FAILURE, PARTIAL = 0, 1, 3
_EXIT_CODE_BY_OUTCOME = {"all": SUCCESS, "partial": PARTIAL, "nothing": FAILURE}
_EXIT_CODE_BY_STATE = {"ok": SUCCESS, "partial": PARTIAL, "failed": FAILURE}

QUERIES = {
    name: function
    for module in (
        ingestion,
        records,
        rules,
        books,
        reconciliation,
        analysis,
        month_end,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENTS = {
    "downloads": {"help": "folder tree of downloaded files, <store>/<run>/<file>"},
    "tables": {"help": "folder of the input tables"},
    "output": {"help": "folder of the datasets"},
    "statement": {"help": "SQL over the datasets, each of which is a view of its name"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "dataset": {"help": "name of a dataset"},
    "feed": {"choices": ("orders", "fees", "payments")},
    "--glossary": {
        "required": True,
        "help": "CSV or Parquet with term, kind and meaning",
    },
    "--export-headers": {
        "required": True,
        "help": "CSV or Parquet with header, report and column_name",
    },
    "--run": {
        "action": "append",
        "default": [],
        "help": "only runs that start so, or store/run; may be repeated",
    },
    "--current": {
        "action": "append",
        "default": [],
        "metavar": "RUN",
        "help": "a run just downloaded, by name or path, or 'latest'; failures elsewhere are notes; may be repeated",
    },
    "--only": {
        "action": "append",
        "default": [],
        "choices": DECODED_REPORTS,
        "help": "only this report's files",
    },
    "--built-on": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "default today",
    },
    "--unit-costs": {"help": "CSV or Parquet with store, sku and unit_cost"},
    "--report": {"choices": RECORD_REPORTS, "help": "build only this dataset"},
    "--file": {
        "help": "use only this export, by name, stem, relative or absolute path"
    },
    "--month": {
        "action": "append",
        "default": [],
        "metavar": "YYYY-MM",
        "help": "may be repeated; default all",
    },
    "--store": {
        "action": "append",
        "default": [],
        "help": "may be repeated; default all",
    },
    "--site": {
        "action": "append",
        "default": [],
        "help": "country code; may be repeated; default all",
    },
    "--charges": {
        "action": "store_true",
        "help": "invoices and credit notes instead of sales",
    },
    "--lenient": {
        "action": "store_true",
        "help": "also publish closes that failed a check",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, such as every '10 minutes'; default stop when caught up",
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to print"},
    "--save": {
        "metavar": "PATH",
        "help": "write the whole result to a new Parquet folder instead of printing",
    },
}
_SCOPED_ARGUMENTS = ("tables", "output", "--month", "--store", "--site")

Command = Callable[[SparkSession, Namespace], int | None]


def _load_user_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Load a user-maintained table, materializing it because the source may be in the directory about to be written."""
    df = (
        spark.read.csv(path, header=True, escape='"')
        if path.lower().endswith(".csv")
        else spark.read.parquet(path)
    )
    cast_exprs = (
        f"CAST({field.name} AS {field.dataType.simpleString()})"
        for field in SCHEMAS[name]
    )
    return materialize(require_columns(df, name).selectExpr(*cast_exprs))


def _load_user_tables(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    paths = {
        name: getattr(args, name, None) for name in (*USER_DICTIONARIES, "unit_costs")
    }
    return {
        name: _load_user_table(spark, name, path)
        for name, path in paths.items()
        if path
    }


def _build_scoped_close(spark: SparkSession, args: Namespace) -> Close:
    return Close(
        ParquetTables(spark, args.tables), Scope(args.month, args.store, args.site)
    )


def _save_or_show(result: DataFrame, args: Namespace) -> None:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _print_notes(notes: DataFrame) -> None:
    for row in notes.sort(*notes.columns).toLocalIterator():
        print(*row)


def _get_failure_notes(plan: Close) -> DataFrame:
    note_expr = "concat(effect, ': ', source_file, ' (', failure, ')') AS note"
    return plan.failed_downloads.selectExpr("period", "store", note_expr)


def _report_close_status(plan: Close) -> int:
    """Print skipped stores, failed files and failed checks, and return the worst status in scope."""
    stores = materialize(plan.status.stores)
    reasons = plan.usability.select("store", "period", "why_unusable")
    skipped = stores.filter("written = 0").join(reasons, ["store", "period"], "left")
    skipped = skipped.selectExpr(
        "period",
        "store",
        "concat('left out: ', coalesce(why_unusable, outcome)) AS note",
    )
    evidence = ", ".join(
        f"concat('{name}=', string({name}))" for name in EVIDENCE_TYPES
    )
    failed = plan.check_evidence.selectExpr(
        "period", "store", f"concat_ws(' ', severity || ':', check_key, {evidence})"
    )
    _print_notes(skipped.union(failed).union(_get_failure_notes(plan)))
    return stores.selectExpr(f"coalesce(max(status), {NOT_WRITTEN})").first()[0]


def _decode(spark: SparkSession, args: Namespace) -> int:
    """Decode downloaded files into the input tables."""
    tables = DownloadTables.from_folder(
        spark, args.downloads, args.run, args.only, **_load_user_tables(spark, args)
    )
    outcome = decode.decode_downloads(tables, args.tables)
    print(f"Files read: {outcome}")
    return _EXIT_CODE_BY_OUTCOME[outcome]


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Decode only the runs added or modified since the input tables were last written."""
    runs, outcome = decode.decode_new_runs(
        spark, args.downloads, args.tables, **_load_user_tables(spark, args)
    )
    print(f"Runs decoded: {len(runs)}. Files read: {outcome}")
    return _EXIT_CODE_BY_OUTCOME[outcome]


def _build(spark: SparkSession, args: Namespace) -> int:
    """Build the sales, invoice and credit-note datasets directly from Mexican workbooks, then print a JSON summary."""
    glossary = FrameTables(spark, _load_user_tables(spark, args)).glossary
    files = DownloadTree(spark, args.downloads).files
    summary = build.build_from_workbooks(
        files, glossary, args.output, args.report, args.file, args.current
    ).summary()
    for failure in summary["failures"]:
        level, stream = (
            ("error", sys.stderr) if failure["is_current"] else ("note", sys.stdout)
        )
        print(f"{level}: {failure['source_file']}: {failure['message']}", file=stream)
    print(json.dumps(summary))
    return _EXIT_CODE_BY_STATE[summary["state"]]


def _review(spark: SparkSession, args: Namespace) -> int:
    """Write the accountant's review pack for one or all Mexican sales exports."""
    files = DownloadTree.of_runs(spark, args.downloads, args.run).files
    packs = review.write_review_packs(
        files, args.output, args.file, **_load_user_tables(spark, args)
    )
    for failure in packs.failures.sort("source_file").toLocalIterator():
        print(f"error: {failure.source_file}: {failure.message}", file=sys.stderr)
    written_count = packs.exports.filter("failed_bills = 0").count()
    print(f"Packs written: {written_count}")
    return (
        FAILURE
        if not written_count
        else SUCCESS if packs.failures.isEmpty() else PARTIAL
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a dataset into fewer files after many small updates."""
    Dataset(spark, args.output, args.dataset).compact()


def _records(spark: SparkSession, args: Namespace) -> None:
    """Build the sales, invoice and credit-note datasets from the input tables."""
    tables = ParquetTables(spark, args.tables)
    versions = build.sale_copies(tables["order_rows"]) | build.charge_copies(
        tables["charge_rows"], tables.glossary
    )
    build.build_datasets(spark, versions, args.output)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert the sales or charges downloaded in the given months into their datasets."""
    tables = ParquetTables(spark, args.tables)
    if args.charges:
        _save_or_show(
            build.merge_charges(
                tables["charge_rows"], tables.glossary, args.output, args.month
            ),
            args,
        )
    else:
        _save_or_show(
            build.merge_sales(tables["order_rows"], args.output, args.month), args
        )


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over stored datasets."""
    _save_or_show(run_sql(spark, args.output, args.statement), args)


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Apply the accounting rules to Mexican sales, and write the rows, the ledger and the summaries."""
    validation = Validation(ParquetTables(spark, args.tables), args.file)
    for write in (
        validate.validate_sales,
        validate.write_charge_ledger,
        validate.write_summaries,
    ):
        write(validation, args.output)


def _close(spark: SparkSession, args: Namespace) -> int:
    """Run the month-end close and write each store's earnings and check results."""
    plan = _build_scoped_close(spark, args)
    close.close_months(plan, args.output)
    return _report_close_status(plan)


def _history(spark: SparkSession, args: Namespace) -> None:
    """Upsert closes into the metrics library and show month-over-month changes."""
    plan = _build_scoped_close(spark, args)
    metrics = close.with_monthly_changes(
        close.upsert_metrics_library(plan, args.output, args.built_on).read()
    )
    output_columns = (
        "store",
        "period",
        "gmv",
        "gmv_change",
        "contribution",
        "contribution_change",
    )
    _save_or_show(plan.scope.narrow(metrics).select(*output_columns), args)


def _statements(spark: SparkSession, args: Namespace) -> int:
    """Write the profit and loss statements on the order basis and on the billing basis."""
    plan = _build_scoped_close(spark, args)
    close.write_statements(plan, args.output)
    close.write_billed_statements(plan, args.output)
    return _report_close_status(plan)


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Publish closes with no blocking check failures, and log why the others were withheld."""
    plan = _build_scoped_close(spark, args)
    log = close.publish(plan, args.output, strict=not args.lenient)
    withheld_count = (
        plan.scope.narrow(log.read()).filter("decision <> 'published'").count()
    )
    withheld_count += (
        plan.failed_downloads.filter(f"effect = '{NOT_CLOSED}'")
        .select("store", "period")
        .distinct()
        .count()
    )
    _print_notes(_get_failure_notes(plan))
    print(f"Closes held back: {withheld_count}")
    return PARTIAL if withheld_count else SUCCESS


def _reports(spark: SparkSession, args: Namespace) -> int:
    """Write all ten sections of the month-end report, and each country's rates."""
    plan = _build_scoped_close(spark, args)
    reports.write_report_set(plan, args.output)
    close.write_country_rates(plan, args.output)
    return _report_close_status(plan)


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Upsert workbooks into the datasets as they arrive in the download directory."""
    job = WorkbookUpsert(
        spark, FrameTables(spark, _load_user_tables(spark, args)).glossary, args.output
    )
    job.watch(args.downloads, args.every).awaitTermination()


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update order status, monthly fees or payment status as files are added to the input tables."""
    tables = ParquetTables(spark, args.tables)
    if args.feed == "orders":
        job = OrderStatusTracker(spark, args.output)
        source_tables = ["order_rows"]
    elif args.feed == "fees":
        job = MonthlyFeeAggregator(spark, tables.glossary, args.output)
        source_tables = ["charge_rows"]
    else:
        job = PaymentMatcher(spark, args.output)
        source_tables = ["charge_rows", "cash_lines"]
    job.start(*map(tables.stream, source_tables), every=args.every).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    _save_or_show(QUERIES[args.name](spark, args.tables), args)


_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "decode": (
        _decode,
        (
            "downloads",
            "tables",
            "--glossary",
            "--export-headers",
            "--unit-costs",
            "--run",
            "--only",
        ),
    ),
    "refresh": (
        _refresh,
        ("downloads", "tables", "--glossary", "--export-headers", "--unit-costs"),
    ),
    "build": (
        _build,
        ("downloads", "output", "--glossary", "--report", "--file", "--current"),
    ),
    "review": (
        _review,
        ("downloads", "output", "--glossary", "--export-headers", "--run", "--file"),
    ),
    "compact": (_compact, ("output", "dataset")),
    "records": (_records, ("tables", "output")),
    "merge": (_merge, ("tables", "output", "--month", "--charges", "--rows", "--save")),
    "sql": (_sql, ("output", "statement", "--rows", "--save")),
    "validate": (_validate, ("tables", "output", "--file")),
    "close": (_close, _SCOPED_ARGUMENTS),
    "history": (_history, (*_SCOPED_ARGUMENTS, "--built-on", "--rows", "--save")),
    "statements": (_statements, _SCOPED_ARGUMENTS),
    "publish": (_publish, (*_SCOPED_ARGUMENTS, "--lenient")),
    "reports": (_reports, _SCOPED_ARGUMENTS),
    "watch": (_watch, ("downloads", "output", "--glossary", "--every")),
    "follow": (_follow, ("feed", "tables", "output", "--every")),
    "query": (_query, ("name", "tables", "--rows", "--save")),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(prog="cuadre", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)
    try:
        with scratch_scope():
            return args.command(start_session(), args) or SUCCESS
    except (
        MissingColumnsError,
        UnfinishedBuildError,
        FileNotFoundError,
        FileExistsError,
    ) as exc:
        print(exc, file=sys.stderr)
        return FAILURE
