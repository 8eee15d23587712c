"""Extract metadata from a download's relative path, ``store/run_id/name``."""

from __future__ import annotations

from cuadre.functions.dates import parse_numeric_date
from cuadre.functions.sql import is_in, literal, lookup, only
from cuadre.functions.text import extract, matches

# Month abbreviations used in bill file names.
BILL_MONTHS = {
    "ene": "01",
    "enero": "01",
    "feb": "02",
    "mar": "03",
    "abr": "04",
    "may": "05",
    "jun": "06",
    "jul": "07",
    "ago": "08",
    "sep": "09",
    "sept": "09",
    "set": "09",
    "oct": "10",
    "nov": "11",
    "dic": "12",
}


def file_name(path: str) -> str:
    """Return the last path segment."""
    return f"substring_index({path}, '/', -1)"


def store_folder(path: str) -> str:
    """Return the top-level directory, or null for a file at the root."""
    return only(f"substring_index({path}, '/', 1)", f"contains({path}, '/')")


def extract_run_path(path: str) -> str:
    """Return the ``store/run_id`` prefix, or null if the path has fewer than two directories."""
    prefix = f"substring_index({path}, '/', 2)"
    return only(prefix, f"{prefix} <> {path}")


def run_folder(path: str) -> str:
    """Return the second-level directory, or null if there is none."""
    return file_name(extract_run_path(path))


def run_month(run_id: str) -> str:
    """Return the ``YYYYMM`` prefix of a run ID."""
    return f"substr({run_id}, 1, 6)"


def has_extension(path: str, *extensions: str) -> str:
    """Check whether the file has one of the extensions (case-insensitive) and is not an Excel lock file."""
    extension_matches = is_in(f"lower(substring_index({path}, '.', -1))", extensions)
    return f"(contains({path}, '.') AND {extension_matches} AND NOT startswith({file_name(path)}, '~$'))"


def is_export(path: str) -> str:
    """Check whether the file is a spreadsheet or CSV outside the output and test directories."""
    not_excluded = " AND ".join(
        f"NOT contains(concat('/', {path}), '/{name}/')" for name in ("data", "tests")
    )
    return f"({has_extension(path, 'xlsx', 'xls', 'csv')} AND {not_excluded})"


def extract_seller_id(path: str) -> str:
    """Extract the seller account number from the end of a sales export's file name."""
    return extract(f"substring_index({path}, '_', -2)", r"_([0-9]{6,})\.[^./]+\z")


def parse_bill_month(name: str) -> str:
    """Parse a file name suffix like ``_Sept2026.xlsx`` into ``YYYY-MM``."""
    suffix = f"substring_index(substring_index({name}, '_', -1), '.', 1)"
    month = lookup(f"lower(substr({suffix}, 1, length({suffix}) - 4))", BILL_MONTHS)
    return only(
        f"concat(substr({suffix}, -4), '-', {month})",
        matches(name, r"(?i)_[a-z]++[0-9]{4}\.[^._]+\z"),
    )


def parse_date_range(name: str) -> tuple[str, str]:
    """Parse start and end dates from a ``DD-MM-YY_DD-MM-YY_`` file name prefix; both null if either is invalid."""
    pattern = "(?s)^" + "([0-9]{2})-([0-9]{2})-([0-9]{2})_" * 2 + ".*"
    start, end = (
        parse_numeric_date(name, pattern, template)
        for template in ("20$3-$2-$1", "20$6-$5-$4")
    )
    return only(start, f"{end} IS NOT NULL"), only(end, f"{start} IS NOT NULL")


def ends(path: str, full_path: str) -> str:
    """Check whether the literal ``full_path``, which may be absolute, equals or ends with the relative ``path``."""
    return f"endswith({literal('/' + full_path.rstrip('/'))}, concat('/', {path}))"


def matches_name_or_path(path: str, target: str) -> str:
    """Check whether ``target`` matches the file's name, stem, relative path or absolute path."""
    stem = extract(file_name(path), r"(?s)^(.+)\.")
    return f"({literal(target)} IN ({file_name(path)}, {stem}) OR {ends(path, target)})"
