"""Date utilities for export formats. Timestamps are local and timezone-naive, regardless of the session time zone."""

from __future__ import annotations

from cuadre.functions.sql import lookup, only, named_struct
from cuadre.functions.text import extract, matches, substitute, trim_whitespace

# Spanish month names, including the Peruvian spelling of September.
MONTHS = {
    "enero": 1,
    "febrero": 2,
    "marzo": 3,
    "abril": 4,
    "mayo": 5,
    "junio": 6,
    "julio": 7,
    "agosto": 8,
    "septiembre": 9,
    "setiembre": 9,
    "octubre": 10,
    "noviembre": 11,
    "diciembre": 12,
}

_DAY_MONTH = rf"([0-9]{{1,2}})\s++de\s++({'|'.join(MONTHS)})(?!\p{{L}})"
_YEAR = r"\s++de\s++(?!0000)([0-9]{4})"
_TIME = r"(?:(?:\s*+[|,]\s*+|\s++)([0-9]{1,2}:[0-9]{2}))?"

_ISO_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"


def month_of(timestamp: str) -> str:
    """Format a date or timestamp as ``YYYY-MM``."""
    return f"substr(CAST(CAST({timestamp} AS DATE) AS STRING), 1, 7)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first of the month, which is cheaper to compute and group by than a string."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"


def month_start(month: str) -> str:
    """Return the first day of a ``YYYY-MM`` month."""
    return f"CAST({month} AS DATE)"


def add_months(month: str, num_months: int | str) -> str:
    """Add ``num_months`` to a ``YYYY-MM`` month, returning the same format."""
    return month_of(f"add_months({month_start(month)}, {num_months})")


def is_in_month(timestamp: str, month: str = "period") -> str:
    """Check whether a date or timestamp falls in the month, including all of its last day. False for null input."""
    return f"coalesce({truncate_to_month(timestamp)} = {month_start(month)}, false)"


def _to_timestamp(text: str) -> str:
    return f"try_cast({text} AS TIMESTAMP_NTZ)"


def _reformat_spanish_date(text: str, pattern: str, template: str) -> str:
    """Reformat a Spanish date using a template where ``#`` is the month number; null if there is no match."""
    parts = substitute(text, f"(?iUs)^(?:{pattern})?.*", f"$2/{template}")
    month = lookup(
        f"lower(substring_index({parts}, '/', 1))",
        {name: str(number) for name, number in MONTHS.items()},
    )
    return f"replace(substring_index({parts}, '/', -1), '#', {month})"


def spanish_time(text: str) -> str:
    """Text that starts like ``3 de agosto de 2026 09:24``; midnight without a time, null if no real date."""
    return _to_timestamp(
        _reformat_spanish_date(text, rf"\s*+{_DAY_MONTH}{_YEAR}{_TIME}", "$3-#-$1 $4")
    )


def parse_partial_timestamp(text: str) -> str:
    """Normalize a Spanish date with an optional year to ``2026-8-3 09:24`` or ``-8-3 09:24``.

    Store the result in a column, then fill in the year with :func:`infer_nearest_year` or :func:`infer_following_year`.
    """
    return _reformat_spanish_date(
        text, rf"\s*+{_DAY_MONTH}(?:{_YEAR})?{_TIME}", "$3-#-$1 $4"
    )


def extract_partial_date(text: str) -> str:
    """Extract the first day and month in the text, formatted like ``-8-3``, for :func:`infer_preceding_year`."""
    return _reformat_spanish_date(text, rf".*?(?<![0-9]){_DAY_MONTH}", "-#-$1")


def _fill_year(partial: str, anchor: str, offset: int) -> str:
    """Parse a partial timestamp, defaulting a missing year to the anchor's year plus ``offset``."""
    return _to_timestamp(
        f"IF(startswith({partial}, '-'), concat(year({anchor}) + {offset}, {partial}), {partial})"
    )


def infer_nearest_year(partial: str, anchor: str) -> str:
    """Resolve a partial timestamp to the year that puts it closest to the anchor, preferring the later year on a tie."""
    candidates = (_fill_year(partial, anchor, offset) for offset in (-1, 0, 1))
    scored = (
        named_struct(closeness=f"-abs({candidate} - {anchor})", moment=candidate)
        for candidate in candidates
    )
    return f"greatest({', '.join(scored)}).moment"


def infer_following_year(partial: str, anchor: str) -> str:
    """Resolve a partial timestamp to a date in the anchor's year, or the next year if it would precede the anchor."""
    same_year, next_year = (
        f"CAST({_fill_year(partial, anchor, offset)} AS DATE)" for offset in (0, 1)
    )
    return f"IF({same_year} < CAST({anchor} AS DATE), {next_year}, {same_year})"


def infer_preceding_year(partial: str, anchor: str) -> str:
    """Resolve a partial date to the anchor's year, or the previous year if it would be over a day after the anchor."""
    same_year, previous_year = (
        f"CAST({_fill_year(partial, anchor, offset)} AS DATE)" for offset in (0, -1)
    )
    return f"IF({same_year} > date_add({anchor}, 1), {previous_year}, {same_year})"


def parse_numeric_date(text: str, pattern: str, template: str) -> str:
    """Parse a date matching ``pattern``, using ``template`` to put the capture groups in ISO order; null if invalid."""
    return f"try_cast({only(substitute(text, pattern, template), matches(text, pattern))} AS DATE)"


def parse_day_first_date(text: str, separator: str) -> str:
    """Parse a strict ``DD<separator>MM<separator>YYYY`` date; null if invalid."""
    return parse_numeric_date(
        text,
        rf"^([0-9]{{2}}){separator}([0-9]{{2}}){separator}(?!0000)([0-9]{{4}})\z",
        "$3-$2-$1",
    )


def parse_local_timestamp(text: str) -> str:
    """Parse an ISO date or timestamp without a UTC offset; null for any other input."""
    return only(_to_timestamp(text), matches(text, rf"^{_ISO_DAY}(?:{_ISO_TIME})?\z"))


def parse_utc_timestamp(text: str) -> str:
    """Parse an ISO timestamp with an offset into a timezone-naive UTC timestamp; null for any other input."""
    with_seconds = substitute(trim_whitespace(text), "^(.{16})(?!:)", "$1:00")
    epoch_micros = f"unix_micros(try_cast({with_seconds} AS TIMESTAMP_LTZ))"
    is_valid = matches(
        text,
        rf"(?U)^\s*{_ISO_DAY}{_ISO_TIME}(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)\s*\z",
    )
    return only(
        f"TIMESTAMP_NTZ '1970-01-01' + {epoch_micros} * INTERVAL 1 MICROSECOND",
        is_valid,
    )


def parse_excel_timestamp(serial_date: str) -> str:
    """Convert an Excel serial date to a timestamp rounded to the second; null if invalid."""
    seconds = f"CAST(bround(CAST({serial_date} AS DECIMAL(27,20)) * 86400) AS BIGINT)"
    timestamp = f"TIMESTAMP_NTZ '1899-12-30' + {seconds} * INTERVAL 1 SECOND"
    return only(
        timestamp, matches(serial_date, r"^(?:[0-9]{1,6}|-[0-9]{1,5})(?:\.[0-9]+)?\z")
    )


def cell_day(text: str) -> str:
    """Parse an Excel serial date (ignoring the fractional part) or a ``YYYY-MM-DD`` date; null if invalid."""
    days = extract(text, r"^([0-9]{1,6}|-[0-9]{1,5})(?:\.[0-9]+)?\z")
    iso_date = extract(text, rf"(?U)^\s*+({_ISO_DAY})\s*+\z")
    return f"coalesce(date_add(DATE '1899-12-30', try_cast({days} AS INT)), try_cast({iso_date} AS DATE))"
