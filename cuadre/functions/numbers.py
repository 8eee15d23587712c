"""Exact decimal parsing, sums and division for monetary amounts, with half-even rounding."""

from __future__ import annotations

from collections.abc import Iterable

from cuadre.functions.sql import only
from cuadre.functions.text import extract, matches, substitute, trim_whitespace

MONEY_TYPE = "DECIMAL(18,2)"

_CLEAN_AMOUNT_PATTERN = r"^-?[0-9]{1,16}+(?:\.[0-9]{1,2}+)?\z"


def to_money(value: str) -> str:
    """Cast a value to ``MONEY_TYPE``. The value must already be exact to the cent."""
    return f"CAST({value} AS {MONEY_TYPE})"


def _round_to_cents(value: str) -> str:
    return f"try_cast(bround(try_cast({value} AS DECIMAL(38,21)), 2) AS {MONEY_TYPE})"


def _with_amount_fast_path(text: str, fallback: str) -> str:
    """Skip cleaning and rounding in the common case where the amount is blank or already exact to the cent."""
    return f"CASE WHEN {text} = ' ' THEN NULL WHEN {matches(text, _CLEAN_AMOUNT_PATTERN)} THEN {to_money(text)} ELSE {fallback} END"


def _strip_non_numeric(text: str) -> str:
    return substitute(text, "[^0-9.-]+")


def loose_amount(text: str) -> str:
    """Parse an amount such as ``$ 1,200.00``, ignoring currency symbols and thousands separators; null if invalid."""
    return _with_amount_fast_path(
        text, only(_round_to_cents(_strip_non_numeric(text)), matches(text, "[0-9]"))
    )


def loose_rate(text: str) -> str:
    """Parse a rate like :func:`loose_amount`, but to four decimals. Percentages are not rescaled: ``12.5 %`` is 12.5."""
    rate = f"try_cast(bround(try_cast({_strip_non_numeric(text)} AS DECIMAL(38,21)), 4) AS DECIMAL(18,4))"
    return only(rate, matches(text, "[0-9]"))


def loose_count(text: str) -> str:
    """Parse an integer in the format accepted by :func:`loose_amount`; null if invalid."""
    digits = extract(_strip_non_numeric(text), r"^-?(?:[0-9]++\.?0*+|\.0++)\z", 0)
    return f"try_cast(try_cast({digits} AS DECIMAL(38,0)) AS BIGINT)"


def plain_amount(text: str) -> str:
    """Parse an amount consisting of an optional sign, digits and an optional fractional part; null if invalid."""
    is_valid = matches(text, r"(?U)^\s*+[+-]?[0-9]++(?:\.[0-9]++)?\s*+\z")
    # The lambda stops Spark codegen from inlining all of a row's amounts into one method too large for the JVM to compile.
    rounded = f"transform(array({text}), untidy -> {_round_to_cents(trim_whitespace('untidy'))})[0]"
    return _with_amount_fast_path(text, only(rounded, is_valid))


def plain_count(text: str) -> str:
    """Parse an integer in the format accepted by :func:`plain_amount`; null if invalid."""
    digits = extract(text, r"(?U)^\s*+([+-]?[0-9]++)(?:\.0++)?\s*+\z")
    return f"try_cast({digits} AS BIGINT)"


def normalize_number(number: str) -> str:
    """Format a raw spreadsheet number without an exponent or trailing fractional zeros: ``1.50E2`` becomes ``150``."""
    decimal_str = f"try_cast(try_cast({number} AS DECIMAL(38,18)) AS STRING)"
    normalized = substitute(decimal_str, r"\.?0*\z")
    return f"IF({matches(number, '[.eE]')}, coalesce({normalized}, {number}), {number})"


def sum_non_null(values: Iterable[str]) -> str:
    """Return the row-wise sum of the non-null amounts, or null if all are null."""
    values = list(values)
    sum_expr = " + ".join(f"coalesce({value}, 0)" for value in values)
    return to_money(only(sum_expr, f"coalesce({', '.join(values)}) IS NOT NULL"))


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount across rows, returning 0 if there are no non-null values."""
    return to_money(f"coalesce(sum({only(amount, where)}), 0)")


def totals(*amounts: str, where: str | None = None) -> dict[str, str]:
    """Return a :func:`total` expression for each column, keyed by column name."""
    return {amount: total(amount, where) for amount in amounts}


def sum_or_null(amount: str, where: str | None = None) -> str:
    """Sum an amount across rows, returning null (as distinct from a zero total) if there are no non-null values."""
    return to_money(f"sum({only(amount, where)})")


def sum_or_zero(count: str, where: str | None = None) -> str:
    """Sum an integer expression across rows, returning 0 if there are no non-null values."""
    return f"coalesce(sum({only(count, where)}), 0)"


def divide_to_cents(dividend: str, divisor: str) -> str:
    """Divide two decimals and round the exact quotient to cents, half to even. The divisor must be nonzero.

    Decimal division first rounds to its result scale, which can turn a near tie into a tie. To avoid double
    rounding, use integer division in half cents and add a quarter cent if there is a remainder.
    """
    scaled_dividend = f"(({dividend}) * 200)"
    divisor = f"({divisor})"
    remainder_sign = (
        f"CAST(sign({scaled_dividend} % {divisor}) * sign({divisor}) AS INT)"
    )
    return to_money(
        f"bround((({scaled_dividend} DIV {divisor}) * 2 + {remainder_sign}) * 0.0025, 2)"
    )


def ratio(numerator: str, denominator: str, default: str = "0") -> str:
    """Return the ratio of two amounts or counts as a double, or ``default`` if the denominator is zero.

    Both operands are scaled to whole cents first so equal fractions yield equal doubles, keeping ties and thresholds exact.
    """
    quotient = (
        f"CAST(({numerator}) * 100 AS DOUBLE) / CAST(({denominator}) * 100 AS DOUBLE)"
    )
    return f"IF(({denominator}) = 0, {default}, {quotient})"


def exceeds_by(value: str, baseline: str, threshold: float) -> str:
    """Check whether a ratio exceeds ``baseline`` by more than ``threshold``, ignoring floating-point error."""
    return f"(round({value} - {baseline}, 12) > {threshold}D)"
