"""Clean and normalize strings, boolean flags and identifiers."""

from __future__ import annotations

import unicodedata
from functools import cache

from cuadre.functions.sql import case_when, is_in, literal, only

# Every character with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = (
    0x20,
    *range(0x09, 0x0E),
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))

# Null placeholders and boolean tokens used in the exports.
PLACEHOLDERS = ("-", "--", "N/A", "n/a", "null", "None")
TRUE_WORDS = ("si", "sí", "s", "yes", "y", "true", "1")
FALSE_WORDS = ("no", "n", "false", "0", "no aplica")

_CLEAN_ID_PATTERN = r"^[1-9][0-9]*+\z"


def matches(text: str, pattern: str) -> str:
    """Check whether the regex matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def mentions(text: str, *keywords: str) -> str:
    """Check whether the text contains any of the keywords (case-insensitive). False for null input."""
    return f"coalesce({matches(text, '(?iu)' + '|'.join(keywords))}, false)"


def extract(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group from the first regex match; null if there is no match."""
    return only(
        f"regexp_extract({text}, {literal(pattern)}, {group})", matches(text, pattern)
    )


def substitute(text: str, pattern: str, replacement: str = "") -> str:
    """Replace every regex match in the text."""
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def trim_whitespace(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def trim_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return only(trim_whitespace(text), matches(text, r"(?U)\S"))


def collapse_whitespace(text: str) -> str:
    """Trim the text and collapse each run of whitespace to a single space."""
    collapsed = substitute(text, r"(?U)\s(?:\s++|(?<! ))", " ")
    return f"trim({collapsed})"


def clean_text(text: str) -> str:
    """Collapse whitespace and convert blanks and placeholders to null."""
    collapsed = collapse_whitespace(text)
    return (
        f"IF({collapsed} = '' OR {is_in(collapsed, PLACEHOLDERS)}, NULL, {collapsed})"
    )


def flag(text: str) -> str:
    """Parse a yes/no string as a boolean; null if unrecognized."""

    def matches_any(tokens: tuple[str, ...]) -> str:
        alternatives = "|".join(tokens).replace(" ", r"\s+")
        return matches(text, rf"(?iU)^\s*+(?:{alternatives})\s*+\z")

    return case_when({matches_any(TRUE_WORDS): True, matches_any(FALSE_WORDS): False})


def _with_id_fast_path(text: str, fallback: str) -> str:
    """Skip cleaning in the common case where the ID is blank or already digits with no leading zero."""
    return f"CASE WHEN {text} = ' ' THEN NULL WHEN {matches(text, _CLEAN_ID_PATTERN)} THEN {text} ELSE {fallback} END"


def normalize_id(text: str) -> str:
    """Trim an ID and strip the ``.0`` suffix that spreadsheets add; null if the result is empty."""
    stripped = substitute(trim_whitespace(text), r"\.0\z")
    return _with_id_fast_path(text, only(stripped, f"{stripped} <> ''"))


def canonical_id(text: str) -> str:
    """Clean an ID. If it is numeric, strip leading zeros and any ``.0`` suffix without casting to float."""
    return _with_id_fast_path(
        text, substitute(clean_text(text), r"^0*([1-9][0-9]*+|0)(?:\.0)?\z", "$1")
    )


def short_id(order_id: str) -> str:
    """Return an order ID's commonly used short form, without the ``2000`` prefix and zero padding."""
    return extract(order_id, r"^(?:2000)?+0*+([0-9]+)\z")


@cache
def _build_ascii_map() -> str:
    """Build a SQL map from non-ASCII characters to the ASCII part of their NFKD form, omitting those with none."""
    entries = []
    for code_point in range(0x80, 0x20000):
        ascii_bytes = unicodedata.normalize("NFKD", chr(code_point)).encode(
            "ascii", "ignore"
        )
        if ascii_bytes:
            entries.append(f"{chr(code_point)}\t{ascii_bytes.decode()}")
    entries_literal = literal("\n".join(entries))
    return f"str_to_map({entries_literal}, '\\n', '\\t')"


def fold_to_ascii(text: str) -> str:
    """Convert to lowercase ASCII: strip accents, decompose compatibility forms and drop other non-ASCII characters."""
    non_ascii_chars = (
        f"array_distinct(regexp_extract_all({text}, {literal(r'[^\x00-\x7F]')}, 0))"
    )
    replace_char = f"(done, letter) -> replace(done, letter, coalesce({_build_ascii_map()}[letter], ''))"
    return f"lower(aggregate({non_ascii_chars}, {text}, {replace_char}))"


def slugify(text: str) -> str:
    """Convert a header to a snake_case identifier: ``# de venta`` becomes ``de_venta``."""
    return f"btrim({substitute(fold_to_ascii(text), '[^a-z0-9]+', '_')}, '_')"
