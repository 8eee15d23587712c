"""DuckDB SQL reference implementations of the queries, used to compute expected results in tests.

The SQL is deliberately unoptimised, using OR-joins, correlated subqueries and unbounded windows, so it
shares no optimisations with the Spark plans. A file may select from the input tables and from any other file
by name. ``<<name: a ; b>>`` expands to the named template in :data:`SNIPPETS` with arguments ``a`` and ``b``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_PATTERN = r"[\s\v\x85\pZ]"
_MONTHS = "'enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre'"

SNIPPETS = {
    "trim": f"regexp_replace($1, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')",
    "id": r"nullif(regexp_replace(<<trim: $1>>, '\.0$', ''), '')",
    "squeeze": f"trim(regexp_replace($1, '{_WHITESPACE_PATTERN}+', ' ', 'g'))",
    "text": "CASE WHEN <<squeeze: $1>> NOT IN ('', '-', '--', 'N/A', 'n/a', 'null', 'None') THEN <<squeeze: $1>> END",
    "money": "CAST($1 AS DECIMAL(18,2))",
    "sum": "<<money: coalesce(sum($1), 0)>>",
    "sum_if": "<<money: coalesce(sum($1) FILTER (WHERE $2), 0)>>",
    "whole": "CAST(coalesce(sum($1), 0) AS BIGINT)",
    "ratio": "CASE WHEN $2 = 0 THEN 0 ELSE (($1) * 100)::DOUBLE / (($2) * 100)::DOUBLE END",
    "nearest": (
        "sign($1) * sign($2) * (abs($1) // abs($2) + (2 * (abs($1) % abs($2)) + abs($1) // abs($2) % 2 > abs($2))::INT)"
    ),
    "divide": "<<money: <<nearest: (($1)::DECIMAL(38,6) * 100000000)::HUGEINT ; (($2) * 1000000)::HUGEINT>> * 0.01>>",
    "cents": "try(<<divide: try_cast($1 AS DECIMAL(24,6)) ; 1>>)",
    "plain": r"<<cents: nullif(regexp_extract(<<trim: $1>>, '^[+-]?\d+(\.\d+)?$'), '')>>",
    "month": "strftime($1, '%Y-%m')",
    "first_day": "CAST($1 || '-01' AS DATE)",
    "month_no": f"list_position(string_split({_MONTHS}, ' '), replace($1, 'setiembre', 'septiembre'))",
    "date_parts": (
        r"regexp_extract(lower(<<squeeze: $1>>), '^(\d\d?) de (\pL+)(?: de (\d{4}))?(?: ?[ |,] ?(\d\d?):(\d\d))?',"
        " ['d', 'm', 'y', 'h', 'n'])"
    ),
    "in_year": (
        "try(make_timestamp(try_cast($2 AS INT), <<month_no: ($1).m>>, try_cast(($1).d AS INT),"
        " nullif(('0' || ($1).h)::INT, 24), ('0' || ($1).n)::INT, 0))"
    ),
    "spanish_time": "<<in_year: <<date_parts: $1>> ; (<<date_parts: $1>>).y>>",
    "limit": "CASE site WHEN 'cl' THEN 1 ELSE $1 END",
}

_INNERMOST_SNIPPET = re.compile(r"<<(\w+): ((?:(?!<<|>>).)*)>>", re.DOTALL)
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def names() -> list[str]:
    """Return the sorted names of all reference queries, including intermediate ones."""
    return sorted(file.stem for file in _SQL_DIR.glob("*.sql"))


def statement(name: str) -> str:
    """Load the named query's SELECT statement and expand its snippets."""

    def expand_snippet(match: re.Match) -> str:
        arguments = match[2].split(" ; ")
        return (
            "("
            + re.sub(
                r"\$(\d)",
                lambda placeholder: arguments[int(placeholder[1]) - 1],
                SNIPPETS[match[1]],
            )
            + ")"
        )

    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    replacement_count = 1
    while replacement_count:
        sql, replacement_count = _INNERMOST_SNIPPET.subn(expand_snippet, sql)
    return sql


def resolve_build_order(name: str) -> list[str]:
    """Return the query's dependencies in topological order, followed by the query itself."""
    query_names, build_order = set(names()), []

    def visit(current: str) -> None:
        if current not in build_order:
            for source in _SOURCE_TABLE_PATTERN.findall(
                (_SQL_DIR / f"{current}.sql").read_text(encoding="utf-8")
            ):
                if source in query_names:
                    visit(source)
            build_order.append(current)

    visit(name)
    return build_order


def build_standalone_query(name: str) -> str:
    """Build a single statement that runs the query against the input tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statement(cte_name)})"
        for cte_name in resolve_build_order(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
