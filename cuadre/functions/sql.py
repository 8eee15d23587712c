"""Helpers for writing Spark SQL expressions inside DataFrame calls."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` and ``agg``. Expressions may reference earlier aliases."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def exprs(**expressions: str) -> dict[str, Column]:
    """Build a column mapping for ``withColumns``. Input columns take precedence over earlier aliases of the same name."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def with_pushdown_barrier(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column and block predicate pushdown so downstream filters do not recompute it."""
    return df.withColumn(name, F.expr(expression)).withColumn(
        name, F.expr(f"explode(array({name}))")
    )


def literal(value: object) -> str:
    """Format a string, number or boolean as a SQL literal. None becomes a null string."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        return f"'{escaped}'"
    return str(value)


def is_in(value: str, options: Iterable[object]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``options`` is empty."""
    in_list = ", ".join(map(literal, options))
    return f"({value} IN ({in_list}))" if in_list else "false"


def case_when(cases: Mapping[str, object], default: object = None) -> str:
    """Build a ``CASE WHEN`` expression returning the literal for the first true condition, or ``default``."""
    if not cases:
        return literal(default)
    branches = " ".join(
        f"WHEN {condition} THEN {literal(value)}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {'NULL' if default is None else literal(default)} END"


def lookup(key: str, mapping: Mapping[str, object], default: object = None) -> str:
    """Look up a key in a small static mapping, falling back to ``default``."""
    if not mapping:
        return literal(default)
    entries = ", ".join(
        f"{literal(name)}, {literal(value)}" for name, value in mapping.items()
    )
    lookup_expr = f"map({entries})[{key}]"
    return (
        lookup_expr
        if default is None
        else f"coalesce({lookup_expr}, {literal(default)})"
    )


def only(value: str, where: str | None) -> str:
    """Return the value if ``where`` is true or None, otherwise null so that aggregates skip it."""
    return f"IF({where}, {value}, NULL)" if where else value


def named_struct(**fields: str) -> str:
    """Build a struct from the given fields."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"
