"""User-defined lookup tables for fee names, statuses, file markers and workbook headers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import (
    array,
    exprs,
    case_when,
    is_in,
    literal,
    lookup,
    aliased_columns,
    only,
    with_pushdown_barrier,
)
from cuadre.operators.phrases import find_phrase_matches, select_longest_matches
from cuadre.operators.skew import LargeGroupOperations, join_null_safe, max_group_rows
from cuadre.scratch import materialize

# These kinds grow over time. Their terms are inlined in a SQL expression up to the limit, and joined above it.
MAX_INLINE_TERMS = {"fee": 100, "reversal": 100, "phrase": 24}
_FEES_PER_BLOCK = 100
_NUMBERED_FEES_TYPE = "ARRAY<STRUCT<fee_no: BIGINT, fee: STRING, bucket: STRING>>"
# A glossary with at most this many entries is collected in a single action.
_SMALL_GLOSSARY_THRESHOLD = 1000

ORDER_BUCKETS = ("commission", "shipping", "returns")
WAREHOUSE_BUCKETS = ("storage", "fulfillment", "penalty")


class Glossary:
    """Term-to-meaning lookups, grouped by kind.

    Platform terms (file markers, headers, statuses) are configuration and are inlined in SQL expressions.
    Fee names and phrases are unbounded, so the ``joined`` kinds are joined from ``table`` to keep the plan size fixed.
    """

    def __init__(
        self,
        entries: Iterable[tuple[str, str, str]],
        table: DataFrame | None = None,
        joined: Collection[str] = (),
    ):
        self._table = table
        self._joined_kinds = joined
        self._meanings: dict[str, dict[str, str]] = {}
        for term, kind, meaning in sorted(entries):
            self._meanings.setdefault(kind, {})[term] = meaning

    @classmethod
    def load(cls, table: DataFrame) -> Glossary:
        """Load a glossary from a table with ``term``, ``kind`` and ``meaning`` columns."""
        table = table.select("term", "kind", "meaning")
        samples = (
            table.filter(f"kind = '{kind}'").limit(limit + 1)
            for kind, limit in MAX_INLINE_TERMS.items()
        )
        entries = table.take(_SMALL_GLOSSARY_THRESHOLD + 1)
        if len(entries) > _SMALL_GLOSSARY_THRESHOLD:
            entries = reduce(
                DataFrame.union,
                samples,
                table.filter(f"NOT {is_in('kind', MAX_INLINE_TERMS)}"),
            ).collect()
        counts = Counter(entry.kind for entry in entries)
        return cls(
            entries,
            table,
            joined=[
                kind for kind, limit in MAX_INLINE_TERMS.items() if counts[kind] > limit
            ],
        )

    def terms(self, kind: str) -> dict[str, str]:
        """Return the term-to-meaning mapping for ``kind``, sorted by term in code point order."""
        return (
            dict(sorted(self.rows(kind).collect()))
            if kind in self._joined_kinds
            else self._meanings.get(kind, {})
        )

    def rows(self, kind: str) -> DataFrame:
        """Return the ``term`` and ``meaning`` rows for ``kind``, deduplicated by term."""
        return (
            self._table.filter(f"kind = {literal(kind)}")
            .groupBy("term")
            .agg(F.max("meaning").alias("meaning"))
        )

    def with_meaning(
        self,
        df: DataFrame,
        kind: str,
        term_col: str,
        output_col: str,
        default: str | None = None,
    ) -> DataFrame:
        """Look up each value of ``term_col`` and add its meaning as the new column ``output_col``."""
        if kind not in self._joined_kinds:
            return df.withColumn(
                output_col, F.expr(self.meaning(kind, term_col, default))
            )
        joined_df = df.join(
            self.rows(kind).toDF(term_col, output_col), term_col, "left"
        )
        return joined_df.withColumns(
            exprs(**{output_col: f"coalesce({output_col}, {literal(default)})"})
        )

    def meaning(self, kind: str, term_expr: str, default: str | None = None) -> str:
        """Return SQL that looks up a term's meaning by exact match."""
        return lookup(term_expr, self.terms(kind), default)

    def longest_inside(
        self, kind: str, text_expr: str, default: str | None = None
    ) -> str:
        """Return SQL for the meaning of the longest term contained in the text. Ties go to the term that sorts first."""
        longest_first = sorted(
            self.terms(kind).items(), key=lambda entry: -len(entry[0])
        )
        return case_when(
            {
                f"contains({text_expr}, {literal(term)})": meaning
                for term, meaning in longest_first
            },
            default,
        )

    def with_longest_inside(
        self,
        df: DataFrame,
        kind: str,
        input_col: str,
        text_expr: str,
        output_col: str,
        default: str | None = None,
    ) -> DataFrame:
        """Add the meaning of the longest term contained in ``text_expr``, a SQL expression over ``input_col``.

        The result is null where ``input_col`` is null. Large term sets are matched with a join, once per distinct value.
        """
        if kind not in self._joined_kinds:
            meaning_expr = only(
                self.longest_inside(kind, "wording", default), "wording IS NOT NULL"
            )
            return (
                with_pushdown_barrier(df, "wording", text_expr)
                .withColumn(output_col, F.expr(meaning_expr))
                .drop("wording")
            )
        values = materialize(
            df.select(input_col)
            .dropna()
            .distinct()
            .withColumn("text", F.expr(text_expr))
        )
        matches = select_longest_matches(
            find_phrase_matches(values.select("text").distinct(), self.rows(kind))
        )
        meanings = values.join(matches, "text", "left").selectExpr(
            input_col, f"nvl(meaning, {literal(default)}) AS {output_col}"
        )
        return join_null_safe(df, materialize(meanings), [input_col])

    def with_each_bill_fee(self, df: DataFrame) -> DataFrame:
        """Cross join ``df`` with every account-level ``fee``, including its ``bucket`` and 1-based ``fee_no``.

        A large fee catalogue is joined in fixed-size blocks, so no single row or task holds all of it.
        """
        if "fee" not in self._joined_kinds:
            fees = array(
                f"({n}L, {literal(fee)}, {literal(bucket)})"
                for n, (fee, bucket) in self._inline_bill_fees
            )
            return df.selectExpr("*", f"inline(CAST({fees} AS {_NUMBERED_FEES_TYPE}))")
        last_block = max(self.bill_fee_count - 1, 0) // _FEES_PER_BLOCK
        exploded_df = df.selectExpr(
            "*", f"explode(sequence(0L, {last_block})) AS fee_block"
        )
        return join_null_safe(
            exploded_df, self._bill_fee_blocks, ["fee_block"], "inner"
        ).selectExpr(*df.columns, "inline(fees)")

    @cached_property
    def bill_fee_count(self) -> int:
        """Number of fees charged at account level rather than order level."""
        return (
            self._bill_fees().count()
            if "fee" in self._joined_kinds
            else len(self._inline_bill_fees)
        )

    @cached_property
    def _inline_bill_fees(self) -> list[tuple[int, tuple[str, str]]]:
        return list(
            enumerate(
                (
                    entry
                    for entry in self.terms("fee").items()
                    if entry[1] not in ORDER_BUCKETS
                ),
                1,
            )
        )

    @cached_property
    def _bill_fee_blocks(self) -> DataFrame:
        fees = self._bill_fees().selectExpr(
            "0 AS catalogue", "term AS fee", "meaning AS bucket"
        )
        numbered = LargeGroupOperations(max_group_rows(fees.sparkSession)).number(
            fees, ["catalogue"], ["fee"], "fee_no"
        )
        blocks = numbered.groupBy(
            *aliased_columns(fee_block=f"(fee_no - 1) DIV {_FEES_PER_BLOCK}")
        )
        return materialize(
            blocks.agg(
                *aliased_columns(fees="collect_list(struct(fee_no, fee, bucket))")
            )
        )

    def _bill_fees(self) -> DataFrame:
        return self.rows("fee").filter(f"NOT {is_in('meaning', ORDER_BUCKETS)}")
