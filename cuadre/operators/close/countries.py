"""Country-level rollups. They depend only on store rows, so they can be recomputed after rerunning some stores."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cuadre.functions.sql import exprs, aliased_columns
from cuadre.keys import COUNTRY_MONTH_KEY

Rollup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CountryTable:
    """Store-month rows, with an optional rollup (``countries``) that aggregates any such rows to country level."""

    stores: DataFrame
    countries: Rollup | None = None

    def rows(self) -> DataFrame:
        """Return the store rows unioned with any country rollup rows, which have a null store."""
        if self.countries is None:
            return self.stores
        return self.stores.unionByName(
            self.countries(self.stores), allowMissingColumns=True
        )


def summed(by: Sequence[str], amounts: Sequence[str], **derived: str) -> Rollup:
    """Build a rollup that sums amounts per country. Rates are derived from the sums, never averaged across stores."""

    def roll_up(df: DataFrame) -> DataFrame:
        dtypes = dict(df.dtypes)
        sums = aliased_columns(
            **{name: f"CAST(sum({name}) AS {dtypes[name]})" for name in amounts}
        )
        return (
            df.groupBy(*COUNTRY_MONTH_KEY, *by).agg(*sums).withColumns(exprs(**derived))
        )

    return roll_up


def from_total_row(amount: str, is_total: str, *partition_cols: str) -> str:
    """Return a SQL window expression that reads ``amount`` from the country's total row.

    Expects aggregated rows, so each window partition holds one row per label.
    """
    return f"max(IF({is_total}, {amount}, NULL)) OVER (PARTITION BY {', '.join((*COUNTRY_MONTH_KEY, *partition_cols))})"
