"""Country-level tax, fee, inspection and warehouse rates, each a ratio of two sums across stores."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from cuadre.functions.numbers import to_money, ratio
from cuadre.functions.sql import array, exprs, literal, aliased_columns, named_struct
from cuadre.keys import CLOSE_KEY
from cuadre.operators.close.countries import CountryTable, from_total_row, summed
from cuadre.operators.close.statements import TAX_BASES
from cuadre.sites import site_config_expr

_LINE_KEY = ("section", "label", "is_total")
_INSPECTION_DIMENSIONS = {"reason": "product_state", "result": "review_result"}


def country_rates(
    metrics: DataFrame,
    month_charges: DataFrame,
    inspected_units: DataFrame,
    warehouse: DataFrame,
    storage: DataFrame,
) -> CountryTable:
    """Compute each rate's ``amount`` and ``base`` per close in ``metrics``, and their ratio (``share``) per country.

    The denominator for fees and inspections covers all closes, even those without a given label. It is therefore
    stored in a separate row flagged ``is_total``.
    """
    tax_structs = (
        _line_struct("tax", literal(name), "withheld", base)
        for name, base in TAX_BASES.items()
    )
    inspection_structs = (
        _line_struct(section, label, "1", "0")
        for section, label in _INSPECTION_DIMENSIONS.items()
    )
    line_dfs = (
        _explode_lines(metrics.filter(site_config_expr("withholds_tax")), *tax_structs),
        _explode_lines(metrics, _total_struct("fee", "gmv")),
        _explode_lines(month_charges, _line_struct("fee", "detail", "amount", "0")),
        _explode_lines(inspected_units, *inspection_structs).filter(
            "label IS NOT NULL"
        ),
        _explode_lines(
            inspected_units,
            *(_total_struct(section, "1") for section in _INSPECTION_DIMENSIONS),
        ),
        _explode_lines(
            warehouse.filter("outcome <> 'skipped'"),
            _line_struct("warehouse", "'total'", "reported", "billed"),
        ),
        _explode_lines(
            storage, _line_struct("storage", "'total'", "accrued", "billed")
        ),
    )
    stores = reduce(DataFrame.union, line_dfs).groupBy(*CLOSE_KEY, *_LINE_KEY)
    stores = stores.agg(
        *aliased_columns(amount=to_money("sum(amount)"), base=to_money("sum(base)"))
    )
    return CountryTable(
        stores.join(metrics, list(CLOSE_KEY), "left_semi"), _compute_shares
    )


def _line_struct(
    section: str, label: str, amount: str, base: str, is_total: bool = False
) -> str:
    return named_struct(
        section=literal(section),
        label=label,
        is_total=str(is_total),
        amount=to_money(amount),
        base=to_money(base),
    )


def _total_struct(section: str, base: str) -> str:
    return _line_struct(section, literal(None), "0", base, is_total=True)


def _explode_lines(df: DataFrame, *line_structs: str) -> DataFrame:
    return df.selectExpr(*CLOSE_KEY, f"inline({array(line_structs)})")


def _compute_shares(stores: DataFrame) -> DataFrame:
    base = f"coalesce({from_total_row('base', 'is_total', 'section')}, base)"
    lines = summed(_LINE_KEY, ["amount", "base"], base=base)(stores).filter(
        "NOT is_total"
    )
    return lines.withColumns(exprs(share=ratio("amount", "base")))
