"""Pro rata allocation of one row's amounts across other rows, preserving totals to the cent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cuadre.functions.numbers import divide_to_cents, to_money
from cuadre.functions.sql import array, exprs, case_when, only, named_struct
from cuadre.operators.skew import GroupOperations, Keys


def allocate_amounts(
    df: DataFrame,
    group_ops: GroupOperations,
    keys: Keys,
    weights: Sequence[str],
    amounts: Mapping[str, str],
    unrounded: Sequence[str] = (),
) -> DataFrame:
    """Allocate the amounts on each group's payer row across its recipient rows by weight.

    ``df`` must have the flags ``is_payer`` and ``is_taker`` (recipient). A group is ``shared`` if it has exactly
    one payer and one of the ``weights`` has a positive total over its recipients; the first such weight is used.
    Recipients in a shared group get a column ``<name>_share`` for each of the payer's ``amounts``, rounded half
    to even. The rounding remainder goes to the recipient with the largest weight (the first in file order on ties).
    ``unrounded`` columns are allocated as doubles. Shares are null on other rows and for a null amount.
    """

    def sort_key(weight: str) -> str:
        return named_struct(
            weight=f"-{weight}", source_file="source_file", row_index="row_index"
        )

    weight_indices = range(len(weights))
    weighted = df.withColumns(
        exprs(
            **{
                f"weight_{i}": only(f"CAST({weights[i]} AS DECIMAL(38,2))", "is_taker")
                for i in weight_indices
            }
        )
    )
    all_amounts = {**amounts, **{name: name for name in unrounded}}
    with_totals = group_ops.totals(
        weighted,
        keys,
        payers="count_if(is_payer)",
        **{f"total_weight_{i}": f"sum(weight_{i})" for i in weight_indices},
        **{
            f"heaviest_{i}": f"min({only(sort_key(f'weight_{i}'), 'is_taker')})"
            for i in weight_indices
        },
        **{
            f"{name}_pot": f"max({only(amount, 'is_payer')})"
            for name, amount in all_amounts.items()
        },
    )

    def select_by_choice(prefix: str) -> str:
        return f"{array(f'{prefix}_{i}' for i in weight_indices)}[choice]"

    with_selected_weight = with_totals.withColumns(
        exprs(
            choice=case_when(
                {f"payers = 1 AND total_weight_{i} > 0": i for i in weight_indices}
            ),
            weight=select_by_choice("weight"),
            total_weight=select_by_choice("total_weight"),
            is_heaviest=f"weight IS NOT NULL AND {sort_key('weight')} = {select_by_choice('heaviest')}",
        )
    )
    rounded = with_selected_weight.withColumns(
        exprs(
            **{
                f"{name}_part": divide_to_cents(f"weight * {name}_pot", "total_weight")
                for name in amounts
            }
        )
    )
    allocated = group_ops.totals(
        rounded, keys, **{f"{name}_given": f"sum({name}_part)" for name in amounts}
    )
    share_exprs = {
        name: to_money(f"{name}_part + IF(is_heaviest, {name}_pot - {name}_given, 0)")
        for name in amounts
    }
    return allocated.selectExpr(
        *df.columns,
        "choice IS NOT NULL AS shared",
        *(f"{share} AS {name}_share" for name, share in share_exprs.items()),
        *(
            f"{name}_pot * double(weight) / double(total_weight) AS {name}_share"
            for name in unrounded
        ),
    )
