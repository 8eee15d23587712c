"""Incrementally update fee totals per store, month and category as open bills are re-downloaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.numbers import total
from cuadre.glossary import Glossary
from cuadre.operators.charges import (
    CREDIT_NOTE,
    INVOICE,
    normalise_charges,
    with_category,
)
from cuadre.operators.snapshots import (
    CHARGE_RECORD,
    VERSION,
    against_stored,
    newest_copies,
)
from cuadre.scratch import materialize
from cuadre.sources.datasets import Dataset
from cuadre.streaming.runner import update_running_totals, start_stream

_GROUP_KEY = ("store", "charge_month", "category")
_AGGREGATION_COLUMNS = ("charge_month", "category", "status", "amount")


class MonthlyFeeAggregator:
    """Stores the latest version of each charge and applies each micro-batch's deltas to the totals.

    A newer version retracts the previous version's contribution, even from a different month or category.
    """

    def __init__(self, spark: SparkSession, glossary: Glossary, output: str):
        self.glossary = glossary
        self.output = output
        self.charges = Dataset(
            spark,
            output,
            "current_charges",
            ["charge_month"],
            index_by=["store", "charge_id"],
        )
        self.totals = Dataset(spark, output, "monthly_fees", ["charge_month"])

    def start(self, charge_rows: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query over ``charge_rows``."""
        billing_rows = charge_rows.filter(f"doc IN ('{INVOICE}', '{CREDIT_NOTE}')")
        charge_versions = normalise_charges(billing_rows).select(
            *CHARGE_RECORD, *VERSION, "charge_month", "detail", "status", "amount"
        )
        return start_stream(charge_versions, self.apply, self.output, "fees", every)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Totals are written first because, unlike the charges, they can skip a replayed batch."""
        incoming = newest_copies(
            with_category(batch_df, self.glossary).drop("detail"), CHARGE_RECORD
        )
        existing = batch_df.sparkSession.createDataFrame([], incoming.schema).limit(0)
        if self.charges.exists():
            incoming = materialize(incoming)
            existing = self.charges.read_near(incoming, CHARGE_RECORD)
        changed = materialize(
            against_stored(
                incoming, existing, CHARGE_RECORD, _AGGREGATION_COLUMNS
            ).filter("is_newer")
        )

        additions = changed.selectExpr("store", *_AGGREGATION_COLUMNS, "1L AS charges")
        retractions = changed.filter("stored IS NOT NULL").selectExpr(
            "store", *(f"stored.{c}" for c in _AGGREGATION_COLUMNS), "-1L"
        )
        deltas = additions.union(retractions).selectExpr(
            *_GROUP_KEY,
            "charges",
            "IF(status IS NULL, 0, charges) AS voided",
            "charges * amount AS amount",
        )
        aggregations = {
            "charges": "sum(charges)",
            "voided": "sum(voided)",
            "amount": total("amount"),
        }
        update_running_totals(self.totals, deltas, _GROUP_KEY, batch_id, **aggregations)
        self.charges.upsert(changed.drop("stored", "is_newer"), CHARGE_RECORD)

        # Delete empty groups last: their batch ID is needed to detect a replay until the charges are stored.
        if not (empty_groups := self.totals.read().filter("charges = 0")).isEmpty():
            self.totals.upsert(empty_groups.limit(0), _GROUP_KEY, empty_groups)
