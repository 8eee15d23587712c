"""Parse and categorise invoice and credit-note lines. Costs are positive and reversals negative, as billed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.functions.dates import month_of
from cuadre.functions.numbers import (
    loose_amount,
    loose_count,
    loose_rate,
    total,
    sum_or_zero,
)
from cuadre.functions.paths import extract_seller_id
from cuadre.functions.sql import exprs, case_when, aliased_columns
from cuadre.functions.text import (
    canonical_id,
    clean_text,
    collapse_whitespace,
    fold_to_ascii,
)
from cuadre.glossary import Glossary
from cuadre.operators.phrases import find_phrase_matches, select_longest_matches
from cuadre.scratch import materialize

INVOICE, CREDIT_NOTE = "FAC", "NC"
CHARGE_IDS = ("charge_id", "reverses_id", "sale_key", "pack_key", "payment_id")

# Description prefix that marks a line as the reversal of another charge.
REVERSAL_PREFIX = "Anulación del cargo"

UNCATEGORISED = "other"

_NORMALISED_DETAIL = collapse_whitespace(fold_to_ascii("detail"))
_TEXT_COLUMNS = (
    "invoice_no",
    "detail",
    "channel",
    "status",
    "sales_channel",
    "listing_id",
)
# Parsers for the optional sale detail columns, which only some bills have.
_PRICING_PARSERS = {
    "shipment_id": canonical_id,
    "category_rate": loose_rate,
    "quantity": loose_count,
    "unit_price": loose_amount,
    "title": clean_text,
    "listing_type": clean_text,
}


def is_reversal(detail: str = "detail") -> str:
    """Return a SQL predicate that is true if the line reverses another charge."""
    return f"coalesce(startswith({detail}, '{REVERSAL_PREFIX}'), false)"


def normalise_charges(charge_rows: DataFrame) -> DataFrame:
    """Canonicalise ids, clean text, parse any pricing columns, and add the charge month and the file's seller id."""
    return charge_rows.withColumns(
        exprs(
            **{name: canonical_id(name) for name in CHARGE_IDS},
            **{name: clean_text(name) for name in _TEXT_COLUMNS},
            **{
                name: parse(name)
                for name, parse in _PRICING_PARSERS.items()
                if name in charge_rows.columns
            },
            seller_id=extract_seller_id("source_file"),
            charge_month=month_of("charged_at"),
        )
    )


def with_category(charges: DataFrame, glossary: Glossary) -> DataFrame:
    """Add the fee category to normalised charges.

    The category comes from the longest glossary phrase in the description, ignoring case and accents,
    so a reversal phrase takes precedence over the fee phrase it contains.
    """
    return glossary.with_longest_inside(
        charges, "phrase", "detail", _NORMALISED_DETAIL, "category", UNCATEGORISED
    )


def clean_charges(charge_rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Normalise the charges and add their fee category."""
    return with_category(normalise_charges(charge_rows), glossary)


def phrase_coverage(charges: DataFrame, glossary: Glossary) -> DataFrame:
    """Report usage of each glossary ``phrase`` in normalised charges, with a null-phrase row for unmatched charges.

    ``matched`` counts all charges that contain the phrase; it categorises only those where it is the longest match.
    A phrase that matches but is never selected is ``shadowed``, and one that never matches is ``unused``.
    """
    details = (
        charges.filter("detail IS NOT NULL")
        .groupBy("detail")
        .agg(*aliased_columns(n="count(*)", amount=total("amount")))
    )
    texts = materialize(
        details.groupBy(*aliased_columns(text=_NORMALISED_DETAIL)).agg(
            *aliased_columns(n="sum(n)", amount=total("amount"))
        )
    )
    phrases = glossary.rows("phrase")
    phrase_matches = materialize(find_phrase_matches(texts, phrases))
    categorised = texts.join(select_longest_matches(phrase_matches), "text", "left")
    match_counts = phrase_matches.join(texts, "text").selectExpr(
        "term", "meaning", "n AS matched"
    )
    usage = categorised.unionByName(match_counts, allowMissingColumns=True).unionByName(
        phrases, allowMissingColumns=True
    )
    findings = {
        "phrase IS NULL": "unmatched",
        "matched = 0": "unused",
        "charges = 0": "shadowed",
    }
    return (
        usage.groupBy(
            *aliased_columns(
                phrase="term", category=f"coalesce(meaning, '{UNCATEGORISED}')"
            )
        )
        .agg(
            *aliased_columns(
                matched=sum_or_zero("matched"),
                wordings="count(n)",
                charges=sum_or_zero("n"),
            ),
            *aliased_columns(amount=total("amount")),
        )
        .withColumns(exprs(finding=case_when(findings, "in_use")))
    )
