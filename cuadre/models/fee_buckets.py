"""Suggest buckets for fee names missing from the glossary. Suggestions are for accountant review and are not applied."""

from __future__ import annotations

from collections import Counter

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cuadre.functions.sql import array, exprs, literal, lookup, aliased_columns, only
from cuadre.functions.text import fold_to_ascii, substitute
from cuadre.glossary import Glossary
from cuadre.operators.charges import is_reversal
from cuadre.operators.close.fees import SETTLEMENT_CHANNELS
from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize
from cuadre.sources.datasets import Dataset

# Stem words by truncating them, so that plurals and minor suffix variations still match.
STEM_LETTERS = 6
SMOOTHING = 0.1


def _tokenize_fee_names(charge_rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Return each billed or glossary fee name with its ``tokens``: word stems and billing pattern features."""
    billed = charge_rows.filter(f"detail IS NOT NULL AND NOT {is_reversal()}")
    glossary_names = charge_rows.sparkSession.sql(
        f"SELECT explode(CAST({array(map(literal, glossary.terms('fee')))} AS ARRAY<STRING>)) AS detail"
    )
    billing_features = [
        "concat('names a sale: ', count(sold_at) * 2 > count(row_index))",
        f"concat('deducted: ', count_if(channel = '{SETTLEMENT_CHANNELS['deducted']}') * 2 > count(row_index))",
    ]
    stems = f"regexp_extract_all(wording, '([a-z]{{4,{STEM_LETTERS}}})[a-z]*', 1)"
    return (
        billed.unionByName(glossary_names, allowMissingColumns=True)
        .groupBy("detail")
        .agg(
            *aliased_columns(charges="count(row_index)", habits=array(billing_features))
        )
        .withColumns(
            exprs(
                known_bucket=glossary.meaning("fee", "detail"),
                wording=fold_to_ascii("detail"),
                spelling=substitute("wording", r"\s+"),
                tokens=f"concat({stems}, IF(charges > 0, habits, array()))",
            )
        )
    )


def _with_prediction(fee_names: DataFrame, glossary: Glossary) -> DataFrame:
    """Train naive Bayes on the glossary names and add its prediction (``guess``) and probability (``likelihood``)."""
    class_counts = Counter(glossary.terms("fee").values())
    buckets = sorted(class_counts)
    if not buckets:
        return fee_names.withColumns(
            exprs(guess=literal(None), likelihood="double(NULL)")
        )
    # Add a constant token to every name so that the vocabulary is never empty.
    fee_names = fee_names.withColumns(exprs(tokens="array_append(tokens, 'fee')"))
    training_data = fee_names.filter("known_bucket IS NOT NULL").withColumns(
        exprs(
            label=f"double({lookup('known_bucket', {bucket: i for i, bucket in enumerate(buckets)})})",
            weight=f"1 / {lookup('known_bucket', class_counts)}",
        )
    )
    stages = [
        CountVectorizer(inputCol="tokens", outputCol="features", binary=True),
        NaiveBayes(smoothing=SMOOTHING, weightCol="weight"),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(training_data)
        .transform(fee_names)
        .withColumn("odds", vector_to_array("probability"))
    )
    return predictions.withColumns(
        exprs(
            guess=f"{array(map(literal, buckets))}[int(prediction)]",
            likelihood="least(array_max(odds), 1D)",
        )
    )


def suggest_buckets(charge_rows: DataFrame, glossary: Glossary) -> DataFrame:
    """Suggest a bucket for every billed fee name.

    A name that is in the glossary, or differs from a glossary entry only in case, accents or whitespace, gets
    that entry's bucket with full confidence. All other names get the classifier's prediction.
    """
    fee_names = materialize(_tokenize_fee_names(charge_rows, glossary))
    bucket_lookup = (
        fee_names.filter("known_bucket IS NOT NULL")
        .groupBy("spelling")
        .agg(
            *aliased_columns(
                twin_bucket=only(
                    "min(known_bucket)", "min(known_bucket) = max(known_bucket)"
                )
            )
        )
    )
    return join_null_safe(
        _with_prediction(fee_names, glossary).filter("charges > 0"),
        bucket_lookup,
        ["spelling"],
    ).select(
        *("detail", "charges", "known_bucket"),
        *aliased_columns(
            suggested_bucket="coalesce(known_bucket, twin_bucket, guess)",
            confidence="IF(coalesce(known_bucket, twin_bucket) IS NULL, likelihood, 1D)",
        ),
    )


def review_fee_names(
    charge_rows: DataFrame, glossary: Glossary, output: str
) -> DataFrame:
    """Write suggestions for names missing from the glossary to a review dataset, and return all suggestions."""
    suggestions = suggest_buckets(charge_rows, glossary)
    Dataset(charge_rows.sparkSession, output, "fee_names_to_review").write(
        suggestions.filter("known_bucket IS NULL")
    )
    return suggestions
