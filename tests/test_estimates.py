"""Tests for model estimates: bucket suggestions for unregistered fee names."""

from __future__ import annotations

import pytest

from cuadre.models import fee_buckets
from cuadre.sources.datasets import Dataset
from cuadre.sources.tables import ParquetTables
from tests.support import (
    ADS,
    GLOSSARY,
    make_file_rows,
    make_df,
    reversal_of,
    make_tables,
    values,
)


def test_suggests_expected_buckets_for_unregistered_sample_fees(
    spark, samples, tmp_path
):
    tables = ParquetTables(spark, samples / "sf0.1")
    suggestions = fee_buckets.review_fee_names(
        tables["charge_rows"], tables.glossary, tmp_path
    )
    assert suggestions.filter("confidence NOT BETWEEN 0 AND 1").count() == 0
    to_review = dict(
        values(
            Dataset(spark, tmp_path, "fee_names_to_review").read(),
            "detail suggested_bucket",
        )
    )
    expected = {
        "CARGO POR DEVOLUCION": "returns",
        "Cargo por Venta destacada": "commission",
        "Cargo por campaña de publicidad en video": "ads",
        "Cargo por envíos exprés": "shipping",
        "Cargo por mantenimiento de vitrina plus": "subscription",
    }
    assert {name: to_review[name] for name in expected} == expected
    assert not to_review.keys() & tables.glossary.terms("fee").keys()


def test_suggest_buckets_handles_edge_case_names_and_empty_glossary(spark):
    details = ["cargo  POR\xa0publicidad", "", "☀", None, reversal_of(ADS)]
    charges = make_df(
        spark,
        "charge_rows",
        make_file_rows("s/r/f.xlsx", ({"detail": detail} for detail in details)),
    )
    suggestions = values(
        fee_buckets.suggest_buckets(charges, GLOSSARY),
        "detail suggested_bucket confidence",
    )
    assert [detail for detail, _, _ in suggestions] == sorted(details[:3])
    assert suggestions[1][1:] == ("ads", 1.0) and all(
        bucket for _, bucket, _ in suggestions
    )
    empty_glossary_result = fee_buckets.suggest_buckets(
        charges, make_tables(spark, glossary=[]).glossary
    )
    assert set(values(empty_glossary_result, "suggested_bucket confidence")) == {
        (None, None)
    }
