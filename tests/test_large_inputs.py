"""Large glossaries and heavily overlapping packages give the same results as small ones. All data is synthetic."""

from __future__ import annotations

from random import Random

from cuadre.glossary import Glossary
from cuadre.operators import skew
from cuadre.operators.charges import phrase_coverage, with_category
from cuadre.plans.close import Close
from cuadre.scratch import materialize
from tests.sellers import DownloadsBuilder, make_sale
from tests.support import make_df, make_tables, values


def test_large_glossary_uses_longest_match_without_growing_plan(spark):
    rng = Random(1)

    def make_phrase(word_count: int) -> str:
        return " ".join(
            [
                "cargo por",
                *("".join(rng.choices("aeo", k=2)) for _ in range(word_count)),
            ]
        )

    def categorize(terms: list[str]):
        entries = (
            {"term": term, "kind": "phrase", "meaning": f"<{term}>"} for term in terms
        )
        return with_category(
            charges, Glossary.load(materialize(make_df(spark, "glossary", entries)))
        )

    phrases = [
        "x",
        "zz",
        "yy",
        *sorted({make_phrase(rng.randrange(2, 7)) for _ in range(9000)}),
    ]
    details = [
        *(f"anula el {make_phrase(rng.randrange(8))}" for _ in range(300)),
        "zz yy x",
        "x",
        "nada",
        "",
    ]
    normalized_by_raw = {detail.replace("o", "Ó"): detail for detail in details}
    charges = make_df(
        spark,
        "charge_rows",
        ({"detail": detail} for detail in [None, *normalized_by_raw] * 2),
    ).select("detail")
    expected = [(None, None)]
    for detail, normalized in sorted(normalized_by_raw.items()):
        matches = sorted(
            (term for term in phrases if term in normalized),
            key=lambda term: (-len(term), term),
        )
        expected.append((detail, f"<{matches[0]}>" if matches else "other"))
    baseline_df = categorize(phrases[:50])
    full_df = categorize(phrases)
    assert len(phrases) > 5000 and values(full_df, "detail category") == [
        row for row in expected for _ in range(2)
    ]
    plan_sizes = [
        len(df._jdf.queryExecution().executedPlan().toString())
        for df in (baseline_df, full_df)
    ]
    assert plan_sizes[1] < 1.05 * plan_sizes[0]


def test_phrase_coverage_reports_shadowed_and_unused_phrases_and_unmatched_charges(
    spark,
):
    phrases = {"venta": "sale", "cargo por venta": "commission", "envio": "shipping"}
    entries = (
        {"term": term, "kind": "phrase", "meaning": meaning}
        for term, meaning in phrases.items()
    )
    amounts = {
        "Cargo por venta": 5,
        "CARGO POR VÉNTA": 2,
        "Otro cargo por venta": None,
        "Vitrina": 9,
        None: 1,
    }
    charges = make_df(
        spark,
        "charge_rows",
        ({"detail": detail, "amount": amount} for detail, amount in amounts.items()),
    )
    coverage = phrase_coverage(
        charges, Glossary.load(make_df(spark, "glossary", entries))
    )
    assert values(coverage, "category finding matched wordings charges amount") == [
        ("commission", "in_use", 3, 2, 3, 7),
        ("other", "unmatched", 0, 1, 1, 9),
        ("sale", "shadowed", 3, 0, 0, 0),
        ("shipping", "unused", 0, 0, 0, 0),
    ]


def test_overlapping_packages_are_fully_allocated_with_column_pruned_interval_join(
    spark, monkeypatch
):
    join_calls, interval_join = [], skew.interval_join
    monkeypatch.setattr(
        skew,
        "interval_join",
        lambda *args: join_calls.append(args) or interval_join(*args),
    )
    parents = [
        make_sale(n, 9, 1, 0, 1, status=f"Paquete de {4002 - n} productos")
        for n in range(4000)
    ]
    children = [
        make_sale(4000 + n, 9, 0, 0, 0, units=units)
        for n, units in enumerate((1, 3, 3))
    ]
    downloads = DownloadsBuilder()
    downloads.run("s")
    downloads.file("Ventas_MX.xlsx", rows=parents + children)
    downloads.file("factura_Sept2026.xlsx")
    allocated_df = Close(make_tables(spark, **downloads.tables)).packages_split
    # Each parent allocates 0.14, 0.43 and 0.43 to the three children.
    assert values(allocated_df, "order_id gmv") == [
        ("4000", 560),
        ("4001", 1720),
        ("4002", 1720),
    ]
    ((ranges, points, join_keys, _),) = join_calls
    assert set(ranges.columns + points.columns) - set(join_keys) == {
        "claimant",
        "low",
        "high",
        "place",
        "claimed",
    }
