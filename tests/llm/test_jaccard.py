"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cuadre.llm import jaccard, queries
from cuadre.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from cuadre.operators import components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)
from tests.support import settings


def shingles_of(text, width=5):
    words = split_words(text, fold_case=True)
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_near_duplicates(documents, width=5, threshold=0.8):
    shingles = {doc_id: shingles_of(text, width) for doc_id, text in documents}
    labels, min_jaccard = dict(zip(shingles, shingles)), Fraction(str(threshold))
    for a, b in combinations(shingles, 2):
        if (overlap := len(shingles[a] & shingles[b])) and overlap >= min_jaccard * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = (
                {
                    doc_id: low if label == high else label
                    for doc_id, label in labels.items()
                }
                if low < high
                else labels
            )
    sizes = Counter(labels.values())
    canonical_ids = {
        shingles[doc_id]: doc_id
        for doc_id in sorted(shingles, reverse=True)
        if shingles[doc_id]
    }
    return sort_rows(
        (i, len(shingles[i]), label, sizes[label], canonical_ids.get(shingles[i], i))
        for i, label in labels.items()
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2), 30)
    return words


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (2, 0.5), (1, 0.7)])
def test_matches_brute_force(spark, width, threshold):
    rng = random.Random(width)
    large_group_base = random_words(rng, 120)
    shared_suffix = random_words(rng, 50)
    chain = [random_words(rng, 80)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    small_groups = [
        apply_random_edits(rng, base, 2)
        for base in [random_words(rng, rng.randrange(5, 90)) for _ in range(30)] * 3
    ]
    texts = [
        *(
            apply_random_edits(rng, large_group_base, rng.randrange(8))
            for _ in range(120)
        ),
        *(random_words(rng, rng.randrange(3, 25)) + shared_suffix for _ in range(60)),
        *(random_words(rng, rng.randrange(1, 8), 3) for _ in range(60)),
        *chain,
        *small_groups,
    ]
    documents = list(
        zip(
            rng.sample(range(-500, 500), 400),
            [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
        )
    )
    result = find_near_duplicate_groups(
        make_corpus(spark, documents), width, threshold, shard_bytes=20_000
    )
    assert collect_sorted(result) == brute_force_near_duplicates(
        documents, width, threshold
    )


def test_similar_pairs_match_brute_force(spark):
    rng = random.Random(7)
    bases = [random_words(rng, size) for size in (3, 12, 60, 200)]
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randrange(3))) for base in bases * 30
    ] + [None, ""]
    sets = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(120), 2)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    canonical_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    pairs, members = find_similar_pairs(make_corpus(spark, enumerate(texts)))
    assert collect_sorted(pairs) == sort_rows(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in edges
        if (a, b) == (canonical_ids[a], canonical_ids[b])
    )
    assert collect_sorted(members) == sort_rows(
        (i, canonical_ids[i], sum(i in edge for edge in edges))
        for i in range(len(texts))
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(200_000)]
    texts = [
        words[:104],
        words[:84],
        words[200:304],
        words[200:283],
        words[1000:],
        words[9000:],
        words[1000:120_000],
    ]
    result = find_near_duplicate_groups(
        make_corpus(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_sorted(result, "doc_id", "component_id") == list(
        enumerate([0, 0, 2, 3, 4, 4, 6])
    )


def test_large_group_does_not_generate_all_candidate_pairs(spark, monkeypatch):
    rng = random.Random(1)
    candidate_counts = []
    original_fn = jaccard._counted
    monkeypatch.setattr(
        jaccard,
        "_counted",
        lambda df, limit: candidate_counts.append(df.count()) or original_fn(df, limit),
    )
    base = random_words(rng, 150)
    # Three edits keep a copy just above the similarity threshold with the original; four usually leave it unmatched.
    edits = [
        {pos: f"own{n}" for pos in rng.sample(range(150), 3 + n % 2)}
        for n in range(2000)
    ]
    documents = enumerate(
        " ".join((dict(enumerate(base)) | changes).values()) for changes in [*edits, {}]
    )
    n_similar = sum(
        len({i for pos in changes for i in range(pos - 4, pos + 1) if 0 <= i < 146})
        <= 16
        for changes in edits
    )
    sizes = (
        find_near_duplicate_groups(make_corpus(spark, documents))
        .select("group_size")
        .distinct()
    )
    assert collect_sorted(sizes) == [(1,), (n_similar + 1,)]
    assert sum(candidate_counts) < 40 * len(edits)


def test_connected_components_are_not_computed_in_single_task(spark, monkeypatch):
    monkeypatch.setattr(
        components,
        "_solve_in_task",
        lambda *_: pytest.fail("All links went to one task."),
    )
    chain = [
        " ".join(f"w{n}" for n in range(start, start + 100))
        for start in (0, 8, 16, 500)
    ]
    result = find_near_duplicate_groups(make_corpus(spark, enumerate(chain)))
    assert collect_sorted(result, "doc_id", "component_id") == list(
        enumerate([0, 0, 0, 3])
    )


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    rows = [
        (None, "a B"),
        (3, "A\nb"),
        (3, "A\nb"),
        (3, "c d"),
        (4, "c d"),
        (None, "é"),
        (5, "É"),
    ]
    rows += [(6, None), (7, None)]
    documents = with_conflicting_columns(make_corpus(spark, rows))
    assert collect_sorted(
        find_near_duplicate_groups(documents), "doc_id", "component_id", "group_size"
    ) == sort_rows(
        [
            (None, 3, 3),
            (3, 3, 3),
            (3, 3, 3),
            (3, 3, 2),
            (4, 3, 2),
            (None, None, 1),
            (5, 5, 1),
            (6, 6, 1),
            (7, 7, 1),
        ]
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        rows[2:4] + rows[5:]
    )


def test_empty_input(spark):
    assert collect_sorted(find_near_duplicate_groups(make_corpus(spark, []))) == []


def test_exact_duplicates_do_not_cause_partition_skew(spark):
    duplicates = spark.range(4000).selectExpr(
        "id AS doc_id", "'one and the same made up text' AS text"
    )
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        partition_counts = (
            find_near_duplicate_groups(duplicates)
            .groupBy(F.spark_partition_id(), "group_size")
            .count()
            .collect()
        )
    assert {row.group_size for row in partition_counts} == {4000} and max(
        row["count"] for row in partition_counts
    ) < 1000


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = brute_force_near_duplicates(sample_documents)
    assert (
        any(row[2] != row[4] for row in expected)
        and collect_sorted(queries.jaccard_join(spark, sample_dir)) == expected
    )
