"""Test greedy string tiling against a cubic-time reference, and contamination search against all-pairs tiling."""

from __future__ import annotations

import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest

from cuadre.llm import queries
from cuadre.llm.contamination import (
    decontaminate,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)


def brute_force_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i, j in product(range(len(item)), range(len(text))):
            n = 0
            while (
                i + n < len(item)
                and j + n < len(text)
                and item[i + n] is not None
                and item[i + n] == text[j + n]
            ):
                n += 1
            longest_match = (i, j, n) if n > longest_match[2] else longest_match
        i, j, n = longest_match
        if n < min_match:
            return sorted(tiles)
        item[i : i + n] = text[j : j + n] = [None] * n
        tiles.append(longest_match)


def make_benchmark(spark, items):
    return make_corpus(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("min_match", [1, 3, 4])
def test_tiling_matches_brute_force(min_match):
    rng = random.Random(min_match)
    for _ in range(60):
        item = rng.choices(range(-1, 2), k=rng.randrange(50))
        text = (
            rng.choices(range(-1, 2), k=rng.randrange(20))
            + item[rng.randrange(9) :]
            + item[: rng.randrange(25)]
        )
        assert greedy_string_tiling(item, text, min_match) == brute_force_tiles(
            item, text, min_match
        )


def assert_search_matches_brute_force(
    spark, documents, items, min_match=4, threshold=0.5
):
    expected = []
    for (doc_id, text), (item_id, item) in product(documents, enumerate(items)):
        tiles = brute_force_tiles(item, split_words(text), min_match)
        if (coverage := sum(n for _, _, n in tiles) / len(item)) >= threshold:
            expected.append((doc_id, item_id, coverage, tiles))
    benchmark = make_benchmark(spark, enumerate(map(" ".join, items)))
    result = flag_contaminated(
        make_corpus(spark, documents), benchmark, min_match, threshold
    )
    actual = [
        (r.doc_id, x.item_id, x.coverage, list(map(tuple, x.tiles)))
        for r in result.collect()
        for x in r.leaks
    ]
    assert 5 < len(expected) and sort_rows(actual) == sort_rows(expected)


def test_search_matches_all_pairs_tiling(spark):
    rng = random.Random(3)
    items = [random_words(rng, rng.randrange(8, 30), 12) for _ in range(6)]
    documents = []
    for doc_id in range(40):
        item = rng.choice(items)
        spans = [
            item[start : start + rng.randrange(3, 9)]
            for start in rng.sample(range(len(item)), 4)
        ]
        documents.append(
            (
                doc_id,
                " ".join(
                    word
                    for span in spans
                    for word in span + random_words(rng, rng.randrange(3), 12)
                ),
            )
        )
    assert_search_matches_brute_force(spark, documents, items)


@pytest.mark.parametrize(("min_match", "threshold"), [(4, 0.5), (1, 0.7)])
def test_shared_instruction_counts_towards_coverage(spark, min_match, threshold):
    rng = random.Random(5)
    instruction = random_words(rng, 9)
    items = [instruction + random_words(rng, n_words) for n_words in range(2, 22)]
    excerpts = [
        item[9 : 9 + rng.randrange(12)] + ["and"] + instruction[rng.randrange(6) :]
        for item in items * 2
    ]
    assert_search_matches_brute_force(
        spark, list(enumerate(map(" ".join, excerpts))), items, min_match, threshold
    )


def test_flags_full_benchmark_copy_but_not_instruction_only_documents(spark):
    rng = random.Random(6)
    instruction = " ".join(random_words(rng, 12))
    questions = [" ".join(random_words(rng, 20)) for _ in range(5000)]
    documents = [
        (-1, "\n".join([instruction, *questions])),
        *((doc_id, instruction) for doc_id in range(5000)),
    ]
    benchmark = make_benchmark(
        spark, enumerate(f"{instruction} {question}" for question in questions)
    )
    [flagged] = (
        flag_contaminated(make_corpus(spark, documents), benchmark)
        .filter("contaminated")
        .collect()
    )
    assert flagged.doc_id == -1
    assert [(leak.item_id, leak.coverage) for leak in flagged.leaks] == [
        (item_id, 1.0) for item_id in range(5000)
    ]


def test_finds_all_items_when_document_repeats_instruction_per_item(spark):
    rng = random.Random(7)
    instruction = random_words(rng, 12)
    items = [" ".join(instruction + random_words(rng, 20)) for _ in range(5000)]
    [row] = flag_contaminated(
        make_corpus(spark, [(1, "\n".join(items))]),
        make_benchmark(spark, enumerate(items)),
    ).collect()
    assert [(x.item_id, *map(tuple, x.tiles)) for x in row.leaks] == [
        (i, (0, 32 * i, 32)) for i in range(5000)
    ]


@pytest.mark.parametrize("min_match", [1, 3])
def test_pruning_later_occurrences_does_not_change_tiles(spark, min_match):
    rng = random.Random(min_match)
    phrases = [random_words(rng, rng.randrange(1, 6), 14) for _ in range(9)]

    def random_text(n_phrases):
        return [
            word
            for phrase in rng.choices(phrases, [3**k for k in range(9)], k=n_phrases)
            for word in phrase
        ]

    items = [random_text(3) + rng.choice(phrases) + random_text(2) for _ in range(25)]
    texts = [
        [
            word
            for _ in range(200)
            for word in random_text(rng.randrange(4)) + random_words(rng, 1, 30)
        ]
        for _ in range(8)
    ]
    documents, benchmark = (
        list(enumerate(map(" ".join, rows))) for rows in (texts, items)
    )
    result = flag_contaminated(
        make_corpus(spark, documents),
        make_benchmark(spark, benchmark),
        min_match,
        threshold=0.01,
    )
    actual = {
        (row.doc_id, leak.item_id): list(map(tuple, leak.tiles))
        for row in result.collect()
        for leak in row.leaks
    }
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        assert actual.get((doc_id, item_id), []) == greedy_string_tiling(
            [*map(hash, item)], [*map(hash, words)], min_match
        )


def test_handles_reordered_passages_and_edge_case_rows(spark):
    # Synthetic benchmark question.
    question = "Which river crosses Élan valley? Name its two longest branches."
    leak = "NAME its two -- longest branches!\nSo, which river crosses élan valley"
    long_text = " ".join(random_words(random.Random(4), 300_000))
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "which river crosses élan"),
        (11, long_text),
        (20, "shares an id"),
    ]
    contaminated = [
        (20, leak),
        (20, leak),
        (None, leak),
        (21, f"{long_text} {question}"),
    ]
    documents = with_conflicting_columns(make_corpus(spark, clean + contaminated))
    benchmark = with_conflicting_columns(
        make_benchmark(
            spark, [(None, question), (None, question), (2, None), (3, "one")]
        )
    )
    assert collect_sorted(
        flag_contaminated(documents, benchmark),
        "doc_id",
        "contaminated",
        "leaks.coverage",
    ) == sort_rows(
        [(i, False, []) for i, _ in clean] + [(i, True, [1.0]) for i, _ in contaminated]
    )
    clean_df = decontaminate(documents, benchmark)
    assert clean_df.columns == documents.columns and collect_sorted(
        clean_df, "doc_id", "text"
    ) == sort_rows(clean)


def test_empty_tables(spark):
    rows = [(1, "a b c d e")]
    assert collect_sorted(
        flag_contaminated(make_corpus(spark, rows), make_benchmark(spark, []))
    ) == [(1, False, [])]
    assert (
        collect_sorted(
            flag_contaminated(make_corpus(spark, []), make_benchmark(spark, rows))
        )
        == []
    )


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_documents
):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = {
        row["item_id"]: normalize(row["text"])
        for row in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    }
    texts = {doc_id: normalize(text) for doc_id, text in sample_documents}
    expected = [
        (doc_id, sorted(i for i, item in items.items() if item in text))
        for doc_id, text in texts.items()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert collect_sorted(
        queries.benchmark_contamination(spark, sample_dir), "doc_id", "item_ids"
    ) == sort_rows(expected)


def test_matching_ignores_typographic_differences(spark):
    # Synthetic benchmark item.
    item = "It's the café's office, isn't it - Ann's or Bob's?"
    variants = [
        item.replace("'", "’"),
        item.replace(" ", "\xa0"),
        item.replace("ffi", "ﬃ").replace("é", "e\u0301"),
    ]
    documents = make_corpus(
        spark, enumerate([*variants, item.replace(" - ", "—"), item.replace("'", "ñ")])
    )
    result = flag_contaminated(
        documents, make_corpus(spark, [(1, item)]).toDF("item_id", "text"), threshold=1
    )
    assert collect_sorted(result, "doc_id", "contaminated") == list(
        enumerate([True] * 4 + [False])
    )
