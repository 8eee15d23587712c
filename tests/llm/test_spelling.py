"""Tests for spelling variant grouping against brute-force pairwise comparison. All words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations, product
from os.path import commonprefix

import pytest

from cuadre.llm import spelling
from cuadre.llm.spelling import group_variants, extract_letter_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)


def is_within_one_edit(word, other):
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    prefix_len = len(commonprefix([word, other]))
    return (
        word[prefix_len + (len(word) >= len(other)) :]
        == other[prefix_len + (len(other) >= len(word)) :]
    )


def brute_force_corrections(counts, min_length=6, min_count=5, min_frequency_ratio=5):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    best_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    corrections = {
        word: candidate
        for word, candidate in best_neighbor.items()
        if counts[candidate] >= min_frequency_ratio * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def make_word_occurrences(spark, counts):
    return spark.createDataFrame(counts.items(), "w string, n int").selectExpr(
        "explode(array_repeat(w, n)) AS word"
    )


@pytest.mark.parametrize(
    ("alphabet", "max_bucket"), [("ab", 128), ("aeiñ😀×bcd", 128), ("aeiñ😀×bcd", 12)]
)
def test_matches_brute_force(spark, alphabet, max_bucket):
    rng = random.Random(max_bucket)
    words = ["".join(rng.choices(alphabet, k=rng.randrange(1, 10))) for _ in range(60)]
    for _ in range(500):
        word = rng.choice(words)
        pos = rng.randrange(len(word) + 1)
        words.append(
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randrange(2) :]
        )
    counts = {word: rng.choice([1, 2, 2, 3, 4, 8, 20]) for word in words}
    expected = brute_force_corrections(counts, 1, 2, 2)
    assert any(correction not in (None, root) for _, correction, root, *_ in expected)
    assert (
        collect_sorted(
            group_variants(make_word_occurrences(spark, counts), 1, 2, 2, max_bucket)
        )
        == expected
    )


def test_thresholds_ties_and_chains(spark):
    chain = {f"chain{'s' * step}y": 5 ** (step + 1) for step in range(6)}
    counts = {
        "tiebreak": 5,
        "tiebreaz": 25,
        "tiebreaé": 25,
        "almost": 5,
        "almoss": 24,
        "almots": 900,
        **chain,
    }
    counts |= {"short": 99, "shorts": 5, "seldom": 4, "seldoms": 50}
    rows = collect_sorted(group_variants(make_word_occurrences(spark, counts)))
    assert rows == brute_force_corrections(counts)
    assert {
        ("tiebreak", "tiebreaz", "tiebreaz", 5, 2, 25),
        ("almost", None, "almost", 5, 1, None),
        ("chainy", "chainsy", "chainsssssy", 5, 1, 25),
        ("shorts", None, "shorts", 5, 0, None),
    } <= set(rows)


def test_join_buckets_are_bounded_for_skewed_signatures_and_anagrams(
    spark, monkeypatch
):
    levels = []
    original_signatures = spelling._signatures
    monkeypatch.setattr(
        spelling,
        "_signatures",
        lambda *args: levels.extend(original_signatures(*args)) or levels,
    )
    words = [
        *map("".join, permutations("abcdef")),
        *(f"stem{a}{b}" for a, b in product("ghijklnopquvwxyz", repeat=2)),
    ]
    counts = dict.fromkeys(words, 5) | {"abcdeg": 25}
    assert collect_sorted(
        group_variants(make_word_occurrences(spark, counts), max_bucket=16)
    ) == brute_force_corrections(counts)
    assert len(levels) > 1
    assert all(
        level.groupBy("signature").count().filter("count > 16").isEmpty()
        for level in levels
    )


def test_very_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 100_000
    counts = {
        long_word: 25,
        long_word[:-1]: 5,
        f"{long_word[:-2]}cb": 5,
        f"ba{long_word[2:]}": 5,
    }
    assert collect_sorted(
        group_variants(make_word_occurrences(spark, counts))
    ) == brute_force_corrections(counts)


def test_letter_runs_with_edge_case_texts_and_extra_columns(spark):
    documents = [*enumerate(EDGE_CASE_TEXTS), *[(None, "ÉCOLE×Ab1Cd_eĀf")] * 2]
    runs = extract_letter_runs(with_conflicting_columns(make_corpus(spark, documents)))
    duplicate_rows = [(None, word) for word in ("École×ab", "cd", "e", "f")] * 2
    assert collect_sorted(runs) == sort_rows(
        [(3, "one"), (4, "ñ"), (4, "É"), (5, "x" * 5000), *duplicate_rows]
    )
    occurrences = runs.union(make_corpus(spark, [(1, None)] * 2)).selectExpr(
        "*", "1 AS n", "2 AS id", "3 AS letters"
    )
    assert collect_sorted(group_variants(occurrences, min_count=2)) == [
        ("École×ab", None, "École×ab", 2, 0, None)
    ]


def test_empty_input(spark):
    assert (
        collect_sorted(group_variants(extract_letter_runs(make_corpus(spark, []))))
        == []
    )


def test_sample_corpus_matches_brute_force(spark, sample_documents):
    lowercased = (
        " ".join(text or "" for _, text in sample_documents).encode().lower().decode()
    )
    expected = brute_force_corrections(Counter(re.findall("[a-zÀ-ÿ]+", lowercased)))
    assert (
        collect_sorted(
            group_variants(extract_letter_runs(make_corpus(spark, sample_documents)))
        )
        == expected
    )
