"""Tests for substring deduplication against a brute-force reference that stores every window."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from cuadre.llm import queries
from cuadre.llm.substrings import (
    anchors,
    remove_repeated_windows,
    sequence_fingerprints,
)
from cuadre.llm.words import mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(documents, width):
    seen, results = set(), []
    for doc_id, text in sorted(documents):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            if (window := tuple(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                " ".join(w for i, w in enumerate(words) if i not in removed),
            )
        )
    return results


@pytest.mark.parametrize("width", [1, 6, 20])
def test_matches_brute_force(spark, width):
    rng = random.Random(width)
    passages = [random_words(rng, n) for n in (19, 20, 21, 60)] + [
        ["a"] * 45,
        ["a", "b"] * 15,
        ["a", "a", "b"] * 9,
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            random_words(rng, rng.randrange(30))
            + rng.choice(passages)
            + random_words(rng, 9, 2)
        )
        for _ in range(150)
    ]
    periodic = [
        random_words(rng, period) * (width // period + 2) for period in range(1, 25)
    ]
    long_text = random_words(rng, 70_000)
    texts += [
        *map(" ".join, periodic),
        " ".join(long_text + long_text[65_500:65_600]),
        texts[0].upper(),
        *EDGE_CASE_TEXTS,
    ]
    documents = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result = remove_repeated_windows(
        make_corpus(spark, documents), width, shard_bytes=30_000
    )
    assert collect_sorted(
        result, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(brute_force_dedup(documents, width))


@pytest.mark.parametrize("alphabet", [2, 3, 1000])
def test_anchor_depends_only_on_its_window(alphabet):
    word_hashes = mix64(
        np.random.default_rng(alphabet).integers(1, alphabet + 1, 300).astype(np.uint64)
    )
    anchor_hashes, positions = anchors(word_hashes, 20)
    for start in range(len(word_hashes) - 19):
        window_anchors = anchors(word_hashes[start : start + 20], 20)
        assert (window_anchors[0][0], window_anchors[1][0]) == (
            anchor_hashes[start],
            positions[start] - start,
        )
    assert (anchor_hashes[:-19] != 0).mean() > 0.8


@pytest.mark.parametrize(
    ("alphabet", "width"), [(1, 20), (2, 7), (2, 20), (3, 20), (1000, 20)]
)
def test_fingerprints_are_equal_iff_windows_are_equal(alphabet, width):
    rng = np.random.default_rng(alphabet)
    phrases = [
        np.tile(rng.integers(1, alphabet + 1, rng.integers(1, 9)), rng.integers(1, 6))
        for _ in range(30)
    ]
    word_hashes = mix64(
        np.concatenate([phrases[k] for k in rng.integers(0, 30, 6000)]).astype(
            np.uint64
        )
    )
    starts = np.flatnonzero(rng.random(len(word_hashes) - width + 1) < 0.9)
    windows = [word_hashes[start : start + width].tobytes() for start in starts]
    for fingerprints in sequence_fingerprints(word_hashes, starts, width).tolist():
        assert (
            len(set(fingerprints))
            == len(set(windows))
            == len(set(zip(fingerprints, windows)))
        )


def test_null_and_duplicate_ids_and_extra_columns(spark):
    documents = [(None, "a b c x"), (7, "a b c"), (7, "a b c"), (9, "y a b c z a b c")]
    result = remove_repeated_windows(
        with_conflicting_columns(make_corpus(spark, documents)), width=3
    )
    assert sort_rows(
        (row.doc_id, row.text, list(map(tuple, row.removed)))
        for row in result.collect()
    ) == sort_rows(
        [
            (7, "a b c", []),
            (7, "", [(0, 3)]),
            (9, "y z", [(1, 4), (5, 8)]),
            (None, "x", [(0, 3)]),
        ]
    )


def test_tie_breaking_is_independent_of_sharding(spark):
    documents = make_corpus(
        spark,
        [(1, "a b c x"), (1, "a b c y"), *((None, f"d e f {n}") for n in range(9))],
    )
    large_shard_rows, small_shard_rows = (
        collect_sorted(remove_repeated_windows(documents, 3, shard_bytes))
        for shard_bytes in (10**6, 50)
    )
    assert large_shard_rows == small_shard_rows
    assert sum(row[3] for row in large_shard_rows) == 3 * 9


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, documents):
    assert collect_sorted(remove_repeated_windows(make_corpus(spark, documents))) == [
        (i, "", 0, 0, []) for i, _ in documents
    ]


def test_query_digests(spark, sample_dir, sample_documents):
    expected = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest())
        for row in brute_force_dedup(sample_documents, 20)
    ]
    assert collect_sorted(queries.substring_dedup(spark, sample_dir)) == sort_rows(
        expected
    )
