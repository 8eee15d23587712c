"""Test the license scan's filtered join against a brute-force comparison of every block and template."""

from __future__ import annotations

import random
import re
from fractions import Fraction

import pytest

from cuadre.llm import queries
from cuadre.llm.licenses import PHRASES, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)


def find_license_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return len(words), [
        (i, label)
        for i in range(len(words))
        for p, label in phrases
        if words[i : i + len(p)] == p
    ]


@pytest.mark.parametrize(
    ("threshold", "width"), [(0.5, 1), (0.8, 1), (1.0, 1), (0.8, 2)]
)
def test_join_matches_brute_force(spark, threshold, width):
    def get_shingles(words):
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}

    rng = random.Random(1)
    vocab_size = round(25 ** (1 / width))
    templates = {
        f"label{n}": [" ".join(random_words(rng, rng.randrange(width, 12), vocab_size))]
        for n in range(12)
    }
    texts = [
        [random_words(rng, rng.randrange(1, 30), vocab_size * 6 // 5) for _ in range(4)]
        for _ in range(60)
    ]
    expected = [
        (doc_id, block_index, label, float(containment))
        for doc_id, blocks in enumerate(texts)
        for block_index, block in enumerate(map(get_shingles, blocks))
        for label, (template,) in templates.items()
        if (
            containment := Fraction(
                len((shingles := get_shingles(template.split())) & block), len(shingles)
            )
        )
        >= threshold - 1e-9
    ]
    documents = make_corpus(
        spark, enumerate(".\n".join(map(" ".join, blocks)) for blocks in texts)
    )
    result = scan_licenses(documents, templates, {}, threshold, width).selectExpr(
        "doc_id", "inline(notices)"
    )
    assert len(expected) > 20 and collect_sorted(result) == sort_rows(expected)


def test_notices_match_across_wrapped_lines_but_not_across_blocks(spark):
    wrapped = "# Redistribution and use in source and\n# binary forms, with or without\n# changes, are permitted."
    documents = [
        (1, wrapped),
        (2, "All is well.\nRights matter.\n\nSeats are reserved"),
        (3, "Under CC BY-NC 4.0."),
    ]
    assert collect_sorted(
        scan_licenses(make_corpus(spark, documents)), "doc_id", "labels"
    ) == [
        (1, ["bsd"]),
        (2, []),
        (3, ["cc-by", "cc-by-nc"]),
    ]


def test_ignores_scattered_keywords_and_labels_notices_with_best_match(spark):
    notice = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License"
    # The first two sentences are synthetic.
    expected = {
        "The student trained under a chemist at MIT and later lost a driving license": [],
        "All seats are reserved for the civil rights march": [],
        notice.format("Lesser ")
        + ", all rights reserved": ["all-rights-reserved", "lgpl"],
        notice.format(""): ["gpl"],
    }
    result = scan_licenses(make_corpus(spark, enumerate(expected)))
    assert collect_sorted(result, "doc_id", "labels") == list(
        enumerate(expected.values())
    )


def test_phrase_matching_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(2), 200_000)) + " Apache_License"
    texts = [
        *EDGE_CASE_TEXTS,
        "cc cc BY by",
        "MIT.\n\nLicense mit",
        "MİT license émit license",
        long_text,
    ]
    documents = [
        *enumerate(texts),
        (None, "cc by"),
        (50, "cc by"),
        (50, "cc by"),
        (50, "mit license"),
    ]
    result = scan_licenses(
        with_conflicting_columns(make_corpus(spark, documents))
    ).collect()
    assert sort_rows(
        (row.doc_id, row.n_words, list(map(tuple, row.mentions))) for row in result
    ) == sort_rows((doc_id, *find_license_mentions(text)) for doc_id, text in documents)


def test_empty_input(spark):
    assert collect_sorted(scan_licenses(make_corpus(spark, []))) == []


def test_query_matches_python_reference(spark, sample_dir, sample_documents):
    result = {
        row.doc_id: row for row in queries.license_scan(spark, sample_dir).collect()
    }
    assert len(result) == len(sample_documents)
    for doc_id, text in sample_documents:
        (n_words, mentions), row = find_license_mentions(text), result[doc_id]
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        assert row[1:5] == (
            n_words,
            len(starts),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1
        assert ("all-rights-reserved" in row.labels) == ("All rights reserved" in text)
