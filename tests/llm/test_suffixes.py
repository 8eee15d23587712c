"""Removal of repeated byte strings against counting every window. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.compute as pc
import pytest

from cuadre.llm import queries, suffixes
from cuadre.llm.suffixes import (
    build_lcp_array,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)


def brute_force_dedup(documents, length):
    encoded = [
        text if isinstance(text, bytes) else (text or "").encode()
        for _, text in documents
    ]
    seen = Counter(
        data[at : at + length]
        for data in encoded
        for at in range(len(data) - length + 1)
    )
    rows = []
    for (doc_id, _), data in zip(documents, encoded):
        removed = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if seen[data[at : at + length]] > 1:
                removed[at : at + length] = b"\1" * length
        runs = [
            list(places)
            for gone, places in groupby(range(len(data)), removed.__getitem__)
            if gone
        ]
        kept = bytes(byte for byte, gone in zip(data, removed) if not gone)
        rows.append(
            (
                doc_id,
                len(data),
                sum(removed),
                [(run[0], run[-1] + 1) for run in runs],
                kept,
            )
        )
    return sort_rows(rows)


def run_dedup(documents, *settings):
    rows = remove_repeated_bytes(documents, *settings).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, list(map(tuple, r.spans)), bytes(r.kept))
        for r in rows
    )


@pytest.mark.parametrize(
    "alphabet", [b"a", b"ab", b"\x00\x01\xfe\xff", bytes(range(256))], ids=len
)
def test_common_prefixes_equal_those_of_neighbouring_rows(alphabet):
    rng = random.Random(len(alphabet))
    for size, limit in [(1, 3), (2, 1), (7, 20), (60, 4), (200, 9), (200, 70)]:
        data = bytes(rng.choices(alphabet, k=size))
        data += data[size // 3 :]
        text = np.frombuffer(data, np.uint8)
        order = build_suffix_array(text, limit)
        rows = [(data * (limit + 1))[at : at + limit] for at in order]
        assert rows == sorted(rows)
        expected = [
            0,
            *(len(os.path.commonprefix(pair)) for pair in zip(rows, rows[1:])),
        ]
        assert build_lcp_array(text[order - 1], limit).tolist() == expected


def test_a_text_too_long_for_packed_keys_is_sorted_too():
    text = np.random.default_rng(0).integers(0, 4, 2**21 + 5).astype(np.uint8)
    heads = np.ndarray(len(text), ">u8", np.resize(text, len(text) + 7), strides=1)[
        build_suffix_array(text, 8)
    ]
    assert (heads[1:] >= heads[:-1]).all()


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(400, 2**17), (400, 1500), (23, 100), (1, 100)]
)
def test_matches_brute_force(spark, length, group_bytes):
    rng = random.Random(length)

    def text(n_words):
        return " ".join(random_words(rng, n_words))

    passage = text(150) + " é😀"
    whole = text(300)
    phrase = text(9)
    texts = [
        *(
            text(rng.randrange(60))
            + passage[rng.randrange(400) :]
            + text(rng.randrange(60))
            for _ in range(40)
        ),
        *(
            whole[:at] + "ñ" + whole[at + 1 :]
            for at in rng.sample(range(len(whole)), 6)
        ),
        *(text(rng.randrange(200)) for _ in range(30)),
        *(
            whole,
            whole,
            phrase * 30,
            "ab" * 201,
            "c" * 400,
            "d" * 401,
            text(90).join(["", "|", ""]),
            *EDGE_CASE_TEXTS,
        ),
    ]
    documents = list(enumerate(texts))
    assert run_dedup(
        make_corpus(spark, documents), length, group_bytes
    ) == brute_force_dedup(documents, length)


def test_the_length_itself_counts_and_no_match_crosses_texts(spark):
    rng = random.Random(2)
    exact, short, split = (
        "".join(rng.choices("abcdefgh", k=size)) for size in (400, 399, 800)
    )
    texts = [
        f"1{exact}2",
        f"3{exact}4",
        f"5{short}6",
        f"7{short}8",
        split[:400],
        split[400:],
        split[200:600],
    ]
    result = remove_repeated_bytes(make_corpus(spark, enumerate(texts)).coalesce(1))
    assert collect_sorted(result, "doc_id", "text") == list(
        enumerate(["12", "34", *texts[2:]])
    )


def test_a_passage_in_every_text_is_split_into_bounded_groups(spark, monkeypatch):
    rng, blocks = random.Random(3), suffixes._blocks

    def bounded_blocks(batches):
        for block in blocks(batches):
            loads = Counter()
            for anchor, size in zip(
                block["team"].to_pylist(), pc.binary_length(block["text"]).to_pylist()
            ):
                loads[anchor] += size
            if max(loads.values()) > 5000:
                raise OverflowError("One anchor sent a task too many bytes.")
            yield block

    # The wrapper has to travel to the tasks with the operator's own code.
    bounded_blocks.__module__ = suffixes.__name__
    monkeypatch.setattr(suffixes, "_blocks", bounded_blocks)
    monkeypatch.setattr(suffixes, "_BLOCK_BYTES", 3000)
    passage = random_words(rng, 90)
    documents = list(
        enumerate(
            " ".join(random_words(rng, 40) + passage + random_words(rng, 40))
            for _ in range(600)
        )
    )
    assert run_dedup(make_corpus(spark, documents), 400, 5000) == brute_force_dedup(
        documents, 400
    )


def test_very_long_texts_count_whole(spark):
    long = " ".join(f"w{n}" for n in range(300_000))
    result = remove_repeated_bytes(
        make_corpus(spark, enumerate([long, f"#{long[-500:]}#", "z" * 1_000_000]))
    )
    assert collect_sorted(result, "doc_id", "text") == [
        (0, long[:-500]),
        (1, "##"),
        (2, ""),
    ]


def test_odd_rows_and_other_columns(spark):
    rows = [
        (None, b"abcdefgh"),
        (None, b"abcdefgh"),
        (1, b"12345678"),
        (1, b"12345678"),
        (1, b"on its own"),
    ]
    # Deliberately broken UTF-8, and a repeat that ends within a character.
    rows += [(2, b"\xff\xfe\x00\x80\xc3 a"), (3, b"\xff\xfe\x00\x80\xc3 b")]
    rows += [(4, "vwxyzé".encode()), (5, "vwxyzñ".encode())]
    documents = spark.createDataFrame(rows, "doc_id int, text binary").selectExpr(
        "doc_id", "string(text) AS text"
    )
    documents = with_conflicting_columns(documents).selectExpr(
        "*", "1 AS owner", "2 AS copies", "3 AS spans"
    )
    assert run_dedup(documents, 5) == brute_force_dedup(rows, 5)
    assert collect_sorted(
        remove_repeated_bytes(documents, 5).filter("doc_id = 4"), "text"
    ) == [("�",)]


def test_no_rows(spark):
    assert run_dedup(make_corpus(spark, [])) == []


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept in brute_force_dedup(
            sample_documents, 400
        )
    ]
    assert any(row[2] for row in expected) and collect_sorted(
        queries.suffix_dedup(spark, sample_dir)
    ) == sort_rows(expected)
