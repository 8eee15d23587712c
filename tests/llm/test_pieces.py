"""Tests for encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import hashlib
import os
import random
import struct

import pytest
import sentencepiece
from pyspark.errors import PythonException

from cuadre.llm import pieces, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    collect_sorted,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


def test_edge_cases_long_texts_and_score_ties_match_sentencepiece(
    spark, model, library
):
    rng = random.Random(1)
    parts = [
        "the",
        "in",
        "er",
        "a",
        "ation",
        " ",
        "  ",
        "▁",
        "\n",
        "=",
        "-",
        ".",
        "1",
        "ß",
        "日本",
        "🦜",
        "<s>",
        "﻿",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    # Runs of spaces produce pieces with tied scores, and text without spaces is merged in segments.
    texts += [" " * n + "a" + " " * n for n in range(70)] + [
        "".join(rng.choices(parts[:5], k=20_000)),
        "ab " * 900_000,
    ]
    texts += [f"x{pattern * 100_000}y z" for pattern in ("a", " ", "=-", ".")]
    documents = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "no id"), (1, texts[1])]
    result = pieces.decode(pieces.encode(make_corpus(spark, documents), model), model)
    encoded = [
        (doc_id, library.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in documents
    ]
    assert collect_sorted(result, "doc_id", "ids", "decoded") == sort_rows(
        (i, ids, library.decode(ids)) for i, ids in encoded
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library):
    rng = random.Random(2)
    id_pool = [0, 1, 2, library.piece_to_id("▁")] * 30 + list(range(3, 400))
    id_sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(2000)] + [
        None
    ]
    decoded = pieces.decode(
        spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>"), model
    )
    assert collect_sorted(decoded) == sort_rows(
        (ids, library.decode(ids) if ids else "") for ids in id_sequences
    )


def test_out_of_vocabulary_id_raises(spark, model):
    with pytest.raises(PythonException, match="outside the vocabulary"):
        pieces.decode(spark.sql("SELECT array(5, 32000) AS ids"), model).collect()


def test_invalid_utf8_and_extra_columns(spark, model, library):
    documents = with_conflicting_columns(
        spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text, 'old' AS ids")
    )
    encoded = pieces.encode(documents, model, with_ends=False)
    assert sorted(encoded.columns) == sorted(documents.columns)
    assert collect_sorted(encoded, "ids", "words") == [(library.encode("a�"), "words")]


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_tables_without_text(spark, model, documents):
    result = pieces.decode(pieces.encode(make_corpus(spark, documents), model), model)
    assert collect_sorted(result, "ids", "decoded") == [([1, 2], "")] * len(documents)


def test_query_digests(spark, sample_dir, sample_documents, library):
    expected = []
    for doc_id, text in sample_documents:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_sorted(queries.piece_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )
