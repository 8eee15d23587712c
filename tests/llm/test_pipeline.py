"""End-to-end tests for the corpus pipeline and edge-case tests for each stage. All texts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cuadre.llm import jaccard, lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
)

RNG = random.Random(1)
ITEM = " ".join(random_words(RNG, 20))
ESSAY = " ".join(random_words(RNG, 200))
BOILERPLATE = "\n".join(" ".join(random_words(RNG, 8)) for _ in range(20))


def make_unique_text():
    return " ".join(random_words(RNG, 100))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        1: make_unique_text(),
        2: "too short",
        3: f"{make_unique_text()}\n{BOILERPLATE}",
        4: f"{make_unique_text()}\n{BOILERPLATE}",
        5: ESSAY,
        6: f"{ESSAY} and more",
        7: f"{make_unique_text()} {ITEM}",
        8: None,
    }
    documents = make_corpus(spark, [*texts.items(), (1, texts[1]), (9, texts[3])])
    documents.withColumn("n_chars", F.length("text").cast("long")).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_corpus(spark, [(1, ITEM)]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(str(corpus_dir / "benchmark.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder).sort("doc_id").collect()
    assert [row.doc_id for row in result] == [1, 3, 4, 5]
    assert all(row.round_trips and row.n_tokens == len(row.ids) > 100 for row in result)
    assert result[2].n_chars < result[1].n_chars - len(BOILERPLATE) / 2


def test_drops_near_duplicate_after_line_dedup_removes_shared_lines(spark, tmp_path):
    rng = random.Random(2)
    original = [" ".join(random_words(rng, 60)) for _ in range(12)]
    edited = [f"{line} edited" if i < 6 else line for i, line in enumerate(original)]
    partial_overlap = [
        *original[:3],
        *(" ".join(random_words(rng, 60)) for _ in range(9)),
    ]
    texts = ["\n".join(parts) for parts in (original, edited, partial_overlap)]
    make_corpus(spark, enumerate(texts, 1)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    deduped_rows = collect_sorted(
        corpus_pipeline.line_dedup(
            spark, make_corpus(spark, enumerate(texts, 1)), str(tmp_path)
        )
    )
    assert deduped_rows == [
        (1, texts[0]),
        (2, "\n".join(edited[:6])),
        (3, "\n".join(partial_overlap[3:])),
    ]
    assert collect_sorted(
        corpus_pipeline.near_duplicates(
            spark, make_corpus(spark, deduped_rows), str(tmp_path)
        )
    ) == [deduped_rows[0], deduped_rows[2]]


def test_returns_original_text_when_only_change_is_removed_lines(spark):
    original_rows = [
        (1, "a\nb"),
        (2, "a\nb"),
        (2, "a\nb"),
        (3, "a\nb"),
        (4, "a\nb"),
        (5, "a\nb"),
        (6, None),
        (None, "a\nb"),
    ]
    current_rows = [
        (1, "a\nb"),
        (2, "b"),
        (2, "b"),
        (3, "other"),
        (4, "a"),
        (4, "b"),
        (6, None),
        (7, "a"),
        (None, "a"),
    ]
    result = lines.get_original_texts(
        *(
            with_conflicting_columns(make_corpus(spark, rows))
            for rows in (current_rows, original_rows)
        )
    )
    assert collect_sorted(result) == [(2, "a\nb")]


def test_original_texts_add_matches_without_dropping_their_own_document(spark):
    rng = random.Random(3)
    essays = [" ".join(random_words(rng, 200)) for _ in range(12)]
    trimmed = list(enumerate(essays[:8]))
    current_text_match = (20, f"{essays[0]} too")
    original_text_match = (21, essays[8])
    null_id_row = (None, essays[9])
    original_rows = [
        *((doc_id, f"{text} footer") for doc_id, text in trimmed),
        (20, essays[10]),
        (21, f"{essays[1]} too"),
    ]
    documents = make_corpus(
        spark,
        [*trimmed, trimmed[0], current_text_match, original_text_match, null_id_row],
    )
    deduped_df = jaccard.drop_near_duplicates(
        documents, former=make_corpus(spark, [*original_rows, trimmed[2]])
    )
    assert collect_sorted(deduped_df) == sort_rows([*trimmed, null_id_row])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    long_text = " ".join(random_words(RNG, 100_000))
    valid_rows = [(None, ESSAY), (10, long_text), (10, long_text)]
    documents = with_conflicting_columns(
        make_corpus(spark, [*enumerate(EDGE_CASE_TEXTS), *valid_rows])
    )
    result = stage(spark, documents, folder)
    expected_by_stage = {
        "quality_rules": valid_rows,
        "near_duplicates": [*enumerate(EDGE_CASE_TEXTS), *valid_rows[:2]],
    }
    expected = expected_by_stage.get(name, [*enumerate(EDGE_CASE_TEXTS), *valid_rows])
    assert collect_sorted(result, "doc_id", "row") == sort_rows(
        (doc_id, "row") for doc_id, _ in expected
    )
    assert name == "tokenize" or result.dtypes == documents.dtypes
    assert stage(spark, documents.limit(0), folder).collect() == []
