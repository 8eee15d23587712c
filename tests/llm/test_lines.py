"""Tests for content-defined chunking and line deduplication against a brute-force reference."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from cuadre.llm import lines as line_dedup
from cuadre.llm import queries
from cuadre.llm.lines import (
    chunk_line_hashes,
    drop_repeated_chunks,
    remove_repeated_chunks,
    find_duplicate_spans,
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
from tests.support import settings


def random_lines(rng, n_lines):
    return [" ".join(random_words(rng, 6)) for _ in range(n_lines)]


def collect_chunks(spark, documents, min_lines=2):
    chunks_expr = chunk_line_hashes(
        r"transform(split(text, '\n'), line -> xxhash64(line))", min_lines, window=2
    )
    rows = (
        make_corpus(spark, documents)
        .selectExpr("doc_id", r"split(text, '\n')", chunks_expr)
        .collect()
    )
    return {
        doc_id: ["\n".join(lines[start : start + n]) for start, n in spans]
        for doc_id, lines, spans in rows
    }


def remove_repeated_passages(documents, min_lines=2, min_chars=32):
    """Remove repeated passages without chunking, by extending each pair of equal lines to a maximal match."""
    occurrences, results = defaultdict(list), {}
    for doc_id, text in sorted(documents):
        lines, removed = text.split("\n"), set()
        for i, line in enumerate(lines):
            for other_lines, j in occurrences[line]:
                if i and j and lines[i - 1] == other_lines[j - 1]:
                    continue
                n = 1
                while (
                    i + n < len(lines)
                    and j + n < len(other_lines)
                    and lines[i + n] == other_lines[j + n]
                ):
                    n += 1
                if (
                    n >= min_lines
                    and len("".join(split_words(" ".join(lines[i : i + n]))))
                    >= min_chars
                ):
                    removed.update(range(i, i + n))
            occurrences[line].append((lines, i))
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return results


def brute_force_dedup(spark, documents):
    seen = set()
    results = []
    texts = remove_repeated_passages(documents)
    for doc_id, chunks in sorted(collect_chunks(spark, documents).items()):
        n_duplicates = 0
        for chunk in chunks:
            n_duplicates += (
                chunk in seen
                and "\n" in chunk
                and len("".join(split_words(chunk))) >= 32
            )
            seen.add(chunk)
        results.append((doc_id, texts[doc_id], n_duplicates))
    return sort_rows(results)


@pytest.mark.parametrize("min_lines", [2, 4])
def test_chunks_cover_text_and_are_shift_resistant(spark, min_lines):
    rng = random.Random(min_lines)
    passage = random_lines(rng, 300)
    texts = {shift: "\n".join(random_lines(rng, shift) + passage) for shift in range(8)}
    chunks = collect_chunks(spark, texts.items(), min_lines)
    assert len(chunks[0]) > 300 / (3 * min_lines)
    for shift, text in texts.items():
        assert "\n".join(chunks[shift]) == text
        assert min(chunk.count("\n") + 1 for chunk in chunks[shift]) >= min_lines
        assert len(set(chunks[0]) - set(chunks[shift])) <= 2


def test_matches_brute_force(spark):
    rng = random.Random(1)
    passages = [random_lines(rng, n) for n in (1, 2, 5, 12, 30)] + [
        ["", " ", ""],
        ["ok"] * 9,
    ]
    texts = [
        "\n".join(
            x for _ in range(3) for x in rng.choice(passages) + random_lines(rng, n % 3)
        )
        for n in range(80)
    ]
    documents = list(
        zip(
            rng.sample(range(1000), 82),
            [*texts, texts[0], "\n".join(random_lines(rng, 20_000) * 2)],
        )
    )
    result = remove_repeated_chunks(make_corpus(spark, documents))
    assert collect_sorted(
        result, "doc_id", "text", "n_removed_chunks"
    ) == brute_force_dedup(spark, documents)


def test_embedded_duplicate_passage_is_fully_removed(spark):
    rng = random.Random(2)
    documents = []
    expected = []
    for n_lines in [*range(2, 9)] * 3:
        passage = random_lines(rng, n_lines)
        before = random_lines(rng, 4)
        after = random_lines(rng, 4)
        original = "\n".join(random_lines(rng, 3) + passage + random_lines(rng, 3))
        documents += [original, "\n".join(before + passage + after)]
        expected += [(original, 0), ("\n".join(before + after), n_lines)]
    result = remove_repeated_chunks(make_corpus(spark, enumerate(documents)))
    assert collect_sorted(result, "text", "n_removed_lines") == sort_rows(expected)
    excerpt = "\n".join(documents[2].split("\n")[3:6])
    assert collect_sorted(
        drop_repeated_chunks(make_corpus(spark, enumerate([documents[2], excerpt]))),
        "doc_id",
    ) == [(0,)]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(2, 32), (3, 8), (4, 0)])
def test_short_and_blank_lines_match_brute_force(spark, min_lines, min_chars):
    rng = random.Random(3)
    line_pool = ["", "", "", " ", "a", "é b", "x" * 12, "y" * 20, "z" * 40]
    documents = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randrange(1, 40))))
        for i in range(100)
    ]
    result = remove_repeated_chunks(
        make_corpus(spark, documents), min_lines, min_chars=min_chars
    )
    assert dict(collect_sorted(result, "doc_id", "text")) == remove_repeated_passages(
        documents, min_lines, min_chars
    )


def test_removes_only_duplicated_part_of_long_blank_run(spark):
    texts = ["a" + "\n" * 30_000 + "z" * 40, "b" + "\n" * 30_005 + "z" * 40]
    result = remove_repeated_chunks(make_corpus(spark, enumerate(texts)))
    assert collect_sorted(result, "doc_id", "text") == [
        (0, texts[0]),
        (1, "b" + "\n" * 5),
    ]


def test_edge_case_rows_and_extra_columns(spark):
    footer = "Made-up footer, first line of it\nMade-up footer, second line of it"
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, footer),
        (10, footer),
        (10, "shares an id"),
        (12, footer.upper()),
    ]
    documents = with_conflicting_columns(
        make_corpus(spark, [*unchanged, (11, footer), (None, footer)])
    )
    result = remove_repeated_chunks(documents.withColumn("n_lines", documents["text"]))
    assert result.columns == [
        *documents.columns,
        "n_lines",
        "n_removed_lines",
        "n_removed_chunks",
    ]
    assert collect_sorted(
        result, "doc_id", "text", "n_lines", "n_removed_lines", "kept"
    ) == sort_rows(
        [
            (i, text, text.count("\n") + 1 if text else 0, 0, "kept")
            for i, text in unchanged
        ]
        + [(11, "", 2, 2, "kept"), (None, "", 2, 2, "kept")]
    )
    deduped_df = drop_repeated_chunks(documents)
    assert deduped_df.columns == documents.columns and collect_sorted(
        deduped_df, "doc_id", "text"
    ) == sort_rows(unchanged)


def test_texts_are_shuffled_once(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = drop_repeated_chunks(queries.table(spark, sample_dir, "documents"))
        result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    # One shuffle each for the texts, the other columns and the first occurrences, and two for the narrow duplicate spans.
    assert (
        plan.count("- Exchange hashpartitioning(key") == 5
        and "hashpartitioning(cast" not in plan
    )
    assert plan.count("FileScan parquet [doc_id") == 2 and "ReusedExchange" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_exact_pass_checks_only_duplicate_chunk_boundaries(spark):
    text = "\n".join(random_lines(random.Random(4), 200))
    [duplicate] = (
        find_duplicate_spans(
            make_corpus(spark, [(1, text), (2, text), (3, "its\nown")])
        )
        .filter("key.doc_id > 1")
        .collect()
    )
    assert sum(chunk.n_lines for chunk in duplicate.chunks) == 200
    assert [(run.line, run.n_lines) for run in duplicate.runs] == [
        (chunk.line - 1, 2) for chunk in duplicate.chunks[1:]
    ]


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    original_outline = line_dedup._outline
    monkeypatch.setattr(
        line_dedup,
        "_outline",
        lambda *args: original_outline(*args).replace("xxhash64(line)", "0L"),
    )
    text_a, text_b = (
        "\n".join(random_lines(random.Random(seed), 9)) for seed in (5, 6)
    )
    result = remove_repeated_chunks(
        make_corpus(spark, enumerate([text_a, text_b, text_b]))
    )
    assert collect_sorted(result, "doc_id", "text") == [
        (0, text_a),
        (1, text_b),
        (2, ""),
    ]


def test_empty_input(spark):
    assert collect_sorted(remove_repeated_chunks(make_corpus(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    result = collect_sorted(
        queries.line_dedup(spark, sample_dir), "doc_id", "text", "n_removed_chunks"
    )
    assert any(n_removed for _, _, n_removed in result) and result == brute_force_dedup(
        spark, sample_documents
    )


def test_deduplicates_invalid_utf8_and_drops_short_remainders(spark):
    # Deliberately invalid UTF-8.
    passage = b"\xff one line that is long enough to count\nand another one \xc3\n"
    texts = [
        passage,
        passage + b"a b c",
        passage + b"two " + b"w" * 40,
        passage + b"three " * 3,
        b"x",
    ]
    binary_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text binary"
    )
    deduped_df = drop_repeated_chunks(
        binary_df.selectExpr("doc_id", "string(text) AS text"),
        min_words=3,
        min_share=0.2,
    )
    assert collect_sorted(deduped_df) == [
        (0, passage.decode(errors="replace")),
        (3, "three " * 3),
        (4, "x"),
    ]
