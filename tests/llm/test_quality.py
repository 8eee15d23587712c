"""Tests for quality metrics against a Python reference, individual filter rules and rule ordering."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from cuadre.llm import quality, queries
from cuadre.llm.quality import Rule, RuleProfile
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    sort_rows,
    random_words,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def normalize_words(text):
    return [word.rstrip(".,;:!?").lower() for word in split_words(text)]


def brute_force_learned_words(documents, labels):
    examples = {
        (bool(labels[doc_id]), text or "")
        for doc_id, text in documents
        if doc_id in labels
    }
    class_counts = Counter(toxic for toxic, _ in examples)
    doc_freq = Counter(
        (toxic, word) for toxic, text in examples for word in set(normalize_words(text))
    )
    min_ratio = max(3, 20 * class_counts[True] / class_counts[False])
    return {
        word
        for _, word in doc_freq
        if doc_freq[True, word] / (doc_freq[False, word] + 1) >= min_ratio
    }


def is_kept(text, learned_words):
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = (
        compute_quality_metrics(text)
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]

    def matching_line_fraction(pattern):
        return sum(bool(re.search(pattern, line, re.ASCII)) for line in lines) / len(
            lines
        )

    def is_toxic(blocklist, min_hits):
        return sum(word in blocklist for word in normalize_words(text)) >= max(
            min_hits, 0.005 * n_words
        )

    return (
        n_words >= max(50, 2 * n_repeat_words, 10 * n_symbols)
        and 3 * n_words <= word_chars <= 10 * n_words
        and 2 * n_dup_lines <= len(lines)
        and 5 * sum(not any(map(str.isalpha, word)) for word in split_words(text))
        <= n_words
        and matching_line_fraction(r"^\s*[-*•]\s") <= 0.9
        and matching_line_fraction(r"(\.{3}|…)\s*$") <= 0.3
        and "lorem ipsum" not in text.lower()
        and not (is_toxic(quality.TOXIC_WORDS, 2) or is_toxic(learned_words, 3))
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    parts = ["a", "B", "#", "😀", " ", " ", "\n", "\r\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(90))) for _ in range(200)]
    documents = list(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "a a a",
                "a a a a",
                " ".join(random_words(rng, 100_000, 50)),
            ]
        )
    )
    result = quality.with_measures(
        with_conflicting_columns(make_corpus(spark, documents))
    )
    assert collect_sorted(result, "doc_id", "measures.*") == sort_rows(
        (i, *compute_quality_metrics(text)) for i, text in documents
    )


def test_each_rule_rejects_text_that_violates_it(spark):
    words = random_words(random.Random(2), 100)
    valid_text = " ".join(words)
    # One synthetic low-quality text per rule.
    invalid_texts = {
        "too_short": " ".join(words[:49]),
        "repeated_phrases": " ".join(words[:30] * 2),
        "word_length": " ".join(word * 4 for word in words),
        "symbols": "# ".join(words),
        "repeated_lines": valid_text + "\nmenu" * 4,
        "few_letters": " ".join(f"{word} {1000 + n}" for n, word in enumerate(words)),
        "bullet_lines": f"- {valid_text}",
        "cut_off_lines": f"{valid_text}...",
        "placeholder": f"{valid_text} Lorem ipsum",
        "insults": f"{valid_text} you Idiot, you moron!",
    }
    assert invalid_texts.keys() == {rule.name for rule in quality.RULES}
    expected = [
        *invalid_texts.items(),
        (None, valid_text),
        (None, f"{valid_text} a clown"),
        *(("too_short", text) for text in EDGE_CASE_TEXTS),
    ]
    documents = make_corpus(spark, [(None, text) for _, text in expected])
    assert collect_sorted(
        quality.flag_low_quality(documents), "rejected_by", "text"
    ) == sort_rows(expected)


def test_filter_is_independent_of_sample_size_and_preserves_valid_rows(spark):
    valid_text = " ".join(random_words(random.Random(3), 50_000, 10**6))
    documents = with_conflicting_columns(
        make_corpus(
            spark,
            [
                (1, valid_text),
                (1, valid_text),
                (None, valid_text),
                (2, "short"),
                (3, None),
            ],
        )
    )
    for sample_rows in (0, 100):
        filtered_df = quality.drop_low_quality(documents, sample_rows=sample_rows)
        assert filtered_df.schema == documents.schema
        assert collect_sorted(filtered_df, "doc_id", "words") == [
            (1, "words"),
            (1, "words"),
            (None, "words"),
        ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    cheap, redundant, expensive, no_op = (
        Rule(name, "false") for name in ("cheap", "twin", "dear", "idle")
    )
    outcomes = {
        frozenset({cheap, redundant, expensive}): 50,
        frozenset({expensive}): 30,
        frozenset(): 20,
    }
    assert RuleProfile(
        {expensive: 100, redundant: 10, no_op: 5, cheap: 10}, outcomes
    ).order() == [cheap, expensive, no_op, redundant]


def test_expensive_rule_is_ordered_last_and_short_circuited(spark):
    raise_if_evaluated = "IF(doc_id < 0, raise_error('reached'), true)"
    expensive = Rule(
        "dear", f"length(sha2(repeat(text, 50000), 256)) > 0 AND {raise_if_evaluated}"
    )
    cheap = Rule("cheap", "size(words) < 50")
    profile = quality.profile_rules(
        make_corpus(spark, [(n, "short text") for n in range(200)]), [expensive, cheap]
    )
    assert profile.order() == [cheap, expensive] and profile.outcomes == {
        frozenset({cheap, expensive}): 200
    }
    flagged_df = quality.flag_low_quality(
        make_corpus(spark, [(-1, "short text")]), [expensive, cheap], sample_rows=0
    )
    assert collect_sorted(flagged_df, "rejected_by") == [("cheap",)]


def test_learns_toxic_words_from_distinct_labelled_texts(spark):
    rng = random.Random(4)
    # Synthetic toxic words. The last one appears only in duplicates of a single text.
    toxic = [
        f"the {' '.join(random_words(rng, 30))} Grobnik! zharp, zharp" for _ in range(3)
    ] + ["the grobnik flurn"] * 5
    clean = [
        f"the {' '.join(random_words(rng, 30))}" for _ in range(60)
    ] + EDGE_CASE_TEXTS
    documents = with_conflicting_columns(
        make_corpus(spark, [*enumerate(toxic + clean), (None, "zharp"), (-1, "zharp")])
    )
    label_rows = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))] + [
        (0, 0),
        (None, 0),
        (-1, None),
        (999, 1),
    ]
    labels = with_conflicting_columns(
        spark.createDataFrame(label_rows, "doc_id long, toxic int")
    )
    assert quality.learn_toxic_words(documents, labels) == ["grobnik", "zharp"]
    assert quality.learn_toxic_words(documents, labels, labelled_rows=1) == []
    assert quality.learn_toxic_words(documents, labels.where("toxic = 1")) == []
    assert quality.learn_toxic_words(documents.limit(0), labels.limit(0)) == []
    assert (
        quality.drop_low_quality(
            documents, [quality.word_list_rule("no_words", [])]
        ).count()
        == documents.count()
    )


def test_learns_toxic_words_without_count_or_length_limit(spark):
    # Synthetic toxic words.
    toxic_words = ["q", "z" * 300, *(f"grob{n}" for n in range(3000))]
    documents = make_corpus(
        spark,
        enumerate(
            [
                *(" ".join([*toxic_words, "." * n]) for n in range(3)),
                *map(str, range(30)),
            ]
        ),
    )
    learned_words = quality.learn_toxic_words(
        documents, documents.selectExpr("doc_id", "doc_id < 3 AS toxic")
    )
    assert learned_words == sorted(toxic_words)
    held_out = make_corpus(spark, [(1, f"Q grob999 {'z' * 300}!"), (2, "q grob9999 z")])
    assert collect_sorted(
        quality.drop_low_quality(
            held_out, [quality.word_list_rule("learned", learned_words, 3)]
        ),
        "doc_id",
    ) == [(2,)]


def test_filter_results_match_python_reference(spark, samples):
    tables = (
        pq.read_table(samples / "sf0.1" / f"{name}.parquet").to_pydict()
        for name in ("documents", "labels")
    )
    documents, labels = (
        list(zip(table["doc_id"], table[name]))
        for table, name in zip(tables, ("text", "toxic"))
    )
    learned_words = brute_force_learned_words(documents, dict(labels))
    expected = sort_rows(
        (doc_id, is_kept(text, learned_words)) for doc_id, text in documents
    )
    assert (
        learned_words
        and collect_sorted(
            queries.quality_rules(spark, str(samples / "sf0.1")), "doc_id", "kept"
        )
        == expected
    )


def test_learned_words_flag_held_out_non_english_toxic_text(spark, samples):
    documents, labels = (
        queries.table(spark, str(samples / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rule = quality.word_list_rule(
        "learned",
        quality.learn_toxic_words(documents, labels.where("doc_id % 4 > 0")),
        3,
    )
    held_out = documents.join(labels.where("doc_id % 4 = 0 AND quality = 1"), "doc_id")
    flagged_df = quality.flag_low_quality(
        held_out.where("toxic = 0 OR lang <> 'en'"), [rule]
    )
    predictions_df = flagged_df.selectExpr("toxic", "nvl2(rejected_by, 1, 0) AS hit")
    rejection_rates = dict(predictions_df.groupBy("toxic").avg("hit").collect())
    assert rejection_rates[1] > 0.75 and rejection_rates[0] < 0.002


def test_empty_input_and_empty_rule_list(spark):
    assert collect_sorted(quality.flag_low_quality(make_corpus(spark, []))) == []
    assert collect_sorted(
        quality.drop_low_quality(make_corpus(spark, [(1, None)]), [])
    ) == [(1, None)]


def test_query_uses_no_python_udfs_and_matches_reference(
    spark, sample_dir, sample_documents
):
    result = queries.quality_rules(spark, sample_dir)
    expected_metrics = [
        (doc_id, *compute_quality_metrics(text)) for doc_id, text in sample_documents
    ]
    assert collect_sorted(result.drop("kept")) == sort_rows(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics
    )
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )


def test_filter_results_match_labels(spark, samples):
    data_dir = str(samples / "sf0.01")
    labels = queries.table(spark, data_dir, "labels").join(
        queries.table(spark, data_dir, "documents"), "doc_id"
    )
    for row in queries.quality_rules(spark, data_dir).join(labels, "doc_id").collect():
        # The built-in blocklist is English, and this sample has too few labels to learn toxic words in other languages.
        should_reject = (
            row.base_failed or row.quality == 0 or (row.toxic == 1 and row.lang == "en")
        )
        assert row.kept != should_reject
