"""Tests for the class-based language model, using reference counts and synthetic text with known classes."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm import perplexity, queries
from cuadre.llm.words import LOWER_CASE, TokenizedTexts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    random_words,
    collect_sorted,
    with_conflicting_columns,
    split_words,
)


def tokenize(text):
    return [*split_words(text, fold_case=True), None]


def get_word_classes(model, words):
    class_by_hash = dict(collect_sorted(model.counts, "word", "word_class"))
    hashes = TokenizedTexts.of(pa.array(words), LOWER_CASE).hashes().view(np.int64)
    return {None: 0} | {
        word: class_by_hash.get(word_hash, 1) for word, word_hash in zip(words, hashes)
    }


def test_scores_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        " ".join(random_words(rng, 20, 8) + random_words(rng, 20, 300))
        for _ in range(40)
    ]
    train_docs = [
        *enumerate(
            [
                *texts,
                texts[0].upper(),
                " ".join(random_words(rng, 300_000, 20)),
                *EDGE_CASE_TEXTS,
            ]
        ),
        (0, texts[0]),
    ]
    eval_docs = [*train_docs, (None, "unseen wa words"), (0, "we wa")]
    model = perplexity.train(
        make_corpus(spark, train_docs),
        n_classes=3,
        clustered_words=12,
        sweeps=2,
        head_words=40,
    )
    assert 12 < len(model.head) <= 41

    counts = Counter(token for _, text in train_docs for token in tokenize(text))
    word_classes = get_word_classes(
        model, [word for word in counts if word] + ["unseen", "words"]
    )
    class_totals = Counter({1: 0.1})
    bigrams = Counter()
    for token, n in counts.items():
        class_totals[word_classes[token]] += n + 0.1
    for _, text in train_docs:
        sequence = [word_classes[token] for token in tokenize(text)]
        bigrams.update(zip([0, *sequence], sequence))
    context_counts = {
        c: sum(bigrams[c, next_class] for next_class in range(5)) for c in range(5)
    }

    def log_probability(prev_token, token):
        prev_class = word_classes[prev_token]
        token_class = word_classes[token]
        transition = (
            bigrams[prev_class, token_class]
            + 5 * class_totals[token_class] / class_totals.total()
        ) / (context_counts[prev_class] + 5)
        return math.log10(
            transition * (counts[token] + 0.1) / class_totals[token_class]
        )

    expected = [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(map(log_probability, [None, *tokens], tokens)),
        )
        for tokens in (tokenize(text) for _, text in eval_docs)
    ]
    result = perplexity.score(
        with_conflicting_columns(make_corpus(spark, eval_docs)), model
    )
    np.testing.assert_allclose(
        sorted(collect_sorted(result, "n_tokens", "n_known", "score")),
        sorted(expected),
        rtol=1e-8,
    )


def test_move_gain_equals_log_likelihood_change():
    rng = np.random.default_rng(2)
    text = rng.integers(0, 9, 500)
    classes = rng.integers(0, 4, 9)
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(text, 1), text), 1)

    def count_transitions(word, target):
        membership = np.eye(4)[np.where(np.arange(9) == word, target, classes)]
        return membership.T @ bigrams @ membership

    for word, current_class in enumerate(classes):
        outgoing = bigrams[word] @ np.eye(4)[classes]
        incoming = bigrams[:, word] @ np.eye(4)[classes]
        gains = perplexity.compute_move_gains(
            count_transitions(word, current_class),
            current_class,
            outgoing,
            incoming,
            bigrams[word, word],
        )
        likelihoods = np.array(
            [
                perplexity.log_likelihood(count_transitions(word, target))
                for target in range(4)
            ]
        )
        np.testing.assert_allclose(
            gains - gains[current_class],
            likelihoods - likelihoods[current_class],
            atol=1e-8,
        )
        neighbor_counts = (
            bigrams @ np.eye(4)[classes],
            bigrams.T @ np.eye(4)[classes],
            bigrams.diagonal(),
        )
        np.testing.assert_allclose(
            perplexity.compute_sparse_move_gains(
                count_transitions(word, current_class), classes, *neighbor_counts
            )[word],
            gains,
        )


def test_recovers_true_classes_and_penalizes_reversed_text(spark):
    rng = random.Random(3)
    word_groups = [[f"{stem}{n}" for n in range(12)] for stem in ("the", "cat", "runs")]
    sentences = [[rng.choice(group) for group in word_groups * 5] for _ in range(300)]
    model = perplexity.train(
        make_corpus(spark, enumerate(map(" ".join, sentences[1:]))), n_classes=4
    )
    learned_classes = [
        {get_word_classes(model, group)[word] for word in group}
        for group in word_groups
    ]
    assert sum(map(len, learned_classes)) == len(set().union(*learned_classes))
    held_out = make_corpus(
        spark, [(1, " ".join(sentences[0])), (2, " ".join(reversed(sentences[0])))]
    )
    (_, natural_perplexity), (_, reversed_perplexity) = collect_sorted(
        perplexity.score(held_out, model), "doc_id", "perplexity"
    )
    assert natural_perplexity < 14 and reversed_perplexity > 100


def test_rare_words_cluster_with_frequent_words_in_same_context(spark):
    texts = ["the cat will run"] * 200 + [
        f"the cat{n % 60} will run{n % 59}" for n in range(300)
    ]
    model = perplexity.train(
        make_corpus(spark, enumerate(texts)),
        n_classes=4,
        clustered_words=4,
        sweeps=0,
        head_words=10,
    )
    held_out = make_corpus(
        spark, [(1, "the cat1 will run2"), (2, "the run2 will cat1")]
    )
    (_, natural_score), (_, swapped_score) = collect_sorted(
        perplexity.score(held_out, model), "doc_id", "score"
    )
    assert natural_score > swapped_score + 2


def test_full_sweeps_also_reassign_frequent_words(spark):
    # Initialization assigns "the", "cat", "runs" and then "dog" to the three classes round-robin, by frequency.
    texts = ["the cat runs"] * 200 + ["the cat"] * 90 + ["the dog runs"] * 40
    model = perplexity.train(
        make_corpus(spark, enumerate(texts)), n_classes=3, sweeps=0
    )
    classes = get_word_classes(model, ["the", "cat", "dog"])
    assert classes["dog"] == classes["cat"] != classes["the"]


def test_empty_training_and_scoring_input(spark):
    model = perplexity.train(make_corpus(spark, []), sweeps=1)
    assert collect_sorted(
        perplexity.score(make_corpus(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0.0, 0.0, 1.0)]
    assert collect_sorted(perplexity.score(make_corpus(spark, []), model)) == []


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir, sample_documents
):
    held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in sample_documents
    }
    counts = Counter(
        token
        for doc_id, text in sample_documents
        if not held_out[doc_id]
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = {
        row.doc_id: row
        for row in queries.class_model_scores(spark, sample_dir).collect()
    }
    for doc_id, text in sample_documents:
        tokens, row = tokenize(text), result[doc_id]
        assert row[1:5] == (
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
    assert (
        sum(row.score - row.base_score for row in result.values() if row.held_out) > 0
    )
