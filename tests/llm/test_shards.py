"""Tests that messages reach their bucket over any number of hops, and that their count is roughly linear in the shard count."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from cuadre.llm import perplexity, shards
from cuadre.llm.substrings import remove_repeated_windows
from tests.llm.support import make_corpus, sort_rows, random_words, collect_sorted
from tests.llm.test_substrings import brute_force_dedup


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(1)
    return [(doc_id, " ".join(random_words(rng, 40, 9))) for doc_id in range(60)]


@pytest.mark.parametrize(
    ("count", "fan_outs"), [(200, [200]), (10_000, [100] * 2), (1_000_000, [100] * 3)]
)
def test_fan_out_is_bounded_when_shard_targets_every_bucket(count, fan_outs):
    buckets = np.arange(count, dtype=np.int32)
    message_counts = []
    for hop in shards.plan_hops("shard", "bucket", count):
        nodes = hop.send(
            pa.table({"shard": np.full_like(buckets, 123), "bucket": buckets})
        )["node"].to_pylist()
        message_counts.append(len(nodes))
        target_buckets = buckets.tolist()
        buckets = buckets[-hop.span :]
    assert message_counts == fan_outs and nodes == target_buckets


def test_finds_duplicates_over_three_hops(spark, documents, monkeypatch):
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    df = make_corpus(spark, documents)
    assert (
        len(shards.plan_hops("shard", "bucket", shards.Shards.of(df, 400).count)) == 3
    )
    result = remove_repeated_windows(df, width=4, shard_bytes=400)
    assert collect_sorted(
        result, "doc_id", "n_words", "n_removed", "text"
    ) == sort_rows(brute_force_dedup(documents, 4))


def test_class_model_scores_match_for_one_and_two_hops(spark, documents, monkeypatch):
    df = make_corpus(spark, documents)
    small_shards = shards.Shards.of(df, 1200)
    monkeypatch.setattr(shards.Shards, "of", lambda _: small_shards)

    def train_and_score():
        return dict(
            collect_sorted(
                perplexity.score(df, perplexity.train(df, n_classes=3)),
                "doc_id",
                "score",
            )
        )

    single_hop_scores = train_and_score()
    monkeypatch.setattr(shards, "FAN_OUT", 3)
    assert len(
        shards.plan_hops("shard", "bucket", small_shards.count)
    ) == 2 and train_and_score() == pytest.approx(single_hop_scores)
