"""Test bit-plane k-means clustering against an integer-arithmetic reference. All vectors are synthetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from cuadre.llm import queries
from cuadre.llm.centroids import BitPlanes, cluster
from tests.llm.support import sort_rows, collect_sorted, with_conflicting_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def make_embeddings(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def brute_force_kmeans(rows, k=16, rounds=3, dimensions=64, scale=64):
    vectors = [
        (vec_id, [math.floor(scale * x) for x in embedding])
        for vec_id, embedding in rows
        if embedding
        and len(embedding) == dimensions
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    seeds = sorted(
        vectors, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in seeds[:k]]

    def find_nearest_centroid(vector):
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, c)), cluster_id)
            for cluster_id, c in enumerate(centroids)
        )[::-1]

    for _ in range(rounds):
        assignments = [find_nearest_centroid(vector)[0] for _, vector in vectors]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(vectors, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return (
        sort_rows(
            (vec_id, *find_nearest_centroid(vector)) for vec_id, vector in vectors
        ),
        centroids,
    )


def run_clustering(embeddings, **settings):
    result = cluster(embeddings, **settings)
    return collect_sorted(result.members), [
        row.centroid for row in result.clusters.sort("cluster").collect()
    ]


@pytest.mark.parametrize(("dimensions", "depth"), [(64, 7), (1, 1), (3, 2), (130, 24)])
def test_bit_plane_dot_products_are_exact(dimensions, depth):
    low = -(2 ** (depth - 1))
    high = 2 ** (depth - 1) - 1
    vectors = np.random.default_rng(depth).integers(
        low, high, (40, dimensions), endpoint=True
    )
    vectors[:2] = [[low], [high]]
    codec = BitPlanes(dimensions, depth)
    planes = codec.pack(vectors)
    assert (codec.unpack(planes) == vectors).all()
    assert (codec.dot_products(planes, planes[:9]) == vectors @ vectors[:9].T).all()


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"k": 5, "rounds": 2, "dimensions": 70, "scale": 10**7},
        {"dimensions": 2, "scale": 1},
    ],
    ids=str,
)
def test_matches_brute_force(spark, settings):
    rng = random.Random(1)
    rows = [
        (n, [rng.gauss(n % 3 - 1, 0.8) for _ in range(settings.get("dimensions", 64))])
        for n in range(300)
    ]
    assert run_clustering(
        make_embeddings(spark, rows).repartition(5), **settings
    ) == brute_force_kmeans(rows, **settings)


def test_distances_are_exact_when_norms_overflow(spark):
    rows = [(n, [-(2.0**45) + n, -(2.0**45) - n * n]) for n in range(30)]
    assert run_clustering(
        make_embeddings(spark, rows), k=3, dimensions=2
    ) == brute_force_kmeans(rows, k=3, dimensions=2)


def test_handles_edge_case_rows_ties_and_empty_clusters(spark):
    rows = [(1, [1.0, 1.0])] * 3 + [
        (1, [-1.0, 0.5]),
        (None, [0.0, 0.75]),
        (None, [-0.001, -0.0]),
    ]
    invalid_vectors = (
        None,
        [],
        [1.0],
        [1.0] * 3,
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
    )
    rows += enumerate(invalid_vectors, 10)
    embeddings = with_conflicting_columns(make_embeddings(spark, rows)).selectExpr(
        "*", "1 AS vector", "2 AS cluster"
    )
    assert run_clustering(embeddings, k=5, dimensions=2) == brute_force_kmeans(
        rows, k=5, dimensions=2
    )
    clusters = cluster(embeddings, k=9, rounds=0, dimensions=2).clusters.sort("cluster")
    assert [(row["size"], row.inertia) for row in clusters.collect()] == [
        (n, 0) for n in (1, 3, 0, 0, 1, 1)
    ]


def test_raises_when_distances_overflow_64_bits(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster(make_embeddings(spark, [(1, [1e308]), (2, [0.0])]), dimensions=1)


def test_empty_input(spark):
    assert run_clustering(make_embeddings(spark, [])) == ([], [])


def test_query_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    members, centroids = brute_force_kmeans(zip(table["vec_id"], table["embedding"]))
    inertias = [
        sum(
            distance
            for _, assigned_id, distance in members
            if assigned_id == cluster_id
        )
        for cluster_id in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert collect_sorted(queries.embedding_clusters(spark, sample_dir)) == sort_rows(
        expected
    )
