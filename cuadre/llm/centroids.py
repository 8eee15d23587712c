"""Integer k-means over embeddings, with exact distances computed from bit planes.

Each component is quantized to an integer. Bit ``p`` of 64 two's complement components is packed into one word of *bit
plane* ``p``. The dot product of two vectors is then the sum, over all pairs of planes, of the two plane weights times
the popcount of their bitwise AND. There is no rounding error after quantization, so the clusters are the same on any
machine and under any partitioning.

Vectors are packed once and never shuffled. Each iteration sends the centroids to the tasks and collects their sums, so
the data passing through the driver is bounded by the number of clusters times the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import aliased_columns
from cuadre.llm.words import to_list_array
from cuadre.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_WORD_BITS = 64
# Number of words compared per chunk, sized to keep the working arrays in a core's cache.
_WORDS_PER_STEP = 2**16


@dataclass(frozen=True)
class Clustering:
    """The result of :func:`cluster`.

    ``members`` has each vector's ``vec_id``, ``cluster`` and squared ``distance`` to its centroid. ``clusters`` has
    each ``cluster`` with its ``centroid``, ``size`` and ``inertia`` (the sum of those distances, null on overflow).
    """

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class BitPlanes:
    """Bit-plane encoding for vectors of ``dimensions`` components that fit in ``depth`` bits, including the sign."""

    dimensions: int
    depth: int

    @property
    def words(self) -> int:
        """The number of 64-bit words per plane."""
        return -(-self.dimensions // _WORD_BITS)

    @property
    def weights(self) -> np.ndarray:
        """The place value of each plane. The sign plane has a negative weight."""
        return np.append(2 ** np.arange(self.depth - 1), -(2 ** (self.depth - 1)))

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Pack integer vectors into an array indexed by vector, plane and word."""
        planes = np.zeros((len(vectors), self.depth, 8 * self.words), np.uint8)
        for plane in range(self.depth):
            bits = np.packbits(vectors >> plane & 1, axis=1, bitorder="little")
            planes[:, plane, : bits.shape[1]] = bits
        return planes.view(np.uint64)

    def unpack(self, planes: np.ndarray) -> np.ndarray:
        """Unpack bit planes into the original integer vectors."""
        bits = np.unpackbits(
            planes.view(np.uint8), axis=2, count=self.dimensions, bitorder="little"
        )
        return np.einsum("vpd,p->vd", bits, self.weights)

    def dot_products(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the pairwise dot products of two sets of packed vectors."""
        totals = np.zeros((len(left), len(right)), np.int64)
        weights = self.weights
        for left_plane, right_plane, word in product(
            range(self.depth), range(self.depth), range(self.words)
        ):
            common_bits = (
                left[:, None, left_plane, word] & right[None, :, right_plane, word]
            )
            totals += (
                weights[left_plane]
                * weights[right_plane]
                * np.bitwise_count(common_bits)
            )
        return totals


def cluster(
    embeddings: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: float = 64,
    seed: int = 1,
) -> Clustering:
    """Cluster rows of ``vec_id`` and ``embedding``, after quantizing each component ``x`` to ``floor(scale * x)``.

    Centroids are initialized to the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or to all vectors
    if there are fewer. Each round assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates each non-empty cluster's centroid to the floor of its mean. A final assignment follows the last round.

    A vector is dropped if it is null, has the wrong number of ``dimensions``, or has a null or non-finite component.
    All other rows are kept, including null and duplicate ids; during initialization, null ids sort last and duplicate
    ids sort by vector. Other columns are ignored, and empty input produces no clusters. Raises ``ValueError`` if the
    components are so large that a distance could overflow 64 bits; use a smaller scale in that case.
    """
    if min(k, dimensions, rounds + 1) < 1:
        raise ValueError(
            "There is at least one cluster and one dimension, and the number of rounds is not negative."
        )
    vectors = _scale_embeddings(embeddings, dimensions, scale)
    packing = _choose_packing(vectors, dimensions)
    packed = materialize(
        vectors.mapInArrow(
            partial(_pack_vectors, packing=packing),
            "vec_id long, norm long, planes array<long>",
        )
    )
    seed_rows = vectors.sort(
        F.expr(f"sha2(concat('{seed}:', vec_id), 256)").asc_nulls_last(), "vector"
    ).take(k)
    centroids = (
        np.floor([row.vector for row in seed_rows])
        .astype(np.int64)
        .reshape(-1, dimensions)
    )
    for _ in range(rounds):
        centroids = _update_centroids(packed, centroids, packing)
    assign = partial(_assign_clusters, centroids=centroids, packing=packing)
    members = materialize(
        packed.mapInArrow(assign, "vec_id long, cluster int, distance long")
    )
    return Clustering(members, _summarize_clusters(members, centroids))


def _scale_embeddings(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS BIGINT) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    valid_vectors = vectors.filter(
        f"size(vector) = {dimensions} AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_vectors.selectExpr(
        "vec_id", f"transform(vector, x -> x * double('{scale}')) AS vector"
    )


def _choose_packing(vectors: DataFrame, dimensions: int) -> BitPlanes:
    """Choose the smallest bit depth that fits every component, and therefore every mean."""
    bounds = vectors.selectExpr(
        "nvl(min(array_min(vector)), 0)", "nvl(max(array_max(vector)), 0)"
    ).first()
    low, high = (int(np.floor(np.clip(value, -(2.0**62), 2.0**62))) for value in bounds)
    if max(-low, high) == 2**62 or dimensions * (high - low) ** 2 >= 2**63:
        raise ValueError(
            "Squared distances between these vectors may not fit 64 bits. Choose a smaller scale."
        )
    return BitPlanes(dimensions, max(high, ~low).bit_length() + 1)


def _pack_vectors(batches: Batches, packing: BitPlanes) -> Batches:
    for batch in batches:
        vectors = (
            np.floor(batch["vector"].flatten().to_numpy())
            .astype(np.int64)
            .reshape(-1, packing.dimensions)
        )
        planes = _to_list_array(
            packing.pack(vectors).view(np.int64).reshape(len(batch), -1)
        )
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "norm": (vectors**2).sum(axis=1),
                "planes": planes,
            }
        )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def _find_nearest_centroids(
    batches: Batches, centroids: np.ndarray, packing: BitPlanes
) -> Iterator[tuple]:
    """Yield chunks of rows with their bit planes, nearest centroid indices and squared distances.

    Norms and dot products may wrap around at 64 bits. The resulting distance fits in 64 bits, so it is still exact.
    """
    centroid_planes = packing.pack(centroids)
    norms = (centroids**2).sum(axis=1)
    for batch in batches:
        chunk_size = max(_WORDS_PER_STEP // len(centroids), 1)
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            planes = (
                chunk["planes"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(-1, packing.depth, packing.words)
            )
            distances = (
                chunk["norm"].to_numpy()[:, None]
                + norms
                - 2 * packing.dot_products(planes, centroid_planes)
            )
            yield chunk, planes, distances.argmin(axis=1).astype(
                np.int32
            ), distances.min(axis=1)


def _assign_clusters(
    batches: Batches, centroids: np.ndarray, packing: BitPlanes
) -> Batches:
    for chunk, _, nearest, distance in _find_nearest_centroids(
        batches, centroids, packing
    ):
        yield pa.record_batch(
            {"vec_id": chunk["vec_id"], "cluster": nearest, "distance": distance}
        )


def _sum_residuals(
    batches: Batches, centroids: np.ndarray, packing: BitPlanes
) -> Batches:
    """Yield the partition's residual sum (``pull``) and member count (``n``) per centroid component (``cell``)."""
    residual_sums = np.zeros_like(centroids)
    counts = np.zeros_like(centroids)
    for _, planes, nearest, _ in _find_nearest_centroids(batches, centroids, packing):
        np.add.at(residual_sums, nearest, packing.unpack(planes) - centroids[nearest])
        counts += np.bincount(nearest, minlength=len(centroids))[:, None]
    cells = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": cells, "pull": residual_sums.flat[cells], "n": counts.flat[cells]}
    )


def _update_centroids(
    packed: DataFrame, centroids: np.ndarray, packing: BitPlanes
) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    sum_residuals = partial(_sum_residuals, centroids=centroids, packing=packing)
    residuals_by_cell = (
        packed.drop("vec_id")
        .mapInArrow(sum_residuals, "cell long, pull long, n long")
        .groupBy("cell")
    )
    totals = residuals_by_cell.agg(
        *aliased_columns(pull="sum(CAST(pull AS DECIMAL(38,0)))", n="sum(n)")
    )
    deltas = totals.selectExpr("cell", "(pull - pmod(pull, n)) DIV n AS step").toArrow()
    new_centroids = centroids.copy()
    new_centroids.flat[deltas["cell"].to_numpy()] += deltas["step"].to_numpy()
    return new_centroids


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    table = pa.table(
        {
            "cluster": np.arange(len(centroids), dtype=np.int32),
            "centroid": _to_list_array(centroids),
        }
    )
    totals = members.groupBy("cluster").agg(
        *aliased_columns(size="count(*)", inertia="try_sum(distance)")
    )
    clusters = members.sparkSession.createDataFrame(table).join(
        totals, "cluster", "left"
    )
    return clusters.selectExpr(
        "cluster",
        "centroid",
        "nvl(size, 0) AS size",
        "nvl2(size, inertia, 0) AS inertia",
    )
