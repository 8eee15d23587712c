"""Connected components of graphs of any shape and size."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cuadre.functions.sql import aliased_columns
from cuadre.operators.skew import (
    GroupOperations,
    Keys,
    SmallGroupOperations,
    join_null_safe,
    transform_by_group_size,
    max_group_rows,
)
from cuadre.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, scope: Keys) -> DataFrame:
    """Label every node in a (``node``, ``neighbour``) edge list with its connected ``component``.

    A component's label is its smallest node. Each ``scope`` value defines a separate graph. Graphs that fit in
    one task are solved locally; larger ones use distributed edge contraction.
    """

    def label_components(
        edge_subset: DataFrame, group_ops: GroupOperations
    ) -> DataFrame:
        return (
            _solve_in_task(edge_subset, scope)
            if isinstance(group_ops, SmallGroupOperations)
            else _contract_edges(edge_subset, scope)
        )

    return transform_by_group_size(
        materialize(edges.filter("node <> neighbour").distinct()),
        scope,
        label_components,
    )


def connected_components_by_contraction(edges: DataFrame) -> DataFrame:
    """Find connected components of one global, materialized graph of integer nodes. Any member may be the label.

    Each task contracts its edges in bounded chunks. A node seen by several tasks links the local roots they
    assigned to it, and those links form the next, much smaller graph. Each iteration costs one shuffle, and a
    high-degree node costs one row per task. Root priorities are rehashed on every iteration so that chains
    spread across partitions also shrink.
    """
    task_edges = max_group_rows(edges.sparkSession)
    label_maps = []
    while True:
        hash_exprs = (
            f"xxhash64({endpoint}, {len(label_maps)}) AS {endpoint}_lot"
            for endpoint in ("node", "neighbour")
        )
        hashed_edges = edges.selectExpr(
            "bigint(node)", "bigint(neighbour)", *hash_exprs
        )
        local_roots = hashed_edges.mapInArrow(
            partial(_find_local_roots, task_edges=task_edges),
            "node long, lot long, root long",
        )
        roots = materialize(
            local_roots.groupBy("node").agg(
                *aliased_columns(
                    roots="sort_array(collect_set(struct(lot, root))).root"
                )
            )
        )
        label_maps.append(roots.selectExpr("node", "roots[0] AS component"))
        edges = roots.selectExpr(
            "roots[0] AS node", "explode(slice(roots, 2, size(roots))) AS neighbour"
        )
        if not (edge_count := edges.count()):
            return _resolve_labels(label_maps, [])
        edges = edges.coalesce(-(-edge_count // task_edges))


def _find_local_roots(
    batches: Iterator[pa.RecordBatch], task_edges: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node of its component within each chunk of about ``task_edges`` edges."""
    buffer: list[pa.RecordBatch] = []

    def contract_buffer() -> pa.RecordBatch:
        endpoints, hashes = np.array(pa.concat_batches(buffer).columns).reshape(2, -1)
        nodes, first_indices, pairs = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        hash_order = np.argsort(hashes[first_indices], kind="stable")
        roots = hash_order[
            _union_find(np.argsort(hash_order)[pairs].reshape(2, -1), len(nodes))
        ]
        return pa.record_batch(
            {
                "node": nodes[hash_order],
                "lot": hashes[first_indices][roots],
                "root": nodes[roots],
            }
        )

    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= task_edges:
            yield contract_buffer()
            buffer.clear()
    if buffer:
        yield contract_buffer()


def _union_find(pairs: np.ndarray, size: int) -> np.ndarray:
    """Return each node's root by linking trees to their smallest adjacent root and compressing paths until convergence."""
    parent = np.arange(size)
    while ((edge_roots := parent[pairs])[0] != edge_roots[1]).any():
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    return parent


def _solve_in_task(edges: DataFrame, scope: Keys) -> DataFrame:
    def label_nodes(key: tuple, graph: pa.Table) -> pa.Table:
        endpoints = pa.concat_arrays(graph["node"].chunks + graph["neighbour"].chunks)
        nodes = endpoints.unique().sort()
        roots = _union_find(
            pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1), len(nodes)
        )
        scope_columns = [pa.repeat(value, len(nodes)) for value in key]
        return pa.table(
            [*scope_columns, nodes, nodes.take(roots)], [*scope, "node", "component"]
        )

    return edges.groupBy(*scope).applyInArrow(
        label_nodes, edges.selectExpr(*scope, "node", "node AS component").schema
    )


def _contract_edges(edges: DataFrame, scope: Keys) -> DataFrame:
    """Repeatedly relabel each node with the lowest-hash node among itself and its neighbours, dropping self-loops.

    The hash changes on every iteration, so chains shrink by a constant factor and the number of iterations is
    logarithmic. High-degree nodes use partial aggregation, so no adjacency list is ever collected.
    """
    node_key = [*scope, "node"]
    endpoints = "explode(array(node, neighbour))"
    label_maps: list[DataFrame] = []
    while not edges.isEmpty():
        label_map = materialize(
            edges.selectExpr(*scope, "node", "neighbour", f"{endpoints} AS choice")
            .selectExpr(*scope, "choice", f"{endpoints} AS node")
            .groupBy(*node_key)
            .agg(
                *aliased_columns(
                    component=f"min_by(choice, struct(xxhash64(choice, {len(label_maps)}), choice))"
                )
            )
        )
        label_maps.append(label_map)
        for _ in range(2):
            edges = join_null_safe(edges, label_map, node_key).selectExpr(
                *scope, "neighbour AS node", "component AS neighbour"
            )
        sorted_endpoints = (
            "least(node, neighbour) AS node",
            "greatest(node, neighbour) AS neighbour",
        )
        edges = materialize(
            edges.filter("node <> neighbour")
            .selectExpr(*scope, *sorted_endpoints)
            .distinct()
        )

    components = materialize(
        _resolve_labels(
            [*label_maps, edges.selectExpr(*node_key, "node AS component")], scope
        )
    )
    min_nodes = materialize(
        components.groupBy(*scope, "component").agg(
            *aliased_columns(smallest="min(node)")
        )
    )
    return join_null_safe(components, min_nodes, [*scope, "component"]).selectExpr(
        *node_key, "smallest AS component"
    )


def _resolve_labels(label_maps: list[DataFrame], scope: Keys) -> DataFrame:
    """Compose the label mappings to get the final label of each node in the first mapping."""
    components = label_maps[-1]
    for label_map in reversed(label_maps[:-1]):
        final_labels = components.selectExpr(
            *scope, "node AS component", "component AS final"
        )
        joined = join_null_safe(label_map, final_labels, [*scope, "component"])
        components = joined.selectExpr(
            *scope, "node", "coalesce(final, component) AS component"
        )
    return components
