"""Corpus-wide token statistics, computed without exploding to one Spark row per token.

One row per token would make the shuffle several times larger than the corpus. Instead, documents are hash-partitioned
into *shards* of a few megabytes. Each shard deduplicates its tokens and sends them as requests, packed into one row of
arrays per *bucket* of token hashes, for comparison with all other shards. Responses are routed back the same way.
There are as many buckets as shards, so the size of each is independent of the corpus size, and a token that appears in
every document adds only one entry per shard to its bucket.

If every shard wrote to every bucket, the row count would be quadratic in the number of shards. Packed rows are
therefore serialized into *payloads* and routed over enough hops that no group sends or receives more than ``FAN_OUT``
of them. Each hop replaces one digit of the source id with that of the target id: one hop supports 1 GiB, two support
256 GiB, and four support 16 PiB.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count as integers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.llm.corpus import select_texts
from cuadre.llm.words import (
    change_mask,
    flat,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

SHARD_BYTES = 2**22
FAN_OUT = 256
# Sentinel bucket id for side-output rows; see :func:`split_side_output`.
SIDE_OUTPUT_BUCKET = -1

_PAYLOAD_SCHEMA = "node int, size long, parcel binary"


@dataclass(frozen=True)
class _Hop:
    """One routing step from the ``source`` column's id to ``target``'s. Later hops resolve digits below ``span``."""

    source: str
    target: str
    span: int

    def send(self, rows: pa.Table) -> pa.Table:
        """Serialize packed rows into one compressed payload per next-hop ``node``."""
        source = rows[self.source].to_numpy()
        target = rows[self.target].to_numpy()
        nodes = target - target % self.span + source % self.span
        order = np.argsort(nodes, kind="stable")
        codec = pa.Codec("zstd")
        rows, nodes = rows.take(order), nodes[order]
        group_starts = np.flatnonzero(change_mask(nodes))
        sizes = []
        payloads = []
        for start, n_rows in zip(
            group_starts, np.diff(group_starts, append=len(nodes))
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as stream:
                stream.write_table(rows.slice(start, n_rows))
            sizes.append(sink.tell())
            payloads.append(codec.compress(sink.getvalue(), asbytes=True))
        columns = (
            pa.array(nodes[group_starts], pa.int32()),
            pa.array(sizes, pa.int64()),
            pa.array(payloads, pa.binary()),
        )
        return pa.table(list(columns), ["node", "size", "parcel"])

    def relay(self, payloads: DataFrame) -> DataFrame:
        """Deserialize each node's payloads and forward their rows to the next node."""
        return payloads.groupBy("node").applyInArrow(
            lambda group: self.send(_deserialize_payloads(group)), _PAYLOAD_SCHEMA
        )


def _iter_payload_batches(
    payloads: pa.Table | pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    codec = pa.Codec("zstd")
    for payload, size in zip(payloads["parcel"], payloads["size"].to_pylist()):
        yield from pa.ipc.open_stream(codec.decompress(payload.as_buffer(), size))


def _deserialize_payloads(payloads: pa.Table) -> pa.Table:
    return pa.Table.from_batches(_iter_payload_batches(payloads)).combine_chunks()


def plan_hops(source: str, target: str, count: int) -> list[_Hop]:
    """Plan the fewest hops from ``count`` sources to ``count`` targets, with a similar fan-out at each hop."""
    n_hops = next(n for n in integers(1) if FAN_OUT**n >= count)
    radix = next(n for n in integers(1) if n**n_hops >= count)
    return [
        _Hop(source, target, radix**remaining_hops)
        for remaining_hops in reversed(range(n_hops))
    ]


@dataclass(frozen=True)
class Shards:
    """Sharded documents (``shard``, ``doc_id``, ``text_hash``, ``text``). All passes in a plan reuse one shuffle."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> Shards:
        """Compute the corpus size and hash-partition it by id, so that duplicate texts do not cause skew."""
        rows = select_texts(documents)
        total_bytes = rows.selectExpr(
            "coalesce(sum(octet_length(text) + 32), 0)"
        ).first()[0]
        count = max(
            total_bytes // shard_bytes + 1,
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        # Shards are hash ranges, so the order of rows with a null id does not depend on the shard count.
        hash_expr = (
            f"shiftright(nvl2(doc_id, xxhash64(doc_id), xxhash64(text)), 32) + {2**31}"
        )
        shard_expr = f"CAST(shiftright(({hash_expr}) * {count}, 32) AS INT) AS shard"
        return cls(
            rows.selectExpr(
                shard_expr, "doc_id", "xxhash64(text) AS text_hash", "text"
            ),
            count,
        )

    def apply(
        self, func: Callable[[pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard, with rows sorted by id (nulls last) and text hash."""
        return self.rows.groupBy("shard").applyInArrow(
            lambda rows: func(_sort_documents(rows)), schema
        )

    def apply_with(
        self,
        responses: DataFrame,
        func: Callable[[pa.RecordBatch, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`apply`, but also pass ``func`` the shard's responses in request order."""

        def process_shard(rows: pa.Table, payloads: pa.Table) -> pa.Table:
            values = (
                unpack_column(
                    _deserialize_payloads(payloads).sort_by("bucket"), "answers"
                )
                if len(payloads)
                else np.zeros(0, np.int32)
            )
            return func(_sort_documents(rows), values)

        return (
            self.rows.groupBy("shard")
            .cogroup(responses.groupBy("node"))
            .applyInArrow(process_shard, schema)
        )

    def ask(
        self, func: Callable[..., pa.Table], responses: DataFrame | None = None
    ) -> DataFrame:
        """Send the requests that ``func`` builds from each shard and any prior responses; see :func:`pack_requests`."""
        hop = plan_hops("shard", "bucket", self.count)[0]
        if responses is None:
            return self.apply(lambda rows: hop.send(func(rows)), _PAYLOAD_SCHEMA)
        return self.apply_with(
            responses,
            lambda rows, values: hop.send(func(rows, values)),
            _PAYLOAD_SCHEMA,
        )

    def gather(
        self, requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Route requests to their buckets and apply ``func`` to each bucket."""
        for hop in plan_hops("shard", "bucket", self.count)[1:]:
            requests = hop.relay(requests)
        return requests.groupBy("node").applyInArrow(
            lambda group: func(_deserialize_payloads(group)), schema
        )

    def answer(
        self, requests: DataFrame, func: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Build a :func:`reply` to each bucket's requests with ``func``, and route it back to the shards."""
        first_hop, *remaining_hops = plan_hops("bucket", "shard", self.count)
        responses = self.gather(
            requests,
            lambda bucket_requests: first_hop.send(func(bucket_requests)),
            _PAYLOAD_SCHEMA,
        )
        for hop in remaining_hops:
            responses = hop.relay(responses)
        return responses

    def totals(
        self, count_hashes: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    ) -> DataFrame:
        """Respond with corpus-wide totals for the sorted distinct hashes and counts that ``count_hashes`` returns.

        Hashes are truncated to 32 bits within a bucket, so collisions inflate about one total in ten thousand. Totals
        are never undercounted and are consistent across shards.
        """
        buckets = self.count

        def build_requests(rows: pa.RecordBatch) -> pa.Table:
            hashes, counts = count_hashes(rows)
            return pack_requests(
                rows,
                assign_buckets(hashes, buckets),
                keys=hashes.astype("i4"),
                counts=counts.astype("i4"),
            )

        def sum_counts(requests: pa.Table) -> pa.Table:
            key_ids = (
                pa.array(unpack_column(requests, "keys"))
                .dictionary_encode()
                .indices.to_numpy()
            )
            totals = np.bincount(key_ids, unpack_column(requests, "counts"))
            return reply(
                requests, np.minimum(totals, 2**31 - 1).astype(np.int32)[key_ids]
            )

        return self.answer(self.ask(build_requests), sum_counts)


def _sort_documents(rows: pa.Table) -> pa.RecordBatch:
    return pa.concat_batches(
        rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")]).to_batches()
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket id. The mapping preserves sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(
        np.int32
    )


def pack_requests(
    rows: pa.RecordBatch, bucket: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Pack a shard's requests, already sorted by bucket, into one row of arrays per bucket."""
    starts = np.flatnonzero(change_mask(bucket))
    arrays = {
        name: to_list_array(values, np.append(starts, len(bucket)))
        for name, values in columns.items()
    }
    return pa.table(
        {
            "shard": pa.repeat(rows["shard"][0], len(starts)),
            "bucket": bucket[starts],
            **arrays,
        }
    )


def unpack_column(requests: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single array."""
    return flat(requests[name].combine_chunks())[0]


def get_source_shards(requests: pa.Table) -> np.ndarray:
    """Return the source shard of each entry in a bucket's ``keys``."""
    return requests["shard"].to_numpy()[
        offsets_to_segment_ids(flat(requests["keys"].combine_chunks())[1])
    ]


def reply(
    requests: pa.Table, values: np.ndarray, mask: np.ndarray | None = None
) -> pa.Table:
    """Build responses to the source shards, with one value per entry in ``keys``, optionally filtered by ``mask``."""
    offsets = flat(requests["keys"].combine_chunks())[1]
    if mask is not None:
        values = values[mask]
        offsets = sizes_to_offsets(mask)[offsets]
    return requests.select(["shard", "bucket"]).append_column(
        "answers", to_list_array(values, offsets)
    )


def split_side_output(
    requests: DataFrame, **columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split regular requests from ``SIDE_OUTPUT_BUCKET`` rows, projecting the latter to ``columns`` (name to type)."""
    side_output_df = requests.filter("node < 0").mapInArrow(
        lambda batches: (
            rows.select(list(columns))
            for payloads in batches
            for rows in _iter_payload_batches(payloads)
        ),
        ", ".join(f"{name} {data_type}" for name, data_type in columns.items()),
    )
    return requests.filter("node >= 0"), side_output_df
