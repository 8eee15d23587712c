"""Benchmark decontamination by greedy string tiling.

A *seed* is an n-gram of ``min_match`` words. Documents are joined to benchmark items on shared seeds, and each
candidate pair is tiled by repeatedly marking the longest match that overlaps no earlier one. Tiles can appear in any
order, so an item is detected even if its sentences are reordered or interleaved with other text.

The benchmark can be any size. Only a Bloom filter of its seeds, capped at 16 MiB, is broadcast. Tasks use it to drop
text that cannot match before the shuffle; a saturated filter prunes less but does not affect correctness.

Boilerplate shared by many items, such as an instruction, generates no candidate pairs unless it could reach the
threshold on its own. Each pair is tiled from the positions of its own seeds, so a document that quotes a whole
benchmark is not replicated per item, and its pairs are spread across all tasks. If a document repeats the instruction
next to each of thousands of items, a pair receives the occurrences adjacent to its own rarer seeds, plus only as many
of the others as it could tile.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.sql import aliased_columns, with_pushdown_barrier
from cuadre.llm.corpus import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    settle,
    ensure_parallelism,
)
from cuadre.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    change_mask,
    to_list_array,
    offsets_to_segment_ids,
    pair_hash,
    slice_batches,
    window_hashes,
)
from cuadre.operators.skew import join_null_safe
from cuadre.scratch import materialize

Batches = Iterator[pa.RecordBatch]
Tile = tuple[int, int, int]

_OTHER_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_MAX_FILTER_SLOTS = 2**21
# Seeds that occur at most this many times in the benchmark are always cheap to join on.
_RARE_SEED_THRESHOLD = 8
_INITIAL_SEARCH_LENGTH = 32
_MODULUS, _BASE = 2**61 - 1, 1_000_003
_TILES_TYPE = pa.list_(
    pa.struct({"item_start": pa.int32(), "doc_start": pa.int32(), "length": pa.int32()})
)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Flag each document with the ``benchmark`` items (``item_id``, ``text``) that it leaks.

    Words are runs of letters, marks and digits in any script, lowercased and NFKD-normalized, so curly quotes,
    non-breaking spaces and ligatures do not affect matching. A document leaks an item when tiles of at least
    ``min_match`` words cover at least ``threshold`` of the item's words. Each input row produces ``doc_id``,
    ``contaminated`` and its ``leaks`` sorted by ``item_id``, each with its ``coverage`` and ``tiles``.

    Null text is treated as empty, text shorter than ``min_match`` words never matches, and long text is not truncated.
    Ties between equally long matches are broken by earliest position in the item, then in the document. Document rows
    are evaluated independently, including nulls and duplicates, while benchmark rows are deduplicated. Other columns
    are ignored. An empty benchmark flags nothing, and empty ``documents`` produce empty output.
    """
    scanned, leaks = _find_leaks(documents, benchmark, min_match, threshold)
    leaks_by_doc = leaks.groupBy("key").agg(
        *aliased_columns(
            found="sort_array(collect_list(struct(item_id, coverage, tiles)))"
        )
    )
    return scanned.join(leaks_by_doc, "key", "left").select(
        "key.doc_id",
        *aliased_columns(
            contaminated="found IS NOT NULL", leaks="coalesce(found, array())"
        ),
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag and return the rest unchanged."""
    _, leaks = _find_leaks(documents, benchmark, min_match, threshold)
    return (
        select_keyed_rows(documents)
        .join(settle(leaks.select("key")), "key", "left_anti")
        .select("row.*")
    )


def _find_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, ...]:
    """Return the seed ``hits`` per document row, and one leak per distinct document-item pair meeting the threshold."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A match has at least one word, and the threshold lies in (0, 1]."
        )
    items = select_keyed_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).distinct()
    schema = (
        f"item {KEY_TYPE}, item_words array<long>, seeds array<long>, bits array<long>"
    )
    items = materialize(
        _repair_utf8(items).mapInArrow(
            partial(_extract_item_seeds, min_match=min_match), schema
        )
    )
    schema = f"key {KEY_TYPE}, hits array<struct<seed: long, copy: int, starts: array<int>, found: array<long>>>"
    scan = partial(
        _find_seed_hits, seed_filter=_broadcast_bloom_filter(items), min_match=min_match
    )
    scanned = materialize(
        _repair_utf8(ensure_parallelism(select_keyed_texts(documents))).mapInArrow(
            scan, schema
        )
    )
    hits = (
        scanned.filter("size(hits) > 0")
        .dropDuplicates(["key"])
        .selectExpr("key", "inline(hits)")
    )

    # Every tiled word of an item belongs to a shared seed, which gives an upper bound on coverage.
    candidates = hits.filter("copy = 0").join(
        materialize(_select_probe_seeds(items, min_match, threshold)), "seed"
    )
    candidates = candidates.groupBy("key", "item", "item_size", "n_unprobed").count()
    candidates = candidates.filter(
        f"(n_unprobed + count * {min_match}) / item_size >= {threshold}D"
    )
    candidate_seeds = candidates.join(items, "item").selectExpr(
        "key", "item", "item_size", "explode(array_distinct(seeds)) AS seed"
    )
    # Force a sort-merge join: hits compress so well that their on-disk size underestimates the broadcast size.
    shared_hits = candidate_seeds.join(hits.hint("merge"), ["key", "seed"]).filter(
        f"copy <= item_size - {min_match}"
    )
    shared_hits = (
        shared_hits.groupBy("key", "item")
        .agg(*aliased_columns(hits="collect_list(struct(starts, found))"))
        .join(items, "item")
    )

    @F.arrow_udf("array<struct<item_start: int, doc_start: int, length: int>>")
    def compute_tiles(
        item_words: pa.Array, item_seeds: pa.Array, pair_hits: pa.Array
    ) -> pa.Array:
        tilings = []
        for words, seeds, row_hits in zip(item_words, item_seeds, pair_hits):
            item_starts = {seed: i for i, seed in enumerate(seeds.as_py())}
            doc_starts, doc_seeds = (
                column.flatten().to_numpy().tolist()
                for column in row_hits.values.flatten()
            )
            seed_positions = {
                start: item_starts[seed]
                for start, seed in zip(doc_starts, doc_seeds)
                if seed in item_starts
            }
            tilings.append(_tiles_from_seeds(words.as_py(), seed_positions, min_match))
        return pa.array(tilings, _TILES_TYPE)

    tiled = shared_hits.withColumn(
        "tiles", F.explode(F.array(compute_tiles("item_words", "seeds", "hits")))
    )
    coverage = "aggregate(tiles.length, 0, (total, n) -> total + n) / size(item_words) AS coverage"
    leaks = tiled.selectExpr("key", "item.doc_id AS item_id", coverage, "tiles")
    return scanned, leaks.filter(f"coverage >= {threshold}D")


def _select_probe_seeds(
    items: DataFrame, min_match: int, threshold: float
) -> DataFrame:
    """Return one row for each item ``seed`` used as a join key to find candidate documents.

    An item's most frequent seeds are skipped, provided the ``n_unprobed`` words they cover stay below the threshold.
    Any document that leaks the item must therefore contain one of the remaining seeds.
    """
    seeds = items.selectExpr(
        "item", "size(item_words) AS item_size", "posexplode(seeds) AS (start, seed)"
    )
    seeds_with_counts = join_null_safe(
        seeds,
        seeds.groupBy("seed").agg(*aliased_columns(uses="count(*)")),
        ["seed"],
        "inner",
    )
    item_stats = seeds_with_counts.groupBy("item", "item_size").agg(
        *aliased_columns(seeds="sort_array(collect_list(struct(start, seed, uses)))")
    )
    max_frequency = f"array_max(transform(sequence(word - {min_match - 1}, word), start -> get(seeds, start).uses))"
    item_stats = with_pushdown_barrier(
        item_stats,
        "word_uses",
        f"transform(sequence(0, item_size - 1), word -> {max_frequency})",
    )
    min_covered_words = f"greatest(CAST({threshold}D * item_size AS INT), 1)"
    item_stats = with_pushdown_barrier(
        item_stats,
        "cutoff",
        f"greatest(element_at(sort_array(word_uses, false), {min_covered_words}), {_RARE_SEED_THRESHOLD})",
    )
    item_stats = with_pushdown_barrier(
        item_stats, "n_unprobed", "size(filter(word_uses, uses -> uses > cutoff))"
    )
    probe_seeds = "explode(filter(seeds, seed -> seed.uses <= cutoff).seed) AS seed"
    return item_stats.selectExpr("item", "item_size", "n_unprobed", probe_seeds)


def _repair_utf8(df: DataFrame) -> DataFrame:
    return df.withColumn("text", F.make_valid_utf8("text"))


def _compute_seeds(
    batch: pa.RecordBatch, min_match: int
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize a batch and return the words, word hashes, seed start positions and seed hashes."""
    normalized = pc.replace_substring_regex(
        pc.utf8_normalize(batch["text"], "NFKD"), _OTHER_SEPARATOR, " "
    )
    words = TokenizedTexts.of(pc.utf8_lower(normalized), ALPHANUMERIC)
    hashes = words.hashes()
    starts = np.flatnonzero(words.window_starts(min_match))
    return (
        words,
        hashes.view(np.int64),
        starts,
        window_hashes(hashes, min_match)[starts].view(np.int64),
    )


def _compute_bloom_bits(seeds: np.ndarray) -> np.ndarray:
    """Return a mask of the three bits that each seed sets in its Bloom filter slot."""
    return 1 << (seeds >> 58 & 63) | 1 << (seeds >> 52 & 63) | 1 << (seeds >> 46 & 63)


def _extract_item_seeds(batches: Batches, min_match: int) -> Batches:
    for batch in slice_batches(batches):
        words, hashes, starts, seeds = _compute_seeds(batch, min_match)
        offsets = np.searchsorted(starts, words.offsets)
        columns = (
            batch["key"],
            to_list_array(hashes, words.offsets),
            to_list_array(seeds, offsets),
            to_list_array(_compute_bloom_bits(seeds), offsets),
        )
        yield pa.record_batch(list(columns), ["item", "item_words", "seeds", "bits"])


def _broadcast_bloom_filter(items: DataFrame) -> Broadcast:
    n_seeds = items.selectExpr("coalesce(sum(size(seeds)), 0)").first()[0]
    slots = np.zeros(min(4 << n_seeds.bit_length(), _MAX_FILTER_SLOTS), np.int64)
    seeds = items.selectExpr("inline(arrays_zip(seeds, bits))").selectExpr(
        f"seeds & {len(slots) - 1} AS slot", "bits"
    )
    slot_masks = (
        seeds.groupBy("slot").agg(*aliased_columns(bits="bit_or(bits)")).toArrow()
    )
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return items.sparkSession.sparkContext.broadcast(slots)


def _find_seed_hits(
    batches: Batches, seed_filter: Broadcast, min_match: int
) -> Batches:
    """Yield each document's seeds that pass the Bloom filter, along with their linked occurrences.

    ``starts`` and ``found`` hold the positions and seed hashes of those occurrences. A seed has one hit per
    power-of-two bucket of its occurrence numbers; see :func:`_number_seed_occurrences`.
    """
    slots = seed_filter.value
    for batch in slice_batches(batches):
        words, _, starts, seeds = _compute_seeds(batch, min_match)
        match_idx = np.flatnonzero(
            _compute_bloom_bits(seeds) & ~slots[seeds & (len(slots) - 1)] == 0
        )
        starts = starts[match_idx]
        seeds = seeds[match_idx]
        doc_idx = offsets_to_segment_ids(words.offsets)[starts]
        starts = (starts - words.offsets[doc_idx]).astype(np.int32)
        occurrence_nums, anchor_idx, linked_idx = _number_seed_occurrences(
            doc_idx, starts, seeds
        )
        occurrence_nums = (1 << np.frexp(occurrence_nums)[1] >> 1).astype(np.int32)
        order = np.lexsort(
            (occurrence_nums[anchor_idx], seeds[anchor_idx], doc_idx[anchor_idx])
        )
        anchor_idx = anchor_idx[order]
        linked_idx = linked_idx[order]
        group_starts = np.flatnonzero(
            change_mask(
                doc_idx[anchor_idx], seeds[anchor_idx], occurrence_nums[anchor_idx]
            )
        )
        hit_idx = anchor_idx[group_starts]
        bounds = np.append(group_starts, len(anchor_idx))
        columns = (
            seeds[hit_idx],
            occurrence_nums[hit_idx],
            to_list_array(starts[linked_idx], bounds),
            to_list_array(seeds[linked_idx], bounds),
        )
        hits = pa.StructArray.from_arrays(columns, ["seed", "copy", "starts", "found"])
        offsets = np.searchsorted(doc_idx[hit_idx], np.arange(len(batch) + 1))
        yield pa.record_batch(
            {"key": batch["key"], "hits": to_list_array(hits, offsets)}
        )


def _number_seed_occurrences(
    doc_idx: np.ndarray, starts: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return occurrence numbers and (anchor, linked) index pairs, including self-links, for seeds in document order.

    A seed's *level* grows with its frequency in the document. An occurrence's *run* is the contiguous sequence of
    occurrences at or above its level, and its occurrence number counts the identical runs before it. Every match lies
    within the run of its rarest seeds, which are linked to the adjacent higher-level runs. Tiles covering n words
    overlap at most n repeats, and ties go to the earliest, so an item never needs more repeats than it has words.
    """
    _, inverse, counts = np.unique(
        seeds + doc_idx, return_inverse=True, return_counts=True
    )
    levels = (np.log2(counts).astype(np.int64) // 2)[inverse]
    occurrence_nums = np.zeros(len(seeds), np.int64)
    anchor_arrays = [np.arange(len(seeds))]
    linked_arrays = [np.arange(len(seeds))]
    for level in range(1, levels.max(initial=0) + 1):
        seed_idx = np.flatnonzero(levels >= level)
        run_starts = np.flatnonzero(
            change_mask(doc_idx[seed_idx], starts[seed_idx] - np.arange(len(seed_idx)))
        )
        bounds = np.append(run_starts, len(seed_idx))
        run_ids = offsets_to_segment_ids(bounds)
        run_docs = doc_idx[seed_idx[run_starts]]
        pos_in_run = np.arange(len(seed_idx)) - run_starts[run_ids]
        run_hashes = np.add.reduceat(
            pair_hash(seeds[seed_idx].view(np.uint64), pos_in_run.view(np.uint64)),
            run_starts,
        )
        order = np.lexsort((run_hashes, run_docs))
        ranks = np.arange(len(run_starts))
        ranks[order] = ranks - np.maximum.accumulate(
            ranks * change_mask(run_docs[order], run_hashes[order])
        )
        occurrence_nums[seed_idx] = ranks[run_ids]
        for edges, direction in (
            (seed_idx[run_starts], -1),
            (seed_idx[bounds[1:] - 1], 1),
        ):
            neighbors = np.clip(edges + direction, 0, len(seeds) - 1)
            is_adjacent = (
                (doc_idx[neighbors] == run_docs)
                & (starts[neighbors] == starts[edges] + direction)
                & (levels[neighbors] == level - 1)
            )
            anchor_arrays.append(neighbors[run_ids][is_adjacent[run_ids]])
            linked_arrays.append(seed_idx[is_adjacent[run_ids]])
    return occurrence_nums, np.concatenate(anchor_arrays), np.concatenate(linked_arrays)


def _tiles_from_seeds(
    item: Sequence[int], places: Mapping[int, int], min_match: int
) -> list[Tile]:
    """Tile a text from its shared seeds alone. ``places`` maps each seed's start in the text to its start in the item.

    No other word can be part of a tile, so each gap between seeds is represented by a single ``None`` sentinel.
    """
    known_words = {
        start + k: item[item_start + k]
        for start, item_start in places.items()
        for k in range(min_match)
    }
    positions = sorted(known_words.keys() | {start + min_match for start in places})
    tiles = greedy_string_tiling(
        item, [known_words.get(position) for position in positions], min_match
    )
    return [(i, positions[j], length) for i, j, length in tiles]


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return (item start, text start, length) tiles using Running Karp-Rabin greedy string tiling (Wise, 1993).

    Each pass finds all matches of at least the search length among the unmarked words, and marks them longest first.
    If a match overlaps an existing tile, its unmarked remainder is requeued. The search length is then halved.
    """
    unmarked_item = list(item)
    unmarked_text = list(text)
    tiles: list[Tile] = []
    search_length = max(_INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = sorted(
            (-length, i, j)
            for i, j, length in _find_maximal_matches(
                unmarked_item, unmarked_text, search_length
            )
        )
        while queue:
            neg_length, i, j = heapq.heappop(queue)
            length = -neg_length
            unmarked = [
                unmarked_item[i + k] is not None and unmarked_text[j + k] is not None
                for k in range(length)
            ]
            if all(unmarked):
                unmarked_item[i : i + length] = unmarked_text[j : j + length] = [
                    None
                ] * length
                tiles.append((i, j, length))
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                if is_unmarked and len(remainder := list(run)) >= search_length:
                    heapq.heappush(
                        queue, (-len(remainder), i + remainder[0], j + remainder[0])
                    )
        if search_length == min_match:
            return sorted(tiles)
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield the matches of at least ``search_length`` unmarked words that cannot be extended in either direction."""
    item_starts = defaultdict(list)
    for i, hash_value in _rolling_hashes(item, search_length):
        item_starts[hash_value].append(i)

    def is_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= j < len(text)
            and item[i] is not None
            and item[i] == text[j]
        )

    for j, hash_value in _rolling_hashes(text, search_length) if item_starts else ():
        for i in item_starts.get(hash_value, ()):
            if not is_match(i - 1, j - 1):
                length = 0
                while is_match(i + length, j + length):
                    length += 1
                if length >= search_length:
                    yield i, j, length


def _rolling_hashes(words: list[int | None], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start position and Karp-Rabin hash of each window of ``width`` unmarked words."""
    oldest_weight = pow(_BASE, width, _MODULUS)
    hash_value = 0
    run_length = 0
    for i, word in enumerate(words):
        if word is None:
            hash_value = run_length = 0
            continue
        run_length += 1
        hash_value = (
            hash_value * _BASE
            + word
            - (oldest_weight * words[i - width] if run_length > width else 0)
        ) % _MODULUS
        if run_length >= width:
            yield i - width + 1, hash_value
