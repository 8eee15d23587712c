"""Exact substring deduplication using suffix arrays and the Burrows-Wheeler transform (BWT).

A corpus-wide suffix array does not fit in one task, so Spark first co-locates suffixes that could match. A *window* is
the substring of the minimum length at a given position, and its *anchor* is its minimizer: the smallest hash of a
shorter substring inside it. Equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*
(the ``piece`` column). All segments of a repeated anchor are shuffled to one task, deduplicated and with a copy count.
Anchors whose first occurrences are close together share a *search group* (the ``team`` column), so that the segments of
a long repeat can be concatenated without duplicating their overlap.

Each task builds a suffix array over its segments and derives the longest common prefix (LCP) array from the BWT. Row
intervals are extended backwards breadth first, which yields all LCP values of 0, then of 1, and so on (Beller, Gog,
Ohlebusch and Schnattinger, 2013). The search stops at the minimum length; rows still tied then start equal windows.

Frequent text causes skew: a line found in a third of all documents gives its anchor too many segments for one task.
Those segments (flagged ``crowded``) are treated as separate texts and split recursively using longer anchors, up to the
full window length if necessary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from cuadre.functions.sql import aliased_columns, with_pushdown_barrier
from cuadre.llm.corpus import select_keyed_texts, settle, ensure_parallelism
from cuadre.llm.words import (
    change_mask,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    slice_batches,
)
from cuadre.operators.skew import join_null_safe

Batches = Iterator[pa.RecordBatch]

GROUP_BYTES = 2**17
# Approximate input size of one BWT. Building it takes about 80 times as much memory.
_BLOCK_BYTES = 2**18
_TASK_BYTES = 2**24
_HASHED_BYTES = 2**17
# Number of prefix bytes that fit in the initial sort key alongside a position.
_INITIAL_ANCHOR_BYTES = 5
# Each recursive split divides the number of candidate anchor positions per window by this factor.
_NARROWING_FACTOR = 8
_HASH_BASE = 0x9E3779B97F4A7C15
_SEARCH_GROUP_SIZE = 16
# Salt the join key to spread out a segment's copies. The salts in use must fit in a 64-bit mask.
_NUM_SALTS = 64
_PASSTHROUGH_COLUMNS = ("size", "piece", "copies", "team", "crowded")
_STARTS_SCHEMA = "piece binary, first int, last int"


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 400, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span two.
    Each input row yields its ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as half-open UTF-8
    byte ranges, the ``kept`` bytes, and those bytes decoded as ``text``, with partial characters replaced by U+FFFD.

    Null text is treated as empty, long text is not truncated, and invalid UTF-8 is processed as is. Every row counts as
    a document, including null and duplicate rows, so a duplicate row counts as a repeat. Other columns are ignored, and
    empty input gives empty output. ``group_bytes`` limits the bytes one anchor sends to a task and does not affect the
    result.
    """
    if min_length < 1:
        raise ValueError("A repeated string has at least one byte.")
    rows = select_keyed_texts(documents).selectExpr(
        "key AS owner", "CAST(text AS BINARY) AS text"
    )
    texts = (
        ensure_parallelism(rows)
        .filter(f"length(text) >= {min_length}")
        .selectExpr("*", "1L AS copies")
    )
    starts = _find_repeated_ranges(
        texts, min_length, min_length - min_length // 4, group_bytes
    )
    ends_expr = f"transform(lasts, last -> last + {min_length}) AS ends"
    spans = _merge_ranges(starts, "owner", gap=min_length).selectExpr(
        "owner", "firsts AS begins", ends_expr
    )
    return _remove_spans(rows.join(spans, "owner", "left"))


def _find_repeated_ranges(
    texts: DataFrame, length: int, places: int, group_bytes: int
) -> DataFrame:
    """Return each ``owner``'s ranges of repeated window start positions, from ``first`` to ``last`` inclusive.

    ``texts`` has the columns ``owner``, ``text`` and ``copies``. ``places`` is the number of candidate anchor positions
    per window.
    """
    owner_type = texts.schema["owner"].dataType.simpleString()
    schema = f"owner {owner_type}, copies long, start int, size int, anchor long, recurs boolean, piece binary"
    segments = settle(
        texts.mapInArrow(
            partial(_split_into_segments, length=length, places=places), schema
        )
    )
    segments = segments.selectExpr("*", f"pmod(hash(owner), {_NUM_SALTS}) AS salt")
    candidates = settle(_find_candidate_segments(segments, places, group_bytes))
    n_bytes, n_skewed = candidates.selectExpr(
        "sum(IF(crowded, 0, size))", "count_if(crowded)"
    ).first()
    segment_texts = settle(_with_segment_text(candidates, texts, length))

    n_partitions = max(
        (n_bytes or 0) // _TASK_BYTES,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = (
        segment_texts.filter("NOT crowded")
        .repartition(n_partitions, "team")
        .sortWithinPartitions("team", "source", "start")
    )
    repeats = partitioned.mapInArrow(
        partial(_find_repeated_windows, length=length), _STARTS_SCHEMA
    )
    if n_skewed:
        skewed = ensure_parallelism(
            segment_texts.filter("crowded").selectExpr(
                "piece AS owner", "text", "copies"
            )
        )
        repeats = repeats.union(
            _find_repeated_ranges(
                skewed, length, max(places // _NARROWING_FACTOR, 1), group_bytes
            )
        )
    salt_expr = f"explode(filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)) AS salt"
    ranges = settle(
        _merge_ranges(repeats, "piece", gap=1).join(
            candidates.select("piece", "salts"), "piece"
        )
    )
    salted_ranges = ranges.selectExpr("piece", "firsts", "lasts", salt_expr)
    return (
        join_null_safe(
            segments.select("piece", "salt", "owner", "start"),
            salted_ranges,
            ["piece", "salt"],
            "inner",
        )
        .selectExpr("owner", "start", "inline(arrays_zip(firsts, lasts))")
        .selectExpr("owner", "start + firsts AS first", "start + lasts AS last")
    )


def _find_candidate_segments(
    cuts: DataFrame, places: int, group_bytes: int
) -> DataFrame:
    """Return one occurrence of each distinct segment with a repeated anchor, with its ``team`` and ``salts`` mask."""
    segments = cuts.groupBy("anchor", "piece", "size").agg(
        *aliased_columns(
            copies="sum(copies)",
            recurs="bool_or(recurs)",
            salts="bit_or(shiftleft(1L, salt))",
        ),
        *aliased_columns(place="min(struct(owner, start))"),
    )
    anchors = segments.groupBy("anchor").agg(
        *aliased_columns(
            load="sum(size)",
            shared="sum(copies) > 1 OR bool_or(recurs)",
            earliest="min(place)",
        )
    )
    # On average, places / 2 consecutive windows share an anchor.
    locality_key = f"xxhash64(earliest.owner, earliest.start DIV {_SEARCH_GROUP_SIZE * places // 2})"
    group_key = (
        f"IF(load <= {group_bytes // _SEARCH_GROUP_SIZE}, {locality_key}, anchor)"
    )
    is_skewed = f"load > {group_bytes}" if places > 1 else "false"
    groups = anchors.filter("shared").select(
        "anchor", *aliased_columns(team=group_key, crowded=is_skewed)
    )
    return join_null_safe(segments, groups, ["anchor"], "inner").select(
        "place.owner", "place.start", *_PASSTHROUGH_COLUMNS, "salts"
    )


def _with_segment_text(
    candidates: DataFrame, texts: DataFrame, length: int
) -> DataFrame:
    """Add each segment's ``text``, trimming its overlap with the next segment of the same ``team`` and ``source``."""
    parts_expr = (
        f"sort_array(collect_list(struct(start, {', '.join(_PASSTHROUGH_COLUMNS)})))"
    )
    segments_by_owner = candidates.groupBy("owner").agg(
        *aliased_columns(parts=parts_expr)
    )
    n_windows = f"part.size - {length - 1}"
    next_part = "get(parts, i + 1)"
    overlaps_next = f"NOT part.crowded AND {next_part}.team = part.team AND {next_part}.start = part.start + {n_windows}"
    text_expr = f"substring(text, part.start + 1, IF({overlaps_next}, {n_windows}, part.size)) AS text"
    joined = texts.select("owner", "text").join(segments_by_owner, "owner")
    joined = joined.selectExpr(
        "owner",
        f"transform(parts, (part, i) -> struct(part AS part, {text_expr})) AS parts",
    )
    sources = joined.dropDuplicates(["owner"]).selectExpr(
        "monotonically_increasing_id() AS source", "parts"
    )
    return sources.selectExpr("source", "inline(parts)").select(
        "source", "part.*", "text"
    )


def _merge_ranges(starts: DataFrame, key: str, gap: int) -> DataFrame:
    """Merge each key's ranges that are at most ``gap`` apart, returning sorted ``firsts`` and ``lasts`` arrays."""
    ranges = starts.groupBy(key).agg(
        *aliased_columns(runs="sort_array(collect_set(struct(first, last)))")
    )
    return ranges.selectExpr(
        key,
        f"filter(runs, (run, i) -> i = 0 OR run.first > runs[i - 1].last + {gap}).first AS firsts",
        f"filter(runs, (run, i) -> i = size(runs) - 1 OR runs[i + 1].first > run.last + {gap}).last AS lasts",
    )


def _remove_spans(rows: DataFrame) -> DataFrame:
    gap = "CAST(substring(text, since + 1, until - since) AS STRING)"
    gaps = f"zip_with(array_prepend(ends, 0), array_append(begins, length(text)), (since, until) -> {gap})"
    spans = "zip_with(begins, ends, (since, until) -> named_struct('start', since, 'end', until))"
    return with_pushdown_barrier(
        rows, "kept", f"nvl2(begins, CAST(array_join({gaps}, '') AS BINARY), text)"
    ).selectExpr(
        "owner.doc_id",
        "CAST(length(text) AS BIGINT) AS n_bytes",
        "CAST(length(text) - length(kept) AS BIGINT) AS n_removed",
        f"coalesce({spans}, array()) AS spans",
        "kept",
        "make_valid_utf8(CAST(kept AS STRING)) AS text",
    )


def _split_into_segments(batches: Batches, length: int, places: int) -> Batches:
    """Split texts into segments keyed by a 128-bit hash. ``recurs`` flags anchors that may repeat within a segment."""
    for batch in slice_batches(batches, _HASHED_BYTES):
        data, offsets = get_bytes_and_offsets(batch["text"])
        hashes = _rolling_hashes(data, length - places + 1)
        min_hashes = _sliding_minimum(hashes, places)
        text_ids, starts, n_windows = _find_anchor_runs(
            min_hashes, offsets, length, 2 * places
        )
        anchors, sizes = min_hashes[starts], n_windows + length - 1
        sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
        digests = [
            xxhash.xxh3_128_digest(data[pos : pos + size])
            for pos, size in zip(starts.tolist(), sizes.tolist())
        ]
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(text_ids),
                "copies": batch["copies"].take(text_ids),
                "start": (starts - offsets[text_ids]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "recurs": np.searchsorted(sorted_hashes, anchors, "right")
                - np.searchsorted(sorted_hashes, anchors)
                > 1,
                "piece": pa.array(digests, pa.binary()),
            }
        )


def _rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash the ``width`` bytes starting at each position."""
    span = min(width, 8)
    uint64_view = np.ndarray(len(data) - span + 1, "<u8", data + bytes(8), strides=1)
    hashes = mix64(uint64_view & np.uint64(2 ** (8 * span) - 1))
    while span < width:
        step = min(span, width - span)
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_BASE, span, 2**64)) + hashes[step:]
        )
        span += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _find_anchor_runs(
    anchors: np.ndarray, offsets: np.ndarray, length: int, max_windows: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and window count of each same-anchor run in a text, split at ``max_windows``."""
    stops = offsets[1:] - length + 1
    bounds = np.unique(
        np.concatenate((np.flatnonzero(change_mask(anchors)), offsets[:-1], stops))
    )
    text_ids = np.searchsorted(offsets, bounds[:-1], "right") - 1
    run_offsets = sizes_to_offsets(
        np.where(bounds[:-1] < stops[text_ids], -(-np.diff(bounds) // max_windows), 0)
    )
    run_ids = offsets_to_segment_ids(run_offsets)
    starts = bounds[run_ids] + max_windows * (
        np.arange(len(run_ids)) - run_offsets[run_ids]
    )
    return (
        text_ids[run_ids],
        starts,
        np.minimum(bounds[run_ids + 1] - starts, max_windows),
    )


def _find_repeated_windows(batches: Batches, length: int) -> Batches:
    """Yield the ranges of repeated windows in each segment. Input must be sorted by search group, source and start."""
    for block in _blocks(batches):
        data, offsets = get_bytes_and_offsets(block["text"])
        text = np.frombuffer(data, np.uint8)
        suffix_array = build_suffix_array(text, length)
        matches_previous = (
            build_lcp_array(np.roll(text, 1)[suffix_array], length) == length
        )
        # A suffix counts once per copy of its segment, or not at all if its window would run past the segment's end.
        n_windows = block["size"].to_numpy() - length + 1
        run_lengths = np.column_stack((n_windows, np.diff(offsets) - n_windows)).ravel()
        weights = np.column_stack(
            (np.minimum(block["copies"].to_numpy(), 2), np.zeros_like(n_windows))
        ).ravel()
        occurrences = np.repeat(weights.astype(np.int8), run_lengths)[suffix_array]
        rows = np.flatnonzero(occurrences > 0)
        interval_ids = np.cumsum(~matches_previous, dtype=np.int32)[rows]
        positions = np.sort(
            suffix_array[rows].compress(
                np.bincount(interval_ids, occurrences[rows])[interval_ids] > 1
            )
        )
        segment_ids = np.searchsorted(offsets, positions, "right") - 1
        is_start = change_mask(positions - np.arange(len(positions)), segment_ids)
        local_pos = (positions - offsets[segment_ids]).astype(np.int32)
        digests = block["piece"].take(segment_ids[is_start])
        yield pa.record_batch(
            {
                "piece": digests,
                "first": local_pos[is_start],
                "last": local_pos[np.roll(is_start, -1)],
            }
        )


def _blocks(batches: Batches) -> Batches:
    """Rebatch rows into blocks of roughly equal size without splitting a search group."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*remainder, batch])
        group_starts = np.flatnonzero(change_mask(rows["team"].to_numpy()))
        bounds = group_starts[
            change_mask(
                sizes_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
                    group_starts
                ]
                // _BLOCK_BYTES
            )
        ]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield rows.slice(start, end - start)
        remainder = [rows.slice(bounds[-1])]
    yield from remainder


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a circular text by prefix doubling, sorting on at least the first ``depth`` bytes.

    A position's rank is the first row of its group of ties. Only rows that are still tied are sorted again.
    """
    bits = len(text).bit_length()
    suffix_array = np.arange(len(text))
    rows = np.arange(len(text))
    ranks = np.empty(len(text), np.int32)
    keys = np.ndarray(
        len(text), ">u8", np.resize(text, len(text) + 7), strides=1
    ) >> np.uint64(64 - 8 * _INITIAL_ANCHOR_BYTES)
    keys = keys.view(np.int64)
    positions = suffix_array.copy()
    prefix_length = _INITIAL_ANCHOR_BYTES
    while True:
        if 3 * bits < 64:
            # Pack the key and position into one integer, as a plain sort is several times faster than argsort.
            keys = keys << bits | positions
            keys.sort()
            keys, positions = keys >> bits, keys & (2**bits - 1)
        else:
            sort_order = np.argsort(keys)
            keys = keys[sort_order]
            positions = positions[sort_order]
        suffix_array[rows] = positions
        is_group_start = change_mask(keys)
        tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        if prefix_length >= depth or not len(tied):
            return suffix_array
        first_rows = np.maximum.accumulate(rows * is_group_start)
        ranks[positions] = first_rows
        rows, positions = rows[tied], positions[tied]
        keys = first_rows[tied] << bits | np.roll(ranks, -prefix_length)[positions]
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Build the LCP array from a BWT: each row's common prefix length with the previous row, capped at ``limit``.

    Rows that share a prefix form an interval. Each distinct BWT byte in the interval extends the prefix backwards, and
    LF-mapping its first and last occurrences gives the interval of the longer prefix. If the LCP value at that
    interval's end is still unset, it equals the length of the shorter prefix. Only those intervals are extended
    further, so each boundary between rows is visited once.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_bucket_start = change_mask(bwt[sort_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.where(is_bucket_start, -1, np.roll(sort_order, 1))
    next_occurrence[sort_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([[0], [size]], np.int32)
    for depth in range(limit):
        widths = ends - starts
        rows = np.repeat(ends - np.cumsum(widths), widths)
        rows += np.arange(len(rows))
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(starts, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(ends, widths))
        # Intervals of equal-length prefixes are disjoint, so their starts and ends can be sorted independently.
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp.take(ends) == limit)
        starts, ends = starts[unvisited], ends[unvisited]
        if not len(ends):
            break
        lcp[ends] = depth
    return lcp[:size]
