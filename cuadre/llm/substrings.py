"""Deduplicate repeated word windows using recompression.

Recompression alternately replaces runs of one symbol, and pairs of a "left" and a "right" symbol, with new symbols.
A symbol is identified by a hash of what it replaces and its side is derived from that hash, so all tasks agree on both
without a shared dictionary. Identical spans of text are therefore parsed identically, except near their boundaries.
Each symbol records the *context* of words that determined it, and a window's *anchor* is the longest symbol whose
context lies inside the window. Equal windows always have equal anchors.

Two Spark rounds then compare hashes across the corpus (see :mod:`cuadre.llm.shards`):

1. Count the anchors. A window whose anchor occurs only once is unique, which prunes most windows.
2. Encode each window that has a shared anchor as a sequence of the highest-level symbols whose contexts lie inside it.
   Windows are equal if and only if these sequences are, so every occurrence after the first is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.llm.shards import (
    SHARD_BYTES,
    Shards,
    assign_buckets,
    pack_requests,
    reply,
    get_source_shards,
    unpack_column,
)
from cuadre.llm.words import (
    VERBATIM,
    TokenizedTexts,
    change_mask,
    range_mask,
    to_list_array,
    mix64,
    sizes_to_offsets,
    offsets_to_segment_ids,
    pair_hash,
)

# Shorter symbols are too common in a corpus to prune any windows.
_MIN_ANCHOR_LENGTH = 3
# Anchors depend only on local context, so a text can be parsed in overlapping chunks that fit in the CPU cache.
_WORDS_PER_PIECE = 2**16
# Odd multipliers for computing two independent polynomial hashes of a symbol sequence.
_HASH_MULTIPLIERS = np.array([[0xD6E8FEB86659FD93], [0xA0761D6478BD642F]], np.uint64)
_RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_windows(
    documents: DataFrame, width: int = 20, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every word covered by a window of ``width`` consecutive words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace. Earlier means a smaller ``doc_id``, or a smaller start position in the same
    document; windows are compared before any removal. Each input row yields ``doc_id``, the remaining words joined by
    spaces as ``text``, ``n_words``, ``n_removed`` and the half-open word ranges that were ``removed``. Windows match
    when they share a bucket and a 64-bit fingerprint, with a false positive rate of about one window in 10**14.

    Null texts are treated as empty, and long texts are not truncated. Every row is a separate document: null ids sort
    last, ties on id are broken by text hash, and one copy of a duplicated row keeps its words. Other columns are
    ignored, and empty input gives empty output.
    """
    if width < 1:
        raise ValueError("A window has at least one word.")
    shards = Shards.of(documents, shard_bytes)
    anchor_totals = shards.totals(partial(_count_anchors, width=width))
    candidates = shards.ask(
        partial(_find_candidate_windows, width=width, buckets=shards.count),
        anchor_totals,
    )
    return shards.apply_with(
        shards.answer(candidates, _find_duplicate_windows),
        partial(_remove_duplicate_windows, width=width),
        _RESULT_SCHEMA,
    )


def _find_anchor_runs(
    words: TokenizedTexts, word_hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return all window starts, and the anchor hash and length of each run of windows sharing an anchor occurrence."""
    anchor_hashes = np.zeros(len(word_hashes), np.uint64)
    anchor_positions = np.zeros(len(word_hashes), np.int64)
    for offset in range(0, len(word_hashes), _WORDS_PER_PIECE):
        chunk_hashes, chunk_positions = anchors(
            word_hashes[offset : offset + _WORDS_PER_PIECE + width], width
        )
        anchor_hashes[offset : offset + _WORDS_PER_PIECE] = chunk_hashes[
            :_WORDS_PER_PIECE
        ]
        anchor_positions[offset : offset + _WORDS_PER_PIECE] = (
            chunk_positions[:_WORDS_PER_PIECE] + offset
        )
    starts = np.flatnonzero(words.window_starts(width))
    run_starts = np.flatnonzero(
        change_mask(anchor_hashes[starts], anchor_positions[starts])
    )
    return (
        starts,
        anchor_hashes[starts[run_starts]],
        np.diff(run_starts, append=len(starts)),
    )


def _count_anchors(rows: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts.of(rows["text"], VERBATIM)
    return np.unique(
        _find_anchor_runs(words, words.hashes(), width)[1], return_counts=True
    )


def _find_candidate_windows(
    rows: pa.RecordBatch, anchor_totals: np.ndarray, width: int, buckets: int
) -> pa.Table:
    """Fingerprint the windows with shared anchors. Only a shard's first occurrence of each is compared across shards.

    The rest are known duplicates. They go to the shard's own bucket with the sentinel key 0, so that no bucket
    receives more than one window per fingerprint from a shard.
    """
    words = TokenizedTexts.of(rows["text"], VERBATIM)
    word_hashes = words.hashes()
    starts, run_hashes, run_lengths = _find_anchor_runs(words, word_hashes, width)
    starts = starts[
        np.repeat(
            anchor_totals[np.unique(run_hashes, return_inverse=True)[1]] > 1,
            run_lengths,
        )
    ]
    routing_hashes, fingerprints = sequence_fingerprints(word_hashes, starts, width)
    order = np.argsort(routing_hashes, kind="stable")
    starts = starts[order]
    routing_hashes = routing_hashes[order]
    fingerprints = fingerprints[order].view(np.int64)
    is_first = change_mask(routing_hashes, fingerprints)
    doc_ids = (
        rows["doc_id"]
        .fill_null(np.iinfo(np.int64).max)
        .to_numpy()[offsets_to_segment_ids(words.offsets)]
    )
    duplicate_starts = np.sort(starts[~is_first]).astype(np.int32)
    starts = starts[is_first].astype(np.int32)
    sentinels = np.zeros(len(duplicate_starts), np.int64)
    local_bucket = np.full(len(duplicate_starts), rows["shard"][0].as_py(), np.int32)
    return pa.concat_tables(
        [
            pack_requests(
                rows,
                assign_buckets(routing_hashes[is_first], buckets),
                keys=fingerprints[is_first],
                doc_ids=doc_ids[starts],
                starts=starts,
            ),
            pack_requests(
                rows,
                local_bucket,
                keys=sentinels,
                doc_ids=sentinels,
                starts=duplicate_starts,
            ),
        ]
    )


def _find_duplicate_windows(suspects: pa.Table) -> pa.Table:
    """Respond with the start of each window that is not the first occurrence of its fingerprint."""
    fingerprints = unpack_column(suspects, "keys")
    order = np.lexsort(
        (get_source_shards(suspects), unpack_column(suspects, "doc_ids"), fingerprints)
    )
    is_duplicate = fingerprints == 0
    is_duplicate[order[~change_mask(fingerprints[order])]] = True
    return reply(suspects, unpack_column(suspects, "starts"), is_duplicate)


def _remove_duplicate_windows(
    rows: pa.RecordBatch, repeats: np.ndarray, width: int
) -> pa.Table:
    words = TokenizedTexts.of(rows["text"], VERBATIM)
    doc_idx = offsets_to_segment_ids(words.offsets)
    is_removed = range_mask(len(doc_idx), repeats, repeats + width)
    bounds = np.append(np.flatnonzero(change_mask(is_removed, doc_idx)), len(doc_idx))
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    doc_offsets = words.offsets[doc_idx[starts]]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text": words.joined(~is_removed),
            "n_words": np.diff(words.offsets),
            "n_removed": np.diff(sizes_to_offsets(is_removed)[words.offsets]),
            "removed": to_list_array(spans, np.searchsorted(starts, words.offsets)),
        }
    )


def anchors(word_hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor's hash and context start for the window that begins at each word.

    A window with no sufficiently long symbol gets hash 0 and its own start position.
    """
    symbol_hashes, _, sizes, context_first, context_last = (
        np.concatenate(column) for column in zip(*_recompress(word_hashes, width))
    )
    symbol_ids = np.arange(1, len(symbol_hashes) + 1)
    priority = (
        sizes.astype(np.int64) << 48
        | (symbol_hashes >> np.uint64(48)).view(np.int64) << 32
        | symbol_ids
    )
    # A symbol can anchor the windows that start from `context_last - width + 1` to `context_first`. Use a reverse
    # sparse table: cover that range with two power-of-two blocks, then push each block's highest priority down to its
    # halves. Start positions are offset by `width`.
    block_levels = np.log2(width - (context_last - context_first)).astype(np.int64)
    sparse_table = np.zeros((width.bit_length(), len(word_hashes) + width), np.int64)
    for block_starts in (
        context_last + 1,
        context_first + width + 1 - (1 << block_levels),
    ):
        np.maximum.at(
            sparse_table.ravel(),
            block_levels * sparse_table.shape[1] + block_starts,
            priority,
        )
    for level in reversed(range(len(sparse_table) - 1)):
        half = 1 << level
        np.maximum(
            sparse_table[level], sparse_table[level + 1], out=sparse_table[level]
        )
        np.maximum(
            sparse_table[level, half:],
            sparse_table[level + 1, :-half],
            out=sparse_table[level, half:],
        )
    anchor_ids = sparse_table[0, width:] & 0xFFFFFFFF
    return np.insert(symbol_hashes, 0, 0)[anchor_ids], np.where(
        anchor_ids > 0,
        np.insert(context_first, 0, 0)[anchor_ids],
        np.arange(len(word_hashes)),
    )


def sequence_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Compute two independent hashes of each window's symbol sequence. ``starts`` must be in ascending order."""
    in_window = range_mask(len(word_hashes), starts, starts + width)
    word_hashes = word_hashes[in_window]
    starts = sizes_to_offsets(in_window)[starts]
    fingerprints = np.empty((len(_HASH_MULTIPLIERS), len(starts)), np.uint64)
    for offset in range(0, len(word_hashes), _WORDS_PER_PIECE):
        chunk = slice(*np.searchsorted(starts, [offset, offset + _WORDS_PER_PIECE]))
        fingerprints[:, chunk] = _hash_symbol_sequences(
            word_hashes[offset : offset + _WORDS_PER_PIECE + width],
            starts[chunk] - offset,
            width,
        )
    return fingerprints


def _hash_symbol_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash all windows in lockstep, greedily taking the longest symbol whose context fits the window, else one word."""
    positions = np.arange(len(word_hashes))
    levels = [
        (word_hashes, positions, np.ones_like(positions), positions, positions),
        *_recompress(word_hashes, width),
    ]
    symbol_hashes, _, sizes, context_first, context_last = (
        np.concatenate(column) for column in zip(*levels)
    )
    # Symbols that start at the same word form a linked list, from the highest level down to the word itself.
    top_symbol = np.zeros_like(positions)
    next_lower = []
    n_symbols = 0
    for _, symbol_starts, *_ in levels:
        next_lower.append(top_symbol[symbol_starts])
        top_symbol[symbol_starts], n_symbols = np.arange(
            n_symbols, n_symbols + len(symbol_starts)
        ), n_symbols + len(symbol_starts)
    next_lower = np.concatenate(next_lower)

    result = np.ones((len(_HASH_MULTIPLIERS), len(starts)), np.uint64)
    window_idx = np.arange(len(starts))
    cursors = starts
    acc = result
    while len(window_idx):
        symbol_idx = top_symbol[cursors]
        pending = np.arange(len(window_idx))
        while len(pending):
            candidates = symbol_idx[pending]
            pending_starts = starts[pending]
            pending = pending[
                (context_first[candidates] < pending_starts)
                | (context_last[candidates] >= pending_starts + width)
            ]
            symbol_idx[pending] = next_lower[symbol_idx[pending]]
        acc = acc * _HASH_MULTIPLIERS + symbol_hashes[symbol_idx]
        cursors = cursors + sizes[symbol_idx]
        if (done := cursors == starts + width).any():
            result[:, window_idx[done]], active = acc.compress(
                done, axis=1
            ), np.flatnonzero(~done)
            window_idx = window_idx[active]
            starts = starts[active]
            cursors = cursors[active]
            acc = acc.take(active, axis=1)
    return mix64(result)


def _recompress(
    word_hashes: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hash, start, size, and first and last context positions of each candidate anchor, level by level.

    Texts may be concatenated, since a context that crosses a text boundary never fits inside a window.
    """
    n_words = len(word_hashes)
    left_sentinel = np.int32(-width)
    right_sentinel = np.int32(n_words + width)
    symbol_hashes, starts = word_hashes, np.arange(n_words, dtype=np.int32)
    context_first = context_last = starts

    def select_anchor_candidates(new_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        sizes = np.append(starts, np.int32(n_words))[new_idx + 1] - starts[new_idx]
        is_valid = (context_last[new_idx] - context_first[new_idx] < width) & (
            sizes >= _MIN_ANCHOR_LENGTH
        )
        return (
            symbol_hashes[new_idx[is_valid]],
            starts[new_idx[is_valid]],
            sizes[is_valid],
            context_first[new_idx[is_valid]],
            context_last[new_idx[is_valid]],
        )

    for level in count():
        if not (context_last - context_first < width).any():
            return

        # Run compression. One differing word usually proves that an adjacent symbol is different; otherwise its full
        # context is needed.
        ends = np.append(starts[1:], np.int32(n_words))
        context_first = np.where(
            change_mask(word_hashes[ends - 1]),
            np.minimum(context_first, starts - 1),
            np.roll(context_first, 1),
        )
        context_last = np.where(
            np.roll(change_mask(word_hashes[starts]), -1),
            np.maximum(context_last, ends),
            np.roll(context_last, -1),
        )
        context_first[0], context_last[-1] = left_sentinel, right_sentinel
        group_starts = np.flatnonzero(change_mask(symbol_hashes))
        run_lengths = np.diff(group_starts, append=len(symbol_hashes))
        symbol_hashes, starts, context_first, context_last = (
            symbol_hashes[group_starts],
            starts[group_starts],
            context_first[group_starts],
            context_last[group_starts + run_lengths - 1],
        )
        runs = np.flatnonzero(run_lengths > 1)
        symbol_hashes[runs] = pair_hash(
            symbol_hashes[runs], run_lengths[runs].view(np.uint64)
        )
        yield select_anchor_candidates(runs)

        # Pair compression. Merging a left symbol depends on its successor, and a right symbol on its predecessor.
        is_left = mix64(symbol_hashes + np.uint64(level)).view(np.int64) < 0
        context_first = np.where(
            is_left, context_first, np.insert(context_first[:-1], 0, left_sentinel)
        )
        context_last = np.where(
            is_left, np.append(context_last[1:], right_sentinel), context_last
        )
        is_pair_start = np.append(is_left[:-1] & ~is_left[1:], False)
        group_starts = np.flatnonzero(~np.roll(is_pair_start, 1))
        pairs = np.flatnonzero(is_pair_start[group_starts])
        symbol_hashes[group_starts[pairs]] = pair_hash(
            symbol_hashes[group_starts[pairs]], symbol_hashes[group_starts[pairs] + 1]
        )
        symbol_hashes, starts, context_first, context_last = (
            symbol_hashes[group_starts],
            starts[group_starts],
            context_first[group_starts],
            context_last[group_starts],
        )
        yield select_anchor_candidates(pairs)
