"""SentencePiece BPE encoding and decoding, using vectorised merge rounds.

Each task concatenates the distinct words of a batch into one symbol array. In each round it finds every word's
best-ranked pair with a segmented minimum, merges the leftmost such pair in all words at once, and compacts the
array. Words with no mergeable pairs left are removed. The ``sentencepiece`` library only reads the model file.

No shuffle is needed, and each task processes one slice of a batch at a time.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.llm.corpus import TEXT, ensure_parallelism
from cuadre.llm.words import (
    change_mask,
    flat,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    get_bytes_and_offsets,
    slice_batches,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
_NO_PAIR = 2**30
_IDS_PER_SLICE = 2**19
# Fall back to sequential merging when a round would merge fewer than one in this many candidate pairs.
_STALL_THRESHOLD = 256


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as arrays. Its size depends on the model file, not on the corpus."""

    begin: int
    end: int
    longest_piece: int
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pd.Index
    pair_ids: np.ndarray
    pair_ranks: np.ndarray
    surfaces: pa.Array
    spaced: np.ndarray
    silent: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a BPE model with byte fallback and no text normalisation. Defaults to the model in TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(len(model)))
        pieces = model.id_to_piece(ids)
        is_byte = model.is_byte(ids)
        is_control = model.is_control(ids)
        normal_piece_ids = {
            pieces[i]: i
            for i in ids
            if not (is_byte[i] or is_control[i] or model.is_unknown(i))
        }
        probe = " A  ﬁ\t"
        if (
            sum(is_byte) != 256
            or any(model.is_unused(ids))
            or model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER)
            or any(
                _SPACE_MARKER in piece.lstrip(_SPACE_MARKER)
                or not set(piece) <= normal_piece_ids.keys()
                for piece in normal_piece_ids
            )
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that splits unnormalised text at spaces."
            )

        merges = {
            normal_piece_ids[piece[:split_pos]] << 32
            | normal_piece_ids[piece[split_pos:]]: merged_id
            for piece, merged_id in normal_piece_ids.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in normal_piece_ids
            and piece[split_pos:] in normal_piece_ids
        }
        # Pieces with equal scores get equal ranks, so ties are broken by position.
        ranks = np.unique(-np.array(model.get_score(ids)), return_inverse=True)[1]
        pair_ids = np.array(list(merges.values()), np.int64)
        # Out-of-vocabulary characters get placeholder ids (vocabulary size + code point) until byte fallback runs.
        character_ids = np.arange(
            len(ids), len(ids) + sys.maxunicode + 1, dtype=np.int32
        )
        for piece, piece_id in normal_piece_ids.items():
            if len(piece) == 1:
                character_ids[ord(piece.replace(_SPACE_MARKER, " "))] = piece_id
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)], np.int32
        )
        surfaces = [
            b"" if is_control[i] else pieces[i].replace(_SPACE_MARKER, " ").encode()
            for i in ids
        ]
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        for value, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([value])
        return cls(
            begin=model.bos_id(),
            end=model.eos_id(),
            longest_piece=max(map(len, normal_piece_ids)),
            character_ids=character_ids,
            byte_ids=byte_ids,
            pairs=pd.Index(list(merges), dtype=np.int64),
            pair_ids=pair_ids,
            pair_ranks=np.append(ranks[pair_ids], _NO_PAIR),
            surfaces=pa.array(surfaces, pa.large_binary()),
            spaced=np.array([piece.startswith(_SPACE_MARKER) for piece in pieces]),
            silent=np.array(is_control),
        )


def encode(
    documents: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Add or replace ``ids``: the token ids of each full ``text``, wrapped in BOS and EOS if ``with_ends`` is set.

    Null text is treated as empty, and invalid UTF-8 as replacement characters. Pairs with equal scores merge leftmost
    first. All rows and other columns are preserved, including null and duplicate rows.
    """
    return _encode_documents(documents, model, with_ends, ids="array<int>")


def round_trip(
    documents: DataFrame, model: PieceModel, with_ends: bool = True
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in a single pass, using half as many Python workers."""
    return _encode_documents(
        documents, model, with_ends, ids="array<int>", decoded="string"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from each row's ``ids``.

    A null list decodes to an empty string, control ids produce no output, and each byte piece that is not part of a
    valid character becomes U+FFFD. A null or out-of-range id raises an error.
    """
    model_broadcast = encoded.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in map(flat, batches):
            bounds = np.append(
                np.flatnonzero(change_mask(offsets[:-1] // _IDS_PER_SLICE)),
                len(offsets) - 1,
            )
            for slice_offsets in (
                offsets[start : end + 1] for start, end in zip(bounds[:-1], bounds[1:])
            ):
                yield _decode_ids(
                    ids[slice_offsets[0] : slice_offsets[-1]],
                    slice_offsets - slice_offsets[0],
                    PieceModel(**model_broadcast.value),
                )

    return encoded.withColumn("decoded", decode_batches("ids"))


def _encode_documents(
    documents: DataFrame, model: PieceModel, with_ends: bool, **output_types: str
) -> DataFrame:
    model_broadcast = documents.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in output_types.items())
    )
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = PieceModel(**model_broadcast.value)
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            ids = _encode_texts(batch["text"], local_model, with_ends)
            decoded = (
                [_decode_ids(*flat(ids), local_model)]
                if "decoded" in output_types
                else []
            )
            yield pa.StructArray.from_arrays([ids, *decoded], list(output_types))

    # Wrap the UDF in a generator so it is evaluated once, however many downstream expressions reference its result.
    result = F.inline(F.array(encode_batches(F.make_valid_utf8(F.expr(TEXT)))))
    return ensure_parallelism(documents).drop(*output_types).select("*", result)


def _encode_texts(texts: pa.Array, model: PieceModel, with_ends: bool) -> pa.ListArray:
    words, word_offsets = _split(texts)
    words = words.dictionary_encode()
    ids, id_offsets = flat(_encode_words(words.dictionary, model).take(words.indices))
    offsets = id_offsets[word_offsets]
    if with_ends:
        ids = np.insert(
            ids,
            np.repeat(offsets, 2)[1:-1],
            np.tile([model.begin, model.end], len(texts)),
        )
        offsets = offsets + 2 * np.arange(len(offsets))
    return to_list_array(ids, offsets)


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each non-empty text with a space and split before each run of spaces, a boundary no piece can cross."""
    texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARKER, " ")
    data, text_starts = get_bytes_and_offsets(
        pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return words, np.searchsorted(bounds, text_starts)


def _encode_words(words: pa.Array, model: PieceModel) -> pa.ListArray:
    """Apply BPE merges until none remain. ``positions`` tracks the index of each symbol's first character."""
    code_points = np.frombuffer(
        get_bytes_and_offsets(words)[0].decode().encode("utf-32-le"), np.uint32
    )
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    symbols, word_ids, positions = (
        model.character_ids[code_points].astype(np.int64),
        offsets_to_segment_ids(offsets),
        np.arange(len(code_points)),
    )
    pair_indices = _lookup_pairs(positions, symbols, word_ids, model)
    final_symbols = np.full(len(code_points), -1)
    while len(symbols):
        merge_indices, is_active = _select_next_merges(
            model.pair_ranks[pair_indices], word_ids, 2 * model.longest_piece
        )
        if len(merge_indices) * _STALL_THRESHOLD < np.count_nonzero(pair_indices >= 0):
            final_symbols[positions] = _merge_sequentially(
                symbols.tolist(), word_ids.tolist(), model
            )
            break
        final_symbols[positions[~is_active]] = symbols[~is_active]
        symbols[merge_indices] = model.pair_ids[pair_indices[merge_indices]]
        is_active[merge_indices + 1] = False
        is_merged = np.zeros(len(symbols), bool)
        is_merged[merge_indices] = True
        active_indices = np.flatnonzero(is_active)
        symbols, word_ids, positions, pair_indices, is_merged = (
            column[active_indices]
            for column in (symbols, word_ids, positions, pair_indices, is_merged)
        )
        stale_indices = np.flatnonzero(is_merged | np.roll(is_merged, -1))
        pair_indices[stale_indices] = _lookup_pairs(
            stale_indices, symbols, word_ids, model
        )
    return _with_byte_fallback(final_symbols, offsets, model)


def _lookup_pairs(
    positions: np.ndarray, symbols: np.ndarray, word_ids: np.ndarray, model: PieceModel
) -> np.ndarray:
    """Return the index in ``model.pairs`` of the pair starting at each position, or -1 if there is none."""
    next_positions = np.minimum(positions + 1, len(symbols) - 1)
    pair_indices = model.pairs.get_indexer(
        symbols[positions] << 32 | symbols[next_positions]
    )
    return np.where(
        (next_positions > positions)
        & (word_ids[next_positions] == word_ids[positions]),
        pair_indices,
        -1,
    )


def _select_next_merges(
    ranks: np.ndarray, word_ids: np.ndarray, chunk_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions to merge in this round and a mask of symbols whose word still has a mergeable pair.

    To avoid one round per merge, long words are split into chunks, and each chunk's best pair is merged if it outranks
    those of both adjacent chunks. This does not change the result: the effects of a merge extend at most one piece
    from it, and a chunk is twice as long as the longest piece.
    """
    positions = np.arange(len(ranks))
    is_chunk_start = change_mask(word_ids)
    word_starts = np.flatnonzero(is_chunk_start)
    word_lengths = np.diff(word_starts, append=len(ranks))
    if word_lengths.max() > chunk_size:
        is_chunk_start = (
            positions - np.repeat(word_starts, word_lengths)
        ) % chunk_size == 0
    chunk_starts = np.flatnonzero(is_chunk_start)
    best_pairs = np.minimum.reduceat(ranks << 32 | positions, chunk_starts)
    has_pair = best_pairs >> 32 < _NO_PAIR
    is_first_chunk = change_mask(word_ids[chunk_starts])
    should_merge = has_pair.copy()
    should_merge[1:] &= is_first_chunk[1:] | (best_pairs[1:] < best_pairs[:-1])
    should_merge[:-1] &= is_first_chunk[1:] | (best_pairs[:-1] < best_pairs[1:])
    word_has_pair = np.logical_or.reduceat(has_pair, np.flatnonzero(is_first_chunk))
    return best_pairs[should_merge] & 0xFFFFFFFF, np.repeat(word_has_pair, word_lengths)


def _merge_sequentially(
    symbols: list[int], word_ids: list[int], model: PieceModel
) -> list[int]:
    """Apply the remaining merges one at a time using a heap, replacing the right symbol of each merged pair with -1.

    In a long run of a repeated pattern all pairs tie, so each merge depends on the one to its left. Vectorised rounds
    over the whole array would take quadratic time on such input.
    """
    merges = dict(
        zip(model.pairs, zip(model.pair_ranks.tolist(), model.pair_ids.tolist()))
    )
    size = len(symbols)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    def lookup_merge(pos: int) -> tuple[int, int] | None:
        is_pair = (
            pos >= 0
            and next_pos[pos] < size
            and word_ids[pos] == word_ids[next_pos[pos]]
        )
        return (
            merges.get(symbols[pos] << 32 | symbols[next_pos[pos]]) if is_pair else None
        )

    heap = sorted(
        merge[0] * size + pos for pos in range(size) if (merge := lookup_merge(pos))
    )
    while heap:
        rank, pos = divmod(heapq.heappop(heap), size)
        if (merge := lookup_merge(pos)) and merge[0] == rank:
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = merge[1], -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for start in (prev_pos[pos], pos):
                if merge := lookup_merge(start):
                    heapq.heappush(heap, merge[0] * size + start)
    return symbols


def _with_byte_fallback(
    symbols: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Drop the -1 entries left by merging and encode out-of-vocabulary characters as UTF-8 byte pieces."""
    vocab_size = len(model.surfaces)
    is_oov = symbols >= vocab_size
    code_points = (symbols[is_oov] - vocab_size).astype("<u4")
    sizes = (symbols >= 0).astype(np.int64)
    sizes[is_oov] += np.searchsorted([0x80, 0x800, 0x10000], code_points, side="right")
    ids = np.repeat(symbols, sizes).astype(np.int32)
    ids[ids >= vocab_size] = model.byte_ids[
        np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return to_list_array(ids, sizes_to_offsets(sizes)[offsets])


def _decode_ids(ids: np.ndarray, offsets: np.ndarray, model: PieceModel) -> pa.Array:
    if not ((ids >= 0) & (ids < len(model.surfaces))).all():
        raise ValueError("An id is null or outside the vocabulary.")
    data, piece_starts = get_bytes_and_offsets(model.surfaces.take(ids))
    # A control id terminates a byte sequence, so each run between control ids is decoded separately.
    is_content = ~model.silent[ids]
    text_ids = offsets_to_segment_ids(offsets)
    run_starts = np.flatnonzero(change_mask(is_content, text_ids) & is_content)
    # Strip the leading space added during encoding.
    byte_starts = piece_starts[run_starts] + (
        model.spaced[ids[run_starts]] & change_mask(text_ids[run_starts])
    )
    decoded_runs = [
        _decode_utf8(data[start:end])
        for start, end in zip(
            byte_starts, np.append(piece_starts[run_starts[1:]], len(data))
        )
    ]
    return pc.binary_join(
        to_list_array(
            pa.array(decoded_runs, pa.string()), np.searchsorted(run_starts, offsets)
        ),
        "",
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
