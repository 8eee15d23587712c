"""Tokenize and hash batches of text as flat NumPy arrays, for use inside Arrow tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    uppercase = string.ascii_uppercase if fold_case else ""
    return bytes.maketrans(
        (separators + uppercase).encode(),
        (" " * len(separators) + uppercase.lower()).encode(),
    )


VERBATIM = _build_translation_table(string.whitespace, fold_case=False)
LOWER_CASE = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``max_bytes`` of ``text`` each. A single row is never split."""
    for batch in batches:
        slice_ids = (
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
            // max_bytes
        )
        bounds = np.append(np.flatnonzero(change_mask(slice_ids)), len(batch))
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield batch.slice(start, end - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and each row that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an Arrow list column into values and offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def get_bytes_and_offsets(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def pair_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(left * _HASH_MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = pair_hash(hashes[:-step], hashes[step:])
        span += step
    return hashes


@dataclass(frozen=True)
class TokenizedTexts:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``j`` has the words from ``offsets[j]`` to ``offsets[j + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Tokenize texts on the separators defined by ``translation_table``. Texts must not be null."""
        space = pa.scalar(" ", texts.type)
        empty = pa.scalar("", texts.type)
        joined, text_starts = get_bytes_and_offsets(
            pc.binary_join_element_wise(space, texts, empty)
        )
        data = np.frombuffer(joined.translate(translation_table) + b" " * 8, np.uint8)
        is_word_byte = data != ord(" ")
        edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = edges[0::2] + 1
        return cls(data, starts, edges[1::2] + 1, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        sizes = self.ends - self.starts
        hashes = pair_hash(
            sizes.view(np.uint64),
            uint64_view[self.starts] & masks[np.minimum(sizes, 8)],
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = pair_hash(
                hashes[pending],
                uint64_view[self.starts[pending] + offset]
                & masks[np.minimum(remaining, 8)],
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``width`` words within a single text."""
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        return np.arange(width, len(self.starts) + width) <= text_ends

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join each text's words selected by ``keep_mask`` with single spaces."""
        bounds = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.data)
        ).astype(np.int32)
        words_and_gaps = pa.StringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(self.data)
        )
        words = words_and_gaps.take(2 * np.flatnonzero(keep_mask))
        return pc.binary_join(
            to_list_array(words, sizes_to_offsets(keep_mask)[self.offsets]), " "
        )
