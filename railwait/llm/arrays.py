"""Vectorized text processing within a task, using flat arrays of bounded size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 1024 * 1024

_ROW_BYTES = 256


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "Ragged":
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """Reinterpret the bytes of a string or binary column as ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, byte_offsets, data = array.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(byte_offsets) - 1, buffers
        ).cast(pa.binary())

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values.take(indices), np.searchsorted(indices, self.offsets))

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        is_nonempty = self.lengths() > 0
        totals = np.zeros(len(is_nonempty), dtype)
        totals[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return totals

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        ordered = Ragged(self.values.copy(), self.offsets)
        for row in ordered.rows():
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = ordered.values[1:] != ordered.values[:-1]
        is_first[self.offsets] = True
        return ordered.where(is_first[:-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices, each smaller than ``limit`` excluding its last row."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_by_text_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, limit)


def split_batches_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size in bytes, since intermediate arrays are many times larger."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_text_bytes(batch["text"], limit)
        )
    # The Python worker is reused and would otherwise hold on to this task's peak memory.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the vocabulary and each text's indices into it."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = Ragged(encoded.indices.to_numpy(), tokens.offsets.to_numpy())
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return encoded.dictionary, word_ids.where(is_word.take(word_ids.values))


def hash_strings(strings: pa.Array) -> np.ndarray:
    hashes = map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False))
    return np.fromiter(hashes, np.uint64, len(strings))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_ngrams(hashes: Ragged, ngram_size: int) -> Ragged:
    """Hash every n-gram of ``ngram_size`` values without crossing row boundaries."""
    size = len(hashes.values)
    padded = np.append(hashes.values, np.zeros(ngram_size, np.uint64))
    ngram_hashes = hashes.values
    for step in range(1, ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) + padded[step : step + size]
    remaining_in_row = np.repeat(hashes.offsets[1:], hashes.lengths()) - np.arange(size)
    return Ragged(ngram_hashes, hashes.offsets).where(remaining_in_row >= ngram_size)
