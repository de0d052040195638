"""Flat-array helpers for batches of texts. Offset arrays hold each text's start index, then the total item count."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


@dataclass(frozen=True)
class TokenizedWords:
    """Words split on ASCII whitespace: `ids` index a per-batch `vocabulary`, and `bounds` holds per-text offsets."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedWords:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_indices = np.flatnonzero(ids == pc.index(encoded.dictionary, "").as_py())
        return cls(
            encoded.dictionary,
            np.delete(ids, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        return rows_of(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.ids]


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets."""
    _, offsets_buffer, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def rows_of(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of the text that each item belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer `values` per text. Unlike floating-point sums, the results do not depend on the rest of the batch."""
    return np.diff(counts_to_offsets(values)[offsets])


def is_first(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's `values` into a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN
    values ^= values >> 30
    values *= _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def hash_windows(
    hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every sliding window of `size` items that lies within a single text."""
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - size + 1, 0))
    num_windows = max(len(hashes) - size + 1, 0)
    window_hashes = np.full(num_windows, size, np.uint64)
    for step in range(size):
        window_hashes *= _GOLDEN
        window_hashes += hashes[step : step + num_windows]
    return starts, mix64(window_hashes[starts])


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles (ASCII-lowercased) and their offsets.

    A text with fewer than `size` words yields one shingle of all its words. A text with no words yields none.
    """
    words = TokenizedWords.of(pc.ascii_lower(texts))
    pad_counts = np.where(words.counts > 0, np.maximum(size - words.counts, 0), 0)
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], pad_counts), 0)
    _, shingles = hash_windows(
        padded, counts_to_offsets(words.counts + pad_counts), size
    )
    offsets = counts_to_offsets(np.maximum(words.counts + pad_counts - size + 1, 0))
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    distinct_mask = is_first(shingles)
    distinct_mask[offsets[:-1][words.counts > 0]] = True
    return shingles[distinct_mask], counts_to_offsets(distinct_mask)[offsets]
