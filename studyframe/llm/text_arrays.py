"""Vectorized text operations on flat NumPy arrays, for processing a batch without looping over its words."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with SplitMix64. Distinct values never collide."""
    hashes = values.astype(np.uint64) + _GOLDEN
    hashes ^= hashes >> np.uint64(30)
    hashes *= _MIX_FIRST
    hashes ^= hashes >> np.uint64(27)
    hashes *= _MIX_SECOND
    hashes ^= hashes >> np.uint64(31)
    return hashes


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lists(cls, list_array: pa.Array) -> RaggedArray:
        """Build from an Arrow list array, treating null lists as empty rows."""
        lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_bounds(lengths),
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binaries(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the same row bounds and the given values."""
        return RaggedArray(values, self.bounds)

    def reduce(
        self, operation: np.ufunc = np.add, dtype: type = np.int64
    ) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows reduce to 0."""
        is_nonempty = self.lengths > 0
        results = np.zeros((len(self), *self.values.shape[1:]), dtype)
        results[is_nonempty] = operation.reduceat(
            self.values, self.bounds[:-1][is_nonempty], axis=0, dtype=dtype
        )
        return results

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values within each row by a boolean mask."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.bounds))

    def heads(self, count: int) -> RaggedArray:
        """Return the first ``count`` values of each row."""
        lengths = np.minimum(self.lengths, count)
        return RaggedArray(
            self.values[concat_ranges(self.bounds[:-1], lengths)],
            lengths_to_bounds(lengths),
        )

    def joined(self, row_indices: np.ndarray) -> np.ndarray:
        """Concatenate the rows at ``row_indices`` into a flat array."""
        return (
            RaggedArray(row_indices, np.array([0, len(row_indices)]))
            .spelled_out(self)
            .values
        )

    def spelled_out(self, lookup: RaggedArray) -> RaggedArray:
        """Expand each row by replacing every value ``i`` with all the values in ``lookup[i]``."""
        starts = lookup.bounds[self.values]
        lengths = lookup.bounds[self.values + 1] - starts
        return RaggedArray(
            lookup.values[concat_ranges(starts, lengths)],
            lengths_to_bounds(lengths)[self.bounds],
        )

    def opens_window(self, width: int) -> np.ndarray:
        """Return a mask of the positions that start a full window of ``width`` values within their row."""
        tail_lengths = np.minimum(self.lengths, width - 1)
        is_window_start = np.ones(len(self.values), bool)
        is_window_start[concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)] = (
            False
        )
        return is_window_start

    def gram_hashes(self, offsets: Sequence[int]) -> RaggedArray:
        """Hash each row's n-grams, as defined by ``offsets``: (0, 1) for bigrams, (0, 2) for 1-skip-bigrams."""
        max_offset = offsets[-1]
        num_windows = max(len(self.values) - max_offset, 0)
        hashes = np.full(num_windows, max_offset + 1, np.uint64)
        for offset in offsets:
            hashes *= _GOLDEN
            hashes += self.values[offset : offset + num_windows]
        valid_hashes = hashes[self.opens_window(max_offset + 1)[:num_windows]]
        return RaggedArray(
            hash_integers(valid_hashes),
            lengths_to_bounds(np.maximum(self.lengths - max_offset, 0)),
        )

    def row_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row of bytes or code points."""
        positions = concat_ranges(np.zeros(len(self), np.int64), self.lengths)
        return hash_integers(
            self.holding(hash_integers(positions << 21 | self.values)).reduce(
                dtype=np.uint64
            )
        )


def count_values_per_row(*arrays: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Return each row's sorted distinct values across ``arrays`` and their counts. Values must be below 2**32."""
    packed_keys = np.concatenate(
        [array.owners() << 32 | array.values.astype(np.int64) for array in arrays]
    )
    distinct_keys, counts = np.unique(packed_keys, return_counts=True)
    bounds = np.searchsorted(distinct_keys, np.arange(len(arrays[0]) + 1) << 32)
    return RaggedArray(distinct_keys.astype(np.uint32), bounds), counts


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return a zero-copy view of each text's UTF-8 bytes. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def code_points(texts: pa.Array, before: str = "", after: str = "") -> RaggedArray:
    """Return the code points of each text, with ``before`` prepended and ``after`` appended."""
    if before or after:
        prefix, suffix, separator = (
            pa.scalar(part, texts.type) for part in (before, after, "")
        )
        texts = pc.binary_join_element_wise(prefix, texts, suffix, separator)
    codepoints = np.frombuffer(
        str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le"), "<u4"
    )
    return RaggedArray(codepoints, lengths_to_bounds(pc.utf8_length(texts).to_numpy()))


def translate(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map every code point through ``func``, calling it only once per distinct character."""
    distinct_codepoints = np.flatnonzero(np.bincount(codepoints, minlength=1))
    lookup = np.zeros(codepoints.max(initial=0) + 1, dtype)
    lookup[distinct_codepoints] = [
        func(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup.take(codepoints)


def split_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split on ASCII whitespace and return each text's dictionary-encoded words along with the dictionary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    word_ids = RaggedArray(
        encoded.indices.to_numpy().astype(np.int64),
        lengths_to_bounds(pc.list_value_length(tokens).to_numpy()),
    )
    is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
    return word_ids.where(is_word[word_ids.values]), encoded.dictionary


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based ids in order of first appearance. Equal values share an id."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def window_ids(words: RaggedArray, width: int) -> RaggedArray:
    """Assign an id to each sliding window of ``width`` words. Only identical windows share an id."""
    ids, current_width = words.values, 1
    while current_width < width:
        step = min(current_width, width - current_width)
        ids = factorize(ids[:-step] << 32 | ids[step:])
        current_width += step
    valid_ids = ids[words.opens_window(width)[: len(ids)]]
    return RaggedArray(
        valid_ids, lengths_to_bounds(np.maximum(words.lengths - width + 1, 0))
    )
