"""Word shingles, their exact overlap, and circulant MinHash signatures (Li and Li, 2022).

Classic MinHash needs one permutation per coordinate. Circulant MinHash applies an initial permutation to the
shingles, then derives all coordinates from successive circular shifts of a second permutation.
A shingle's shifted values are contiguous in memory, so a signature costs one lookup per shingle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from studyframe.llm.text_arrays import (
    RaggedArray,
    lengths_to_bounds,
    code_points,
    concat_ranges,
    hash_integers,
    split_words,
    count_values_per_row,
    window_ids,
)

_SHINGLES_PER_BATCH = 2048


def _padded_words(texts: pa.Array, width: int) -> tuple[RaggedArray, pa.Array]:
    """Split texts into ASCII-lowercased words, padding texts shorter than one shingle with empty words."""
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    bounds = lengths_to_bounds(
        np.where(word_ids.lengths > 0, np.maximum(word_ids.lengths, width), 0)
    )
    padded = np.full(bounds[-1], len(vocabulary))
    padded[concat_ranges(bounds[:-1], word_ids.lengths)] = word_ids.values
    return RaggedArray(padded, bounds), pa.concat_arrays(
        [vocabulary, pa.array([""], vocabulary.type)]
    )


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the 64-bit hashes of each text's distinct shingles."""
    word_ids, vocabulary = _padded_words(texts, width)
    shingles = word_ids.holding(
        code_points(vocabulary).row_hashes()[word_ids.values]
    ).gram_hashes(range(width))
    for i in range(len(shingles)):
        shingles[i].sort()
    return shingles.where(
        (shingles.values != np.roll(shingles.values, -1)) | ~shingles.opens_window(2)
    )


def exact_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return each text's distinct shingles as integer ids that are collision-free within the batch."""
    word_ids, _ = _padded_words(texts, width)
    return count_values_per_row(window_ids(word_ids, width))[0]


def shingle_overlap(
    left: pa.Array, right: pa.Array, width: int
) -> dict[str, np.ndarray]:
    """Return the ``intersection`` and ``union`` sizes of each text pair's shingle sets, compared without hashing."""
    sets = exact_shingle_sets(pa.concat_arrays([left, right]), width)
    num_pairs = len(left)
    split_offset = sets.bounds[len(left)]
    left_sets = RaggedArray(sets.values[:split_offset], sets.bounds[: num_pairs + 1])
    right_sets = RaggedArray(
        sets.values[split_offset:], sets.bounds[num_pairs:] - split_offset
    )
    union_sizes = count_values_per_row(left_sets, right_sets)[0].lengths
    return {
        "intersection": left_sets.lengths + right_sets.lengths - union_sizes,
        "union": union_sizes,
    }


@dataclass(frozen=True)
class CirculantMinHash:
    """Computes signatures of ``bands * rows`` coordinates over ``universe`` shingle positions.

    Sets with Jaccard similarity s share a band with probability ``1 - (1 - s**rows)**bands``. The defaults give a
    false negative rate of 5 per million at s = 0.75. The universe should be far larger than the largest set.
    """

    bands: int = 32
    rows: int = 4
    universe: int = 2**22
    seed: int = 0

    @property
    def coordinates(self) -> int:
        """The length of a signature."""
        return self.bands * self.rows

    @property
    def sketch_words(self) -> int:
        """The number of 64-bit integers in a sketch."""
        return math.ceil(self.coordinates / 16)

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial permutation and the circulant (shifted) permutation."""
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(np.arange(self.universe, dtype=np.uint32)) for _ in range(2)
        )

    @cached_property
    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        initial, circulant = self.permutations()
        return initial, sliding_window_view(
            np.resize(circulant, self.universe + self.coordinates), self.coordinates
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return one signature per set, where coordinate k is the minimum of ``circulant[initial[shingle] + k]``."""
        initial, shifts = self._tables
        positions = sets.holding(
            initial[sets.values % np.uint64(self.universe)].astype(np.intp)
        )
        signatures = np.full((len(sets), self.coordinates), self.universe, np.uint32)
        for i, signature in enumerate(signatures):
            indices = positions[i]
            for start in range(0, len(indices), _SHINGLES_PER_BATCH):
                np.minimum(
                    signature,
                    shifts[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0),
                    out=signature,
                )
        return signatures

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit LSH bucket key for each band of each signature."""
        keys = hash_integers(np.arange(self.bands))
        for row in signatures.reshape(-1, self.bands, self.rows).transpose(2, 0, 1):
            keys = hash_integers(keys + row)
        return keys.view(np.int64)

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Pack the low four bits of each coordinate into 64-bit integers."""
        nibbles = np.zeros((len(signatures), 16 * self.sketch_words), np.uint8)
        nibbles[:, : self.coordinates] = signatures & 15
        return (nibbles[:, ::2] << 4 | nibbles[:, 1::2]).view(np.int64)

    def tolerated_differences(self, similarity: float, miss_rate: float = 1e-7) -> int:
        """Return the signature Hamming distance exceeded with probability at most ``miss_rate`` at this similarity."""
        n, tail_probability = self.coordinates, 0.0
        for count in range(n, 0, -1):
            tail_probability += (
                math.comb(n, count)
                * (1 - similarity) ** count
                * similarity ** (n - count)
            )
            if tail_probability > miss_rate:
                return count
        return 0
