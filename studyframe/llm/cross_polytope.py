"""Cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. A unit
vector hashes to the nearest signed axis after rotation. A table's bucket is a pair of such hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Longer vectors are hashed on this many rotated coordinates, which bounds the number of buckets.
_MAX_AXES = 64
_ROUNDS = 3
_VALUES_PER_BATCH = 2**18


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    size = len(values)
    result = values * values.dtype.type(size**-0.5)
    for stage in range(size.bit_length() - 1):
        halves = result.reshape(2**stage, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash functions for ``tables`` LSH tables. Bucket ids are unique across tables."""

    dimensions: int
    tables: int = 32
    seed: int = 0

    @property
    def _padded(self) -> int:
        return 1 << (self.dimensions - 1).bit_length()

    @property
    def _corners(self) -> int:
        return 2 * min(self._padded, _MAX_AXES)

    @property
    def bucket_count(self) -> int:
        """The total number of buckets across all tables."""
        return self.tables * self._corners**2

    def _closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cosine similarity to each signed axis, indexed by (axis, table, hash within pair, vector)."""
        signs = np.random.default_rng(self.seed).choice(
            np.float32([-1, 1]), (_ROUNDS, self._padded, self.tables, 2, 1)
        )
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        rotated = np.zeros((self._padded, 1, 1, len(vectors)), np.float32)
        rotated[: self.dimensions, 0, 0] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        for flips in signs:
            rotated = hadamard_transform(np.ascontiguousarray(rotated * flips))
        return np.concatenate([rotated[:_MAX_AXES], -rotated[:_MAX_AXES]])

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        bucket_ids = np.empty((len(vectors), self.tables), np.int32)
        step = max(1, _VALUES_PER_BATCH // (2 * self.tables * self._padded))
        for start in range(0, len(vectors), step):
            first, second = (
                self._closeness(vectors[start : start + step])
                .argmax(axis=0)
                .transpose(1, 2, 0)
            )
            bucket_ids[start : start + step] = (
                np.arange(self.tables) * self._corners + first
            ) * self._corners + second
        return bucket_ids

    def probe_costs(self, vector: np.ndarray) -> np.ndarray:
        """Return each bucket's multi-probe cost: the similarity lost on its two axes versus ``vector``'s own bucket."""
        similarities = self._closeness(vector[None])[..., 0].transpose(1, 2, 0)
        axis_costs = similarities.max(axis=2, keepdims=True) - similarities
        first, second = np.ascontiguousarray(axis_costs.transpose(1, 0, 2))
        return (first[:, :, None] + second[:, None, :]).ravel()
