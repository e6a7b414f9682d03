"""Cross-polytope hashing with Hadamard pseudo-rotations (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_ROTATION_STEPS = 3
_MIN_WIDTH = 16


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    n_rows, width = vectors.shape
    values = np.ascontiguousarray(vectors.T)
    for level in range(width.bit_length() - 1):
        halves = values.reshape(1 << level, 2, (width >> level + 1) * n_rows)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return values.reshape(width, n_rows).T / np.sqrt(width)


class CrossPolytopeLSH:
    """Angular LSH around ``centre``, with ``n_tables`` tables of about ``n_buckets`` buckets each.

    Each hash function randomly rotates a unit vector and returns the nearest signed axis. A table
    concatenates enough hashes to address all its buckets; the last hash may use fewer axes.
    """

    def __init__(
        self, centre: np.ndarray, n_buckets: int, n_tables: int, seed: int
    ) -> None:
        self.centre, self.n_tables = centre, n_tables
        self._width = max(_MIN_WIDTH, 1 << (len(centre) - 1).bit_length())
        bits_per_hash = self._width.bit_length()
        n_bits = max(bits_per_hash, n_buckets.bit_length() - 1)
        self.n_buckets = 1 << n_bits
        self._axes = [
            1 << min(bits_per_hash, remaining) - 1
            for remaining in range(n_bits, 0, -bits_per_hash)
        ]
        shape = (n_tables, len(self._axes), _ROTATION_STEPS, self._width)
        self._signs = np.random.default_rng(seed).choice([-1.0, 1.0], shape)

    def _alignments(self, vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield each vector's cosine similarity to every signed axis, per hash in the table."""
        unit_vectors = np.pad(
            vectors - self.centre, [(0, 0), (0, self._width - len(self.centre))]
        )
        unit_vectors /= np.maximum(
            np.linalg.norm(unit_vectors, axis=1, keepdims=True), 1e-300
        )
        for rotation_signs, n_axes in zip(self._signs[table], self._axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(rotated * signs)
            yield np.hstack([rotated[:, :n_axes], -rotated[:, :n_axes]])

    def _ranked(self, vectors: np.ndarray, table: int, n_probes: int) -> np.ndarray:
        codes = np.zeros((len(vectors), 1), np.int64)
        scores = np.zeros((len(vectors), 1))
        for cosines in self._alignments(vectors, table):
            n_vertices = cosines.shape[1]
            candidate_scores = np.repeat(scores, n_vertices, axis=1) + np.tile(
                cosines, scores.shape[1]
            )
            if n_probes == 1:
                top_idx = candidate_scores.argmax(axis=1, keepdims=True)
            else:
                top_idx = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :n_probes
                ]
            prefix_idx, vertex = np.divmod(top_idx, n_vertices)
            codes = np.take_along_axis(codes, prefix_idx, 1) * n_vertices + vertex
            scores = np.take_along_axis(candidate_scores, top_idx, 1)
        return codes * self.n_tables + table

    def buckets(self, vectors: np.ndarray, n_probes: int = 1) -> np.ndarray:
        """Return one row per vector: its ``n_probes`` nearest buckets per table, including its own."""
        return np.hstack(
            [self._ranked(vectors, table, n_probes) for table in range(self.n_tables)]
        )
