"""Binary quantization of vectors and similarity comparisons within a task.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error
bound", 2024. Each unit vector is randomly rotated and encoded as its sign bits. Its correction
factor is the inner product of the vector with that code. A code's inner product with another
vector, divided by the factor, is an unbiased estimate of their cosine similarity. The factor also
bounds the estimation error.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from railwait.llm.tiles import union_groups

_CHUNK_ROWS = 256
_WORD_BITS = 64


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // len(lists))


class Vectors(NamedTuple):
    """Double-precision row vectors, scaled by a power of two to avoid overflow when squaring."""

    rows: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Vectors":
        rows = matrix.astype(np.float64)
        rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])
        return cls(rows, np.linalg.norm(rows, axis=1))

    def units(self) -> np.ndarray:
        return self.rows / self.norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            self.rows[left]
            @ self.rows[right].T
            / np.outer(self.norms[left], self.norms[right])
        )


class Quantizer:
    """A RaBitQ quantizer. The seed fixes one rotation per dimensionality across all tasks."""

    def __init__(self, seed: int) -> None:
        self._seed = seed
        self._rotations = {}

    def rotated(self, vectors: Vectors) -> np.ndarray:
        """Normalize and rotate the vectors, rounding the dimensionality up to a multiple of 64."""
        dimensions = vectors.rows.shape[1]
        if dimensions not in self._rotations:
            num_bits = _WORD_BITS * math.ceil(dimensions / _WORD_BITS)
            gaussian = np.random.default_rng(self._seed).standard_normal(
                (num_bits, dimensions)
            )
            q, r = np.linalg.qr(gaussian)
            self._rotations[dimensions] = (q * np.sign(np.diag(r))).T
        return vectors.units() @ self._rotations[dimensions]

    def encode(self, vectors: Vectors) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed sign bits and correction factor of each vector."""
        rotated = self.rotated(vectors)
        factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), np.minimum(factors, 1)


def estimates(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate pairwise cosine similarities between quantized and rotated vectors."""
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    signs /= factors[:, None] * math.sqrt(signs.shape[1])
    return signs @ rotated.astype(np.float32, copy=False).T


def error_bounds(
    factors: np.ndarray, num_bits: int, cosine: float, miss_chance: float
) -> np.ndarray:
    """Bound the underestimation of ``cosine``, with failure probability ``miss_chance``."""
    num_stddevs = math.sqrt(-2 * math.log(miss_chance))
    return num_stddevs * np.sqrt(
        (1 / factors**2 - 1) * (1 - cosine**2) / (num_bits - 1)
    )


def link_similar_vectors(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float, miss_chance: float
) -> pa.Table:
    """Link a tile's similar left and right vectors, pruning by error bound before exact checks.

    Returns one row per linked vector: ``n_links`` is the sum of its neighbors' ``copies``, and
    ``target`` is the minimum id of its connected component within the tile. Pairs that share a
    ``clique`` or an ``earlier`` cell are skipped because they were already counted there.
    """
    vectors = Vectors.of(as_matrix(tile["embedding"]))
    codes = as_matrix(tile["code"]).view(np.uint8)
    earlier_cells = as_matrix(tile["earlier"])
    factors = tile["factor"].to_numpy()
    copies = tile["copies"].to_numpy()
    thresholds = min_cosine - error_bounds(
        factors, 8 * codes.shape[1], min_cosine, miss_chance
    )
    all_left = np.flatnonzero(tile["is_left"])
    all_right = np.flatnonzero(tile["is_right"])
    cliques = tile["clique"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_right_only = ~np.isin(all_right, all_left)
    rotated = quantizer.rotated(vectors)[all_right].astype(np.float32)
    components = tile["vec_id"].to_numpy().copy()
    n_links = np.zeros(len(tile), np.int64)

    for start in range(0, len(all_left), _CHUNK_ROWS):
        chunk = all_left[start : start + _CHUNK_ROWS]
        is_candidate = (
            estimates(codes[chunk], factors[chunk], rotated) >= thresholds[chunk, None]
        )
        is_candidate &= cliques[chunk, None] != cliques[all_right]
        is_candidate &= is_right_only | (chunk[:, None] < all_right)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        left, right = chunk[rows], all_right[columns]
        is_linked = is_candidate[rows][:, columns] & (
            vectors.cosines(left, right) >= min_cosine
        )
        for cells in earlier_cells.T:
            is_linked &= cells[left, None] != cells[right]
        n_links[left] += is_linked @ copies[right]
        n_links[right] += copies[left] @ is_linked
        for left_index, neighbor_mask in zip(left, is_linked):
            union_groups(components, left_index, right[neighbor_mask])

    result = tile.select(["fingerprint", "vec_id"]).append_column(
        "target", pa.array(components)
    )
    return result.append_column("n_links", pa.array(n_links)).filter(n_links > 0)
