"""Bit-plane encoding of integer vectors, which turns a dot product into a weighted sum of popcounts.

Plane `b` holds bit `b` of every component in two's complement, packed 64 components per word. Its weight is `2 ** b`,
negated for the highest plane. All results are exact, regardless of the magnitude of the components.
"""

from dataclasses import dataclass

import numpy as np

WORD_BITS = 64


@dataclass(frozen=True)
class BitPlanes:
    """Bit-packed integer vectors. `words` has shape (vectors, planes, words per plane), lowest plane first."""

    words: np.ndarray

    @classmethod
    def pack(cls, vectors: np.ndarray) -> "BitPlanes":
        """Pack rows of integers, stored as doubles or Python ints, into the minimum number of planes."""
        n_vectors, n_dims = vectors.shape
        depth = max(int(vectors.max()), -int(vectors.min()) - 1).bit_length() + 1
        int_vectors = (
            vectors.astype(np.int64)
            if depth <= 64
            else np.frompyfunc(int, 1, 1)(vectors)
        )
        packed_bytes = np.zeros(
            (n_vectors, depth, 8 * words_per_plane(n_dims)), np.uint8
        )
        for plane in range(depth):
            bits = np.packbits(
                (int_vectors >> plane & 1).astype(bool), axis=1, bitorder="little"
            )
            packed_bytes[:, plane, : bits.shape[1]] = bits
        return cls(packed_bytes.view("<u8"))

    @property
    def depth(self) -> int:
        """The number of planes."""
        return self.words.shape[1]

    def dot(self, other: "BitPlanes") -> np.ndarray:
        """Compute row-wise dot products with `other`, broadcasting it if it holds a single vector.

        Results are int64 if four of them can be summed without overflow, and Python ints otherwise.
        """
        (n_vectors, depth, n_words), n_plane_pairs = (
            self.words.shape,
            self.depth * other.depth,
        )
        popcounts = np.bitwise_count(
            self.words[:, :, None] & other.words[:, None]
        ).reshape(n_vectors, n_plane_pairs * n_words)
        fits_int64 = depth + other.depth + (n_words * WORD_BITS).bit_length() < 64
        weights = [
            [left * right] * n_words
            for left in plane_weights(depth)
            for right in plane_weights(other.depth)
        ]
        return popcounts @ np.array(weights, np.int64 if fits_int64 else object).ravel()

    def set_bits(self, rows: np.ndarray) -> np.ndarray:
        """Count the set bits per plane and component across the vectors selected by `rows`."""
        return np.unpackbits(
            self.words[rows].view(np.uint8), axis=2, bitorder="little"
        ).sum(axis=0, dtype=np.int64)


def plane_weights(depth: int) -> list[int]:
    """Return the two's complement weight of each of `depth` planes."""
    return [1 << plane for plane in range(depth - 1)] + [-(1 << depth - 1)]


def words_per_plane(n_dims: int) -> int:
    """Return the number of words needed to store one bit per dimension."""
    return -(-n_dims // WORD_BITS)
