"""Split batches of texts into words and compute their 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from brewledger.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    element_positions,
    row_sums,
)

NON_ASCII_SEPARATORS = r"[^\pL\pN\pM\x00-\x7f]+"
IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Lowercased runs of letters, combining marks and digits. Text `i` has the words `offsets[i]:offsets[i + 1]`."""

    octets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words. The texts must not be null."""
        normalised = pc.replace_substring_regex(
            pc.utf8_lower(texts.cast(pa.string())), NON_ASCII_SEPARATORS, " "
        )
        data, byte_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(normalised, "", " " * 8)
        )
        boundaries = np.flatnonzero(np.diff(IS_WORD_BYTE.take(data), prepend=False))
        starts = boundaries[::2].copy()
        uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))
        return cls(
            uint64_windows,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stems(self, prefix_bytes: int) -> np.ndarray:
        """Hash the first `prefix_bytes` bytes of each word. `prefix_bytes` must be at most 8."""
        return mix64(
            self.octets[self.starts]
            & LEADING_BYTE_MASKS[np.minimum(self.lengths, prefix_bytes)]
        )

    def hashes(self) -> np.ndarray:
        """Hash each full word in 8-byte chunks."""
        hashes = self.stems(8)
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        chunk_offsets = 8 * (element_positions(n_extra_chunks) + 1)
        chunks = (
            self.octets[self.starts[word_indices] + chunk_offsets]
            & LEADING_BYTE_MASKS[
                np.minimum(self.lengths[word_indices] - chunk_offsets, 8)
            ]
        )
        hashes[long_words] += row_sums(
            mix64(mix64(chunks) + chunk_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(n_extra_chunks),
            np.uint64,
        )
        return hashes
