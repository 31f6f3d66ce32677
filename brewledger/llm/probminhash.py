"""Weighted shingles, their probability Jaccard similarity, and ProbMinHash signatures that estimate it."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from brewledger.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    element_positions,
    random_uint64,
    row_counts,
    element_row_indices,
)
from brewledger.llm.words import Words

MAX_BATCH_ARRIVALS = 1 << 18


@dataclass(frozen=True)
class Shingles:
    """The distinct word shingles of each text in a batch, stored as sorted hashes with weights.

    A shingle that occurs n times has weight 1 + ln n, so repetition counts but one repeated line cannot dominate.
    """

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build shingles of `shingle_words` words. Shorter texts yield one shingle; texts without words yield none."""
        words = Words.of(texts)
        padded_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], shingle_words), 0
        )
        window_hashes = np.zeros(len(padded_hashes) - shingle_words, np.uint64)
        for shift in range(shingle_words):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded_hashes[shift : shift + len(window_hashes)]
            )
        shingle_counts = np.maximum(
            words.per_text - shingle_words + 1, words.per_text > 0
        )
        text_starts = words.offsets[:-1] + shingle_words * np.arange(
            len(shingle_counts)
        )
        shingle_hashes = window_hashes[
            np.repeat(text_starts, shingle_counts) + element_positions(shingle_counts)
        ]
        hashes, frequencies, offsets = row_counts(
            mix64(shingle_hashes), lengths_to_offsets(shingle_counts)
        )
        return cls(hashes, 1 + np.log(frequencies), offsets)

    def row(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.offsets[text_index], self.offsets[text_index + 1])
        return self.hashes[span], self.weights[span]

    def similarity(self, first_index: int, second_index: int) -> float:
        """Return the exact probability Jaccard similarity of two texts (Moulton and Jiang, 2018).

        This is the sum over shared shingles s of 1 / sum_t max(x_t / x_s, y_t / y_s), which reduces to the standard
        Jaccard index if no shingle repeats. Sorting by x / y turns the inner sums into cumulative sums.
        """
        (x_hashes, x_weights), (y_hashes, y_weights) = self.row(first_index), self.row(
            second_index
        )
        _, x_indices, y_indices = np.intersect1d(
            x_hashes, y_hashes, assume_unique=True, return_indices=True
        )
        order = np.argsort(x_weights[x_indices] / y_weights[y_indices], kind="stable")
        x = x_weights[x_indices[order]]
        y = y_weights[y_indices[order]]
        x_suffix_sums = x_weights.sum() - np.cumsum(x)
        y_prefix_sums = y_weights.sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y)))

    def similarity_bounds(self, columns_at_once: int = 2048) -> np.ndarray:
        """Return pairwise upper bounds on `similarity`, based on each text's fraction of weight in shared shingles."""
        shingle_counts = np.diff(self.offsets)
        text_indices = element_row_indices(shingle_counts)
        shares = (
            self.weights
            / np.bincount(text_indices, self.weights, len(shingle_counts))[text_indices]
        )
        _, shingle_indices, doc_frequencies = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        column_indices = np.where(
            doc_frequencies > 1, np.cumsum(doc_frequencies > 1) - 1, -1
        )[shingle_indices]
        order = np.argsort(column_indices)
        block_starts = np.searchsorted(
            column_indices[order],
            np.arange(0, column_indices.max(initial=-1) + 1, columns_at_once),
        )
        overlap = np.zeros((len(shingle_counts), len(shingle_counts)))
        for block in np.split(order, block_starts)[1:]:
            share_matrix = np.zeros(
                (len(shingle_counts), column_indices[block[-1]] % columns_at_once + 1)
            )
            share_matrix[
                text_indices[block], column_indices[block] % columns_at_once
            ] = shares[block]
            overlap += share_matrix @ np.sign(share_matrix).T
        product = overlap * overlap.T
        return np.divide(
            product,
            overlap + overlap.T - product,
            out=np.zeros_like(product),
            where=product > 0,
        )

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return a ProbMinHash signature (Ertl, 2020) of `num_registers` shingle hashes for each text.

        Each shingle is a Poisson process whose rate is its weight and whose arrivals go to random registers. Each
        register stores the shingle with the earliest arrival, so two texts agree on it with probability `similarity`.
        Sampling stops for a shingle once its arrival time reaches the maximum over its text's registers, which for
        most shingles takes one arrival.
        """
        shingle_counts = np.diff(self.offsets)
        min_times = np.full(len(shingle_counts) * num_registers, np.inf)
        register_hashes = np.zeros(len(shingle_counts) * num_registers, np.uint64)
        text_indices = element_row_indices(shingle_counts)
        hashes = self.hashes
        weights = self.weights
        elapsed = np.zeros(len(self.hashes))
        total_draws = 0
        while len(hashes):
            num_draws = max(1, min(total_draws // 2, MAX_BATCH_ARRIVALS // len(hashes)))
            random_bits = random_uint64(hashes, num_draws, skip=total_draws)
            wait_times = -np.log(((random_bits >> 24) + 0.5) / (1 << 40))
            wait_times[:, 0] += elapsed
            unscaled_times = np.cumsum(wait_times, 1) if num_draws > 1 else wait_times
            arrival_times = (unscaled_times / weights[:, None]).ravel()
            register_indices = (
                ((random_bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
                + (text_indices * num_registers)[:, None]
            ).ravel()
            np.minimum.at(min_times, register_indices, arrival_times)
            min_indices = np.flatnonzero(min_times[register_indices] == arrival_times)
            register_hashes[register_indices[min_indices]] = hashes[
                min_indices // num_draws
            ]
            active = np.flatnonzero(
                arrival_times[num_draws - 1 :: num_draws]
                < min_times.reshape(-1, num_registers).max(1)[text_indices]
            )
            text_indices = text_indices[active]
            hashes = hashes[active]
            weights = weights[active]
            elapsed = unscaled_times[active, -1]
            total_draws += num_draws
        return register_hashes.reshape(-1, num_registers)
