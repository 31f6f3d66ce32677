"""Lossless compression of a block of token ids using a range coder with an adaptive context-mixing model.

A block is split into up to 4,096 lanes that advance in lockstep, one id per step, so each step takes only a few
vectorized operations. Each lane has its own coder state, but all lanes share one model, which is reset for each block.

Layout (little-endian): `HEADER`; the deflated vocabulary (distinct ids by descending frequency); each lane's initial
code as a 64-bit integer; the remaining 32-bit code digits in decoding order; a CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

MAGIC = b"CMR1"
# Magic, number of ids, CRC-32 of the ids as 32-bit integers, size of the deflated vocabulary in bytes.
HEADER = struct.Struct("<4sQII")
TRAILER = struct.Struct("<I")

MAX_LANES, MIN_LANE_LENGTH = 4096, 256
MAX_ID = (1 << 20) - 1
PROBABILITY_BITS, WEIGHT_BITS, DIGIT_BITS = 16, 24, 32
# Below 2 ** 53, floating-point division gives the exact integer part and is much faster than integer division.
FULL_RANGE, MIN_RANGE = (1 << 53) - 1, 1 << 21

# The model predicts one of 256 symbols. Frequent ids get their own symbol; rarer ids share one and are distinguished
# by this many extra bits, coded with a uniform distribution.
EXTRA_BITS = np.repeat(
    np.arange(20), [128, 48, 24, 16, 8, 6, 4, 4, 4, 2, 2, 2] + [1] * 8
)
FIRST_RANKS = np.cumsum(1 << EXTRA_BITS) - (1 << EXTRA_BITS)
SYMBOLS = len(EXTRA_BITS)
PAIR_CONTEXTS, MIN_PAIR_COUNT = 1024, 32
BACKOFF_WEIGHT = 3


class CorruptBlockError(ValueError):
    """Raised when a block fails format or checksum validation."""


class ContextMixer:
    """Predicts each lane's next symbol from the symbols coded so far across all lanes.

    Order-0, order-1 and order-2 frequencies are interpolated per context. A context's weight relative to the next
    lower order increases with its count and decreases with its number of distinct successors (Witten and Bell, 1991).
    Tables are rebuilt each time the history doubles, using only integer arithmetic for cross-platform determinism.
    """

    def __init__(self, steps: int, num_lanes: int) -> None:
        self._history = np.zeros((steps + 2, num_lanes), np.uint8)
        self._step = 0
        self._refresh()

    def contexts(self) -> np.ndarray:
        """Return the offset of each lane's current distribution in `starts` and `widths`."""
        second_last, last = self._history[self._step : self._step + 2]
        return self._table_of_pair.take(second_last.astype(np.intp) * SYMBOLS + last)

    def observe(self, symbols: np.ndarray) -> None:
        """Update the model with the symbols from one step."""
        self._history[self._step + 2] = symbols
        self._step += 1
        if self._step.bit_count() == 1 and self._step + 2 < len(self._history):
            self._refresh()

    def _refresh(self) -> None:
        history = self._history[: self._step + 2]
        pairs = history[:-1].astype(np.uint16) * SYMBOLS + history[1:]
        pair_counts = np.bincount(pairs[1:].ravel(), minlength=SYMBOLS**2)
        frequent_pairs = np.flatnonzero(pair_counts >= MIN_PAIR_COUNT)
        frequent_pairs = frequent_pairs[
            np.argsort(-pair_counts[frequent_pairs], kind="stable")[:PAIR_CONTEXTS]
        ]
        table_rows = np.arange(SYMBOLS**2) % SYMBOLS
        table_rows[frequent_pairs] = SYMBOLS + np.arange(len(frequent_pairs))
        self._table_of_pair = table_rows * SYMBOLS

        triples = self._table_of_pair.take(pairs[:-1]) + history[2:]
        triple_counts = np.bincount(
            triples.ravel(), minlength=(SYMBOLS + len(frequent_pairs)) * SYMBOLS
        )
        pair_counts = pair_counts.reshape(SYMBOLS, SYMBOLS)
        uniform_frequency = ((1 << PROBABILITY_BITS) - SYMBOLS) // SYMBOLS
        order0 = _blend_frequencies(
            pair_counts.sum(0, keepdims=True), uniform_frequency
        )
        order1 = _blend_frequencies(pair_counts, order0)
        order2 = _blend_frequencies(
            triple_counts.reshape(-1, SYMBOLS)[SYMBOLS:],
            order1[frequent_pairs % SYMBOLS],
        )
        widths = np.concatenate([order1, order2]) + 1
        self.widths, self.starts = (
            widths.ravel(),
            (np.cumsum(widths, 1, np.uint16) - widths).ravel(),
        )


def compress(ids: np.ndarray) -> bytes:
    """Compress token ids between 0 and `MAX_ID` into a self-contained block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if ids.max(initial=0) > MAX_ID:
        raise ValueError(f"Token ids above {MAX_ID} are not supported")
    counts = np.bincount(ids)
    vocabulary = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    id_to_rank = np.zeros(len(counts), np.uint32)
    id_to_rank[vocabulary] = np.arange(len(vocabulary))
    steps, num_lanes = _lane_shape(len(ids))
    ranks = (
        np.pad(id_to_rank.take(ids), (0, steps * num_lanes - len(ids)))
        .reshape(num_lanes, steps)
        .T.copy()
    )
    codes, digits = _encode(ranks, len(vocabulary))
    compressed_vocab = zlib.compress(vocabulary.astype("<u4").tobytes())
    header = HEADER.pack(MAGIC, len(ids), zlib.crc32(ids), len(compressed_vocab))
    body = b"".join(
        [
            header,
            compressed_vocab,
            codes.astype("<u8").tobytes(),
            digits.astype("<u4").tobytes(),
        ]
    )
    return body + TRAILER.pack(zlib.crc32(body))


def decompress(block: bytes) -> np.ndarray:
    """Decompress a block into token ids, verifying the block checksum before decoding and the id checksum after."""
    body = block[: -TRAILER.size]
    trailer = block[-TRAILER.size :]
    if not body.startswith(MAGIC) or trailer != TRAILER.pack(zlib.crc32(body)):
        raise CorruptBlockError("The block is damaged or of another format")
    _, num_ids, checksum, vocab_bytes = HEADER.unpack_from(body)
    steps, num_lanes = _lane_shape(num_ids)
    codes_offset = HEADER.size + vocab_bytes
    vocabulary = np.frombuffer(zlib.decompress(body[HEADER.size : codes_offset]), "<u4")
    codes = np.frombuffer(body, "<u8", num_lanes, codes_offset)
    digits = np.frombuffer(body, "<u4", offset=codes_offset + 8 * num_lanes)
    ids = vocabulary.take(
        _decode(codes.astype(np.int64), digits, steps).T.ravel()[:num_ids]
    )
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids do not match their checksum")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    num_lanes = min(max(num_ids // MIN_LANE_LENGTH, 1), MAX_LANES)
    return -(-num_ids // num_lanes), num_lanes


def _blend_frequencies(counts: np.ndarray, lower_order: np.ndarray | int) -> np.ndarray:
    escape = BACKOFF_WEIGHT * np.count_nonzero(counts, axis=1, keepdims=True) + 1
    total = counts.sum(1, keepdims=True) + escape
    mass = (1 << PROBABILITY_BITS) - SYMBOLS
    blended = counts * ((mass << WEIGHT_BITS) // total)
    blended += lower_order * ((escape << WEIGHT_BITS) // total)
    blended >>= WEIGHT_BITS
    return blended.astype(np.uint16)


def _renormalize(ranges: np.ndarray) -> np.ndarray:
    """Shift ranges below `MIN_RANGE` left by one digit, in place, and return their lane indices."""
    underflow_lanes = np.flatnonzero(ranges < MIN_RANGE)
    ranges[underflow_lanes] <<= DIGIT_BITS
    return underflow_lanes


def _encode(ranks: np.ndarray, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Narrow each lane's interval for each id, then accumulate the lower bounds in reverse to propagate carries."""
    rank_to_symbol = np.searchsorted(FIRST_RANKS, np.arange(vocab_size), "right") - 1
    model = ContextMixer(*ranks.shape)
    ranges = np.full(ranks.shape[1], FULL_RANGE)
    updates = []
    for step_ranks in ranks:
        symbols = rank_to_symbol.take(step_ranks)
        table_indices = model.contexts() + symbols
        scale = ranges >> PROBABILITY_BITS
        ranges = scale * model.widths.take(table_indices)
        updates.append((scale * model.starts.take(table_indices), _renormalize(ranges)))
        ranges >>= EXTRA_BITS.take(symbols)
        updates.append(
            (ranges * (step_ranks - FIRST_RANKS.take(symbols)), _renormalize(ranges))
        )
        model.observe(symbols)
    codes = np.zeros_like(ranges)
    digits = [np.empty(0, np.uint32)]
    for increment, renormalized_lanes in reversed(updates):
        lane_codes = codes[renormalized_lanes]
        digits.append(lane_codes.astype(np.uint32))
        codes[renormalized_lanes] = lane_codes >> DIGIT_BITS
        codes += increment
    return codes, np.concatenate(digits[::-1])


def _decode(codes: np.ndarray, digits: np.ndarray, steps: int) -> np.ndarray:
    """Decode ranks by replaying the encoder's intervals. `codes` holds each lane's offset from its lower bound."""
    model, ranges = ContextMixer(steps, len(codes)), np.full(len(codes), FULL_RANGE)
    ranks = np.empty((steps, len(codes)), np.uint32)

    def refill() -> None:
        nonlocal digits
        renormalized_lanes = _renormalize(ranges)
        codes[renormalized_lanes] = (
            codes[renormalized_lanes] << DIGIT_BITS | digits[: len(renormalized_lanes)]
        )
        digits = digits[len(renormalized_lanes) :]

    for step in range(steps):
        scale = ranges >> PROBABILITY_BITS
        target, table_indices = (codes / scale).astype(np.uint16), model.contexts()
        for stride in (128, 64, 32, 16, 8, 4, 2, 1):
            table_indices += (
                model.starts[stride:].take(table_indices) <= target
            ) * np.uint8(stride)
        codes -= scale * model.starts.take(table_indices)
        np.multiply(scale, model.widths.take(table_indices), out=ranges)
        refill()
        symbols = table_indices & (SYMBOLS - 1)
        ranges >>= EXTRA_BITS.take(symbols)
        rank_offsets = (codes / ranges).astype(np.int64)
        codes -= rank_offsets * ranges
        refill()
        ranks[step] = FIRST_RANKS.take(symbols) + rank_offsets
        model.observe(symbols)
    return ranks
