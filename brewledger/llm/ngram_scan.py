"""Extract word n-grams in a single overlapping regex scan and hash them into buckets."""

from itertools import chain
from zlib import crc32

import numpy as np
import regex

# Lowercases ASCII letters and maps non-alphanumeric ASCII to spaces. Non-ASCII bytes are left unchanged.
WORD_BYTE_TRANSLATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class NgramScanner:
    """Hashes every n-gram of 1 to `max_n` words to a bucket: the CRC-32 of its UTF-8 bytes modulo `buckets`.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. After separators are normalized to single
    spaces, each n-gram is a substring. One match per word captures all n-grams starting there as nested groups.
    """

    def __init__(self, max_n: int, buckets: int) -> None:
        self._longest, self._buckets = max_n, buckets
        self._pattern = regex.compile(
            b"(?<= )" + b"(" * max_n + b"[^ ]+)" + b" [^ ]+)" * (max_n - 1) + b"(?= )"
        )
        self.dtype = np.min_scalar_type(buckets - 1).newbyteorder("<")

    def buckets(self, text: bytes) -> np.ndarray:
        """Return the bucket of each n-gram, including duplicates. Matches are streamed rather than held in memory."""
        # Pad with dummy words so the pattern also matches at the last words. N-grams with padding are dropped below.
        normalized = b" %b %b" % (
            text.translate(WORD_BYTE_TRANSLATION),
            b". " * (self._longest - 1),
        )
        while b"  " in normalized:
            normalized = normalized.replace(b"  ", b" ")
        matches = self._pattern.finditer(normalized, overlapped=True, concurrent=False)
        hashes = np.fromiter(
            map(crc32, chain.from_iterable(map(regex.Match.groups, matches))), np.uint32
        )
        longest_first = (
            (hashes % self._buckets).astype(self.dtype).reshape(-1, self._longest).T
        )
        return np.concatenate(
            [
                bucket_ids[: -num_padded or None]
                for num_padded, bucket_ids in enumerate(longest_first[::-1])
            ]
        )
