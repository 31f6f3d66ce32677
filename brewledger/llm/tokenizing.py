"""Cached tokenization with a `tokenizers` file, several times faster than encoding every text in full.

Words repeat often in natural language, and a tokenizer that splits on words before merging gives a word the same ids
in any context. Texts are therefore split at word boundaries, and only the pieces missing from this worker's cache are
passed to the tokenizer.
"""

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from brewledger.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

ENCODING_SLICE_BYTES = 4 << 20
REMEMBERED_BYTES = 64 << 20
# The overhead of a tokenizer call is about the cost of one word, so words are batched with a delimiter after each.
WORDS_PER_CALL, DIVIDER = 128, " ~"
# Matches the bytes of a piece that starts with a space or newline, then non-whitespace, and contains no delimiter.
PLAIN_WORD_PATTERN = r"^[ \n][!-}\xc3-\xe0][^~]*$"
# Bytes that can only start a non-whitespace character. The four excluded values are lead bytes of Unicode spaces.
IS_NON_WHITESPACE_START = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)
IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
GAP, MARK = 1, 2
BYTE_KIND_LOOKUP = np.array(
    [GAP * (byte in b" \n") + MARK * (byte in b".,:;!?#$%&*()") for byte in range(256)],
    np.uint8,
)
EDGE_CASE_TEXT = "It's  a\n\n test.\nOf the 1234 56, 'd \t cafe\u0301 \u0301x\n\n\nf(x), e.g. a.com\xa0 y!! ?\r\nz:  "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: `TOKENIZER_DIR`). It must exist on every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder that produces exactly the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    With `plain_text`, special token strings are encoded as ordinary text. If splitting would change the ids, as with
    a tokenizer that adds a leading space, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, path: str, plain_text: bool = False) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = plain_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        added_tokens = sorted(
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._added_token = (
            regex.compile(b"|".join(map(regex.escape, reversed(added_tokens))))
            if added_tokens
            else None
        )
        self._may_cut = self._ignores_cuts()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets. If given, `end_id` is appended to each text."""
        pieces, piece_offsets = _pretokenize(texts, self._may_cut, self._added_token)
        dict_encoded = pieces.dictionary_encode()
        ids_by_piece = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        ids = ids_by_piece.values.to_numpy()
        offsets = ids_by_piece.offsets.to_numpy()[piece_offsets]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _recall(self, pieces: pa.Array) -> pa.Array:
        """Look up the ids of distinct pieces in the cache, tokenizing any misses.

        A full cache evicts its newer half, because the frequent words are in the older half.
        """
        piece_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(piece_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        ids = pa.concat_arrays([self._ids, self._tokenize(new_pieces)])
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        while self._pieces.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return ids.take(cache_indices)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        is_batchable = (
            pc.match_substring_regex(pieces, PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self._may_cut
        )
        ids = pa.concat_arrays(
            [
                self._one_by_one(pieces.filter(~is_batchable)),
                self._divided(pieces.filter(is_batchable)),
            ]
        )
        return ids.take(
            np.where(
                is_batchable,
                np.cumsum(is_batchable) + np.sum(~is_batchable),
                np.cumsum(~is_batchable),
            )
            - 1
        )

    def _library_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _one_by_one(self, pieces: pa.Array) -> pa.Array:
        return pa.array(map(self._library_ids, pieces.to_pylist()), self._ids.type)

    def _divided(self, words: pa.Array) -> pa.Array:
        """Batched equivalent of `_one_by_one`, for pieces that start at a valid split point and contain no delimiter."""
        data, byte_offsets = get_bytes_and_offsets(
            pc.binary_join_element_wise(words.cast(pa.binary()), b"", DIVIDER.encode())
        )
        chunks = np.split(data, byte_offsets[WORDS_PER_CALL::WORDS_PER_CALL])
        ids = np.fromiter(
            chain.from_iterable(self._library_ids(chunk.tobytes()) for chunk in chunks),
            np.uint32,
        )
        delimiter_indices = np.flatnonzero(
            np.isin(ids, self._library_ids(DIVIDER.encode()))
        )
        if len(delimiter_indices) != len(words):
            # The tokenizer normalises some other character to the delimiter, so encode each word separately.
            return self._one_by_one(words)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.diff(delimiter_indices, prepend=-1) - 1),
            np.delete(ids, delimiter_indices),
        )

    def _ignores_cuts(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            regex.search(r"\s", token.content)
            or token.lstrip
            or token.rstrip
            or token.single_word
            for token in added_tokens
        ):
            return False
        if self._tokenizer.normalizer is not None and any(
            token.normalized for token in added_tokens
        ):
            return False
        split_ids = self._one_by_one(
            _pretokenize(pa.array([EDGE_CASE_TEXT]), between_words=True)[0]
        ).values.to_pylist()
        return (
            split_ids == self._library_ids(EDGE_CASE_TEXT.encode())
            and len(self._library_ids(DIVIDER.encode())) == 1
        )


@lru_cache(maxsize=1)
def worker_encoder(path: str, plain_text: bool = False) -> Encoder:
    """Return this Python worker's encoder, reused across tasks. Parallelism defaults to off, as a task has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path, plain_text)


def _pretokenize(
    texts: pa.Array,
    between_words: bool,
    added_token_pattern: regex.Pattern | None = None,
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces, and return the pieces and each text's offset into them.

    A piece starts at a space or newline followed by non-whitespace, or at a punctuation mark that follows a letter.
    Texts are never split inside or just before an added token: the tokenizer splits on those first, which changes how
    it handles whitespace.
    """
    data, byte_offsets = get_bytes_and_offsets(texts)
    is_piece_start = np.zeros(len(data) + 1, bool)
    if between_words:
        byte_kinds = BYTE_KIND_LOOKUP[data[:-1]]
        space_indices = np.flatnonzero(byte_kinds == GAP)
        punct_indices = np.flatnonzero(byte_kinds == MARK)
        is_piece_start[space_indices], is_piece_start[punct_indices] = (
            IS_NON_WHITESPACE_START[data[space_indices + 1]],
            IS_LETTER[data[punct_indices - 1]],
        )
        is_piece_start[byte_offsets - 1] = False
        for match in (
            added_token_pattern.finditer(data.tobytes(), overlapped=True)
            if added_token_pattern
            else ()
        ):
            is_piece_start[max(match.start() - 1, 0) : match.end()] = False
    is_piece_start[byte_offsets] = True
    split_points = np.flatnonzero(is_piece_start)
    return to_binary_array(data, split_points), np.searchsorted(
        split_points, byte_offsets
    )
