"""Tests for the token archive, flat token files and packing, using whole-text tokenization as the reference."""

from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException, PythonException
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from brewledger.llm import tokenizing
from brewledger.llm.flat_tokens import (
    FlatTokenFormat,
    count_document_tokens,
    count_tokens_with_doc_ids,
    write_flat_tokens,
    write_tokens_with_doc_ids,
)
from brewledger.llm.packing import pack_documents
from brewledger.llm.range_coder import MAX_ID, CorruptBlockError, compress, decompress
from brewledger.llm.token_archive import read_token_archive, write_token_archive
from brewledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.samples import (
    BYTE_BPE,
    WORD_BPE,
    count_rows,
    create_documents_df,
    get_reference_token_ids,
    make_edge_case_documents,
    generate_text,
)

CORPUS = [
    *((997 * n % 50, generate_text(n, 7 * n)) for n in range(50)),
    (-5, "a <|endoftext|> b"),
    *make_edge_case_documents(),
]
FRAGMENTS = [
    *"  \n\n\t\r.,!?(#'~",
    *"ab Z9é日🙂\u0301\xa0\x85\u2003\u3000Σİ\x1f",
    "'s",
    "'ll",
    "<|endoftext|>",
]


@cache
def tokenizers_of(name: str) -> tuple[Encoder, Tokenizer]:
    return Encoder(resolve_tokenizer_path(name)), Tokenizer.from_file(
        resolve_tokenizer_path(name)
    )


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
        max_size=6,
    )
)
def test_word_cache_does_not_change_token_ids(name, texts):
    encoder, tokenizer = tokenizers_of(name)
    assert encode_texts(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_whitespace_around_added_tokens_matches_reference(name):
    encoder, tokenizer = tokenizers_of(name)
    separators = [
        "".join(chars)
        for length in range(4)
        for chars in product(" \n\t", repeat=length)
    ]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    texts = [
        f"The end.{before}{token}{after}Next"
        for token in added_tokens
        for before in separators
        for after in separators[:13]
    ]
    assert encode_texts(encoder, texts) == get_reference_token_ids(name, texts)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 2000)
    encoder = Encoder(resolve_tokenizer_path(BYTE_BPE))
    texts = [generate_text(seed, 300) for seed in range(4)]
    assert [
        encode_texts(encoder, [text])[0] for text in texts
    ] == get_reference_token_ids(BYTE_BPE, texts)


@pytest.mark.parametrize(
    "part, replacement",
    [
        ("pre_tokenizer", pre_tokenizers.ByteLevel(add_prefix_space=True)),
        ("normalizer", normalizers.NFKC()),
    ],
)
def test_encoder_matches_tokenizer_sensitive_to_splits_or_delimiter(
    tmp_path, part, replacement
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    text = f"{generate_text(1, 100)} a \N{FULLWIDTH TILDE} b\xa0～"
    setattr(tokenizer, part, replacement)
    tokenizer.save(path := str(tmp_path / "altered.json"))
    assert encode_texts(Encoder(path), [text]) == [tokenizer.encode(text).ids]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_ID), max_size=700))
def test_range_coder_round_trips_arbitrary_ids(ids):
    assert decompress(compress(np.array(ids))).tolist() == ids


@pytest.mark.parametrize(
    "ids",
    [np.zeros(70_001, int), np.arange(MAX_ID + 1)],
    ids=["constant", "all_distinct"],
)
def test_range_coder_round_trips_constant_and_all_distinct_ids(ids):
    assert np.array_equal(decompress(compress(ids)), ids)


def test_range_coder_uses_order_two_context():
    first, second = np.random.default_rng(0).integers(0, 16, (2, 60_000))
    ids = np.column_stack([first, second + 16, (first + second) % 16 + 32]).ravel()
    # Each triple has 8 bits of entropy. An order-1 model needs 12 bits, and an order-0 model nearly 17.
    assert len(compress(ids)) * 8 / len(first) < 10


def test_corrupt_block_is_rejected():
    block = compress(np.arange(500) % 7)
    # Deliberately corrupted for this test.
    for offset in range(0, len(block), 5):
        with pytest.raises(CorruptBlockError):
            decompress(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
    with pytest.raises(CorruptBlockError):
        decompress(block[:-8])


def test_archive_returns_every_document_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_archive(
        create_documents_df(session, CORPUS),
        f"{tmp_path}/ids",
        resolve_tokenizer_path(WORD_BPE),
        1,
        block_bytes=8000,
    )
    sorted_rows = sorted(
        CORPUS, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    ids = [
        [*row, 1]
        for row in get_reference_token_ids(WORD_BPE, (text for _, text in sorted_rows))
    ]
    expected = zip(
        (row[0] for row in sorted_rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(as_bytes, ids),
    )
    assert count_rows(read_token_archive(session, f"{tmp_path}/ids"), "*") == Counter(
        expected
    )


def test_packing_splits_documents_by_binary_decomposition_of_length(spark, tmp_path):
    expected = Counter()
    for (doc_id, _), ids in zip(
        CORPUS, get_reference_token_ids(BYTE_BPE, (text for _, text in CORPUS))
    ):
        ids, start = [*ids, 0], 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected[
                doc_id, start, length, len(ids), as_bytes(ids[start : start + length])
            ] += 1
            start += length

    packed_df = pack_documents(
        create_documents_df(spark, CORPUS),
        resolve_tokenizer_path(BYTE_BPE),
        0,
        256,
        f"{tmp_path}/buckets",
    )
    assert (
        count_rows(packed_df, "doc_id", "start", "length", "doc_tokens", "ids")
        == expected
    )
    lengths_desc = sorted((chunk[2] for chunk in expected.elements()), reverse=True)
    assert count_rows(packed_df, "sequence_id", "length") == Counter(
        enumerate(lengths_desc)
    )
    assert {
        partition_dir.name for partition_dir in tmp_path.glob("buckets/length=*")
    } == {f"length={n}" for n in lengths_desc}


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError):
        pack_documents(
            create_documents_df(spark, []),
            resolve_tokenizer_path(BYTE_BPE),
            0,
            max_length=1000,
        )


def test_flat_file_scan_recovers_document_lengths(spark, tmp_path):
    token_format = FlatTokenFormat(end_id=50256)
    path = f"{tmp_path}/flat"
    write_flat_tokens(
        create_documents_df(spark, CORPUS),
        path,
        resolve_tokenizer_path(BYTE_BPE),
        token_format,
    )
    counts = (
        count_document_tokens(spark, path, token_format, block_tokens=500)
        .orderBy("path", "ordinal")
        .collect()
    )
    assert [row.n_tokens - 1 for row in counts] == list(
        map(len, get_reference_token_ids(BYTE_BPE, (r[1] for r in CORPUS), True))
    )


def test_token_counts_match_doc_ids_across_partitions_and_file_rollover(
    spark, tmp_path
):
    session = spark.newSession()
    token_format = FlatTokenFormat(end_id=50256)
    path = f"{tmp_path}/named"
    session.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    write_tokens_with_doc_ids(
        create_documents_df(session, CORPUS).repartition(3),
        path,
        resolve_tokenizer_path(BYTE_BPE),
        token_format,
    )
    lengths = [
        len(ids) + 1
        for ids in get_reference_token_ids(
            BYTE_BPE, (text for _, text in CORPUS), plain_text=True
        )
    ]
    expected = Counter(zip((doc_id for doc_id, _ in CORPUS), lengths))
    assert (
        count_rows(
            count_tokens_with_doc_ids(session, path, token_format), "doc_id", "n_tokens"
        )
        == expected
    )

    (tmp_path / "named" / "part=tokens" / "unlisted").write_bytes(b"\x01\x00")
    with pytest.raises(PySparkException, match="differ in number in unlisted"):
        count_tokens_with_doc_ids(session, path, token_format).select(
            "doc_id"
        ).collect()


@pytest.mark.parametrize("block_tokens", [1, 4])
def test_documents_are_merged_across_block_boundaries(spark, tmp_path, block_tokens):
    files = {
        "a b": [7, 7, 1, 7, 2, 3, 4, 5, 6, 8, 9, 7 << 8, 0, 7, 5, 5],
        "c": [1, 2],
        "d": [],
    }
    for name, ids in files.items():
        (tmp_path / name).write_bytes(as_bytes(ids))
    counts_df = count_document_tokens(
        spark, str(tmp_path), FlatTokenFormat(end_id=7, width=4), block_tokens
    )
    assert [tuple(row[1:]) for row in sorted(counts_df.collect())] == [
        (0, 0, 1, True),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 4, 10, True),
        (4, 14, 2, False),
        (0, 0, 2, False),
    ]


def test_file_truncated_mid_token_raises(spark, tmp_path):
    (tmp_path / "torn").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="ends within an id"):
        count_document_tokens(spark, str(tmp_path), FlatTokenFormat(end_id=7))


def test_empty_input_produces_empty_outputs(spark, tmp_path):
    empty_df = create_documents_df(spark, [])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    token_format = FlatTokenFormat(end_id=50256)
    write_token_archive(empty_df, f"{tmp_path}/archive", tokenizer_path, 1)
    write_flat_tokens(empty_df, f"{tmp_path}/flat", tokenizer_path, token_format)
    assert read_token_archive(spark, f"{tmp_path}/archive").collect() == []
    assert (
        count_document_tokens(spark, f"{tmp_path}/flat", token_format).collect() == []
    )
    write_tokens_with_doc_ids(
        empty_df, f"{tmp_path}/named", tokenizer_path, token_format
    )
    assert (
        count_tokens_with_doc_ids(spark, f"{tmp_path}/named", token_format).collect()
        == []
    )
    assert pack_documents(empty_df, tokenizer_path, 0).collect() == []
