"""Tests for the thresholds, EOS token IDs and checksums of the built-in jobs."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from brewledger.llm import jobs
from tests.llm.samples import (
    BYTE_BPE,
    WORD_BPE,
    count_rows,
    create_df,
    get_reference_token_ids,
    generate_text,
    write_corpus,
)

WORDS = [f"w{n}" for n in range(40)]
# Similarity is exactly 0.8 for texts 1 and 2, and 0.77 for texts 2 and 3. Text 3 has 26 of the benchmark item's 32 shingles.
TEXTS = [
    None,
    *(" ".join(WORDS[:count]) for count in (20, 24, 30)),
    "The end.\n\n<|endoftext|>Next",
    generate_text(1, 1500),
]


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    angles = [0, np.arccos(0.981), -np.arccos(0.979)]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=enumerate(TEXTS),
        benchmark=[(7, " ".join(WORDS[:36]))],
        labels=[(n, n % 2, 1 - n % 2) for n in range(20)],
        embeddings=[
            (n, [np.cos(angle), np.sin(angle)], 0) for n, angle in enumerate(angles)
        ],
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_similarity_jobs_respect_thresholds(spark, corpus):
    contaminated_df = jobs.benchmark_contamination(spark, corpus).filter("contaminated")
    assert count_rows(contaminated_df, "doc_id", "item_id", "similarity") == {
        (3, 7, 26 / 32): 1
    }
    assert [
        row.class_id
        for row in sorted(jobs.duplicate_documents(spark, corpus).collect())
    ] == [0, 1, 1, 3, 4, 5]
    assert [
        row.component_id
        for row in sorted(jobs.duplicate_embeddings(spark, corpus).collect())
    ] == [0, 0, 2]


@pytest.mark.parametrize(
    "subject, bar, odd_label", [("quality", 0.3, 1), ("toxicity", 0.5, 0)]
)
def test_classifier_excludes_holdout_from_training_and_applies_threshold(
    spark, corpus, monkeypatch, subject, bar, odd_label
):
    training_labels = []
    scores = [(n, bar - n % 2 * 1e-9) for n in range(20)]
    monkeypatch.setattr(
        jobs,
        f"fit_{subject}",
        lambda docs, labels: training_labels.extend(map(tuple, labels.collect())),
    )
    monkeypatch.setattr(
        jobs,
        f"score_{subject}",
        lambda docs, model: create_df(spark, scores, "doc_id long, score double"),
    )
    predictions_df = getattr(jobs, f"{subject}_scores")(spark, corpus)
    is_holdout = [zlib.crc32(str(n).encode()) % 5 == 0 for n in range(20)]
    assert count_rows(predictions_df, "*") == Counter(
        (n, is_holdout[n], score, 1 - n % 2) for n, score in scores
    )
    assert sorted(training_labels) == [
        (n, odd_label if n % 2 else 1 - odd_label)
        for n in range(20)
        if not is_holdout[n]
    ]


def test_token_archive_reports_offset_and_checksum_per_document(spark, corpus):
    ids = [[*token_ids, 1] for token_ids in get_reference_token_ids(WORD_BPE, TEXTS)]
    expected = zip(
        range(len(ids)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(checksum, ids),
    )
    assert count_rows(jobs.archived_tokens(spark, corpus), "*") == Counter(expected)


def test_packed_chunks_cover_documents_with_one_chunk_per_sequence(spark, corpus):
    chunks = sorted(jobs.packed_sequences(spark, corpus).collect())
    assert sorted((row.sequence_id, row.offset) for row in chunks) == [
        (n, 0) for n in range(len(chunks))
    ]
    assert max(row.length for row in chunks) == 1024
    for doc_id, token_ids in enumerate(get_reference_token_ids(BYTE_BPE, TEXTS)):
        ids, doc_chunks = [*token_ids, 0], [
            row for row in chunks if row.doc_id == doc_id
        ]
        assert [*(row.start for row in doc_chunks), len(ids)] == list(
            accumulate((row.length for row in doc_chunks), initial=0)
        )
        for row in doc_chunks:
            assert (row.ids_crc32, row.doc_tokens) == (
                checksum(ids[row.start : row.start + row.length]),
                len(ids),
            )
