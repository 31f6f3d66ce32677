"""Test importance resampling against a pure-Python reference implementation."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from brewledger.llm.importance import (
    ResamplingSettings,
    bucket_log_ratios,
    count_ngrams,
    importance_ranks,
    importance_scores,
    kl_reduction,
    resample,
)
from brewledger.llm.jobs import benchmark_like_documents
from brewledger.llm.ngram_scan import NgramScanner
from tests.llm.samples import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def hash_ngrams(
    text: str | None, max_n: int = 3, num_buckets: int = 10_000
) -> list[int]:
    words = split_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_ranks(rows: list[tuple], targets: list[str | None]) -> Counter:
    features = [hash_ngrams(text) for _, text in rows]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * corpus_total
                / ((corpus_counts[b] + 1) * target_total)
            )
        )
        for b in corpus_counts
    }
    scored_rows = []
    for (doc_id, _), buckets in zip(rows, features):
        id_hash = int(
            hashlib.sha256(
                f"42:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        log_weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        scored_rows.append(
            [doc_id, len(buckets), log_weight, log_weight + gumbel_noise, None]
        )
    candidates = [
        row for row, (_, text) in zip(scored_rows, rows) if len(split_words(text)) >= 20
    ]
    candidates.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(candidates[: 5 * len(candidates) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, scored_rows))


@given(
    st.text("aZ09 .\n\x00_@[`{/:\x7f\x85\xa0Éİ日🙂"),
    st.integers(1, 5),
    st.sampled_from([1, 256, 10_000, 1 << 20]),
)
def test_scanner_matches_reference_ngram_hashes(text, max_n, num_buckets):
    assert NgramScanner(max_n, num_buckets).buckets(
        text.encode()
    ).tolist() == hash_ngrams(text, max_n, num_buckets)


def test_job_matches_reference_ranks_on_edge_cases(spark, tmp_path):
    targets = [generate_text(500 + n, 30) for n in range(20)] + [None, ""]
    too_short_text, min_length_text = (
        " ".join(targets[0].split()[:count]) for count in (19, 20)
    )
    rows = [
        (n, generate_text(n, 10 + n % 40)) for n in range(260)
    ] + make_edge_case_documents()
    rows += [
        (-1, too_short_text),
        (-2, min_length_text.upper()),
        (-3, targets[1]),
        (-3, targets[1]),
        (None, targets[2]),
    ]
    result_df = benchmark_like_documents(
        spark, write_corpus(tmp_path, documents=rows, benchmark=enumerate(targets))
    )
    assert count_rows(result_df, "*") == reference_ranks(rows, targets)
    assert {dtype for _, dtype in result_df.dtypes} == {"bigint"}
    sampled_ids = {row.doc_id for row in result_df.dropna(subset="rank").collect()}
    assert {-2, -3, None} <= sampled_ids and -1 not in sampled_ids


def test_partitioned_ranking_keeps_ties_in_order(spark):
    docs_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same text' AS text"
    )
    ranked_df = importance_ranks(
        docs_df, docs_df.limit(1), ResamplingSettings(percent=100, min_words=2)
    ).orderBy("rank")
    rows = ranked_df.collect()
    assert [row.rank for row in rows] == list(range(1, 30_001))
    assert rows == sorted(rows, key=lambda row: (-row.score, row.doc_id))


def test_resample_preserves_schema_and_selects_target_like_documents(spark):
    recipes = [(n, f"stir the flour and {n % 7} eggs " * 5) for n in range(20)]
    docs_df = create_documents_df(
        spark, [*recipes, *((n, generate_text(n, 30)) for n in range(20, 200))]
    )
    target_df = create_documents_df(spark, recipes * 20)
    sample_df = resample(docs_df, target_df, ResamplingSettings(percent=7.5))
    assert sample_df.dtypes == docs_df.dtypes
    sampled_rows = count_rows(sample_df, "doc_id", "text")
    assert sampled_rows.total() == 15 and sampled_rows <= Counter(recipes)
    assert kl_reduction(*map(count_ngrams, (docs_df, sample_df, target_df))) > 0


def test_incremental_counts_and_streaming_scores_match_full_batch(spark, tmp_path):
    rows = [(n, generate_text(n, 30)) for n in range(40)] + make_edge_case_documents()
    targets = [generate_text(3, 50), None]
    corpus_counts = sum(
        count_ngrams(create_documents_df(spark, batch))
        for batch in (rows[:25], rows[25:], [])
    )
    log_ratios = bucket_log_ratios(
        corpus_counts, count_ngrams(create_documents_df(spark, enumerate(targets)))
    )
    docs_df = create_documents_df(spark, rows)
    scores_path = str(tmp_path / "scores")
    docs_df.write.parquet(str(tmp_path / "arrivals"))
    stream_df = spark.readStream.schema(docs_df.schema).parquet(
        str(tmp_path / "arrivals")
    )
    writer = importance_scores(stream_df, log_ratios).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        scores_path, "parquet", checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    assert count_rows(spark.read.parquet(scores_path), "*") == Counter(
        row[:4] for row in reference_ranks(rows, targets).elements()
    )
    with pytest.raises(ValueError, match="buckets"):
        importance_scores(docs_df, log_ratios, ResamplingSettings(buckets=100))


def test_kl_reduction_is_difference_of_divergences():
    uniform = np.array([1, 1])
    skewed = np.array([2, 0])
    divergence = 0.75 * math.log(0.75 / 0.5) + 0.25 * math.log(0.25 / 0.5)
    assert kl_reduction(uniform, skewed, skewed) == pytest.approx(divergence)
    assert kl_reduction(skewed, uniform, skewed) == pytest.approx(-divergence)
    assert kl_reduction(uniform, np.zeros(2), skewed) == 0


def test_handles_empty_inputs(spark):
    rows = [(n, generate_text(n, 25)) for n in range(40)]
    empty_df = create_documents_df(spark, [])
    assert count_rows(
        importance_ranks(create_documents_df(spark, rows), empty_df).drop("text_hash"),
        "*",
    ) == reference_ranks(rows, [])
    assert importance_ranks(empty_df, create_documents_df(spark, rows)).collect() == []
