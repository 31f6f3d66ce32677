"""Sample documents that resemble a target dataset, by importance resampling on hashed n-grams (Xie et al., 2023).

A bag-of-n-grams model is fitted to both the corpus and the target. A document's weight is its log-likelihood ratio
between the two, and taking the top documents by weight plus Gumbel noise samples without replacement in proportion to
that ratio. Logarithms are stored as integer thousandths, so every sum is exact and independent of summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
    xxhash64,
)

from brewledger.llm.arrays import get_bytes_and_offsets, row_sums
from brewledger.llm.ngram_scan import NgramScanner
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_partitions,
    map_texts,
    slice_text_batches,
    text_or_empty,
)
from brewledger.operators.hot_keys import with_slice_id
from brewledger.operators.ranking import with_position
from brewledger.sources.scratch import broadcast_if_small, stored

UNITS_PER_NAT = 1000
SAMPLE_SORT_KEYS = ["shortfall", "is_nameless", "doc_id", "text_hash", "serial"]


@dataclass(frozen=True)
class ResamplingSettings:
    """Settings for sampling `percent` of the documents with at least `min_words`. The sample size is rounded down."""

    percent: float = 5
    min_words: int = 20
    longest_ngram: int = 3
    buckets: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            not 0 <= self.percent <= 100
            or self.longest_ngram < 1
            or not 0 < self.buckets <= 1 << 24
        ):
            raise ValueError(
                "percent must be from 0 to 100, longest_ngram positive, and buckets from 1 to 2 ** 24"
            )

    @property
    def min_features(self) -> int:
        """The number of n-grams in a text of `min_words` words."""
        return sum(
            max(self.min_words - offset, 0) for offset in range(self.longest_ngram)
        )

    def scanner(self) -> NgramScanner:
        """Return a scanner that extracts a text's n-grams and hashes them into buckets."""
        return NgramScanner(self.longest_ngram, self.buckets)


def importance_ranks(
    docs: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return each document's `doc_id`, `n_features`, `weight`, noisy `score`, `rank` (if sampled) and `text_hash`.

    Each text is scanned once, in full. Its bucket ids are materialized and reused for counting and weighting, so no
    text is shuffled and the driver collects only one count per bucket. Ranking runs over ordered slices rather than
    in a single task.

    A text that is null, empty or contains no words has no features and weight 0; a very long text needs a few bytes of
    memory per word. Ties on score are broken by `doc_id`, nulls last, and a null id gets the same noise as an empty
    one. Duplicate rows are counted separately and get consecutive ranks. An empty target is treated as uniform over
    the buckets, and an empty corpus produces no rows. Only `text` is read from `target_df`, and extra columns in
    `docs` are ignored.
    """
    scanner = settings.scanner()
    texts_df = select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))
    features_df = stored(
        map_texts(
            texts_df,
            partial(_scan_ngrams, scanner),
            "doc_id long, text_hash long, buckets binary",
        )
    )
    log_ratios = bucket_log_ratios(
        _bucket_histogram(features_df, scanner.dtype, settings.buckets),
        count_ngrams(target_df, settings),
    )

    schema = "doc_id long, text_hash long, n_features long, weight long"
    weighted_df = map_partitions(
        features_df, partial(_compute_weights, log_ratios, scanner.dtype), schema
    )
    scored_df = weighted_df.withColumn(
        "score", col("weight") + _gumbel_noise(settings.seed)
    ).withColumns(
        {
            "pool": when(col("n_features") >= settings.min_features, 0),
            "shortfall": -col("score"),
            "is_nameless": isnull("doc_id"),
            "serial": monotonically_increasing_id(),
        }
    )
    scored_df = with_slice_id(scored_df, "pool", SAMPLE_SORT_KEYS)
    sample_size = math.floor(
        Fraction(str(settings.percent)) * scored_df.dropna(subset="pool").count() / 100
    )
    ranked_df = with_position(scored_df, "pool", SAMPLE_SORT_KEYS)
    rank = when(col("position") <= sample_size, col("position"))
    return ranked_df.select(
        "doc_id", "n_features", "weight", "score", rank.alias("rank"), "text_hash"
    )


def resample(
    docs: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the rows of `docs` whose id and text are sampled by `importance_ranks`, keeping all columns."""
    sampled_df = importance_ranks(docs, target_df, settings).dropna(subset="rank")
    sampled_keys_df = broadcast_if_small(
        sampled_df.select(struct("doc_id", "text_hash").alias("key")).distinct()
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    return (
        docs.select(join_key.alias("key"), struct("*").alias("row"))
        .join(sampled_keys_df, "key", "left_semi")
        .select("row.*")
    )


def count_ngrams(
    docs: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count n-grams per bucket over the full `text` of every row. Counts are additive across a union of tables.

    Null and empty texts contribute nothing, duplicate rows are counted separately, and an empty table returns zeros.
    """
    scanner = settings.scanner()
    features_df = map_texts(
        docs.select(text_or_empty()), partial(_scan_ngrams, scanner), "buckets binary"
    )
    return _bucket_histogram(features_df, scanner.dtype, settings.buckets)


def importance_scores(
    docs: DataFrame,
    gains: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return `doc_id`, `n_features`, `weight` and `score` as in `importance_ranks`, using precomputed `gains`.

    `gains` is the output of `bucket_log_ratios`. Nothing is shuffled or written, so `docs` may be a streaming
    DataFrame. To extend an earlier sample, keep the new documents that reach its minimum score. Edge cases in texts,
    ids and columns are handled as in `importance_ranks`.
    """
    if len(gains) != settings.buckets:
        raise ValueError(
            f"Expected a gain for each of {settings.buckets} buckets, not {len(gains)}"
        )
    weight_fn = partial(_scan_and_compute_weights, settings.scanner(), gains)
    weighted_df = map_texts(
        select_id_and_text(docs), weight_fn, "doc_id long, n_features long, weight long"
    )
    return weighted_df.withColumn("score", col("weight") + _gumbel_noise(settings.seed))


def kl_reduction(
    corpus_counts: np.ndarray, sample_counts: np.ndarray, target_counts: np.ndarray
) -> float:
    """Return how much closer to the target a sample is than the corpus, in nats, given the `count_ngrams` of each.

    This is KL(target, corpus) minus KL(target, sample), with add-one smoothing. Use it to compare samples before
    training on them. It is negative if the sample is further from the target than the corpus is.
    """
    corpus_probs, sample_probs, target_probs = (
        (counts + 1) / (counts.sum() + len(counts))
        for counts in (corpus_counts, sample_counts, target_counts)
    )
    return float(target_probs @ np.log(sample_probs / corpus_probs))


def bucket_log_ratios(
    corpus_counts: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, add-one smoothed and floored to thousandths."""
    ratio = (
        (target_counts + 1.0)
        * float(corpus_counts.sum() + len(corpus_counts))
        / ((corpus_counts + 1.0) * float(target_counts.sum() + len(target_counts)))
    )
    return np.floor(UNITS_PER_NAT * np.log(ratio)).astype(np.int64)


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _bucket_histogram(
    features_df: DataFrame, dtype: np.dtype, buckets: int
) -> np.ndarray:
    partial_counts_df = map_partitions(
        features_df.select("buckets"),
        partial(_count_buckets, dtype, buckets),
        "bucket int, n long",
    )
    totals = partial_counts_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _scan_ngrams(scanner: NgramScanner, docs: pa.RecordBatch) -> ColumnBatch:
    buckets = [
        scanner.buckets(text).tobytes()
        for text in docs["text"].cast(pa.large_binary()).to_pylist()
    ]
    return {**dict(zip(docs.column_names, docs.columns)), "buckets": buckets}


def _count_buckets(
    dtype: np.dtype, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in slice_text_batches(batches, columns=["buckets"]):
        counts += np.bincount(
            get_bytes_and_offsets(batch["buckets"])[0].view(dtype), minlength=buckets
        )
    yield {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}


def _compute_weights(
    gains: np.ndarray, dtype: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in slice_text_batches(batches, columns=["buckets"]):
        data, byte_offsets = get_bytes_and_offsets(batch["buckets"])
        offsets = byte_offsets // dtype.itemsize
        weights = row_sums(gains[data.view(dtype)], offsets, np.int64)
        yield {
            **dict(zip(batch.column_names, batch.columns)),
            "n_features": np.diff(offsets),
            "weight": weights,
        }


def _scan_and_compute_weights(
    scanner: NgramScanner, gains: np.ndarray, docs: pa.RecordBatch
) -> ColumnBatch:
    buckets_per_doc = map(
        scanner.buckets, docs["text"].cast(pa.large_binary()).to_pylist()
    )
    n_features, weights = zip(
        *((len(buckets), gains[buckets].sum()) for buckets in buckets_per_doc)
    )
    return {"doc_id": docs["doc_id"], "n_features": n_features, "weight": weights}
