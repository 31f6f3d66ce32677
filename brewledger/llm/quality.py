"""Document quality scoring using kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to a fixed-size linear
system. Each partition contributes partial sums to the normal equations, so training uses all labelled documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    lit,
    stddev_pop,
)

from brewledger.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    row_counts,
    row_sums,
    element_row_indices,
)
from brewledger.llm.labels import join_labels
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_groups,
    map_partitions,
    map_texts,
    per_text,
)
from brewledger.llm.words import Words
from brewledger.sources.scratch import stored

# Each class's fraction of a text is a statistic. Other bytes, such as spaces, lowercase and non-ASCII, have no class.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "markup": b"|<>{}[]\\=_\t",
    "symbols": b"#$%&*+@^~`/",
}
BYTE_CLASS_LOOKUP = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
WORD_RATIO_NAMES = (
    "word_bytes",
    "short_words",
    "long_words",
    "stutters",
    "repeated_words",
    "repeated_pairs",
)
STATISTIC_NAMES = (*BYTE_CLASSES, *WORD_RATIO_NAMES, "log_words", "log_word_length")
SHORT_WORD, LONG_WORD = 3, 15
MIN_STDDEV = 0.01
BATCH_ROWS = 2048
SCORE_BINS = 100


@dataclass(frozen=True)
class FourierMap:
    """Maps statistics to features whose inner products approximate a Gaussian kernel on the standardised statistics."""

    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, stddevs: np.ndarray, num_features: int, bandwidth: float, seed: int
    ) -> "FourierMap":
        """Sample a random feature map. `bandwidth` is the kernel width in standard deviations."""
        frequencies = np.random.default_rng(seed).standard_normal(
            (len(stddevs), num_features // 2)
        )
        return cls(frequencies / (bandwidth * stddevs[:, None]))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        phases = statistics @ self.frequencies
        return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(phases.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality model.

    The ridge score is `prior + fourier(statistics) @ weights`. `knots` and `levels` calibrate it to a probability.
    """

    fourier: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, or 0 for texts without words."""
        statistics = text_statistics(texts)
        calibrated = np.interp(
            self.prior + self.fourier(statistics) @ self.weights,
            self.knots,
            self.levels,
        )
        return calibrated * (statistics[:, STATISTIC_NAMES.index("log_words")] > 0)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    features: int = 512,
    bandwidth: float = 10.0,
    ridge: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on the binary `label` of every document whose `doc_id` is in `labels`.

    Isotonic calibration uses exact leave-one-out scores, so no holdout set is needed. Null texts are treated as empty,
    rows with a null id or label are ignored, and duplicate rows count once per occurrence. With no training examples,
    every text that contains words scores 0.5.
    """
    examples = join_labels(select_id_and_text(docs), labels)
    examples = stored(
        map_texts(
            examples, _compute_example_statistics, "statistics array<double>, label int"
        )
    )
    stddev_expr = array(
        *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    )
    prior, stddevs = examples.agg(coalesce(avg("label"), lit(0.5)), stddev_expr).first()
    fourier = FourierMap.draw(
        np.fmax(np.array(stddevs, float), MIN_STDDEV), features, bandwidth, seed
    )

    examples = examples.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    equations = _build_normal_equations(examples, fourier, prior)
    # Avoid an LU-based inverse: it can deadlock OpenBLAS in a process that has forked, as every PySpark driver has.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    score_leave_one_out = partial(
        _leave_one_out_scores, fourier, prior, weights, inverse
    )
    scored = map_partitions(examples, score_leave_one_out, "score double, label int")
    bins = scored.groupBy(floor(col("score") * SCORE_BINS)).agg(
        F.sum("score"), F.sum("label"), count("*")
    )
    bin_totals = [row[1:] for row in sorted(bins.collect())] or [(prior, prior, 1)]
    return QualityModel(fourier, prior, weights, *fit_isotonic_curve(bin_totals))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row of `docs`. Texts that are null, empty or have no words score 0."""
    return docs.select(
        "doc_id", per_text(docs, model.probabilities, "double").alias("score")
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows of `docs` that score at least `threshold`, preserving all columns."""
    return docs.filter(per_text(docs, model.probabilities, "double") >= threshold)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row per text in `STATISTIC_NAMES` order. Ratios are square-rooted to stabilize their variance."""
    data, offsets = get_bytes_and_offsets(texts)
    byte_counts = np.diff(offsets)
    num_classes = len(BYTE_CLASSES) + 1
    classified_positions = np.flatnonzero(class_ids := BYTE_CLASS_LOOKUP.take(data))
    flat_indices = (
        element_row_indices(np.diff(np.searchsorted(classified_positions, offsets)))
        * num_classes
        + class_ids[classified_positions]
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(byte_counts) * num_classes
    ).reshape(-1, num_classes)[:, 1:]

    words = Words.of(texts)
    hashes = words.hashes()
    word_counts = words.per_text
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[words.offsets[:-1][word_counts > 0]] = 0
    word_bytes = row_sums(words.lengths, words.offsets)
    flags = (
        words.lengths <= SHORT_WORD,
        words.lengths >= LONG_WORD,
        hashes == prev_hashes,
    )
    word_stats = [row_sums(flag, words.offsets) for flag in flags]
    word_stats += [
        word_counts - np.diff(row_counts(ngrams, words.offsets)[2])
        for ngrams in (hashes, prev_hashes * GOLDEN_GAMMA + hashes)
    ]

    byte_ratios = (
        np.column_stack([class_counts, word_bytes])
        / np.maximum(byte_counts, 1)[:, None]
    )
    word_ratios = np.column_stack(word_stats) / np.maximum(word_counts, 1)[:, None]
    length_stats = np.column_stack(
        [word_counts, word_bytes / np.maximum(word_counts, 1)]
    )
    return np.hstack(
        [np.sqrt(byte_ratios), np.sqrt(word_ratios), np.log1p(length_stats)]
    )


def fit_isotonic_curve(
    bins: Iterable[tuple[float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    Takes (score sum, label sum, count) bins in ascending score order and returns each pool's mean score and mean label.
    """
    pools = []
    for bin_totals in bins:
        pool = np.array(bin_totals, float)
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _compute_example_statistics(examples: pa.RecordBatch) -> ColumnBatch:
    return {
        "statistics": list(text_statistics(examples["text"])),
        "label": examples["label"],
    }


def _featurize_batches(
    fourier: FourierMap, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            rows = batch.slice(start, BATCH_ROWS)
            yield fourier(
                rows["statistics"].flatten().to_numpy().reshape(rows.num_rows, -1)
            ), rows["label"].to_numpy()


def _build_normal_equations(
    examples: DataFrame, fourier: FourierMap, prior: float
) -> np.ndarray:
    """Return the Gram matrix with the right-hand side as its last column, merging per-partition sums row by row."""
    num_features = 2 * fourier.frequencies.shape[1]

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        sums = np.zeros((num_features, num_features + 1))
        for features, labels in _featurize_batches(fourier, batches):
            sums += features.T @ np.column_stack([features, labels - prior])
        yield {"equation": np.arange(num_features), "terms": list(sums)}

    def merge_partial_sums(partial_sums: pa.Table) -> ColumnBatch:
        terms = (
            partial_sums["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(partial_sums.num_rows, -1)
        )
        return {
            "equation": [partial_sums["equation"][0].as_py()],
            "terms": [np.sort(terms, axis=0).sum(0)],
        }

    schema = "equation long, terms array<double>"
    rows = map_groups(
        map_partitions(examples, compute_partial_sums, schema),
        ["equation"],
        merge_partial_sums,
        schema,
    ).collect()
    return np.array([terms for _, terms in sorted(rows)])


def _leave_one_out_scores(
    fourier: FourierMap,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    for features, labels in _featurize_batches(fourier, batches):
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        scores = labels - (labels - prior - features @ weights) / (1 - leverage)
        yield {"score": scores.clip(0, 1), "label": labels}
