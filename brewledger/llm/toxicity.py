"""A toxicity classifier regularised to reduce bias against the identity groups that a text mentions.

Abusive text often names its targets, so an unconstrained model learns to treat identity terms as toxic. Here each
labelled sentence with an identity term is paired with the same sentence about other groups, and the squared
difference of their logits is added to the logistic loss (counterfactual logit pairing; Garg et al., 2019).
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, pmod, when, xxhash64

from brewledger.llm.arrays import row_counts, row_sums, element_row_indices
from brewledger.llm.labels import join_labels
from brewledger.llm.logistic import fit_logistic, sigmoid
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_partitions,
    per_text,
    slice_text_batches,
)
from brewledger.llm.words import Words
from brewledger.sources.scratch import stored

# Identity terms by category. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "heterosexual",
        "homosexual",
    ),
    (
        "white",
        "black",
        "asian",
        "hispanic",
        "arab",
        "african",
        "european",
        "indian",
        "chinese",
        "mexican",
        "american",
    ),
    (
        "asians",
        "arabs",
        "africans",
        "europeans",
        "indians",
        "mexicans",
        "americans",
        "immigrants",
        "refugees",
    ),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "nonbinary"),
    ("young", "elderly", "disabled", "deaf", "blind", "autistic"),
)
SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
# Each word has two hashed features, the full word and its stem, in separate halves of the feature space.
HASH_BITS, STEM_BYTES = 21, 6
NUM_FEATURES = 2 << HASH_BITS
SHORT_TEXT_WORDS = 100
BIAS_RIDGE = 0.01


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters for the classifier.

    A feature is selected if the G statistic of its presence against the label is at least `min_evidence`; the lower
    the statistic, the stronger its `ridge` penalty. `fairness` weights the mean squared change in a sentence's logit
    under a term swap relative to the mean logistic loss, and 0 disables that penalty. G statistics and swaps are
    computed over all examples, whereas the loss uses a hash-based sample limited to about `max_examples` rows or
    `max_sample_bytes` of text, whichever is smaller. Only that sample's features are collected to the driver.
    """

    fairness: float = 1.0
    ridge: float = 0.3
    min_evidence: float = 10.0
    max_examples: int = 30_000
    max_sample_bytes: int = 128 << 20
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression over the length-normalised counts of the hashed `features`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        features, offsets = _extract_features(texts)
        return sigmoid(
            self.bias
            + row_sums(dense_weights.take(features), offsets)
            * _occurrence_weight(offsets)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a classifier on the binary `label` of the documents whose `doc_id` is in `labels`.

    Null texts are treated as empty, rows with a null id or label are ignored, and examples are deduplicated by text
    and label. Unless both classes are present, the model gives every text the same score: 0.5 if there are no examples.
    """
    examples_df = stored(
        join_labels(select_id_and_text(docs), labels).select("text", "label").distinct()
    )
    n_examples, n_toxic, avg_text_bytes = examples_df.selectExpr(
        "count(*)", "count_if(label = 1)", "avg(octet_length(text))"
    ).first()
    sample_size = min(
        n_examples,
        settings.max_examples,
        int(settings.max_sample_bytes / (avg_text_bytes or 1)),
    )
    features, g_statistics = _collect_columns(
        _compute_g_statistics(examples_df, n_examples, n_toxic).filter(
            col("g") >= settings.min_evidence
        )
    )
    sample_df = examples_df.filter(
        pmod(xxhash64("text"), lit(max(n_examples, 1))) < sample_size
    )
    schema = "key long, label int, columns array<int>, values array<float>"
    design_df = map_partitions(
        sample_df.withColumn("key", xxhash64("text", "label")),
        partial(_build_design_rows, features),
        schema,
    )

    moments = counterfactual_moments(examples_df, settings.identity_terms)
    (rows, cols), moment_values = np.array(list(moments), int).reshape(
        -1, 2
    ).T, np.array(list(moments.values()))
    is_selected = np.isin(rows, features) & np.isin(cols, features)
    rows, cols = (
        np.searchsorted(features, feature_ids[is_selected])
        for feature_ids in (rows, cols)
    )
    pairing_penalty = moment_values[is_selected] * settings.fairness * sample_size
    ridge_penalty = np.append(settings.ridge / g_statistics, BIAS_RIDGE)

    def penalty_gradient(weights: np.ndarray) -> np.ndarray:
        return ridge_penalty * weights + np.bincount(
            rows, pairing_penalty * weights[cols], len(weights)
        )

    coefficients = fit_logistic(
        design_df.toArrow().sort_by("key"), len(features), penalty_gradient
    )
    return ToxicityModel(features, coefficients[:-1], float(coefficients[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and `score` for each row of `docs`. Null and empty texts are scored on the bias term alone."""
    return docs.select(
        "doc_id", per_text(docs, model.probabilities, "double").alias("score")
    )


def generate_counterfactuals(
    text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, swapping each identity term for every other in its category."""
    for sentence in _unique_sentences(text):
        tokens = re.split(r"([^\W_]+)", sentence)
        for term, replacement in _term_swaps(terms):
            if term in tokens:
                yield sentence, "".join(
                    replacement if token == term else token for token in tokens
                )


def counterfactual_moments(
    examples_df: DataFrame, terms: Sequence[Sequence[str]]
) -> dict[tuple[int, int], float]:
    """Return, per feature pair, the mean product of their changes over `generate_counterfactuals` of every `text`.

    With weights `w`, the mean squared change in a logit is the sum of `w[a] * w[b]` times these moments. A swap only
    moves one term's normalised count to another term, so two aggregates per term cover all its pairs without
    materialising the swapped sentences.
    """
    unique_terms = list(dict.fromkeys(term for category in terms for term in category))
    features, offsets = _extract_features(pa.array(unique_terms, pa.string()))
    if (np.diff(offsets) != 2).any():
        raise ValueError("Every identity term must be a single word")
    features_by_term = dict(zip(unique_terms, features.reshape(-1, 2).tolist()))
    partial_sums_df = map_partitions(
        examples_df,
        partial(_count_term_mentions, unique_terms),
        "term string, sentences long, squares double",
    )
    totals = {
        term: sums
        for term, *sums in partial_sums_df.groupBy("term")
        .sum("sentences", "squares")
        .collect()
    }
    swaps = [
        (term, replacement, *totals[term])
        for term, replacement in _term_swaps(terms)
        if term in totals and totals[term][0]
    ]
    n_pairs = sum(n_sentences for _, _, n_sentences, _ in swaps)
    moments = defaultdict(float)
    for term, replacement, _, sum_squares in swaps:
        deltas = list(
            zip(features_by_term[term] + features_by_term[replacement], (1, 1, -1, -1))
        )
        for (feature_a, sign_a), (feature_b, sign_b) in product(deltas, deltas):
            moments[feature_a, feature_b] += sign_a * sign_b * sum_squares / n_pairs
    return dict(moments)


def _unique_sentences(text: str) -> Iterable[str]:
    return dict.fromkeys(SENTENCE_PATTERN.findall(text.lower()))


def _term_swaps(terms: Sequence[Sequence[str]]) -> Iterator[tuple[str, str]]:
    return (swap for category in terms for swap in permutations(category, 2))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of all words and each text's offset into them."""
    words = Words.of(texts)
    hashes = np.column_stack([words.hashes(), words.stems(STEM_BYTES)]) >> (
        64 - HASH_BITS
    )
    return (
        hashes.astype(np.int32) + np.int32([0, 1 << HASH_BITS])
    ).ravel(), 2 * words.offsets


def _occurrence_weight(offsets: np.ndarray) -> np.ndarray:
    """Return each text's weight per feature occurrence: about 1 for a sentence, decreasing with text length."""
    return SHORT_TEXT_WORDS / (SHORT_TEXT_WORDS + np.diff(offsets) / 2)


def _collect_columns(df: DataFrame) -> list[np.ndarray]:
    """Collect a DataFrame as NumPy columns in a deterministic row order. Its size must be bounded by the feature space."""
    table = df.toArrow().sort_by([(name, "ascending") for name in df.columns])
    return [column.to_numpy() for column in table.columns]


def _compute_g_statistics(
    examples_df: DataFrame, n_examples: int, n_toxic: int
) -> DataFrame:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[ColumnBatch]:
        doc_counts = np.zeros(2 * NUM_FEATURES, np.int32)
        for batch in slice_text_batches(batches):
            features, _, offsets = row_counts(*_extract_features(batch["text"]))
            np.add.at(
                doc_counts,
                2 * features + np.repeat(batch["label"].to_numpy(), np.diff(offsets)),
                np.int32(1),
            )
        seen_features = np.flatnonzero(doc_counts.view(np.int64))
        yield {
            "feature": seen_features,
            "clean": doc_counts[2 * seen_features],
            "toxic": doc_counts[2 * seen_features + 1],
        }

    def entropy(*counts: Column) -> Column:
        total = sum(counts)
        return sum(
            when(count > 0, count * log(total / count)).otherwise(0.0)
            for count in counts
        )

    grouped_counts = map_partitions(
        examples_df, count_doc_frequencies, "feature int, clean int, toxic int"
    ).groupBy("feature")
    class_totals = (lit(n_examples - n_toxic), lit(n_toxic))
    present_counts = (F.sum("clean"), F.sum("toxic"))
    absent_counts = (
        total - present for total, present in zip(class_totals, present_counts)
    )
    return grouped_counts.agg(
        (
            2
            * (
                entropy(*class_totals)
                - entropy(*present_counts)
                - entropy(*absent_counts)
            )
        ).alias("g")
    )


def _count_term_mentions(
    terms: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """For each term, count the sentences that contain it and sum its squared normalised counts in them."""
    term_pattern = f"(?i){'|'.join(terms)}"
    term_hashes = pa.array(Words.of(pa.array(terms, pa.string())).hashes())
    sentence_counts = np.zeros(len(terms), np.int64)
    sum_squares = np.zeros(len(terms))
    for batch in slice_text_batches(batches):
        texts = (
            batch["text"]
            .filter(pc.match_substring_regex(batch["text"], term_pattern))
            .to_pylist()
        )
        words = Words.of(
            pa.array(
                [sentence for text in texts for sentence in _unique_sentences(text)],
                pa.string(),
            )
        )
        term_indices = pc.index_in(words.hashes(), term_hashes).fill_null(-1).to_numpy()
        pair_keys, counts = np.unique(
            (element_row_indices(words.per_text) * len(terms) + term_indices)[
                term_indices >= 0
            ],
            return_counts=True,
        )
        sentence_indices, term_indices = np.divmod(pair_keys, len(terms))
        sentence_counts += np.bincount(term_indices, minlength=len(terms))
        sum_squares += np.bincount(
            term_indices,
            (counts * _occurrence_weight(2 * words.offsets)[sentence_indices]) ** 2,
            len(terms),
        )
    yield {"term": terms, "sentences": sentence_counts, "squares": sum_squares}


def _build_design_rows(
    selected: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
    feature_to_column[selected] = np.arange(len(selected))
    for batch in slice_text_batches(batches):
        features, feature_offsets = _extract_features(batch["text"])
        selected_indices = np.flatnonzero(feature_to_column.take(features) >= 0)
        columns, counts, offsets = row_counts(
            feature_to_column.take(features[selected_indices]),
            np.searchsorted(selected_indices, feature_offsets),
        )
        values = counts * np.repeat(
            _occurrence_weight(feature_offsets), np.diff(offsets)
        )
        columns, values = (
            pa.LargeListArray.from_arrays(offsets, flat)
            for flat in (columns, values.astype("f4"))
        )
        yield {
            "key": batch["key"],
            "label": batch["label"],
            "columns": columns,
            "values": values,
        }
