"""Accuracy tests for sketches and ML models against exact results and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from brewledger.operators import learning
from brewledger.operators.quality import write_with_checks
from brewledger.sources.scratch import stored
from tests import brute_force
from tests.support import create_df, collect_records, collect_sorted_tuples


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_approx_cutpoints_are_observed_values_within_rank_tolerance(results, tables):
    scores = results.of("rfm_scores", tables).to_pandas()
    cutpoints = results.of("approx_rfm_cutpoints", tables).to_pandas()
    assert len(cutpoints) == 18 and set(cutpoints.people) == {len(scores)}
    for row in cutpoints.itertuples():
        values = scores[row.metric]
        quantile = row.percentile_rank / 100
        assert (values == row.cutpoint).any()
        assert (
            (values < row.cutpoint).mean() - 0.005
            <= quantile
            <= (values <= row.cutpoint).mean() + 0.005
        )


def test_conversion_model_beats_base_rate_using_only_path_features(results):
    paths = results.of("journey_paths").to_pandas().set_index("customer_key")
    is_holdout = paths.first_touch_date.astype(str) >= "2025-12-01"
    scored = results.of("conversion_model").to_pandas().set_index("customer_key")
    shared_cols = ["path_length", "is_converter"]
    pd.testing.assert_frame_equal(
        scored[shared_cols].sort_index(),
        paths.loc[is_holdout, shared_cols].sort_index(),
    )
    labels = scored.is_converter
    probabilities = scored.conversion_probability
    assert probabilities.groupby(paths.channel_path.map(">".join)).nunique().max() == 1
    assert brute_force.roc_area(labels, probabilities) >= 0.58
    assert brute_force.log_loss(labels, probabilities) < brute_force.log_loss(
        labels, paths.is_converter[~is_holdout].mean()
    )


def test_holdout_labels_do_not_leak_and_unseen_features_are_scored(spark):
    train_rows = (
        [("a", True, False)] * 8
        + [("a", False, False)] * 2
        + [("b", False, False)] * 9
        + [("b", True, False)]
    )

    def score_holdout(label):
        holdout_rows = [(feature, label, True) for feature in ("a", "b", "unseen")]
        examples_df = create_df(
            spark, "name string, y boolean, is_later boolean", train_rows + holdout_rows
        )
        scored_df = learning.score_held_out(
            examples_df.withColumn("traits", array("name")), "y", col("is_later")
        )
        return [
            probability
            for _, probability in collect_sorted_tuples(
                scored_df, "name", "probability"
            )
        ]

    prob_a, prob_b, prob_unseen = score_holdout(True)
    assert [prob_a, prob_b] == pytest.approx(
        [0.8, 0.1], abs=0.01
    ) and prob_b < prob_unseen < prob_a
    assert score_holdout(False) == pytest.approx([prob_a, prob_b, prob_unseen])


def test_holdout_metrics_match_exact_roc_auc_and_log_loss(spark):
    rng = np.random.default_rng(6)
    probabilities = pd.Series(rng.integers(1, 20, 400) / 20)
    labels = rng.random(400) < probabilities
    scored_df = create_df(
        spark, "probability double, y boolean", zip(probabilities, labels)
    ).withColumn("base_rate", lit(0.3))
    (metrics,) = collect_records(learning.evaluate_holdout(scored_df, "y"))
    assert metrics["roc_area"] == pytest.approx(
        brute_force.roc_area(labels, probabilities)
    )
    assert metrics["log_loss"] == pytest.approx(
        brute_force.log_loss(labels, probabilities)
    )
    assert metrics["base_log_loss"] == pytest.approx(brute_force.log_loss(labels, 0.3))


def test_clusters_have_low_inertia_and_converge(results):
    scores = results.of("rfm_scores").to_pandas().sort_values("customer_key")
    clustered = results.of("rfm_clusters").to_pandas().sort_values("customer_key")
    log_features = np.log1p(
        scores[["recency_days", "order_count", "spend_eur"]].clip(lower=0)
    )
    points = clustered[["recency_z", "frequency_z", "spend_z"]]
    np.testing.assert_allclose(
        points, (log_features - log_features.mean()) / log_features.std(), atol=1e-9
    )
    centroids = points.groupby(clustered.cluster_id).mean()
    assert list(centroids.index) == list(range(8))
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[np.arange(len(points)), clustered.cluster_id].sum()
        <= 0.23 * (points**2).sum(axis=1).sum()
    )
    assert (squared_distances.argmin(axis=1) == clustered.cluster_id).mean() >= 0.95


def test_identical_customers_share_a_cluster(spark):
    schema = "customer_key string, segment string, recency_days int, order_count bigint, spend_eur double"
    clustered_df = learning.rfm_clusters(
        create_df(spark, schema, [(key, "loyal", -3, 1, 0.1) for key in "ABC"])
    )
    assert set(
        collect_sorted_tuples(
            clustered_df, "recency_z", "frequency_z", "spend_z", "cluster_id"
        )
    ) == {(0.0, 0.0, 0.0, 0)}


def test_model_learns_all_high_cardinality_features_after_write_with_checks(spark):
    write_with_checks(spark.range(1), [], stored)
    examples_df = spark.range(55_000).selectExpr(
        "array(string(id % 5000)) AS traits",
        "(id % 2 = 0) = (id >= 5000) AS y",
        "id >= 50000 AS is_later",
    )
    scored_df = learning.score_held_out(examples_df, "y", col("is_later"))
    label_stats = collect_sorted_tuples(
        scored_df.groupBy("y").agg(
            count("*"), F.min("probability"), F.max("probability")
        )
    )
    assert [row[1:] for row in label_stats] == [
        pytest.approx((2500, prob, prob), abs=0.02) for prob in (0.1, 0.9)
    ]
