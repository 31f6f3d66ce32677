"""Spark ML models that complement the rule-based analyses."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    equal_null,
    greatest,
    least,
    lit,
    log1p,
    month,
    nullifzero,
    sort_array,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    zeroifnull,
)

from brewledger.functions.columns import (
    ColumnOrName,
    as_column,
    map_literals,
    alias_columns,
)
from brewledger.functions.dates import Period
from brewledger.functions.numeric import clip
from brewledger.operators.billing import PLAN_MONTHS
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.ranking import cumulative_value_counts
from brewledger.sources.scratch import checkpoint_df, create_scratch_dir

log = logging.getLogger(__name__)

L2_REG_PARAM = 1e-5
PROBABILITY_EPSILON = 1e-6
MAX_ITERATIONS = 500
# The largest vector size Spark can index, so no feature is ever dropped from the vocabulary.
MAX_VOCAB_SIZE = 2**31 - 1

STANDARDISED_FEATURES = {
    "recency_z": "recency_days",
    "frequency_z": "order_count",
    "spend_z": "spend_eur",
}


def predict_churn(
    state: DataFrame, holdout: Period, max_age: int = 24, max_offer_age: int = 7
) -> DataFrame:
    """Predict each active subscription's `probability` of cancelling in the next month, for the holdout months.

    The model is trained on earlier months, using only features known at each month's end. Age is capped at
    `max_age`, and at `max_offer_age` in its interaction with gifts and discounts, so higher ages share a coefficient.
    """
    capped_age = least("age", lit(max_age))
    renews_next = (col("age") + 1) % map_literals("plan_at_month", PLAN_MONTHS) == 0
    features = _feature_tokens(
        age=[capped_age],
        offer=["gifted", "had_welcome_discount", least("age", lit(max_offer_age))],
        plan=["plan_at_month", renews_next],
        tier=["tier"],
        channel=["acquisition_channel"],
        paused=["is_paused"],
        dunning=["is_dunning_month"],
        season=[month("month_start")],
    )
    examples = state.filter(
        col("is_active_eom") & (col("month_start") <= holdout.end)
    ).select(
        "subscription_id",
        "month_start",
        *alias_columns(
            churned_next=equal_null("cancel_month", add_months("month_start", 1)),
            traits=features,
        ),
    )
    return score_held_out(
        examples, "churned_next", is_held_out=holdout.contains("month_start")
    )


def predict_conversion(
    steps: DataFrame, holdout_start: date, max_path_length: int = 8, max_visits: int = 3
) -> DataFrame:
    """Predict each holdout customer's `probability` of subscribing, using only their channel path.

    Path length, first and last channel, and touches per channel are aggregated from the steps without building paths.
    Length is capped at `max_path_length` and touches per channel at `max_visits`, so higher values share a coefficient.
    """
    touch = struct("touchpoint_at", "touchpoint_id", "channel")
    visits = steps.groupBy("customer_key", "is_converter", "channel").agg(
        *alias_columns(touches=count("*"), first=F.min(touch), last=F.max(touch))
    )
    visit_feature = _feature_token(
        "visits", ["channel", least("touches", lit(max_visits))]
    )
    path_features = _feature_tokens(
        length=[least(F.sum("touches"), lit(max_path_length))],
        first=[F.min("first")["channel"]],
        last=[F.max("last")["channel"]],
    )
    examples = visits.groupBy("customer_key", "is_converter").agg(
        *alias_columns(
            path_length=F.sum("touches").cast("int"),
            first_touch_date=to_date(F.min("first")["touchpoint_at"]),
            traits=concat(path_features, sort_array(collect_list(visit_feature))),
        )
    )
    return score_held_out(
        checkpoint_df(examples),
        "is_converter",
        col("first_touch_date") >= holdout_start,
    )


def score_held_out(examples: DataFrame, label: str, is_held_out: Column) -> DataFrame:
    """Fit a logistic regression on the feature tokens in `traits`, and return the holdout rows with a `probability`.

    Training rows with identical features and label are first aggregated into one weighted row, so iterations do not
    slow down as the data grows. Every feature seen in training gets a coefficient; unseen features are ignored.
    `base_rate` is the positive rate in the training set, and the fallback prediction if that set lacks either class.
    """
    outcome = col(label).cast("int").alias("outcome")
    train_df = checkpoint_df(
        examples.filter(~is_held_out).groupBy("traits", outcome).count()
    )
    positives, total = (
        train_df.agg(F.sum(col("count") * col("outcome")), F.sum("count"))
        .fillna(0)
        .first()
    )
    holdout_df = examples.filter(is_held_out).withColumn(
        "base_rate", lit(positives / total if total else 0.5)
    )
    if not 0 < positives < total:
        return holdout_df.withColumn(
            "probability", _clip_probability("base_rate")
        ).drop("traits")
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=MAX_VOCAB_SIZE
    ).fit(train_df)
    estimator = LogisticRegression(
        labelCol="outcome",
        weightCol="count",
        regParam=L2_REG_PARAM,
        maxIter=MAX_ITERATIONS,
    )
    model = (
        estimator.setTol(1e-4)
        .setPredictionCol("")
        .setRawPredictionCol("")
        .fit(vectorizer.transform(train_df))
    )
    _log_convergence("logistic model", model.summary.totalIterations)
    # Save and reload to drop the training summary: it holds the session, which is not serializable after observing a write.
    model.save(path := f"{create_scratch_dir(examples.sparkSession)}/model")
    model = LogisticRegressionModel.load(path)
    probability = _clip_probability(vector_to_array(col("probability"))[1])
    return (
        model.transform(vectorizer.transform(holdout_df))
        .withColumn("probability", probability)
        .drop("traits", "features")
    )


def evaluate_holdout(scored: DataFrame, label: str) -> DataFrame:
    """Return one row with the ROC AUC (ties count as half), the log loss and the base-rate log loss."""
    positive_counts = scored.groupBy("probability", "base_rate").agg(
        count_if(label).alias("positives")
    )
    score_counts = cumulative_value_counts(scored, (), "probability").join(
        positive_counts, "probability"
    )
    positives = col("positives")
    negatives = col("equal") - col("positives")
    u_statistic = (
        F.sum(positives * (col("below") + col("equal") / 2)) - F.sum(positives) ** 2 / 2
    )

    def log_loss(prediction_col: str) -> Column:
        probability = _clip_probability(prediction_col)
        return -F.sum(
            positives * F.log(probability) + negatives * log1p(-probability)
        ) / F.sum("equal")

    return score_counts.agg(
        *alias_columns(
            examples=zeroifnull(F.sum("equal")),
            positives=zeroifnull(F.sum(positives)),
            roc_area=try_divide(
                u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
            ),
            log_loss=log_loss("probability"),
            base_log_loss=log_loss("base_rate"),
        )
    )


def rfm_clusters(scores: DataFrame, num_clusters: int = 8, seed: int = 1) -> DataFrame:
    """Cluster customers with k-means on log-transformed, standardised recency, frequency and spend."""
    log_features = {
        name: log1p(greatest(column, lit(0)))
        for name, column in STANDARDISED_FEATURES.items()
    }
    stats = scores.agg(
        *[avg(value).alias(f"{name}_mean") for name, value in log_features.items()],
        *[
            nullifzero(stddev_samp(value)).alias(f"{name}_sd")
            for name, value in log_features.items()
        ],
    )
    standardised = [
        zeroifnull((value - col(f"{name}_mean")) / col(f"{name}_sd")).alias(name)
        for name, value in log_features.items()
    ]
    customers = checkpoint_df(
        cross_join_summary(scores, stats).select(
            "customer_key", "segment", *standardised
        )
    )
    if customers.isEmpty():
        return customers.withColumn("cluster_id", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*STANDARDISED_FEATURES))
    )
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        tol=0.01,
        predictionCol="cluster_id",
    ).fit(features_df)
    _log_convergence("clustering", model.summary.numIter)
    return model.transform(features_df).drop("features")


def _feature_token(name: str, values: list[ColumnOrName]) -> Column:
    return concat_ws(
        "=", lit(name), *[as_column(value).cast("string") for value in values]
    )


def _feature_tokens(**features: list[ColumnOrName]) -> Column:
    return array(*[_feature_token(name, values) for name, values in features.items()])


def _clip_probability(probability: ColumnOrName) -> Column:
    return clip(as_column(probability), PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)


def _log_convergence(model_name: str, iterations: int) -> None:
    if iterations < MAX_ITERATIONS:
        log.info("The %s converged after %d iterations", model_name, iterations)
    else:
        log.warning(
            "The %s had not converged after %d iterations", model_name, iterations
        )
