"""Model training jobs. Classifiers are evaluated on an out-of-time holdout set and publish their metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewledger.operators import learning
from brewledger.operators.subscriptions import monthly_state
from brewledger.plans.insights import Insights, PathInsights
from brewledger.plans.outputs import publish_side_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import checkpoint_df


def churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a next-month churn classifier for active subscriptions and evaluate it on later holdout months."""
    warehouse = Warehouse(spark, data_dir, settings)
    state_df = monthly_state(warehouse.with_owner(warehouse.spells))
    predictions_df = checkpoint_df(
        learning.predict_churn(state_df, settings.churn_holdout)
    )
    publish_side_output(
        learning.evaluate_holdout(predictions_df, "churned_next"),
        output_dir,
        "churn_model_quality",
    )
    return predictions_df.select(
        "subscription_id",
        "month_start",
        "churned_next",
        col("probability").alias("churn_probability"),
    )


def conversion_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a conversion classifier on customer journeys, as a cross-check on rule-based and Markov attribution."""
    steps_df = PathInsights(spark, data_dir, settings).journey_steps
    predictions_df = checkpoint_df(
        learning.predict_conversion(steps_df, settings.conversion_holdout_start)
    )
    publish_side_output(
        learning.evaluate_holdout(predictions_df, "is_converter"),
        output_dir,
        "conversion_model_quality",
    )
    return predictions_df.select(
        "customer_key",
        "path_length",
        "is_converter",
        col("probability").alias("conversion_probability"),
    )


def rfm_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster customers into eight groups by RFM features, for comparison with the eight rule-based segments."""
    return learning.rfm_clusters(Insights(spark, data_dir, settings).rfm_scores)
