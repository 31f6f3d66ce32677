"""Customer queries: RFM (recency, frequency, monetary value) scoring, segmentation and lifetime revenue."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewledger.operators import rfm, shop
from brewledger.plans.insights import Insights
from brewledger.plans.outputs import publish_side_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import stored


def rfm_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of shop sales that has no identified customer and is therefore excluded from RFM scoring."""
    return rfm.rfm_coverage(Warehouse(spark, data_dir).baskets)


def rfm_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the distribution of recency, frequency and spend across shop customers."""
    return rfm.rfm_summary(Insights(spark, data_dir, settings).rfm_metrics)


def rfm_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score and segment every shop customer by recency, frequency and spend, and publish the score bands."""
    insights = Insights(spark, data_dir, settings)
    publish_side_output(insights.rfm_bands, output_dir, "rfm_bands")
    return insights.rfm_scores


def rfm_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each RFM segment and its overlap with subscribers and machine buyers."""
    insights = Insights(spark, data_dir, settings, keep={"people"})
    return rfm.segment_profiles(*insights.together("rfm_scores", "customer_profiles"))


def rf_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the customer count and mean spend for every combination of recency and frequency scores."""
    return rfm.rf_matrix(Insights(spark, data_dir, settings).rfm_scores)


def approx_rfm_cutpoints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Approximate the quintile boundaries and tail percentiles of the RFM metrics without ranking customers."""
    return rfm.approx_rfm_percentiles(Insights(spark, data_dir, settings).rfm_metrics)


def customer_value(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare customers' total lifetime revenue by original acquisition channel."""
    return rfm.customer_value(
        Warehouse(spark, data_dir, settings, keep={"people"}).customer_profiles
    )


def segment_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest RFM segments: segment customers as of a cutoff, then measure repeat purchases and subscriptions."""
    insights = Insights(spark, data_dir, settings, keep={"people", "owned_baskets"})
    holdout_period = settings.segment_trial
    cutoff = holdout_period.start - timedelta(days=1)
    shoppers = shop.shoppers(insights.owned_baskets.filter(col("order_date") <= cutoff))
    insights.use({"rfm_metrics": stored(rfm.rfm_metrics(shoppers, cutoff))})
    return rfm.segment_outcomes(
        insights.rfm_scores,
        insights.owned_baskets,
        insights.subscribers,
        holdout_period,
    )
