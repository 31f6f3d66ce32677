"""Queries for marketing spend, tracking gaps and channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from brewledger.operators import attribution, creators, journeys, markov, media_sales
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.identity import with_customer_key
from brewledger.operators.quality import require_empty
from brewledger.plans.insights import Insights, PathInsights
from brewledger.plans.outputs import publish_side_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import checkpoint_df, stored


def touch_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate touchpoint count, cost and customers reached by channel and by attribution status."""
    return attribution.touch_summary(
        Warehouse(spark, data_dir, settings).attribution_facts
    )


def approx_channel_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the number of distinct customers each channel reaches per month, quarter and year."""
    warehouse = Warehouse(spark, data_dir, settings)
    touches_df = with_customer_key(
        warehouse.touches("customer_id"), warehouse.identity, "touchpoint_id"
    )
    return attribution.approx_channel_reach(touches_df)


def apparent_cac(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report monthly marketing activity and apparent CAC, which right-censored journeys understate in recent months."""
    warehouse = Warehouse(spark, data_dir, settings)
    return attribution.apparent_cac(
        warehouse.touches("cost"),
        warehouse.subscribers,
        settings.cac_baseline,
        settings.attribution_cutoff,
    )


def tracking_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the drop in each channel's resolution rate during a tracking outage, relative to control channels."""
    touches_df = Warehouse(spark, data_dir).touches("resolved_to_conversion")
    return attribution.tracking_loss(
        touches_df, settings.tracking_outage, settings.control_channels
    )


def censor_window(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the touchpoints used by all attribution models, excluding right-censored journeys."""
    touch_cols = [
        "touchpoint_id",
        "customer_key",
        "channel",
        "touchpoint_date",
        "cost_eur",
        "weighted_cost_eur",
    ]
    return Insights(spark, data_dir, settings).censor_window.select(
        *touch_cols, "is_converter", "touch_role"
    )


def shared_code_inflation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the cost that is double-counted when several creators claim the same influencer code."""
    claims_df = attribution.claim_totals(
        Insights(spark, data_dir, settings).censor_window
    )
    return attribution.shared_code_inflation(checkpoint_df(claims_df))


def journey_paths(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each customer's channel path and conversion flag, and publish path lengths as a side output."""
    steps_df = PathInsights(spark, data_dir, settings).journey_steps
    publish_side_output(journeys.path_lengths(steps_df), output_dir, "path_lengths")
    return journeys.journey_paths(steps_df)


def preceding_paid_touch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Match each unpaid touchpoint to the customer's preceding paid one, and publish the paid media halo effect."""
    warehouse = Warehouse(spark, data_dir, settings)
    touches_df = with_customer_key(
        warehouse.touches("customer_id", "cost"), warehouse.identity, "touchpoint_id"
    )
    matched_df = stored(journeys.match_preceding_paid_touch(touches_df))
    publish_side_output(
        journeys.paid_media_halo(matched_df), output_dir, "paid_media_halo"
    )
    return matched_df


def paid_media_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute each shop order to the customer's last paid touchpoint within 30 days, and return ROAS per channel."""
    warehouse = Warehouse(spark, data_dir, settings, keep=["identity"])
    paid_df = warehouse.touches("customer_id", "cost").filter("cost_eur > 0")
    required_cols = (
        "customer_key",
        "touchpoint_id",
        "channel",
        "touchpoint_at",
        "cost_eur",
    )
    paid_df = stored(
        with_customer_key(paid_df, warehouse.identity, "touchpoint_id").select(
            *required_cols
        )
    )
    return media_sales.return_on_ad_spend(
        media_sales.attribute_orders(warehouse.owned_baskets, paid_df), paid_df
    )


def heuristic_credit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute conversions to channels using the first-touch, last-touch and linear models."""
    return attribution.heuristic_credit(
        Insights(spark, data_dir, settings).channel_totals
    )


def markov_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count channel transitions over all journeys and normalize them to transition probabilities."""
    return PathInsights(spark, data_dir, settings).markov_transitions


def markov_credit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Credit each channel by its removal effect: the drop in conversion probability when it is removed from the chain.

    First validates that the Markov chain reproduces the observed conversion rate, both on the full paths and with any
    one channel spliced out of them.
    """
    insights = PathInsights(spark, data_dir, settings)
    credit_df = insights.markov_credit
    counts_df = insights.transition_counts
    require_empty(
        markov.find_conversion_rate_mismatches(credit_df),
        "The chain misses the observed conversion rate",
    )
    spliced_df = cross_join_summary(
        markov.evaluate_spliced_chains(insights.journey_steps, counts_df),
        markov.path_outcomes(counts_df),
    )
    require_empty(
        markov.find_conversion_rate_mismatches(spliced_df),
        "Splicing a channel out changed the conversions",
    )
    return credit_df.select(
        "channel",
        "base_probability",
        "removed_probability",
        "removal_effect",
        "credit_pct",
    )


def markov_credit_by_month(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit one Markov chain per journey entry month to show how attribution credit changes over time."""
    credit_df = markov.markov_credit(
        PathInsights(spark, data_dir, settings).transition_counts, by=["entry_month"]
    )
    return credit_df.select(
        "entry_month",
        "channel",
        "path_count",
        "converter_count",
        "base_probability",
        "removal_effect",
        "credit_pct",
    )


def credit_by_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the four attribution models to show how sensitive each channel's credit is to the choice of model."""
    return attribution.credit_by_model(
        Insights(spark, data_dir, settings).attribution_analysis
    )


def attribution_gap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the spend per channel that cannot be matched to a customer, and the resulting increase in CAC."""
    return Insights(spark, data_dir, settings).attribution_gap


def creator_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report cost, subscribers reached and first-year retention per influencer."""
    insights = Insights(spark, data_dir, settings, keep={"people"})
    touches_df, panel_df = insights.together("censor_window", "panel")
    return creators.creator_audit(
        touches_df,
        insights.subscribers,
        creators.first_year_outcomes(panel_df, insights.horizon),
    )
