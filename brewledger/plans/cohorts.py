"""Subscription retention and churn queries. Gift subscriptions are excluded unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from brewledger.operators import episodes, lifecycle, retention, treatment, trials
from brewledger.operators.retention import exclude_gifts
from brewledger.operators.subscriptions import monthly_state
from brewledger.plans.insights import CHANNEL_KEYS, COHORT_MODELS, Insights
from brewledger.plans.outputs import publish_side_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import stored


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate retention by age for each acquisition channel, with hazard rates and tail reliability indicators."""
    return Insights(spark, data_dir).retention_curve


def retention_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the acquisition channels with the highest and lowest retention at each age, and the gap between them."""
    return retention.retention_spread(
        retention_curve(spark, data_dir), "acquisition_channel"
    )


def retention_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tail of the pooled retention curve, where few cohorts remain and retention can appear to rise."""
    return retention.retention_tail(Insights(spark, data_dir).pooled_curve)


def project_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each channel's retention curve at its last reliable age and extrapolate it to 36 months."""
    return Insights(spark, data_dir).project_retention


def ltv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channel rankings by projected lifetime value (LTV) and by the LTV observed on mature subscriptions."""
    return retention.ltv_ranking(
        Insights(spark, data_dir, keep=COHORT_MODELS).cohort_analysis, CHANNEL_KEYS
    )


def compare_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare retention curves with and without pauses, gifts, the welcome discount and a machine trial."""
    spells, machine_trials = Warehouse(spark, data_dir, settings).together(
        "spells", "machine_trials"
    )
    return retention.compare_retention(
        monthly_state(trials.with_trial_flag(spells, machine_trials))
    )


def survival_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each active subscription's six-month survival probability from a curve that favours recent cohorts."""
    return retention.survival_outlook(
        exclude_gifts(Warehouse(spark, data_dir).spine), settings.survival_cutoff
    )


def cohort_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by cohort month and age, with yearly means and the best and worst cohorts."""
    return Insights(spark, data_dir).cohort_matrix


def revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscriber retention with revenue retention, and decompose the gap into plan mix and pauses."""
    return retention.revenue_retention(exclude_gifts(Warehouse(spark, data_dir).panel))


def treatment_ltv_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of the welcome discount as the lifetime value lost on discounted subscriptions."""
    return Insights(spark, data_dir).discount_cost


def discount_effect_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the welcome discount's effect on cancellations and revenue by subscription age."""
    return treatment.effect_by_age(exclude_gifts(Warehouse(spark, data_dir).panel))


def covariate_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the welcome discount was assigned independently of channel, tier, plan and start year."""
    covariates = {
        name: name for name in ("acquisition_channel", "tier", "current_plan")
    }
    subscriptions = exclude_gifts(Warehouse(spark, data_dir).owned_subscriptions)
    return treatment.covariate_balance(
        subscriptions, {**covariates, "start_year": year("start_date")}
    )


def population_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise gift, discounted and regular subscriptions: total count, number ended and observed duration."""
    return lifecycle.population_summary(Warehouse(spark, data_dir).lifetimes)


def cancel_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down all cancellations by reason, including how many of each were gift subscriptions."""
    return Insights(spark, data_dir).cancel_reasons


def pause_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pause rates and forgone revenue by calendar month (including gifts), by age and overall."""
    return lifecycle.pause_rates(Warehouse(spark, data_dir).panel)


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades and downgrades (including gifts), and measure their effect on recurring revenue and commitment."""
    return lifecycle.plan_transitions(Warehouse(spark, data_dir).panel)


def post_event_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cancellation hazard after a downgrade with that of other subscriptions of similar age."""
    return lifecycle.post_event_hazard(exclude_gifts(Warehouse(spark, data_dir).state))


def plan_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plan mix of active subscriptions by age."""
    return lifecycle.plan_mix_by_age(exclude_gifts(Warehouse(spark, data_dir).panel))


def trial_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise machine trials: conversions, conversion lag, and the error that same-day matching would introduce."""
    return trials.trial_summary(Warehouse(spark, data_dir, settings).machine_trials)


def pause_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct every pause (including gifts) with its duration and outcome, and publish a summary per outcome."""
    warehouse = Warehouse(spark, data_dir)
    spells = stored(episodes.pause_spells(warehouse.events(), warehouse.subscriptions))
    publish_side_output(episodes.pause_outcomes(spells), output_dir, "pause_outcomes")
    return spells
