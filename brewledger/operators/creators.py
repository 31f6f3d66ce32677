"""Influencer cost compared with the retention and revenue of the subscribers they reached."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_diff
from brewledger.functions.money import exact, money_mean, money_sum
from brewledger.functions.numeric import pct
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.joins import lookup_join
from brewledger.operators.retention import exclude_gifts

MONTHS_PER_YEAR = 12


def first_year_outcomes(panel: DataFrame, horizon: DataFrame) -> DataFrame:
    """Compute 12-month retention and first-year revenue per subscription.

    Includes only paid subscriptions that started at least a year before the horizon and were active at the end of
    their first month.
    """
    age = col("age")
    is_active = col("is_active_eom")
    mature_cohorts = cross_join_summary(exclude_gifts(panel), horizon).filter(
        month_diff("horizon_month", "cohort_month") >= MONTHS_PER_YEAR
    )
    outcomes = mature_cohorts.groupBy("subscription_id").agg(
        *alias_columns(
            has_started=bool_or(is_active & (age == 0)),
            has_stayed=bool_or(is_active & (age == MONTHS_PER_YEAR)),
            first_year_eur=money_sum(
                when(age < MONTHS_PER_YEAR, col("recognized_eur"))
            ),
        )
    )
    return outcomes.filter("has_started")


def creator_audit(
    touches: DataFrame, subscribers: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Aggregate cost, subscribers, 12-month retention and revenue by creator.

    A customer counts towards every creator who reached them on or before their first subscription.
    """
    pre_conversion_key = when(col("is_pre_conversion"), col("customer_key")).alias(
        "customer_key"
    )
    contacts = (
        touches.filter(col("influencer_creator") != "")
        .groupBy("influencer_creator", pre_conversion_key)
        .agg(*alias_columns(touches=count("*"), cost=F.sum(exact("weighted_cost_eur"))))
    )
    first_subscriptions = subscribers.select(
        "customer_key", col("first_subscription_id").alias("subscription_id")
    )
    contact_outcomes = lookup_join(
        contacts,
        first_subscriptions.join(outcomes, "subscription_id"),
        "customer_key",
        spread_by="influencer_creator",
    )
    started_count = count("has_started")
    retained_count = count_if("has_stayed")
    return contact_outcomes.groupBy("influencer_creator").agg(
        *alias_columns(
            touches=F.sum("touches"),
            weighted_cost_eur=money_sum("cost"),
            subscribers=count("customer_key"),
            starters=started_count,
            retained_12m=retained_count,
            retention_12m_pct=pct(retained_count, started_count),
            revenue_12m_eur=money_mean("first_year_eur"),
        )
    )
