"""Month-end state of each subscription, reconstructed from the event log.

State changes are infrequent, so state is computed as *spells*: month intervals that begin at the subscription start
or at an event. Spells are exploded to one row per month as late as possible.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc_nulls_last,
    explode,
    greatest,
    isnull,
    last,
    last_day,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from brewledger.functions.columns import is_true, alias_columns
from brewledger.functions.dates import month_of, month_diff
from brewledger.operators.frames import cross_join_summary, disable_broadcast, union_all
from brewledger.operators.staging import (
    DUNNING_EVENTS,
    PAUSE_EVENTS,
    PLAN_CHANGE_EVENTS,
)

PLAN_EVENTS = ("created", *PLAN_CHANGE_EVENTS)
COUNTED_EVENTS = (
    "payment_failed",
    "payment_retried_ok",
    "paused",
    "resumed",
    "upgraded",
    "downgraded",
)
EVENT_FLAGS = {
    "is_dunning_month": "payment_failed",
    "is_upgrade_month": "upgraded",
    "is_downgrade_month": "downgraded",
}


def horizon(
    subscriptions: DataFrame,
    events: DataFrame,
    payments: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Return one row with `horizon_month`, the month of the latest activity on any subscription."""
    date_sources = [
        (subscriptions, greatest("start_date", "cancel_date")),
        (events, "event_date"),
        (payments, "payment_date"),
        (shipments, "ship_date"),
    ]
    max_dates = union_all(
        df.agg(F.max(date_col).alias("day")) for df, date_col in date_sources
    )
    return max_dates.agg(month_of(F.max("day")).alias("horizon_month"))


def observed_lifetimes(subscriptions: DataFrame, horizon: DataFrame) -> DataFrame:
    """Add each subscription's observation period, which ends at cancellation or is right-censored at the horizon."""
    observation_cols = {
        "last_month": coalesce("cancel_month", "horizon_month"),
        "is_right_censored": isnull("cancel_date"),
        "observed_days": datediff(
            coalesce("cancel_date", last_day("horizon_month")), "start_date"
        ),
    }
    return (
        cross_join_summary(subscriptions, horizon)
        .withColumns(observation_cols)
        .drop("horizon_month")
    )


def month_spine(
    intervals: DataFrame, start_col: str = "cohort_month", end_col: str = "last_month"
) -> DataFrame:
    """Explode to one row per `month_start` from `start_col` through `end_col`, with age and active/churn flags."""
    start_age = month_diff(start_col, "cohort_month")
    end_age = month_diff(end_col, "cohort_month")
    ages = when(col(start_col) <= col(end_col), sequence(start_age, end_age))
    spine = intervals.withColumn("age", explode(ages)).withColumn(
        "month_start", add_months("cohort_month", "age")
    )
    is_churn_month = col("month_start").eqNullSafe(col("cancel_month"))
    return spine.withColumns(
        {"is_active_eom": ~is_churn_month, "is_churn_month": is_churn_month}
    )


def last_event(event_types: Sequence[str], column: str) -> Column:
    """Aggregate to the latest event of the given types, as a struct with `column`. Date ties go to the highest ID."""
    return F.max(
        when(
            col("event_type").isin(*event_types),
            struct("event_date", "event_id", column),
        )
    )


def state_spells(lifetimes: DataFrame, events: DataFrame) -> DataFrame:
    """Split each observed lifetime into spells, `from_month` through `to_month`, of constant plan and pause state.

    Event flags apply to the spell's first month, as its other months have no events. Events are pre-aggregated to one
    row per subscription and month, so the window partition size is bounded by the number of months.
    """
    monthly_events = events.groupBy(
        "subscription_id", col("event_month").alias("from_month")
    ).agg(
        *alias_columns(
            plan_event=last_event(PLAN_EVENTS, "new_plan"),
            pause_event=last_event(PAUSE_EVENTS, "event_type"),
        ),
        *[
            F.max(col("event_type") == event_type).alias(flag)
            for flag, event_type in EVENT_FLAGS.items()
        ],
    )
    # The start row sorts before that month's events, so its spell is empty unless the month has no events.
    start_rows = lifetimes.select(
        "subscription_id", *alias_columns(from_month="cohort_month", is_start=lit(True))
    )
    history_window = Window.partitionBy("subscription_id").orderBy(
        "from_month", desc_nulls_last("is_start")
    )
    states = union_all([monthly_events, start_rows]).select(
        "subscription_id",
        "from_month",
        *alias_columns(
            to_month=add_months(lead("from_month").over(history_window), -1),
            plan_at_month=last("plan_event", ignorenulls=True).over(history_window)[
                "new_plan"
            ],
            is_paused=last("pause_event", ignorenulls=True)
            .over(history_window)["event_type"]
            .eqNullSafe("paused"),
        ),
        *EVENT_FLAGS,
    )
    attribute_cols = [
        "customer_id",
        "tier",
        "had_welcome_discount",
        "gifted",
        "is_involuntary_churn",
    ]
    return (
        lifetimes.select(
            "subscription_id",
            "cohort_month",
            "cancel_month",
            "last_month",
            *attribute_cols,
        )
        .join(disable_broadcast(states), "subscription_id")
        .withColumn("to_month", least("to_month", "last_month"))
        .filter(col("from_month").between(col("cohort_month"), col("to_month")))
        .drop("last_month")
    )


def monthly_state(spells: DataFrame) -> DataFrame:
    """Explode spells to one row per subscription and month, preserving any additional columns."""
    is_spell_start = col("month_start") == col("from_month")
    flags = {flag: is_spell_start & is_true(flag) for flag in EVENT_FLAGS} | {
        "is_active_net": col("is_active_eom") & ~col("is_paused"),
        "is_voluntary_churn": col("is_churn_month") & ~col("is_involuntary_churn"),
    }
    return (
        month_spine(spells, "from_month", "to_month")
        .withColumns(flags)
        .drop("from_month", "to_month")
    )


def with_event_counts(state: DataFrame, events: DataFrame) -> DataFrame:
    """Add an `<event_type>_events` column with the monthly event count for each type in `COUNTED_EVENTS`."""
    counts = {
        f"{event_type}_events": count_if(col("event_type") == event_type)
        for event_type in COUNTED_EVENTS
    }
    counted_events = events.filter(col("event_type").isin(*COUNTED_EVENTS))
    monthly_counts = counted_events.groupBy(
        "subscription_id", col("event_month").alias("month_start")
    ).agg(*alias_columns(**counts))
    return state.join(
        monthly_counts, ["subscription_id", "month_start"], "left"
    ).fillna(0, list(counts))


def current_state(events: DataFrame) -> DataFrame:
    """Return the latest state of each subscription. Handles out-of-order events and supports streaming input."""
    cancel_date = F.min(when(col("event_type") == "cancelled", col("event_date")))
    is_paused = last_event(PAUSE_EVENTS, "event_type")["event_type"] == "paused"
    last_payment_failed = last_event(DUNNING_EVENTS, "event_type")[
        "event_type"
    ].eqNullSafe("payment_failed")
    return events.groupBy("subscription_id").agg(
        *alias_columns(
            event_count=count("*"),
            last_event_date=F.max("event_date"),
            cancel_date=cancel_date,
            current_status=when(cancel_date.isNotNull(), "cancelled")
            .when(is_paused, "paused")
            .otherwise("active"),
            current_plan=last_event(PLAN_EVENTS, "new_plan")["new_plan"],
            in_dunning=cancel_date.isNull() & last_payment_failed,
        )
    )
