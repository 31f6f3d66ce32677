"""Episodes in a subscription's event log, each opened by one event and resolved by a later one.

Events are ordered by date and then by id. Hot keys are processed in slices, so skew towards one subscription is safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_of
from brewledger.functions.numeric import pct
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.joins import lookup_join
from brewledger.operators.ranking import with_nearest_non_null, with_position
from brewledger.operators.series import pct_of_group_total
from brewledger.operators.staging import DUNNING_EVENTS, PAUSE_EVENTS
from brewledger.sources.scratch import stored

EVENT_ORDER = ["event_date", "event_id"]
EVENT_LOG_COLUMNS = ["subscription_id", *EVENT_ORDER, "event_type"]
RECOVERY_DAYS = 14


def payment_recovery(events: DataFrame) -> DataFrame:
    """Count failed payments per month by outcome: recovered by a retry, lost to a cancellation, or still open.

    The 14-day recovery rate only includes failures that occurred at least 14 days before the end of the log.
    """
    is_failure = col("event_type") == "payment_failed"
    event_log = events.filter(
        col("event_type").isin(*DUNNING_EVENTS, "cancelled")
    ).select(*EVENT_LOG_COLUMNS)
    with_outcome = _with_next_value(
        event_log, "decision", when(~is_failure, struct("event_type", "event_date"))
    )
    failures = cross_join_summary(
        with_outcome.filter(is_failure), _last_event_date(events)
    )

    outcome_type = col("decision.event_type")
    recovery_days = when(
        outcome_type == "payment_retried_ok",
        datediff("decision.event_date", "event_date"),
    )
    is_mature = datediff("last_day", "event_date") >= RECOVERY_DAYS
    recovered_in_window = count_if(is_mature & (recovery_days <= RECOVERY_DAYS))
    return failures.groupBy(month_of("event_date").alias("failure_month")).agg(
        *alias_columns(
            failures=count("*"),
            recovered=count(recovery_days),
            lost=count_if(outcome_type == "cancelled"),
            still_open=count_if(outcome_type.isNull()),
            mean_recovery_days=avg(recovery_days),
            mature_failures=count_if(is_mature),
            recovered_14d=recovered_in_window,
            recovered_14d_pct=pct(recovered_in_window, count_if(is_mature)),
        )
    )


def pause_spells(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return one row per pause, with an outcome of `resumed`, `cancelled` or `open`.

    Repeated pause events, resumes without a preceding pause, and events after the cancellation date are ignored. An
    open pause is measured to the end of the log.
    """
    pauses = events.filter(col("event_type").isin(*PAUSE_EVENTS)).select(
        *EVENT_LOG_COLUMNS
    )
    event_log = lookup_join(
        pauses,
        subscriptions.select("subscription_id", "cancel_date"),
        "subscription_id",
        how="inner",
    )
    event_log = event_log.filter(
        isnull("cancel_date") | (col("event_date") <= col("cancel_date"))
    )
    event_log = with_nearest_non_null(
        event_log, "subscription_id", EVENT_ORDER, "previous", col("event_type")
    )
    transitions = stored(
        event_log.filter(col("event_type") != coalesce("previous", lit("resumed")))
    )
    # Transitions alternate, starting with a pause, so the n-th pause is at position 2n - 1 and its resume is next.
    transitions = _with_next_value(
        with_position(transitions, "subscription_id", EVENT_ORDER),
        "resumed_on",
        col("event_date"),
    )

    end_date = coalesce("resumed_on", "cancel_date")
    outcome = (
        when(isnotnull("resumed_on"), "resumed")
        .when(end_date.isNotNull(), "cancelled")
        .otherwise("open")
    )
    return cross_join_summary(
        transitions.filter(col("event_type") == "paused"), _last_event_date(events)
    ).select(
        "subscription_id",
        *alias_columns(
            spell_number=((col("position") + 1) / 2).cast("int"),
            start_date="event_date",
            end_date=end_date,
            outcome=outcome,
            pause_days=datediff(coalesce(end_date, "last_day"), "event_date"),
        ),
    )


def pause_outcomes(spells: DataFrame) -> DataFrame:
    """Return the count, share and mean duration of pauses per outcome."""
    outcomes = spells.groupBy("outcome").agg(
        *alias_columns(spells=count("*"), mean_pause_days=avg("pause_days"))
    )
    return outcomes.withColumn("share_pct", pct_of_group_total("spells", ()))


def _with_next_value(event_log: DataFrame, output_col: str, value: Column) -> DataFrame:
    return with_nearest_non_null(
        event_log, "subscription_id", EVENT_ORDER, output_col, value, following=True
    )


def _last_event_date(events: DataFrame) -> DataFrame:
    return events.agg(F.max("event_date").alias("last_day"))
