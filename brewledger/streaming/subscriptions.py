"""Streaming jobs for subscription state, cash alerts and machine trial conversions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from brewledger.functions.columns import alias_columns
from brewledger.operators import revenue, staging
from brewledger.operators.frames import union_all
from brewledger.operators.identity import earliest_subscription, with_customer_key
from brewledger.operators.joins import lookup_join
from brewledger.operators.subscriptions import current_state
from brewledger.operators.trials import with_trial_outcome
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.keyed_table import ranges_of
from brewledger.sources.scratch import checkpoint_df, stored
from brewledger.streaming.feed import FILES_PER_BATCH, StreamingJobStore

SUBSCRIPTION_STATE_SCHEMA = """subscription_id string, event_count bigint, last_event_date date, cancel_date date, current_status string,
    current_plan string, in_dunning boolean"""
CASH_CONTROL_SCHEMA = """cash_date date, collected_eur double, payments_collected bigint, expected_eur double,
    cash_ratio double, is_alert boolean"""
TRIALS_SCHEMA = "order_id string, customer_key string, order_date date, bundled_capsules_trial boolean"
SUBSCRIBERS_SCHEMA = (
    "customer_key string, first_subscription_date date, first_subscription_id string"
)
CONVERSIONS_SCHEMA = "order_id string, customer_key string, order_date date, subscription_id string, lag_days int"


def stream_subscription_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each subscription's current plan, status and dunning state from the event stream."""
    store = StreamingJobStore(
        spark, data_dir, output_dir, "subscription_state", files_per_batch
    )
    state_table = store.table("state", SUBSCRIPTION_STATE_SCHEMA, ["subscription_id"])
    store.catch_up(
        current_state(staging.clean_events(store.source("subscription_events"))),
        state_table.merge,
        mode="update",
    )
    return state_table.read()


def stream_cash_alert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Compare daily cash with contracted revenue and alert when payments stop. A late payment can clear an alert."""
    store = StreamingJobStore(
        spark, data_dir, output_dir, "cash_alert", files_per_batch
    )
    control_table = store.table("control", CASH_CONTROL_SCHEMA, ["cash_date"])
    measures_df = revenue.revenue_measures(Warehouse(spark, data_dir).panel)
    contracted_mrr_df = checkpoint_df(
        measures_df.select("month_start", "contracted_mrr_eur")
    )

    def refresh_alerts(cash_df: DataFrame, batch_id: str) -> None:
        control_table.replace(
            revenue.cash_control(cash_df, contracted_mrr_df, settings.history), batch_id
        )

    previous_batch_id = control_table.last_batch()
    store.catch_up(
        revenue.daily_cash(staging.clean_payments(store.source("payments"))),
        refresh_alerts,
        mode="complete",
    )
    if control_table.last_batch() == previous_batch_id:
        # Refresh even if no new payments arrived, since that is when the alert matters most.
        refresh_alerts(
            control_table.read().select(
                "cash_date", "collected_eur", "payments_collected"
            ),
            previous_batch_id or "",
        )
    return control_table.read()


def stream_trial_conversions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Match machine trials to subscription starts, regardless of arrival order.

    A late-arriving subscription with an earlier start date can replace or retract a match, which a stream-stream join
    cannot do. Instead, trials and each customer's first subscription are persisted as tables, and conversions are
    recomputed for the customers in each batch.
    """
    store = StreamingJobStore(
        spark, data_dir, output_dir, "trial_conversions", files_per_batch
    )
    trials_table = store.table("trials", TRIALS_SCHEMA, ["customer_key", "order_id"])
    subscribers_table = store.table("subscribers", SUBSCRIBERS_SCHEMA, ["customer_key"])
    conversions_table = store.table("conversions", CONVERSIONS_SCHEMA, ["order_id"])
    identity_df = stored(
        Warehouse(spark, data_dir, settings).identity.select(
            "customer_id", "customer_key"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        pruned_identity_df = identity_df.filter(ranges_of(batch_df, "customer_id"))
        incoming_df = checkpoint_df(
            with_customer_key(batch_df, pruned_identity_df, "order_id").filter(
                isnotnull("customer_key")
            )
        )
        customer_keys_df = incoming_df.select("customer_key").distinct()
        existing_df = subscribers_table.read(near=customer_keys_df).join(
            customer_keys_df, "customer_key", "left_semi"
        )
        prior_starts_df = existing_df.select(
            "customer_key",
            *alias_columns(
                start_date="first_subscription_date",
                subscription_id="first_subscription_id",
            )
        )
        grouped_starts = union_all(
            [prior_starts_df, incoming_df.filter(isnotnull("subscription_id"))]
        ).groupBy("customer_key")
        first_starts_df = checkpoint_df(
            grouped_starts.agg(earliest_subscription().alias("first")).select(
                "customer_key", "first.*"
            )
        )
        subscribers_table.merge(first_starts_df, batch_id)
        trials_table.merge(incoming_df.filter(isnotnull("order_id")), batch_id)
        affected_df = lookup_join(
            trials_table.read(near=customer_keys_df),
            customer_keys_df,
            "customer_key",
            how="left_semi",
        )
        outcomes_df = with_trial_outcome(
            lookup_join(affected_df, first_starts_df, "customer_key")
        )
        conversions_table.merge(
            outcomes_df.withColumn("is_deleted", ~col("is_trial_conversion")), batch_id
        )

    trial_orders_df = staging.clean_machine_orders(
        store.source("machine_orders")
    ).filter("bundled_capsules_trial")
    subscriptions_df = staging.clean_subscriptions(store.source("subscriptions"))
    input_streams = [
        trial_orders_df.select(
            "customer_id", "order_id", "order_date", "bundled_capsules_trial"
        ),
        subscriptions_df.select("customer_id", "subscription_id", "start_date"),
    ]
    store.catch_up(union_all(input_streams), process_batch)
    return conversions_table.read()
