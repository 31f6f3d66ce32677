"""Streaming job for daily marketing spend."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewledger.operators import attribution, journeys, staging
from brewledger.operators.identity import with_customer_key
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import checkpoint_df, stored
from brewledger.streaming.feed import (
    FILES_PER_BATCH,
    StreamingJobStore,
    update_running_totals,
)

CLAIMS_SCHEMA = """touchpoint_id string, customer_key string, touchpoint_date date, channel string, influencer_code string,
    influencer_creator string, cost_eur double"""
SPEND_SCHEMA = """touchpoint_date date, channel string, touches bigint, orphan_touches bigint, shared_touches bigint,
    cost_eur double, weighted_cost_eur double"""


def stream_marketing_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily spend per channel, deduplicating rows and down-weighting codes claimed by several creators.

    A late-arriving creator claim also lowers the weight of earlier claims. Claims are therefore persisted, and those
    sharing a claim key with the batch are retracted from the totals and added back at their new weight.
    """
    store = StreamingJobStore(
        spark, data_dir, output_dir, "marketing_spend", files_per_batch
    )
    claims_table = store.table(
        "claims", CLAIMS_SCHEMA, ["touchpoint_date", "touchpoint_id"]
    )
    spend_table = store.table("spend", SPEND_SCHEMA, ["touchpoint_date", "channel"])
    identity_df = stored(
        Warehouse(spark, data_dir, settings).identity.select(
            "customer_id", "customer_key"
        )
    )
    negated_measures = {
        name: -col(name)
        for name in spend_table.schema.names
        if name not in spend_table.key
    }

    def compute_spend(touchpoints_df: DataFrame) -> DataFrame:
        return attribution.daily_spend(journeys.with_claim_weight(touchpoints_df))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = checkpoint_df(
            with_customer_key(batch_df, identity_df, "touchpoint_id").select(
                *claims_table.schema.names
            )
        )
        new_claims_df = incoming_df.filter(journeys.is_creator_claim())
        prior_claims_df = checkpoint_df(
            claims_table.read(near=new_claims_df).join(
                new_claims_df, journeys.CLAIM_KEY, "left_semi"
            )
        )
        delta_df = compute_spend(prior_claims_df.unionByName(incoming_df)).unionByName(
            compute_spend(prior_claims_df).withColumns(negated_measures)
        )
        # Upsert claims last so that a replayed batch never counts its own claims as prior claims.
        update_running_totals(spend_table, delta_df, batch_id)
        claims_table.merge(new_claims_df, batch_id)

    store.catch_up(
        staging.clean_touchpoints(store.source("marketing_touchpoints")), process_batch
    )
    return spend_table.read()
