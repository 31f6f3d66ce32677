"""Scalability tests for query plans: no unnecessary reads, unbounded broadcasts or skewed tasks."""

import re

import pytest
from pyspark.sql.functions import col, concat, lit, nullif, when

from brewledger.catalog import get_jobs
from brewledger.operators import identity, journeys, markov
from brewledger.operators.joins import lookup_join
from brewledger.operators.ranking import with_nearest_non_null
from brewledger.plans.warehouse import Warehouse
from brewledger.sources.scratch import broadcast_if_small
from tests.skew import (
    ROW_COUNT,
    compute_max_task_share,
    get_query_plan,
    create_skewed_df,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_lookup_join_splits_hot_key_when_lookup_is_aggregated(cluster, hot):
    facts_df = create_skewed_df(cluster, hot)
    joined_df = lookup_join(
        facts_df, facts_df.groupBy("key").count(), "key", spread_by="id"
    )
    assert (
        compute_max_task_share(
            joined_df.withColumn("both", concat("id", "count")), "both"
        )
        < 0.15
    )


def test_identity_resolution_distributes_skewed_email_across_tasks(cluster):
    customers_df = create_skewed_df(cluster).selectExpr(
        "id AS customer_id", "key AS email_clean", "day AS signup_date"
    )
    resolved_df = identity.resolve_identity(customers_df, {})
    assert compute_max_task_share(resolved_df, "record_rank") < 0.15
    null_email_df = customers_df.withColumn(
        "email_clean", nullif("email_clean", lit("hot"))
    )
    assert (
        compute_max_task_share(identity.people_of(null_email_df, {}), "customer_key")
        < 0.15
    )
    ranks = collect_sorted_tuples(
        resolved_df.filter("email_key = 'hot@'"),
        "signup_date",
        "customer_id",
        "record_rank",
    )
    assert [rank for *_, rank in ranks] == list(range(1, ROW_COUNT // 3 + 1))


def test_journey_ranking_distributes_skewed_customer_across_tasks(cluster):
    touchpoints_df = create_skewed_df(cluster).selectExpr(
        "id AS touchpoint_id",
        "key AS customer_key",
        "day AS touchpoint_date",
        "day AS touchpoint_at",
    )
    ranked_df = journeys.with_journey_position(touchpoints_df)
    assert compute_max_task_share(ranked_df, "journey_rank") < 0.15
    alternating_channel = when(col("journey_rank") % 2 == 1, "a").otherwise("b")
    steps_df = ranked_df.filter("customer_key = 'hot'").withColumns(
        {"channel": alternating_channel, "is_converter": lit(True)}
    )
    assert collect_sorted_tuples(
        markov.count_transitions(steps_df).drop("entry_month")
    ) == [
        ("(start)", "a", 1),
        ("a", "b", ROW_COUNT // 6),
        ("b", "(conversion)", 1),
        ("b", "a", ROW_COUNT // 6 - 1),
    ]


def test_claim_weighting_distributes_skewed_code_claims_across_tasks(cluster):
    touchpoints_df = create_skewed_df(cluster).selectExpr(
        "id AS touchpoint_id",
        "key AS customer_key",
        "day AS touchpoint_date",
        "right(id, 1) AS influencer_creator",
    )
    claims_df = touchpoints_df.selectExpr(
        "*",
        "'CODE' AS influencer_code",
        "'influencer_code' AS channel",
        "5D AS cost_eur",
    )
    weighted_df = journeys.with_claim_weight(claims_df).withColumn(
        "both", concat("touchpoint_id", "claim_weight")
    )
    assert compute_max_task_share(weighted_df, "both") < 0.15
    assert collect_sorted_tuples(weighted_df.groupBy("weighted_cost_eur").count()) == [
        (0.5, ROW_COUNT // 3),
        (5, 2 * ROW_COUNT // 3),
    ]


@pytest.mark.parametrize("following", [False, True])
def test_nearest_non_null_fills_across_partitions_of_hot_key(cluster, following):
    sparse_value = when(col("id").isin("003000", "087000"), col("id"))
    filled_df = with_nearest_non_null(
        create_skewed_df(cluster),
        "key",
        ["day", "id"],
        "nearest",
        sparse_value,
        following,
    )
    assert compute_max_task_share(filled_df, "nearest") < 0.15
    expected_counts = (1000, 1000, 28_000) if following else (1001, 28_000, 999)
    assert collect_sorted_tuples(
        filled_df.filter("key = 'hot'").groupBy("nearest").count()
    ) == list(zip((None, "003000", "087000"), expected_counts))


def test_journey_ranking_distributes_same_day_null_keys_across_tasks(cluster):
    touchpoints_df = create_skewed_df(cluster, "NULL").selectExpr(
        "id AS touchpoint_id",
        "key AS customer_key",
        "DATE '2024-01-01' AS touchpoint_date",
        "day AS touchpoint_at",
    )
    assert (
        compute_max_task_share(
            journeys.with_journey_position(touchpoints_df), "journey_rank"
        )
        < 0.15
    )


@pytest.mark.parametrize("rows, is_broadcast", [(10, True), (11, False)])
def test_lookup_table_is_broadcast_only_within_row_limit(
    cluster, capsys, rows, is_broadcast
):
    joined_df = cluster.range(100).join(
        broadcast_if_small(cluster.range(rows), max_rows=10), "id"
    )
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == is_broadcast


@pytest.mark.parametrize(
    "name, unneeded",
    [
        ("retention_curve", "email_raw"),
        ("plan_mix_by_age", "amount_eur"),
        ("censor_window", "row_number"),
        *[
            (job, "campaign_id")
            for job in (
                "tracking_loss",
                "regular_series",
                "apparent_cac",
                "approx_channel_reach",
            )
        ],
    ],
)
def test_unused_parts_of_shared_models_are_pruned_from_plan(
    spark, folders, capsys, name, unneeded
):
    assert unneeded not in get_query_plan(
        get_jobs()[name](spark, folders["awkward"]), capsys
    )


@pytest.mark.parametrize("model, most", [("identity", 3)])
def test_expensive_models_stay_within_shuffle_limit(
    cluster, folders, capsys, model, most
):
    warehouse = Warehouse(cluster, folders["awkward"], keep={"identity"} - {model})
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_query_plan(getattr(warehouse, model), capsys),
                re.MULTILINE,
            )
        )
        <= most
    )
