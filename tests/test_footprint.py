"""Tests for the broadcast, shuffle and disk usage of the jobs. All records are synthetic."""

import re
from unittest.mock import patch

import pytest

from brewledger import session
from brewledger.operators.frames import estimate_partition_count
from brewledger.operators.markov import count_transitions
from brewledger.operators.quality import Unique, run_checks
from brewledger.operators.reconciliation import classify_order_lines
from brewledger.operators.rfm import segment_profiles
from brewledger.plans.warehouse import Warehouse
from brewledger.sources import scratch
from brewledger.sources.folders import Folder
from brewledger.sources.scratch import stored_compactly
from tests.skew import get_query_plan
from tests.support import collect_sorted_tuples, write_raw


def get_broadcast_join_keys(df, capsys) -> set[str]:
    """Return the left join keys of all broadcast hash joins in the query plan."""
    joins = re.findall(
        r"^\(\d+\) BroadcastHashJoin.*\nLeft keys (.*)",
        get_query_plan(df, capsys),
        re.MULTILINE,
    )
    return set(re.findall(r"(\w+)#", " ".join(joins)))


@pytest.mark.parametrize("model", ["people", "owned_baskets", "sold_lines"])
def test_orders_customers_and_subscriptions_are_not_broadcast_even_when_small(
    spark, folders, capsys, model
):
    df = getattr(Warehouse(spark, folders["awkward"]), model)
    assert get_broadcast_join_keys(df, capsys) <= {"product_sku", "capsule_sku"}


def test_influencer_claims_are_not_broadcast(spark, folders, capsys):
    assert "claim" not in get_broadcast_join_keys(
        Warehouse(spark, folders["awkward"]).attribution_facts, capsys
    )


def test_large_input_builds_run_sequentially_and_release_shuffles(
    spark, folders, monkeypatch
):
    calls = []
    warehouse = Warehouse(spark, folders["awkward"])
    assert not warehouse._is_large
    warehouse._is_large = True
    monkeypatch.setattr(session, "release_shuffles", lambda _: calls.append("released"))
    warehouse.each(calls.append, "ab")
    assert calls == ["a", "released", "b", "released"]


def test_large_input_tables_are_materialized_sequentially(spark, folders, monkeypatch):
    written = []
    warehouse = Warehouse(spark, folders["awkward"], keep={"payments", "shipments"})
    warehouse._is_large = True
    monkeypatch.setattr(
        session, "release_shuffles", lambda _: written.append(sorted(warehouse._built))
    )
    warehouse.tables("payments", "shipments")
    assert written == [["payments"], ["payments", "shipments"]]


def test_enforced_check_is_reported_without_rescanning(spark, capsys):
    tables = {
        "orders": spark.range(3).toDF("order_id"),
        "lines": spark.range(4).selectExpr("id % 3 AS line_id"),
    }
    checks = [Unique("orders", ("order_id",)), Unique("lines", ("line_id",))]
    report_df = run_checks(tables, checks, enforced=checks[:1])
    assert "Range (0, 3" not in get_query_plan(report_df, capsys)
    assert collect_sorted_tuples(report_df, "table_name", "violations") == [
        ("lines", 1),
        ("orders", 0),
    ]


def test_aliased_dataframe_is_checked_once_and_reported_under_both_names(spark, capsys):
    df = spark.range(5).selectExpr("id % 3 AS key")
    report_df = run_checks(
        {"state": df, "panel": df},
        [Unique("state", ("key",)), Unique("panel", ("key",))],
    )
    assert get_query_plan(report_df, capsys).count("Range (0, 5") == 1
    assert collect_sorted_tuples(report_df, "table_name", "violations") == [
        ("panel", 2),
        ("state", 2),
    ]


def get_shuffle_columns(df, capsys) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", get_query_plan(df, capsys), re.MULTILINE
    )


@pytest.mark.parametrize("model", ["sold_lines", "baskets"])
def test_order_lines_and_headers_are_each_shuffled_once(
    cluster, folders, capsys, model
):
    assert (
        len(
            get_shuffle_columns(
                getattr(Warehouse(cluster, folders["awkward"]), model), capsys
            )
        )
        == 2
    )


def test_partition_count_scales_with_row_count(spark):
    assert estimate_partition_count(spark.range(500_000_000)) == 1000


def test_panel_is_not_shuffled_after_monthly_expansion(cluster, folders, capsys):
    shuffle_inputs = get_shuffle_columns(
        Warehouse(cluster, folders["awkward"]).subscription_months, capsys
    )
    assert shuffle_inputs and not any(
        "month_start" in columns or "sum#" in columns for columns in shuffle_inputs
    )


def test_skewed_subscription_payments_are_aggregated_before_shuffle(
    cluster, tmp_path, capsys
):
    tables = {
        "subscriptions": [
            (
                "S",
                "C",
                "monthly",
                "classic",
                "2024-01-01",
                "active",
                None,
                None,
                False,
                False,
            )
        ],
        "payments": [
            (f"P{n}", "S", f"2024-0{1 + n % 2 * 2}-05", 2.0, "success")
            for n in range(30_000)
        ],
    }
    panel_df = Warehouse(cluster, write_raw(tmp_path, tables)).panel
    assert not any(
        "amount_eur" in columns for columns in get_shuffle_columns(panel_df, capsys)
    )
    assert collect_sorted_tuples(panel_df, "age", "collected_eur") == [
        (0, 30_000),
        (1, 0),
        (2, 30_000),
    ]


def test_intermediate_tables_are_under_half_the_size_of_default_parquet(
    spark, tmp_path
):
    df = spark.range(100_000, numPartitions=1).selectExpr(
        "format_string('ORDER-%09d', id * 7) AS order_id"
    )
    df.write.parquet(plain_path := str(tmp_path / "plain"))
    (compact_path,) = stored_compactly(df).inputFiles()
    assert Folder(spark, compact_path).size() < Folder(spark, plain_path).size() / 2


def test_customer_profiles_plan_excludes_unused_shipments(spark, folders, capsys):
    plan = get_query_plan(
        Warehouse(spark, folders["awkward"]).customer_profiles, capsys
    )
    assert "ship_date" not in plan


def test_subscription_start_dates_are_not_broadcast(spark, folders, capsys):
    join_keys = get_broadcast_join_keys(
        Warehouse(spark, folders["awkward"]).machine_trials, capsys
    )
    assert not join_keys & {"customer_id", "customer_key"}


def test_scores_are_not_broadcast_when_joined_to_profiles(spark, capsys):
    score_exprs = [
        "id AS recency_days",
        "id AS order_count",
        "1D AS spend_eur",
        "'new' AS segment",
    ]
    profile_exprs = [
        "id AS subscription_count",
        "true AS has_active_subscription",
        "id AS machine_order_count",
    ]
    scores_df = spark.range(3).selectExpr("id AS customer_key", *score_exprs)
    profiles_df = spark.range(3).selectExpr(
        "id AS customer_key", *profile_exprs, "1D AS lifetime_revenue_eur"
    )
    assert (
        get_broadcast_join_keys(segment_profiles(scores_df, profiles_df), capsys)
        == set()
    )


@pytest.mark.parametrize(
    "model, column",
    [("billed_payments", "amount_eur"), ("ordered_touches", "cost_eur")],
)
def test_rows_are_not_reshuffled_after_deduplication(
    cluster, folders, capsys, model, column
):
    with patch.object(scratch, "write_table", wraps=scratch.write_table) as write_spy:
        getattr(Warehouse(cluster, folders["awkward"]), model)
    written_dfs = [call.args[0] for call in write_spy.call_args_list]
    (model_df,) = [
        df for df in written_dfs if df.sparkSession is cluster and column in df.columns
    ]
    assert not any(
        column in columns for columns in get_shuffle_columns(model_df, capsys)
    )


def test_count_transitions_shuffles_unskewed_journeys_once(cluster, capsys):
    ordering_exprs = [
        "DATE '2024-01-01' AS touchpoint_date",
        "id AS touchpoint_at",
        "id AS touchpoint_id",
    ]
    steps_df = cluster.range(6).selectExpr(
        "id % 2 AS customer_key",
        *ordering_exprs,
        "'a' AS channel",
        "true AS is_converter",
    )
    transitions_df = count_transitions(steps_df)
    assert (
        sum(
            "customer_key" in columns
            for columns in get_shuffle_columns(transitions_df, capsys)
        )
        == 1
    )
    assert collect_sorted_tuples(transitions_df.drop("entry_month")) == [
        ("(start)", "a", 2),
        ("a", "(conversion)", 2),
        ("a", "a", 4),
    ]


def test_reconciliation_does_not_broadcast_order_headers(spark, folders, capsys):
    warehouse = Warehouse(spark, folders["awkward"])
    orders_df = warehouse.shop_orders.withColumnRenamed("customer_id", "customer_key")
    products_df = warehouse.products.selectExpr(
        "product_sku", "product_sku AS canonical_sku"
    )
    classified_df = classify_order_lines(
        warehouse.raw("shop_order_lines"),
        orders_df,
        products_df,
        warehouse.settings.history,
    )
    assert get_broadcast_join_keys(classified_df, capsys) == {"product_sku"}


def test_staged_lines_of_an_order_are_colocated_in_one_file(cluster, tmp_path):
    lines = [(f"O{n // 5}", f"SKU{n % 5}", 1, 1.0) for n in range(200)]
    warehouse = Warehouse(
        cluster,
        write_raw(tmp_path, {"shop_order_lines": lines}),
        keep={"shop_order_lines"},
    )
    order_file_pairs = collect_sorted_tuples(
        warehouse.shop_order_lines.selectExpr("order_id", "input_file_name()")
    )
    assert (len(order_file_pairs), len(set(order_file_pairs))) == (200, 40)
