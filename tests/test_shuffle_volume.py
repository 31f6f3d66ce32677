"""Tests for how many times jobs shuffle their largest tables. All data is synthetic."""

import re
from unittest.mock import patch

import pytest

from brewledger.operators import frames, identity, joins, top_ups
from brewledger.plans import models, timeseries
from brewledger.plans.warehouse import Warehouse
from brewledger.session import MIN_SCAN_PARTITIONS_KEY, scans_split_into
from brewledger.sources import scratch
from tests.skew import (
    ROW_COUNT,
    compute_max_task_share,
    get_query_plan,
    create_skewed_df,
)
from tests.support import assert_same_rows, collect_sorted_tuples, write_raw


@pytest.fixture(scope="module")
def static(spark):
    """Return a session with AQE disabled, so query plans show exchange reuse before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def get_shuffle_columns(dfs, capsys) -> list[str]:
    """Return the input columns of each shuffle exchange in the DataFrames' query plans."""
    plans = "".join(get_query_plan(df, capsys) for df in dfs)
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", plans, re.MULTILINE)


def capture_job_dataframes(session, job, *args) -> list:
    """Run a job and return the DataFrames it writes or checkpoints, followed by its result."""
    dataframe_cls = type(session.range(0))
    with (
        patch.object(scratch, "write_table", wraps=scratch.write_table) as write_spy,
        patch.object(
            dataframe_cls,
            "checkpoint",
            autospec=True,
            side_effect=dataframe_cls.checkpoint,
        ) as checkpoint_spy,
    ):
        result_df = job(session, *args)
    materialized_dfs = [
        call.args[0]
        for call in [*write_spy.call_args_list, *checkpoint_spy.call_args_list]
    ]
    return [*(df for df in materialized_dfs if df.sparkSession is session), result_df]


def count_order_line_shuffles(session, job, input_dir, capsys) -> int:
    return sum(
        "unit_price#" in columns
        for columns in get_shuffle_columns(
            capture_job_dataframes(session, job, input_dir), capsys
        )
    )


def test_seasonal_profile_shuffles_order_lines_once(static, folders, capsys):
    assert (
        count_order_line_shuffles(
            static, timeseries.seasonal_profile, folders["awkward"], capsys
        )
        == 1
    )


def test_component_strength_shuffles_order_lines_once(static, folders, capsys):
    assert (
        count_order_line_shuffles(
            static, timeseries.component_strength, folders["awkward"], capsys
        )
        == 1
    )


def test_events_are_not_reshuffled_after_monthly_aggregation(cluster, folders, capsys):
    shuffle_columns = get_shuffle_columns(
        capture_job_dataframes(
            cluster, lambda session: Warehouse(session, folders["awkward"]).spells
        ),
        capsys,
    )
    assert sum("event_type" in columns for columns in shuffle_columns) == 1
    assert not any("plan_event" in columns for columns in shuffle_columns)


def test_growth_and_mix_shuffles_order_lines_once(static, folders, capsys):
    assert (
        count_order_line_shuffles(
            static, timeseries.growth_and_mix, folders["awkward"], capsys
        )
        == 1
    )


def test_people_model_shuffles_once_by_id_and_once_by_email_and_matches_resolve_subscribers(
    cluster, folders, capsys
):
    warehouse = Warehouse(cluster, folders["awkward"])
    people_df = warehouse.people
    assert (
        sum("email_" in columns for columns in get_shuffle_columns([people_df], capsys))
        == 2
    )
    expected_df = identity.resolve_subscribers(
        warehouse.customers, warehouse.subscriptions, warehouse.settings.email_aliases
    )
    assert_same_rows(
        people_df.toArrow(), expected_df.select(*people_df.columns).toArrow()
    )


@pytest.mark.parametrize("email, is_small", [("'hot'", False), ("NULL", True)])
def test_email_group_size_check_detects_hot_key_and_ignores_nulls(
    cluster, email, is_small
):
    customers_df = create_skewed_df(cluster, email).selectExpr("key AS email_clean")
    assert identity.has_small_email_groups(customers_df, {}) == is_small


def test_top_up_timeline_includes_each_delivery_once(static):
    date_expr = "date_add(DATE '2024-01-01', int(id * 3))"
    deliveries_df = static.range(10).selectExpr(
        "'A' AS customer_key", f"{date_expr} AS ship_date"
    )
    basket_exprs = [
        "'A' AS customer_key",
        "id AS order_id",
        f"{date_expr} + 1 AS order_date",
        "2L AS sold_units",
        "5D AS sold_eur",
    ]
    baskets_df = static.range(4).selectExpr(*basket_exprs)
    timeline_df, profile_df = capture_job_dataframes(
        static, lambda _: top_ups.top_up_profile(baskets_df, deliveries_df)
    )
    assert timeline_df.count() == 14
    assert collect_sorted_tuples(profile_df.drop("order_index")) == [
        (0, 9, 0, 0, 0),
        (1, 9, 4, 8, 20),
        (2, 9, 0, 0, 0),
    ]


@pytest.mark.parametrize("hot, tasks", [("'hot'", 31), ("string(id)", 36)])
def test_neighbour_join_shuffles_once_into_bounded_partitions(
    cluster, monkeypatch, capsys, hot, tasks
):
    left_df = create_skewed_df(cluster, hot)
    right_df = left_df.selectExpr("key", "day AS since").distinct()
    with monkeypatch.context() as patcher:
        for module in (frames, joins):
            patcher.setattr(module, "MAX_TASK_ROWS", 5_000, raising=False)
        joined_df = joins.neighbour_join(
            left_df, right_df, "key", "day", "since", "since"
        )
    assert re.search(
        rf"hashpartitioning\(key#\d+, (slice#\d+, )?{tasks}\)",
        get_query_plan(joined_df, capsys),
    )
    assert (
        sum("own#" in columns for columns in get_shuffle_columns([joined_df], capsys))
        == 1
    )
    assert (
        joined_df.filter("before.since = day AND after IS NULL").count()
        == left_df.count()
    )


@pytest.mark.parametrize(
    "name", ["mstl_decomposition", "weekday_profile", "daily_series"]
)
def test_daily_series_jobs_shuffle_order_lines_once(static, folders, capsys, name):
    assert (
        count_order_line_shuffles(
            static, getattr(timeseries, name), folders["awkward"], capsys
        )
        == 1
    )


def shipped_lines(session, input_dir, hot_key_expr: str):
    """Return shipments joined to subscriptions and products, with a third of them keyed by `hot_key_expr`."""
    product_exprs = [
        "'A' AS canonical_sku",
        "'mild' AS flavor",
        "1 AS version_number",
        "false AS was_relaunched",
    ]
    shipment_exprs = ["id", "key AS subscription_id", "left(id, 1) AS capsule_sku"]
    input_dfs = {
        "shipments": create_skewed_df(session, hot_key_expr).selectExpr(
            *shipment_exprs
        ),
        "subscriptions": session.range(ROW_COUNT).selectExpr(
            "string(id) AS subscription_id", "id % 4 AS tier"
        ),
        "lineage": session.range(2).selectExpr(
            "string(id) AS product_sku", *product_exprs
        ),
    }
    return Warehouse(session, input_dir, given=input_dfs).shipped_lines


@pytest.mark.parametrize("task_rows", [9_000, 3_000])
def test_shipments_are_shuffled_once_into_bounded_partitions(
    cluster, folders, monkeypatch, capsys, task_rows
):
    with monkeypatch.context() as patcher:
        patcher.setattr(frames, "MAX_SORTED_ROWS", task_rows, raising=False)
        shipped_df = shipped_lines(cluster, folders["empty"], "string(id)")
    assert compute_max_task_share(shipped_df, "tier") * ROW_COUNT <= task_rows
    assert (
        sum(
            "capsule_sku" in columns
            for columns in get_shuffle_columns([shipped_df], capsys)
        )
        == 1
    )
    assert shipped_df.count() == ROW_COUNT


@pytest.mark.parametrize(
    "hot, known", [("'0'", ROW_COUNT), ("NULL", 2 * ROW_COUNT // 3)]
)
def test_shipment_join_avoids_task_skew_on_hot_or_null_key(
    cluster, folders, hot, known
):
    shipped_df = shipped_lines(cluster, folders["empty"], hot)
    assert (
        compute_max_task_share(
            shipped_df.selectExpr("concat(id, tier) AS both"), "both"
        )
        < 0.15
    )
    assert shipped_df.count() == known


def test_daily_series_scans_large_order_lines_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    min_partitions = 3 * spark.sparkContext.defaultParallelism
    scan_partition_counts = []
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    tables = {
        "shop_order_lines": [
            (f"O{n // 2}", "A", 1, 0.5) for n in range(100 * min_partitions)
        ],
        "shop_orders": [
            (f"O{n}", None, "2024-01-01", "web", None)
            for n in range(50 * min_partitions)
        ],
        "products": [("A", "capsule", "mild", "2024-01-01", "2024-01-01", None, 0.5)],
    }
    input_dir = write_raw(tmp_path, tables)
    original_write = models.stored_compactly

    def record_scan_partitions(df):
        if df.sparkSession is session:
            scan_partition_counts.append(
                Warehouse(session, input_dir)
                .raw("shop_order_lines")
                .rdd.getNumPartitions()
            )
        return original_write(df)

    monkeypatch.setattr(models, "stored_compactly", record_scan_partitions)
    monkeypatch.setattr(
        models.Models, "_is_large", property(lambda self: self.spark is session)
    )
    monkeypatch.setattr(frames, "MAX_SORTED_ROWS", 100)
    sales_df = timeseries.daily_series(session, input_dir).filter("observed > 0")
    expected = [
        ("online_eur", 50 * min_partitions),
        ("shop_eur", 50 * min_partitions),
        ("shop_units", 100 * min_partitions),
    ]
    assert collect_sorted_tuples(sales_df, "series_name", "observed") == expected
    assert (
        len(scan_partition_counts) == 1 and scan_partition_counts[0] >= min_partitions
    )


@pytest.mark.parametrize(
    "before, within", [(None, "5000"), ("7", "5000"), ("9000", "9000")]
)
def test_min_scan_partitions_config_is_restored_after_exception(spark, before, within):
    session = spark.newSession()
    if before:
        session.conf.set(MIN_SCAN_PARTITIONS_KEY, before)
    with pytest.raises(RuntimeError, match=within), scans_split_into(session, 5000):
        raise RuntimeError(session.conf.get(MIN_SCAN_PARTITIONS_KEY))
    assert session.conf.get(MIN_SCAN_PARTITIONS_KEY, None) == before
