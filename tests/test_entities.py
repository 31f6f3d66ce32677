"""Tests for identity, lineage, monthly state, revenue and trials on hand-computed cases. All records are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from brewledger.operators.joins import asof_join
from brewledger.operators.lineage import sku_lineage
from brewledger.operators.ranking import cumulative_value_counts
from brewledger.operators.staging import clean_products, consolidate_lines
from brewledger.plans.warehouse import Warehouse
from brewledger.sources.raw import RAW_SCHEMAS
from tests.support import create_df, collect_sorted_tuples, write_raw


def make_subscription(
    subscription_id, start_date, cancel_date=None, customer_id="C", has_discount=False
):
    return (
        subscription_id,
        customer_id,
        "monthly",
        "classic",
        start_date,
        "active",
        cancel_date,
        None,
        has_discount,
        False,
    )


def make_event(event_id, event_type, event_date, plan=None):
    return event_id, "S", event_type, event_date, None, plan


def test_consolidated_lines_have_weighted_price_or_null_when_voided(spark):
    lines = [
        ("O", "A", 2, 4.0),
        ("O", "A", 1, 5.5),
        ("O", "B", 1, 3.0),
        ("O", "B", -1, 3.0),
        ("P", "A", 1, 1.005),
    ]
    result_df = consolidate_lines(
        create_df(spark, RAW_SCHEMAS["shop_order_lines"], lines)
    )
    assert collect_sorted_tuples(
        result_df,
        "order_line_id",
        "quantity",
        "line_amount_eur",
        "unit_price_eur",
        "was_consolidated",
    ) == [
        ("O::A", 3, 13.5, 4.5, True),
        ("O::B", 0, 0.0, None, True),
        ("P::A", 1, 1.01, 1.005, False),
    ]


def test_prices_use_decimal_representation_and_are_rounded_once(spark):
    prices = {
        1.0049999999999997: 1.0,
        1.0049999999: 1.0,
        0.12499999999999999: 0.12,
        -1.005: -1.01,
        2.5e12: 2.5e12,
    }
    lines = [(f"O{i}", "A", 1, price) for i, price in enumerate(prices)]
    result_df = consolidate_lines(
        create_df(spark, RAW_SCHEMAS["shop_order_lines"], lines)
    )
    assert [
        amount
        for _, amount in collect_sorted_tuples(result_df, "order_id", "line_amount_eur")
    ] == list(prices.values())


def test_lineage_resolves_long_merging_and_cyclic_chains(spark):
    rng = random.Random(3)
    successors = {
        f"R{n}": rng.choice([None, f"R{rng.randrange(130)}", f"R{n + 1}"])
        for n in range(120)
    }
    successors |= {f"L{n}": f"L{n + 1}" for n in range(40)} | {
        "L40": "L30",
        "A": "L35",
        "X": "Y",
        "Y": "X",
        "Z": "Z",
    }
    expected = {}
    for root in sorted(set(successors) - set(successors.values()), reverse=True):
        chain = [root]
        while (
            next_sku := successors[chain[-1]]
        ) in successors and next_sku not in chain:
            chain.append(next_sku)
        expected |= {
            sku: (sku, root, version) for version, sku in enumerate(chain, start=1)
        }
    rows = [
        (sku, "capsule", "f", "2024-01-01", None, successor, 1.0)
        for sku, successor in successors.items()
    ]
    lineage_df = sku_lineage(
        clean_products(create_df(spark, RAW_SCHEMAS["products"], rows))
    )
    assert collect_sorted_tuples(
        lineage_df, "product_sku", "canonical_sku", "version_number"
    ) == sorted(expected.values())


@pytest.mark.parametrize(
    "length", [3000, pytest.param(100_000, marks=pytest.mark.exhaustive)]
)
def test_lineage_resolves_very_long_chain_ending_in_cycle(spark, length):
    cycle_start, b_entry, a_entry = (length * tenths // 10 for tenths in (7, 8, 9))
    successors = {f"S{n}": f"S{n + 1}" for n in range(length - 1)}
    successors |= {
        f"S{length - 1}": f"S{cycle_start}",
        "A": f"S{a_entry}",
        "B": f"S{b_entry}",
    }
    rows = [
        (sku, "capsule", "f", "2024-01-01", None, successor, 1.0)
        for sku, successor in successors.items()
    ]
    lineage_df = sku_lineage(
        clean_products(create_df(spark, RAW_SCHEMAS["products"], rows))
    )
    expected = [(f"S{n}", "S0", n + 1, True) for n in range(cycle_start)] + [
        ("A", "A", 1, True),
        ("B", "B", 1, False),
    ]
    expected += [
        (f"S{n}", "A", (n - a_entry) % (length - cycle_start) + 2, True)
        for n in range(cycle_start, length)
    ]
    assert collect_sorted_tuples(
        lineage_df, "product_sku", "canonical_sku", "version_number", "was_relaunched"
    ) == sorted(expected)


def test_asof_join_is_backward_inclusive_and_keeps_unmatched_rows(spark):
    days = [
        ("a", "2024-01-01"),
        ("a", "2024-01-02"),
        ("a", "2024-01-09"),
        ("b", "2024-01-09"),
        (None, "2024-01-09"),
    ]
    changes = [
        ("a", "2024-01-02", 2),
        ("a", "2024-01-02", 1),
        ("a", "2024-01-05", 0),
        (None, "2024-01-01", 9),
    ]
    left_df = create_df(spark, "key string, day date", days)
    right_df = create_df(spark, "key string, since date, id int", changes)
    assert collect_sorted_tuples(
        asof_join(left_df, right_df, "key", "day", "since", "id"), "key", "day", "id"
    ) == [
        (None, "2024-01-09", None),
        ("a", "2024-01-01", None),
        ("a", "2024-01-02", 2),
        ("a", "2024-01-09", 0),
        ("b", "2024-01-09", None),
    ]


def test_cumulative_value_counts_are_exact_across_bins_signs_and_ties(spark):
    rng = random.Random(5)
    values = (
        [round(rng.gauss(0, 1) ** 5, 3) for _ in range(500)]
        + [0.0] * 250
        + [1e15, -1e15]
    )
    df = create_df(spark, "x double", [(value,) for value in values]).withColumn(
        "group", lit(1)
    )
    expected = [
        (x, values.count(x), sum(other < x for other in values), len(values))
        for x in sorted(set(values))
    ]
    assert (
        collect_sorted_tuples(
            cumulative_value_counts(df, ["group"], "x"), "x", "equal", "below", "total"
        )
        == expected
    )


def test_unknown_model_name_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="identiy"):
        Warehouse(spark, str(tmp_path), keep={"identiy"})


def test_staged_table_override_applies_to_column_pruned_reads(spark, tmp_path):
    events = [
        make_event("E1", "paused", "2024-01-01"),
        make_event("E2", "resumed", "2024-02-01"),
    ]
    data_dir = write_raw(tmp_path, {"subscription_events": events * 2})
    full_warehouse = Warehouse(spark, data_dir)
    first_event_df = full_warehouse.subscription_events.filter("event_id = 'E1'")
    overridden_warehouse = Warehouse(
        spark, data_dir, given={"subscription_events": first_event_df}
    )
    assert (full_warehouse.events().count(), overridden_warehouse.events().count()) == (
        2,
        1,
    )
