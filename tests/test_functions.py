"""Tests for column expressions against hand-computed cases and exact arithmetic."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from brewledger import Period, Settings
from brewledger.functions import money, numeric, text
from tests.support import create_df, collect_records


def evaluate_expression(spark, schema, rows, expression):
    return [
        row["value"]
        for row in collect_records(
            create_df(spark, schema, rows).select(expression.alias("value"))
        )
    ]


def translate(spark, expression, cases):
    assert evaluate_expression(
        spark, "text string", [(value,) for value in cases], expression
    ) == list(cases.values())


def test_normalize_marketing_channel(spark):
    cases = {
        " Paid-Social ": "paid_social",
        "podcast  ads": "podcast__ads",
        "  ": "direct_unknown",
    }
    translate(
        spark,
        text.normalize_marketing_channel("text"),
        {**cases, None: "direct_unknown"},
    )


def test_normalize_sales_channel(spark):
    cases = {
        " WEB": "online",
        "Boutique": "store",
        "e-commerce": "unknown",
        None: "unknown",
    }
    translate(spark, text.normalize_sales_channel("text"), cases)


def test_canonicalize_email(spark):
    # All email addresses are synthetic.
    cases = {
        " A.B+x.y@Old.example": "ab@new.example",
        "ÑU@a.b.example": "ñu@a.b.example",
        "a@old.example@c": "a@new.example",
        "a@b+c": "a@b+c",
        "no.at+sign": "noat@",
        "  ": None,
        None: None,
    }
    translate(
        spark,
        text.canonicalize_email(
            text.normalize_text("text"), {"old.example": "new.example"}
        ),
        cases,
    )
    translate(
        spark,
        text.canonicalize_email("text", {}),
        {"a.b@old.example": "ab@old.example"},
    )


def test_parse_influencer_campaign(spark):
    cases = {
        "INFL-A-B-C": ["A", "B"],
        "INFL-A": ["A", ""],
        "INFL-": ["", ""],
        "infl-A-B": [None, None],
    }
    translate(spark, array(*text.parse_influencer_campaign("text")), cases)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 24)),
        min_size=100,
        max_size=200,
    )
)
def test_amount_rounding_matches_decimal_half_up(spark, cases):
    cases += [(1005, 1), (-2675, 1), (10010, 2), (-4, 1)]
    rounded = money.round_to_double(money.exact("amount") / col("parts"))
    actual = evaluate_expression(
        spark,
        "amount double, parts int",
        [(mills / 1000, parts) for mills, parts in cases],
        rounded,
    )
    expected = [
        (Decimal(mills) / 1000 / parts).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for mills, parts in cases
    ]
    assert actual == [float(amount) for amount in expected]
    assert math.copysign(1, actual[-1]) == 1


def test_money_sum_is_exact_and_returns_zero_for_empty_input(spark):
    assert evaluate_expression(
        spark, "x double", [(0.1,), (0.2,), (None,), (-0.3,)], money.money_sum("x")
    ) == [0]
    assert evaluate_expression(spark, "x double", [], money.money_sum("x")) == [0]


def test_large_money_sum_is_exact_regardless_of_row_order(spark):
    amounts = [(9e12,), *[(0.01,)] * 1001, (4e15,), (-4e15,)]
    for rows in (amounts, amounts[::-1], sorted(amounts)):
        assert evaluate_expression(spark, "x double", rows, money.money_sum("x")) == [
            9_000_000_000_010.01
        ]


def test_division_rounds_half_to_even_beyond_double_precision(spark):
    cases = [(n, d) for n in range(-9, 10) for d in (1, 2, 3, 4)] + [
        (5 * 10**17 + 1, 2 * 10**17)
    ]
    quotient = numeric.divide_half_even(col("n"), col("d"))
    expected = [round(Fraction(n, d)) for n, d in cases]
    assert evaluate_expression(
        spark, "n bigint, d bigint", [*cases, (1, 0)], quotient
    ) == [*expected, None]


def test_round_significant(spark):
    cases = {
        1234.56789012345: 1234.56789,
        1e-20 / 3: 3.333333333e-21,
        math.nan: None,
        -math.inf: None,
        None: None,
    }
    assert evaluate_expression(
        spark, "x double", [(x,) for x in cases], numeric.round_significant("x")
    ) == list(cases.values())


def test_chi_squared_p_value_matches_closed_forms(spark):
    rows = [(3.0, 1), (3.0, 2), (900.0, 4), (0.0, 3), (0.0, 0)]
    expected = [math.erfc(math.sqrt(1.5)), math.exp(-1.5), math.exp(-450) * 451, 1, 1]
    actual = evaluate_expression(
        spark, "x double, dof int", rows, numeric.chi_squared_p_value("x", "dof")
    )
    assert actual == pytest.approx(expected, rel=1e-10, abs=0)


def test_period_counts_calendar_months():
    period = Period(date(2023, 11, 20), date(2024, 2, 1))
    assert period.month_count == 4
    assert period.last_months(3) == Period(date(2023, 12, 1), date(2024, 2, 1))
    with pytest.raises(ValueError):
        Period(period.end, period.start)


def test_attribution_cutoff_is_end_of_last_month_with_complete_journeys():
    assert Settings().attribution_cutoff == date(2026, 5, 31)
    assert Settings(journey_days=30).attribution_cutoff == date(2026, 7, 31)
