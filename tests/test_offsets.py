"""Tests for offset-based calendars against pandas resampling, and for cash closings on synthetic payments."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pandas.tseries import offsets
from pyspark.sql import functions as F

from brewledger.functions.dates import Period
from brewledger.operators.offsets import frequency_from_offset
from brewledger.operators.series import regular_series
from brewledger.plans.timeseries import cash_closings
from tests.skew import get_query_plan
from tests.support import create_df, collect_sorted_tuples, write_raw

OFFSET_ALIASES = "7h 450min 3D B 2B W 2W-MON MS 2ME SMS BMS BME WOM-3FRI QS-FEB 2QE-AUG BQE YS-JUL YE-FEB".split()


@pytest.mark.parametrize(
    "start", [date(2023, 9, 30), date(2024, 1, 1)], ids=["a Saturday", "a Monday"]
)
def test_offset_alias_buckets_match_pandas_resample(spark, capsys, start):
    period = Period(start, date(2025, 5, 31))
    rng = np.random.default_rng(0)
    hours = pd.date_range(period.start, f"{period.end} 23:00", freq="h")
    timestamps = hours[[0, *rng.integers(len(hours), size=900), -1]].sort_values()
    values = pd.Series(rng.integers(1, 100, len(timestamps)), timestamps)
    rows = [(str(ts), value) for ts, value in values.items()]
    facts_df = create_df(
        spark,
        "at timestamp_ntz, value int",
        [*rows, (None, 1), ("2020-01-01", 1), ("2025-06-01", 1)],
    )
    calendars = {
        alias: frequency_from_offset(alias, period) for alias in OFFSET_ALIASES
    }
    result_df = regular_series(
        facts_df,
        "at",
        {"total": F.sum("value")},
        calendars,
        period=period,
        additive=True,
    )
    resampled = (
        (alias, *bucket)
        for alias in OFFSET_ALIASES
        for bucket in values.resample(alias).sum().items()
    )
    assert collect_sorted_tuples(result_df) == sorted(
        (alias, ts.isoformat(), total) for alias, ts, total in resampled
    )
    plan = get_query_plan(result_df, capsys)
    assert not any(operator in plan for operator in ("Join", "Python", "from_json"))


def test_supports_holidays_and_53_week_fiscal_year(spark):
    period = Period(date(2020, 12, 24), date(2021, 1, 3))
    facts_df = create_df(
        spark,
        "at date, value int",
        [(day, 1) for day in pd.date_range(period.start, period.end).date],
    )
    custom_offsets = {
        "working": offsets.CustomBusinessDay(
            holidays=["2020-12-25", "2020-12-28", "2021-01-01"]
        ),
        "retail": offsets.FY5253(weekday=5, startingMonth=12, variation="nearest"),
    }
    calendars = {
        name: frequency_from_offset(offset, period, closing=True)
        for name, offset in custom_offsets.items()
    }
    result_df = regular_series(
        facts_df, "at", {"total": F.sum("value")}, calendars, period=period
    )
    assert [
        (name, ts[:10], day_count)
        for name, ts, day_count in collect_sorted_tuples(result_df)
    ] == [
        ("retail", "2021-01-02", 10),
        ("retail", "2022-01-01", 1),
        ("working", "2020-12-24", 1),
        ("working", "2020-12-29", 5),
        ("working", "2020-12-30", 1),
        ("working", "2020-12-31", 1),
        ("working", "2021-01-04", 3),
    ]


def test_seasonal_periods_are_measured_in_buckets(spark):
    expected = {
        "4h": (6, 2192),
        "B": (5, 261),
        "2W": (26,),
        "SMS": (24,),
        "BME": (12,),
        "5MS": (),
        "QE": (4,),
        "YS": (),
    }
    period = Period(date(2024, 2, 29), date(2024, 2, 29))
    assert {
        alias: frequency_from_offset(alias, period).periods for alias in expected
    } == expected


@pytest.mark.parametrize(
    "offset", ["fortnight", "0D", "-1ME", "5ms", "bh", pd.DateOffset(hours=5)]
)
def test_rejects_unsupported_offsets(spark, offset):
    with pytest.raises(ValueError):
        frequency_from_offset(offset, Period(date(2024, 1, 1), date(2024, 12, 31)))


def test_payments_roll_forward_to_next_closing_and_empty_buckets_are_null(
    spark, tmp_path
):
    payments = [
        *[("P1", "S", "2024-08-30 23:00", 1.1, "success")] * 2,
        ("P2", "S", "2024-08-31", 2.2, "retried_success"),
        ("P3", "S", "2024-09-01", 4.0, "success"),
        ("P4", "S", "2024-09-04", 8.0, "failed"),
        ("P5", "S", "2026-09-01", 16.0, "success"),
    ]
    closings = collect_sorted_tuples(
        cash_closings(spark, write_raw(tmp_path, {"payments": payments}))
    )
    assert [row[:5] for row in closings if row[2] is not None] == [
        ("banking_day", "2024-08-30", 1, 1, 1.1),
        ("banking_day", "2024-09-02", 2, 2, 6.2),
        ("banking_day", "2024-09-04", 1, 0, 0),
        ("banking_month", "2024-08-30", 1, 1, 1.1),
        ("banking_month", "2024-09-30", 3, 2, 6.2),
        ("fiscal_quarter", "2024-08-31", 2, 2, 3.3),
        ("fiscal_quarter", "2024-11-30", 2, 1, 4),
        ("half_month", "2024-08-31", 2, 2, 3.3),
        ("half_month", "2024-09-15", 2, 1, 4),
        ("week", "2024-08-30", 1, 1, 1.1),
        ("week", "2024-09-06", 3, 2, 6.2),
    ]
    assert ("banking_day", "2024-09-03", None, None, None, False) in closings
    assert [row[:2] for row in closings if row[-1]] == [("week", "2026-09-04")]
