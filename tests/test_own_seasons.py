"""Tests for calendars with multi-unit steps: their seasonal periods and the jobs that report on them."""

from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql.functions import lit

from brewledger.functions.calendars import UNITS, Calendar, season_lengths
from brewledger.functions.dates import Period
from brewledger.operators import decomposition
from brewledger.operators.calendars import InferredCalendars
from brewledger.operators.series import make_frequency
from brewledger.plans.timeseries import channel_rhythms, trading_periods
from brewledger.settings import DEFAULT_SETTINGS
from tests import brute_force
from tests.support import create_df, collect_sorted_tuples, write_raw

EXPECTED_SEASONAL_PERIODS = {
    ("minute", 15): (96, 35_064),
    ("hour", 1): (24, 8766),
    ("hour", 4): (6, 2192),
    ("hour", 5): (1753,),
    ("day", 2): (183,),
    ("week", 2): (26,),
    ("month", 2): (6,),
    ("month", 5): (),
    ("quarter", 4): (),
    ("year", 1): (),
}


def test_seasonal_periods_are_whole_numbers_of_steps(spark):
    assert {
        (unit, n): make_frequency(n, unit, date(2024, 1, 1)).periods
        for unit, n in EXPECTED_SEASONAL_PERIODS
    } == EXPECTED_SEASONAL_PERIODS
    steps = [
        (unit, multiple) for unit in UNITS for multiple in (*range(1, 100), 2**31 - 1)
    ]
    calendars_df = create_df(
        spark, "frequency string, multiple int", [*steps, (None, None)]
    )
    actual = collect_sorted_tuples(
        calendars_df.withColumn("periods", Calendar.of_row().seasons())
    )
    assert actual == [
        (None, None, []),
        *((*step, list(season_lengths(*step))) for step in sorted(steps)),
    ]


def test_decomposition_uses_seasonal_periods_of_each_series_frequency(spark):
    observed = np.random.default_rng(5).gamma(5, 10, 60)
    aliases = {"fortnights": "14D", "shifts": "4h", "odd": "5h"}
    timestamps = {
        name: pd.date_range("2024-01-01", periods=60, freq=alias)
        for name, alias in aliases.items()
    }
    rows = [
        (name, ts, value)
        for name in aliases
        for ts, value in zip(timestamps[name], observed)
    ]
    series_df = create_df(spark, "name string, at timestamp_ntz, observed double", rows)

    def group_by_name(components_df) -> dict[str, pd.DataFrame]:
        return dict(
            list(components_df.toArrow().to_pandas().sort_values("at").groupby("name"))
        )

    fitted = group_by_name(decomposition.mstl(series_df, ["name"], "at"))
    yearly = brute_force.stl(observed, 26, (7, 51, 27), 0)[1]
    daily = brute_force.stl(observed, 6, (7, 13, 7), 0)[1]
    np.testing.assert_allclose(fitted["fortnights"].seasonal_26, yearly, atol=1e-6)
    np.testing.assert_allclose(fitted["shifts"].seasonal_6, daily, atol=1e-6)
    assert (
        fitted["shifts"].seasonal_24.isna().all() and fitted["odd"].trend.isna().all()
    )
    assert "seasonal_1753" not in fitted["odd"]

    custom_periods_df = (
        InferredCalendars(series_df, ["name"], "at")
        .summary()
        .withColumn("periods", lit([1, 6, 26]))
    )
    np.testing.assert_allclose(
        group_by_name(decomposition.stl(series_df, ["name"], "at", custom_periods_df))[
            "odd"
        ].seasonal,
        daily,
        1e-6,
    )


def test_detects_injected_seasonality_per_channel(spark, tmp_path):
    timestamps = pd.date_range("2023-09-01 03:59", "2026-08-31 23:59", freq="4h")
    rng = np.random.default_rng(6)
    peak_masks = {
        "time_of_day": timestamps.hour > 12,
        "day_of_week": timestamps.weekday > 4,
        "time_of_year": timestamps.month > 8,
    }
    touchpoints = [
        (f"{seasonality}{n}", None, seasonality, None, 0, ts, False)
        for seasonality, is_peak in peak_masks.items()
        for n, ts in enumerate(
            timestamps.repeat(
                rng.integers(2, size=len(timestamps)) + 4 * is_peak
            ).to_pydatetime()
        )
    ]
    result_pdf = channel_rhythms(
        spark, write_raw(tmp_path, {"marketing_touchpoints": touchpoints})
    ).toPandas()
    expected_sizes = {
        ("time_of_day", 6, 6576),
        ("day_of_week", 7, 1096),
        ("time_of_year", 26, 78),
    }
    assert (
        len(result_pdf) == 9
        and set(zip(result_pdf.rhythm, result_pdf.period, result_pdf.points))
        == expected_sizes
    )
    assert (
        (result_pdf.seasonal_strength > 0.8)
        == (result_pdf.channel == result_pdf.rhythm)
    ).all()


def test_trading_periods_are_anchored_to_history_start(spark, tmp_path):
    order_dates = [
        "2024-01-31",
        "2024-02-14 23:00",
        "2024-02-15",
        "2024-04-30",
        "2024-05-01",
        "2024-05-03",
    ]
    tables = {
        "products": [("MUG", "merch", None, "2020-01-01", None, None, 0.1)],
        "shop_orders": [
            (f"O{n}", None, day, "web", None) for n, day in enumerate(order_dates)
        ],
        "shop_order_lines": [
            *((f"O{n}", "MUG", 2**n, 0.1) for n in range(len(order_dates))),
            ("O1", "?", 100, 1.0),
        ],
    }
    settings = replace(
        DEFAULT_SETTINGS, history=Period(date(2024, 2, 1), date(2024, 5, 2))
    )
    totals_df = trading_periods(spark, write_raw(tmp_path, tables), settings)
    actual = collect_sorted_tuples(
        totals_df, "frequency", "bucket_at", "orders", "units", "revenue_eur"
    )
    assert [(name, ts[5:10], *metrics) for name, ts, *metrics in actual] == [
        ("fiscal_quarter", "02-01", 3, 14, 1.4),
        ("fiscal_quarter", "05-01", 1, 16, 1.6),
        ("fiscal_year", "02-01", 4, 30, 3.0),
        ("fortnight", "02-01", 1, 2, 0.2),
        ("fortnight", "02-15", 1, 4, 0.4),
        *(("fortnight", day, 0, 0, 0) for day in ("02-29", "03-14", "03-28", "04-11")),
        ("fortnight", "04-25", 2, 24, 2.4),
        ("four_weeks", "02-01", 2, 6, 0.6),
        *(("four_weeks", day, 0, 0, 0) for day in ("02-29", "03-28")),
        ("four_weeks", "04-25", 2, 24, 2.4),
    ]
