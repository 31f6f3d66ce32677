"""Tests for calendar inference against a brute-force reference, and for frequency multiples against pandas."""

import random
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from brewledger.operators import decomposition
from brewledger.operators.calendars import InferredCalendars
from brewledger.operators.series import FREQUENCIES, make_frequency, regular_series
from brewledger.plans.timeseries import billing_cycles, infer_calendar
from brewledger.sources.folders import VersionedOutput
from tests import brute_force
from tests.support import create_df, collect_records, collect_sorted_tuples, write_raw

MONTHS = {"year": 12, "quarter": 3, "month": 1}
HOURS = {"week": 168, "day": 24, "hour": 1}
# Each case lists the input timestamps, then the expected frequency, multiple, anchor and missing points.
CALENDAR_CASES = {
    "clipped": (
        "2024-01-30 2024-03-30 2024-04-30 2024-05-30",
        "month",
        1,
        "2024-03-30",
        "2024-02-29",
    ),
    "month ends": (
        "2024-02-29 2024-03-31 2024-04-30 2024-06-30",
        "month",
        1,
        "2024-02-29",
        "2024-05-31",
    ),
    "half years": (
        "2022-02-15 2022-08-15 2023-08-15",
        "quarter",
        2,
        "2022-02-15",
        "2023-02-15",
    ),
    "years": (
        "1968-02-29 1969-02-28 1970-02-28 1972-02-29",
        "year",
        1,
        "1968-02-29",
        "1971-02-28",
    ),
    "fortnights": (
        "2024-01-02 2024-01-24 2024-02-07 2024-02-21",
        "week",
        2,
        "2024-01-24",
        "2024-01-10",
    ),
    "working days": (
        "2024-09-05 2024-09-06 2024-09-10 2024-09-11",
        "business_day",
        1,
        "2024-09-05",
        "2024-09-09",
    ),
    "within a week": (
        "2024-09-02 2024-09-03 2024-09-05 2024-09-06",
        "day",
        1,
        "2024-09-02",
        "2024-09-04",
    ),
    "open saturdays": (
        "2024-09-05 2024-09-06 2024-09-07 2024-09-09",
        "day",
        1,
        "2024-09-05",
        "2024-09-08",
    ),
    "shifts": (
        "2024-09-07T08:00 2024-09-07T16:00 2024-09-08T08:00",
        "hour",
        8,
        "2024-09-07T08:00",
        "2024-09-08",
    ),
    "noons": (
        "2024-07-01T12:00 2024-08-01T12:00 2024-09-01T12:00",
        "day",
        31,
        "2024-07-01T12:00",
        "",
    ),
}


def reference_calendar(timestamps: list[pd.Timestamp]) -> tuple:
    """Return the frequency, multiple, anchor, missing timestamps and number of off-grid points."""
    points = sorted(set(timestamps))

    def classify_gap(start: pd.Timestamp, end: pd.Timestamp) -> tuple[str, int]:
        is_month_aligned = start.hour == end.hour == 0 and (
            start.day == end.day or start.is_month_end and end.is_month_end
        )
        months = 12 * (end.year - start.year) + end.month - start.month
        hours = (end - start) // pd.Timedelta("1h")
        length, units = (months, MONTHS) if is_month_aligned else (hours, HOURS)
        return next(
            (unit, length // size) for unit, size in units.items() if length % size == 0
        )

    gaps = [classify_gap(*pair) for pair in pairwise(points)]
    unit, multiple = max(gaps, key=Counter(gaps).get)
    anchor = points[gaps.index((unit, multiple))]
    spans_weekend = any(
        day.weekday() > 4 for day in pd.date_range(points[0].date(), points[-1].date())
    )
    if (
        (unit, multiple) == ("day", 1)
        and spans_weekend
        and all(point.weekday() < 5 for point in points)
    ):
        unit = "business_day"

    def get_grid_point(offset: int) -> pd.Timestamp:
        if unit in MONTHS:
            ts = anchor + pd.DateOffset(months=offset * multiple * MONTHS[unit])
            return (
                ts + pd.offsets.MonthEnd(0)
                if all(point.is_month_end for point in points)
                else ts
            )
        return anchor + offset * (
            pd.Timedelta(hours=multiple * HOURS[unit])
            if unit in HOURS
            else pd.offsets.BDay()
        )

    grid = set()
    for direction in (-1, 1):
        offset = 0
        while points[0] <= get_grid_point(offset) <= points[-1]:
            grid.add(get_grid_point(offset))
            offset += direction
    return unit, multiple, anchor, sorted(grid - set(points)), len(set(points) - grid)


def generate_irregular_series(seed: int) -> list[pd.Timestamp]:
    rng = random.Random(seed)
    freq = rng.choice(
        [
            "h",
            "5h",
            "D",
            "3D",
            "B",
            "W",
            "2W-WED",
            "MS",
            "ME",
            "QE",
            "YS",
            pd.DateOffset(months=1),
        ]
    )
    start = pd.Timestamp("1969-10-01") + pd.Timedelta(
        days=rng.randrange(150), hours=rng.choice([0, 0, 9])
    )
    sampled = rng.sample(
        list(pd.date_range(start, periods=14, freq=freq)), rng.randint(3, 12)
    )
    return sampled + [
        ts + pd.Timedelta(hours=rng.choice([-48, -1, 0, 24]))
        for ts in sampled[: rng.randrange(3)]
    ]


def test_inferred_calendars_match_reference_implementation(spark):
    series = {
        name: list(map(pd.Timestamp, case[0].split()))
        for name, case in CALENDAR_CASES.items()
    }
    for name, (_, unit, multiple, anchor, missing) in CALENDAR_CASES.items():
        expected = (
            unit,
            multiple,
            pd.Timestamp(anchor),
            list(map(pd.Timestamp, missing.split())),
        )
        assert reference_calendar(series[name])[:4] == expected
    series |= {
        None: generate_irregular_series(-1),
        **{str(seed): generate_irregular_series(seed) for seed in range(200)},
    }
    rows = [
        (name, ts) for name, timestamps in series.items() for ts in [*timestamps, None]
    ]
    short_rows = [
        ("short", "2024-01-01"),
        ("short", "2024-01-01 00:00:00.5"),
        ("short", "2024-02-01"),
    ]
    inferred = InferredCalendars(
        create_df(spark, "name string, at timestamp_ntz", rows + short_rows),
        ["name"],
        "at",
    )
    summaries = {row.pop("name"): row for row in collect_records(inferred.summary())}
    assert list(summaries.pop("short").values()) == [
        2,
        None,
        None,
        None,
        None,
        None,
        None,
        [],
    ]
    missing = {name: [] for name in series}
    for row in collect_records(inferred.missing_points().orderBy("missing_at")):
        missing[row["name"]].append(row["missing_at"])
    for name, timestamps in series.items():
        row = summaries[name]
        calendar = (
            row["frequency"],
            row["multiple"],
            row["anchor_at"],
            missing[name],
            row["stray_points"],
        )
        assert calendar == reference_calendar(timestamps)
        assert (row["point_count"], row["missing_points"]) == (
            len(set(timestamps)),
            len(missing[name]),
        )
        assert row["periods"] == list(FREQUENCIES[row["frequency"]].periods)


def test_calendar_jobs_handle_billing_store_and_campaign_series(spark, tmp_path):
    status_by_day = {
        "01-15": "success",
        "02-15T09:00": "failed",
        "02-18": "retried_success",
        "03-15": "success",
    }
    status_by_day |= {"05-15": "success", "05-20": "success"}
    tables = {
        "payments": [
            (f"P{day}", "S1", f"2024-{day}", 10, status)
            for day, status in status_by_day.items()
        ]
        * 2,
        "shop_orders": [
            (f"O{day}", None, f"2024-09-0{day}", None, "T1" if day < 9 else None)
            for day in (1, 2, 3, 9)
        ],
        "marketing_touchpoints": [
            (ts, None, None, "", 0, f"2024-09-08T{ts}", False)
            for ts in ("00:10", "00:50")
        ],
    }
    data_dir = write_raw(tmp_path / "raw", tables)
    assert collect_sorted_tuples(infer_calendar(spark, data_dir, str(tmp_path))) == [
        ("billing", "S1", 5, "month", 1, "2024-01-15T00:00:00", 1, [12]),
        ("campaign", "", 1, None, None, None, None, []),
        ("store", "T1", 3, "day", 1, "2024-09-01T00:00:00", 0, [7, 365]),
    ]
    missing_df = spark.read.parquet(
        VersionedOutput(spark, f"{tmp_path}/missing_points").current_path()
    )
    assert collect_sorted_tuples(missing_df) == [
        ("billing", "S1", "2024-04-15T00:00:00")
    ]
    assert collect_sorted_tuples(
        billing_cycles(spark, data_dir),
        "bucket_at",
        "charges",
        "failed_charges",
        "charged_eur",
    ) == [
        (f"2024-0{month}-15T00:00:00", *metrics)
        for month, metrics in enumerate(
            [(1, 0, 10), (1, 1, 10), (1, 0, 10), (0, 0, 0), (2, 0, 20)], 1
        )
    ]


@pytest.mark.parametrize("additive", [False, True])
def test_multiples_and_anchors_match_pandas_resample(spark, additive):
    frequencies = {
        "90min": make_frequency(90, "minute", date(1969, 12, 24)),
        "6h": make_frequency(6, "hour", datetime(2024, 1, 1, 18)),
        "10D": make_frequency(10, "day", date(1969, 12, 24)),
        "3B": make_frequency(3, "business_day", date(1969, 12, 24)),
        "2W-WED": make_frequency(2, "week", date(1969, 12, 24), closing=True),
        "2MS": make_frequency(2, "month", date(1969, 12, 1)),
        "ME": make_frequency(1, "month", date(2023, 2, 28), closing=True),
        "QS-FEB": make_frequency(1, "quarter", date(2024, 2, 1)),
        "YE-MAR": make_frequency(1, "year", date(2024, 3, 31), closing=True),
    }
    timestamps = [
        "1969-12-24T23:59",
        "1969-12-25",
        "1969-12-28T23:30",
        "1970-01-31T12:00",
        "1970-02-01",
        "1970-04-01",
    ]
    values = pd.Series(2.0 ** np.arange(6), list(map(pd.Timestamp, timestamps)))
    facts_df = create_df(spark, "at timestamp_ntz, x double", values.items())
    series_df = regular_series(
        facts_df, "at", {"x": F.sum("x")}, frequencies, additive=additive
    )
    expected = [
        (name, ts.isoformat(), x)
        for name in frequencies
        for ts, x in values.resample(name).sum().items()
    ]
    assert collect_sorted_tuples(series_df) == sorted(expected)


@pytest.mark.parametrize(
    "arguments", [(0, "day", False), (1, "fortnight", False), (1, "hour", True)]
)
def test_invalid_frequency_raises(spark, arguments):
    multiple, unit, closing = arguments
    with pytest.raises(ValueError):
        make_frequency(multiple, unit, date(2024, 1, 1), closing)


def test_mixed_frequency_series_are_decomposed_with_inferred_periods(spark):
    observed = np.random.default_rng(4).gamma(5, 10, 40)
    aliases = {"daily": "D", "monthly": "ME", "quarterly": "QS", "yearly": "YS"}
    days = {
        name: list(pd.date_range("2020-01-01", periods=40, freq=alias).date)
        for name, alias in aliases.items()
    }
    days |= {
        "holed": days["daily"][:20] + days["daily"][21:],
        "doubled": days["daily"][:39] + days["daily"][:1],
    }
    rows = [
        (name, day, value) for name in days for day, value in zip(days[name], observed)
    ]
    series_df = create_df(spark, "name string, day date, observed double", rows)
    fitted = dict(
        list(
            decomposition.stl(series_df, ["name"], "day")
            .toPandas()
            .sort_values("day")
            .groupby("name")
        )
    )
    expected = {
        "daily": (7, (7, 15, 9)),
        "monthly": (12, (7, 23, 13)),
        "quarterly": (4, (7, 9, 5)),
    }
    for name, (period, windows) in expected.items():
        np.testing.assert_allclose(
            fitted[name].seasonal,
            brute_force.stl(observed, period, windows, 0)[1],
            atol=1e-7,
        )
    assert all(
        fitted[name].trend.isna().all() for name in ("yearly", "holed", "doubled")
    )
    daily_mstl = (
        decomposition.mstl(series_df.where("name = 'daily'"), (), "day")
        .toPandas()
        .sort_values("day")
    )
    np.testing.assert_allclose(daily_mstl.seasonal_7, fitted["daily"].seasonal)
    assert daily_mstl.seasonal_365.isna().all() and daily_mstl.seasonal_12.isna().all()
