"""Test the mean demand index against hand-calculated values for three synthetic flavours."""

import pandas as pd
import pytest

from brewledger.plans.timeseries import year_round_seasonality
from tests.support import collect_sorted_tuples, write_raw

# Each flavour ships 10 units per month by default. These overrides, keyed by calendar month, apply every year.
MONTHLY_DEMAND_OVERRIDES = {
    "winter": {12: 16, 2: 4},
    "steady": {},
    "seasonal_ice": {6: 500},
}


def test_weights_flavors_equally_and_excludes_seasonal_flavors(spark, tmp_path):
    tables = {
        "products": [
            (flavor, "capsule", flavor, "2020-01-01", None, None, 1.0)
            for flavor in MONTHLY_DEMAND_OVERRIDES
        ],
        "subscriptions": [
            (
                "S",
                "C",
                "monthly",
                "classic",
                "2023-09-01",
                "active",
                None,
                None,
                False,
                False,
            )
        ],
        "shipments": [
            (
                f"{flavor}-{ship_date}",
                "S",
                str(ship_date),
                flavor,
                overrides.get(ship_date.month, 10),
                1.0,
                True,
            )
            for flavor, overrides in MONTHLY_DEMAND_OVERRIDES.items()
            for ship_date in pd.date_range("2023-09-01", "2026-08-01", freq="MS").date
        ],
    }
    profile_df = year_round_seasonality(spark, write_raw(tmp_path, tables))
    rows = collect_sorted_tuples(
        profile_df,
        "month_of_year",
        "demand_index",
        "peak_month",
        "trough_month",
        "amplitude",
    )
    # The baseline level is 10, except in the final July and August, whose truncated windows include February but not December.
    july_index, august_index = ((3 + 10 / level) / 4 for level in (74 / 8, 64 / 7))
    expected_indices = [1, 0.7, 1, 1, 1, 1, july_index, august_index, 1, 1, 1, 1.3]
    assert rows == [
        pytest.approx((month, index, 12, 2, 1.3 / 0.7 - 1))
        for month, index in enumerate(expected_indices, 1)
    ]
