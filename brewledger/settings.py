"""Business-specific configuration for the analyses."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import date, timedelta

from brewledger.functions.dates import Period

# Maps alias email domains to the canonical domain that delivers to the same inbox.
EMAIL_ALIASES = {
    "postboxmail.example": "postbox.example",
    "nb.example": "nimbus.example",
    "outpost.example": "letterly.example",
    "quill-es.example": "quill.example",
}


@dataclass(frozen=True)
class Settings:
    """Business-specific dates and names. Algorithm thresholds are passed as operator arguments instead.

    Attributes:
        history: Date range covered by reports. It should end on the last date in the source tables.
        email_aliases: Mapping from alias email domains to canonical domains.
        seasonal_prefix: Name prefix of limited-edition flavours.
        steady_demand_since: Date from which growth no longer dominates the variance of daily demand.
        placebo_dates: Date range for placebo relaunch tests.
        journey_days: Maximum number of days for a marketing journey to convert to a subscription.
        cac_baseline: Complete months used as the baseline for recent customer acquisition cost.
        tracking_outage: Date range of a known tracking outage in one channel.
        control_channels: Channels unaffected by the tracking outage.
        costly_channel: Channel whose excess acquisition cost is sized as an opportunity.
        low_value_channel: Channel whose lifetime-value gap is sized as an opportunity.
        survival_cutoff: As-of month for scoring active subscriptions.
        churn_holdout: Holdout months for evaluating the churn model, which is trained on earlier months.
        conversion_holdout_start: Journeys starting on or after this date are scored but excluded from training.
        segment_trial: Evaluation period for shop segments, which are assigned the day before it starts.
    """

    history: Period = Period(date(2023, 9, 1), date(2026, 8, 31))
    email_aliases: Mapping[str, str] = field(default_factory=EMAIL_ALIASES.copy)
    seasonal_prefix: str = "seasonal_"
    steady_demand_since: date = date(2024, 9, 1)
    placebo_dates: Period = Period(date(2024, 2, 1), date(2026, 4, 30))
    journey_days: int = 70
    cac_baseline: Period = Period(date(2026, 1, 1), date(2026, 4, 30))
    tracking_outage: Period = Period(date(2025, 1, 15), date(2025, 6, 30))
    control_channels: Sequence[str] = ("organic", "podcast_ads", "referral")
    costly_channel: str = "referral"
    low_value_channel: str = "influencer_code"
    survival_cutoff: date = date(2026, 2, 1)
    churn_holdout: Period = Period(date(2026, 2, 1), date(2026, 7, 31))
    conversion_holdout_start: date = date(2025, 12, 1)
    segment_trial: Period = Period(date(2026, 7, 3), date(2026, 8, 31))

    @property
    def attribution_cutoff(self) -> date:
        """The last day of the latest full month whose journeys have had a complete conversion window."""
        open_window_start = self.history.end - timedelta(days=self.journey_days)
        return open_window_start.replace(day=1) - timedelta(days=1)

    @classmethod
    def from_toml(cls, path: str) -> "Settings":
        """Load overrides from a TOML file. Periods are specified as [start, end] date pairs."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        period_fields = {
            setting.name for setting in fields(cls) if setting.type is Period
        }
        return cls(
            **{
                name: Period(*value) if name in period_fields else value
                for name, value in overrides.items()
            }
        )


DEFAULT_SETTINGS = Settings()
