"""Time series queries for subscribers, revenue, demand and marketing."""

from datetime import timedelta
from functools import partial

from pandas.tseries.offsets import QuarterEnd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    timestamp_add,
    to_date,
    try_divide,
    when,
)

from brewledger.functions.calendars import UNIT_SECONDS, start_of_day
from brewledger.functions.columns import is_true, map_literals, alias_columns
from brewledger.functions.money import exact, money_sum
from brewledger.operators import decomposition, demand, series
from brewledger.operators.calendars import InferredCalendars
from brewledger.operators.frames import labels, union_all
from brewledger.operators.offsets import frequency_from_offset
from brewledger.operators.quality import require_empty
from brewledger.operators.series import to_metric_series
from brewledger.plans.insights import TIME_SERIES_MODELS, Insights
from brewledger.plans.outputs import get_versioned_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.parquet import write_table
from brewledger.sources.scratch import checkpoint_df, stored

SERIES_KEYS = ["metric", "segment"]
REPORTING_FREQUENCIES = ("hour", "day", "week", "month", "quarter", "year")
TRADING_PERIODS = {
    "fortnight": (2, "week"),
    "four_weeks": (4, "week"),
    "fiscal_quarter": (1, "quarter"),
    "fiscal_year": (1, "year"),
}
CLOSING_FREQUENCIES = {
    "banking_day": "B",
    "week": "W-FRI",
    "half_month": "SME",
    "banking_month": "BME",
}
# Maps each seasonality to the bucket size for which it is the shortest seasonal period.
SEASONALITY_RESOLUTIONS = {
    "time_of_day": (4, "hour"),
    "day_of_week": (1, "day"),
    "time_of_year": (2, "week"),
}
# Retries are excluded: they run a few days after the failed charge, outside the billing schedule.
FIRST_ATTEMPT_STATUSES = ("success", "failed")


def regular_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Resample each marketing channel's touchpoints and spend into gap-filled series, from hourly to yearly."""
    touchpoints = Warehouse(spark, data_dir).touches("cost")
    measures = {"touches": count("*"), "cost_eur": F.sum(exact("cost_eur"))}
    resampled = series.regular_series(
        touchpoints,
        "touchpoint_at",
        measures,
        REPORTING_FREQUENCIES,
        ["channel"],
        settings.history,
        additive=True,
    )
    cost = col("cost_eur").cast("double")
    return resampled.withColumns(
        {"cost_eur": cost, "mean_cost_eur": try_divide(cost, "touches")}
    )


def trading_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each sales channel's shop orders by fortnight, four weeks, fiscal quarter and fiscal year.

    All four frequencies are anchored at `settings.history.start`. The last period may be partial.
    """
    frequencies = {
        name: series.make_frequency(*length, settings.history.start)
        for name, length in TRADING_PERIODS.items()
    }
    measures = {
        "orders": count("*"),
        "units": F.sum("sold_units"),
        "revenue_eur": F.sum(exact("sold_eur")),
    }
    sales = Warehouse(spark, data_dir, settings).baskets
    totals = series.regular_series(
        sales,
        "order_date",
        measures,
        frequencies,
        ["channel"],
        settings.history,
        additive=True,
    )
    return totals.withColumn("revenue_eur", col("revenue_eur").cast("double"))


def cash_closings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate charges and collected cash by banking day, week, half month, banking month and fiscal quarter.

    Weekend charges roll forward to Monday, and charges after a month's last weekday roll into the next banking month.
    The fiscal year starts in the first month of `settings.history`. Periods with no records are null rather than zero,
    because they indicate missing data. `is_open` flags periods that close after the history ends.
    """
    history = settings.history
    is_collected = col("is_collected")
    offsets = {
        **CLOSING_FREQUENCIES,
        "fiscal_quarter": QuarterEnd(startingMonth=history.start.month - 1 or 12),
    }
    frequencies = {
        name: frequency_from_offset(offset, history, closing=True)
        for name, offset in offsets.items()
    }
    measures = {
        "charges": count("*"),
        "collected_charges": count_if(is_collected),
        "collected_eur": F.sum(
            exact(when(is_collected, col("amount_eur")).otherwise(0))
        ),
    }
    payments = Warehouse(spark, data_dir, settings).payments
    totals = series.regular_series(
        payments,
        "payment_date",
        measures,
        frequencies,
        (),
        history,
        None,
        additive=True,
    )
    closing_date = to_date("bucket_at")
    return totals.select(
        "frequency",
        closing_date.alias("closing_date"),
        "charges",
        "collected_charges",
        *alias_columns(
            collected_eur=col("collected_eur").cast("double"),
            is_open=closing_date > history.end,
        ),
    )


def channel_rhythms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure the strength of daily, weekly and annual seasonality in each channel's touchpoints.

    All three resolutions are decomposed together, each using the seasonal period of its inferred calendar. A partial
    final bucket is excluded because it would look like a drop in volume.
    """
    history = settings.history
    group_keys = ["channel", "rhythm"]
    resolutions = {
        name: series.make_frequency(*length, history.start)
        for name, length in SEASONALITY_RESOLUTIONS.items()
    }
    touchpoints = Warehouse(spark, data_dir, settings).touches()
    measures = {"observed": count("*")}
    counts = series.regular_series(
        touchpoints,
        "touchpoint_at",
        measures,
        resolutions,
        ["channel"],
        history,
        additive=True,
    )
    bucket_seconds = map_literals(
        "frequency",
        {
            name: multiple * UNIT_SECONDS[unit]
            for name, (multiple, unit) in SEASONALITY_RESOLUTIONS.items()
        },
    )
    is_complete = timestamp_add("SECOND", bucket_seconds, "bucket_at") <= start_of_day(
        lit(history.end + timedelta(days=1))
    )
    complete_buckets = stored(
        counts.where(is_complete).withColumnRenamed("frequency", "rhythm")
    )
    calendars = checkpoint_df(
        InferredCalendars(complete_buckets, group_keys, "bucket_at").seasons()
    )
    strengths = decomposition.component_strength(
        decomposition.stl(complete_buckets, group_keys, "bucket_at", calendars),
        group_keys,
    )
    return calendars.select(*group_keys, get("periods", 0).alias("period")).join(
        strengths, group_keys
    )


def infer_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer the frequency of each billing, store sales and campaign series, and publish the missing points."""
    calendars = InferredCalendars(
        _get_activity_timestamps(Warehouse(spark, data_dir)),
        ["source", "series_id"],
        "at",
    )
    with get_versioned_output(spark, output_dir, "missing_points").draft() as path:
        write_table(calendars.missing_points(), path)
    return calendars.summary().drop("on_month_ends", "stray_points")


def billing_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each subscription's charges by its inferred billing cycle, including cycles with no charge."""
    payments = Warehouse(spark, data_dir).payments.where(
        col("status").isin(*FIRST_ATTEMPT_STATUSES)
    )
    failed_count = count_if(~col("is_collected"))
    measures = {
        "charges": count("*"),
        "failed_charges": failed_count,
        "charged_eur": money_sum("amount_eur"),
    }
    return InferredCalendars(
        payments, ["subscription_id"], "payment_date"
    ).regular_series(measures)


def daily_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the daily series of sign-ups, shop revenue and capsule demand, with a seven-day moving average."""
    return Insights(spark, data_dir, settings, keep=TIME_SERIES_MODELS).daily_series


def stl_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly demand per outlet and flavour into trend, seasonal and residual components."""
    monthly_demand = demand.outlet_demand(Warehouse(spark, data_dir).sold_lines)
    return decomposition.stl(
        monthly_demand, ["outlet", "flavor"], "month_start", period=12
    ).drop("adjusted")


def mstl_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Extract weekly and annual seasonality from each daily series, and seasonally adjust for both."""
    weekly_period, annual_period = series.FREQUENCIES["day"].periods
    components = decomposition.mstl(
        daily_series(spark, data_dir, settings),
        ["series_name"],
        "series_date",
        (weekly_period, annual_period),
    )
    return components.withColumnsRenamed(
        {f"seasonal_{weekly_period}": "weekly", f"seasonal_{annual_period}": "annual"}
    )


def hourly_decomposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Decompose each channel's hourly touchpoints into trend and daily and annual seasonality.

    Returns both a robust and a non-robust fit. Seasonal periods come from each series' inferred calendar. Every
    series must have no gaps and cover at least two full cycles of each period.
    """
    touchpoints = Warehouse(spark, data_dir).touches()
    measures = {"observed": count("*")}
    hourly_counts = stored(
        series.regular_series(
            touchpoints,
            "touchpoint_at",
            measures,
            ["hour"],
            ["channel"],
            settings.history,
        )
    )
    calendars = checkpoint_df(
        InferredCalendars(hourly_counts, ["channel"], "bucket_at").summary()
    )
    is_valid = (col("missing_points") == 0) & (
        col("point_count") >= 2 * array_max("periods")
    )
    require_empty(
        calendars.where(~is_true(is_valid)),
        "A series has gaps or fewer than two cycles of a season",
    )
    fit_mstl = partial(
        decomposition.mstl, hourly_counts, ["channel"], "bucket_at", calendars
    )
    components = union_all(
        fit_mstl(robust=robust).withColumn("is_robust", lit(robust))
        for robust in (True, False)
    )
    daily_col, annual_col = (
        f"seasonal_{period}" for period in series.FREQUENCIES["hour"].periods
    )
    component_cols = [
        "observed",
        "trend",
        *alias_columns(daily=daily_col, annual=annual_col),
        "residual",
        "adjusted",
    ]
    return components.select("channel", "bucket_at", "is_robust", *component_cols)


def weekday_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile sign-ups, shop revenue and demand by weekday, both raw and net of trend and annual seasonality."""
    components = mstl_decomposition(spark, data_dir, settings)
    return decomposition.weekday_profile(
        components, ["series_name"], "series_date", "weekly"
    )


def component_strength(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure trend and seasonal strength for subscribers, each revenue channel and each flavour's demand."""
    insights = Insights(spark, data_dir, settings, keep=TIME_SERIES_MODELS)
    strengths = decomposition.component_strength(
        _decompose_monthly_demand(insights), SERIES_KEYS
    )
    # These series always get an output row, even if they have no monthly data.
    total_keys = labels(
        spark,
        [
            {"metric": metric, "segment": "total"}
            for metric in ("subscribers", "demand")
        ],
    )
    expected_keys = (
        _build_flavor_series(insights).select(*SERIES_KEYS).union(total_keys).distinct()
    )
    return (
        expected_keys.join(strengths, SERIES_KEYS, "full")
        .fillna(0, "points")
        .withColumnRenamed("points", "month_count")
    )


def seasonal_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each calendar month's typical seasonal effect on subscribers, revenue channels and demand."""
    insights = Insights(spark, data_dir, settings, keep=TIME_SERIES_MODELS)
    return decomposition.seasonal_profile(
        _decompose_monthly_demand(insights), SERIES_KEYS
    )


def seasonal_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each flavour's demand index per calendar month, with its peak, trough and amplitude."""
    return Insights(spark, data_dir, settings).seasonal_index


def year_round_seasonality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the mean demand index of year-round flavours, with its peak, trough and amplitude."""
    year_round = seasonal_index(spark, data_dir, settings).where(
        ~col("flavor").startswith(settings.seasonal_prefix)
    )
    profile = year_round.groupBy("month_of_year").agg(
        avg("demand_index").alias("demand_index")
    )
    return series.with_peak_and_trough(profile, (), "demand_index")


def growth_and_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return year-on-year growth, revenue share by channel and demand share by flavour."""
    return Insights(spark, data_dir, settings, keep=TIME_SERIES_MODELS).growth_and_mix


def _get_activity_timestamps(warehouse: Warehouse) -> DataFrame:
    """Return the timestamps of subscription charges, store sales and campaign touchpoints.

    Deduplication is unnecessary because duplicate rows add no new timestamps.
    """
    charges = warehouse.raw("payments").where(
        col("status").isin(*FIRST_ATTEMPT_STATUSES)
    )
    hourly = series.FREQUENCIES["hour"]
    touchpoint_hour = hourly.label(hourly.bucket(col("touchpoint_at")))
    sources = {
        "billing": (charges, "subscription_id", start_of_day(col("payment_date"))),
        "store": (
            warehouse.raw("shop_orders"),
            "store_id",
            start_of_day(col("order_date")),
        ),
        "campaign": (
            warehouse.raw("marketing_touchpoints"),
            "campaign_id",
            touchpoint_hour,
        ),
    }
    return union_all(
        df.where(isnotnull(key)).select(
            *alias_columns(source=lit(source), series_id=key, at=timestamp)
        )
        for source, (df, key, timestamp) in sources.items()
    )


def _build_flavor_series(insights: Insights) -> DataFrame:
    return to_metric_series(
        insights.demand_analysis, "flavor_demand", "units", segment="flavor"
    )


def _decompose_monthly_demand(insights: Insights) -> DataFrame:
    subscribers, revenue, total_demand = insights.together(
        "subscriber_series", "revenue_analysis", "demand_total"
    )
    monthly_series = [
        to_metric_series(subscribers, "subscribers", "active_net"),
        to_metric_series(revenue, "revenue", "revenue_eur", segment="revenue_channel"),
        to_metric_series(revenue, "revenue", "month_total_eur").distinct(),
        to_metric_series(total_demand, "demand", "units"),
        series.trim_to_positive_span(
            _build_flavor_series(insights), SERIES_KEYS, "month_start", "observed"
        ),
    ]
    return decomposition.stl(
        union_all(monthly_series), SERIES_KEYS, "month_start", period=12
    )
