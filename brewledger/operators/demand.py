"""Capsule demand per flavour and day, continuous across relaunches.

These operators work on a dense *grid* with one row per flavour and day of the history, including days without sales.
Its size depends on the catalogue and the date range, not on the number of sales.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    to_date,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import Period, month_of
from brewledger.functions.money import money_sum
from brewledger.functions.numeric import change_pct, pct
from brewledger.operators.frames import repartition_across_cores, union_all
from brewledger.operators.lineage import is_capsule
from brewledger.operators.series import regular_series

DEMAND_GRAIN = ["flavor", "demand_date"]


def flavor_days(lineage: DataFrame, history: Period) -> DataFrame:
    """Return one row per flavour and day, with `is_alive` true if any version of the flavour was in the catalogue."""
    demand_date = col("demand_date")
    is_listed = demand_date.between(
        col("launch_date"), coalesce("discontinue_date", demand_date)
    )
    versions = lineage.filter(is_capsule() & isnotnull("flavor"))
    return (
        versions.withColumn("demand_date", history.each_day())
        .groupBy(*DEMAND_GRAIN)
        .agg(F.max(is_listed).alias("is_alive"))
    )


def store_flavor_days(
    flavor_calendar: DataFrame, stores: DataFrame, history: Period
) -> DataFrame:
    """Return one row per store, flavour and day from the store's opening date. Earlier days can never be active."""
    store_days = repartition_across_cores(stores).withColumn(
        "demand_date", history.each_day()
    )
    open_days = store_days.filter(col("demand_date") >= col("opening_date"))
    return open_days.join(flavor_calendar, "demand_date").select(
        "store_id", *DEMAND_GRAIN, "is_alive"
    )


def shop_demand(sold_lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate capsule units, revenue and line counts per flavour and day, omitting days without sales."""
    return (
        sold_lines.filter("is_capsule")
        .groupBy(*by, "flavor", col("order_date").alias("demand_date"))
        .agg(
            *alias_columns(
                shop_units=F.sum("quantity"),
                shop_eur=money_sum("line_amount_eur"),
                line_count=count("*"),
            )
        )
    )


def shipped_demand(shipped_lines: DataFrame) -> DataFrame:
    """Aggregate units and value shipped to subscriptions per flavour and day, omitting days without shipments."""
    return shipped_lines.groupBy("flavor", col("ship_date").alias("demand_date")).agg(
        *alias_columns(
            shipped_units=F.sum("quantity"), shipped_eur=money_sum("shipped_eur")
        )
    )


def demand_grid(
    date_spine: DataFrame, *sources: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Align demand sources to the date spine, filling gaps with zero. Demand outside the spine is dropped."""
    key_cols = [*by, *DEMAND_GRAIN]
    measure_cols = [
        column
        for source in sources
        for column in source.columns
        if column not in key_cols
    ]
    grid = (
        union_all([date_spine, *sources])
        .groupBy(*key_cols)
        .agg(
            F.max("is_alive").alias("is_alive"),
            *[zeroifnull(F.sum(name)).alias(name) for name in measure_cols]
        )
    )
    return grid.filter(isnotnull("is_alive"))


def catalog_coverage(grid: DataFrame, steady_since: date) -> DataFrame:
    """Summarise each flavour's days listed and sold, shop share, and variance-to-mean ratio of recent daily demand.

    A ratio well above 1 indicates overdispersion, which makes Poisson error bars too narrow.
    """
    units = col("shop_units") + col("shipped_units")
    steady_units = when(col("demand_date") >= steady_since, units)
    active_days = count_if("is_alive")
    days_with_sales = count_if(col("line_count") > 0)
    return grid.groupBy("flavor").agg(
        *alias_columns(
            days_alive=active_days,
            days_with_sales=days_with_sales,
            days_at_zero=active_days - days_with_sales,
            shop_units=F.sum("shop_units"),
            shipped_units=F.sum("shipped_units"),
            shop_share_pct=pct(F.sum("shop_units"), F.sum(units)),
            dispersion=try_divide(var_samp(steady_units), avg(steady_units)),
        )
    )


def monthly_demand(imputed_demand: DataFrame, seasonal_prefix: str) -> DataFrame:
    """Aggregate observed units, units lost to stockouts, and their sum per flavour and month."""
    observed_units = F.sum("shop_units") + F.sum("shipped_units")
    lost_units = F.sum(col("corrected_units") - col("shop_units"))
    return imputed_demand.groupBy(
        "flavor", month_of("demand_date").alias("month_start")
    ).agg(
        *alias_columns(
            is_seasonal=col("flavor").startswith(seasonal_prefix),
            shop_units=F.sum("shop_units"),
            shipped_units=F.sum("shipped_units"),
            units_observed=observed_units,
            units_lost=lost_units,
            units=observed_units + lost_units,
            has_stockout=lost_units > 0,
        )
    )


def stockout_months(monthly: DataFrame, min_correction_pct: float = 0.05) -> DataFrame:
    """Return the months in which the stockout correction raises total demand by more than `min_correction_pct`."""
    totals = monthly.groupBy("month_start").agg(
        *alias_columns(units_observed=F.sum("units_observed"), units=F.sum("units"))
    )
    corrections = totals.withColumn(
        "correction_pct", change_pct("units", "units_observed")
    )
    return corrections.filter(col("correction_pct") > min_correction_pct)


def outlet_demand(sold_lines: DataFrame, min_months: int = 24) -> DataFrame:
    """Return monthly units per outlet and flavour, from each series' first sale to its last.

    Only series with sales in at least `min_months` months are included. An outlet is a store, or `none` for orders
    without one.
    """
    series_keys = ["outlet", "flavor"]
    capsules = sold_lines.filter(col("is_capsule") & isnotnull("flavor"))
    sales = capsules.withColumn("outlet", coalesce("store_id", lit("none")))
    monthly = regular_series(
        sales, "order_month", {"observed": F.sum("quantity")}, by=series_keys
    )
    month = to_date("bucket_at")
    window = Window.partitionBy(*series_keys, "frequency")
    sale_month = when(col("observed") > 0, month)
    in_range = month.between(
        F.min(sale_month).over(window), F.max(sale_month).over(window)
    )
    eligible = monthly.withColumn(
        "is_kept", in_range & (count(sale_month).over(window) >= min_months)
    ).filter("is_kept")
    return eligible.select(*series_keys, month.alias("month_start"), "observed")
