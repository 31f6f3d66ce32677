"""Backtesting of simple stocking policies against each flavour's historical demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, when

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import month_of

# The aggregate function each policy applies to past monthly demand to set a month's opening stock.
STOCKING_POLICIES = {"mean": avg, "peak": F.max}
# Corrected demand is fractional, so a tolerance keeps floating-point error from being reported as a shortage.
TOLERANCE_UNITS = 1e-6


def backtest_stock(
    imputed_demand: DataFrame, monthly_demand: DataFrame, lookback_months: int = 12
) -> DataFrame:
    """Compute opening stock, shortage days, unmet demand and leftover stock per flavour, month and policy.

    Opening stock is derived from demand in the lookback window, with no replenishment or carry-over. A day is a
    shortage day if month-to-date demand exceeds the opening stock, so returns can end a shortage. Months without a
    full lookback window are excluded.
    """
    flavor_window = Window.partitionBy("flavor").orderBy("month_start")
    lookback_window = flavor_window.rowsBetween(-lookback_months, -1)
    stock_cols = {
        name: greatest(agg_func("units").over(lookback_window), lit(0.0))
        for name, agg_func in STOCKING_POLICIES.items()
    }
    stock_plans = (
        monthly_demand.withColumns(
            {
                **stock_cols,
                "months_known": count("*").over(lookback_window),
                "demand_units": col("units"),
            }
        )
        .filter(col("months_known") == lookback_months)
        .unpivot(
            ["flavor", "month_start", "demand_units"],
            list(STOCKING_POLICIES),
            "policy",
            "stock_units",
        )
    )
    month_to_date_window = Window.partitionBy("flavor", "month_start").orderBy(
        "demand_date"
    )
    cumulative_demand = F.sum(col("corrected_units") + col("shipped_units")).over(
        month_to_date_window
    )
    daily_demand = imputed_demand.withColumn(
        "month_start", month_of("demand_date")
    ).withColumn("drawn_units", cumulative_demand)

    demand = col("demand_units")
    stock = col("stock_units")
    is_shortage = col("drawn_units") - stock > TOLERANCE_UNITS
    unmet_demand = greatest(demand - stock, lit(0.0))
    grouped = daily_demand.join(stock_plans, ["flavor", "month_start"]).groupBy(
        "flavor", "month_start", "policy", demand, stock
    )
    return grouped.agg(
        *alias_columns(
            short_days=count_if(is_shortage).cast("int"),
            first_short_date=F.min(when(is_shortage, col("demand_date"))),
            unmet_units=unmet_demand,
            leftover_units=greatest(stock - demand, lit(0.0)),
            service_pct=when(demand > 0, 100 * (1 - unmet_demand / demand)),
        )
    )
