"""Capsule demand queries: the daily demand grid, relaunch effects and stockouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from brewledger.operators import demand, relaunch, stocking, stockouts, top_ups
from brewledger.operators.frames import union_all
from brewledger.operators.quality import require_empty
from brewledger.plans.insights import Insights
from brewledger.plans.outputs import publish_side_output
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.scratch import checkpoint_df, stored_compactly


def demand_grid(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the dense day-by-flavour grid of shop and subscription demand."""
    return Insights(spark, data_dir, settings).demand_grid


def catalog_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each flavour: days in the catalogue, zero-sales days, shop share of demand, and overdispersion."""
    return demand.catalog_coverage(
        demand_grid(spark, data_dir, settings), settings.steady_demand_since
    )


def relaunch_price_change(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each relaunched capsule's prices with its predecessor's, and publish the monthly sales transition."""
    warehouse = Warehouse(spark, data_dir)
    sales = checkpoint_df(
        relaunch.monthly_sku_sales(warehouse.sold_lines, warehouse.shipped_lines)
    )
    publish_side_output(
        relaunch.relaunch_handover(sales, warehouse.lineage),
        output_dir,
        "relaunch_handover",
    )
    return relaunch.relaunch_price_change(sales, warehouse.lineage)


def diff_in_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each relaunch's effect on demand by difference-in-differences, using unchanged flavours as controls."""
    return relaunch.diff_in_diff(_relaunch_days(Insights(spark, data_dir, settings)))


def block_bootstrap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate a confidence interval for each relaunch effect by resampling whole weeks."""
    return relaunch.block_bootstrap(_relaunch_days(Insights(spark, data_dir, settings)))


def placebo_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each relaunch effect with the same estimate on placebo dates, when no relaunch took place."""
    return relaunch.placebo_test(
        _relaunch_days(Insights(spark, data_dir, settings)), settings.placebo_dates
    )


def zero_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find and rank runs of consecutive days on which a listed flavour had no shop sales."""
    return stockouts.zero_runs(Insights(spark, data_dir, settings).shop_grid)


def detect_stockouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Distinguish stockouts from normal low demand, using expected sales derived from the other flavours' traffic."""
    return Insights(spark, data_dir, settings).detect_stockouts


def store_stockouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect stockouts per store to find shortages that are masked in company-wide sales."""
    insights = Insights(spark, data_dir, settings)
    group_cols = ["store_id"]
    date_spine = demand.store_flavor_days(
        insights.flavor_days, insights.stores, settings.history
    )
    store_grid = demand.demand_grid(
        date_spine, demand.shop_demand(insights.sold_lines, group_cols), by=group_cols
    )
    return stockouts.detect_stockouts(store_grid, group_cols).drop("unit_share")


def impute_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Replace zero sales during stockouts with the expected daily demand."""
    grid = Insights(spark, data_dir, settings).shop_grid
    return stockouts.impute_demand(grid, stockouts.detect_stockouts(grid)).select(
        "flavor",
        "demand_date",
        "shop_units",
        "corrected_units",
        "stockout_start",
        "near_stockout",
    )


def lost_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    truth: DataFrame | None = None,
) -> DataFrame:
    """Estimate lost revenue per stockout, after reconciling the total with the value of the imputed units.

    If ground truth is provided (`flavor`, `start_date`, `lines_real`), also report the error of each size estimate.
    """
    insights = Insights(spark, data_dir, settings)
    lost_and_imputed = union_all(
        [insights.lost_sales, stockouts.imputed_value(insights.imputed_demand)]
    )
    discrepancy = lost_and_imputed.agg(
        (zeroifnull(F.sum("lost_eur")) - zeroifnull(F.sum("imputed_eur"))).alias(
            "gap_eur"
        )
    )
    require_empty(
        discrepancy.filter(F.abs("gap_eur") > 0.01),
        "Stockouts do not add up to the value of the imputed units",
    )
    losses = insights.lost_sales
    return (
        losses
        if truth is None
        else stockouts.with_ground_truth(losses, insights.detect_stockouts, truth)
    )


def stockout_months(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the months in which stockouts censored a material share of total demand."""
    return demand.stockout_months(Insights(spark, data_dir, settings).demand_analysis)


def safety_stock_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest stocking each flavour for peak versus mean monthly demand: shortages, service level and excess stock."""
    insights = Insights(spark, data_dir, settings)
    return stocking.backtest_stock(insights.imputed_demand, insights.demand_analysis)


def _relaunch_days(insights: Insights) -> DataFrame:
    return relaunch.relaunch_days(
        insights.demand_grid, insights.lineage, insights.settings.seasonal_prefix
    )


def top_up_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile subscribers' shop orders by day of the delivery cycle, to see whether they run out between deliveries."""
    warehouse = Warehouse(spark, data_dir, settings, keep=["identity"])
    deliveries = stored_compactly(top_ups.delivery_days(warehouse.shipment_facts))
    return top_ups.top_up_profile(warehouse.owned_baskets, deliveries)
