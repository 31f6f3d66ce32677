"""Price and demand effects of relaunching a flavour under a new SKU."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    expm1,
    floor,
    get,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    log,
    make_dt_interval,
    percentile,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from brewledger.functions.columns import ColumnOrName, alias_columns
from brewledger.functions.dates import Period
from brewledger.functions.money import money_sum
from brewledger.functions.numeric import change_pct
from brewledger.operators.frames import repartition_across_cores, union_all
from brewledger.operators.lineage import is_capsule

WINDOW_DAYS = 120
Z_95 = 1.96
DID_SUM_COLUMNS = ("treated_pre", "treated_post", "control_pre", "control_post")


def monthly_sku_sales(sold_lines: DataFrame, shipped_lines: DataFrame) -> DataFrame:
    """Aggregate total units, shop units and shop revenue per SKU and month."""
    sales = [
        sold_lines.select(
            "product_sku",
            "quantity",
            *alias_columns(month_start="order_month", shop_eur="line_amount_eur"),
        ),
        shipped_lines.select(
            "quantity",
            *alias_columns(product_sku="capsule_sku", month_start="ship_month"),
        ),
    ]
    shop_units = F.sum(when(isnotnull("shop_eur"), col("quantity")))
    return (
        union_all(sales)
        .groupBy("product_sku", "month_start")
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                shop_units=shop_units,
                shop_eur=money_sum("shop_eur"),
            )
        )
    )


def relaunch_handover(sku_sales: DataFrame, lineage: DataFrame) -> DataFrame:
    """Return monthly units for every SKU of a relaunched flavour, showing the transition between versions."""
    versions = lineage.filter(is_capsule()).join(
        _switch_dates(lineage), "flavor", "left_semi"
    )
    return sku_sales.join(versions, "product_sku").select(
        "flavor", "product_sku", "version_number", "month_start", "units"
    )


def relaunch_price_change(sku_sales: DataFrame, lineage: DataFrame) -> DataFrame:
    """Compare each relaunched capsule's list price, realised price and units with those of its previous version."""
    totals = sku_sales.groupBy("product_sku").agg(
        *alias_columns(
            units=F.sum("units"),
            realized_eur=try_divide(money_sum("shop_eur"), F.sum("shop_units")),
        )
    )
    version_window = Window.partitionBy("canonical_sku").orderBy("version_number")
    previous = lag(
        struct("product_sku", "list_price_eur", "realized_eur", "units")
    ).over(version_window)
    versions = (
        lineage.join(totals, "product_sku", "left")
        .fillna(0, "units")
        .withColumn("old", previous)
    )
    return versions.filter(is_capsule() & col("is_relaunch_version")).select(
        "product_sku",
        col("old.product_sku").alias("previous_sku"),
        "flavor",
        "version_number",
        *alias_columns(
            switch_date="launch_date",
            old_list_eur="old.list_price_eur",
            new_list_eur="list_price_eur",
            old_realized_eur="old.realized_eur",
            new_realized_eur="realized_eur",
            old_units="old.units",
            new_units="units",
            list_change_pct=change_pct("list_price_eur", "old.list_price_eur"),
            realized_change_pct=change_pct("realized_eur", "old.realized_eur"),
        ),
    )


def relaunch_days(
    demand_grid: DataFrame, lineage: DataFrame, seasonal_prefix: str
) -> DataFrame:
    """Return each relaunched flavour's `switch_date`, daily demand (`treated`) and pooled daily `control` demand.

    The control group is the non-seasonal flavours that were never relaunched.
    """
    units = col("shop_units") + col("shipped_units")
    is_control = isnull("switch_date") & ~col("flavor").startswith(seasonal_prefix)
    control = F.sum(when(is_control, units).otherwise(0)).over(
        Window.partitionBy("demand_date")
    )
    return (
        demand_grid.join(_switch_dates(lineage), "flavor", "left")
        .select(
            "flavor",
            "switch_date",
            "demand_date",
            *alias_columns(treated=units, control=control),
        )
        .filter(isnotnull("switch_date"))
    )


def diff_in_diff(daily_demand: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Estimate each relaunch's demand effect by difference-in-differences, with a Poisson 95% confidence interval."""
    effect = col("log_effect")
    std_error = when(
        effect.isNotNull(),
        sqrt(sum(try_divide(lit(1), name) for name in DID_SUM_COLUMNS)),
    )
    return _estimate_at(daily_demand, "switch_date", window_days).withColumns(
        {
            "std_error": std_error,
            "effect_pct": _log_effect_to_pct(effect),
            "low_pct": _log_effect_to_pct(effect - Z_95 * std_error),
            "high_pct": _log_effect_to_pct(effect + Z_95 * std_error),
        }
    )


def placebo_test(
    daily_demand: DataFrame,
    period: Period,
    step_days: int = 14,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Compute how often placebo dates, at least `window_days` from the switch, give an effect as large as the real one."""
    candidates = sequence(
        lit(period.start), lit(period.end), make_dt_interval(lit(step_days))
    )
    placebo_dates = F.filter(
        candidates, lambda day: F.abs(datediff(day, "switch_date")) >= window_days
    )
    trials = daily_demand.withColumn(
        "tried_date", explode(array_append(placebo_dates, col("switch_date")))
    )
    is_switch_date = col("tried_date") == col("switch_date")
    effect = col("log_effect")
    estimates = _estimate_at(trials, "tried_date", window_days).select(
        "flavor",
        *alias_columns(
            log_effect=F.max(when(is_switch_date, effect)).over(
                Window.partitionBy("flavor")
            ),
            placebo=when(~is_switch_date, effect),
        ),
    )
    return estimates.groupBy("flavor", "log_effect").agg(
        *alias_columns(
            placebo_count=count("placebo"),
            p_value=avg((F.abs("placebo") >= F.abs(effect)).cast("int")),
            placebo_sd_pct=stddev_pop(_log_effect_to_pct("placebo")),
        )
    )


def block_bootstrap(
    daily_demand: DataFrame,
    window_days: int = WINDOW_DAYS,
    block_days: int = 7,
    draws: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each relaunch effect, resampling whole weeks to allow for overdispersion.

    Blocks are sampled by hashing the seed, flavour, period, draw and slot, so results do not depend on partitioning.
    """
    offset = datediff("demand_date", "switch_date")
    period_window = Window.partitionBy("flavor", "is_post").orderBy("demand_date")
    block_pools = (
        daily_demand.filter(offset.between(-window_days, window_days - 1))
        .withColumn("is_post", offset >= 0)
        .withColumn("block", floor((row_number().over(period_window) - 1) / block_days))
        .groupBy("flavor", "is_post", "block")
        .agg(
            *alias_columns(
                days=count("*"), treated=F.sum("treated"), control=F.sum("control")
            )
        )
        .filter(col("days") == block_days)
        .groupBy("flavor", "is_post")
        .agg(
            sort_array(collect_list(struct("block", "treated", "control"))).alias(
                "blocks"
            )
        )
    )
    block_index = pmod(
        xxhash64(lit(seed), "flavor", "is_post", "draw", "slot"), size("blocks")
    ).cast("int")
    resampled = (
        repartition_across_cores(block_pools)
        .withColumn("draw", explode(sequence(lit(1), lit(draws))))
        .withColumn("slot", explode("blocks.block"))
        .select("flavor", "is_post", "draw", get("blocks", block_index).alias("picked"))
        .select("flavor", "is_post", "draw", "picked.treated", "picked.control")
        .groupBy("flavor", "draw")
        .agg(*_did_aggregates(before=~col("is_post"), after=col("is_post")))
    )
    intervals = resampled.groupBy("flavor").agg(
        *alias_columns(
            valid_draws=count(_log_effect()),
            log_low=percentile(_log_effect(), 0.025),
            log_high=percentile(_log_effect(), 0.975),
        )
    )
    effects = (
        diff_in_diff(daily_demand, window_days).select("flavor", "effect_pct").dropna()
    )
    bounds = {
        "low_pct": _log_effect_to_pct("log_low"),
        "high_pct": _log_effect_to_pct("log_high"),
    }
    return (
        effects.join(intervals, "flavor", "left")
        .fillna(0, "valid_draws")
        .withColumns(bounds)
    )


def _switch_dates(lineage: DataFrame) -> DataFrame:
    relaunches = lineage.filter(is_capsule() & col("is_relaunch_version"))
    return relaunches.groupBy("flavor").agg(F.max("launch_date").alias("switch_date"))


def _estimate_at(daily_demand: DataFrame, date_col: str, window_days: int) -> DataFrame:
    offset = datediff("demand_date", date_col)
    aggregates = _did_aggregates(
        before=offset.between(-window_days, -1),
        after=offset.between(0, window_days - 1),
    )
    group_cols = [
        column
        for column in daily_demand.columns
        if column not in ("demand_date", "treated", "control")
    ]
    return (
        daily_demand.groupBy(*group_cols)
        .agg(*aggregates)
        .withColumn("log_effect", _log_effect())
    )


def _did_aggregates(before: Column, after: Column) -> list[Column]:
    return [
        F.sum(when(in_period, col(group)).otherwise(0)).alias(f"{group}_{period_name}")
        for group in ("treated", "control")
        for period_name, in_period in (("pre", before), ("post", after))
    ]


def _log_effect() -> Column:
    treated, control = (
        log(try_divide(f"{group}_post", f"{group}_pre"))
        for group in ("treated", "control")
    )
    return when(least(*DID_SUM_COLUMNS) > 0, treated - control)


def _log_effect_to_pct(log_effect: ColumnOrName) -> Column:
    return expm1(log_effect) * 100
