"""Customer acquisition cost (CAC) versus lifetime value (LTV), computed from results with one row per channel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    equal_null,
    inline,
    lit,
    log,
    min_by,
    struct,
    try_divide,
    when,
)

from brewledger.functions.columns import is_true, alias_columns, global_window
from brewledger.functions.money import money_sum
from brewledger.functions.numeric import change_pct, pct
from brewledger.operators.attribution import markov_cac
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.ranking import average_rank

TARGET_RATIO = 3
SCALE_RATIO = 30
HOLD_RATIO = 15
TARGET_PAYBACK_MONTHS = 12
GROSS_MARGINS_PCT = (10, 30, 50, 70)

# Numerator (LTV) and denominator (CAC) columns for each method.
LTV_CAC_METHODS = {
    "loaded_projected": ("ltv_projected_eur", "cac_loaded_eur"),
    "attributed_projected": ("ltv_projected_eur", "cac_eur"),
    "loaded_observed_mature": ("ltv_mature_eur", "cac_loaded_eur"),
    "attributed_observed_mature": ("ltv_mature_eur", "cac_eur"),
}
PRIMARY_METHOD = "loaded_projected"


def cac_ltv(attribution: DataFrame, lifetime_value: DataFrame) -> DataFrame:
    """Compare each channel's fully loaded CAC with its projected LTV and assign a verdict.

    LTV is based on revenue, not margin, so the verdict thresholds are far above the usual ratio of 3. A zero-cost
    channel keeps its LTV and volume but has a null ratio.
    """
    ltv_cols = [
        "subscription_count",
        "arpu_eur",
        "expected_months",
        "ltv_projected_eur",
        "ltv_mature_eur",
    ]
    channel_ltv = lifetime_value.withColumnRenamed("acquisition_channel", "channel")
    channels = markov_cac(attribution).join(channel_ltv, "channel", "full")
    is_paid = is_true(col("cac_loaded_eur") > 0)
    cac = when(is_paid, col("cac_loaded_eur"))
    ltv = col("ltv_projected_eur")
    ratio = try_divide(ltv, cac)
    verdict = (
        when(ratio >= SCALE_RATIO, "scale")
        .when(ratio >= HOLD_RATIO, "hold")
        .when(ratio.isNotNull(), "review_cost")
    )
    return channels.select(
        "channel",
        is_paid.alias("is_priced"),
        "conversions",
        "cac_eur",
        "cac_loaded_eur",
        *ltv_cols,
        *alias_columns(
            ratio=ratio,
            payback_months=try_divide(cac, "arpu_eur"),
            margin_eur=ltv - cac,
            breakeven_margin_pct=pct(cac * TARGET_RATIO, ltv),
            verdict=verdict,
            is_cheapest=equal_null(
                "channel", _channel_with_min(cac).over(global_window())["channel"]
            ),
            is_best=equal_null(
                "channel", _channel_with_min(-ratio).over(global_window())["channel"]
            ),
        ),
    )


def ltv_drivers(channels: DataFrame) -> DataFrame:
    """Decompose the LTV gap between the best and worst paid channels into ARPU and expected lifetime."""
    ltv = col("ltv_projected_eur")
    ltv_desc = struct(-ltv, "channel")
    ltv_asc = struct(ltv, "channel")

    def log_gap(factor: str) -> Column:
        return log(try_divide(min_by(factor, ltv_desc), min_by(factor, ltv_asc)))

    def summarize_factor(factor: str) -> Column:
        return struct(
            *alias_columns(
                driver=lit(factor),
                spread=try_divide(F.max(factor), F.min(factor)) - 1,
                best_channel=F.min(ltv_desc)["channel"],
                worst_channel=F.min(ltv_asc)["channel"],
                log_gap=log_gap(factor),
                gap_share_pct=pct(log_gap(factor), log_gap("ltv_projected_eur")),
            )
        )

    factors = array(
        *map(summarize_factor, ("arpu_eur", "expected_months", "ltv_projected_eur"))
    )
    summary = channels.filter(col("is_priced") & (ltv > 0)).agg(
        when(count("*") > 0, factors).alias("factors")
    )
    return summary.select(inline("factors"))


def scenario_table(
    channels: DataFrame, margins_pct: Sequence[int] = GROSS_MARGINS_PCT
) -> DataFrame:
    """Compute each paid channel's LTV/CAC ratio per method and assumed gross margin, and flag rank changes."""
    ratios = {
        name: try_divide(ltv_col, cac_col)
        for name, (ltv_col, cac_col) in LTV_CAC_METHODS.items()
    }
    ratios |= {
        f"margin_{margin}": ratios[PRIMARY_METHOD] * margin / 100
        for margin in margins_pct
    }
    scenarios = channels.filter("is_priced").select("channel", *alias_columns(**ratios))
    is_method = col("scenario_id").isin(*LTV_CAC_METHODS)
    ratio = col("ratio")
    ranked = scenarios.unpivot(
        "channel", list(ratios), "scenario_id", "ratio"
    ).withColumn(
        "ratio_rank",
        when(is_method, average_rank("ratio", Window.partitionBy("scenario_id"))),
    )
    window = Window.partitionBy("channel", is_method)
    rank_changes = is_true(
        F.max("ratio_rank").over(window) > F.min("ratio_rank").over(window)
    )
    return ranked.select(
        "channel",
        "scenario_id",
        when(is_method, "method").otherwise("margin").alias("scenario_group"),
        "ratio",
        "ratio_rank",
        *alias_columns(
            rank_changes=when(is_method, rank_changes),
            variation=when(
                is_method,
                try_divide(F.max(ratio).over(window), F.min(ratio).over(window)) - 1,
            ),
            is_reference=col("scenario_id") == PRIMARY_METHOD,
        ),
    )


def blended_cac(
    totals: DataFrame, outcomes: DataFrame, subscribers: DataFrame, cutoff: date
) -> DataFrame:
    """Return one row with the attributed CAC and the fully loaded CAC (total spend divided by total sign-ups)."""
    signups = subscribers.agg(
        count_if(col("first_subscription_date") <= cutoff).alias("signups")
    )
    spend = totals.agg(
        *alias_columns(
            orphan_touch_pct=pct(F.sum("orphan_touches"), F.sum("touches")),
            attributable_eur=money_sum("attributable_cost_eur"),
            total_eur=money_sum("total_cost_eur"),
        )
    )
    cac = try_divide("attributable_eur", "converter_count")
    loaded_cac = try_divide("total_eur", "signups")
    return cross_join_summary(cross_join_summary(signups, spend), outcomes).select(
        "signups",
        *alias_columns(
            attributed="converter_count",
            untraced_pct=pct(col("signups") - col("converter_count"), "signups"),
            orphan_touch_pct="orphan_touch_pct",
            cac_eur=cac,
            cac_loaded_eur=loaded_cac,
            understatement_pct=change_pct(loaded_cac, cac),
        ),
    )


def marketing_intensity(spend: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return one row with total weighted marketing cost as a percentage of total revenue."""
    cost = spend.agg(money_sum("weighted_cost_eur").alias("cost_eur"))
    totals = cross_join_summary(
        cost, revenue.agg(money_sum("revenue_eur").alias("revenue_eur"))
    )
    return totals.select(
        pct("cost_eur", "revenue_eur").alias("marketing_intensity_pct")
    )


def blended_economics(
    cac: DataFrame, channels: DataFrame, intensity: DataFrame
) -> DataFrame:
    """Return one company-wide row with blended CAC, conversion-weighted LTV and the longest payback period."""
    ltv = col("ltv_projected_eur")
    conversions = col("conversions")
    ltv_summary = channels.filter("is_priced").agg(
        *alias_columns(
            ltv_weighted_eur=try_divide(
                F.sum(ltv * conversions), F.sum(when(ltv.isNotNull(), conversions))
            ),
            slowest_payback_months=F.max("payback_months"),
            slowest_channel=_channel_with_min(-col("payback_months"))["channel"],
        )
    )
    return cross_join_summary(cross_join_summary(cac, ltv_summary), intensity).select(
        *cac.columns,
        "ltv_weighted_eur",
        try_divide("ltv_weighted_eur", "cac_loaded_eur").alias("ratio"),
        "slowest_payback_months",
        "slowest_channel",
        (col("slowest_payback_months") <= TARGET_PAYBACK_MONTHS).alias("within_target"),
        "marketing_intensity_pct",
    )


def _channel_with_min(value: Column) -> Column:
    """Aggregate to a struct with the `channel` of the lowest non-null value, breaking ties by smallest name."""
    return F.min(when(value.isNotNull(), struct(value, "channel")))
