"""Marketing spend, conversion attribution and customer acquisition cost (CAC) by channel."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from brewledger.functions.columns import alias_columns, global_window
from brewledger.functions.dates import Period, month_of
from brewledger.functions.money import money_mean, money_sum
from brewledger.functions.numeric import change_pct, pct
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.journeys import is_orphan
from brewledger.operators.series import pct_of_group_total

HEURISTIC_MODELS = ("first_touch", "last_touch", "linear")
MARKOV_MODEL = "markov"
INFLUENCER_CHANNEL = "influencer_code"
REACH_PERIODS = ("month", "quarter", "year")


def touch_summary(touches: DataFrame) -> DataFrame:
    """Aggregate touches, cost and distinct customers by channel and, separately, by attribution status."""
    id_cols = ["customer_key", "cost_eur", "weighted_cost_eur"]
    renamed = touches.withColumnRenamed("attribution_status", "status")
    return (
        renamed.unpivot(id_cols, ["channel", "status"], "breakdown", "segment")
        .groupBy("breakdown", "segment")
        .agg(
            *alias_columns(
                touches=count("*"),
                orphan_touches=count_if(is_orphan()),
                people=count_distinct("customer_key"),
                cost_eur=money_sum("cost_eur"),
                weighted_cost_eur=money_sum("weighted_cost_eur"),
                mean_cost_eur=money_mean("cost_eur"),
            )
        )
    )


def daily_spend(touches: DataFrame) -> DataFrame:
    """Aggregate touches and spend by day and channel, before and after splitting the cost of shared codes."""
    return touches.groupBy("touchpoint_date", "channel").agg(
        *alias_columns(
            touches=count("*"),
            orphan_touches=count_if(is_orphan()),
            shared_touches=count_if(col("creators_claiming") > 1),
            cost_eur=money_sum("cost_eur"),
            weighted_cost_eur=money_sum("weighted_cost_eur"),
        )
    )


def approx_channel_reach(touches: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate distinct customers per channel by month, quarter and year, to within about 1%.

    Touches are scanned once to build monthly HyperLogLog sketches, which are merged for the longer periods.
    """
    monthly_sketches = (
        touches.filter(~is_orphan())
        .groupBy("channel", month_of("touchpoint_date").alias("month"))
        .agg(
            *alias_columns(
                touches=count("*"),
                sketch=hll_sketch_agg(xxhash64("customer_key"), lg_config_k),
            )
        )
    )
    period_sketches = monthly_sketches.withColumns(
        {unit: trunc("month", unit) for unit in REACH_PERIODS}
    ).unpivot(
        ["channel", "touches", "sketch"],
        list(REACH_PERIODS),
        "period_kind",
        "period_start",
    )
    approx_reach = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("touches"))
    return period_sketches.groupBy("channel", "period_kind", "period_start").agg(
        *alias_columns(touches=F.sum("touches"), people=approx_reach)
    )


def apparent_cac(
    touches: DataFrame, subscribers: DataFrame, baseline: Period, cutoff: date
) -> DataFrame:
    """Compute monthly CAC as spend divided by first-time subscribers.

    Recent months are right-censored and understate CAC, because touches of future subscribers are not recorded yet.
    """
    spend = touches.groupBy(month_of("touchpoint_date").alias("month_start")).agg(
        *alias_columns(touches=count("*"), cost_eur=money_sum("cost_eur"))
    )
    signups = subscribers.groupBy(
        month_of("first_subscription_date").alias("month_start")
    ).agg(count("*").alias("signups"))
    cac = col("cost_eur") / col("signups")
    baseline_cac = avg(when(baseline.contains("month_start"), cac)).over(
        global_window()
    )
    return spend.join(signups, "month_start").withColumns(
        {
            "apparent_cac_eur": cac,
            "baseline_cac_eur": baseline_cac,
            "vs_baseline_pct": change_pct(cac, baseline_cac),
            "is_censored": col("month_start") > cutoff,
        }
    )


def claim_totals(touches: DataFrame) -> DataFrame:
    """Aggregate touches and cost by influencer code and creator. Touches without a code form a row with null keys."""
    is_shared = col("creators_claiming") > 1
    cost = col("cost_eur")
    return touches.groupBy("influencer_code", "influencer_creator").agg(
        *alias_columns(
            touches=count("*"),
            shared_touches=count_if(is_shared),
            cost_eur=money_sum(cost),
            weighted_cost_eur=money_sum("weighted_cost_eur"),
            excess_eur=money_sum(when(is_shared, cost - col("weighted_cost_eur"))),
            in_channel_eur=money_sum(when(col("channel") == INFLUENCER_CHANNEL, cost)),
        )
    )


def shared_code_inflation(claims: DataFrame) -> DataFrame:
    """Return the double-counted cost per code and creator, in euros and as a percentage of influencer channel cost."""
    channel_total = claims.agg(money_sum("in_channel_eur").alias("channel_eur"))
    creator_count = count("*").over(Window.partitionBy("influencer_code"))
    return (
        cross_join_summary(claims.filter(isnotnull("influencer_code")), channel_total)
        .withColumns(
            {
                "excess_pct": pct("excess_eur", "channel_eur"),
                "code_creators": creator_count,
            }
        )
        .drop("in_channel_eur", "channel_eur")
    )


def tracking_loss(
    touches: DataFrame, outage: Period, control_channels: Sequence[str]
) -> DataFrame:
    """Compute monthly resolution rates per channel and compare their drop during an outage with control channels."""
    in_outage = outage.contains("touchpoint_date")
    is_resolved = col("resolved_to_conversion")
    monthly = touches.groupBy(
        "channel", month_of("touchpoint_date").alias("month_start")
    ).agg(
        *alias_columns(
            touches=count("*"),
            resolved_pct=pct(count_if(is_resolved), count("*")),
            inside=count_if(in_outage),
            inside_resolved=count_if(in_outage & is_resolved),
            outside=count_if(~in_outage),
            outside_resolved=count_if(~in_outage & is_resolved),
        )
    )

    def resolution_rates(condition: Column, window: WindowSpec) -> list[Column]:
        def window_sum(count_col: str) -> Column:
            return F.sum(when(condition, col(count_col))).over(window)

        return [
            pct(window_sum(f"{prefix}_resolved"), window_sum(prefix))
            for prefix in ("inside", "outside")
        ]

    inside_pct, outside_pct = resolution_rates(lit(True), Window.partitionBy("channel"))
    return monthly.select(
        "channel",
        "month_start",
        "touches",
        "resolved_pct",
        *alias_columns(
            inside_pct=inside_pct,
            outside_pct=outside_pct,
            change_pct=change_pct(inside_pct, outside_pct),
            control_change_pct=change_pct(
                *resolution_rates(
                    col("channel").isin(*control_channels), global_window()
                )
            ),
        ),
    )


def channel_totals(touches: DataFrame) -> DataFrame:
    """Aggregate the censored window by channel: touches, attributable and orphan cost, and raw heuristic credit.

    Credit depends on a touch's position in the full journey. A customer with touches after subscribing therefore
    contributes no last-touch credit, and a total linear credit below 1.
    """
    on_path = col("touch_role") == "journey"
    on_converting_path = on_path & col("is_converter")
    cost = col("weighted_cost_eur")
    return touches.groupBy("channel").agg(
        *alias_columns(
            touches=count("*"),
            orphan_touches=count_if(is_orphan()),
            attributable_cost_eur=money_sum(when(~is_orphan(), cost)),
            orphan_cost_eur=money_sum(when(is_orphan(), cost)),
            total_cost_eur=money_sum(cost),
            is_paid=money_sum(cost) > 0,
            is_on_a_path=bool_or(on_path),
            first_touch=count_if(on_converting_path & col("is_first_touch")),
            last_touch=count_if(on_converting_path & col("is_last_touch")),
            linear=money_sum(when(on_converting_path, col("linear_credit"))),
        )
    )


def heuristic_credit(totals: DataFrame) -> DataFrame:
    """Compute each channel's share of conversions under first-touch, last-touch and linear attribution."""
    credit = totals.filter("is_on_a_path").unpivot(
        "channel", list(HEURISTIC_MODELS), "model", "raw_credit"
    )
    return credit.withColumn("credit_pct", pct_of_group_total("raw_credit", ["model"]))


def cac_by_channel(
    credit: DataFrame, totals: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute CAC per channel and model, both excluding orphan spend and including it (loaded CAC).

    CAC is null rather than 0 for unpaid channels. `outcomes` must be a single row with `converter_count`.
    """
    conversions = col("credit_pct") / 100 * col("converter_count")
    channel_window = Window.partitionBy("channel")
    is_paid = col("is_paid")
    return cross_join_summary(credit.join(totals, "channel"), outcomes).select(
        "channel",
        "model",
        "credit_pct",
        conversions.alias("conversions"),
        "attributable_cost_eur",
        "orphan_cost_eur",
        "is_paid",
        *alias_columns(
            cac_eur=when(is_paid, try_divide("attributable_cost_eur", conversions)),
            cac_loaded_eur=when(is_paid, try_divide("total_cost_eur", conversions)),
            credit_spread_pp=F.max("credit_pct").over(channel_window)
            - F.min("credit_pct").over(channel_window),
        ),
    )


def credit_by_model(attribution: DataFrame) -> DataFrame:
    """Pivot each channel's credit to one column per model, with the spread between models in percentage points."""
    pivoted = attribution.groupBy("channel", "credit_spread_pp").pivot(
        "model", [*HEURISTIC_MODELS, MARKOV_MODEL]
    )
    return pivoted.max("credit_pct").withColumn(
        "first_last_gap_pp", F.abs(col("first_touch") - col("last_touch"))
    )


def markov_cac(attribution: DataFrame) -> DataFrame:
    """Return conversions and CAC per channel under the Markov model, which is the one used for decision-making."""
    markov_attribution = attribution.filter(col("model") == MARKOV_MODEL)
    return markov_attribution.select(
        "channel", "conversions", "cac_eur", "cac_loaded_eur"
    )


def attribution_gap(totals: DataFrame, attribution: DataFrame) -> DataFrame:
    """Return each channel's orphan touches and spend (no known customer), and the resulting increase in CAC."""
    return totals.join(markov_cac(attribution), "channel", "left").select(
        "channel",
        "touches",
        "orphan_touches",
        pct("orphan_touches", "touches").alias("orphan_pct"),
        "attributable_cost_eur",
        "orphan_cost_eur",
        "total_cost_eur",
        "is_paid",
        "cac_eur",
        "cac_loaded_eur",
        change_pct("cac_loaded_eur", "cac_eur").alias("cac_uplift_pct"),
    )
