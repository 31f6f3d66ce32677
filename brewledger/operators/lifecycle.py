"""Subscription lifecycle metrics: pauses, plan changes and cancellations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    month,
    percentile,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from brewledger.functions.columns import map_literals, alias_columns, global_window
from brewledger.functions.money import exact, money_mean, money_sum
from brewledger.functions.numeric import pct
from brewledger.operators.billing import PLAN_MONTHS
from brewledger.operators.series import pct_of_group_total


def population_summary(lifetimes: DataFrame) -> DataFrame:
    """Summarise counts, cancellations and mean observed days for gifted, discounted and plain subscriptions."""
    population = (
        when(col("gifted"), "gifted")
        .when(col("had_welcome_discount"), "discounted")
        .otherwise("plain")
    )
    summary = lifetimes.groupBy(population.alias("population")).agg(
        *alias_columns(
            subscription_count=count("*"),
            cancelled=count_if(col("status") == "cancelled"),
            censored=count_if("is_right_censored"),
            mean_observed_days=avg("observed_days"),
        )
    )
    return summary.withColumn(
        "share_pct", pct_of_group_total("subscription_count", by=())
    )


def cancel_reason_mix(subscriptions: DataFrame) -> DataFrame:
    """Count cancellations per stated reason, split into expired gifts and paid subscriptions."""
    cancelled = subscriptions.filter(
        (col("status") == "cancelled") & isnotnull("cancel_reason")
    )
    total, gifted = count("*"), count_if("gifted")
    return cancelled.groupBy("cancel_reason").agg(
        *alias_columns(
            cancelled=total,
            gifted_count=gifted,
            paid_count=total - gifted,
            gifted_pct=pct(gifted, total),
        )
    )


def pause_rates(panel: DataFrame) -> DataFrame:
    """Compute pause rates and paused MRR by calendar month (all rows), and by age and overall (excluding gifts)."""
    is_paid = ~col("gifted")
    buckets = {
        "calendar_month": month("month_start"),
        "age": when(is_paid & col("is_active_eom"), col("age")),
        "overall": when(is_paid, 0),
    }
    paused_id = when(col("is_paused"), col("subscription_id")).alias("paused_id")
    sums = {
        "rows": count("*"),
        **{
            name: F.sum(exact(name))
            for name in ("paused_mrr_eur", "contracted_mrr_eur")
        },
    }
    pre_aggregated = panel.groupBy(paused_id, *alias_columns(**buckets)).agg(
        *alias_columns(**sums)
    )
    paused_mrr = money_sum("paused_mrr_eur")
    paused_rows = F.sum(when(isnotnull("paused_id"), col("rows")).otherwise(0))
    return (
        pre_aggregated.unpivot(
            ["paused_id", *sums], list(buckets), "breakdown", "bucket"
        )
        .filter(isnotnull("bucket"))
        .groupBy("breakdown", "bucket")
        .agg(
            *alias_columns(
                month_rows=F.sum("rows"),
                paused_rows=paused_rows,
                paused_subscriptions=count_distinct("paused_id"),
                paused_pct=pct(paused_rows, F.sum("rows")),
                paused_mrr_eur=paused_mrr,
                paused_mrr_pct=pct(
                    paused_mrr, paused_mrr + money_sum("contracted_mrr_eur")
                ),
            )
        )
    )


def plan_transitions(panel: DataFrame) -> DataFrame:
    """Count upgrades and downgrades between plans, with mean MRR and plan length before and after."""
    subscription_window = Window.partitionBy("subscription_id").orderBy("month_start")
    lagged = panel.select(
        "subscription_id",
        *alias_columns(
            from_plan=lag("plan_at_month").over(subscription_window),
            to_plan="plan_at_month",
            before=lag("contracted_mrr_eur").over(subscription_window),
            after="contracted_mrr_eur",
            upgrade="is_upgrade_month",
            downgrade="is_downgrade_month",
        ),
    )
    transitions = lagged.unpivot(
        ["subscription_id", "from_plan", "to_plan", "before", "after"],
        None,
        "direction",
        "moved",
    )
    is_billed = least("before", "after") > 0
    return (
        transitions.filter("moved")
        .dropna(subset=["from_plan", "to_plan"])
        .groupBy("direction", "from_plan", "to_plan")
        .agg(
            *alias_columns(
                moves=count("*"),
                subscription_count=count_distinct("subscription_id"),
                mrr_before_eur=money_mean(when(is_billed, col("before"))),
                mrr_after_eur=money_mean(when(is_billed, col("after"))),
                from_months=map_literals("from_plan", PLAN_MONTHS),
                to_months=map_literals("to_plan", PLAN_MONTHS),
            )
        )
    )


def post_event_hazard(
    state: DataFrame,
    flag_col: str = "is_downgrade_month",
    event_label: str = "after_downgrade",
    control_label: str = "never_downgraded",
) -> DataFrame:
    """Compare cancellations per month at risk after a subscription's first flagged month with a never-flagged control.

    The control group only counts beyond the median event age, since newer subscriptions churn more anyway. Ages are
    consecutive, so event age, last age and churn flag fully describe a lifetime, and identical lifetimes are grouped.
    """
    lifetimes = state.groupBy("subscription_id").agg(
        *alias_columns(
            event_age=F.min(when(col(flag_col), col("age"))),
            last_age=F.max("age"),
            ended=F.max("is_churn_month"),
        )
    )
    median_age = floor(
        percentile("event_age", 0.5, col("count")).over(global_window())
    ).cast("int")
    lifetime_counts = (
        lifetimes.groupBy("event_age", "last_age", "ended")
        .count()
        .withColumn("median_age", median_age)
    )

    def build_hazard_struct(label: str, start_age: Column) -> Column:
        exposure = col("last_age") - start_age
        months_at_risk = zeroifnull(F.sum(when(exposure > 0, exposure * col("count"))))
        churned = zeroifnull(F.sum(when((exposure > 0) & col("ended"), col("count"))))
        return struct(
            *alias_columns(
                population=lit(label),
                median_age=F.max("median_age"),
                months_at_risk=months_at_risk,
                churned=churned,
                hazard=try_divide(churned, months_at_risk),
            )
        )

    populations = array(
        build_hazard_struct(event_label, start_age=col("event_age")),
        build_hazard_struct(
            control_label, start_age=when(isnull("event_age"), col("median_age"))
        ),
    )
    return lifetime_counts.agg(populations.alias("populations")).select(
        inline("populations")
    )


def plan_mix_by_age(panel: DataFrame) -> DataFrame:
    """Compute each plan's share of the active subscriptions at each age."""
    mix = (
        panel.filter(col("is_active_eom") & isnotnull("plan_at_month"))
        .groupBy("age", "plan_at_month")
        .agg(
            *alias_columns(
                subscription_count=count("*"),
                mean_mrr_eur=money_mean("contracted_mrr_eur"),
            )
        )
    )
    share = pct_of_group_total("subscription_count", ["age"])
    return mix.select(
        "age",
        "plan_at_month",
        "subscription_count",
        share.alias("share_pct"),
        "mean_mrr_eur",
    )
