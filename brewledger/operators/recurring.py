"""Monthly recurring revenue (MRR) by plan, and the month-over-month MRR bridge."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    sequence,
    when,
)

from brewledger.functions.columns import alias_columns, global_window
from brewledger.functions.money import exact, money_mean, money_sum

MRR_MOVEMENTS = (
    "new_eur",
    "churned_eur",
    "paused_eur",
    "resumed_eur",
    "expansion_eur",
    "contraction_eur",
)


def mrr_by_plan(panel: DataFrame) -> DataFrame:
    """Compute mean contracted MRR per plan over active months. Gifts are included, and paused months count as zero."""
    active = panel.filter(col("is_active_eom") & isnotnull("plan_at_month"))
    return active.groupBy("plan_at_month").agg(
        *alias_columns(
            month_rows=count("*"),
            subscription_count=count_distinct("subscription_id"),
            mean_mrr_eur=money_mean("contracted_mrr_eur"),
        )
    )


def mrr_bridge(panel: DataFrame) -> DataFrame:
    """Compute each month's opening MRR, the six `MRR_MOVEMENTS`, and the resulting closing MRR.

    A subscription's entire change is assigned to the first matching movement, so a downgrade to a shorter plan with a
    higher monthly price counts as expansion.
    """
    subscription_window = Window.partitionBy("subscription_id").orderBy("month_start")
    current_mrr = col("contracted_mrr_eur")
    previous_mrr = lag("contracted_mrr_eur", default=0).over(subscription_window)
    movement = (
        when(col("age") == 0, "new_eur")
        .when(col("is_churn_month"), "churned_eur")
        .when(col("is_paused"), "paused_eur")
        .when(lag("is_paused").over(subscription_window), "resumed_eur")
        .when(current_mrr > previous_mrr, "expansion_eur")
        .otherwise("contraction_eur")
    )
    changes = panel.withColumns(
        {
            "movement": movement,
            "change": when(
                current_mrr != previous_mrr, exact(current_mrr) - exact(previous_mrr)
            ),
        }
    )
    aggregates = {
        name: money_sum(when(col("movement") == name, col("change")))
        for name in MRR_MOVEMENTS
    }
    aggregates["closing_mrr_eur"] = money_sum(current_mrr)
    monthly_totals = changes.groupBy(col("month_start").alias("observed")).agg(
        *alias_columns(**aggregates)
    )

    fill_until = coalesce(
        add_months(lead("observed").over(global_window().orderBy("observed")), -1),
        "observed",
    )
    month_spine = explode(sequence("observed", "until", expr("INTERVAL 1 MONTH")))
    gap_filled = (
        monthly_totals.withColumn("until", fill_until)
        .withColumn("month_start", month_spine)
        .withColumns(
            {
                name: when(expr("month_start = observed"), col(name)).otherwise(0.0)
                for name in aggregates
            }
        )
    )
    opening_mrr = lag("closing_mrr_eur", default=0).over(
        global_window().orderBy("month_start")
    )
    return gap_filled.select(
        "month_start", opening_mrr.alias("opening_mrr_eur"), *aggregates
    )
