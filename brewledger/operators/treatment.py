"""Treatment effect analysis for subscriptions. The default treatment is the welcome discount."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
)

from brewledger.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    global_window,
)
from brewledger.functions.money import money_mean
from brewledger.functions.numeric import (
    change_pct,
    chi_squared_p_value,
    divide_half_even,
    pct,
)
from brewledger.operators.frames import cross_join_summary
from brewledger.operators.retention import (
    POOLED_MIN_COHORT,
    cohort_counts,
    project_retention,
    retention_curve,
)

DISCOUNT_COLUMN = "had_welcome_discount"


def covariate_balance(
    subscriptions: DataFrame,
    covariates: Mapping[str, ColumnOrName],
    treatment: str = DISCOUNT_COLUMN,
) -> DataFrame:
    """Run Pearson's chi-squared test of independence between treatment assignment and each covariate.

    Differences between the treated and control groups can be attributed to the treatment only if assignment was
    independent. Yates's correction is applied to 2x2 contingency tables.
    """
    covariate_cols = [
        as_column(column).cast("string").alias(name)
        for name, column in covariates.items()
    ]
    covariate_window = Window.partitionBy("covariate")
    category_counts = (
        subscriptions.select(treatment, *covariate_cols)
        .unpivot(treatment, list(covariates), "covariate", "category")
        .filter(isnotnull("category"))
        .groupBy("covariate", "category")
        .agg(*alias_columns(rows=count("*"), treated=count_if(treatment)))
        .withColumn(
            "rate",
            F.sum("treated").over(covariate_window)
            / F.sum("rows").over(covariate_window),
        )
    )
    rate, row_count = col("rate"), col("rows")
    dof = (
        when((rate > 0) & (rate < 1), count("*").over(covariate_window) - 1)
        .otherwise(0)
        .cast("int")
    )
    yates_correction = when(col("dof") == 1, 0.5).otherwise(0.0)
    deviation = greatest(
        F.abs(col("treated") - row_count * rate) - yates_correction, lit(0.0)
    )
    # A category's treated and control cells deviate from their expected counts equally, so one term covers both.
    chi2 = F.sum(
        when(
            col("dof") > 0, deviation**2 / (row_count * rate * (1 - rate))
        ).otherwise(0.0)
    )
    return (
        category_counts.withColumn("dof", dof)
        .groupBy("covariate")
        .agg(
            *alias_columns(
                subscription_count=F.sum(row_count),
                category_count=count("*"),
                dof=F.max("dof"),
                chi2=chi2,
                p_value=chi_squared_p_value(chi2, F.max("dof")),
                min_treated_pct=F.min(pct("treated", row_count)),
                max_treated_pct=F.max(pct("treated", row_count)),
            )
        )
    )


def effect_by_age(
    panel: DataFrame,
    treatment: str = DISCOUNT_COLUMN,
    spike_ages: Sequence[int] = (1, 2),
) -> DataFrame:
    """Compute excess churn relative to the control group's rate, and each group's mean revenue, by subscription age.

    Hazards are cancellations divided by subscriptions still active at month end, so they can exceed 1.
    """
    groups = {"treated": col(treatment), "control": ~col(treatment)}
    active_filters = {
        name: in_group & col("is_active_eom") for name, in_group in groups.items()
    }
    counts = {
        f"{name}_active": count_if(is_active)
        for name, is_active in active_filters.items()
    } | {
        f"{name}_churned": count_if(in_group & col("is_churn_month"))
        for name, in_group in groups.items()
    }
    revenue_aggs = {
        f"{name}_{measure}": money_mean(when(is_active, col(column)))
        for measure, column in (
            ("mrr_eur", "contracted_mrr_eur"),
            ("recognized_eur", "recognized_eur"),
        )
        for name, is_active in active_filters.items()
    }
    decimal_counts = {name: col(name).cast("decimal(18, 0)") for name in counts}
    numerator = (
        decimal_counts["treated_churned"] * decimal_counts["control_active"]
        - decimal_counts["control_churned"] * decimal_counts["treated_active"]
    )
    excess_churn = when(
        col("treated_active") > 0,
        divide_half_even(numerator, decimal_counts["control_active"]),
    )
    spike_churn = F.sum(when(col("age").isin(*spike_ages), excess_churn)).over(
        global_window()
    )
    initial_treated_count = F.max(when(col("age") == 0, col("treated_active"))).over(
        global_window()
    )
    stats_by_age = panel.groupBy("age").agg(*alias_columns(**counts, **revenue_aggs))
    return stats_by_age.select(
        "age",
        *counts,
        *[
            try_divide(f"{name}_churned", f"{name}_active").alias(f"{name}_hazard")
            for name in groups
        ],
        *alias_columns(
            excess_churn=excess_churn, spike_pct=pct(spike_churn, initial_treated_count)
        ),
        *revenue_aggs,
        change_pct("treated_recognized_eur", "control_recognized_eur").alias(
            "recognized_gap_pct"
        ),
    )


def ltv_cost(
    panel: DataFrame, subscriptions: DataFrame, treatment: str = DISCOUNT_COLUMN
) -> DataFrame:
    """Return one row with the treatment's LTV cost: the gap in expected lifetime months times overall monthly ARPU."""
    by, is_treated = [treatment], col(treatment)
    projections = project_retention(
        retention_curve(cohort_counts(panel, by), by, POOLED_MIN_COHORT), by
    )
    expected_lifetimes = projections.agg(
        *alias_columns(
            months_discounted=F.sum(when(is_treated, col("retention"))),
            months_plain=F.sum(when(~is_treated, col("retention"))),
        )
    ).withColumn("gap_months", col("months_plain") - col("months_discounted"))
    arpu = panel.filter("is_active_eom").agg(
        money_mean("recognized_eur").alias("arpu_eur")
    )
    treated_count = subscriptions.agg(count_if(is_treated).alias("discounted_count"))
    cost = col("gap_months") * col("arpu_eur")
    return cross_join_summary(
        cross_join_summary(expected_lifetimes, arpu), treated_count
    ).withColumns(
        {
            "cost_per_subscription_eur": cost,
            "total_cost_eur": cost * col("discounted_count"),
        }
    )
