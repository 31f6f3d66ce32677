"""Headline metrics: scalar KPIs computed from the analysis results and combined into one long-format table."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from brewledger.functions.columns import alias_columns
from brewledger.functions.dates import Period
from brewledger.operators.frames import (
    cross_join_summary,
    disable_broadcast,
    labels,
    union_all,
)
from brewledger.operators.staging import INVOLUNTARY_REASON


@dataclass(frozen=True, eq=False)
class Metric:
    """A scalar metric, defined as an aggregate `value` over a `source`, with its unit and reporting period."""

    name: str
    source: DataFrame
    value: Column
    unit: str
    period: Period


def value_where(column: str, condition: Column) -> Column:
    """Aggregate to the value of `column` in the single row matching `condition`, or null if no row matches."""
    return F.max(when(condition, col(column)))


def involuntary_cancellations() -> Column:
    """Aggregate the cancel reason breakdown to the number of subscriptions lost to failed payments."""
    return zeroifnull(
        value_where("cancelled", col("cancel_reason") == INVOLUNTARY_REASON)
    )


def build_metrics_table(metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per metric, with a null value if undefined. Metrics sharing a source are computed in one pass."""
    aggs_by_source = defaultdict(list)
    for metric in metrics:
        aggs_by_source[metric.source].append(
            metric.value.cast("double").alias(metric.name)
        )
    values = union_all(
        source.agg(*aggs).unpivot([], None, "kpi_id", "kpi_value")
        for source, aggs in aggs_by_source.items()
    )
    metadata = [
        {
            "kpi_id": metric.name,
            "unit": metric.unit,
            "period_start": metric.period.start,
            "period_end": metric.period.end,
        }
        for metric in metrics
    ]
    return values.join(labels(values.sparkSession, metadata), "kpi_id")


def opportunity_sizes(
    *,
    blended: DataFrame,
    channels: DataFrame,
    cancel_reasons: DataFrame,
    lost_sales: DataFrame,
    discount_cost: DataFrame,
    scores: DataFrame,
    subscribers: DataFrame,
    years: float,
    costly_channel: str,
    low_value_channel: str,
) -> DataFrame:
    """Estimate the potential value of each recommended action. Involuntary churn and stockout losses are annualised."""
    channel = col("channel")
    champions = scores.filter(col("segment") == "champions").join(
        disable_broadcast(subscribers), "customer_key", "left_anti"
    )
    inputs = blended.select("ltv_weighted_eur", "cac_loaded_eur")
    for summary in (
        cancel_reasons.agg(involuntary_cancellations().alias("involuntary")),
        lost_sales.agg(zeroifnull(F.sum("lost_eur")).alias("lost_eur")),
        discount_cost.select("total_cost_eur"),
        champions.agg(count("*").alias("champions")),
        channels.agg(
            *alias_columns(
                costly_cac=value_where("cac_loaded_eur", channel == costly_channel),
                costly_conversions=value_where(
                    "conversions", channel == costly_channel
                ),
                best_ltv=value_where("ltv_projected_eur", col("is_best")),
                low_ltv=value_where("ltv_projected_eur", channel == low_value_channel),
            )
        ),
    ):
        inputs = cross_join_summary(inputs, summary)
    churn_loss = col("involuntary") / years * col("ltv_weighted_eur")
    stockout_loss = col("lost_eur") / years
    estimates = inputs.select(
        *alias_columns(
            involuntary_value_year=churn_loss,
            stockout_value_year=stockout_loss,
            recoverable_value_year=churn_loss + stockout_loss,
            discount_cost_total="total_cost_eur",
            champions_not_subscribed="champions",
            referral_extra_cost=(col("costly_cac") - col("cac_loaded_eur"))
            * col("costly_conversions"),
            influencer_ltv_gap=col("best_ltv") - col("low_ltv"),
        )
    )
    unit = when(col("figure_id") == "champions_not_subscribed", "count").otherwise(
        "eur"
    )
    return estimates.unpivot([], None, "figure_id", "figure_value").withColumn(
        "unit", unit
    )
