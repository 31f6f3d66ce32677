"""RFM (recency, frequency, monetary value) scoring and segmentation of shop customers."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    get,
    isnotnull,
    lit,
    median,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from brewledger.functions.columns import is_true, alias_columns, global_window
from brewledger.functions.dates import Period
from brewledger.functions.money import money_mean, money_sum
from brewledger.functions.numeric import change_pct, pct
from brewledger.operators.frames import cross_join_summary, disable_broadcast, labels
from brewledger.operators.ranking import exact_quantile, cumulative_value_counts
from brewledger.operators.series import pct_of_group_total

RFM_MEASURES = ("recency_days", "order_count", "spend_eur")
MAX_SCORE = 5
SCORES = range(1, MAX_SCORE + 1)


def rfm_coverage(baskets: DataFrame) -> DataFrame:
    """Aggregate identified and anonymous orders and revenue by sales channel. Anonymous orders cannot be scored."""
    totals = baskets.groupBy("channel", "is_identified_customer").agg(
        *alias_columns(order_count=count("*"), revenue_eur=money_sum("sold_eur"))
    )
    return totals.withColumns(
        {
            "order_pct": pct_of_group_total("order_count", ()),
            "revenue_pct": pct_of_group_total("revenue_eur", ()),
        }
    )


def rfm_metrics(shoppers: DataFrame, as_of: date) -> DataFrame:
    """Return recency, order count and spend for each identified shop customer."""
    return shoppers.filter(isnotnull("customer_key")).select(
        "customer_key",
        *alias_columns(
            recency_days=datediff(lit(as_of), "last_shop_date"),
            order_count="shop_order_count",
        ),
        "spend_eur",
    )


def rfm_summary(metrics: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, minimum, maximum and exact quartiles of each RFM measure."""
    values = _unpivot_measures(metrics)
    moments = values.groupBy("measure").agg(
        *alias_columns(people=count("*"), mean=avg("value"), sd=stddev_samp("value"))
    )
    probabilities = {
        "lowest": 0.0,
        "p25": 0.25,
        "median": 0.5,
        "p75": 0.75,
        "highest": 1.0,
    }
    quantiles = [
        exact_quantile("value", probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return moments.join(
        cumulative_value_counts(values, ["measure"], "value")
        .groupBy("measure")
        .agg(*quantiles),
        "measure",
    )


def score_bands(metrics: DataFrame) -> DataFrame:
    """Compute the customer count and value range for each measure and score.

    Quintiles are assigned by average rank, so tied values always get the same score and quintile sizes may differ.
    The recency scale is reversed, so the most recent customers score highest.
    """
    twice_rank = col("below") * 2 + col("equal") + 1
    twice_total = col("total") * 2
    quintile = call_function(
        "div", twice_rank * MAX_SCORE + twice_total - 1, twice_total
    ).cast("int")
    score = when(col("measure") == "recency_days", MAX_SCORE + 1 - quintile).otherwise(
        quintile
    )
    return (
        cumulative_value_counts(_unpivot_measures(metrics), ["measure"], "value")
        .groupBy("measure", score.alias("score"))
        .agg(
            *alias_columns(
                people=F.sum("equal"), lowest=F.min("value"), highest=F.max("value")
            )
        )
    )


def rfm_scores(metrics: DataFrame, bands: DataFrame) -> DataFrame:
    """Assign RFM scores and a segment to each customer by lookup in the 15 score bands, which avoids a shuffle."""
    thresholds = bands.agg(
        *[
            collect_list(when(col("measure") == name, struct("lowest", "score"))).alias(
                f"{name}_bands"
            )
            for name in RFM_MEASURES
        ]
    )

    def lookup_score(measure: str) -> Column:
        return array_max(
            F.filter(f"{measure}_bands", lambda band: band["lowest"] <= col(measure))
        )["score"]

    score_cols = alias_columns(
        r_score=lookup_score("recency_days"),
        f_score=lookup_score("order_count"),
        m_score=lookup_score("spend_eur"),
    )
    r, f = col("r_score"), col("f_score")
    segment = (
        when((r >= 4) & (f >= 4), "champions")
        .when((r >= 3) & (f >= 3), "loyal")
        .when((r >= 4) & (f <= 2), "new")
        .when((r == 3) & (f <= 2), "need_attention")
        .when((r <= 2) & (f >= 4), "at_risk")
        .when((r <= 2) & (f == 3), "about_to_sleep")
        .when((r == 1) & (f <= 2), "lost")
        .otherwise("hibernating")
    )
    scored = cross_join_summary(metrics, thresholds).select(
        "customer_key", *RFM_MEASURES, *score_cols
    )
    return scored.withColumns(
        {"rfm_code": concat_ws("", r, f, "m_score"), "segment": segment}
    )


def segment_outcomes(
    scores: DataFrame, baskets: DataFrame, subscribers: DataFrame, follow_up: Period
) -> DataFrame:
    """Compute each segment's repurchase rate and subscription conversion rate during the `follow_up` period.

    The conversion rate covers only customers who had never subscribed before the period.
    """
    follow_up_orders = baskets.filter(follow_up.contains("order_date"))
    purchases = follow_up_orders.groupBy("customer_key").agg(
        money_sum("sold_eur").alias("later_eur")
    )
    first_subscriptions = subscribers.select(
        "customer_key", col("first_subscription_date").alias("subscribed_on")
    )
    customer_count = count("*")
    repurchaser_count = count("later_eur")
    prospect_count = count_if(~is_true(col("subscribed_on") < follow_up.start))
    conversion_count = count_if(follow_up.contains("subscribed_on"))
    outcomes = scores.join(purchases, "customer_key", "left").join(
        first_subscriptions, "customer_key", "left"
    )
    return outcomes.groupBy("segment").agg(
        *alias_columns(
            people=customer_count,
            repurchasers=repurchaser_count,
            repurchase_pct=pct(repurchaser_count, customer_count),
            follow_up_eur=money_sum("later_eur"),
            prospects=prospect_count,
            new_subscribers=conversion_count,
            subscribe_pct=pct(conversion_count, prospect_count),
        )
    )


def rf_matrix(scores: DataFrame) -> DataFrame:
    """Compute customer count and mean spend for every recency and frequency score pair. Empty cells are null."""
    score_cols = ["r_score", "f_score"]
    grid = labels(
        scores.sparkSession,
        [dict(zip(score_cols, cell)) for cell in product(SCORES, SCORES)],
    )
    cells = scores.groupBy(*score_cols).agg(
        *alias_columns(people=count("*"), mean_spend_eur=money_mean("spend_eur"))
    )
    return grid.select(*[col(name).cast("int") for name in score_cols]).join(
        cells, score_cols, "left"
    )


def segment_profiles(scores: DataFrame, profiles: DataFrame) -> DataFrame:
    """Summarise each segment's size, spend, and overlap with subscribers and machine buyers."""
    profile_cols = [
        "subscription_count",
        "has_active_subscription",
        "machine_order_count",
        "lifetime_revenue_eur",
    ]
    base_aggs = {
        "people": count("*"),
        # An exact median keeps one counter per distinct value; recency is in whole days, so its cardinality is low.
        "median_recency_days": median("recency_days"),
        "mean_orders": avg("order_count"),
        "mean_spend_eur": money_mean("spend_eur"),
        "total_spend_eur": money_sum("spend_eur"),
    }
    overlap_aggs = {
        "subscriber_pct": _pct_where(col("subscription_count") > 0),
        "active_subscriber_pct": _pct_where(col("has_active_subscription")),
        "machine_buyer_pct": _pct_where(col("machine_order_count") > 0),
        "mean_lifetime_eur": money_mean("lifetime_revenue_eur"),
    }
    customers = scores.join(
        disable_broadcast(profiles.select("customer_key", *profile_cols)),
        "customer_key",
    )
    share_cols = alias_columns(
        people_pct=pct_of_group_total("people", ()),
        spend_pct=pct_of_group_total("total_spend_eur", ()),
    )
    return (
        customers.groupBy("segment")
        .agg(*alias_columns(**base_aggs, **overlap_aggs))
        .select("segment", *base_aggs, *share_cols, *overlap_aggs)
    )


def customer_value(
    profiles: DataFrame, by: Sequence[str] = ("acquisition_channel",)
) -> DataFrame:
    """Compute mean revenue per customer across all products for each group, including customers with no purchases."""
    means = profiles.groupBy(*by).agg(
        *alias_columns(
            people=count("*"),
            subscriber_pct=_pct_where(col("subscription_count") > 0),
            mean_lifetime_eur=money_mean("lifetime_revenue_eur"),
            mean_recognized_eur=money_mean("recognized_eur"),
            mean_shop_eur=money_mean("shop_eur"),
            mean_machine_eur=money_mean("machine_eur"),
        )
    )
    max_value, min_value = (
        agg_func("mean_lifetime_eur").over(global_window())
        for agg_func in (F.max, F.min)
    )
    return means.withColumn("spread_pct", change_pct(max_value, min_value))


def approx_rfm_percentiles(
    metrics: DataFrame,
    percentiles: Sequence[int] = (20, 40, 50, 60, 80, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate percentiles of each RFM measure using mergeable sketches, with rank error at most `1 / accuracy`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    approx_quantiles = metrics.agg(
        count("*").alias("people"),
        *[
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                name
            )
            for name in RFM_MEASURES
        ],
    )
    return (
        approx_quantiles.unpivot("people", list(RFM_MEASURES), "metric", "cutpoints")
        .select("metric", "people", posexplode("cutpoints").alias("place", "cutpoint"))
        .select(
            "metric",
            get(lit(list(percentiles)), "place").alias("percentile_rank"),
            "people",
            "cutpoint",
        )
    )


def _unpivot_measures(metrics: DataFrame) -> DataFrame:
    return metrics.unpivot([], list(RFM_MEASURES), "measure", "value")


def _pct_where(condition: Column) -> Column:
    return pct(count_if(condition), count("*"))
