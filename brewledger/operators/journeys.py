"""Operators that order marketing touches within each customer's journey.

The data can be heavily skewed: one account may hold a large share of all touches, even at a single timestamp. Touches
are therefore only sorted within a *slice* of a journey (see `hot_keys.compute_slice_id`), and only per-slice aggregates
are combined per customer. *Orphans*, the many touches with a null customer key, are never shuffled into one partition.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    flatten,
    floor,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from brewledger.functions.columns import is_true, alias_columns, global_window
from brewledger.functions.dates import seconds_between
from brewledger.functions.money import exact, round_to_double
from brewledger.functions.numeric import pct
from brewledger.functions.text import UNKNOWN_CHANNEL
from brewledger.operators.frames import disable_broadcast
from brewledger.operators.hot_keys import SLICE_COLUMN, with_slice_id
from brewledger.operators.identity import with_customer_key
from brewledger.operators.joins import asof_join, lookup_join
from brewledger.operators.ranking import with_position

CLAIM_KEY = ["customer_key", "touchpoint_date", "influencer_code"]
TOUCH_ORDER = ["touchpoint_at", "touchpoint_id"]
JOURNEY_SLICE_KEY = ["customer_key", SLICE_COLUMN]
RANKS_PER_SLICE = 100_000


def is_orphan() -> Column:
    """Return whether a touch has no customer key."""
    return isnull("customer_key")


def is_creator_claim() -> Column:
    """Return whether a touch is a creator claim, meaning it has both a customer key and an influencer code."""
    return ~is_orphan() & isnotnull("influencer_code")


def with_touch_identity(
    touches: DataFrame, customers: DataFrame, in_place: bool = False
) -> DataFrame:
    """Add each touch's customer key and its timing relative to that customer's first subscription."""
    days_to_conversion = datediff("first_subscription_date", "touchpoint_date")
    return (
        with_customer_key(
            touches,
            customers,
            "touchpoint_id",
            "first_subscription_date",
            in_place=in_place,
        )
        .drop(
            "customer_id", "campaign_id", "is_identified_customer", "touchpoint_month"
        )
        .withColumns(
            {
                "days_to_conversion": days_to_conversion,
                "is_pre_conversion": is_true(days_to_conversion >= 0),
            }
        )
    )


def with_journey_slice_id(touches: DataFrame) -> DataFrame:
    """Add each touch's `slice`. The input is materialized and sampled unless it already has a `journey_rank`."""
    if "journey_rank" in touches.columns and SLICE_COLUMN not in touches.columns:
        slice_id = when(
            col("journey_size") > RANKS_PER_SLICE,
            ceil(col("journey_rank") / RANKS_PER_SLICE),
        )
        return touches.withColumn(SLICE_COLUMN, slice_id.otherwise(0))
    return with_slice_id(touches, "customer_key", TOUCH_ORDER)


def with_journey_position(touches: DataFrame) -> DataFrame:
    """Add the journey rank, journey size, first/last touch flags and linear credit. All are null for orphans."""
    rank, size = col("position"), col("total")
    columns = {
        "is_first_touch": rank == 1,
        "is_last_touch": rank == size,
        "linear_credit": _rounded_reciprocal(size, places=6),
    }
    ranked = with_position(touches, "customer_key", TOUCH_ORDER).withColumns(columns)
    return ranked.withColumnsRenamed(
        {"position": "journey_rank", "total": "journey_size"}
    )


def with_claim_weight(touches: DataFrame) -> DataFrame:
    """Split a code's cost among the creators who each claim it in full, and add each touch's attribution status.

    Creators are counted with an aggregation, and only claim rows are shuffled for the join to those counts.
    """
    claims = touches.filter(is_creator_claim()).withColumn("claim", struct(*CLAIM_KEY))
    creator_counts = claims.groupBy("claim").agg(
        count_distinct("influencer_creator").alias("creators_claiming")
    )
    non_claims = touches.filter(~is_creator_claim()).withColumn(
        "creators_claiming", lit(1)
    )
    combined = (
        lookup_join(claims, disable_broadcast(creator_counts), "claim")
        .drop("claim")
        .unionByName(non_claims)
    )
    num_creators = col("creators_claiming")
    status = (
        when(num_creators > 1, "ambiguous_shared_code")
        .when(is_orphan() | (col("channel") == UNKNOWN_CHANNEL), "unattributable")
        .otherwise("attributable")
    )
    shared_cost = round_to_double(exact("cost_eur") / num_creators, places=4)
    return combined.withColumns(
        {
            "claim_weight": _rounded_reciprocal(num_creators, places=4),
            "weighted_cost_eur": when(num_creators > 1, shared_cost).otherwise(
                F.round("cost_eur", 4)
            ),
            "attribution_status": status,
        }
    )


def censor_window(touches: DataFrame, cutoff: date) -> DataFrame:
    """Filter to touches whose journeys had time to complete by `cutoff`, and add `touch_role`.

    Customers who subscribe after the cutoff are dropped entirely; otherwise they would count as non-converters.
    """
    conversion_date = col("first_subscription_date")
    touch_date = col("touchpoint_date")
    role = (
        when(is_orphan(), "orphan")
        .when(touch_date > conversion_date, "post_conversion")
        .otherwise("journey")
    )
    return touches.filter(
        (touch_date <= cutoff) & ~is_true(conversion_date > cutoff)
    ).withColumns({"is_converter": conversion_date.isNotNull(), "touch_role": role})


def journey_steps(censored_touches: DataFrame) -> DataFrame:
    """Return the censored touches that belong to a journey, whether or not it converted."""
    return censored_touches.filter(col("touch_role") == "journey")


def journey_paths(steps: DataFrame) -> DataFrame:
    """Return one row per customer with their full ordered list of channels.

    Each slice is sorted separately and reduced to channel names before the slices are merged. A path has to fit in a
    single row, so the attribution models work from the steps instead.
    """
    subpath = sort_array(collect_list(struct(*TOUCH_ORDER, "channel")))["channel"]
    slices = with_journey_slice_id(steps).groupBy(*JOURNEY_SLICE_KEY, "is_converter")
    subpaths = slices.agg(
        *alias_columns(leg=subpath, began_on=F.min("touchpoint_date"))
    )
    path = flatten(sort_array(collect_list(struct(SLICE_COLUMN, "leg")))["leg"])
    paths = subpaths.groupBy("customer_key", "is_converter").agg(
        *alias_columns(channel_path=path, first_touch_date=F.min("began_on"))
    )
    return paths.select(
        "customer_key",
        "channel_path",
        F.size("channel_path").alias("path_length"),
        "is_converter",
        "first_touch_date",
    )


def path_lengths(steps: DataFrame) -> DataFrame:
    """Count paths and converters per length and add the overall conversion rate and mean length, without building paths."""
    paths = steps.groupBy("customer_key", "is_converter").agg(
        count("*").alias("path_length")
    )
    lengths = paths.groupBy("path_length").agg(
        *alias_columns(paths=count("*"), converters=count_if("is_converter"))
    )
    total_paths = F.sum("paths").over(global_window())
    return lengths.withColumns(
        {
            "conversion_rate": F.sum("converters").over(global_window()) / total_paths,
            "mean_path_length": F.sum(col("paths") * col("path_length")).over(
                global_window()
            )
            / total_paths,
        }
    )


def match_preceding_paid_touch(touches: DataFrame) -> DataFrame:
    """As-of join each free touch to the customer's latest paid touch at or before it, and add the gap in seconds.

    A touch is paid if its cost is positive, regardless of channel. Timestamp ties go to the highest touchpoint id.
    Orphans are kept but never match.
    """
    is_paid = col("cost_eur") > 0
    columns = ["touchpoint_id", "customer_key", "channel", "touchpoint_at"]
    paid = (
        touches.filter(is_paid)
        .select(*columns)
        .toDF("paid_touchpoint_id", "customer_key", "paid_channel", "paid_at")
    )
    free = touches.filter(~is_paid).select(*columns)
    matched = asof_join(
        free, paid, "customer_key", "touchpoint_at", "paid_at", "paid_touchpoint_id"
    )
    return matched.withColumn(
        "gap_seconds", seconds_between("touchpoint_at", "paid_at").cast("double")
    )


def paid_media_halo(matched: DataFrame) -> DataFrame:
    """Count identified customers' free touches per channel, with the percentage that follow a paid touch."""
    counts = alias_columns(
        free_touches=count("*"), after_paid=count("paid_touchpoint_id")
    )
    channel_counts = matched.filter(~is_orphan()).groupBy("channel").agg(*counts)
    return channel_counts.withColumn(
        "after_paid_pct", pct("after_paid", "free_touches")
    )


def _rounded_reciprocal(denominator: Column, places: int) -> Column:
    return floor(10**places / denominator + 0.5) / 10**places
