"""Monthly subscriber counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, to_date

from brewledger.operators.series import regular_series


def subscriber_series(state: DataFrame) -> DataFrame:
    """Count sign-ups, pauses and subscribers (live, active at month end, and active net of pauses) per month."""
    counts = {
        "live": count("*"),
        "active_eom": count_if("is_active_eom"),
        "active_net": count_if("is_active_net"),
        "paused": count_if("is_paused"),
        "signups": count_if(col("age") == 0),
    }
    return regular_series(state, "month_start", counts).select(
        to_date("bucket_at").alias("month_start"), *counts
    )


def largest_pause_gaps(series: DataFrame, top_n: int = 6) -> DataFrame:
    """Return the `top_n` months in which pauses reduced the active count most. Ties go to the earlier month."""
    gap = col("active_eom") - col("active_net")
    gaps = series.select("month_start", "active_eom", "active_net", gap.alias("gap"))
    return gaps.orderBy(desc("gap"), "month_start").limit(top_n)
