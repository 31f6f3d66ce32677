"""Distributed prefix sums for tables or skewed keys that are too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    band: Column,
    order_by: Sequence[str | Column],
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col` within each `group_by` group, and the group's `total`.

    Rows are ordered by `band`, then by `order_by`. Each band is summed independently, so the group-level window only
    processes one row per band. Nulls are treated as regular keys and sort first.
    """
    df = df.withColumn("_band", struct(*group_by, band.alias("number")))
    group_window = Window.partitionBy(*(f"_band.{key}" for key in group_by))
    band_totals = df.groupBy("_band").agg(F.sum(value_col).alias("_sum"))
    band_totals = band_totals.select(
        "_band",
        (F.sum("_sum").over(group_window.orderBy("_band.number")) - col("_sum")).alias(
            "_offset"
        ),
        F.sum("_sum").over(group_window).alias("total"),
    )
    running_window = (
        Window.partitionBy("_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = df.withColumn(
        "before", F.sum(value_col).over(running_window) - col(value_col)
    )
    return (
        local_sums.join(band_totals, "_band")
        .withColumn("before", col("before") + col("_offset"))
        .drop("_band", "_offset")
    )
