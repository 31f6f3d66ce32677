"""Ranking operators for small report tables and for datasets too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    floor,
    isnotnull,
    isnull,
    last,
    log1p,
    max_by,
    min_by,
    row_number,
    signum,
    struct,
    when,
    zeroifnull,
)

from brewledger.functions.columns import alias_columns
from brewledger.operators.hot_keys import SLICE_COLUMN, with_slice_id

BUCKETS_PER_LOG_UNIT = 256


def average_rank(value_col: str, window: WindowSpec) -> Column:
    """Rank report rows in descending order. Ties get their average rank, rounded down, and nulls get a null rank."""
    desc_window = window.orderBy(desc_nulls_last(value_col))
    rank = (F.rank().over(desc_window) + count("*").over(desc_window)) / 2
    return when(isnotnull(value_col), floor(rank).cast("int"))


def with_position(
    df: DataFrame, key: str, order_by: Sequence[str], first: str | None = None
) -> DataFrame:
    """Add `position`, the 1-based row number per `key` sorted by `order_by`, and `total`, the key's row count.

    If `first` is given, add a struct column of that name with the `order_by` values of the key's first row. Rows are
    shuffled once and numbered within their slice. Rows with a null key get nulls and skip that shuffle.
    """
    df = with_slice_id(df, key, order_by)
    key_window = Window.partitionBy(key)
    slice_size = col("_rows")
    hot_slices = _group_hot_slices(df, key).agg(
        *alias_columns(_rows=count("*"), _opening=F.min(struct(*order_by)))
    )
    cross_slice_cols = alias_columns(
        _earlier=F.sum(slice_size).over(key_window.orderBy(SLICE_COLUMN)) - slice_size,
        _total=F.sum(slice_size).over(key_window),
        _first=F.min("_opening").over(key_window),
    )
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    within_slice_cols = alias_columns(
        _number=row_number().over(slice_window),
        _rows=count("*").over(
            slice_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        ),
        _opening=struct(
            *(F.first(column).over(slice_window).alias(column) for column in order_by)
        ),
    )
    output_cols = {
        "position": zeroifnull("_earlier") + col("_number"),
        "total": coalesce("_total", "_rows"),
        **({first: coalesce("_first", "_opening")} if first else {}),
    }
    return (
        df.filter(isnotnull(key))
        .select("*", *within_slice_cols)
        .join(
            hot_slices.select(key, SLICE_COLUMN, *cross_slice_cols),
            [key, SLICE_COLUMN],
            "left",
        )
        .select(*df.columns, *alias_columns(**output_cols))
        .unionByName(df.filter(isnull(key)), allowMissingColumns=True)
    )


def with_nearest_non_null(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    output_col: str,
    value: Column,
    following: bool = False,
) -> DataFrame:
    """Add `output_col` with the previous non-null `value` per `key`, or the next one if `following` is set.

    Values are filled within each slice, then carried across the slice boundaries of hot keys. Null keys are dropped.
    """
    df = with_slice_id(df, key, order_by).filter(isnotnull(key))
    sort_direction, boundary_agg = (desc, min_by) if following else (asc, max_by)

    def last_non_null(
        column: Column, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(sort_direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    boundaries = _group_hot_slices(df, key).agg(
        boundary_agg(value, when(value.isNotNull(), struct(*order_by))).alias("_edge")
    )
    carry_over = boundaries.select(
        key,
        SLICE_COLUMN,
        last_non_null(col("_edge"), [key], [SLICE_COLUMN]).alias("_handed_on"),
    )
    return (
        df.withColumn(output_col, last_non_null(value, [key, SLICE_COLUMN], order_by))
        .join(carry_over, [key, SLICE_COLUMN], "left")
        .withColumn(output_col, coalesce(output_col, "_handed_on"))
        .drop("_handed_on")
    )


def cumulative_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct value, with the number of rows `equal` to it, `below` it, and in `total`.

    Rows are counted per value first, so ties cannot cause skew. Values are then assigned to ordered, logarithmic
    buckets. Running counts are computed within each bucket, so only the bucket totals go through one task per group.
    The group and value columns must not contain nulls.
    """
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    counts = (
        df.groupBy(*group_cols, value_col)
        .agg(count("*").alias("equal"))
        .withColumn("_band", bucket)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        counts.groupBy(*group_cols, "_band")
        .agg(F.sum("equal").alias("_rows"))
        .select(
            *group_cols,
            "_band",
            *alias_columns(
                _offset=F.sum("_rows").over(group_window.orderBy("_band"))
                - col("_rows"),
                total=F.sum("_rows").over(group_window),
            ),
        )
    )
    running_count = F.sum("equal").over(
        Window.partitionBy(*group_cols, "_band").orderBy(value_col)
    )
    within_bucket = counts.withColumn("below", running_count - col("equal"))
    return within_bucket.join(offsets, [*group_cols, "_band"]).select(
        *group_cols,
        value_col,
        "equal",
        (col("below") + col("_offset")).alias("below"),
        "total",
    )


def exact_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate the output of `cumulative_value_counts` to an exact quantile, using linear interpolation."""
    lower, upper = quantile_bounds(value_col, quantile)
    return lower + (upper - lower) * F.max((col("total") - 1) * quantile % 1)


def quantile_bounds(value_col: str, quantile: float) -> list[Column]:
    """Aggregate the output of `cumulative_value_counts` to the two values around a quantile, which may be equal."""
    position = (col("total") - 1) * quantile
    return [
        F.max(when(col("below") <= index, col(value_col)))
        for index in (floor(position), ceil(position))
    ]


def _group_hot_slices(df: DataFrame, key: str) -> GroupedData:
    return df.filter(col(SLICE_COLUMN) > 0).groupBy(key, SLICE_COLUMN)
