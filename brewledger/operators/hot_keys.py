"""Detect hot keys, which have too many rows for one task, and split them into ordered slices.

Both steps use a fixed-size sample, so the amount collected to the driver depends on the number of shuffle partitions
rather than on data volume. Sampling only affects load balancing, never the results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from brewledger.sources.scratch import stored

SLICE_COLUMN = "slice"
# A key is hot if it would fill half a shuffle partition and has at least this many rows.
MIN_HOT_ROWS = 10_000
MIN_SLICES = 256
SAMPLES_PER_SLICE = 32
MICROSECOND_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of `key`, at most about two per shuffle partition. Null is never considered hot."""
    boundaries = _sample_slice_boundaries(df, key, ())
    return (
        []
        if boundaries is None
        else sorted(
            value
            for (value,) in boundaries.select(col("place")[key]).distinct().collect()
        )
    )


def with_slice_id(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame] = stored,
) -> DataFrame:
    """Materialise `df` and add a slice column using `compute_slice_id`. Return `df` unchanged if it already has one."""
    if SLICE_COLUMN in df.columns:
        return df
    df = materialize(df)
    return df.withColumn(SLICE_COLUMN, compute_slice_id(df, key, order_by))


def compute_slice_id(df: DataFrame, key: str, order_by: Sequence[str]) -> Column:
    """Return a slice id that is 0 for regular keys, and positive and non-decreasing in `order_by` order for hot keys.

    A hot key gets as many slices as it needs, even if its rows differ only in the last `order_by` column. Only the key
    and ordering columns are read, and `df` is not shuffled: each row binary-searches the slice boundaries.
    """
    boundaries = _sample_slice_boundaries(df, key, order_by)
    json_agg = to_json(sort_array(collect_list("place")), MICROSECOND_FORMAT_OPTIONS)
    num_bounds, bounds_json = (
        (0, "") if boundaries is None else boundaries.agg(count("*"), json_agg).first()
    )
    if not num_bounds:
        return lit(0)
    bounds = from_json(
        lit(bounds_json),
        ArrayType(boundaries.schema["place"].dataType),
        MICROSECOND_FORMAT_OPTIONS,
    )
    strides = lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])

    def search_step(index: Column, stride: Column) -> Column:
        return when(
            get(bounds, index + stride - 1) <= struct(key, *order_by), index + stride
        ).otherwise(index)

    def to_slice_id(index: Column) -> Column:
        is_hot = col(key).isin(get(bounds, index - 1)[key], get(bounds, index)[key])
        return when(is_hot, index + 1).otherwise(0)

    return aggregate(strides, lit(0), search_step, to_slice_id)


def _sample_slice_boundaries(
    df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame | None:
    """Sample evenly spaced slice boundaries for each hot key. Return None if `df` is too small to have a hot key."""
    row_count = df.count()
    if row_count < MIN_HOT_ROWS:
        return None
    num_half_partitions = 2 * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    fraction = min(
        1.0, SAMPLES_PER_SLICE * max(num_half_partitions, MIN_SLICES) / row_count
    )
    sample = (
        df.select(key, *order_by)
        .dropna(subset=key)
        .sample(fraction, seed=0)
        .repartition(1)
    )
    key_window = Window.partitionBy(key)
    sort_key = struct(key, *order_by)
    is_hot = count("*").over(key_window) >= fraction * max(
        row_count / num_half_partitions, MIN_HOT_ROWS
    )
    is_boundary = is_hot & (
        row_number().over(key_window.orderBy(sort_key)) % SAMPLES_PER_SLICE == 0
    )
    return sample.select(sort_key.alias("place"), is_boundary.alias("is_cut")).filter(
        "is_cut"
    )
