"""Skew-tolerant joins for data in which a hot key or the null key accounts for a large share of the rows."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from brewledger.functions.columns import alias_columns
from brewledger.operators.frames import (
    MAX_TASK_ROWS,
    estimate_partition_count,
    union_all,
)
from brewledger.operators.hot_keys import SLICE_COLUMN, with_slice_id
from brewledger.operators.ranking import with_nearest_non_null
from brewledger.sources.scratch import stored_compactly

# `serial` is only there so that a slice boundary can fall between otherwise equal rows.
TIMELINE_ORDER = ["time", "comes_last", "tie", "serial"]


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    *,
    how: str = "left",
    where: Column | None = None,
    spread_by: str | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Join a dimension to the facts on `key` and the optional `where` condition.

    The join uses a hash of the key in addition to the key itself, which has two effects. First, facts with a null key
    hash their `spread_by` column instead, which salts them across all partitions. Second, the dimension gets its own
    shuffle even if it was just aggregated by this key: adaptive query execution (AQE) only splits a skewed partition
    when both sides come directly from a shuffle.

    If the facts are already evenly partitioned by the key, set `in_place` to join on the key alone.
    """
    fact_key = col(key)
    dim_key = col("_dimension_key")
    hashes_match = xxhash64(
        coalesce(fact_key, spread_by) if spread_by else fact_key
    ) == xxhash64(dim_key)
    keys_match = (
        fact_key == dim_key if in_place else hashes_match & (fact_key == dim_key)
    )
    condition = keys_match if where is None else keys_match & where
    return facts.join(
        dimension.withColumnRenamed(key, "_dimension_key"), condition, how
    ).drop("_dimension_key")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
    tolerance: timedelta | float | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same `keys` at or before its time, or to nulls if none exists.

    Times may be dates, timestamps or numbers. Right rows with equal times are ordered by `tie_breaker`, so the highest
    value is the latest. With `forward`, the earliest right row at or after the time is used instead. `inclusive=False`
    excludes equal times, and `tolerance` limits the time difference. A null key or time never matches. `keys` may be
    empty, and the two sides must not share any other column names.

    Both sides are unioned into one timeline per key, along which right rows are filled. This takes one shuffle and
    avoids a many-to-many join. A hot key is split into parallel slices, even if all its rows have the same time.
    """
    timeline = _build_timeline(
        left,
        right,
        keys,
        left_time,
        right_time,
        tie_breaker,
        left_comes_last=inclusive != forward,
    )
    matched = _match_left_rows(timeline, match=forward)
    return matched.withColumn(
        "match", _apply_tolerance(col("match"), right_time, tolerance)
    ).select("own.*", "match.*")


def neighbour_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
) -> DataFrame:
    """Add the preceding and following right rows to each left row, as the structs `before` and `after`.

    `before` is the row that `asof_join` matches, and `after` is the next right row. Each is null if no such row
    exists. Both are computed from a single union and shuffle.
    """
    if conflicting_cols := {"before", "after"} & set(left.columns):
        raise ValueError(
            f"The left side already has the columns {sorted(conflicting_cols)}"
        )
    timeline = _build_timeline(
        left, right, keys, left_time, right_time, tie_breaker, left_comes_last=True
    )
    return _match_left_rows(timeline, before=False, after=True).select(
        "own.*", "before", "after"
    )


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
    *,
    tolerance: timedelta | float | None = None,
) -> DataFrame:
    """Like `asof_join`, but match the closer of the two `neighbour_join` rows, preferring the earlier one on a tie."""
    timeline = _build_timeline(
        left, right, keys, left_time, right_time, tie_breaker, left_comes_last=True
    )
    before, after = col("before"), col("after")
    is_after_closer = before.isNull() | (
        _time_distance(after, right_time) < _time_distance(before, right_time)
    )
    match = _apply_tolerance(
        when(is_after_closer, after).otherwise(before), right_time, tolerance
    )
    return (
        _match_left_rows(timeline, before=False, after=True)
        .withColumn("match", match)
        .select("own.*", "match.*")
    )


def _build_timeline(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    left_time: str,
    right_time: str,
    tie_breaker: str,
    left_comes_last: bool,
) -> DataFrame:
    """Union both sides and add slice ids per `key`. Left rows are packed into the struct `own`, right into `offer`."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    value_cols = [column for column in right.columns if column not in keys]
    if conflicting_cols := set(value_cols) & set(left.columns):
        raise ValueError(f"Both sides have the columns {sorted(conflicting_cols)}")

    def build_sort_cols(time_col: str, comes_last: bool) -> list[Column]:
        has_no_nulls = ~array_contains(array(*map(isnull, [*keys, time_col])), True)
        join_key = struct(*keys) if len(keys) > 1 else col(*keys) if keys else lit(0)
        return alias_columns(
            key=when(has_no_nulls, join_key), time=time_col, comes_last=lit(comes_last)
        )

    left_rows = left.select(
        *build_sort_cols(left_time, left_comes_last), struct("*").alias("own")
    )
    right_rows = right.select(
        *build_sort_cols(right_time, not left_comes_last),
        *alias_columns(tie=tie_breaker, offer=struct(*value_cols)),
    )
    timeline = union_all([left_rows, right_rows.dropna(subset="key")]).withColumn(
        "serial", monotonically_increasing_id()
    )
    return with_slice_id(timeline, "key", TIMELINE_ORDER, stored_compactly)


def _match_left_rows(timeline: DataFrame, **directions: bool) -> DataFrame:
    """Return the left rows with one column per keyword, holding the next right row if True or the previous if False."""
    filled = timeline
    if timeline.count() > MAX_TASK_ROWS:
        # Spark drops a constant slice column from the window spec, so a shuffle by that column could not be reused.
        partition_cols = (
            ["key"]
            if timeline.filter(col(SLICE_COLUMN) > 0).isEmpty()
            else ["key", SLICE_COLUMN]
        )
        filled = timeline.filter(isnotnull("key")).repartition(
            estimate_partition_count(timeline), *partition_cols
        )
    for output_col, forward in directions.items():
        filled = with_nearest_non_null(
            filled, "key", TIMELINE_ORDER, output_col, col("offer"), following=forward
        )
    return union_all([filled.filter(isnotnull("own")), timeline.filter(isnull("key"))])


def _time_distance(offer: Column, right_time: str) -> Column:
    return F.abs(col("time") - offer[right_time])


def _apply_tolerance(
    offer: Column, right_time: str, tolerance: timedelta | float | None
) -> Column:
    return (
        offer
        if tolerance is None
        else when(_time_distance(offer, right_time) <= lit(tolerance), offer)
    )
