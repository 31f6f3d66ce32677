"""Shared helpers for creating, combining and partitioning DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

# Below the minimum, a task is not worth its overhead. Up to the maximum, it can aggregate and sort in memory.
MIN_TASK_ROWS, MAX_TASK_ROWS = 10_000, 500_000
# A sort-only task builds no hash table, so it fits more rows in memory.
MAX_SORTED_ROWS = 2_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summary(df: DataFrame, summary: DataFrame) -> DataFrame:
    """Add the columns of a single-row summary to every row. Spark raises an error if the summary has multiple rows."""
    summary_struct = summary.select(struct(*summary.columns)).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def labels(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Create a DataFrame from literal rows, such as check names, using Arrow so that no Python worker is needed."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows)))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast. Apply it to the side that grows with data volume.

    Spark decides from the compressed size of the columns read, but 10 MB of ids can take hundreds of MB in a hash table.
    """
    return df.hint("merge")


def estimate_partition_count(df: DataFrame, only_sorted: bool = False) -> int:
    """Estimate the number of partitions needed to avoid spills. Runs a count, so `df` should be cheap to scan.

    Spark sizes partitions by compressed bytes, which is a poor guide to the memory needed to aggregate narrow rows.
    """
    row_count = df.count()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_rows_per_task = MAX_SORTED_ROWS if only_sorted else MAX_TASK_ROWS
    return max(
        -(-row_count // max_rows_per_task),
        min(row_count // MIN_TASK_ROWS, num_cores),
        2,
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition round-robin across all cores before a step whose per-row cost is not reflected in the input size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
