"""Helpers for generating skewed data and inspecting how query plans handle it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import collect_sorted_tuples

ROW_COUNT = 90_000


def create_skewed_df(spark, hot_key_expr="'hot'") -> DataFrame:
    """Create a DataFrame spanning one year in which a third of the rows share the same key and day."""
    return spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "format_string('%06d', id) AS id",
        f"if(id % 3 = 0, {hot_key_expr}, string(id)) AS key",
        "date_add(DATE '2024-01-01', if(id % 3 = 0, 0, int(id % 365))) AS day",
    )


def compute_max_task_share(df: DataFrame, required_column: str) -> float:
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max(required_column)
    )
    return (
        max(size for _, size, _ in collect_sorted_tuples(partition_stats_df))
        / ROW_COUNT
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows its Parquet scans output after data skipping."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.enabled", False)
    try:
        (non_adaptive_df := df.select("*")).collect()
    finally:
        conf.unset("spark.sql.adaptive.enabled")
    leaves = non_adaptive_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
