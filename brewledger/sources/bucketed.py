"""Bucketed Parquet tables that can be grouped or joined on the bucket key without a shuffle.

Spark only reads bucketing metadata from its catalog, so each directory stores its layout in a sidecar file. Any session
that reads the directory registers it as an external table, which is safe to drop. Other readers see plain Parquet.
"""

import json
import uuid
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from brewledger.sources.folders import Folder

LAYOUT_FILE = "_BUCKETS"
# Measured as compressed Parquet. Each bucket is read and sorted by a single task.
TARGET_BUCKET_BYTES = 32 << 20
TABLE_REGISTRATION_LOCK = Lock()


def compute_bucket_count(spark: SparkSession, table_bytes: int) -> int:
    """Return enough buckets to meet the target bucket size and use all cores, capped at Spark's limit."""
    target_count = max(
        spark.sparkContext.defaultParallelism, -(-table_bytes // TARGET_BUCKET_BYTES)
    )
    return min(
        target_count, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write a table to a new path, bucketed and sorted by `key`, and return a DataFrame that reads it.

    Rows are rebalanced first so that each bucket is one file, or several if a hot key makes it too large for one task.
    """
    spark = df.sparkSession
    folder = Folder(df.sparkSession, path)
    layout = {
        "key": key,
        "buckets": num_buckets,
        "columns": df.schema.toNullable().toDDL(),
        "id": uuid.uuid4().hex,
    }
    rebalanced_df = df.withColumn("_bucket", pmod(F.hash(key), lit(num_buckets))).hint(
        "rebalance", "_bucket"
    )
    writer = (
        rebalanced_df.drop("_bucket")
        .write.format("parquet")
        .bucketBy(num_buckets, key)
        .sortBy(key)
    )
    writer.option("path", folder.qualified_path()).saveAsTable(
        _build_table_name(folder, layout)
    )
    folder.write(LAYOUT_FILE, json.dumps(layout).encode())
    return spark.table(_build_table_name(folder, layout))


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame | None:
    """Read a table with its bucketing metadata, or return None if `write_bucketed` did not bucket it by `key`."""
    folder = Folder(spark, path)
    if (
        not folder.exists(LAYOUT_FILE)
        or (layout := json.loads(folder.read(LAYOUT_FILE)))["key"] != key
    ):
        return None
    table_name = _build_table_name(folder, layout)
    schema_ddl = StructType.fromDDL(layout["columns"]).toDDL()
    location = folder.qualified_path().replace("\\", "\\\\").replace("'", "\\'")
    with TABLE_REGISTRATION_LOCK:
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet
            CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(layout["buckets"])} BUCKETS LOCATION '{location}'"""
        )
    return spark.table(table_name)


def _build_table_name(folder: Folder, layout: dict) -> str:
    """Derive the catalog name from the layout ID and path, so a moved or replaced table gets a new name."""
    return (
        f"brewledger_{uuid.uuid5(uuid.UUID(layout['id']), folder.qualified_path()).hex}"
    )
