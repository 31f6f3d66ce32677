"""Assign records to weighted shards by rendezvous hashing, using only built-in Spark functions.

Each (key, shard) pair gets a pseudorandom score that depends only on that pair, and the key goes to the shard with
the lowest score (Thaler and Ravishankar, 1998). Scores are exponentially distributed with the shard's weight as the
rate, so a shard receives keys in proportion to its weight (Schindelhauer and Schomaker, 2005). Adding, removing or
reweighting a shard leaves all other scores unchanged: records move only into or out of that shard, and only as many
as the change in its share requires.
"""

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    log,
    regexp_extract,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zip_with,
)

from brewledger.functions.columns import alias_columns
from brewledger.sources.scratch import broadcast_if_small

ShardWeights = Mapping[int, float]

RECORDS, MANIFEST = "records", "manifest"
# The most bits a double can hold exactly alongside the 0.5 offset that keeps a sample strictly between 0 and 1.
RANDOM_BITS = 52
MAX_BROADCAST_FILES = 1_000_000


def equal_shard_weights(num_shards: int) -> ShardWeights:
    """Return equal weights for shards 0 to `num_shards - 1`."""
    return dict.fromkeys(range(num_shards), 1.0)


def assign_shard(key: Column, weights: ShardWeights, seed: int = 0) -> Column:
    """Return the shard for a key, computing one hash per shard. Shards with weight 0 receive no keys.

    Keys are cast to string, so 7 and "7" map to the same shard. Null is treated like any other key.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive"
        )
    active_shards = sorted(shard for shard, weight in weights.items() if weight)
    key_hash = _hash_key(key, seed)

    def score_shard(shard: Column, weight: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, shard), 64 - RANDOM_BITS) + 0.5
        ) / 2.0**RANDOM_BITS
        return struct(*alias_columns(wait=-log(uniform) / weight, shard=shard))

    return array_min(
        zip_with(
            lit(active_shards),
            lit([float(weights[shard]) for shard in active_shards]),
            score_shard,
        )
    )["shard"]


def find_shard_moves(
    docs: DataFrame,
    old_weights: ShardWeights,
    new_weights: ShardWeights,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return `key`, `from_shard` and `to_shard` for each row that the new weights reassign. Requires no shuffle."""
    shard_cols = alias_columns(
        from_shard=assign_shard(col(key), old_weights, seed),
        to_shard=assign_shard(col(key), new_weights, seed),
    )
    return docs.select(key, *shard_cols).filter(col("from_shard") != col("to_shard"))


def write_shards(
    docs: DataFrame,
    path: str,
    weights: ShardWeights,
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write all rows and columns to `<path>/records/shard=<n>/`, and list the files in `<path>/manifest`.

    A shard spans as many files as its size requires. Its rows are in a deterministic pseudorandom order: sorted by a
    hash of `key`, then by a hash of `text`. The manifest records `n_rows` and `first_slot` for each `file`, so a data
    loader can resume from any position. It is built from the committed files, so task retries do not affect it.

    Rows are shuffled once with range partitioning, so neither a whole shard nor all duplicates of a row have to fit in
    one task. Texts may be null, empty or of any length. Duplicate rows are kept and get adjacent slots. Existing
    `shard` or `slot` columns, such as those from an earlier sharding, are replaced. An empty input produces no shards
    and an empty manifest.
    """
    sharded_df = docs.drop("slot").withColumn(
        "shard", assign_shard(col(key), weights, seed)
    )
    sort_keys = ["shard", _hash_key(col(key), seed), xxhash64("text")]
    partitioned_df = (
        sharded_df.withColumn("slot", spark_partition_id())
        .repartitionByRange(*sort_keys, "slot")
        .drop("slot")
    )
    partitioned_df.sortWithinPartitions(*sort_keys).write.partitionBy("shard").parquet(
        f"{path}/{RECORDS}"
    )

    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(
        f"{path}/{RECORDS}"
    )
    if not written_df.inputFiles():
        # Write one empty file so that readers can still infer the schema.
        written_df.write.parquet(f"{path}/{RECORDS}", mode="append")
    files_df = written_df.groupBy(
        "shard", _file_metadata(written_df)["file_name"].alias("file")
    ).agg(count("*").alias("n_rows"))
    partition_id = regexp_extract("file", r"^part-(\d+)", 1).try_cast("long")
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy(partition_id, length("file"), "file")
    )
    files_df.withColumn("first_slot", cumulative_rows - col("n_rows")).write.parquet(
        f"{path}/{MANIFEST}"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_shards`, with each row's `shard` and `slot` (its consecutive index from 0 in the shard).

    Filtering on `shard` prunes partitions, so only that shard's files are read.
    """
    return _with_slots(
        spark.read.parquet(f"{path}/{RECORDS}"),
        spark.read.parquet(f"{path}/{MANIFEST}"),
    )


def read_slots(
    spark: SparkSession, path: str, shard: int, start: int = 0, stop: int = sys.maxsize
) -> DataFrame:
    """Return the `read_shards` rows of one shard with slots in `[start, stop)`, so that a data loader can resume.

    Only the files that the manifest lists for these slots are opened, and a missing file raises an error. Nonexistent
    slots and shards return no rows.
    """
    first_slot = col("first_slot")
    manifest_df = spark.read.parquet(f"{path}/{MANIFEST}")
    matching_files_df = manifest_df.filter(
        (col("shard") == shard)
        & (first_slot < stop)
        & (first_slot + col("n_rows") > start)
    )
    file_paths = [
        f"{path}/{RECORDS}/shard={shard}/{name}"
        for (name,) in matching_files_df.select("file").collect()
    ]
    if not file_paths:
        return read_shards(spark, path).limit(0)
    records_df = spark.read.option("basePath", f"{path}/{RECORDS}").parquet(*file_paths)
    return _with_slots(records_df, matching_files_df).filter(
        col("slot").between(start, stop - 1)
    )


def audit_shards(
    spark: SparkSession,
    path: str,
    weights: ShardWeights,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Validate a copy of the shards and return one row per invalid file. Only the `key` column is read.

    `problem` is the first of these that applies: `missing`, `unlisted` or `miscounted` relative to the manifest, or
    `misplaced` if `weights` assign some of the file's rows to another shard.
    """
    records_df = spark.read.parquet(f"{path}/{RECORDS}")
    n_rows = col("n_rows")
    is_misplaced = col("shard") != assign_shard(col(key), weights, seed)
    actual_counts_df = records_df.groupBy(
        "shard", _file_metadata(records_df)["file_name"].alias("file")
    ).agg(*alias_columns(n_found=count("*"), n_misplaced=count_if(is_misplaced)))
    problem = (
        when(isnull("n_found"), "missing")
        .when(n_rows.isNull(), "unlisted")
        .when(n_rows != col("n_found"), "miscounted")
        .when(col("n_misplaced") > 0, "misplaced")
    )
    files_df = spark.read.parquet(f"{path}/{MANIFEST}").join(
        actual_counts_df, ["shard", "file"], "full"
    )
    return files_df.withColumn("problem", problem).dropna(subset="problem")


def _with_slots(records_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    manifest_df = broadcast_if_small(manifest_df, MAX_BROADCAST_FILES)
    metadata = _file_metadata(records_df)
    indexed_df = records_df.select(
        "shard",
        *alias_columns(
            file=metadata["file_name"], index=metadata["row_index"], row=struct("*")
        ),
    )
    slot = col("first_slot") + col("index")
    return indexed_df.join(manifest_df, ["shard", "file"]).select(
        "row.*", slot.alias("slot")
    )


def _hash_key(key: Column, seed: int) -> Column:
    return xxhash64(lit(seed).cast("long"), key.cast("string"))


def _file_metadata(df: DataFrame) -> Column:
    return df.metadataColumn("_metadata")
