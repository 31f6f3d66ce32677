"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from brewledger.sources.folders import Folder
from brewledger.sources.parquet import write_table

BROADCAST_ROWS = 100_000
# Only Spark reads these files, so it is safe to use Parquet v2 pages, which delta-encode IDs.
COMPACT_PARQUET_OPTIONS = {
    "parquet.compression": "zstd",
    "parquet.writer.version": "v2",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="brewledger-"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits, and return its path."""
    return Folder(spark, get_checkpoint_dir(spark)).make_temporary(
        f"brewledger-{uuid.uuid4().hex}"
    )


def checkpoint_df(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse by several consumers that each need most of its columns."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that each consumer benefits from column pruning."""
    return write_table(frame, f"{create_scratch_dir(frame.sparkSession)}/rows")


def stored_compactly(frame: DataFrame) -> DataFrame:
    """Like `stored`, but more compressed. Spark underestimates its size, so joins must use `disable_broadcast`."""
    return write_table(
        frame,
        f"{create_scratch_dir(frame.sparkSession)}/rows",
        **COMPACT_PARQUET_OPTIONS,
    )


def broadcast_if_small(frame: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow lookup table and add a broadcast hint if it has at most `max_rows` rows."""
    frame = checkpoint_df(frame)
    return broadcast(frame) if has_at_most_rows(frame, max_rows) else frame


def has_at_most_rows(frame: DataFrame, rows: int) -> bool:
    """Return whether the row count is at most `rows`, without scanning past that limit."""
    return frame.offset(rows).isEmpty()
