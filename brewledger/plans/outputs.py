"""Helpers for resolving output locations and publishing job results."""

from pyspark.sql import DataFrame, SparkSession

from brewledger.sources.folders import VersionedOutput
from brewledger.sources.json_results import write_json
from brewledger.sources.scratch import create_scratch_dir


def resolve_output_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else create_scratch_dir(spark)


def get_versioned_output(
    spark: SparkSession, output_dir: str | None, name: str
) -> VersionedOutput:
    """Return the versioned output called `name` under the output root."""
    return VersionedOutput(spark, f"{resolve_output_root(spark, output_dir)}/{name}")


def publish_side_output(df: DataFrame, output_dir: str | None, name: str) -> None:
    """Publish a job's small secondary result as JSON."""
    with get_versioned_output(df.sparkSession, output_dir, name).draft() as path:
        write_json(df, path)
