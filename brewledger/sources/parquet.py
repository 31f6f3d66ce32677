"""Parquet table writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    in_place: bool = False,
    **options: str
) -> DataFrame:
    """Write a Parquet table to a new path and return a DataFrame that reads it back.

    With `partition_by`, rows are rebalanced first: small partitions get one file, and large ones are split.
    With `in_place`, that shuffle is skipped and each task writes its own file to every partition it has rows for.
    """
    output_df = (
        frame.hint("rebalance", *partition_by)
        if partition_by and not in_place
        else frame
    )
    output_df.write.options(**options).partitionBy(*partition_by).parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    if partition_by and not written_df.inputFiles():
        # An empty partitioned write creates no data files, so add an empty one for readers to infer the schema from.
        written_df.write.parquet(path, mode="append")
    return written_df.select(*frame.columns) if partition_by else written_df
