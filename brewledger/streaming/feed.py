"""Shared utilities for streaming jobs: sources, output tables and exactly-once processing."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.types import DoubleType

from brewledger.functions.money import money_sum
from brewledger.operators.frames import union_all
from brewledger.plans.outputs import resolve_output_root
from brewledger.sources.keyed_table import KeyedTable
from brewledger.sources.raw import stream_raw
from brewledger.sources.scratch import checkpoint_df

FILES_PER_BATCH = 1_000
# Late data is never dropped, so state can outgrow the heap. Values already set on the session take precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJobStore:
    """The directory holding a streaming job's checkpoint and tables, which must be retained or deleted together."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        name: str,
        files_per_batch: int,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.files_per_batch = files_per_batch
        self.folder = f"{resolve_output_root(spark, output_dir)}/{name}"

    def source(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream."""
        return stream_raw(self.spark, self.data_dir, table_name, self.files_per_batch)

    def table(self, name: str, schema: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return a keyed table stored in the job's directory."""
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, key_columns)

    def catch_up(
        self,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> None:
        """Call `batch_fn` with each pending micro-batch and its ID. The last batch may be replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The streaming query's session disables AQE, and with it skew join handling. A union uses the session of
            # its first DataFrame, so starting with an empty one moves the batch into the job's session.
            batch_fn(
                union_all([self.spark.range(1).limit(0).select(), batch_df]),
                str(batch_id),
            )

        for conf_key, default in STATE_STORE_DEFAULTS.items():
            self.spark.conf.set(conf_key, self.spark.conf.get(conf_key, default))
        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(mode)
        query = (
            writer.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def update_running_totals(
    totals_table: KeyedTable, increments_df: DataFrame, batch_id: str
) -> None:
    """Add a batch's counts and amounts to the running totals, skipping a replay of the last committed batch."""
    if totals_table.last_batch() == batch_id:
        return
    sum_exprs = [
        (
            money_sum(field.name)
            if field.dataType == DoubleType()
            else zeroifnull(F.sum(field.name))
        ).alias(field.name)
        for field in totals_table.schema
        if field.name not in totals_table.key
    ]
    increments_df = checkpoint_df(increments_df)
    existing_df = totals_table.read(near=increments_df).join(
        increments_df, totals_table.key, "left_semi"
    )
    totals_table.merge(
        union_all([existing_df, increments_df])
        .groupBy(*totals_table.key)
        .agg(*sum_exprs),
        batch_id,
    )
