"""Read and write a compressed archive of a corpus's token ids, sorted by `doc_id`.

The archive is a directory of Parquet files with one row per block: the range-coded `payload` (see `range_coder`) and
the ids and lengths of the complete documents it contains. Spark's commit protocol makes writes safe against executor
loss. Each block is encoded and checksummed independently, so blocks can be decoded in parallel and corruption is
limited to the affected block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from brewledger.llm import range_coder
from brewledger.llm.arrays import to_binary_array, lengths_to_offsets
from brewledger.llm.prefix_sums import with_prefix_sum
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
)
from brewledger.llm.tokenizing import worker_encoder
from brewledger.sources.scratch import broadcast_if_small

BLOCK_SCHEMA = "shard int, block int, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Payloads are large and incompressible, so flush row groups early and disable compression and dictionary encoding.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_archive(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_bytes: int = 4 << 20
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the ids to the new directory `path`, sorted by `doc_id`.

    A block holds about `block_bytes` of text, or one longer document. A null or empty text produces only `end_id`.
    Null ids sort first, and rows with duplicate ids are all written, ordered by text. An empty input produces an
    empty archive.
    """
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    kernel = partial(
        _compress_shard, tokenizer=tokenizer, end_id=end_id, block_bytes=block_bytes
    )
    map_partitions(sorted_df, kernel, BLOCK_SCHEMA).write.options(
        **PARQUET_OPTIONS
    ).parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian uint32).

    A corrupt block fails the job with `CorruptBlockError`.
    """
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    prefix_sums_df = with_prefix_sum(
        blocks_df.select("shard", "block", "n_tokens"),
        "n_tokens",
        [],
        col("shard"),
        ["block"],
    )
    block_offsets_df = broadcast_if_small(
        prefix_sums_df.select("shard", "block", "before")
    )
    return map_partitions(
        blocks_df.join(block_offsets_df, ["shard", "block"]),
        _decompress_blocks,
        DOCUMENT_SCHEMA,
    )


def _compress_shard(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, block_bytes: int
) -> Iterator[ColumnBatch]:
    for block_index, batch in enumerate(slice_text_batches(batches, block_bytes)):
        token_ids, offsets = worker_encoder(tokenizer).encode(batch["text"], end_id)
        yield {
            "shard": [TaskContext.get().partitionId()],
            "block": [block_index],
            "n_tokens": [len(token_ids)],
            "doc_ids": [batch["doc_id"].to_pylist()],
            "lengths": [np.diff(offsets)],
            "payload": [range_coder.compress(token_ids)],
        }


def _decompress_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            lengths = batch["lengths"][row].values.to_numpy()
            offsets = lengths_to_offsets(lengths)
            yield {
                "doc_id": batch["doc_ids"][row].values,
                "start": batch["before"][row].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(
                    range_coder.decompress(batch["payload"][row].as_py()), offsets
                ),
            }
