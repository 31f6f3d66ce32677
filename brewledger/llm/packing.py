"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024, "Dataset Decomposition").

Each document is split according to the binary representation of its length: 2,600 tokens become
1024 + 1024 + 512 + 32 + 8. Each chunk is a separate sequence, and chunks of equal length form a bucket from which
batches are sampled. Sequences never cross document boundaries or need padding.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, struct

from brewledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    element_row_indices,
)
from brewledger.llm.prefix_sums import with_prefix_sum
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
)
from brewledger.llm.tokenizing import ENCODING_SLICE_BYTES, worker_encoder
from brewledger.sources.scratch import broadcast_if_small, create_scratch_dir

CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, shard int, place long, length long"
SHARDS_PER_BAND = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    max_length: int = 1024,
    path: str | None = None,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the token ids into sequences of power-of-two lengths.

    Buckets are written to `path`, or to a scratch directory, as Parquet partitioned by `length`. The result has one
    row per sequence: `sequence_id`, `length`, `doc_id`, `start` (offset in the document), `doc_tokens`, and `ids` as
    little-endian uint32. Sequence ids are contiguous from 0, ordered by descending length and then by input order.

    A null or empty text produces one sequence containing only `end_id`. Rows are packed independently, even if their
    `doc_id` is null or duplicated. An empty input produces no sequences.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = docs.sparkSession
    path = path or f"{create_scratch_dir(spark)}/buckets"
    chunk_partition = partial(
        _chunk_shard, tokenizer=tokenizer, end_id=end_id, max_length=max_length
    )
    writer = map_partitions(
        select_id_and_text(docs), chunk_partition, CHUNK_SCHEMA
    ).write.option("parquet.enable.dictionary", False)
    writer.partitionBy("length").parquet(path)

    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    band = struct(-col("length"), floor(col("shard") / SHARDS_PER_BAND))
    shard_offsets = with_prefix_sum(
        chunks.groupBy("length", "shard").count(), "count", [], band, ["shard"]
    )
    chunks_with_offsets = chunks.join(
        broadcast_if_small(shard_offsets.select("length", "shard", "before")),
        ["length", "shard"],
    )
    sequence_id = (col("before") + col("place")).alias("sequence_id")
    return chunks_with_offsets.select(
        sequence_id, "length", "doc_id", "start", "doc_tokens", "ids"
    )


def _chunk_shard(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int, max_length: int
) -> Iterator[ColumnBatch]:
    """Tokenize and chunk one partition. `place` is a chunk's index among the partition's chunks of the same length."""
    chunk_lengths = max_length >> np.arange(max_length.bit_length())
    bucket_counts = np.zeros(len(chunk_lengths), np.int64)
    for docs in slice_text_batches(batches, ENCODING_SLICE_BYTES):
        ids, doc_offsets = worker_encoder(tokenizer).encode(docs["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        chunk_counts = doc_tokens[:, None] // chunk_lengths
        chunk_counts[:, 1:] %= 2
        doc_indices, bucket_indices = np.divmod(
            element_row_indices(chunk_counts.ravel()), len(chunk_lengths)
        )
        chunk_offsets = lengths_to_offsets(chunk_lengths[bucket_indices])
        positions = np.empty(len(doc_indices), np.int64)
        for bucket, count in enumerate(chunk_counts.sum(0)):
            positions[bucket_indices == bucket] = bucket_counts[bucket] + np.arange(
                count
            )
            bucket_counts[bucket] += count
        yield {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
            "doc_tokens": doc_tokens[doc_indices],
            "ids": to_binary_array(ids.astype("<u4", copy=False), chunk_offsets),
            "shard": np.full(len(doc_indices), TaskContext.get().partitionId()),
            "place": positions,
            "length": chunk_lengths[bucket_indices],
        }
