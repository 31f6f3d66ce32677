"""Flat token files: little-endian token ids with no header or index, where an end id terminates each document."""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat,
    explode,
    floor,
    from_json,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    raise_error,
    sequence,
    substring,
    substring_index,
    when,
)

from brewledger.llm.arrays import to_binary_array
from brewledger.llm.tasks import (
    ColumnBatch,
    select_id_and_text,
    map_partitions,
    slice_text_batches,
    text_or_empty,
)
from brewledger.llm.tokenizing import ENCODING_SLICE_BYTES, worker_encoder
from brewledger.sources.folders import Folder
from brewledger.sources.scratch import stored

SEPARATOR_SCHEMA = "path string, file_tokens long, block long, is_last boolean, ends array<long>, n_ends long, last_end long"
BLOCKS_PER_TASK = 16


@dataclass(frozen=True)
class FlatTokenFormat:
    """The end-of-document token id and the width of each id in bytes."""

    end_id: int
    width: int = 2

    @property
    def dtype(self) -> np.dtype:
        """The NumPy dtype of the token ids."""
        return np.dtype(f"<u{self.width}")


def write_flat_tokens(
    docs: DataFrame, path: str, tokenizer: str, layout: FlatTokenFormat
) -> None:
    """Tokenize each `text` in full and write the ids to the new directory `path`, one file per partition.

    Null text is treated as empty, and special tokens that appear in a text are encoded as plain text. Raises if a
    token id overflows the id width or equals the end id.
    """
    ids_df = map_partitions(
        docs.select(text_or_empty()),
        partial(_encode, tokenizer=tokenizer, layout=layout),
        "ids binary",
    )
    _flat_file_writer(ids_df, layout).text(path)


def write_tokens_with_doc_ids(
    docs: DataFrame, path: str, tokenizer: str, layout: FlatTokenFormat
) -> None:
    """Like `write_flat_tokens`, but write to `<path>/part=tokens`, with a `doc_id` sidecar per file in `part=names`.

    The same task writes both files and commits them together. The sidecar stores no lengths or offsets, and may
    contain null and duplicate ids.
    """
    encode_fn = partial(_encode_with_doc_ids, tokenizer=tokenizer, layout=layout)
    encoded_df = map_partitions(
        select_id_and_text(docs), encode_fn, "part string, place long, ids binary"
    )
    writer = _flat_file_writer(
        encoded_df.sortWithinPartitions("part", "place").drop("place"), layout
    )
    writer.option("maxRecordsPerFile", 0).partitionBy("part").text(path)


def count_tokens_with_doc_ids(
    spark: SparkSession, path: str, layout: FlatTokenFormat
) -> DataFrame:
    """Run `count_document_tokens` on the output of `write_tokens_with_doc_ids`, adding `doc_id` and `file`.

    Evaluating the result raises if a token file and its sidecar have different document counts.
    """
    folder = Folder(spark, path)
    is_empty = not any(child.startswith("part=") for child in folder.children())
    tokens_path, doc_ids_path = (
        path if is_empty else f"{path}/part={part}" for part in ("tokens", "names")
    )
    file_name = substring_index("path", "/", -1).alias("file")
    doc_ids = from_json(
        substring("content", 1, length("content") - layout.width).cast("string"),
        "array<long>",
    )
    doc_ids_df = (
        spark.read.format("binaryFile")
        .load(doc_ids_path)
        .select(file_name, posexplode(doc_ids).alias("ordinal", "doc_id"))
    )
    counts_df = count_document_tokens(spark, tokens_path, layout).withColumn(
        "file", file_name
    )
    joined_df = counts_df.join(
        doc_ids_df.withColumn("is_named", lit(True)), ["file", "ordinal"], "full"
    )
    mismatch_error = raise_error(
        concat(lit("The documents and names differ in number in "), "file")
    )
    return joined_df.filter(
        when(col("is_named") & isnotnull("n_tokens"), True).otherwise(mismatch_error)
    ).select("doc_id", "n_tokens", "file", "ordinal", "start", "terminated")


def count_document_tokens(
    spark: SparkSession, path: str, layout: FlatTokenFormat, block_tokens: int = 1 << 22
) -> DataFrame:
    """Return one row per document at `path`: `path`, `ordinal` and `start` within its file, `n_tokens`, `terminated`.

    Files of any size are read in blocks of `block_tokens`, each with a vectorized search for end ids. A window over
    one summary row per block then gives each block the number of preceding documents and the start offset of its
    first document.

    `n_tokens` includes the end id, so an empty document has a count of 1. Tokens after a file's last end id form a
    document that is not `terminated`. Empty files and directories produce no rows, and a file truncated in the middle
    of an id raises.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .filter("length > 0")
    )
    last_block = floor((col("length") - 1) / (block_tokens * layout.width))
    blocks_df = files_df.withColumn("block", explode(sequence(lit(0), last_block)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, blocks_df.count() // BLOCKS_PER_TASK
    )
    find_ends_fn = partial(
        _find_document_ends, layout=layout, block_tokens=block_tokens
    )
    block_ends_df = stored(
        map_partitions(
            blocks_df.repartition(num_partitions), find_ends_fn, SEPARATOR_SCHEMA
        )
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = block_ends_df.select(
        "path",
        "block",
        coalesce(F.sum("n_ends").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(0)).alias("open_since"),
    )
    has_trailing_tokens = col("is_last") & ~col("last_end").eqNullSafe(
        col("file_tokens")
    )
    ends = when(
        has_trailing_tokens, array_append("ends", col("file_tokens"))
    ).otherwise(col("ends"))
    start = coalesce(get("ends", col("place") - 1), col("open_since"))
    return (
        block_ends_df.join(block_offsets_df, ["path", "block"])
        .select("*", posexplode(ends).alias("place", "end"))
        .select(
            "path",
            (col("documents_before") + col("place")).alias("ordinal"),
            start.alias("start"),
            (col("end") - start).alias("n_tokens"),
            (col("place") < col("n_ends")).alias("terminated"),
        )
    )


def _flat_file_writer(df: DataFrame, layout: FlatTokenFormat) -> DataFrameWriter:
    """Return a writer that uses the end id as its line separator. The text sink copies each value's bytes unchanged."""
    separator = layout.end_id.to_bytes(layout.width, "little").decode("latin-1")
    return df.withColumn("ids", col("ids").cast("string")).write.options(
        encoding="ISO-8859-1", lineSep=separator
    )


def _encode_with_doc_ids(
    batches: Iterable[pa.RecordBatch], tokenizer: str, layout: FlatTokenFormat
) -> Iterator[ColumnBatch]:
    doc_ids, positions = [], count()
    for batch in batches:
        doc_ids += batch["doc_id"].to_pylist()
        for encoded in _encode([batch], tokenizer, layout):
            num_rows = len(encoded["ids"])
            yield {
                "part": ["tokens"] * num_rows,
                "place": list(islice(positions, num_rows)),
                **encoded,
            }
    if doc_ids:
        yield {"part": ["names"], "place": [0], "ids": [json.dumps(doc_ids).encode()]}


def _encode(
    batches: Iterable[pa.RecordBatch], tokenizer: str, layout: FlatTokenFormat
) -> Iterator[ColumnBatch]:
    for batch in slice_text_batches(batches, ENCODING_SLICE_BYTES):
        ids, offsets = worker_encoder(tokenizer, plain_text=True).encode(batch["text"])
        if (
            ids.max(initial=0) > np.iinfo(layout.dtype).max
            or (ids == layout.end_id).any()
        ):
            raise ValueError(f"The ids of {tokenizer} do not suit {layout}")
        yield {"ids": to_binary_array(ids.astype(layout.dtype), offsets)}


def _find_document_ends(
    batches: Iterable[pa.RecordBatch], layout: FlatTokenFormat, block_tokens: int
) -> Iterator[ColumnBatch]:
    """Yield one row per block with the token offsets, relative to the file, just past each of its end ids."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        file_tokens, trailing_bytes = divmod(block["length"], layout.width)
        if trailing_bytes:
            raise ValueError(
                f"{block['path']} ends within an id of {layout.width} bytes"
            )
        block_start = block["block"] * block_tokens
        num_tokens = min(block_tokens, file_tokens - block_start)
        filesystem, file_path = FileSystem.from_uri(quote(block["path"], safe="/:@"))
        with filesystem.open_input_file(file_path) as file:
            ids = np.frombuffer(
                file.read_at(num_tokens * layout.width, block_start * layout.width),
                layout.dtype,
                num_tokens,
            )
        ends = np.flatnonzero(ids == layout.end_id) + block_start + 1
        yield {
            "path": [block["path"]],
            "file_tokens": [file_tokens],
            "block": [block["block"]],
            "is_last": [block_start + num_tokens == file_tokens],
            "ends": [ends],
            "n_ends": [len(ends)],
            "last_end": [ends[-1] if len(ends) else None],
        }
