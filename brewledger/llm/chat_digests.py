"""Round-trip checksums of conversations parsed from their training windows, to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from brewledger.llm.chat_template import parse, unescape
from brewledger.llm.chat_windows import WindowBudget, format_conversations
from brewledger.llm.tasks import ColumnBatch, map_partitions, slice_text_batches
from brewledger.sources.scratch import stored

DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
    "n_windows long"
)
WINDOW_COLUMN_TYPES = {
    "position": "long",
    "text": "string",
    "loss_spans": "array<struct<start: long, end: long>>",
    "n_repeated": "int",
}
OUTPUT_COLUMNS = [
    *(field.split()[0] for field in DIGEST_SCHEMA.split(",")),
    *WINDOW_COLUMN_TYPES,
]
BATCH_ROWS = 1024


def digest_conversations(
    turns_df: DataFrame, tokenizer: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Format the conversations, parse the windows back, and return counts and checksums per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_sha256` covers the unescaped
    text under the loss mask. Nulls and duplicate rows are handled as in `format_conversations`.

    A normal-sized conversation is hashed in the partition that produced its windows. SHA-256 is sequential, so the
    windows of a conversation that was split across tasks are shuffled to one task and streamed through it in order.
    """
    windows_df = format_conversations(turns_df, tokenizer, budget)
    schema = ", ".join([DIGEST_SCHEMA, *map(" ".join, WINDOW_COLUMN_TYPES.items())])
    first_pass_df = stored(
        map_partitions(windows_df, _digest_complete_conversations, schema)
    )
    split_windows_df = (
        first_pass_df.filter("n_windows IS NULL")
        .select("conv_id", *WINDOW_COLUMN_TYPES)
        .repartition("conv_id")
    )
    split_digests_df = map_partitions(
        split_windows_df.sortWithinPartitions("conv_id", "position"),
        _digest_all_conversations,
        DIGEST_SCHEMA,
    )
    return split_digests_df.unionByName(
        first_pass_df.filter("n_windows IS NOT NULL").drop(*WINDOW_COLUMN_TYPES)
    )


def _digest_complete_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield a digest per unsplit conversation, and pass the windows of split conversations through unchanged."""
    groups = groupby(_rows(batches), itemgetter("conv_id", "is_spread"))
    return _rows_to_batches(
        row
        for (conv_id, is_spread), windows in groups
        for row in (windows if is_spread else [_digest_conversation(conv_id, windows)])
    )


def _digest_all_conversations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    return _rows_to_batches(
        _digest_conversation(*conversation)
        for conversation in groupby(_rows(batches), itemgetter("conv_id"))
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        window for batch in slice_text_batches(batches) for window in batch.to_pylist()
    )


def _rows_to_batches(rows: Iterator[dict]) -> Iterator[ColumnBatch]:
    while chunk := list(islice(rows, BATCH_ROWS)):
        yield {column: [row.get(column) for row in chunk] for column in OUTPUT_COLUMNS}


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        turns = parse(window["text"])[window["n_repeated"] :]
        loss_text = "".join(
            unescape(window["text"][span["start"] : span["end"]])
            for span in window["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        for name, increment in zip(
            counts, (len(turns), len(loss_text), len(window["text"]), 1)
        ):
            counts[name] += increment
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
