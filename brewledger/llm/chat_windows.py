"""Split conversations into training windows that fit a token budget."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, islice, takewhile
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from brewledger.llm.arrays import lengths_to_offsets
from brewledger.llm.chat_template import Turn, render
from brewledger.llm.prefix_sums import with_prefix_sum
from brewledger.llm.tasks import (
    SLICE_BYTES,
    ColumnBatch,
    map_partitions,
    map_texts,
    slice_text_batches,
    text_or_empty,
)
from brewledger.llm.tokenizing import worker_encoder
from brewledger.operators.frames import union_all
from brewledger.operators.joins import lookup_join
from brewledger.sources.scratch import broadcast_if_small, stored

TURN_SCHEMA = "conv_id long, turn long, role string, text string, tokens long"
WINDOW_SCHEMA = (
    "conv_id long, position long, text string, loss_spans array<struct<start: long, end: long>>, "
    "n_repeated int, n_tokens long, over_budget boolean, is_spread boolean"
)
SECTION_KEYS = ("conv_id", "section")
# Maximum template overhead per turn, included so that a conversation with many empty turns also counts as long.
MARKER_BYTES = len("".join(render(Turn("", ""))))
# Spark collects a sample of the sort keys for range partitioning, so key size must not grow with the text.
SORT_KEY_CHARS = 128


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for a window: at most `tokens` in total, of which at most `history` repeat preceding turns.

    Conversations are processed in sections of `section_windows` times `tokens`, so a very long one is distributed
    across tasks. The section size does not affect the resulting windows.
    """

    tokens: int = 1024
    history: int = 256
    section_windows: int = 256

    @property
    def section_tokens(self) -> int:
        """The section size in tokens. A turn is new in the section that contains its start offset."""
        return self.tokens * self.section_windows


def format_conversations(
    turns: DataFrame, tokenizer: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Split each conversation at turn boundaries into as few windows as the budget allows and apply the chat template.

    Each window after the first starts with `n_repeated` turns from earlier windows: the system prompt, if the
    conversation starts with one, and the most recent history that fits. `loss_spans` are the code point ranges of
    `text` that hold non-repeated assistant messages, so each is a training target exactly once. Windows are ordered by
    `position`, the token offset of their first new turn in the conversation. Nothing is truncated: a turn that does
    not fit gets a window flagged `over_budget`. A system prompt longer than half the budget is treated as a regular
    turn, since repeating it would leave too little space for the others.

    A normal-sized conversation is shuffled once, and its windows are contiguous within one output partition. A
    conversation whose size in bytes exceeds `budget.section_tokens` is split across tasks and flagged `is_spread`,
    regardless of how its turns are numbered.

    Rows are ordered by `turn` (nulls last), then by `role`, a prefix of `text`, and the hash of `text`. Duplicate rows
    are kept. A null text or role is treated as empty, rows with a null `conv_id` form one conversation, and empty
    input produces no windows.
    """
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turns = turns.select(
        col("conv_id").cast("long"), col("turn").cast("long"), role, text_or_empty()
    )
    short_df, long_df = _split_by_length(turns, budget.section_tokens)
    sections_df = union_all(
        [
            _partition_by_conversation(short_df, tokenizer),
            _partition_by_section(long_df, tokenizer, budget),
        ]
    )
    return map_partitions(
        _sort_sections(sections_df, budget).drop("turn"),
        partial(_format_sections, budget),
        WINDOW_SCHEMA,
    )


def assign_bands(turns: DataFrame) -> DataFrame:
    """Range-partition the turns and add the partition ID as `band`, which is non-decreasing within a conversation.

    The input partition ID salts the range key, so even duplicate rows are distributed across bands.
    """
    partitioned_df = turns.withColumn("band", spark_partition_id()).repartitionByRange(
        "conv_id", *_turn_order(), "band"
    )
    return partitioned_df.withColumn("band", spark_partition_id())


def choose_spans(
    token_counts: Sequence[int], first_new_idx: int, room: int, history: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first repeated turn, first new turn, exclusive end) for each window, starting at `first_new_idx`."""
    history_starts, ends = _compute_window_bounds(token_counts, room, history)
    start = first_new_idx
    while start < len(token_counts):
        yield history_starts[start], start, ends[start]
        start = ends[start]


def _compute_window_bounds(
    token_counts: Sequence[int], room: int, history: int
) -> tuple[list[int], list[int]]:
    """For each turn, return the history start and exclusive end of the window that has it as its first new turn."""
    lengths = np.array(token_counts, np.int64)
    offsets = lengths_to_offsets(lengths)
    history_starts = np.searchsorted(
        offsets, offsets[:-1] - np.clip(room - lengths, 0, history)
    )
    ends = np.maximum(
        np.arange(len(lengths)) + 1,
        np.searchsorted(offsets, offsets[history_starts] + room, "right") - 1,
    )
    return history_starts.tolist(), ends.tolist()


def _turn_order() -> list[Column]:
    return [
        asc_nulls_last("turn"),
        col("role"),
        substring("text", 1, SORT_KEY_CHARS),
        xxhash64("text"),
    ]


def _is_system_prompt(budget: WindowBudget) -> Column:
    return (
        (col("before") == 0)
        & (col("role") == "system")
        & (2 * col("tokens") <= budget.tokens)
    )


def _sort_sections(sections_df: DataFrame, budget: WindowBudget) -> DataFrame:
    return sections_df.withColumn(
        "is_system", _is_system_prompt(budget)
    ).sortWithinPartitions(*SECTION_KEYS, "before")


def _split_by_length(turns: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the turns into two DataFrames: conversations of at most `max_bytes`, and longer conversations."""
    keyed_df = turns.withColumn("conversation", struct("conv_id"))
    total_bytes = F.sum(octet_length("role") + octet_length("text") + MARKER_BYTES)
    sizes_df = keyed_df.groupBy("conversation").agg(total_bytes.alias("bytes"))
    long_keys_df = broadcast_if_small(
        sizes_df.filter(col("bytes") > max_bytes).drop("bytes")
    )
    return [
        lookup_join(keyed_df, long_keys_df, "conversation", how=how).drop(
            "conversation"
        )
        for how in ("left_anti", "left_semi")
    ]


def _partition_by_conversation(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Repartition by conversation and add each turn's token offset as `before`."""
    token_counts_df = map_texts(
        turns, partial(_count_tokens, tokenizer), TURN_SCHEMA
    ).repartition("conv_id")
    cumulative_window = (
        Window.partitionBy("conv_id")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = token_counts_df.withColumn(
        "before", F.sum("tokens").over(cumulative_window) - col("tokens")
    )
    return offsets_df.withColumns(
        {"section": lit(0), "is_new": lit(True), "is_spread": lit(False)}
    )


def _partition_by_section(
    turns: DataFrame, tokenizer: str, budget: WindowBudget
) -> DataFrame:
    """Repartition by `section`, replicating each turn to every section whose windows may include it.

    The start of a section's first window depends on all preceding windows. Each section therefore first computes a
    transition map from every possible start offset to the resulting end offset, using only token counts. Chaining
    these maps gives each section's actual start offset, which is added as `entry` in a header row.
    """
    token_counts_df = stored(
        map_texts(
            assign_bands(turns),
            partial(_count_tokens, tokenizer),
            f"{TURN_SCHEMA}, band int",
        )
    )
    offsets_df = with_prefix_sum(
        token_counts_df, "tokens", ["conv_id"], col("band"), _turn_order()
    )
    token_offset = col("before")
    overlap_start = greatest(
        least(token_offset, token_offset + col("tokens") - budget.tokens), lit(0)
    )
    overlap_end = when(_is_system_prompt(budget), col("total")).otherwise(
        token_offset + budget.history
    )
    first_section, own_section, last_section = (
        floor(offset / budget.section_tokens)
        for offset in (overlap_start, token_offset, overlap_end)
    )
    replicated_df = offsets_df.withColumn(
        "section", explode(sequence(first_section, last_section))
    )
    replicated_df = replicated_df.withColumns(
        {"is_new": col("section") == own_section, "is_spread": lit(True)}
    ).drop("band", "total")

    turn_sizes_df = _sort_sections(
        replicated_df.drop("text").repartition(*SECTION_KEYS), budget
    )
    transitions_df = map_partitions(
        turn_sizes_df,
        partial(_compute_section_transitions, budget),
        "conv_id long, section long, exits map<long, long>",
    )
    sorted_transitions_df = transitions_df.repartition("conv_id").sortWithinPartitions(
        *SECTION_KEYS
    )
    section_starts_df = map_partitions(
        sorted_transitions_df,
        _resolve_section_starts,
        "conv_id long, section long, entry long",
    )
    return union_all(
        [replicated_df, section_starts_df.withColumn("text", lit(""))]
    ).repartition(*SECTION_KEYS)


def _compute_section_transitions(
    budget: WindowBudget, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """For each section, map every possible start offset of its first window to the end offset of its last window."""
    for (conv_id, section), turns in groupby(_rows(batches), itemgetter(*SECTION_KEYS)):
        _, dialog_turns, available_tokens = _split_system_turn(list(turns), budget)
        _, ends = _compute_window_bounds(
            [turn["tokens"] for turn in dialog_turns], available_tokens, budget.history
        )
        transitions = {}
        for turn, end in reversed(list(zip(dialog_turns, ends))):
            if turn["is_new"]:
                end_offset = (
                    dialog_turns[end - 1]["before"] + dialog_turns[end - 1]["tokens"]
                )
                transitions[turn["before"]] = transitions.get(end_offset, end_offset)
        if transitions:
            max_start_offset = min(transitions) + budget.tokens
            reachable_transitions = [
                transition
                for transition in transitions.items()
                if transition[0] <= max_start_offset
            ]
            yield {
                "conv_id": [conv_id],
                "section": [section],
                "exits": [reachable_transitions],
            }


def _resolve_section_starts(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    offset = 0
    for batch in batches:
        start_offsets = []
        for section, transitions in zip(
            batch["section"].to_pylist(), map(dict, batch["exits"].to_pylist())
        ):
            start_offsets.append(offset if section else min(transitions))
            offset = transitions.get(start_offsets[-1], start_offsets[-1])
        yield {
            "conv_id": batch["conv_id"],
            "section": batch["section"],
            "entry": start_offsets,
        }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _split_system_turn(
    turns: list[dict], budget: WindowBudget
) -> tuple[list[dict], list[dict], int]:
    """Return the system turn (if any), the remaining turns, and the per-window token budget left for those turns."""
    system_turns, dialog_turns = (
        (turns[:1], turns[1:]) if turns[0]["is_system"] else ([], turns)
    )
    return (
        system_turns,
        dialog_turns,
        budget.tokens - sum(turn["tokens"] for turn in system_turns),
    )


def _count_tokens(tokenizer: str, turns: pa.RecordBatch) -> ColumnBatch:
    rendered_turns = [
        "".join(render(turn))
        for turn in map(Turn, turns["role"].to_pylist(), turns["text"].to_pylist())
    ]
    _, offsets = worker_encoder(tokenizer, plain_text=True).encode(
        pa.array(rendered_turns)
    )
    return {**dict(zip(turns.column_names, turns.columns)), "tokens": np.diff(offsets)}


def _format_sections(
    budget: WindowBudget, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    sections = (
        list(section)
        for _, section in groupby(
            _rows(slice_text_batches(batches)), itemgetter(*SECTION_KEYS)
        )
    )
    windows = (
        window
        for section in sections
        for window in _build_section_windows(section, budget)
    )
    while chunk := list(islice(windows, max(1, SLICE_BYTES // budget.tokens))):
        yield {column: [window[column] for window in chunk] for column in chunk[0]}


def _build_section_windows(
    section_rows: list[dict], budget: WindowBudget
) -> Iterator[dict]:
    start_offset = (
        section_rows.pop(0)["entry"] if section_rows[0]["before"] is None else 0
    )
    system_turns, dialog_turns, available_tokens = _split_system_turn(
        section_rows, budget
    )
    first_new_idx = next(
        (
            i
            for i, turn in enumerate(dialog_turns)
            if turn["is_new"] and turn["before"] >= start_offset
        ),
        len(dialog_turns),
    )
    candidate_spans = choose_spans(
        [turn["tokens"] for turn in dialog_turns],
        first_new_idx,
        available_tokens,
        budget.history,
    )
    spans = list(
        takewhile(lambda span: dialog_turns[span[1]]["is_new"], candidate_spans)
    )
    is_first_section = section_rows[0]["section"] == 0
    for history_start, start, end in spans or ([(0, 0, 0)] if is_first_section else []):
        n_repeated = (
            0
            if is_first_section and start == 0
            else len(system_turns) + start - history_start
        )
        yield _build_window(
            system_turns + dialog_turns[history_start:end], n_repeated, budget
        )


def _build_window(turns: list[dict], n_repeated: int, budget: WindowBudget) -> dict:
    parts = [
        part for turn in turns for part in render(Turn(turn["role"], turn["text"]))
    ]
    end_offsets = list(accumulate(map(len, parts)))
    new_turn_spans = list(zip(turns, end_offsets[0::3], end_offsets[1::3]))[n_repeated:]
    n_tokens = sum(turn["tokens"] for turn in turns)
    return {
        "conv_id": turns[0]["conv_id"],
        "position": turns[n_repeated]["before"],
        "text": "".join(parts),
        "loss_spans": [
            (start, end)
            for turn, start, end in new_turn_spans
            if turn["role"] == "assistant"
        ],
        "n_repeated": n_repeated,
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.tokens,
        "is_spread": turns[0]["is_spread"],
    }
