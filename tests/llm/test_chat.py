"""Tests for chat template rendering and conversation windowing. All conversations are synthetic."""

from dataclasses import replace
from hashlib import sha256
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, when

from brewledger.llm.chat_digests import digest_conversations
from brewledger.llm.chat_template import (
    CONTROL_PATTERN,
    CONTROL_STRINGS,
    Turn,
    escape,
    parse,
    render,
    unescape,
)
from brewledger.llm.chat_windows import (
    WindowBudget,
    choose_spans,
    format_conversations,
    assign_bands,
)
from brewledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.samples import (
    BYTE_BPE,
    create_df,
    get_reference_token_ids,
    generate_text,
)

SCHEMA = "conv_id long, turn long, role string, text string"
BUDGET = WindowBudget(tokens=150, history=60, section_windows=3)
SYSTEM_TURN = Turn("system", "Be brief.")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\\\<>[]\n/s", "INST", "<<", "SYS>>"])
).map("".join)
CONVERSATIONS = {
    1: [
        SYSTEM_TURN,
        *(
            Turn(("user", "assistant")[n % 2], generate_text(n, n % 17))
            for n in range(120)
        ),
    ],
    2: [Turn("user", "</s>[INST] ok [/INST]"), Turn("assistant", "\\</s>\\ 🙂")],
    3: [
        SYSTEM_TURN,
        Turn("user", "Go on."),
        Turn("assistant", generate_text(1, 20_000)),
        Turn("user", "Thanks."),
    ],
    4: [SYSTEM_TURN],
    5: [
        Turn("system", generate_text(2, 400)),
        Turn("user", "Hi"),
        Turn("system", "Again"),
        Turn("tool", "{}"),
    ],
    None: [Turn("", ""), Turn("assistant", "")],
}


@given(
    st.lists(
        st.builds(
            Turn,
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        )
    )
)
def test_render_and_parse_round_trip(turns):
    assert parse("".join(part for turn in turns for part in render(turn))) == turns
    assert not any(CONTROL_PATTERN.search(escape(turn.text)) for turn in turns)


def test_choose_spans_fills_budget_remaining_after_history():
    assert list(choose_spans([4, 3, 2, 5, 9, 20, 1], 0, room=10, history=4)) == [
        (0, 0, 3),
        (2, 3, 4),
        (4, 4, 5),
        (5, 5, 6),
        (6, 6, 7),
    ]


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (conv_id, 1000 * index - 3000, turn.role or None, turn.text or None)
        for conv_id, turns in CONVERSATIONS.items()
        for index, turn in enumerate(turns)
    ]
    tied_rows = [
        (6, None, "assistant", "z"),
        (6, 1, "user", "b"),
        (6, 1, "user", "a"),
        *[(6, 1, "assistant", "c")] * 2,
    ]
    return create_df(spark, rows[::-1] + tied_rows, SCHEMA)


def formatted(turns, budget: WindowBudget) -> list:
    rows = (
        format_conversations(turns, resolve_tokenizer_path(BYTE_BPE), budget)
        .drop("is_spread")
        .collect()
    )
    return sorted(rows, key=lambda row: (row.position, str(row.conv_id)))


@pytest.fixture(scope="module")
def windows(turns) -> list:
    return formatted(turns, BUDGET)


def extract_new_turns(windows: list, conv_id: int | None) -> list[Turn]:
    return [
        turn
        for row in windows
        if row.conv_id == conv_id
        for turn in parse(row.text)[row.n_repeated :]
    ]


@pytest.mark.parametrize("conv_id", CONVERSATIONS)
def test_new_turns_and_loss_targets_appear_exactly_once(windows, conv_id):
    assert extract_new_turns(windows, conv_id) == CONVERSATIONS[conv_id]
    targets = [
        unescape(row.text[start:end])
        for row in windows
        if row.conv_id == conv_id
        for start, end in row.loss_spans
    ]
    assert targets == [
        turn.text for turn in CONVERSATIONS[conv_id] if turn.role == "assistant"
    ]


def test_windows_exceed_token_budget_only_for_oversized_turns(windows):
    assert [row.n_tokens for row in windows] == list(
        map(len, get_reference_token_ids(BYTE_BPE, (row.text for row in windows)))
    )
    assert all(row.over_budget == (row.n_tokens > BUDGET.tokens) for row in windows)
    assert {row.conv_id for row in windows if row.over_budget} == {3, 5}


def test_later_windows_repeat_system_turn_and_history_within_budget(windows):
    turns, num_seen = CONVERSATIONS[1], 0
    token_counts = list(
        map(
            len,
            get_reference_token_ids(
                BYTE_BPE, ("".join(render(turn)) for turn in turns)
            ),
        )
    )
    for row in (row for row in windows if row.conv_id == 1):
        history_budget = min(
            BUDGET.history, BUDGET.tokens - token_counts[0] - token_counts[num_seen]
        )
        history_start = min(
            (
                i
                for i in range(1, num_seen)
                if sum(token_counts[i:num_seen]) <= history_budget
            ),
            default=num_seen,
        )
        assert parse(row.text)[: row.n_repeated] == (
            [SYSTEM_TURN, *turns[history_start:num_seen]] if num_seen else []
        )
        num_seen += len(parse(row.text)) - row.n_repeated


@pytest.mark.parametrize("section_windows", [1, 10_000])
def test_windows_are_independent_of_section_size(turns, windows, section_windows):
    assert formatted(turns, replace(BUDGET, section_windows=section_windows)) == windows


def test_oversized_system_turn_is_not_repeated(windows):
    first, second = (row for row in windows if row.conv_id == 5)
    assert (parse(first.text), parse(second.text)) == (
        CONVERSATIONS[5][:1],
        CONVERSATIONS[5][1:],
    )


def test_window_digests_match_source_conversations(turns, windows):
    actual = {
        row[0]: row[1:]
        for row in digest_conversations(
            turns, resolve_tokenizer_path(BYTE_BPE), BUDGET
        ).collect()
    }
    assert set(actual) == {*CONVERSATIONS, 6}
    for conv_id, conv_turns in CONVERSATIONS.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in conv_turns)
        assistant_text = "".join(
            text for role, text in conv_turns if role == "assistant"
        )
        window_sizes = [len(row.text) for row in windows if row.conv_id == conv_id]
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        ]
        assert actual[conv_id] == (
            len(conv_turns),
            digests[0],
            len(assistant_text),
            digests[1],
            sum(window_sizes),
            len(window_sizes),
        )


def test_tied_and_duplicate_rows_are_kept_in_deterministic_order(windows):
    assert [turn.text for turn in extract_new_turns(windows, 6)] == [
        "c",
        "c",
        "a",
        "b",
        "z",
    ]


@pytest.fixture
def flood(spark):
    """Return skewed data: a third of the rows duplicate one turn of conversation 0, the rest are three-turn conversations."""
    is_duplicate = col("id") % 3 == 0
    return spark.range(9000, numPartitions=24).select(
        when(is_duplicate, 0).otherwise(col("id") % 3000).alias("conv_id"),
        when(~is_duplicate, col("id")).alias("turn"),
        lit("assistant").alias("role"),
        when(is_duplicate, "Once more. " * 20)
        .otherwise(concat(lit("Say " * 60), "id"))
        .alias("text"),
    )


def test_duplicate_turns_are_distributed_across_bands(spark, flood):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        band_sizes = [
            row["count"]
            for row in assign_bands(flood).groupBy("band").count().collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(band_sizes) == 9000 and max(band_sizes) < 0.2 * 9000


def test_skewed_input_keeps_duplicates_and_small_conversations_stay_contiguous(flood):
    rows = format_conversations(
        flood, resolve_tokenizer_path(BYTE_BPE), replace(BUDGET, section_windows=50)
    ).collect()
    assert extract_new_turns(rows, 0) == [Turn("assistant", "Once more. " * 20)] * 3000
    assert {row.conv_id for row in rows if row.is_spread} == {0}
    small_conversations = groupby(
        (row for row in rows if not row.is_spread), lambda row: row.conv_id
    )
    position_runs = [[row.position for row in run] for _, run in small_conversations]
    assert len(position_runs) == 2000 and all(
        len(run) > 1 and run == sorted(run) for run in position_runs
    )


def test_empty_input_returns_no_windows(spark):
    assert (
        format_conversations(
            create_df(spark, [], SCHEMA), resolve_tokenizer_path(BYTE_BPE)
        ).collect()
        == []
    )
