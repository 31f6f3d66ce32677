"""Tests for guess cost estimation and secret detection. All credentials in this file are fake test values."""

import hashlib
import random
import re
from collections import Counter
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brewledger.llm.guess_cost import (
    PATTERN_KIND_BITS,
    KEYBOARD_LAYOUTS,
    WALK_START_BITS,
    GuessCostEstimator,
    brute_force_bits,
    keyboard_walk_costs,
)
from brewledger.llm.jobs import secret_findings
from brewledger.llm.secret_scan import (
    FIXED_RULES,
    find_secrets,
    redact_secrets,
    scan_secrets,
)
from brewledger.llm.tables import SCHEMAS
from tests.llm.samples import (
    count_rows,
    create_documents_df,
    create_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import measure_peak_memory

GUESSER = GuessCostEstimator()
STRONG, HEX, ACCESS = (
    "x9#Lq7vB2mZt",
    "3f9a0c7e5b1d8f2a6c4e0b9d7a",
    "AKIA" + "MADEUP0FOR0TESTS",
)
STRONG_SECRET_CONTEXTS = [
    f"pwd => '{STRONG}'",
    f"My Passphrase is {STRONG}.",
    f"tool --api-key {STRONG} --verbose",
    f"postgres://app:{STRONG}@db.example/main",
    f'{{"private_key": "{STRONG}"}}',
]
FRAGMENTS = [
    "password",
    "ToKen",
    "api_key",
    "apikey",
    "ſecret",
    *"\"' =:\né🙂",
    "abc",
    HEX[:13],
    ACCESS,
    "AKIA",
]


@pytest.mark.parametrize(
    "value, kinds",
    [
        ("P@ssw0rd", ["word"]),
        ("dragon31.12.1999", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("1234567890poiuytrewqasdfghjklkmnbvcxz", ["walk"]),
        ("k7Qk7Qk7Qk7Q", ["brute", "repeat"]),
        ("summer2024asdfgh%Z%", ["word", "date", "walk", "brute"]),
        (STRONG, ["brute"]),
        ("", []),
    ],
)
def test_explain_returns_expected_segment_kinds(value, kinds):
    assert [segment.kind for segment in GUESSER.explain(value)] == kinds


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            ["pass", "word", "1999", "12", "qwe", "r", "aa", "Z", "$", "abc"]
        ),
        max_size=6,
    )
)
def test_guess_cost_is_minimum_over_all_segmentations(parts):
    value = "".join(parts)
    patterns = list(GUESSER.patterns(value))

    @cache
    def min_cost(start: int) -> float:
        brute_force = [
            (end, (end - start) * brute_force_bits(value))
            for end in range(start + 1, len(value) + 1)
        ]
        keyboard_walks = [
            (
                end,
                start_bits
                + sum(list(keyboard_walk_costs(value[start:end], layout))[2:]),
            )
            for layout, start_bits in zip(KEYBOARD_LAYOUTS, WALK_START_BITS)
            for end in range(start + 3, len(value) + 1)
        ]
        candidates = (
            brute_force
            + keyboard_walks
            + [
                (pattern.end, pattern.bits)
                for pattern in patterns
                if pattern.start == start
            ]
        )
        return min(
            (PATTERN_KIND_BITS + bits + min_cost(end) for end, bits in candidates),
            default=0,
        )

    assert GUESSER.bits(value) == pytest.approx(min_cost(0))


@pytest.mark.parametrize("period", [31, 32, 33, 63, 64, 65, 1000])
@pytest.mark.parametrize("copies", [2, 4])
def test_repeated_substring_cost_is_counted_once_for_any_period(period, copies):
    substring = "".join(random.Random(period).choices("BEHKNZ#69", k=period))
    for prefix in ("", "é" * 7):
        assert (
            GUESSER.bits(prefix + substring * copies)
            < GUESSER.bits(prefix + substring) + 15
        )


def test_long_repetitive_value_uses_bounded_memory_per_character():
    value = "12" * 25_000
    bits, peak_bytes = measure_peak_memory(GUESSER.bits, value)
    assert bits < 30 and peak_bytes < 50 * len(value)


@pytest.mark.parametrize("text", STRONG_SECRET_CONTEXTS)
def test_only_hard_to_guess_values_are_reported_as_credentials(text):
    assert [
        (finding.kind, text[finding.start : finding.end])
        for finding in find_secrets(text, GUESSER)
    ] == [("credential", STRONG)]
    for placeholder in (
        "changeme",
        "xxxxxxxxxxxxxxxx",
        "Password2024",
        "qwertyuiop",
        "yourpasswordhere",
    ):
        assert find_secrets(text.replace(STRONG, placeholder), GUESSER) == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_fixed_rules_apply_minimum_length_after_matching(text):
    assignment_pattern = re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        re.I | re.A,
    )
    expected = {
        ("assign", *match.span())
        for match in assignment_pattern.finditer(text)
        if len(match[2]) >= 6
    }
    expected |= {
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    }
    expected |= {
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    }
    assert {
        finding[:3]
        for finding in find_secrets(text, GUESSER)
        if finding.kind in FIXED_RULES
    } == expected


def test_every_row_is_scanned_in_full(spark):
    texts = [
        *STRONG_SECRET_CONTEXTS,
        "Authorization: Bearer Zm9vYmFy8Qx7Lp2W",
        ACCESS,
        f"{generate_text(1, 30_000)} {HEX * 2000}",
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = [
        (row.doc_id, *map(tuple, row.findings))
        for row in scan_secrets(create_documents_df(spark, rows)).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, *find_secrets(text or "", GUESSER)) for doc_id, text in rows
    )
    assert sum(len(row) > 1 for row in actual) == len(texts)


def test_redaction_masks_only_secret_values(spark):
    docs_df = create_documents_df(
        spark,
        [
            (1, f'🙂 token = "{HEX}" and {ACCESS}, pwd: {STRONG}'),
            *make_edge_case_documents(),
        ],
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (1, '🙂 token = "[SECRET]" and [SECRET], pwd: [SECRET]'),
        *make_edge_case_documents(),
    ]
    assert count_rows(redacted_df, "doc_id", "text") == Counter(expected)
    assert scan_secrets(redacted_df).filter("size(findings) > 0").collect() == []
    assert (
        redact_secrets(create_documents_df(spark, [])).collect()
        == scan_secrets(create_documents_df(spark, [])).collect()
        == []
    )


def test_report_uses_code_point_offsets(spark, tmp_path):
    docs_df = create_df(
        spark, [(1, f"🙂 token={HEX}"), (2, None)], SCHEMAS["documents"]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    fixed_rule_spans = "assign:2:34,hex:8:34"
    assert [
        tuple(row[:6])
        for row in sorted(secret_findings(spark, str(tmp_path)).collect())
    ] == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(fixed_rule_spans.encode()).hexdigest(),
            f"{fixed_rule_spans},credential:8:34",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
