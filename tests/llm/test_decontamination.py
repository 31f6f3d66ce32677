"""Test SimHash decontamination against a brute-force sliding-window comparison of every item and document."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from brewledger.llm import decontamination
from brewledger.llm.decontamination import (
    SEGMENT_SHINGLES,
    SimHashSettings,
    decontaminate,
    find_contamination,
    build_hamming_index,
    within_radius,
)
from tests.llm.samples import (
    count_rows,
    create_documents_df,
    replace_random_words,
    create_df,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_ITEMS = {
    1: generate_text(1, 14),
    2: generate_text(2, 37),
    3: generate_text(3, 90),
    4: "eins zwei drei vier fünf straße " * 4,
}


def extract_shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.upper())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def best_window(text: str, item: str) -> float:
    shingles = extract_shingles(text)
    item_counts = Counter(extract_shingles(item))
    vocab = {shingle: index for index, shingle in enumerate({*shingles, *item_counts})}
    encoded = np.array([vocab[shingle] for shingle in shingles], int)
    target = np.array([item_counts[shingle] for shingle in vocab])
    windows = (
        np.bincount(encoded[start : start + item_counts.total()], minlength=len(vocab))
        for start in range(len(shingles))
    )
    return max(
        (
            np.minimum(window, target).sum() / np.maximum(window, target).sum()
            for window in windows
        ),
        default=0,
    )


def create_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


def test_results_match_brute_force_sliding_window(spark):
    passages = [
        *BENCHMARK_ITEMS.values(),
        BENCHMARK_ITEMS[4].upper(),
        BENCHMARK_ITEMS[2].replace(" ", " | "),
        *(
            replace_random_words(BENCHMARK_ITEMS[3], seed, num_edits)
            for seed in range(3)
            for num_edits in (1, 5)
        ),
        " ".join(BENCHMARK_ITEMS[3].split()[:45]),
        "eins zwei drei vier fünf straße " * 2,
        f"{BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[2]}",
        "",
    ]
    texts = [
        f"{generate_text(10 + n, 40)} {passage} {generate_text(50 + n, 40)}"
        for n, passage in enumerate(passages)
    ]
    texts += [
        BENCHMARK_ITEMS[1],
        " ".join(BENCHMARK_ITEMS[3].split()[:84]),
        f"{generate_text(99, SEGMENT_SHINGLES - 20)} {BENCHMARK_ITEMS[3]}",
    ]
    rows = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    ).collect()

    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        matches = {
            item_id: score
            for item_id, text in BENCHMARK_ITEMS.items()
            if (score := best_window(texts[row.doc_id], text)) >= 0.8
        }
        assert (row.contaminated, row.n_items) == (bool(matches), len(matches))
        assert row.item_id == max(matches, key=matches.get, default=None)
        assert row.similarity == pytest.approx(max(matches.values(), default=0))
    assert sum(0.8 <= row.similarity < 1 for row in rows) >= 4


def test_detects_edited_items_when_benchmark_is_too_large_to_broadcast(
    cluster, monkeypatch
):
    probe_dfs = []

    def within_radius_spy(probes_df, index_df, settings):
        probe_dfs.append(probes_df)
        return within_radius(probes_df, index_df, settings)

    monkeypatch.setattr(decontamination, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(decontamination, "within_radius", within_radius_spy)
    instruction = "choose the best answer to the following question"
    items = [
        f"{instruction if n % 4 == 0 else ''} {generate_text(200 + n, 30 + 2 * n)}"
        for n in range(100)
    ]
    texts = [
        f"{generate_text(n, 20)} {replace_random_words(item, n, 1 + n % 5)} {generate_text(400 + n, 20)}"
        for n, item in enumerate(items)
    ]
    result_df = find_contamination(
        create_documents_df(cluster, enumerate(texts)),
        create_benchmark_df(cluster, enumerate(items)),
    )

    exact_scores = list(map(best_window, texts, items))
    assert [row.similarity for row in sorted(result_df.collect())] == pytest.approx(
        [x * (x >= 0.8) for x in exact_scores]
    )
    assert (
        sum(0.8 <= score < 0.85 for score in exact_scores) >= 10
        and sum(0.7 <= score < 0.8 for score in exact_scores) >= 10
    )
    (windows_df,) = probe_dfs
    assert not any("array" in dtype for _, dtype in windows_df.dtypes)
    assert windows_df.count() < sum(len(text.split()) for text in texts) / 4


def test_long_items_are_scored_over_their_full_length(spark):
    items = {
        1: generate_text(31, 260),
        2: generate_text(32, 262),
        3: generate_text(33, 2000),
        4: f"{generate_text(34, 90)} " * 4,
    }

    def get_prefix(item: int, num_words: int) -> str:
        return " ".join(items[item].split()[:num_words])

    passages = [
        (1, get_prefix(1, 135)),
        (2, get_prefix(2, 135)),
        (3, get_prefix(3, 256)),
        (2, items[2]),
        (4, items[4] * 2),
    ]
    passages += [
        (1, replace_random_words(items[1], 0, 3)),
        (2, replace_random_words(items[2], 0, 3)),
        (4, replace_random_words(items[4], 0, 2)),
    ]
    passages += [
        (3, replace_random_words(items[3], 0, 25)),
        (3, replace_random_words(items[3], 0, 70)),
    ]
    passages += [(3, get_prefix(3, 1850)), (4, get_prefix(4, 200))]
    texts = [
        f"{generate_text(n, 30)} {passage} {generate_text(70 + n, 30 * (n % 2))}"
        for n, (_, passage) in enumerate(passages)
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items.items()),
    )
    exact_scores = [
        best_window(text, items[item]) for text, (item, _) in zip(texts, passages)
    ]
    assert [row.similarity for row in sorted(result_df.collect())] == pytest.approx(
        [x * (x >= 0.8) for x in exact_scores]
    )
    assert sum(0.8 <= score < 1 for score in exact_scores) >= 5


def test_detects_short_items_and_items_without_spaces(spark):
    items = [
        (1, "Who wrote Don Quixote?"),
        (2, "中国的首都是哪里？请回答。"),
        (3, "Zugzwang"),
    ]
    texts = [
        "Say, who WROTE don Quixote",
        "问题中国的首都是哪里，请回答好吗",
        "zugzwang!",
        "Who wrote Don Juan?",
        "中国的首都很大",
    ]
    result_df = find_contamination(
        create_documents_df(spark, enumerate(texts)), create_benchmark_df(spark, items)
    )
    assert [row.item_id for row in sorted(result_df.collect())] == [1, 2, 3, None, None]


def test_decontaminate_filters_edge_case_rows_independently_and_preserves_schema(spark):
    long_item = generate_text(7, 700)
    items = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, BENCHMARK_ITEMS[2]),
        (5, None),
        (6, ""),
        (7, "?!"),
        (8, long_item),
    ]
    clean_rows = [*make_edge_case_documents(), (1, generate_text(20, 30))]
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[1]),
        (1, BENCHMARK_ITEMS[1]),
        (None, f"See {BENCHMARK_ITEMS[2]}"),
        (2, f"{generate_text(21, 500)} {long_item}"),
    ]
    docs_df = create_documents_df(spark, clean_rows + contaminated_rows)
    result_df = decontaminate(docs_df, create_benchmark_df(spark, items))
    assert result_df.dtypes == docs_df.dtypes
    assert count_rows(result_df, "doc_id", "text") == Counter(clean_rows)


def test_handles_empty_inputs_and_plan_has_no_python_udfs(spark):
    no_benchmark_df = find_contamination(
        create_documents_df(spark, [(1, BENCHMARK_ITEMS[1]), (2, None)]),
        create_benchmark_df(spark, []),
    )
    assert count_rows(no_benchmark_df, "*") == Counter(
        [(1, False, 0, None, 0), (2, False, 0, None, 0)]
    )
    no_docs_df = find_contamination(
        create_documents_df(spark, []),
        create_benchmark_df(spark, BENCHMARK_ITEMS.items()),
    )
    assert no_docs_df.collect() == []
    assert not re.search(
        "Python|Arrow|Pandas", no_docs_df._jdf.queryExecution().analyzed().toString()
    )


def test_hamming_index_returns_exactly_the_fingerprints_within_radius(spark):
    settings = SimHashSettings()
    rng = random.Random(0)

    def to_signed(bits: int) -> int:
        return int.from_bytes(bits.to_bytes(8), signed=True)

    targets = [rng.getrandbits(64) for _ in range(20)]
    fingerprints = {
        t ^ sum(1 << bit for bit in rng.sample(range(64), flips))
        for t in targets
        for flips in range(20)
    }
    items_df = create_df(
        spark, [(9, to_signed(target)) for target in targets], "size int, target long"
    )
    index_df = build_hamming_index(items_df.select("size", "target"), settings)
    probes_df = create_df(
        spark,
        [(9, to_signed(value)) for value in fingerprints],
        "size int, fingerprint long",
    )
    expected = [
        (to_signed(f), to_signed(t))
        for f in fingerprints
        for t in targets
        if (f ^ t).bit_count() <= settings.radius
    ]
    result_df = within_radius(
        probes_df.select("size", "fingerprint"), index_df, settings
    )
    assert count_rows(result_df, "fingerprint", "target") == Counter(expected)
