"""End-to-end pipeline tests on a corpus with one synthetic test case per stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from brewledger.llm.tables import SCHEMAS
from tests.llm.samples import (
    BYTE_BPE,
    count_rows,
    replace_random_words,
    create_df,
    get_reference_token_ids,
    generate_text,
)


def write_corpus(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        create_df(spark, tables.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_is_applied_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(500, 30)
    prefix = generate_text(501, 400)
    clean = [(n, generate_text(n, 100 + 4 * n)) for n in range(100)] + [
        (None, generate_text(502, 200))
    ]
    low_quality = [
        (100 + n, generate_text(100 + n, 100).upper().replace(" ", "!! "))
        for n in range(30)
    ] + [(130, None), (131, "")]
    duplicates = [
        clean[1],
        (200, clean[2][1]),
        (201, replace_random_words(clean[50][1], 0, 2)),
    ]
    contaminated = [
        (300, f"{generate_text(503, 100)} {benchmark_text} {generate_text(504, 100)}")
    ]
    # The password is a fake test value.
    with_secret = [(400, f"{prefix} password=hjKwqzpv")]
    redacted = [(400, f"{prefix} password=[SECRET]")]
    labels = [(doc_id, int(doc_id < 100), None) for doc_id in range(130)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents=clean + low_quality + duplicates + contaminated + with_secret,
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    sequences = (
        corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")
        .orderBy("start")
        .collect()
    )

    expected_by_stage = [
        clean + duplicates + contaminated + with_secret,
        clean + contaminated + with_secret,
        clean + with_secret,
        clean + redacted,
    ]
    for (stage, _), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_df = spark.read.parquet(f"{data_dir}/out/{stage}")
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert count_rows(stage_df, "doc_id", "text") == Counter(expected)
    assert stage_df.filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    for (doc_id, _), ids in zip(
        expected_by_stage[-1],
        get_reference_token_ids(BYTE_BPE, (text for _, text in expected_by_stage[-1])),
    ):
        packed = b"".join(row.ids for row in sequences if row.doc_id == doc_id)
        assert np.frombuffer(packed, "<u4").tolist() == [*ids, 0]


def test_every_stage_processes_long_text_without_truncation(spark, tmp_path):
    benchmark_text = generate_text(500, 30)
    body = generate_text(1, 40_000)
    # The password is a fake test value.
    rows = [
        (1, f"{body} password=hjKwqzpv"),
        (2, replace_random_words(body, 0, 20)),
        (3, f"{generate_text(2, 40_000)} {benchmark_text}"),
    ]
    sequences_df = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, benchmark_text)]),
    )
    packed = b"".join(row.ids for row in sequences_df.orderBy("start").collect())
    assert np.frombuffer(packed, "<u4").tolist() == [
        *get_reference_token_ids(BYTE_BPE, [f"{body} password=[SECRET]"])[0],
        0,
    ]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).collect() == []
