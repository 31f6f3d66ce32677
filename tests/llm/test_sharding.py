"""Tests for rendezvous sharding against a reference implementation, and for shard file round trips."""

import math
import re
import shutil
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from brewledger.llm.jobs import sharded_documents
from brewledger.llm.sharding import (
    audit_shards,
    equal_shard_weights,
    read_shards,
    read_slots,
    find_shard_moves,
    assign_shard,
    write_shards,
)
from tests.llm.samples import (
    count_rows,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    write_corpus,
)

ROWS = [
    *((doc_id, generate_text(doc_id % 50, 8)) for doc_id in range(600)),
    *make_edge_case_documents(),
]
SPARK_HASH_SEED = 42


def select_shard(key: int | None, weights: dict[int, float]) -> int:
    seed_hash = xxh64_intdigest(struct.pack("<q", 0), SPARK_HASH_SEED)
    fingerprint = (
        seed_hash if key is None else xxh64_intdigest(str(key).encode(), seed_hash)
    )
    hash_state = xxh64_intdigest(struct.pack("<Q", fingerprint), SPARK_HASH_SEED)

    def rendezvous_score(shard: int) -> float:
        return (
            -math.log(
                ((xxh64_intdigest(struct.pack("<i", shard), hash_state) >> 12) + 0.5)
                / 2**52
            )
            / weights[shard]
        )

    return min(weights, key=rendezvous_score)


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.fixture(scope="module")
def small_files(spark, tmp_path_factory) -> str:
    """Write three shards with at most 40 rows per file and return the output path."""
    rollover_session = spark.newSession()
    path = str(tmp_path_factory.mktemp("shards"))
    rollover_session.conf.set("spark.sql.files.maxRecordsPerFile", "40")
    write_shards(
        create_documents_df(rollover_session, ROWS), path, equal_shard_weights(3)
    )
    return path


def test_job_shard_assignments_match_reference(spark, tmp_path):
    result_df = sharded_documents(spark, write_corpus(tmp_path, documents=ROWS))
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            len(text) + 1,
            zlib.crc32(text),
            "key",
            *(select_shard(doc_id, equal_shard_weights(count)) for count in (16, 17)),
        )
        for doc_id, text in encoded_rows
    ]
    assert count_rows(
        result_df, "doc_id", "size", "text_crc32", "law", "shard", "grown_shard"
    ) == Counter(expected)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "string",
        "int",
        "bigint",
        "int",
    ]
    assert_contiguous_slots(result_df.collect())
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().analyzed().toString()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {3: 1, 10: 2.5, 11: 0, 40: 6.5}
    sizes = dict(
        spark.range(100_000).groupBy(assign_shard(col("id"), weights)).count().collect()
    )
    assert sizes == pytest.approx({3: 10_000, 10: 25_000, 40: 65_000}, rel=0.03)


@pytest.mark.parametrize(
    "change, side, shard, share",
    [
        ({8: 1}, "to_shard", 8, 1 / 9),
        ({2: 0}, "from_shard", 2, 1 / 8),
        ({5: 3}, "to_shard", 5, 3 / 10 - 1 / 8),
    ],
)
def test_rebalancing_moves_only_required_rows(spark, change, side, shard, share):
    moves_df = find_shard_moves(
        spark.range(100_000),
        equal_shard_weights(8),
        {**equal_shard_weights(8), **change},
        key="id",
    )
    assert dict(moves_df.groupBy(side).count().collect()) == pytest.approx(
        {shard: 100_000 * share}, rel=0.03
    )


def test_slots_are_independent_of_partitioning_and_file_rollover(spark, tmp_path):
    rollover_session = spark.newSession()
    rollover_session.conf.set("spark.sql.files.maxRecordsPerFile", "40")
    rollover_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_shards(
        create_documents_df(spark, ROWS), str(tmp_path / "one"), equal_shard_weights(3)
    )
    write_shards(
        create_documents_df(rollover_session, ROWS[::-1]),
        str(tmp_path / "many"),
        equal_shard_weights(3),
    )
    baseline_df, rollover_df = (
        read_shards(spark, str(tmp_path / name)) for name in ("one", "many")
    )
    assert count_rows(baseline_df, "*") == count_rows(rollover_df, "*")

    texts = {(row.shard, row.slot): row.text for row in baseline_df.collect()}
    for entry in pq.read_table(tmp_path / "many" / "manifest").to_pylist():
        file_table = pq.ParquetFile(
            tmp_path / "many" / "records" / f"shard={entry['shard']}" / entry["file"]
        ).read()
        slots = range(entry["first_slot"], entry["first_slot"] + entry["n_rows"])
        assert file_table["text"].to_pylist() == [
            texts[entry["shard"], slot] for slot in slots
        ]


def test_duplicate_rows_are_spread_across_write_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs_df = session.range(30_000, numPartitions=30).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'same' AS text"
    )
    write_shards(docs_df, str(tmp_path), equal_shard_weights(2))
    assert max(pq.read_table(tmp_path / "manifest")["n_rows"].to_pylist()) < 6_000
    assert_contiguous_slots(read_shards(spark, str(tmp_path)).collect())


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_round_trip_preserves_columns_and_replaces_existing_shard_and_slot(
    spark, tmp_path, rows
):
    extra_columns = {
        name: lit("extra")
        for name in ("slot", "file", "index", "first_slot", "_metadata")
    }
    docs_df = create_documents_df(spark, rows).withColumns(extra_columns)
    write_shards(docs_df, str(tmp_path), equal_shard_weights(4))
    actual_df = read_shards(spark, str(tmp_path))
    expected_df = docs_df.drop("shard", "slot")
    assert dict(actual_df.dtypes) == {
        **dict(expected_df.dtypes),
        "shard": "int",
        "slot": "bigint",
    }
    assert count_rows(actual_df, *expected_df.columns) == count_rows(expected_df, "*")
    assert count_rows(read_slots(spark, str(tmp_path), 1), "*") == count_rows(
        actual_df.where("shard = 1"), "*"
    )
    assert audit_shards(spark, str(tmp_path), equal_shard_weights(4)).collect() == []


def test_read_slots_prunes_files_outside_slot_range(spark, small_files):
    shard_rows = read_shards(spark, small_files).where("shard = 1").collect()
    for start, stop in [(39, 81), (150, 10**6), (10**6, 10**7)]:
        expected = Counter(tuple(row) for row in shard_rows if start <= row.slot < stop)
        assert (
            count_rows(read_slots(spark, small_files, 1, start, stop), "*") == expected
        )
    assert len(read_slots(spark, small_files, 1, 40, 41).inputFiles()) == 1


def test_audit_reports_missing_miscounted_and_unlisted_files(
    spark, small_files, tmp_path
):
    manifest = pq.read_table(
        f"{small_files}/manifest", filters=[("shard", "=", 0)]
    ).sort_by("first_slot")
    missing_file, truncated_file, duplicated_file = manifest["file"].to_pylist()[:3]
    shutil.copytree(
        small_files,
        tmp_path,
        ignore=shutil.ignore_patterns("*.crc"),
        dirs_exist_ok=True,
    )
    # Deliberately corrupt the copy for this test.
    shard_dir = tmp_path / "records" / "shard=0"
    (shard_dir / missing_file).unlink()
    pq.write_table(
        pq.ParquetFile(shard_dir / truncated_file).read().slice(1),
        shard_dir / truncated_file,
    )
    shutil.copy(shard_dir / duplicated_file, shard_dir / "again.parquet")
    problems = [
        (0, missing_file, "missing"),
        (0, truncated_file, "miscounted"),
        (0, "again.parquet", "unlisted"),
    ]
    assert count_rows(
        audit_shards(spark, str(tmp_path), equal_shard_weights(3)),
        "shard",
        "file",
        "problem",
    ) == Counter(problems)
    with pytest.raises(AnalysisException, match=missing_file):
        read_slots(spark, str(tmp_path), 0)


def test_audit_counts_misplaced_rows_under_different_weights(spark, small_files):
    files = audit_shards(spark, small_files, equal_shard_weights(4)).collect()
    assert {file.problem for file in files} == {"misplaced"}
    assert sum(file.n_misplaced for file in files) == sum(
        select_shard(doc_id, equal_shard_weights(4)) == 3 for doc_id, _ in ROWS
    )


@pytest.mark.parametrize(
    "weights", [{}, {0: 0}, {0: 1, 1: -1}, {0: math.nan}, {0: math.inf}]
)
def test_invalid_weights_are_rejected(spark, weights):
    with pytest.raises(ValueError):
        assign_shard(col("doc_id"), weights)
