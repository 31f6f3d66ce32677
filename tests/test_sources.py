"""Tests for versioned publishing, table I/O, and round trips through each file format."""

import csv
import json
import math
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, create_map, lit, struct
from brewledger.sources.csv_datasets import ExportError, read_csv, write_csv
from brewledger.sources.folders import VersionedOutput
from brewledger.sources.json_results import read_json, write_json
from brewledger.sources.parquet import write_table
from brewledger.sources.raw import read_raw, get_table_path, validate_raw_schema
from brewledger.sources.scratch import create_scratch_dir, get_checkpoint_dir
from tests.support import create_df, collect_sorted_tuples

STORE = ("S1", "Lakeside", "2024-01-01")


def test_only_published_versions_are_visible_to_readers(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path / "report"))
    with pytest.raises(FileNotFoundError):
        output.current_path()
    with output.draft("monday") as first_path:
        assert output.latest() is None
    with pytest.raises(KeyError), output.draft("tuesday") as failed_path:
        Path(failed_path).mkdir()
        raise KeyError
    assert (output.current_path(), output.latest().label) == (first_path, "monday")
    with output.draft("tuesday") as retry_path:
        assert retry_path != failed_path
    assert [version.path for version in output.history()] == [retry_path, first_path]


def test_partitioned_table_round_trips(spark, tmp_path):
    df = create_df(
        spark, "month date, id int", [("2024-01-01", 1), ("2024-02-01", 2), (None, 3)]
    )
    assert collect_sorted_tuples(
        write_table(df, str(tmp_path / "t"), partition_by=["month"])
    ) == collect_sorted_tuples(df)
    assert (tmp_path / "t" / "month=2024-02-01").is_dir()


def test_json_writes_non_finite_values_as_null_and_round_trips(spark, tmp_path):
    df = create_df(
        spark,
        "day date, x double",
        [("2024-02-29", 0.1 + 0.2), ("2024-03-01", math.nan), (None, math.inf)],
    )
    nested_df = df.withColumn(
        "deep", struct(array("x").alias("xs"), create_map(lit("k"), "x").alias("by"))
    )
    write_json(nested_df, str(tmp_path / "out"))
    records = [
        json.loads(line)
        for part_file in (tmp_path / "out").glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert {
        "day": "2024-03-01",
        "x": None,
        "deep": {"xs": [None], "by": {"k": None}},
    } in records
    reloaded_df = read_json(spark, str(tmp_path / "out"), df.schema)
    assert collect_sorted_tuples(reloaded_df) == [
        (None, None),
        ("2024-02-29", 0.1 + 0.2),
        ("2024-03-01", None),
    ]


def test_csv_formats_values_and_round_trips(spark, tmp_path):
    formatted_numbers = {
        100.0: "100",
        -0.0: "0",
        1 / 3: "0.3333333333",
        -12345678.5: "-12345678.5",
        99.999999999999: "100",
        1234567890123.0: "1234567890000",
        2.5e-10: "2.5e-10",
        1e-7: "1e-07",
        math.inf: "",
        math.nan: "",
        None: "",
    }
    schema = "n int, x double, label string, flag boolean, day date"
    label = ' Ñ, "quoted"\nback\\slash '
    df = create_df(
        spark,
        schema,
        [(n, x, label, True, "2024-02-29") for n, x in enumerate(formatted_numbers)],
    )
    write_csv(df.select(*df.columns[::-1]), str(tmp_path), "cells", schema)
    (part_file,) = (tmp_path / "cells").glob("*.csv")
    with part_file.open(encoding="utf-8", newline="") as file:
        header, *csv_rows = csv.reader(file)
    assert header == df.columns
    assert csv_rows == [
        [str(n), text, label, "true", "2024-02-29"]
        for n, text in enumerate(formatted_numbers.values())
    ]
    reloaded_rows = collect_sorted_tuples(
        read_csv(spark, str(tmp_path), "cells", schema), "n", "x", "label"
    )
    assert reloaded_rows == [
        (n, float(text) if text else None, label)
        for n, text in enumerate(formatted_numbers.values())
    ]


def test_csv_writes_header_for_empty_dataset(spark, tmp_path):
    write_csv(spark.range(0), str(tmp_path), "none", "id bigint")
    assert [
        part_file.read_text() for part_file in (tmp_path / "none").glob("*.csv")
    ] == ["id\n"]


@pytest.mark.parametrize(
    "dataset_id, columns, schema",
    [
        ("../elsewhere", ["id"], "id bigint"),
        ("x" * 65, ["id"], "id bigint"),
        ("undeclared", ["id", "1 AS extra"], "id bigint"),
        ("missing", ["id"], "id bigint, name string"),
        ("nested", ["array(id) AS ids"], "ids array<bigint>"),
    ],
)
def test_csv_rejects_invalid_datasets(spark, tmp_path, dataset_id, columns, schema):
    with pytest.raises(ExportError):
        write_csv(
            spark.range(1).selectExpr(*columns), str(tmp_path), dataset_id, schema
        )
    assert not any(tmp_path.iterdir())


def test_raw_schema_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    string_columns = {"order_id": ["O"], "product_sku": ["A"], "note": ["x"]}
    numeric_columns = {
        "quantity": pa.array([2], pa.int16()),
        "unit_price": pa.array([1.5], pa.float32()),
    }
    pq.write_table(
        pa.table(string_columns | numeric_columns),
        get_table_path(str(tmp_path), "shop_order_lines"),
    )
    validate_raw_schema(spark, str(tmp_path), "shop_order_lines")
    assert collect_sorted_tuples(
        read_raw(spark, str(tmp_path), "shop_order_lines")
    ) == [("O", "A", 2, 1.5)]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = create_scratch_dir(spark)
    second_dir = create_scratch_dir(spark)
    assert first_dir != second_dir and first_dir.startswith(get_checkpoint_dir(spark))


def mock_session_without_checkpoint_dir(master, configured_dir=None):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": configured_dir}
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        get_checkpoint_dir(
            mock_session_without_checkpoint_dir(master, "hdfs:///shared")
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_session_without_checkpoint_dir(master))


def test_local_session_defaults_to_temporary_checkpoint_dir():
    session = mock_session_without_checkpoint_dir("local[2]")
    get_checkpoint_dir(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()
