"""Helpers for building small tables and for comparing results."""

import math
import multiprocessing
import tracemalloc
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ProcessPoolExecutor
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from brewledger.sources.raw import RAW_SCHEMAS, get_table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Create an Arrow table from rows and a flat DDL schema. Dates and timestamps may be ISO strings."""
    rows = list(rows)
    columns = {}
    for index, (name, dtype) in enumerate(field.split() for field in schema.split(",")):
        parse = PARSERS.get(dtype, str)
        values = [
            parse(row[index]) if isinstance(row[index], str) else row[index]
            for row in rows
        ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a flat DDL schema. Dates and timestamps may be ISO strings."""
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_raw(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all raw tables to a directory and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in RAW_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the raw tables in a directory."""
    with duckdb.connect() as connection:
        for name in RAW_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{get_table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def collect_records(df: DataFrame) -> list[dict]:
    """Collect all rows of a DataFrame as dictionaries."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with dates as ISO strings."""
    rows = collect_records(df.select(*columns) if columns else df)
    tuples = [
        tuple(
            value.isoformat() if isinstance(value, date) else value
            for value in row.values()
        )
        for row in rows
    ]
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and comparing floats within tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not _is_unsortable(field.type)
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        for index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            if actual_value != expected_value and not _is_close(
                actual_value, expected_value, tolerance
            ):
                raise AssertionError(
                    f"{name} is {actual_value!r}, not {expected_value!r}, in {actual.slice(index, 1).to_pylist()}"
                )


def measure_peak_memory(function: Callable, *arguments: object) -> tuple[object, int]:
    """Return a call's result and peak memory in bytes. Runs in a new process to exclude other threads' allocations."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(_call_with_tracemalloc, function, *arguments).result()


def _call_with_tracemalloc(
    function: Callable, *arguments: object
) -> tuple[object, int]:
    tracemalloc.start()
    return function(*arguments), tracemalloc.get_traced_memory()[1]


def _is_unsortable(dtype: pa.DataType) -> bool:
    return pa.types.is_floating(dtype) or pa.types.is_nested(dtype)


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    are_numbers = isinstance(actual, float) and expected is not None
    return are_numbers and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=tolerance
    )
