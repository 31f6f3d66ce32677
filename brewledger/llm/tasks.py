"""Helpers for running this package's NumPy kernels inside Spark tasks, on batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brewledger.sources.folders import Folder
from brewledger.sources.scratch import create_scratch_dir

ColumnBatch = Mapping[str, object]

SLICE_BYTES = 1 << 20
LIBRARY_ARCHIVE = "brewledger.zip"
LIBRARY_UPLOAD_LOCK = Lock()


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, so other columns cannot collide with temporary ones or be sent to Python."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def map_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Stream each partition's Arrow batches through `kernel`, which yields the columns of `schema` by name."""
    arrow_schema = _prepare_kernel(df.sparkSession, schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in kernel(batch for batch in batches if batch.num_rows)
        )

    return df.mapInArrow(apply_kernel, schema)


def map_texts(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply `kernel` to batches of whole rows, each holding about a megabyte of `text`."""
    return map_partitions(
        df, lambda batches: map(kernel, slice_text_batches(batches)), schema
    )


def per_text(
    docs: DataFrame, kernel: Callable[[pa.Array], object], result_type: str
) -> Column:
    """Return a column with the result of `kernel` for each full `text` in `docs`. Only `text` is sent to Python."""
    arrow_schema = _prepare_kernel(docs.sparkSession, f"value {result_type}")

    def run(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch([texts], ["text"])])
        return pa.concat_arrays(
            [
                _to_record_batch({"value": kernel(batch["text"])}, arrow_schema)[
                    "value"
                ]
                for batch in slices
            ]
        )

    return arrow_udf(run, result_type)(text_or_empty())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply `kernel` to each group. The caller is responsible for bounding the group size."""
    arrow_schema = _prepare_kernel(df.sparkSession, schema)

    def apply_kernel(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_to_record_batch(kernel(group), arrow_schema)])

    return df.groupBy(*keys).applyInArrow(apply_kernel, schema)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each slice has at most `max_bytes` in `columns`, excluding its last row."""
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // max_bytes
        boundaries = [
            0,
            *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(),
            batch.num_rows,
        ]
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )


def _to_record_batch(columns: ColumnBatch, layout: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values: object, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in layout],
        schema=layout,
    )


def _prepare_kernel(spark: SparkSession, schema: str) -> pa.Schema:
    """Ship the library to the executors once per application, and convert the kernel's output schema to Arrow."""
    with LIBRARY_UPLOAD_LOCK:
        if not any(
            file.endswith(f"/{LIBRARY_ARCHIVE}")
            for file in spark.sparkContext.listFiles
        ):
            spark.sparkContext.addPyFile(
                Folder(spark, create_scratch_dir(spark)).write(
                    LIBRARY_ARCHIVE, _zip_library()
                )
            )
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
