"""Flat CSV datasets for dashboard tools."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import format_string, regexp_replace, rint, when
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructType

from brewledger.functions.numeric import OUTPUT_SIGNIFICANT_DIGITS, round_significant

DATASET_ID_PATTERN = re.compile(r"[A-Za-z0-9_-]{1,64}")

# Use RFC 4180 quoting and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExportError(Exception):
    """Raised when a dataset cannot be exported with its declared ID and schema."""


def write_csv(df: DataFrame, folder: str, dataset_id: str, schema: str) -> None:
    """Write the columns in schema order to the new directory `<folder>/<dataset_id>`.

    A small dataset is written as a single sorted file so that exports can be diffed line by line.
    """
    declared_schema = StructType.fromDDL(schema)
    _validate_dataset(df, dataset_id, declared_schema)
    output_columns = [
        (
            _format_number(field.name).alias(field.name)
            if isinstance(field.dataType, DoubleType | FloatType)
            else field.name
        )
        for field in declared_schema
    ]
    sorted_df = (
        df.to(declared_schema)
        .hint("rebalance")
        .sortWithinPartitions(*declared_schema.names)
    )
    sorted_df.select(*output_columns).write.options(**CSV_OPTIONS).csv(
        f"{folder}/{dataset_id}"
    )


def read_csv(
    spark: SparkSession, folder: str, dataset_id: str, schema: str
) -> DataFrame:
    """Read an exported dataset, validating its header and values against the schema. Empty values become null."""
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(f"{folder}/{dataset_id}")


def _validate_dataset(
    df: DataFrame, dataset_id: str, declared_schema: StructType
) -> None:
    if not DATASET_ID_PATTERN.fullmatch(dataset_id):
        raise ExportError(
            f"Dataset id {dataset_id!r} does not match {DATASET_ID_PATTERN.pattern}"
        )
    if undeclared := sorted(set(df.columns) - set(declared_schema.names)):
        raise ExportError(f"Dataset {dataset_id} has undeclared columns: {undeclared}")
    if missing := sorted(set(declared_schema.names) - set(df.columns)):
        raise ExportError(f"Dataset {dataset_id} lacks declared columns: {missing}")
    if nested := [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]:
        raise ExportError(f"Dataset {dataset_id} has nested values in: {nested}")


def _format_number(column: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    number = round_significant(column) + 0.0
    padded = format_string(f"%.{OUTPUT_SIGNIFICANT_DIGITS}g", number)
    trimmed = regexp_replace(padded, r"^([^e]*?)\.?0*(e.*)?$", "$1$2")
    return when(number == rint(number), format_string("%.0f", number)).when(
        number.isNotNull(), trimmed
    )
