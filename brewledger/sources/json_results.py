"""Read and write analysis results as standards-compliant JSON Lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, transform, transform_values, when
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from brewledger.functions.numeric import finite_or_null


def write_json(df: DataFrame, path: str) -> None:
    """Write records to a new path with ISO dates and explicit nulls, replacing NaN and infinity with null."""
    columns = [
        _nullify_non_finite(col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    ]
    df.select(*columns).write.json(path, ignoreNullFields=False)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read JSON records, failing on any that do not match the schema instead of returning a row of nulls."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def _nullify_non_finite(column: Column, data_type: DataType) -> Column:
    match data_type:
        case DoubleType() | FloatType():
            return finite_or_null(column)
        case ArrayType():
            return transform(
                column,
                lambda element: _nullify_non_finite(element, data_type.elementType),
            )
        case MapType():
            return transform_values(
                column, lambda _, value: _nullify_non_finite(value, data_type.valueType)
            )
        case StructType():
            fields = [
                _nullify_non_finite(column[field.name], field.dataType).alias(
                    field.name
                )
                for field in data_type
            ]
            return when(column.isNotNull(), struct(*fields))
    return column
