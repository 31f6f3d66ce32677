"""Helpers for building column lists and window specs."""

from collections.abc import Mapping

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, create_map, lit, try_element_at

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, passing Columns through as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column with its keyword, so output names come first in a long `select` or `agg`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def map_literals(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `value` in a small literal mapping, returning null for missing keys."""
    entries = [lit(item) for pair in mapping.items() for item in pair]
    return (
        try_element_at(create_map(*entries), as_column(value)) if entries else lit(None)
    )


def is_true(condition: ColumnOrName) -> Column:
    """Convert a nullable condition to a boolean flag, treating null as false."""
    return as_column(condition).eqNullSafe(True)


def global_window() -> WindowSpec:
    """Return an unpartitioned window. It runs in one task, so use it only on monthly or per-category aggregates."""
    return Window.partitionBy()
