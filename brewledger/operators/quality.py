"""Declarative data quality checks. Each can list its violations, and any number can be evaluated in one job."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from brewledger.functions.columns import alias_columns
from brewledger.operators.frames import (
    disable_broadcast,
    labels,
    estimate_partition_count,
    union_all,
)

Tables = Mapping[str, DataFrame]
MAX_ERROR_EXAMPLES = 5


class DataCheckError(Exception):
    """Raised when data fails a check that must pass before it is used downstream or published."""


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    kind: ClassVar[str] = "not_null"
    table: str
    column: str

    def offends(self) -> Column:
        """Return a predicate that is true where the column is null."""
        return isnull(self.column)

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows where the column is null."""
        return tables[self.table].filter(self.offends())


@dataclass(frozen=True)
class AcceptedValues:
    """Check that a column contains only the accepted values or null."""

    kind: ClassVar[str] = "accepted"
    table: str
    column: str
    values: tuple[str, ...]

    def offends(self) -> Column:
        """Return a predicate that is true where the value is not accepted."""
        return ~col(self.column).isin(*self.values)

    def violations(self, tables: Tables) -> DataFrame:
        """Return the rows whose value is not accepted."""
        return tables[self.table].filter(self.offends())


@dataclass(frozen=True)
class Unique:
    """Check that a single or composite key has no duplicates. Keys that are entirely null are left to `NotNull`."""

    kind: ClassVar[str] = "unique"
    table: str
    key: tuple[str, ...]

    @property
    def column(self) -> str:
        """The comma-separated key columns, as shown in reports."""
        return ",".join(self.key)

    def keys(self, tables: Tables) -> DataFrame:
        """Select the key columns, dropping rows where all of them are null."""
        return tables[self.table].select(*self.key).dropna(how="all")

    def violations(self, tables: Tables) -> DataFrame:
        """Return each duplicate key with its `count`."""
        return self.keys(tables).groupBy(*self.key).count().filter(col("count") > 1)


@dataclass(frozen=True)
class References:
    """Check that every non-null foreign key exists in the parent table."""

    kind: ClassVar[str] = "references"
    table: str
    column: str
    parent: str
    parent_key: str

    def violations(self, tables: Tables) -> DataFrame:
        """Return the orphan rows, whose foreign key has no match in the parent table."""
        parent_keys = tables[self.parent].select(
            col(self.parent_key).alias(self.column)
        )
        return (
            tables[self.table]
            .filter(isnotnull(self.column))
            .join(parent_keys, self.column, "left_anti")
        )


# Row-level checks.
ValueCheck = NotNull | AcceptedValues
Check = ValueCheck | Unique | References


class WriteResult(NamedTuple):
    """A written table with its row count and the violation count of each check."""

    table: DataFrame
    row_count: int
    violations: dict[ValueCheck, int]


def write_with_checks(
    df: DataFrame, checks: Sequence[ValueCheck], write: Callable[[DataFrame], DataFrame]
) -> WriteResult:
    """Write `df`, counting rows and violations in the same pass. `write` must write the rows exactly once.

    The metrics are collected in the write tasks, where Spark counts only one attempt per task, so they stay exact if
    an executor is lost. `write` must therefore not add another shuffle.
    """
    observation = Observation()
    counts = {f"check_{i}": count_if(check.offends()) for i, check in enumerate(checks)}
    table = write(
        df.observe(observation, *alias_columns(row_count=F.count("*"), **counts))
    )
    metrics = observation.get
    return WriteResult(
        table,
        metrics["row_count"],
        {check: metrics[name] for check, name in zip(checks, counts)},
    )


def run_checks(
    tables: Tables, checks: Sequence[Check], enforced: Collection[Check] = ()
) -> DataFrame:
    """Return one row per check with its `violations` count: failing rows, or duplicate keys for `Unique`.

    Checks of the same type share shuffles, so the number of stages does not grow with the number of checks, and all
    value checks on a table share one scan. Checks in `enforced` must have already passed on these same tables and are
    reported without being re-evaluated. A DataFrame registered under several names is checked only once.
    """
    table_name_by_id = {id(table): name for name, table in tables.items()}
    canonical_checks = [
        replace(check, table=table_name_by_id[id(tables[check.table])])
        for check in checks
    ]
    checks_by_id = {canonical_checks.index(check): check for check in canonical_checks}
    passed = [
        canonical
        for check, canonical in zip(checks, canonical_checks)
        if check in enforced
    ]
    pending = {
        check_id: check
        for check_id, check in checks_by_id.items()
        if check not in passed
    } or checks_by_id
    violation_dfs = []
    for check_type, find_violations in (
        (ValueCheck, _value_violations),
        (Unique, _uniqueness_violations),
        (References, _foreign_key_violations),
    ):
        if selected := {
            check_id: check
            for check_id, check in pending.items()
            if isinstance(check, check_type)
        }:
            violation_dfs.append(find_violations(tables, selected))
    counts = (
        union_all(violation_dfs)
        .groupBy("check")
        .agg(F.sum("count").alias("violations"))
    )
    check_metadata = [
        {
            "check": check_id,
            "check_kind": check.kind,
            "table_name": check.table,
            "column_name": check.column,
        }
        for check_id, check in zip(
            map(canonical_checks.index, canonical_checks), checks
        )
    ]
    report = (
        labels(counts.sparkSession, check_metadata)
        .join(counts, "check", "left")
        .drop("check")
    )
    return report.fillna(0, "violations").withColumn("passed", col("violations") == 0)


def primary_key_checks(table: str, key: tuple[str, ...]) -> list[Check]:
    """Return the uniqueness and not-null checks for a table's primary key."""
    return [Unique(table, key), *(NotNull(table, column) for column in key)]


def enforce_checks(tables: Tables, checks: Sequence[Check]) -> None:
    """Raise `DataCheckError` if any check fails."""
    require_empty(
        run_checks(tables, checks).filter(~col("passed")), "Data tests failed"
    )


def require_primary_key(table: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise `DataCheckError` if the table has null or duplicate keys."""
    is_invalid = (F.count("*") > 1) | array_contains(array(*map(isnull, key)), True)
    # Repartition first: map-side aggregation cannot reduce a unique key and would only spill.
    keys = (
        table.repartition(estimate_partition_count(table), *key)
        .groupBy(*key)
        .agg(is_invalid.alias("is_broken"))
    )
    require_empty(
        keys.filter("is_broken").select(*key),
        f"The key of {table_name} is null or repeated",
    )


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise `DataCheckError` with a few example rows if `violations` is not empty."""
    if count := violations.count():
        examples = [example.asDict() for example in violations.take(MAX_ERROR_EXAMPLES)]
        raise DataCheckError(f"{message}, in {count} rows such as {examples}")


def _value_violations(tables: Tables, checks: Mapping[int, ValueCheck]) -> DataFrame:
    def find_table_violations(table: str) -> DataFrame:
        predicates = {
            check_id: check.offends()
            for check_id, check in checks.items()
            if check.table == table
        }
        failed_check_ids = array(
            *(when(predicate, check_id) for check_id, predicate in predicates.items())
        )
        return (
            tables[table]
            .filter(reduce(or_, predicates.values()))
            .select(explode(failed_check_ids).alias("check"))
        )

    violations = union_all(
        map(
            find_table_violations,
            dict.fromkeys(check.table for check in checks.values()),
        )
    )
    return violations.dropna().withColumn("count", lit(1))


def _uniqueness_violations(tables: Tables, checks: Mapping[int, Unique]) -> DataFrame:
    keys = union_all(
        check.keys(tables).select(
            lit(check_id).alias("check"),
            *[
                col(column).cast("string").alias(f"part_{i}")
                for i, column in enumerate(check.key)
            ],
        )
        for check_id, check in checks.items()
    )
    return (
        keys.groupBy(*keys.columns)
        .count()
        .filter(col("count") > 1)
        .select("check", lit(1).alias("count"))
    )


def _foreign_key_violations(
    tables: Tables, checks: Mapping[int, References]
) -> DataFrame:
    targets = sorted({(check.parent, check.parent_key) for check in checks.values()})
    parent_keys = union_all(
        tables[parent].select(
            *alias_columns(target=lit(target_id), value=col(key).cast("string"))
        )
        for target_id, (parent, key) in enumerate(targets)
    )
    foreign_keys = union_all(
        tables[check.table].select(
            *alias_columns(
                check=lit(check_id),
                target=lit(targets.index((check.parent, check.parent_key))),
                value=col(check.column).cast("string"),
            )
        )
        for check_id, check in checks.items()
    )
    key_counts = foreign_keys.dropna().groupBy("check", "target", "value").count()
    return key_counts.join(
        disable_broadcast(parent_keys), ["target", "value"], "left_anti"
    ).select("check", "count")
