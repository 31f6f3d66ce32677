"""Tests for data quality checks: violating rows, violation counts and failure handling."""

import pytest

from brewledger.operators.quality import (
    AcceptedValues,
    DataCheckError,
    NotNull,
    References,
    Unique,
    ValueCheck,
    require_primary_key,
    run_checks,
    write_with_checks,
)
from brewledger.plans import analyses
from brewledger.plans.expectations import SOURCE_CHECKS
from brewledger.plans.results import RESULT_SCHEMAS
from brewledger.sources.raw import read_raw
from brewledger.sources.scratch import stored
from tests.skew import get_query_plan
from tests.support import create_df, collect_sorted_tuples


def test_violation_rows_match_reported_counts_for_each_check_type(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, "odd"),
        (None, None),
        (None, None),
        (9, ""),
    ]
    tables = {
        "child": create_df(spark, "id int, kind string", rows),
        "parent": create_df(spark, "key int", [(2,), (None,)]),
    }
    expected_violations = {
        NotNull("child", "kind"): [(None, None)] * 2,
        AcceptedValues("child", "kind", ("a", "b")): [(2, "odd"), (9, "")],
        Unique("child", ("id",)): [(1, 3)],
        Unique("child", ("id", "kind")): [(1, "a", 2)],
        Unique("parent", ("key",)): [],
        References("child", "id", "parent", "key"): [
            (1, "a"),
            (1, "a"),
            (1, "b"),
            (9, ""),
        ],
    }
    assert {
        check: collect_sorted_tuples(check.violations(tables))
        for check in expected_violations
    } == expected_violations
    expected_report = [
        (check.kind, check.table, check.column, len(violations), not violations)
        for check, violations in expected_violations.items()
    ]
    assert collect_sorted_tuples(
        run_checks(tables, list(expected_violations))
    ) == sorted(expected_report)


@pytest.mark.parametrize("size", [1000, 0])
def test_write_with_checks_counts_violations_in_single_pass(spark, size):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    df = spark.range(size, numPartitions=3).selectExpr(
        "get(array('a', 'odd', 'odd', 'b'), int(id % 5)) AS kind"
    )
    checks = [NotNull("t", "kind"), AcceptedValues("t", "kind", ("a", "b"))]
    write_result = write_with_checks(
        df.mapInArrow(count_rows, "kind string"), checks, stored
    )
    assert (write_result.row_count, write_result.table.count(), rows_read.value) == (
        size,
        size,
        size,
    )
    assert write_result.violations == dict(zip(checks, (size / 5, 2 * size / 5)))


def test_value_checks_share_one_scan_per_table(spark, folders, capsys):
    checks = [check for check in SOURCE_CHECKS if isinstance(check, ValueCheck)]
    tables = {
        table: read_raw(spark, folders["awkward"], table)
        for table in {check.table for check in checks}
    }
    assert (
        len(checks)
        > get_query_plan(run_checks(tables, checks), capsys).count("ReadSchema")
        == len(tables)
    )


@pytest.mark.parametrize(
    "rows", [[(1, 1), (1, 1)], [(1, None)]], ids=["repeated", "null"]
)
def test_duplicate_or_null_primary_key_raises(spark, rows):
    with pytest.raises(DataCheckError, match="key of pairs"):
        require_primary_key(
            create_df(spark, "a int, b int", [(1, 2), *rows]), ["a", "b"], "pairs"
        )


JANUARY_ROW = {"month_start": "2024-01-01"}
RISING_RETENTION_ROWS = [
    {"acquisition_channel": "a", "age": age, "retention": rate}
    for age, rate in enumerate([1.0, 0.5, 0.6])
]
MISMATCHED_RATE_ROW = {
    "path_count": 2,
    "converter_count": 1,
    "base_probability": 0.4,
    "unsettled": 0.0,
}


@pytest.mark.parametrize(
    "analysis, result, rows",
    [
        (
            analyses.SUBSCRIBERS,
            "subscriber_analysis",
            [JANUARY_ROW | {"active_net": 3}],
        ),
        (
            analyses.REVENUE,
            "revenue_analysis",
            [JANUARY_ROW | {"revenue_eur": 1.0, "month_total_eur": 1.01}],
        ),
        (analyses.DEMAND, "demand_analysis", [JANUARY_ROW | {"units": 1.0}]),
        (analyses.COHORTS, "project_retention", RISING_RETENTION_ROWS),
        (
            analyses.ATTRIBUTION,
            "attribution_analysis",
            [{"model": "linear", "credit_pct": 99.0}],
        ),
        (analyses.ATTRIBUTION, "markov_credit", [MISMATCHED_RATE_ROW]),
        (
            analyses.CAC_LTV,
            "cac_ltv_analysis",
            [{"arpu_eur": 2.0, "expected_months": 3.0}],
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_inconsistent_analysis_fails_validation(spark, analysis, result, rows):
    def create_result_df(name, records):
        columns = [field.split()[0] for field in RESULT_SCHEMAS[name].split(",")]
        return create_df(
            spark,
            RESULT_SCHEMAS[name],
            [[row.get(column) for column in columns] for row in records],
        )

    empty_outputs = {
        name: create_result_df(name, [])
        for name in (analysis.name, *analysis.side_outputs)
    }
    with pytest.raises(DataCheckError):
        analysis.check(empty_outputs | {result: create_result_df(result, rows)})
