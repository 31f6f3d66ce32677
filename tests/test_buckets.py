"""Tests that bucketed shop orders and lines give the same results without shuffling the lines."""

import re
import shutil

import pytest
from pyspark.errors import AnalysisException

from brewledger.operators.shop import consolidate_within_partitions
from brewledger.sources.bucketed import read_bucketed, write_bucketed
from tests.skew import get_query_plan
from tests.support import collect_sorted_tuples


def get_shuffle_columns(plan: str) -> list[str]:
    """Return the input columns of each shuffle in the query plan."""
    return re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)


@pytest.mark.parametrize("rows", [100, 0])
def test_bucketing_is_preserved_when_directory_is_copied(
    cluster, tmp_path, capsys, rows
):
    source_df = cluster.range(rows).selectExpr("id % 7 AS key", "id")
    write_bucketed(source_df, str(tmp_path / "first"), "key", 4)
    copied_df = read_bucketed(
        cluster,
        str(shutil.copytree(tmp_path / "first", tmp_path / "it's a copy")),
        "key",
    )
    assert collect_sorted_tuples(copied_df) == collect_sorted_tuples(source_df)
    assert (
        get_shuffle_columns(get_query_plan(copied_df.groupBy("key").count(), capsys))
        == []
    )
    assert (
        read_bucketed(cluster, str(tmp_path / "first"), "id")
        is read_bucketed(cluster, str(tmp_path), "key")
        is None
    )
    with pytest.raises(AnalysisException):
        write_bucketed(source_df, str(tmp_path / "first"), "key", 4)
