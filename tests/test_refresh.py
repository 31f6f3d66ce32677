"""Tests for the full refresh, resuming an interrupted run, the dashboard export and the CLI."""

import re

import pytest

from brewledger import Settings
from brewledger.__main__ import main
from brewledger.catalog import get_jobs
from brewledger.operators.marts import MARTS
from brewledger.plans import refresh
from brewledger.plans.export import DASHBOARD_DATASETS
from brewledger.plans.insights import Insights
from brewledger.plans.results import RESULT_SCHEMAS
from brewledger.sources.csv_datasets import read_csv
from brewledger.sources.folders import VersionedOutput
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, write_raw


def stop(*_):
    raise InterruptedError


def test_interrupted_refresh_resumes_and_changed_input_triggers_restart(
    spark, results, tmp_path, monkeypatch, capsys
):
    input_dir = write_raw(tmp_path / "in", generate_edge_case_tables())
    output_dir = tmp_path / "out"

    def run_refresh(**options):
        return refresh.full_refresh(spark, input_dir, str(output_dir), **options)

    def list_published_stages():
        return sorted(
            marker.parent.parent.name for marker in output_dir.glob("*/*/_PUBLISHED")
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Insights, "cohort_matrix", property(stop))
        run_refresh()
    completed_stages = "attribution_analysis demand_analysis marts revenue_analysis sources subscriber_analysis".split()
    assert list_published_stages() == completed_stages

    for _ in range(2):
        assert_same_rows(run_refresh().toArrow(), results.of("full_refresh", "awkward"))
        assert list_published_stages() == sorted(
            [
                *completed_stages,
                "cohort_analysis",
                "cac_ltv_analysis",
                "cover",
                "dashboard",
            ]
        )
    dashboard_path = VersionedOutput(
        spark, str(output_dir / "dashboard")
    ).current_path()
    for name in DASHBOARD_DATASETS:
        assert_same_rows(
            read_csv(spark, dashboard_path, name, RESULT_SCHEMAS[name]).toArrow(),
            results.of(name, "awkward"),
        )

    warehouse = refresh.open_warehouse(spark, str(output_dir))
    for name, mart in MARTS.items():
        assert getattr(warehouse, name).columns[: len(mart.columns)] == mart.columns
        if mart.month:
            getattr(warehouse, name).filter(
                f"{mart.month} = DATE '2024-03-01'"
            ).explain("formatted")
            assert re.search(
                rf"PartitionFilters: .*{mart.month}#\d+ = 2024-03-01",
                capsys.readouterr().out,
            )

    monkeypatch.setattr(refresh, "copy_sources", stop)
    with pytest.raises(InterruptedError):
        run_refresh(settings=Settings(journey_days=30))
    write_raw(tmp_path / "in", {})
    with pytest.raises(InterruptedError):
        run_refresh()


@pytest.mark.parametrize(
    "tables",
    [
        "awkward",
        *(
            pytest.param(name, marks=pytest.mark.exhaustive)
            for name in ("realistic", "empty")
        ),
    ],
)
def test_export_lists_every_column_of_every_dataset(results, tables):
    datasets = {name: results.of(name, tables) for name in DASHBOARD_DATASETS}
    expected = {
        (name, column, position, dataset.num_rows, dataset[column].null_count)
        for name, dataset in datasets.items()
        for position, column in enumerate(dataset.column_names, start=1)
    }
    assert {
        tuple(row.values())
        for row in results.of("dashboard_export", tables).to_pylist()
    } == expected


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_cli_runs_job_with_settings_and_publishes_result(
    spark, folders, tmp_path, capsys
):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("history = [2024-02-01, 2024-02-29]")
    job = "dunning_reconciliation"
    main(
        [
            "run",
            job,
            "--data",
            folders["awkward"],
            "--output",
            str(tmp_path),
            "--settings",
            str(settings_path),
        ]
    )
    assert "2024-02-29" in capsys.readouterr().out
    assert (
        spark.read.parquet(
            VersionedOutput(spark, str(tmp_path / "results" / job)).current_path()
        ).count()
        == 29
    )
