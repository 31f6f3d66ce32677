"""Tests for streaming jobs, which must match batch results regardless of arrival order, batching, or restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from brewledger.catalog import get_jobs
from brewledger.session import concurrently
from brewledger.sources.raw import RAW_SCHEMAS, SourceError, get_table_path
from brewledger.streaming.marketing import stream_marketing_spend
from brewledger.streaming.subscriptions import (
    stream_cash_alert,
    stream_subscription_state,
)
from tests.awkward import generate_edge_case_tables
from tests.support import create_arrow_table, collect_sorted_tuples

STREAMED_TABLES = {
    "stream_subscription_state": ["subscription_events"],
    "stream_cash_alert": ["payments"],
    "stream_trial_conversions": ["machine_orders", "subscriptions"],
    "stream_order_totals": ["shop_order_lines"],
    "stream_stockout_alert": ["shop_order_lines", "shipments"],
    "stream_marketing_spend": ["marketing_touchpoints"],
}


def append_source_file(input_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Write the rows to a new Parquet file in the source table's directory."""
    table_dir = Path(get_table_path(str(input_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(RAW_SCHEMAS[table_name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory):
    """Return each stream's output after a run on a random third of the rows and a restart on the rest in two micro-batches."""
    tables = generate_edge_case_tables()
    root_dir = tmp_path_factory.mktemp("streams")

    def run_stream(job_name: str):
        input_dir = root_dir / job_name / "in"
        output_dir = str(root_dir / job_name / "out")
        shuffled_tables = {
            name: random.Random(1).sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES[job_name]
        }
        for name, rows in tables.items():
            append_source_file(
                input_dir,
                name,
                shuffled_tables[name][0::3] if name in shuffled_tables else rows,
            )
        get_jobs()[job_name](spark, str(input_dir), output_dir)
        for name, rows in shuffled_tables.items():
            append_source_file(input_dir, name, rows[1::3])
            append_source_file(input_dir, name, rows[2::3])
        return get_jobs()[job_name](
            spark, str(input_dir), output_dir, files_per_batch=1
        ).toArrow()

    return dict(zip(STREAMED_TABLES, concurrently(spark, run_stream, STREAMED_TABLES)))


def test_cash_alert_produces_output_without_payment_files(spark, tmp_path):
    for table_name in ("subscriptions", "subscription_events", "shipments"):
        append_source_file(tmp_path, table_name, [])
    Path(get_table_path(str(tmp_path), "payments")).mkdir()
    assert stream_cash_alert(spark, str(tmp_path)).count() == 1096


def test_missing_table_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError):
        stream_subscription_state(spark, str(tmp_path))


def test_state_store_defaults_to_rocksdb(spark, folders, tmp_path):
    stream_subscription_state(spark.newSession(), folders["awkward"], str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "subscription_state/checkpoint/offsets/0").read_text()
    )
