"""Shared fixtures for the Spark session, input data folders and cached job results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from brewledger import build_session
from brewledger.catalog import get_jobs
from tests.awkward import generate_edge_case_tables
from tests.support import write_raw

# Jobs on small tables spend most of their time in query planning, so several can run concurrently.
MAX_CONCURRENT_JOBS = 6

# Background jobs compete with the property tests for CPU, so Hypothesis timing checks are unreliable.
hypothesis.settings.register_profile(
    "shared", deadline=None, suppress_health_check=[hypothesis.HealthCheck.too_slow]
)
hypothesis.settings.load_profile("shared")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        # The suite runs thousands of tiny stages, so full JIT optimisation would take longer than running them.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalogue")),
        "spark.driver.memory": "8g",
        "spark.ui.showConsoleProgress": "false",
        # DST transitions skip midnight in this zone, which helps verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster(spark: SparkSession) -> SparkSession:
    """Return a session that simulates cluster-scale plans by disabling auto-broadcast joins and partition coalescing."""
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }.items():
        session.conf.set(key, value)
    return session


class RawDataFolders(dict):
    """Map dataset names to raw table folders. `TEST_DATA_DIR` is only required for the `realistic` dataset."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / {"realistic": "sf0.01"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> RawDataFolders:
    """Return the folders of the realistic, edge-case and empty datasets."""
    return RawDataFolders(
        awkward=write_raw(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        empty=write_raw(tmp_path_factory.mktemp("empty"), {}),
    )


class JobResultCache:
    """Cache job results so that each job runs at most once per dataset."""

    def __init__(
        self, run_job: Callable[[str, str], pa.Table], pool: ThreadPoolExecutor
    ) -> None:
        self._run, self._pool = run_job, pool
        self._started: dict[tuple[str, str], Future] = {}

    def start(self, job: str, dataset: str) -> Future:
        if (job, dataset) not in self._started:
            self._started[job, dataset] = self._pool.submit(self._run, job, dataset)
        return self._started[job, dataset]

    def of(self, job: str, dataset: str = "realistic") -> pa.Table:
        return self.start(job, dataset).result()


@pytest.fixture(scope="session")
def results(spark: SparkSession, folders: dict[str, str]) -> Iterator[JobResultCache]:
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield JobResultCache(
        lambda job, dataset: get_jobs()[job](spark, folders[dataset]).toArrow(), pool
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session", autouse=True)
def head_start(request: pytest.FixtureRequest) -> None:
    """Prefetch job results for the selected parametrised tests in the background while earlier tests run."""
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        if "job" in params and "tables" in params:
            request.getfixturevalue("results").start(params["job"], params["tables"])
