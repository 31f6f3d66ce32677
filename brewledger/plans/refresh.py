"""End-to-end pipeline, from raw tables to the dashboard export."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from brewledger import __version__
from brewledger.plans.analyses import (
    ATTRIBUTION,
    COHORTS,
    CAC_LTV,
    DEMAND,
    REVENUE,
    SUBSCRIBERS,
    Analysis,
)
from brewledger.plans.export import DASHBOARD_OUTPUT_NAME, write_datasets
from brewledger.plans.headlines import cover_figures
from brewledger.plans.insights import Insights
from brewledger.plans.loading import SOURCES, copy_sources
from brewledger.plans.marts import ALL_MARTS, build_marts, read_marts
from brewledger.plans.outputs import resolve_output_root, get_versioned_output
from brewledger.plans.results import RESULT_SCHEMAS
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.json_results import read_json, write_json
from brewledger.sources.raw import RAW_SCHEMAS, get_table_path

log = logging.getLogger(__name__)

COVER_OUTPUT_NAME = "cover"


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the sources, build the marts, run the analyses and export the dashboard; return the headline KPIs.

    Each stage's output is labelled with a fingerprint of the input files and settings. Stages whose latest output
    matches the fingerprint are skipped, so an interrupted run resumes where it left off, while new input triggers a
    full rebuild. A failed stage publishes nothing and blocks its downstream stages.
    """
    root = resolve_output_root(spark, output_dir)
    fingerprint = _compute_run_fingerprint(spark, data_dir, settings)

    def run_stage(name: str, write_fn: Callable[[str], object]) -> str:
        output = get_versioned_output(spark, root, name)
        if (latest := output.latest()) and latest.label == fingerprint:
            log.info("Skipping %s, which is up to date in %s", name, latest.path)
            return latest.path
        with output.draft(fingerprint) as path:
            log.info("Writing %s to %s", name, path)
            write_fn(path)
        return path

    sources_path = run_stage(SOURCES, partial(copy_sources, spark, data_dir))
    run_stage(ALL_MARTS, partial(build_marts, spark, sources_path, settings))
    insights = open_warehouse(spark, root, settings)

    def run_analysis(analysis: Analysis) -> None:
        insights.use(
            analysis.read(
                spark, run_stage(analysis.name, partial(analysis.write, insights))
            )
        )

    insights.each(run_analysis, (SUBSCRIBERS, REVENUE, DEMAND, COHORTS, ATTRIBUTION))
    run_analysis(CAC_LTV)
    cover_path = run_stage(
        COVER_OUTPUT_NAME, lambda path: write_json(cover_figures(insights), path)
    )
    run_stage(DASHBOARD_OUTPUT_NAME, partial(write_datasets, insights))
    return read_json(spark, cover_path, RESULT_SCHEMAS[COVER_OUTPUT_NAME]).select(
        "kpi_id", "kpi_value", "unit"
    )


def open_warehouse(
    spark: SparkSession, output_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Insights:
    """Return `Insights` backed by a refresh's published sources and marts, so ad hoc queries do not rebuild them."""
    insights = Insights(
        spark, get_versioned_output(spark, output_dir, SOURCES).current_path(), settings
    )
    insights.use_marts(
        read_marts(
            spark, get_versioned_output(spark, output_dir, ALL_MARTS).current_path()
        )
    )
    return insights


def _compute_run_fingerprint(
    spark: SparkSession, data_dir: str, settings: Settings
) -> str:
    """Hash the package version, settings and input file paths, sizes and mtimes, without reading file contents."""
    paths = [get_table_path(data_dir, table) for table in RAW_SCHEMAS]
    files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
    file_stats = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return hashlib.sha256(
        repr((*file_stats, settings, __version__)).encode()
    ).hexdigest()[:16]
