"""CSV export of the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, isnull, lit, posexplode

from brewledger.functions.columns import alias_columns
from brewledger.operators.frames import labels, union_all
from brewledger.plans.headlines import kpi_figures
from brewledger.plans.insights import ECONOMICS_AND_SHOP_MODELS, Insights
from brewledger.plans.outputs import get_versioned_output
from brewledger.plans.results import RESULT_SCHEMAS
from brewledger.session import concurrently
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.csv_datasets import read_csv, write_csv

DASHBOARD_OUTPUT_NAME = "dashboard"
DASHBOARD_DATASETS = (
    "subscriber_analysis",
    "revenue_analysis",
    "payment_gap",
    "demand_analysis",
    "seasonal_index",
    "lost_sales",
    "project_retention",
    "cac_ltv_analysis",
    "scenario_table",
    "attribution_analysis",
    "attribution_gap",
    "opportunity_sizes",
    "kpi_table",
)


def dashboard_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the results as flat CSV datasets, then read them back and return row and null counts per column.

    The previous export is replaced as a whole, so the new one contains no stale datasets.
    """
    with get_versioned_output(
        spark, output_dir, DASHBOARD_OUTPUT_NAME
    ).draft() as folder:
        write_datasets(
            Insights(spark, data_dir, settings, keep=ECONOMICS_AND_SHOP_MODELS), folder
        )
    return _build_export_inventory(spark, folder)


def write_datasets(insights: Insights, folder: str) -> None:
    """Write every dashboard dataset to a folder as CSV."""

    def write_dataset(name: str) -> None:
        df = (
            kpi_figures(insights).select("kpi_id", "kpi_value")
            if name == "kpi_table"
            else getattr(insights, name)
        )
        write_csv(df, folder, name, RESULT_SCHEMAS[name])

    concurrently(insights.spark, write_dataset, DASHBOARD_DATASETS)


def _build_export_inventory(spark: SparkSession, folder: str) -> DataFrame:
    datasets = {
        name: read_csv(spark, folder, name, RESULT_SCHEMAS[name])
        for name in DASHBOARD_DATASETS
    }
    null_flags = union_all(
        df.select(
            *alias_columns(dataset_id=lit(name), empty=array(*map(isnull, df.columns)))
        )
        for name, df in datasets.items()
    )
    counts = (
        null_flags.select("dataset_id", posexplode("empty").alias("place", "is_empty"))
        .groupBy("dataset_id", "place")
        .agg(*alias_columns(row_count=count("*"), empty_cells=count_if("is_empty")))
    )
    column_metadata = [
        {"dataset_id": name, "column_name": column, "place": index}
        for name, df in datasets.items()
        for index, column in enumerate(df.columns)
    ]
    position = (col("place") + 1).cast("int").alias("column_position")
    inventory = (
        labels(spark, column_metadata)
        .join(counts, ["dataset_id", "place"], "left")
        .fillna(0)
    )
    return inventory.select(
        "dataset_id", "column_name", position, "row_count", "empty_cells"
    )
