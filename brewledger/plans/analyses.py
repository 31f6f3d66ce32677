"""The six published analyses. Each writes its results as JSON, reads them back, validates them and then publishes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lag, lit
from pyspark.sql.types import StructType

from brewledger.functions.columns import ColumnOrName, as_column, is_true
from brewledger.operators.markov import find_conversion_rate_mismatches
from brewledger.operators.quality import require_empty
from brewledger.plans.insights import COHORT_MODELS, ECONOMICS_MODELS, Insights
from brewledger.plans.outputs import resolve_output_root, get_versioned_output
from brewledger.plans.results import RESULT_SCHEMAS
from brewledger.session import concurrently
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.json_results import read_json, write_json

Results = Mapping[str, DataFrame]
RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Analysis:
    """A main result, its side outputs, and the check they must pass. Each result is a model of `Insights`."""

    name: str
    side_outputs: tuple[str, ...]
    check: Callable[[Results], None]

    def write(self, insights: Insights, folder: str) -> Results:
        """Write all results to a folder, then read them back, validate them and return them."""

        def write_result(name: str) -> None:
            write_json(
                getattr(insights, name).to(StructType.fromDDL(RESULT_SCHEMAS[name])),
                f"{folder}/{name}",
            )

        concurrently(insights.spark, write_result, (self.name, *self.side_outputs))
        results = self.read(insights.spark, folder)
        self.check(results)
        return results

    def read(self, spark: SparkSession, folder: str) -> Results:
        """Read the results from a folder using their declared schemas."""
        names = (self.name, *self.side_outputs)
        return {
            name: read_json(spark, f"{folder}/{name}", RESULT_SCHEMAS[name])
            for name in names
        }

    def publish(self, insights: Insights, output_dir: str | None) -> DataFrame:
        """Publish a new version and return its main result. Downstream `insights` models read the published copies."""
        with get_versioned_output(
            insights.spark, output_dir, self.name
        ).draft() as folder:
            results = self.write(insights, folder)
        insights.use(results)
        return results[self.name]


def _differs(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    tolerance = F.abs(expected) * RELATIVE_TOLERANCE + ABSOLUTE_TOLERANCE
    is_close = is_true(F.abs(as_column(actual) - as_column(expected)) <= tolerance)
    return ~is_close & ~equal_null(actual, expected)


def _check_components_cover_series(results: Results) -> None:
    joined = results["subscriber_analysis"].join(
        results["subscriber_components"], "month_start", "full"
    )
    require_empty(
        joined.filter(_differs("active_net", "observed")),
        "Series and components cover different months",
    )


def _check_channel_totals(results: Results) -> None:
    channel_revenue = results["revenue_analysis"]
    monthly_totals = channel_revenue.groupBy("month_start", "month_total_eur").agg(
        F.sum("revenue_eur").alias("sum")
    )
    require_empty(
        monthly_totals.filter(_differs("sum", "month_total_eur")),
        "Revenue channels do not add up to the total",
    )


def _check_flavor_totals(results: Results) -> None:
    monthly_totals = (
        results["demand_analysis"]
        .groupBy("month_start")
        .agg(F.sum("units").alias("sum"))
    )
    joined = monthly_totals.join(results["demand_total"], "month_start", "full")
    require_empty(
        joined.filter(_differs("sum", "units")),
        "Flavours do not add up to the total demand",
    )


def _check_retention_non_increasing(results: Results) -> None:
    previous_retention = lag("retention").over(
        Window.partitionBy("acquisition_channel").orderBy("age")
    )
    curves = results["project_retention"].withColumn("earlier", previous_retention)
    require_empty(
        curves.filter(col("retention") > col("earlier")), "Projected retention rises"
    )


def _check_attribution_credit(results: Results) -> None:
    credit_totals = (
        results["attribution_analysis"]
        .groupBy("model")
        .agg(F.sum("credit_pct").alias("sum"))
        .dropna()
    )
    require_empty(
        credit_totals.filter(_differs("sum", lit(100))),
        "A model's credit does not add up to 100",
    )
    require_empty(
        find_conversion_rate_mismatches(results["markov_credit"]),
        "The chain misses the observed conversion rate",
    )


def _check_projected_ltv(results: Results) -> None:
    expected_ltv = col("arpu_eur") * col("expected_months")
    mismatches = results["cac_ltv_analysis"].filter(
        _differs("ltv_projected_eur", expected_ltv)
    )
    require_empty(
        mismatches, "Projected value is not revenue per month times expected months"
    )


SUBSCRIBERS = Analysis(
    "subscriber_analysis",
    ("subscriber_components", "pause_gaps", "subscriber_noise"),
    _check_components_cover_series,
)
REVENUE = Analysis(
    "revenue_analysis", ("payment_gap", "grain_check"), _check_channel_totals
)
DEMAND = Analysis(
    "demand_analysis",
    ("demand_total", "detect_stockouts", "lost_sales"),
    _check_flavor_totals,
)
COHORTS = Analysis(
    "cohort_analysis",
    ("project_retention", "cohort_matrix"),
    _check_retention_non_increasing,
)
ATTRIBUTION = Analysis(
    "attribution_analysis",
    ("markov_transitions", "markov_credit"),
    _check_attribution_credit,
)
CAC_LTV = Analysis("cac_ltv_analysis", (), _check_projected_ltv)


def subscriber_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monthly subscriber series with its trend, seasonality and anomalous months."""
    return SUBSCRIBERS.publish(Insights(spark, data_dir), output_dir)


def revenue_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish monthly subscription, online, store and machine revenue, flagging the month with missing payments."""
    return REVENUE.publish(Insights(spark, data_dir, settings), output_dir)


def demand_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish monthly demand per flavour, continuous across relaunches and corrected for stockouts."""
    return DEMAND.publish(Insights(spark, data_dir, settings), output_dir)


def cohort_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish lifetime value (LTV) per acquisition channel, with the underlying retention curves."""
    return COHORTS.publish(Insights(spark, data_dir, keep=COHORT_MODELS), output_dir)


def attribution_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish credit and acquisition cost per channel under first-touch, last-touch, linear and Markov attribution."""
    return ATTRIBUTION.publish(Insights(spark, data_dir, settings), output_dir)


def cac_ltv_analysis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish the cohort and attribution analyses, then combine their results to compare CAC with LTV per channel."""
    insights = Insights(spark, data_dir, settings, keep=ECONOMICS_MODELS)
    output_root = resolve_output_root(spark, output_dir)
    concurrently(
        spark,
        lambda analysis: analysis.publish(insights, output_root),
        (COHORTS, ATTRIBUTION),
    )
    return CAC_LTV.publish(insights, output_root)
