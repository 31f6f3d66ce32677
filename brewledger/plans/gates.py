"""Full warehouse build in which every declared data quality check acts as a quality gate."""

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from brewledger.operators.marts import MARTS
from brewledger.operators.quality import (
    Check,
    ValueCheck,
    run_checks,
    write_with_checks,
)
from brewledger.plans.expectations import (
    MODEL_CHECKS,
    CUSTOMER_KEY_CHECKS,
    RAW_COLUMN_NAMES,
    STAGING_CHECKS,
    TESTED_MODEL_ATTRIBUTES,
)
from brewledger.plans.loading import staged_under_test
from brewledger.plans.marts import ALL_MARTS, write_mart_tables
from brewledger.plans.outputs import (
    resolve_output_root,
    get_versioned_output,
    publish_side_output,
)
from brewledger.plans.warehouse import Warehouse
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.raw import RAW_SCHEMAS
from brewledger.sources.scratch import stored_compactly

MODEL_OUTCOMES_SCHEMA = """allowed_pct int, model_name string, outcome string, row_count bigint, failed_tests int,
    blocked_by array<string>, is_published boolean"""
TEST_RESULTS_SCHEMA = """allowed_pct int, check_kind string, table_name string, column_name string, violations bigint,
    row_count bigint, passed boolean"""
GATE_REPORT_NAME = "gate_tests"

_SUBSCRIPTION_STAGING_MODELS = (
    "stg_subscriptions stg_subscription_events stg_payments stg_shipments"
)
# Build layers in dependency order. Each model lists its upstream models, omitting transitive dependencies.
MODEL_LAYERS = (
    {f"stg_{table}": "" for table in RAW_SCHEMAS},
    {
        "resolve_identity": "stg_customers",
        "sku_lineage": "stg_products",
        "monthly_state": _SUBSCRIPTION_STAGING_MODELS,
    },
    {
        "infer_price_list": "monthly_state",
        "trial_conversions": "resolve_identity stg_subscriptions stg_machine_orders",
        "marketing_journeys": "resolve_identity stg_subscriptions stg_marketing_touchpoints",
    },
    {
        "subscription_months": "resolve_identity infer_price_list",
        "subscription_dim": "resolve_identity monthly_state",
        "shop_lines": "resolve_identity sku_lineage stg_shop_orders stg_shop_order_lines stg_stores",
        "shipment_facts": "resolve_identity sku_lineage stg_subscriptions stg_shipments",
        "machine_order_facts": "trial_conversions stg_machines stg_stores",
        "attribution_facts": "marketing_journeys",
    },
    {"customer_360": "subscription_months shop_lines machine_order_facts"},
)


def gated_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    allowed_pcts: Sequence[int] = (2, 0),
) -> DataFrame:
    """Build and validate the staging, entity and mart models, and publish the marts only if all checks pass.

    A check fails if its violations exceed the allowed percentage of its table's rows. A failed model blocks only its
    downstream models. There is one run per threshold in `allowed_pcts`, and each always publishes its check results.
    Work is reused across runs, so a model is built and validated at most once. Rows, nulls and unexpected values are
    counted during the write; only uniqueness and foreign key checks read the data back.
    """
    warehouse = _ValidatingWarehouse(spark, data_dir, settings)
    runner = _QualityGateRunner(warehouse)
    output_root = resolve_output_root(spark, output_dir)
    return spark.createDataFrame(
        [row for pct in allowed_pcts for row in runner.run(pct, output_root)],
        MODEL_OUTCOMES_SCHEMA,
    )


def _get_model_checks(model: str) -> list[Check]:
    """Return the checks for a model. A foreign key check between staging tables applies to both tables.

    Customer keys are checked against `resolve_identity` because `customer_360` is built last.
    """
    if model in MODEL_LAYERS[0]:
        return [
            check
            for check in STAGING_CHECKS
            if _get_table_name(model) in (check.table, getattr(check, "parent", None))
        ]
    model_checks = (check for check in MODEL_CHECKS if check.table == model)
    return [
        (
            replace(check, parent="resolve_identity")
            if check in CUSTOMER_KEY_CHECKS
            else check
        )
        for check in model_checks
    ]


def _get_table_name(model: str) -> str:
    return model.removeprefix("stg_")


class _ValidatingWarehouse(Warehouse):
    """A warehouse that materialises each tested model, counting rows and row-level violations during the write."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings) -> None:
        self._tested = {
            TESTED_MODEL_ATTRIBUTES.get(model, _get_table_name(model)): model
            for layer in MODEL_LAYERS
            for model in layer
        }
        super().__init__(spark, data_dir, settings, keep={"people", *self._tested})
        self.row_counts: dict[str, int] = {}
        self.violations: dict[Check, int] = {}

    def _write_down(self, name: str, rows: DataFrame) -> DataFrame:
        if name not in self._tested:
            return stored_compactly(rows)
        model = self._tested[name]
        checks = [
            check for check in _get_model_checks(model) if isinstance(check, ValueCheck)
        ]
        write_result = write_with_checks(
            rows.withColumnsRenamed(RAW_COLUMN_NAMES.get(name, {})),
            checks,
            stored_compactly,
        )
        self.row_counts[_get_table_name(model)] = write_result.row_count
        self.violations.update(write_result.violations)
        return write_result.table.toDF(*rows.columns)


class _QualityGateRunner:
    def __init__(self, warehouse: _ValidatingWarehouse) -> None:
        self._warehouse = warehouse
        self._spark = warehouse.spark
        warehouse.tables(*RAW_SCHEMAS)
        self._tables = staged_under_test(warehouse)
        self._rows = warehouse.row_counts
        self._violations = warehouse.violations

    def run(self, allowed_pct: int, output_dir: str) -> list[tuple]:
        """Validate the models layer by layer, publish, and return one `MODEL_OUTCOMES_SCHEMA` row per model."""
        outcomes, passed_by_check, failures_in_lineage = [], {}, {}
        for layer in MODEL_LAYERS:
            upstream_failures = {
                model: set().union(*map(failures_in_lineage.get, layer[model].split()))
                for model in layer
            }
            self._measure(model for model in layer if not upstream_failures[model])
            for model, blocked_by in upstream_failures.items():
                if blocked_by:
                    failures_in_lineage[model] = blocked_by
                    outcomes.append((model, "skipped", None, None, sorted(blocked_by)))
                    continue
                passed_by_check |= {
                    check: self._passes(check, allowed_pct)
                    for check in _get_model_checks(model)
                }
                failure_count = sum(
                    not passed_by_check[check] for check in _get_model_checks(model)
                )
                failures_in_lineage[model] = {model} if failure_count else set()
                outcomes.append(
                    (
                        model,
                        "failed" if failure_count else "passed",
                        self._rows[_get_table_name(model)],
                        failure_count,
                        [],
                    )
                )

        results = [
            (
                allowed_pct,
                check.kind,
                check.table,
                check.column,
                self._violations[check],
                self._rows[check.table],
                passed,
            )
            for check, passed in passed_by_check.items()
        ]
        publish_side_output(
            self._spark.createDataFrame(results, TEST_RESULTS_SCHEMA).coalesce(1),
            output_dir,
            GATE_REPORT_NAME,
        )
        if is_published := all(passed_by_check.values()):
            with get_versioned_output(
                self._spark, output_dir, ALL_MARTS
            ).draft() as folder:
                self._warehouse.each(
                    lambda mart: write_mart_tables(self._warehouse, mart, folder), MARTS
                )
        return [(allowed_pct, *outcome, is_published) for outcome in outcomes]

    def _passes(self, check: Check, allowed_pct: int) -> bool:
        return self._violations[check] * 100 <= allowed_pct * self._rows[check.table]

    def _measure(self, models: Iterable[str]) -> None:
        """Build any models not yet built, and count violations for checks not evaluated on write or earlier."""
        models = list(models)
        non_staging_models = [
            model for model in models if model in TESTED_MODEL_ATTRIBUTES
        ]
        self._tables |= zip(
            non_staging_models,
            self._warehouse.tables(
                *map(TESTED_MODEL_ATTRIBUTES.get, non_staging_models)
            ),
        )
        pending_checks = (
            check
            for model in models
            for check in _get_model_checks(model)
            if check not in self._violations
        )
        if checks_by_key := {
            (check.kind, check.table, check.column): check for check in pending_checks
        }:
            for kind, table, column, violations, _ in run_checks(
                self._tables, list(checks_by_key.values())
            ).collect():
                self._violations[checks_by_key[kind, table, column]] = violations
