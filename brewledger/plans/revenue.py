"""Revenue reconciliation queries."""

from operator import call

from pyspark.sql import DataFrame, SparkSession

from brewledger.operators import billing, episodes, reconciliation, recurring, revenue
from brewledger.operators.frames import union_all
from brewledger.operators.identity import with_customer_key
from brewledger.operators.quality import require_empty
from brewledger.plans.insights import Insights
from brewledger.plans.outputs import get_versioned_output
from brewledger.plans.warehouse import Warehouse
from brewledger.session import concurrently
from brewledger.settings import DEFAULT_SETTINGS, Settings
from brewledger.sources.json_results import write_json
from brewledger.sources.parquet import write_table
from brewledger.sources.scratch import checkpoint_df, stored


def payment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly cash collected with contracted revenue to detect the month with missing payments."""
    return Insights(spark, data_dir).payment_gap


def payment_gap_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payment gap month with adjacent months and with the expected dip every February."""
    return revenue.payment_gap_context(payment_gap(spark, data_dir))


def dunning_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the event log against payments to find the exact dates with missing payment records."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.dunning_reconciliation(
        warehouse.events(), warehouse.payments, settings.history
    )


def grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile shop revenue at line and order grain, and measure the overcount from summing repeated order totals."""
    return Insights(spark, data_dir).grain_check


def store_openings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Infer opening dates from first sales for stores opened in the reporting period, as each causes a level shift."""
    warehouse = Warehouse(spark, data_dir)
    return revenue.store_openings(warehouse.baskets, warehouse.stores, settings.history)


def mrr_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean monthly recurring revenue (MRR) per plan, to show the effective discount on longer commitments."""
    return recurring.mrr_by_plan(Warehouse(spark, data_dir).panel)


def mrr_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's MRR change into new subscriptions, cancellations, pauses, resumes and plan changes."""
    return recurring.mrr_bridge(Warehouse(spark, data_dir).panel)


def payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each failed charge to its recovery or cancellation, and return the monthly on-time recovery rate."""
    return episodes.payment_recovery(Warehouse(spark, data_dir).events())


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Reconcile raw tables with published revenue, classifying each amount as dropped, deferred, anonymous or known.

    Writes the excluded items to `left_out` and the reconciled totals, including the marts' rounding difference, to
    `balances`. Nothing is published unless every table reconciles with both its raw total and its published revenue.
    """
    insights = Insights(spark, data_dir, settings, keep={"identity"})
    spells_df, *_ = insights.together("spells", "identity", "lineage")
    insights.use(
        {
            "billed_payments": stored(
                billing.billed_payments(insights.payments, spells_df, "payment_id")
            )
        }
    )
    items_df, published_df = concurrently(
        spark,
        call,
        [
            lambda: stored(_build_reconciliation_items(insights)),
            lambda: insights.revenue_analysis,
        ],
    )
    outcomes_df = checkpoint_df(reconciliation.outcome_totals(items_df))
    raw_tables = {
        table: insights.raw(table)
        for table in reconciliation.SOURCE_TABLE_BY_CHANNEL.values()
    }
    balances_df = checkpoint_df(
        reconciliation.reconcile_totals(outcomes_df, raw_tables, published_df)
    )
    require_empty(balances_df.filter("NOT is_balanced"), "Revenue does not reconcile")
    with get_versioned_output(
        spark, output_dir, "revenue_reconciliation"
    ).draft() as path:
        write_table(reconciliation.filter_excluded_items(items_df), f"{path}/left_out")
        write_json(balances_df, f"{path}/balances")
    return outcomes_df


def _build_reconciliation_items(warehouse: Warehouse) -> DataFrame:
    history = warehouse.settings.history
    allocations_df = billing.allocate_monthly_revenue(
        warehouse.billed_payments, warehouse.prices
    )
    order_header_dfs = warehouse.shop_orders, warehouse.machine_orders
    shop_orders_df, machine_orders_df = (
        with_customer_key(df, warehouse.identity, "order_id") for df in order_header_dfs
    )
    return union_all(
        [
            reconciliation.classify_unearned_payments(
                warehouse.raw("payments"), warehouse.payments
            ),
            reconciliation.classify_payment_allocations(
                allocations_df,
                warehouse.owned_subscriptions,
                warehouse.horizon,
                history,
            ),
            reconciliation.classify_order_lines(
                warehouse.raw("shop_order_lines"),
                shop_orders_df,
                warehouse.lineage,
                history,
            ),
            reconciliation.classify_machine_sales(machine_orders_df, history),
        ]
    )
