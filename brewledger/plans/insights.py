"""Intermediate analysis models shared by downstream results.

Each analysis aggregates its fact tables once, into a summary whose row count is bounded by the number of dates,
products or channels. That summary is checkpointed, so downstream transformations are cheap.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from brewledger.operators import (
    attribution,
    decomposition,
    demand,
    economics,
    figures,
    journeys,
    lifecycle,
    markov,
    retention,
    revenue,
    rfm,
    series,
    stockouts,
    subscribers,
    treatment,
)
from brewledger.operators.frames import labels, estimate_partition_count, union_all
from brewledger.operators.retention import exclude_gifts
from brewledger.operators.series import to_metric_series
from brewledger.plans.models import computed, model
from brewledger.plans.warehouse import Warehouse
from brewledger.session import scans_split_into

# Models to materialize (via `keep`) for jobs that read several results from one subject area.
COHORT_MODELS = frozenset({"channel_panel"})
SHOP_MODELS = frozenset({"baskets"})
TIME_SERIES_MODELS = frozenset({"shop_days"})
ECONOMICS_MODELS = COHORT_MODELS | {"people"}
ECONOMICS_AND_SHOP_MODELS = ECONOMICS_MODELS | SHOP_MODELS

CHANNEL_KEYS = ["acquisition_channel"]


class Insights(Warehouse):
    """Extends the warehouse with analysis models."""

    # Subscribers

    @computed
    def subscriber_series(self) -> DataFrame:
        """Subscriber counts per month."""
        return subscribers.subscriber_series(self.state)

    @computed
    def subscriber_components(self) -> DataFrame:
        """STL decomposition (trend, seasonal, residual) of the count of active, unpaused subscribers."""
        observed_df = self.subscriber_series.withColumnRenamed("active_net", "observed")
        return decomposition.stl(observed_df, (), "month_start", period=12)

    @model
    def subscriber_analysis(self) -> DataFrame:
        """Monthly subscriber counts with trend and seasonal components and outlier flags."""
        flagged_df = decomposition.with_outlier_flags(
            self.subscriber_components, (), "month_start"
        )
        components_df = flagged_df.select(
            "month_start", "trend", "seasonal", "is_outlier", "outlier_sigmas"
        )
        return self.subscriber_series.join(components_df, "month_start")

    @model
    def pause_gaps(self) -> DataFrame:
        """Months in which pauses reduce the active subscriber count the most."""
        return subscribers.largest_pause_gaps(self.subscriber_series)

    @model
    def subscriber_noise(self) -> DataFrame:
        """Standard deviation of the subscriber series' residuals per year."""
        return decomposition.residual_spread_by_year(
            self.subscriber_components, (), "month_start"
        )

    # Revenue

    @computed
    def payment_gap(self) -> DataFrame:
        """Monthly subscription revenue, ranked by cash collection shortfall."""
        return revenue.payment_gap(revenue.revenue_measures(self.panel))

    @model
    def channel_sales(self) -> DataFrame:
        """Shop orders aggregated by day and sales channel."""
        return revenue.daily_shop_sales(self.baskets)

    @model
    def flavor_sales(self) -> DataFrame:
        """Capsule order lines aggregated by day and flavour."""
        return demand.shop_demand(self.sold_lines)

    @model
    def shop_days(self) -> DataFrame:
        """Union of both shop aggregates, one struct column each. When materialized, they share one order line shuffle."""
        names = ("channel_sales", "flavor_sales")
        return union_all(
            df.select(struct("*").alias(name))
            for name, df in zip(names, self.together(*names))
        )

    @computed
    def shop_sales(self) -> DataFrame:
        """Shop revenue per day and sales channel."""
        return self._shop_summary("channel_sales")

    @model
    def grain_check(self) -> DataFrame:
        """Shop revenue reconciled between line and order grain."""
        return revenue.grain_check(self.shop_sales)

    @computed
    def revenue_analysis(self) -> DataFrame:
        """Monthly revenue per channel."""
        payment_gap_df, shop_sales_df = self.together("payment_gap", "shop_sales")
        return revenue.revenue_by_channel(
            payment_gap_df, shop_sales_df, self.machine_orders, self.settings.history
        )

    # Demand

    @model
    def flavor_days(self) -> DataFrame:
        """One row per flavour and day, including days on which the flavour was not listed."""
        return demand.flavor_days(self.lineage, self.settings.history)

    @computed
    def shop_grid(self) -> DataFrame:
        """Shop demand per flavour and day, excluding subscription shipments."""
        return demand.demand_grid(self.flavor_days, self._shop_summary("flavor_sales"))

    @computed
    def demand_grid(self) -> DataFrame:
        """Shop and subscription demand per flavour and day."""
        demand_dfs = self._shop_summary("flavor_sales"), demand.shipped_demand(
            self.shipped_lines
        )
        return demand.demand_grid(self.flavor_days, *demand_dfs)

    @computed
    def detect_stockouts(self) -> DataFrame:
        """Testable runs of zero-sales days, with their stockout test results."""
        return stockouts.detect_stockouts(self.demand_grid)

    @model
    def imputed_demand(self) -> DataFrame:
        """The demand grid, with demand imputed during stockouts."""
        return stockouts.impute_demand(self.demand_grid, self.detect_stockouts)

    @computed
    def lost_sales(self) -> DataFrame:
        """Estimated lost units and revenue per stockout."""
        return stockouts.lost_sales(self.demand_grid, self.detect_stockouts)

    @computed
    def demand_analysis(self) -> DataFrame:
        """Stockout-adjusted monthly demand per flavour."""
        return demand.monthly_demand(self.imputed_demand, self.settings.seasonal_prefix)

    @model
    def demand_total(self) -> DataFrame:
        """Stockout-adjusted monthly demand summed over all flavours."""
        return self.demand_analysis.groupBy("month_start").agg(
            F.sum("units").alias("units")
        )

    @model
    def seasonal_index(self) -> DataFrame:
        """Seasonal demand index per flavour and calendar month."""
        index_df = series.seasonal_index(self.demand_analysis, ["flavor"], "units")
        return series.with_peak_and_trough(index_df, ["flavor"], "demand_index")

    # Combined time series

    @model
    def daily_series(self) -> DataFrame:
        """Daily sign-ups, shop revenue and demand."""
        shop_sales_df, imputed_df = self.together("shop_sales", "imputed_demand")
        return revenue.daily_series(
            self.subscriptions, shop_sales_df, imputed_df, self.settings.history
        )

    @computed
    def growth_and_mix(self) -> DataFrame:
        """Year-on-year growth of every monthly series, with each channel's and flavour's share of the total."""
        subscriber_df, revenue_df, demand_df = self.together(
            "subscriber_series", "revenue_analysis", "demand_analysis"
        )
        total_metrics = {
            "revenue_total": (revenue_df, "revenue_eur"),
            "demand_total": (demand_df, "units"),
            "signups": (subscriber_df, "signups"),
            "subscribers": (subscriber_df, "active_net"),
        }
        monthly_dfs = [
            to_metric_series(
                revenue_df, "revenue", "revenue_eur", segment="revenue_channel"
            ),
            to_metric_series(demand_df, "demand", "units", segment="flavor"),
            *[
                to_metric_series(df, metric, value_col)
                for metric, (df, value_col) in total_metrics.items()
            ],
            labels(
                self.spark,
                [{"metric": metric, "segment": "total"} for metric in total_metrics],
            ),
        ]
        is_segment = ~col("metric").isin(*total_metrics)
        return series.year_on_year(
            union_all(monthly_dfs), self.settings.history, stocks=["subscribers"]
        ).withColumns(
            {
                "share_pct": when(
                    is_segment, series.pct_of_group_total("history_total", ["metric"])
                ),
                "recent_share_pct": when(
                    is_segment, series.pct_of_group_total("recent", ["metric"])
                ),
            }
        )

    # Cohorts

    @model
    def retention_curve(self) -> DataFrame:
        """Observed retention per acquisition channel."""
        attributed_df = exclude_gifts(self.channel_spine).dropna(subset=CHANNEL_KEYS)
        return retention.retention_curve(
            retention.cohort_counts(attributed_df, CHANNEL_KEYS), CHANNEL_KEYS
        )

    @computed
    def project_retention(self) -> DataFrame:
        """Projected retention per acquisition channel."""
        return retention.project_retention(self.retention_curve, CHANNEL_KEYS)

    @model
    def pooled_curve(self) -> DataFrame:
        """Observed retention of all paying subscriptions."""
        counts_df = retention.cohort_counts(exclude_gifts(self.spine))
        return retention.retention_curve(
            counts_df, min_cohort=retention.POOLED_MIN_COHORT
        )

    @computed
    def pooled_projection(self) -> DataFrame:
        """Projected retention of all paying subscriptions."""
        return retention.project_retention(self.pooled_curve)

    @computed
    def cohort_analysis(self) -> DataFrame:
        """Lifetime value (LTV) per acquisition channel."""
        attributed_df = exclude_gifts(self.channel_panel).dropna(subset=CHANNEL_KEYS)
        return retention.lifetime_value(
            attributed_df, self.project_retention, CHANNEL_KEYS
        )

    @model
    def cohort_matrix(self) -> DataFrame:
        """Retention per cohort month and subscription age."""
        return retention.cohort_matrix(
            retention.cohort_counts(exclude_gifts(self.spine))
        )

    @computed
    def discount_cost(self) -> DataFrame:
        """LTV lost to the welcome discount."""
        return treatment.ltv_cost(
            exclude_gifts(self.panel), exclude_gifts(self.subscriptions)
        )

    @model
    def cancel_reasons(self) -> DataFrame:
        """Cancellations per reason."""
        return lifecycle.cancel_reason_mix(self.subscriptions)

    # Shop customers

    @model
    def rfm_metrics(self) -> DataFrame:
        """Recency, frequency and monetary value (RFM) per customer."""
        return rfm.rfm_metrics(self.shoppers, self.settings.history.end)

    @computed
    def rfm_bands(self) -> DataFrame:
        """Metric value range for each RFM score."""
        return rfm.score_bands(self.rfm_metrics)

    @model
    def rfm_scores(self) -> DataFrame:
        """RFM scores and segment per customer."""
        return rfm.rfm_scores(self.rfm_metrics, self.rfm_bands)

    # Attribution

    @model
    def censor_window(self) -> DataFrame:
        """Touchpoints filtered by the attribution cutoff to exclude right-censored journeys."""
        return journeys.censor_window(
            self.attribution_facts, self.settings.attribution_cutoff
        )

    @model
    def journey_steps(self) -> DataFrame:
        """Touchpoints that form each customer's journey."""
        return journeys.journey_steps(
            journeys.censor_window(
                self.ordered_touches, self.settings.attribution_cutoff
            )
        )

    @computed
    def channel_totals(self) -> DataFrame:
        """Cost and heuristic attribution credit per marketing channel."""
        return attribution.channel_totals(self.censor_window)

    @computed
    def transition_counts(self) -> DataFrame:
        """Channel transition counts per journey entry month."""
        return markov.count_transitions(self.journey_steps)

    @model
    def markov_transitions(self) -> DataFrame:
        """Markov chain transition probabilities over all journeys."""
        return markov.transition_probabilities(self.transition_counts)

    @computed
    def markov_credit(self) -> DataFrame:
        """Removal effect per channel in the Markov chain over all journeys."""
        return markov.markov_credit(self.transition_counts)

    @computed
    def attribution_analysis(self) -> DataFrame:
        """Credit and customer acquisition cost (CAC) per channel under all four attribution models."""
        totals_df, markov_df = self.together("channel_totals", "markov_credit")
        markov_credit_df = markov_df.select(
            "channel", lit(attribution.MARKOV_MODEL).alias("model"), "credit_pct"
        )
        credit_df = union_all(
            [attribution.heuristic_credit(totals_df), markov_credit_df]
        )
        return attribution.cac_by_channel(
            credit_df, totals_df, markov.path_outcomes(self.transition_counts)
        )

    @model
    def attribution_gap(self) -> DataFrame:
        """Spend per channel that cannot be matched to a customer."""
        return attribution.attribution_gap(
            *self.together("channel_totals", "attribution_analysis")
        )

    # Economics

    @computed
    def cac_ltv_analysis(self) -> DataFrame:
        """CAC compared with LTV per channel."""
        return economics.cac_ltv(
            *self.together("attribution_analysis", "cohort_analysis")
        )

    @model
    def scenario_table(self) -> DataFrame:
        """Sensitivity of the LTV:CAC ratio to alternative metric definitions and margins."""
        return economics.scenario_table(self.cac_ltv_analysis)

    @computed
    def blended_cac(self) -> DataFrame:
        """Blended CAC across all channels."""
        totals_df, transitions_df = self.together("channel_totals", "transition_counts")
        cutoff = self.settings.attribution_cutoff
        return economics.blended_cac(
            totals_df, markov.path_outcomes(transitions_df), self.subscribers, cutoff
        )

    @computed
    def marketing_intensity(self) -> DataFrame:
        """Marketing cost as a share of revenue."""
        return economics.marketing_intensity(
            *self.together("attribution_facts", "revenue_analysis")
        )

    @computed
    def blended_economics(self) -> DataFrame:
        """Company-wide CAC, LTV and payback period."""
        return economics.blended_economics(
            *self.together("blended_cac", "cac_ltv_analysis", "marketing_intensity")
        )

    @computed
    def opportunity_sizes(self) -> DataFrame:
        """Estimated impact of each recommended action."""
        self.together("blended_economics", "lost_sales", "discount_cost", "rfm_scores")
        return figures.opportunity_sizes(
            blended=self.blended_economics,
            channels=self.cac_ltv_analysis,
            cancel_reasons=self.cancel_reasons,
            lost_sales=self.lost_sales,
            discount_cost=self.discount_cost,
            scores=self.rfm_scores,
            subscribers=self.subscribers,
            years=self.settings.history.month_count / 12,
            costly_channel=self.settings.costly_channel,
            low_value_channel=self.settings.low_value_channel,
        )

    def _write_down(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize a model. On large inputs, cap the split size when scanning order lines for `shop_days`.

        With more than 200 shuffle partitions, each map task sorts its entire input, and a default-sized split holds
        tens of millions of these narrow rows.
        """
        if name != "shop_days" or not self._is_large:
            return super()._write_down(name, rows)
        with scans_split_into(
            self.spark,
            estimate_partition_count(self.raw("shop_order_lines"), only_sorted=True),
        ):
            return super()._write_down(name, rows)

    def _shop_summary(self, name: str) -> DataFrame:
        """Return the named shop aggregate, reading it from `shop_days` if the job materializes that model anyway."""
        if self._is_at_hand("shop_days"):
            return self.shop_days.filter(isnotnull(name)).select(f"{name}.*")
        return getattr(self, name)


class PathInsights(Insights):
    """Variant for jobs that only need journeys. Skips costs, campaigns, and post-cutoff or anonymous touchpoints."""

    @model
    def journey_steps(self) -> DataFrame:
        """Touchpoints that form each customer's journey."""
        cutoff = self.settings.attribution_cutoff
        is_within_cutoff = col("touchpoint_at") < lit(cutoff + timedelta(days=1)).cast(
            "timestamp_ntz"
        )
        touches_df = self.touches("customer_id").filter(
            is_within_cutoff & isnotnull("customer_id")
        )
        steps_df = journeys.journey_steps(
            journeys.censor_window(
                journeys.with_touch_identity(touches_df, self.people), cutoff
            )
        )
        path_cols = (
            "customer_key",
            *journeys.TOUCH_ORDER,
            "touchpoint_date",
            "channel",
            "is_converter",
        )
        return journeys.with_journey_slice_id(steps_df.select(*path_cols))
