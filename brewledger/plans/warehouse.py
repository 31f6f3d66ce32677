"""Staging models, shared entities and marts.

Each mart has narrower intermediate models with the same rows and fewer joins. An analysis uses the narrowest model
that meets its needs, which avoids scanning unused tables. For example, at the subscription-month grain:

    spine                starts and cancellations only
    state                adds plan, pauses and events
    panel                adds revenue
    channel_spine/panel  the spine or panel with the acquisition channel
    owned_panel          the panel with the customer key
    subscription_months  the full mart, including shipments
"""

from collections.abc import Callable, Mapping
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, isnull, lit

from brewledger.operators import (
    billing,
    identity,
    journeys,
    lineage,
    marts,
    shop,
    staging,
    subscriptions,
    trials,
)
from brewledger.operators.frames import estimate_partition_count, union_all
from brewledger.operators.hot_keys import find_hot_keys
from brewledger.plans.models import Models, model, written
from brewledger.session import concurrently
from brewledger.sources.bucketed import read_bucketed
from brewledger.sources.raw import RAW_SCHEMAS, get_id_column, read_raw, get_table_path
from brewledger.sources.scratch import (
    BROADCAST_ROWS,
    broadcast_if_small,
    has_at_most_rows,
)

# Intermediate models that each prebuilt mart can replace.
MODELS_BY_MART = {
    "subscription_months": (
        "spine",
        "channel_spine",
        "state",
        "panel",
        "channel_panel",
        "owned_panel",
    ),
    "subscription_dim": ("owned_subscriptions",),
    "shop_lines": ("sold_lines",),
    "shipment_facts": ("shipped_lines",),
    "machine_order_facts": ("machine_trials",),
    "attribution_facts": ("placed_touches",),
    "customer_360": ("customer_profiles",),
}

# Order and product tables for the `shop_lines` mart, written alongside the marts because several analyses read them.
BASKETS, LINEAGE = "owned_baskets", "lineage"
IDENTITY_COLUMNS = "customer_id customer_key first_signup_date record_count acquisition_channel home_store_id".split()


def _make_staging_property(
    table: str, clean: Callable[[DataFrame], DataFrame]
) -> property:
    def build(warehouse: "Warehouse") -> DataFrame:
        return clean(warehouse.raw(table))

    build.__name__, build.__doc__ = table, clean.__doc__
    return model(build)


class Warehouse(Models):
    """Record-level models, from the raw tables to the seven marts."""

    customers = _make_staging_property("customers", staging.clean_customers)
    subscriptions = _make_staging_property("subscriptions", staging.clean_subscriptions)
    subscription_events = _make_staging_property(
        "subscription_events", staging.clean_events
    )
    payments = _make_staging_property("payments", staging.clean_payments)
    shipments = _make_staging_property("shipments", staging.clean_shipments)
    machine_orders = _make_staging_property(
        "machine_orders", staging.clean_machine_orders
    )
    marketing_touchpoints = _make_staging_property(
        "marketing_touchpoints", staging.clean_touchpoints
    )
    products = _make_staging_property("products", staging.clean_products)
    machines = _make_staging_property("machines", staging.clean_machines)
    stores = _make_staging_property("stores", staging.clean_stores)

    @model
    def shop_orders(self) -> DataFrame:
        """Order headers for one-off purchases, read as a bucketed table when available."""
        return staging.clean_shop_orders(
            self._bucketed("shop_orders") or self.raw("shop_orders")
        )

    @model
    def shop_order_lines(self) -> DataFrame:
        """One line per order and SKU. When materialized, lines are clustered by order to shrink later shuffles."""
        if self._bucketed("shop_order_lines") or "shop_order_lines" in self.keep:
            return union_all(self._lines_by_order())
        return staging.consolidate_lines(self.raw("shop_order_lines"))

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without cleaning it."""
        return read_raw(self.spark, self.data_dir, table)

    def touches(self, *columns: str) -> DataFrame:
        """Return staged touchpoints for jobs that need only the channel, timestamp and given raw `columns`."""
        return self._narrowed(
            "marketing_touchpoints",
            staging.clean_touchpoints,
            "channel",
            "touchpoint_at",
            *columns,
        )

    def events(self, *columns: str) -> DataFrame:
        """Return staged events for jobs that need only the subscription ID, type, date and given raw `columns`."""
        required_columns = ("subscription_id", "event_type", "event_date", *columns)
        return self._narrowed(
            "subscription_events", staging.clean_events, *required_columns
        )

    def staged(self, *tables: str) -> dict[str, DataFrame]:
        """Return the given staged tables keyed by name, or all twelve by default."""
        return {table: getattr(self, table) for table in tables or RAW_SCHEMAS}

    def use_marts(self, built_marts: Mapping[str, DataFrame]) -> None:
        """Serve these marts and the models they cover from prebuilt tables instead of rebuilding from raw data."""
        self.use(
            {
                name: df
                for mart, df in built_marts.items()
                for name in (mart, *MODELS_BY_MART.get(mart, ()))
            }
        )
        if BASKETS in built_marts:
            self.use({"baskets": built_marts[BASKETS]})
        if "attribution_facts" in built_marts:
            self.use(
                {
                    "ordered_touches": journeys.with_journey_slice_id(
                        built_marts["attribution_facts"]
                    )
                }
            )
        if "customer_360" in built_marts:
            self.use(
                {
                    "subscribers": built_marts["customer_360"].filter(
                        "subscription_count > 0"
                    )
                }
            )

    # Customers and products

    @model
    def matched_records(self) -> DataFrame:
        """Sign-up records with their resolved customer key and match details."""
        return identity.resolve_identity(self.customers, self.settings.email_aliases)

    @model
    def identity(self) -> DataFrame:
        """The identity columns that fact tables need for each sign-up record."""
        return self._kept_or(
            "people",
            lambda: self._resolved(identity.people_of).select(*IDENTITY_COLUMNS),
        )

    @model
    def owned_subscriptions(self) -> DataFrame:
        """Subscriptions with their customer key."""
        return self.with_owner(self.subscriptions)

    @model
    def people(self) -> DataFrame:
        """Identity columns plus the customer's first subscription. Also serves as `identity` when materialized."""
        people = self._resolved(identity.resolve_subscribers, self.subscriptions)
        return people.select(
            *IDENTITY_COLUMNS, "first_subscription_date", "first_subscription_id"
        )

    @model
    def subscribers(self) -> DataFrame:
        """One row per resolved customer who has ever subscribed."""
        return self.people.filter(
            "customer_id = customer_key AND first_subscription_date IS NOT NULL"
        )

    @model
    def lineage(self) -> DataFrame:
        """SKUs mapped to their earliest version."""
        return lineage.sku_lineage(self.products)

    @model
    def catalogue(self) -> DataFrame:
        """SKU lineage, with a broadcast hint if it is small enough."""
        return (
            broadcast(self.lineage)
            if has_at_most_rows(self.lineage, BROADCAST_ROWS)
            else self.lineage
        )

    def with_owner(self, df: DataFrame) -> DataFrame:
        """Add the customer key, plus the channel and home store from the subscription's own sign-up record."""
        signup_columns = ("acquisition_channel", "home_store_id")
        return identity.with_customer_key(
            df, self.identity, "subscription_id", *signup_columns
        )

    # Subscriptions

    @model
    def horizon(self) -> DataFrame:
        """The latest month with any subscription activity."""
        return subscriptions.horizon(
            self.subscriptions, self.subscription_events, self.payments, self.shipments
        )

    @model
    def lifetimes(self) -> DataFrame:
        """Subscriptions with their observed lifetime."""
        return subscriptions.observed_lifetimes(self.subscriptions, self.horizon)

    @written
    def spells(self) -> DataFrame:
        """Ranges of consecutive months in which a subscription's state is unchanged.

        Unless a subscription is a hot key, a single shuffle serves both to reduce and to order its events.
        """
        table = "subscription_events"
        key = "subscription_id"
        if self._is_at_hand(table) or find_hot_keys(raw_df := self.raw(table), key):
            return subscriptions.state_spells(self.lifetimes, self.events("new_plan"))
        num_partitions = estimate_partition_count(
            union_all(df.select(key) for df in (raw_df, self.subscriptions))
        )
        partitioned_df = raw_df.filter(isnotnull(key)).repartition(num_partitions, key)
        events = staging.clean_events(
            partitioned_df.withColumn("previous_plan", lit(None).cast("string"))
        )
        return subscriptions.state_spells(
            self.lifetimes.repartition(num_partitions, key), events
        )

    @written
    def billed_payments(self) -> DataFrame:
        """Payments with their tariff."""
        splits = self._staged_by(
            "payments", staging.clean_payments, "subscription_id", self.spells
        )
        return union_all(
            billing.billed_payments(df, spells, in_place=is_partitioned)
            for df, spells, is_partitioned in splits
        )

    @model
    def prices(self) -> DataFrame:
        """The inferred price list."""
        return broadcast_if_small(billing.infer_price_list(self.billed_payments))

    @model
    def spine(self) -> DataFrame:
        """Subscription months derived from starts and cancellations only."""
        return self._kept_or(
            "channel_panel", lambda: subscriptions.month_spine(self.lifetimes)
        )

    @model
    def channel_spine(self) -> DataFrame:
        """The spine with the acquisition channel."""
        return self._kept_or(
            "channel_panel",
            lambda: subscriptions.month_spine(self.with_owner(self.lifetimes)),
        )

    @model
    def state(self) -> DataFrame:
        """Subscription months with plan, pauses and events."""
        return self._kept_or(
            "channel_panel", lambda: subscriptions.monthly_state(self.spells)
        )

    @model
    def panel(self) -> DataFrame:
        """Subscription months with state and revenue."""
        return self._kept_or("channel_panel", lambda: self._with_revenue(self.spells))

    @model
    def channel_panel(self) -> DataFrame:
        """The panel with the acquisition channel. Also serves as the four narrower models when materialized."""
        excluded_columns = ("customer_key", *marts.shipment_aggregates())
        columns = [
            column
            for column in marts.MARTS["subscription_months"].columns
            if column not in excluded_columns
        ]
        return self.owned_panel.select(*columns)

    @model
    def owned_panel(self) -> DataFrame:
        """The panel with the customer key."""
        self.together("identity", "prices")
        return self._with_revenue(self.with_owner(self.spells))

    @model
    def shipped_lines(self) -> DataFrame:
        """Shipments that match a known subscription and product."""
        return self._shipments_to(self.subscriptions)

    # Shop, machines and marketing

    @model
    def sold_lines(self) -> DataFrame:
        """Shop order lines that match a known order and product."""
        return self._from_lines(shop.sold_lines, self.shop_orders)

    @model
    def baskets(self) -> DataFrame:
        """Shop orders with their totals."""
        return self._from_lines(shop.baskets, self.shop_orders)

    @model
    def owned_baskets(self) -> DataFrame:
        """Baskets with their customer key."""
        return identity.with_customer_key(self.baskets, self.identity, "order_id")

    @written
    def shoppers(self) -> DataFrame:
        """Shop purchase history per resolved customer."""
        return shop.shoppers(self.owned_baskets)

    @model
    def machine_trials(self) -> DataFrame:
        """Machine orders with their customer key and trial outcome."""
        return trials.machine_trials(
            self.machine_orders, self.people, self.owned_subscriptions
        )

    @model
    def tracked_trials(self) -> DataFrame:
        """Trial orders placed by known customers."""
        return self.machine_trials.filter(trials.is_tracked_trial())

    @model
    def ordered_touches(self) -> DataFrame:
        """Touchpoints with their customer key and the customer's first subscription, materialized in journey slices."""
        splits = self._staged_by(
            "marketing_touchpoints",
            staging.clean_touchpoints,
            "customer_id",
            self.people,
        )
        return journeys.with_journey_slice_id(
            union_all(journeys.with_touch_identity(*split) for split in splits)
        )

    @model
    def placed_touches(self) -> DataFrame:
        """Touchpoints with their position in the customer journey."""
        return journeys.with_journey_position(self.ordered_touches)

    @model
    def customer_profiles(self) -> DataFrame:
        """Each resolved customer's history across subscriptions, machines and the shop."""
        panel_model = (
            "subscription_months"
            if self._is_at_hand("subscription_months")
            else "owned_panel"
        )
        histories = self.together(
            "owned_subscriptions", panel_model, "machine_trials", "shoppers"
        )
        return marts.customer_profiles(self.identity, *histories)

    # Marts

    @model
    def subscription_months(self) -> DataFrame:
        """One row per subscription and month."""
        self.together("identity", "prices")
        return _select_mart_columns(
            "subscription_months",
            self._with_revenue(self.with_owner(self.spells), and_shipments=True),
        )

    @model
    def subscription_dim(self) -> DataFrame:
        """One row per subscription."""
        return _select_mart_columns("subscription_dim", self.with_owner(self.lifetimes))

    @model
    def shop_lines(self) -> DataFrame:
        """One row per shop order and SKU."""
        orders = identity.with_customer_key(self.shop_orders, self.identity, "order_id")
        orders_with_city = marts.with_city(orders, self.stores, "order_id")
        return _select_mart_columns(
            "shop_lines", self._from_lines(shop.sold_lines, orders_with_city)
        )

    @model
    def shipment_facts(self) -> DataFrame:
        """One row per shipment."""
        return _select_mart_columns(
            "shipment_facts", self._shipments_to(self.owned_subscriptions)
        )

    @model
    def machine_order_facts(self) -> DataFrame:
        """One row per machine sold."""
        facts = marts.machine_order_facts(
            self.machine_trials, self.machines, self.stores
        )
        return _select_mart_columns("machine_order_facts", facts)

    @model
    def attribution_facts(self) -> DataFrame:
        """One row per marketing touchpoint."""
        facts = journeys.with_journey_position(
            journeys.with_claim_weight(self.ordered_touches)
        )
        return _select_mart_columns("attribution_facts", facts)

    @model
    def customer_360(self) -> DataFrame:
        """One row per resolved customer."""
        profiles_with_city = marts.with_city(
            self.customer_profiles, self.stores, "customer_key", role="home_store"
        )
        return _select_mart_columns("customer_360", profiles_with_city)

    def _resolved(
        self, resolve: Callable[..., DataFrame], *extra_dfs: DataFrame
    ) -> DataFrame:
        """Run identity resolution on sign-up records, in a single shuffle by email unless an address is a hot key."""
        customers = self.customers
        aliases = self.settings.email_aliases
        return resolve(
            customers,
            *extra_dfs,
            aliases,
            small_inboxes=identity.has_small_email_groups(customers, aliases),
        )

    def _bucketed(self, table: str) -> DataFrame | None:
        return read_bucketed(
            self.spark, get_table_path(self.data_dir, table), "order_id"
        )

    def _lines_by_order(self) -> list[DataFrame]:
        """Return the consolidated order lines as a list of splits, shuffling once by order unless already bucketed."""
        raw_df = self.raw("shop_order_lines")
        partitioned_df = self._bucketed("shop_order_lines") or raw_df.repartition(
            estimate_partition_count(raw_df), "order_id"
        )
        return shop.consolidate_within_partitions(raw_df, partitioned_df)

    def _from_lines(
        self, combine: Callable[..., DataFrame], orders: DataFrame
    ) -> DataFrame:
        """Combine each split of the consolidated lines with orders and products, reusing its existing partitioning."""
        get_line_splits = (
            (lambda: [self.shop_order_lines])
            if self._is_at_hand("shop_order_lines")
            else self._lines_by_order
        )
        splits, products = concurrently(
            self.spark, call, [get_line_splits, lambda: self.catalogue]
        )
        return union_all(combine(lines, orders, products) for lines in splits)

    def _shipments_to(self, subscriptions_df: DataFrame) -> DataFrame:
        """Join shipments to the given subscriptions and to products, keeping partition sizes bounded.

        Skip the explicit repartition if a subscription is a hot key, because AQE only splits skewed partitions in
        shuffles that Spark planned itself.
        """
        shipments, key = self.shipments, "subscription_id"
        if should_repartition := not find_hot_keys(shipments, key):
            join_keys = union_all(
                df.select(key) for df in (shipments, self.subscriptions)
            )
            shipments = shipments.repartition(
                estimate_partition_count(join_keys, only_sorted=True), key
            )
        return marts.shipment_facts(
            shipments, subscriptions_df, self.catalogue, should_repartition
        )

    def _is_at_hand(self, name: str) -> bool:
        return name in self._given or name in self.keep

    def _narrowed(
        self,
        table: str,
        clean: Callable[[DataFrame], DataFrame],
        *required_columns: str,
    ) -> DataFrame:
        """Stage a table with every column nulled except its ID and `required_columns`.

        Deduplication compares all columns, which would otherwise prevent column pruning. If the full staged table
        was supplied or is marked for materialization, return that instead.
        """
        if self._is_at_hand(table):
            return getattr(self, table)
        raw_df = self.raw(table)
        unused_fields = [
            field
            for field in raw_df.schema
            if field.name not in (get_id_column(table), *required_columns)
        ]
        return clean(
            raw_df.withColumns(
                {field.name: lit(None).cast(field.dataType) for field in unused_fields}
            )
        )

    def _staged_by(
        self,
        table: str,
        clean: Callable[[DataFrame], DataFrame],
        key: str,
        dimension: DataFrame,
    ) -> list[tuple[DataFrame, DataFrame, bool]]:
        """Split a staged table for a join, returning (staged rows, dimension rows, is partitioned by `key`) tuples.

        Unless there is a hot key, a single shuffle on `key` serves both deduplication and the join. Null-key rows
        cannot match, so they are split off to avoid collecting them in one partition.
        """
        if self._is_at_hand(table) or find_hot_keys(raw_df := self.raw(table), key):
            return [(getattr(self, table), dimension, False)]
        partitioned_df = raw_df.filter(isnotnull(key)).repartition(
            estimate_partition_count(raw_df), key
        )
        return [
            (clean(partitioned_df), dimension, True),
            (clean(raw_df.filter(isnull(key))), dimension.limit(0), False),
        ]

    def _with_revenue(
        self, spells: DataFrame, and_shipments: bool = False
    ) -> DataFrame:
        """Expand spells to subscription months and add revenue and, optionally, shipment totals.

        Spells and payment or shipment entries are shuffled by subscription before the expansion, never after. If a
        subscription is a hot key, the entries are pre-aggregated by month before the shuffle.
        """
        entries, aggregates = self.billed_payments, billing.billing_aggregates()
        if and_shipments:
            entries = union_all(
                [entries, self.shipments.withColumn("payment_month", col("ship_month"))]
            )
            aggregates |= marts.shipment_aggregates()
        num_partitions = estimate_partition_count(
            union_all(df.select("subscription_id") for df in (entries, self.spells))
        )
        if not find_hot_keys(entries, "subscription_id"):
            entries = entries.repartition(num_partitions, "subscription_id")
        state = subscriptions.monthly_state(
            spells.repartition(num_partitions, "subscription_id")
        )
        return billing.with_revenue(
            state,
            self.prices,
            billing.allocate_monthly_revenue(entries, self.prices),
            aggregates,
        )

    def _kept_or(self, wider_model: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Reuse `wider_model`, which has the same rows, if the job materializes it anyway. Otherwise call `build`."""
        return getattr(self, wider_model) if wider_model in self.keep else build()


def _select_mart_columns(name: str, df: DataFrame) -> DataFrame:
    return df.select(*marts.MARTS[name].columns)
