"""Identity resolution: map sign-up records (`customer_id`) to people (`customer_key`)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, least, lit, struct, when

from brewledger.functions.columns import alias_columns
from brewledger.functions.text import canonicalize_email
from brewledger.operators.frames import disable_broadcast
from brewledger.operators.hot_keys import find_hot_keys
from brewledger.operators.joins import lookup_join
from brewledger.operators.ranking import with_position
from brewledger.sources.keyed_table import KeyedTable

RECORD_ORDER = ["signup_date", "customer_id"]
LOOKUP_COLUMNS = ("customer_id", "email_key")


def has_small_email_groups(customers: DataFrame, aliases: Mapping[str, str]) -> bool:
    """Return whether every canonical email has few enough staged sign-up records to fit in one task."""
    return not find_hot_keys(
        customers.select(canonicalize_email("email_clean", aliases).alias("email_key")),
        "email_key",
    )


def people_of(
    customers: DataFrame,
    aliases: Mapping[str, str],
    lowest: Sequence[str] = (),
    small_inboxes: bool = False,
) -> DataFrame:
    """Add `customer_key` to each staged sign-up record and replace the `lowest` columns with their per-person minimum.

    Records with the same canonical email belong to one person, keyed by the earliest record's id. A record without an
    email is treated as a separate person. With `small_inboxes`, records are read and shuffled once instead of twice.
    """
    records = customers.withColumn(
        "email_key", canonicalize_email("email_clean", aliases)
    )
    return _assign_customer_keys(records, lowest, small_inboxes)


def resolve_identity(customers: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Add each record's `customer_key`, its `record_rank` within that key, and the `match_rule` that linked it."""
    keyed = customers.withColumn(
        "email_key", canonicalize_email("email_clean", aliases)
    )
    sort_key = struct(*RECORD_ORDER)
    ranked = with_position(keyed, "email_key", RECORD_ORDER, first="first")
    identity_cols = {
        "customer_key": coalesce("first", sort_key)["customer_id"],
        "first_signup_date": coalesce("first", sort_key)["signup_date"],
        "record_count": coalesce("total", lit(1)),
        "record_rank": coalesce("position", lit(1)),
    }
    records = ranked.select(*keyed.columns, *alias_columns(**identity_cols))
    match_rule = (
        when(col("record_count") == 1, "no_match")
        .when(col("email_clean") == col("email_key"), "exact_match")
        .otherwise("normalized_match")
    )
    flags = {
        "is_duplicate_identity": col("record_count") > 1,
        "is_secondary_record": col("record_rank") > 1,
    }
    return records.withColumns({"match_rule": match_rule, **flags})


def resolve_subscribers(
    customers: DataFrame,
    subscriptions: DataFrame,
    aliases: Mapping[str, str],
    small_inboxes: bool = False,
) -> DataFrame:
    """Add each sign-up record's `customer_key` and that person's first subscription across all of their records.

    The subscription is propagated during identity resolution, so a fact table can get both with a single lookup join.
    """
    first_subs = subscriptions.groupBy("customer_id").agg(
        earliest_subscription().alias("first")
    )
    people = people_of(
        customers.join(disable_broadcast(first_subs), "customer_id", "left"),
        aliases,
        ["first"],
        small_inboxes,
    )
    return people.select("*", "first.*").drop("first")


def resolve_identity_incremental(
    identity_table: KeyedTable, batch: DataFrame, aliases: Mapping[str, str]
) -> DataFrame:
    """Return the rows to upsert into the identity table for a batch of staged sign-ups.

    Only people who gain a record are read and re-resolved, so the table must support lookups by `LOOKUP_COLUMNS`.
    Records already in the table are ignored, which makes replaying a batch idempotent.
    """
    batch = batch.select(
        "customer_id",
        "signup_date",
        canonicalize_email("email_clean", aliases).alias("email_key"),
    )
    id_matches, email_matches = (
        identity_table.find(batch, column) for column in LOOKUP_COLUMNS
    )
    new_records = batch.join(
        id_matches.select("customer_id"), "customer_id", "left_anti"
    )
    linked_records = lookup_join(
        email_matches,
        new_records.select("email_key").distinct(),
        "email_key",
        how="left_semi",
    ).select(
        "customer_id",
        "signup_date",
        "email_key",
        col("customer_key").alias("previous_key"),
    )
    change_kind = (
        when(isnull("previous_key"), "inserted")
        .when(col("previous_key") != col("customer_key"), "rekeyed")
        .otherwise("updated")
    )
    affected = linked_records.unionByName(new_records, allowMissingColumns=True)
    return _assign_customer_keys(affected).withColumn("change_kind", change_kind)


def with_customer_key(
    facts: DataFrame,
    people: DataFrame,
    record_id_col: str,
    *columns: str,
    in_place: bool = False,
) -> DataFrame:
    """Left join `customer_key` and `columns` from `people` on `customer_id`. Null or unmatched ids get nulls."""
    dimension = disable_broadcast(
        people.select("customer_id", "customer_key", *columns)
    )
    return lookup_join(
        facts, dimension, "customer_id", spread_by=record_id_col, in_place=in_place
    )


def earliest_subscription() -> Column:
    """Aggregate to the start date and id of the earliest subscription, breaking ties by smallest id."""
    return F.min(
        struct(
            *alias_columns(
                first_subscription_date="start_date",
                first_subscription_id="subscription_id",
            )
        )
    )


def _assign_customer_keys(
    records: DataFrame, lowest: Sequence[str] = (), small_inboxes: bool = False
) -> DataFrame:
    """Assign customer keys by aggregating per email and joining back only the emails with multiple records.

    Aggregating handles hot keys, such as a shared point-of-sale address. With `small_inboxes`, a window over each
    email's records is used instead, which avoids the join.
    """
    aggs = {
        "earliest_record": F.min(struct(*RECORD_ORDER)),
        "record_count": count("email_key"),
        **{f"person_{name}": F.min(name) for name in lowest},
    }
    if small_inboxes:
        email_window = Window.partitionBy(
            "email_key", when(isnull("email_key"), col("customer_id"))
        )
        windowed = records.select(
            "*", *(agg.over(email_window).alias(name) for name, agg in aggs.items())
        )
        matched = windowed.withColumns(
            {name: when(col("record_count") > 1, col(name)) for name in aggs}
        )
    else:
        # A non-nullable key stops Spark from evaluating the key expression again in an inferred null filter.
        email_groups = records.groupBy(
            coalesce("email_key", lit("")).alias("email_key")
        ).agg(*alias_columns(**aggs))
        duplicate_emails = email_groups.filter(col("record_count") > 1)
        matched = lookup_join(
            records,
            disable_broadcast(duplicate_emails),
            "email_key",
            spread_by="customer_id",
        )
    identity_cols = {
        "customer_key": coalesce("earliest_record.customer_id", "customer_id"),
        "first_signup_date": coalesce("earliest_record.signup_date", "signup_date"),
        "record_count": coalesce("record_count", lit(1)),
    }
    with_minimums = matched.withColumns(
        {name: least(name, f"person_{name}") for name in lowest}
    )
    return with_minimums.select(*records.columns, *alias_columns(**identity_cols))
