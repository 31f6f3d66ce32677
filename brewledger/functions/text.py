"""Normalization of free-text fields from point-of-sale systems, trackers and sign-up forms."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    replace,
    substring_index,
    trim,
    when,
)

from brewledger.functions.columns import ColumnOrName, as_column, map_literals

UNKNOWN_CHANNEL = "direct_unknown"
INFLUENCER_PREFIX = "INFL-"

# Raw source values for the two sales channels.
ONLINE_ALIASES = ("online", "web", "ecommerce")
STORE_ALIASES = ("store", "boutique", "retail")


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase a string."""
    return lower(trim(text))


def get_split_part(text: ColumnOrName, delimiter: str, part_num: int) -> Column:
    """Return part `part_num` (1-based) of a delimited string, or an empty string if it is missing.

    Avoids `split_part`, which would compile a regex per row.
    """
    padded = concat(text, lit(delimiter * part_num))
    return substring_index(substring_index(padded, delimiter, part_num), delimiter, -1)


def normalize_marketing_channel(channel: ColumnOrName) -> Column:
    """Normalize a marketing channel to snake case, or `direct_unknown` if it is null or blank."""
    snake_case = replace(
        replace(normalize_text(channel), lit("-"), lit("_")), lit(" "), lit("_")
    )
    return when(trim(channel) != "", snake_case).otherwise(UNKNOWN_CHANNEL)


def normalize_sales_channel(channel: ColumnOrName) -> Column:
    """Normalize a sales channel to `online`, `store` or `unknown`."""
    normalized = normalize_text(channel)
    return (
        when(normalized.isin(*ONLINE_ALIASES), "online")
        .when(normalized.isin(*STORE_ALIASES), "store")
        .otherwise("unknown")
    )


def canonicalize_email(
    email: ColumnOrName, domain_aliases: Mapping[str, str]
) -> Column:
    """Strip dots and any `+tag` from a normalized email's local part and resolve domain aliases. Null if blank."""
    local_part = replace(
        substring_index(substring_index(email, "@", 1), "+", 1), lit(".")
    )
    domain = get_split_part(email, "@", 2)
    return when(
        as_column(email) != "",
        concat(
            local_part, lit("@"), coalesce(map_literals(domain, domain_aliases), domain)
        ),
    )


def parse_influencer_campaign(campaign: ColumnOrName) -> tuple[Column, Column]:
    """Extract the code and creator from an `INFL-<code>-<creator>` campaign. Both are null for other campaigns."""
    influencer_campaign = when(
        as_column(campaign).startswith(INFLUENCER_PREFIX), as_column(campaign)
    )
    return get_split_part(influencer_campaign, "-", 2), get_split_part(
        influencer_campaign, "-", 3
    )
