"""Schemas and readers for the twelve raw tables. Each is a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from brewledger.sources.folders import Folder

RAW_SCHEMAS = {
    "customers": (
        "customer_id string, signup_date timestamp_ntz, acquisition_channel string, home_store_id string, "
        "email_raw string"
    ),
    "subscriptions": (
        "subscription_id string, customer_id string, plan string, tier string, start_date timestamp_ntz, "
        "status string, cancel_date timestamp_ntz, cancel_reason string, had_welcome_discount boolean, gifted boolean"
    ),
    "subscription_events": (
        "event_id string, subscription_id string, event_type string, event_date timestamp_ntz, "
        "previous_plan string, new_plan string"
    ),
    "payments": "payment_id string, subscription_id string, payment_date timestamp_ntz, amount double, status string",
    "shipments": (
        "shipment_id string, subscription_id string, ship_date timestamp_ntz, capsule_sku string, quantity int, "
        "cost double, on_time boolean"
    ),
    "shop_orders": "order_id string, customer_id string, order_date timestamp_ntz, channel string, store_id string",
    "shop_order_lines": "order_id string, product_sku string, quantity int, unit_price double",
    "machine_orders": (
        "order_id string, customer_id string, machine_model_id string, order_date timestamp_ntz, channel string, "
        "store_id string, price_paid double, bundled_capsules_trial boolean"
    ),
    "marketing_touchpoints": (
        "touchpoint_id string, customer_id string, channel string, campaign_id string, cost double, "
        "touchpoint_at timestamp_ntz, resolved_to_conversion boolean"
    ),
    "products": (
        "product_sku string, product_type string, flavor string, launch_date timestamp_ntz, "
        "discontinue_date timestamp_ntz, replaced_by_sku string, unit_price double"
    ),
    "machines": (
        "machine_model_id string, name string, launch_date timestamp_ntz, discontinue_date timestamp_ntz, price double"
    ),
    "stores": "store_id string, city string, opening_date timestamp_ntz",
}

# Stored types that Spark's Parquet reader can losslessly widen to each declared type.
NARROWER_TYPES = {
    "int": ("tinyint", "smallint"),
    "double": ("tinyint", "smallint", "int", "float"),
    "timestamp_ntz": ("date",),
}


class SourceError(Exception):
    """Raised when a raw table is missing or does not match its declared schema."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def get_id_column(name: str) -> str:
    """Return the name of a raw table's ID column, which is the first column in its schema."""
    return RAW_SCHEMAS[name].split()[0]


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_raw(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a raw table as a file stream."""
    _require_table(spark, data_dir, name)
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a path to a single file, but accepts a glob that matches either a file or a directory.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))


def validate_raw_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise `SourceError` if a declared column has an incompatible type or is missing (and would be read as null)."""
    _require_table(spark, data_dir, name)
    actual_types = dict(spark.read.parquet(get_table_path(data_dir, name)).dtypes)
    errors = []
    for field in StructType.fromDDL(RAW_SCHEMAS[name]):
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] not in (
            expected_type,
            *NARROWER_TYPES.get(expected_type, ()),
        ):
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SourceError(
            f"Table {name} does not match its schema: {'; '.join(errors)}"
        )


def _require_table(spark: SparkSession, data_dir: str, name: str) -> None:
    if not Folder(spark, get_table_path(data_dir, name)).exists():
        raise SourceError(f"Table {name} is missing from {data_dir}")
