"""Parse low-stock queue messages, look up store contacts and format restock alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    format_string,
    isnull,
    when,
)

from airtime.functions.json_text import json_text, parse_json
from airtime.functions.typed import cast_to_type
from airtime.operators.rows import prevent_filter_pushdown

# Required message body fields and their types.
BODY_SCHEMA = {
    "store_id": "bigint",
    "sku_id": "string",
    "sku_name": "string",
    "quantity": "int",
}

# Subject and body template for restock alerts.
ALERT_SUBJECT = "🚨 Inventory Alert"
ALERT_LINES = (
    "Store ID: %s",
    "SKU: %s (%s)",
    "Quantity: %s",
    "Action Required: Restock immediately!",
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed body fields and a ``flaw`` column: bad_json, incomplete, or null if valid."""
    json = col("json")
    raw_cols = {
        name: json_text(json[name], dtype != "string")
        for name, dtype in BODY_SCHEMA.items()
    }
    typed_cols = {
        name: cast_to_type(col(name), dtype) for name, dtype in BODY_SCHEMA.items()
    }
    is_incomplete = array_contains(array(*(isnull(name) for name in BODY_SCHEMA)), True)
    error_reason = when(json.isNull(), "bad_json").when(is_incomplete, "incomplete")
    return prevent_filter_pushdown(
        messages.withColumn("json", parse_json(col("body"), list(BODY_SCHEMA)))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("flaw", error_reason)
        .drop("json")
    )


def complete_messages(messages: DataFrame) -> DataFrame:
    """Return the ID, send time and body fields for each delivery of a valid message."""
    valid_df = parse_messages(messages).filter(isnull("flaw"))
    return valid_df.select("message_id", "sent_at", *BODY_SCHEMA)


def get_store_contacts(store_manager: DataFrame) -> DataFrame:
    """Return one row per non-null store ID with its lexicographically first email, if any."""
    valid_df = store_manager.filter(col("store_id").isNotNull())
    return valid_df.groupBy("store_id").agg(F.min("store_email").alias("store_email"))


def format_alert(
    store_id: Column, sku_name: Column, sku_id: Column, quantity: Column
) -> Column:
    """Format the body of a restock alert."""
    return format_string("\n".join(ALERT_LINES), store_id, sku_name, sku_id, quantity)
