"""Store contact lookups and rejected inventory messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from airtime.entities.inventory import parse_messages, get_store_contacts
from airtime.operators.rows import filter_by_key
from airtime.operators.skew import lookup_join
from airtime.sources.dataset import raw_endpoint, read_raw_table
from airtime.sources.endpoints import Endpoint


def lookup_store_contacts(
    spark: SparkSession, stores: Endpoint, store_id: int | None
) -> DataFrame:
    """Return a store's contacts. The ID is pushed down to the source as a value, never as SQL."""
    return filter_by_key(
        stores.read(spark), "store_id", store_id, ["store_id", "store_email"]
    )


def reject_inventory_messages(
    messages: DataFrame, store_manager: DataFrame
) -> DataFrame:
    """Return messages that produce no alert, with the rejection reason and delivery count."""
    known_stores = get_store_contacts(store_manager).select("store_id")
    parsed_messages = parse_messages(messages).select(
        "message_id", "flaw", when(isnull("flaw"), col("store_id")).alias("store_id")
    )
    return (
        lookup_join(parsed_messages, known_stores, "store_id", "left_anti")
        .groupBy(
            "message_id",
            coalesce("flaw", lit("unknown_store")).alias("reason"),
            "store_id",
        )
        .agg(count("*").alias("deliveries"))
    )


def run_lookup_store_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the contacts of the store with the smallest ID."""
    store_id = (
        read_raw_table(spark, data_dir, "store_manager")
        .agg(F.min("store_id"))
        .first()[0]
    )
    return lookup_store_contacts(
        spark, raw_endpoint(data_dir, "store_manager"), store_id
    )


def run_reject_inventory_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected inventory messages and their rejection reasons."""
    messages = read_raw_table(spark, data_dir, "inventory_messages")
    return reject_inventory_messages(
        messages, read_raw_table(spark, data_dir, "store_manager")
    )
