"""Restock alerts from the queue of low-stock messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from airtime.entities.inventory import (
    ALERT_SUBJECT,
    format_alert,
    parse_messages,
    get_store_contacts,
)
from airtime.operators.skew import lookup_join
from airtime.schemas import ALERT_SCHEMA
from airtime.sources.dataset import raw_endpoint, read_raw_stream
from airtime.sources.endpoints import Endpoint
from airtime.sources.sinks import FolderSink
from airtime.sources.versioned import Step
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches


def build_restock_alerts(
    valid_messages: DataFrame, store_manager: DataFrame
) -> DataFrame:
    """Build one alert to the store contact per valid message, dropping unknown stores."""
    body = format_alert(*map(col, ("store_id", "sku_name", "sku_id", "quantity")))
    enriched = lookup_join(
        valid_messages, get_store_contacts(store_manager), "store_id", "inner"
    )
    alerts = enriched.withColumns({"subject": lit(ALERT_SUBJECT), "message": body})
    return alerts.select(*ALERT_SCHEMA.names)


def start_restock_alerts(
    messages: DataFrame, stores: Endpoint, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Write an alert per delivery to ``<output>/outbox`` and invalid messages to ``<output>/rejects``.

    Contacts are reloaded for every batch. The checkpoint acts as the acknowledgement: it advances
    only after the batch's alerts are written.
    """
    spark = messages.sparkSession
    outbox_sink = FolderSink(f"{output}/outbox").create(spark)
    rejects_sink = FolderSink(f"{output}/rejects").create(spark)

    def process_batch(batch: DataFrame, step: Step) -> None:
        rejects_sink(
            batch.filter(col("flaw").isNotNull()).select(*messages.columns, "flaw"),
            step,
        )
        outbox_sink(
            build_restock_alerts(batch.filter(isnull("flaw")), stores.read(spark)), step
        )

    return start_batches(parse_messages(messages), process_batch, settings)


def run_send_restock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued messages and return the alerts in the outbox."""
    messages = read_raw_stream(spark, data_dir, "inventory_messages")
    stores = raw_endpoint(data_dir, "store_manager")
    output = run_to_completion(spark, start_restock_alerts, messages, stores)
    return FolderSink(f"{output}/outbox").read(spark, ALERT_SCHEMA)
