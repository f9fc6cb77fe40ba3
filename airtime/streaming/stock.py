"""Streaming jobs for stock levels and throttled alerts, with messages deduplicated by ID.

Both jobs store processed messages partitioned by send date. A redelivered message keeps its
timestamp, so a batch is deduplicated against its own date partitions only. Only the products in
the batch are recomputed and written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from airtime.entities.inventory import complete_messages, get_store_contacts
from airtime.functions.clock import floor_to, to_micros
from airtime.operators.changes import (
    ChangelogTable,
    compact_partitions,
    read_table,
    filter_by_keys,
)
from airtime.operators.skew import lookup_join
from airtime.operators.throttle import throttle
from airtime.sources.dataset import raw_endpoint, read_raw_stream
from airtime.sources.endpoints import Endpoint
from airtime.sources.versioned import Hook, Step, VersionedTable
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches
from airtime.workspace import Scratch

_PRODUCT_KEYS = ["store_id", "sku_id"]
_STOCK_LEVELS_SCHEMA = (
    "store_id bigint, sku_id string, sku_name string, quantity int, last_sent_at timestamp_ntz, "
    "lowest_quantity int, messages bigint, last_message_id bigint"
)
_ALERTS_SCHEMA = (
    "message_id bigint, store_id bigint, sku_id string, sent_at timestamp_ntz, quantity int, "
    "held_back bigint, date date"
)


def _prepare_messages(messages: DataFrame) -> DataFrame:
    return complete_messages(messages).withColumn("date", to_date("sent_at"))


def _process_new_messages(
    message_table: VersionedTable, batch_df: DataFrame, step: Step, on_new: Hook = None
) -> None:
    """Deduplicate the batch, pass the new messages to ``on_new``, then append them to the table."""
    existing_df = filter_by_keys(
        message_table.read(message_table.dates_of(batch_df)),
        batch_df.select("message_id"),
    )
    message_table.append(
        batch_df.distinct().join(existing_df, "message_id", "left_anti"), step, on_new
    )
    compact_partitions(message_table)


def start_stock_levels(
    messages: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the latest and lowest reported quantity of each product in ``<output>/levels``."""
    spark = messages.sparkSession
    prepared_df = _prepare_messages(messages)
    message_table = VersionedTable.create(
        spark, f"{output}/messages", prepared_df.schema, "date"
    )
    levels_table = ChangelogTable.create(
        spark, f"{output}/levels", _STOCK_LEVELS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        # Commit messages only after the levels are updated, so a retry still treats them as new.
        def upsert_levels(new_df: DataFrame) -> None:
            existing_df = levels_table.matching(new_df.select(*_PRODUCT_KEYS))
            levels_table.exchange(
                existing_df,
                _merge_stock_levels(
                    existing_df, _to_stock_levels(new_df).select(*existing_df.columns)
                ),
                step,
            )

        _process_new_messages(message_table, batch_df, step, upsert_levels)

    return start_batches(prepared_df, process_batch, settings)


def _to_stock_levels(messages: DataFrame) -> DataFrame:
    return messages.select(
        "*",
        col("sent_at").alias("last_sent_at"),
        col("message_id").alias("last_message_id"),
        col("quantity").alias("lowest_quantity"),
        lit(1).alias("messages"),
    )


def _merge_stock_levels(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    latest_message = F.max(
        struct("last_sent_at", "last_message_id", "sku_name", "quantity")
    )
    return (
        existing_df.unionByName(new_df)
        .groupBy(*_PRODUCT_KEYS)
        .agg(
            latest_message.alias("last"),
            F.min("lowest_quantity").alias("lowest_quantity"),
            F.sum("messages").alias("messages"),
        )
        .select(*_PRODUCT_KEYS, "last.*", "lowest_quantity", "messages")
    )


def start_throttled_alerts(
    messages: DataFrame,
    stores: Endpoint,
    output: str,
    settings: StreamSettings,
    wait: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Maintain at most one alert per product per ``wait`` interval in ``<output>/alerts``.

    Each alert counts the messages it suppresses. A late message can shift every later alert for its
    product, so each batch recomputes its products' alerts from the earliest date it can affect,
    respecting cooldowns that extend into that date.
    """
    spark = messages.sparkSession
    prepared_df = _prepare_messages(messages).drop("sku_name")
    message_table = VersionedTable.create(
        spark, f"{output}/messages", prepared_df.schema, "date"
    )
    alerts_table = ChangelogTable.create(
        spark, f"{output}/alerts", _ALERTS_SCHEMA, "date"
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        known_stores = get_store_contacts(stores.read(spark)).select("store_id")
        _process_new_messages(
            message_table,
            lookup_join(batch_df, known_stores, "store_id", "left_semi"),
            step,
        )

        start_date = (batch_df.agg(F.min("sent_at")).first()[0] - wait).date()
        affected_dates = [day for day in message_table.dates() if day >= start_date]
        product_keys = batch_df.select(*_PRODUCT_KEYS)
        message_groups = _group_by_product_timestamp(
            filter_by_keys(message_table.read(affected_dates), product_keys)
        )
        lookback_dates = [
            start_date - timedelta(1 + days) for days in range(wait.days + 1)
        ]
        recent_alerts = alerts_table.read(lookback_dates, product_keys)
        with Scratch(spark, "throttle") as scratch:
            candidates = scratch.store(
                _drop_throttled_messages(message_groups, recent_alerts, wait)
            )
            new_alerts = _throttle_alerts(
                candidates, wait // timedelta(microseconds=1), scratch
            )
            alerts_table.exchange(
                alerts_table.read(affected_dates, product_keys), new_alerts, step
            )

    return start_batches(prepared_df, process_batch, settings)


def _group_by_product_timestamp(messages: DataFrame) -> DataFrame:
    """Return the ``first`` message and the message count per product and timestamp.

    Only the first message in a group can trigger an alert.
    """
    first_message = F.min(struct("message_id", "sent_at", "quantity", "date")).alias(
        "first"
    )
    grouped = messages.groupBy(*_PRODUCT_KEYS, to_micros("sent_at").alias("at"))
    return grouped.agg(first_message, count("*").alias("messages"))


def _drop_throttled_messages(
    message_groups: DataFrame, recent_alerts: DataFrame, wait: timedelta
) -> DataFrame:
    """Drop messages already suppressed and counted by one of the ``recent_alerts``."""
    cooldowns = recent_alerts.groupBy(*_PRODUCT_KEYS).agg(
        (F.max("sent_at") + wait).alias("wait_ends")
    )
    is_outside_cooldown = isnull("wait_ends") | (
        col("first.sent_at") >= col("wait_ends")
    )
    return lookup_join(message_groups, cooldowns, _PRODUCT_KEYS).filter(
        is_outside_cooldown
    )


def _throttle_alerts(
    message_groups: DataFrame, wait: int, scratch: Scratch
) -> DataFrame:
    """Return alerts at least ``wait`` microseconds apart, with suppressed counts in ``held_back``."""
    # With time buckets of width ``wait``, only an alert in the same or the previous bucket can
    # suppress a message.
    time_bucket = floor_to(col("at"), wait)
    cooldowns = (
        throttle(
            message_groups.select(*_PRODUCT_KEYS, "at"), _PRODUCT_KEYS, wait, scratch
        )
        .withColumn("period", explode(array(time_bucket, time_bucket + wait)))
        .withColumnRenamed("at", "alert_at")
    )
    return (
        message_groups.withColumn("period", time_bucket)
        .join(cooldowns, [*_PRODUCT_KEYS, "period"])
        .filter((col("at") - col("alert_at")).between(0, wait - 1))
        .groupBy(*_PRODUCT_KEYS, "alert_at")
        .agg(
            min_by("first", "at").alias("alert"),
            (F.sum("messages") - 1).alias("held_back"),
        )
        .select(*_PRODUCT_KEYS, "alert.*", "held_back")
    )


def run_stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued messages and return the stock levels."""
    messages = read_raw_stream(spark, data_dir, "inventory_messages")
    output = run_to_completion(spark, start_stock_levels, messages)
    return read_table(spark, f"{output}/levels").drop("last_message_id")


def run_stream_throttle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all queued messages and return at most one alert an hour per store and product."""
    messages = read_raw_stream(spark, data_dir, "inventory_messages")
    stores = raw_endpoint(data_dir, "store_manager")
    output = run_to_completion(spark, start_throttled_alerts, messages, stores)
    return read_table(spark, f"{output}/alerts").drop("date")
