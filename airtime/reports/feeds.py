"""Diagnostics for incoming feeds: parser output, ingestion latency and shard load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    count_if,
    md5,
    octet_length,
    shiftright,
    substring,
    to_date,
)

from airtime.entities.inventory import parse_messages
from airtime.entities.revenue import normalize_revenue
from airtime.entities.views import (
    parse_viewership,
    get_playback_intervals,
    get_valid_views,
    sum_measures,
    view_count,
)
from airtime.functions.clock import HOUR, MINUTE, SECOND, period_start, to_micros
from airtime.schemas import VIEW_SCHEMA
from airtime.sources.dataset import read_raw_table

_HASH_DIGITS = 8


def delivery_delays(records: DataFrame) -> DataFrame:
    """Summarize the delay from playback end to stream arrival, by arrival date and platform.

    Use this to decide how long to wait for late-arriving data, and to find clients that delay
    events or have clocks running ahead.
    """
    delay = to_micros("arrived_at") - col("end")
    return (
        get_playback_intervals(get_valid_views(records, keep=["arrived_at"]))
        .groupBy(to_date("arrived_at").alias("arrival_date"), "platform")
        .agg(
            view_count(),
            count_if(delay < 0).alias("before_their_end"),
            count_if(delay > MINUTE).alias("over_a_minute"),
            count_if(delay > HOUR).alias("over_an_hour"),
            (F.max(delay) / SECOND).alias("longest_seconds"),
        )
    )


def shard_load(records: DataFrame, num_shards: int = 16) -> DataFrame:
    """Compute the load on each of ``num_shards`` equal MD5 hash ranges of the partition key.

    Streams are throttled per shard per second, so peak throughput determines the required shard
    count. A disproportionate share indicates a hot key, such as the default partition key, which
    adding shards would not fix.
    """
    hash_prefix = conv(substring(md5("partition_key"), 1, _HASH_DIGITS), 16, 10).cast(
        "bigint"
    )
    shard = shiftright(hash_prefix * num_shards, 4 * _HASH_DIGITS).cast("int")
    return (
        records.groupBy(shard.alias("shard"), period_start("arrived_at", SECOND))
        .agg(
            count("*").alias("records"),
            F.sum(octet_length("data")).alias("payload_bytes"),
        )
        .groupBy("shard")
        .agg(
            *sum_measures("records", "payload_bytes"),
            F.max("records").alias("peak_records_per_second"),
            F.max("payload_bytes").alias("peak_bytes_per_second"),
        )
        .withColumn(
            "share", col("records") / F.sum("records").over(Window.partitionBy())
        )
    )


def run_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion latency of views in the record stream."""
    return delivery_delays(read_raw_table(spark, data_dir, "viewership_records"))


def run_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the partition keys would distribute load across 16 shards."""
    return shard_load(read_raw_table(spark, data_dir, "viewership_records"))


def run_parse_viewership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record into a typed view with any validation error, without writing output."""
    parsed = parse_viewership(read_raw_table(spark, data_dir, "viewership_records"))
    return parsed.select("sequence_number", *VIEW_SCHEMA.names, "flaw", "bad_column")


def run_normalize_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery line with its date and amount normalized as in the merge."""
    return normalize_revenue(read_raw_table(spark, data_dir, "revenue_deliveries"))


def run_parse_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory message with its parsed JSON fields and any validation error."""
    return parse_messages(read_raw_table(spark, data_dir, "inventory_messages")).drop(
        "body"
    )
