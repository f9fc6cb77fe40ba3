"""Read and publish keyed binary records using a Parquet directory or a streaming connector."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    localtimestamp,
    monotonically_increasing_id,
    unix_millis,
)

from airtime.schemas import RECORD_SCHEMA
from airtime.sources import catalog, filesystem
from airtime.sources.endpoints import Endpoint

STARTING_POSITIONS = ("earliest", "latest")

# Each connector's starting position option and its column mapping to the record schema.
_POSITION_OPTIONS = {"kafka": "startingOffsets", "kinesis": "startingPosition"}
_RECORD_COLUMNS = {
    "kafka": {
        "sequence_number": "shiftleft(bigint(partition), 47) + offset",
        "arrived_at": "timestamp",
        "partition_key": "key",
        "data": "value",
    },
    "kinesis": {
        "sequence_number": "xxhash64(partitionKey, sequenceNumber)",
        "arrived_at": "approximateArrivalTimestamp",
        "partition_key": "partitionKey",
    },
}


def as_records(df: DataFrame, source_format: str) -> DataFrame:
    """Map connector-specific columns to ``RECORD_SCHEMA``."""
    exprs = {
        name: expr(sql) for name, sql in _RECORD_COLUMNS.get(source_format, {}).items()
    }
    return catalog.conform_to_schema(
        df.withColumns(exprs).select(*RECORD_SCHEMA.names), RECORD_SCHEMA
    )


def read_record_stream(
    spark: SparkSession,
    source: Endpoint,
    checkpoint_dir: str,
    starting_position: str = "earliest",
) -> DataFrame:
    """Stream records from ``source``. ``latest`` skips those predating the checkpoint's creation."""
    if starting_position not in STARTING_POSITIONS:
        raise ValueError(f"The starting position must be one of {STARTING_POSITIONS}.")
    if source.format in _POSITION_OPTIONS:
        options = {
            _POSITION_OPTIONS[source.format]: starting_position,
            **source.options,
        }
        source = replace(source, options=options)
    stream_df = source.read_stream(spark, RECORD_SCHEMA)
    if source.is_files and starting_position == "latest":
        modified_millis = unix_millis(col("_metadata.file_modification_time"))
        stream_df = stream_df.filter(
            modified_millis >= _first_start_millis(spark, checkpoint_dir)
        )
    return as_records(stream_df, source.format)


def _first_start_millis(spark: SparkSession, checkpoint_dir: str) -> int:
    """Return the stream's first start time in epoch milliseconds.

    It is persisted with the checkpoint so a restart does not skip records from the downtime.
    """
    marker_path = f"{checkpoint_dir}/first_start"
    if not filesystem.exists(spark, marker_path):
        filesystem.create_text_atomically(
            spark, marker_path, str(time.time_ns() // 1_000_000)
        )
    return int(filesystem.read_text(spark, marker_path))


def publish_records(payloads_df: DataFrame, destination: Endpoint) -> None:
    """Publish ``partition_key`` and ``data`` rows for ``read_record_stream`` to consume."""
    payloads_df = payloads_df.select("partition_key", "data")
    if destination.is_files:
        destination.append(add_broker_metadata(payloads_df, destination))
    else:
        column_mapping = _RECORD_COLUMNS.get(destination.format, {})
        destination.append(payloads_df.withColumnsRenamed(column_mapping))


def add_broker_metadata(payloads_df: DataFrame, destination: Endpoint) -> DataFrame:
    """Add arrival timestamps and sequence numbers above the destination's current maximum."""
    spark = payloads_df.sparkSession
    max_sequence = None
    if filesystem.exists(spark, destination.options["path"]):
        max_sequence = (
            destination.read(spark, RECORD_SCHEMA)
            .agg(F.max("sequence_number"))
            .first()[0]
        )
    return payloads_df.select(
        (monotonically_increasing_id() + (max_sequence or 0) + 1).alias(
            "sequence_number"
        ),
        localtimestamp().alias("arrived_at"),
        "*",
    )
