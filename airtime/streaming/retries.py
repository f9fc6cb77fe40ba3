"""Deduplicate streams from producers and queues with at-least-once delivery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, pmod, sha2, unhex, xxhash64
from pyspark.sql.streaming import StreamingQuery

from airtime.schemas import RECORD_SCHEMA
from airtime.sources.dataset import read_raw_stream
from airtime.sources.sinks import FolderSink
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches

_SALT_BUCKETS = 256


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], unique_column: str
) -> DataFrame:
    """Keep the first row per key, however far apart its duplicates arrive.

    Streaming deduplication has no map-side combine, so an endlessly retried payload would become a
    hot key and overload one task. Rows are first deduplicated within salt buckets derived from
    ``unique_column``, so at most one row per key and bucket reaches the final deduplication.
    """
    salted = stream.withColumn(
        "_lane", pmod(xxhash64(unique_column), lit(_SALT_BUCKETS))
    )
    return (
        salted.dropDuplicates([*keys, "_lane"]).drop("_lane").dropDuplicates(list(keys))
    )


def start_drop_retries(
    records: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Append one record per key and payload to ``<output>/records``. State holds only digests."""
    hashed = records.withColumn("digest", unhex(sha2("data", 256)))
    deduplicated = deduplicate_stream(
        hashed, ["partition_key", "digest"], "sequence_number"
    ).drop("digest")
    sink = FolderSink(f"{output}/records").create(records.sparkSession)
    return start_batches(deduplicated, sink, settings)


def run_stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream and return each remaining record's payload hash and size."""
    output = run_to_completion(
        spark,
        start_drop_retries,
        read_raw_stream(spark, data_dir, "viewership_records"),
    )
    return (
        FolderSink(f"{output}/records")
        .read(spark, RECORD_SCHEMA)
        .select(
            "partition_key",
            sha2("data", 256).alias("payload_sha256"),
            octet_length("data").cast("bigint").alias("payload_bytes"),
            "sequence_number",
        )
    )
