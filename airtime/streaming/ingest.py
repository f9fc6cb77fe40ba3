"""Ingest the record stream into the warehouse, archive, quarantine and ingest ledger."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, to_date, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from airtime.entities.views import parse_viewership
from airtime.operators.upsert import upsert
from airtime.schemas import RECORD_SCHEMA, VIEW_SCHEMA
from airtime.sources.catalog import create_scratch_database
from airtime.sources.dataset import raw_endpoint, read_raw_stream
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import read_record_stream
from airtime.sources.sinks import FolderSink, Sink, TableSink, fan_out
from airtime.sources.versioned import Step, VersionedTable
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches
from airtime.workspace import scratch_folder

WAREHOUSE_SCHEMA = StructType(
    [
        RECORD_SCHEMA["sequence_number"],
        *VIEW_SCHEMA,
        StructField("is_sound", BooleanType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        *RECORD_SCHEMA,
        StructField("reason", StringType()),
        StructField("bad_column", StringType()),
    ]
)


def start_ingest(
    spark: SparkSession,
    source: Endpoint,
    warehouse: Sink | None,
    archive: str,
    quarantine: str,
    settings: StreamSettings,
    starting_position: str = "earliest",
    optional: Collection[str] = (),
) -> StreamingQuery:
    """Parse viewership records and append every batch to a warehouse table and a CSV archive.

    Each record produces a row in both, with nulls for unparseable fields. The raw bytes of invalid
    records are also quarantined. All three sinks are attempted even if one fails. The stream then
    stops, unless the failed sink is listed in ``optional``, and a restart completes the batch.
    If ``warehouse`` is None, the warehouse write is skipped.
    """
    archive_sink = FolderSink.csv(archive).create(spark)
    quarantine_sink = FolderSink(quarantine).create(spark)
    sinks: dict[str, Sink] = {
        "archive": lambda batch, step: archive_sink(
            batch.select(*VIEW_SCHEMA.names), step
        ),
        "quarantine": lambda batch, step: quarantine_sink(
            _get_invalid_records(batch), step
        ),
    }
    if warehouse:
        sinks["warehouse"] = lambda batch, step: warehouse(
            batch.select(*WAREHOUSE_SCHEMA.names), step
        )
    records = read_record_stream(spark, source, settings.checkpoint, starting_position)
    write_to_sinks = partial(fan_out, sinks=sinks, optional=optional)
    return start_batches(parse_viewership(records), write_to_sinks, settings)


def _get_invalid_records(parsed: DataFrame) -> DataFrame:
    rejected = parsed.filter(~col("is_sound")).withColumnRenamed("flaw", "reason")
    return rejected.select(*QUARANTINE_SCHEMA.names)


def start_quarantine(
    records: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Write raw invalid records and their rejection reasons to ``<output>/quarantine`` for replay."""
    quarantine_sink = FolderSink(f"{output}/quarantine").create(records.sparkSession)
    return start_batches(
        _get_invalid_records(parse_viewership(records)), quarantine_sink, settings
    )


def start_ingest_ledger(
    records: DataFrame,
    output: str,
    settings: StreamSettings,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Maintain record and byte counts per arrival interval in ``<output>/ledger``."""
    counts = (
        records.groupBy(window("arrived_at", interval))
        .agg(
            count("*").alias("record_count"),
            F.sum(octet_length("data")).alias("payload_bytes"),
        )
        .select(
            col("window.start").alias("batch_start"), "record_count", "payload_bytes"
        )
        .withColumn("date", to_date("batch_start"))
    )
    ledger = VersionedTable.create(
        records.sparkSession, f"{output}/ledger", counts.schema, "date"
    )

    def upsert_batch(batch: DataFrame, step: Step) -> None:
        upsert(ledger, batch, ["batch_start"], order_by=["record_count"], step=step)

    return start_batches(counts, upsert_batch, settings, "update")


def run_ingest_viewership_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records and return the warehouse table."""
    scratch_dir = scratch_folder(spark, "ingest")
    table_name = f"{create_scratch_database(spark, scratch_dir)}.streamed_views"
    start_ingest(
        spark,
        raw_endpoint(data_dir, "viewership_records"),
        TableSink.create(
            spark, table_name, WAREHOUSE_SCHEMA, f"{scratch_dir}/warehouse"
        ),
        f"{scratch_dir}/archive",
        f"{scratch_dir}/quarantine",
        StreamSettings(f"{scratch_dir}/checkpoint", interval=None),
    ).awaitTermination()
    return spark.table(table_name)


def run_quarantine_viewership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return them with their rejection reasons."""
    output = run_to_completion(
        spark, start_quarantine, read_raw_stream(spark, data_dir, "viewership_records")
    )
    quarantined = FolderSink(f"{output}/quarantine").read(spark, QUARANTINE_SCHEMA)
    payload_bytes = octet_length("data").cast("bigint").alias("payload_bytes")
    return quarantined.select("sequence_number", "reason", "bad_column", payload_bytes)


def run_count_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return record and byte counts per ten-second arrival interval."""
    output = run_to_completion(
        spark,
        start_ingest_ledger,
        read_raw_stream(spark, data_dir, "viewership_records"),
    )
    return VersionedTable(spark, f"{output}/ledger").read().drop("date")
