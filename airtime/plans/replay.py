"""Repair quarantined records with known format issues and republish them to the stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, regexp_replace, size

from airtime.entities.views import parse_viewership
from airtime.functions.csv_text import csv_fields, decode_utf8, encode_csv, encode_utf8
from airtime.operators.upsert import filter_new_rows
from airtime.schemas import VIEW_SCHEMA
from airtime.sources.dataset import read_raw_table
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import publish_records
from airtime.sources.versioned import VersionedTable
from airtime.workspace import scratch_folder

# Per-column (pattern, replacement) pairs that convert app-specific formats to the wire format.
NORMALIZATION_RULES = {
    "timestamp": [(r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4:00")],
    "duration_minutes": [(r"\A(\d+)m\z", "$1")],
    "ad_revenue": [(r"\A₹", ""), (r"\A(\d{1,3}),(\d{3}\.\d+)\z", "$1$2")],
}
# Newer apps append their format version as a nineteenth field.
TRAILER_PATTERN = r"\Av\d+\z"


def repair_records(invalid_records: DataFrame) -> DataFrame:
    """Normalize known formats and return the records that become valid, with updated ``data``.

    A trailing version field moves to ``trailer``. Values are never guessed or truncated: records
    with any other extra field, or that still fail validation, are excluded.
    """

    def normalize_field(position: int, column: str) -> Column:
        text = get("fields", position)
        for pattern, replacement in NORMALIZATION_RULES.get(column, []):
            text = regexp_replace(text, pattern, replacement)
        return text

    fields = array(
        *(
            normalize_field(position, column)
            for position, column in enumerate(VIEW_SCHEMA.names)
        )
    )
    data = encode_utf8(encode_csv(fields)).alias("data")
    extra_field_count = size("fields") - len(VIEW_SCHEMA)
    trailer = get("fields", len(VIEW_SCHEMA))
    normalized = (
        invalid_records.withColumn("fields", csv_fields(decode_utf8(col("data"))))
        .filter(
            (extra_field_count == 0)
            | ((extra_field_count == 1) & trailer.rlike(TRAILER_PATTERN))
        )
        .select("sequence_number", "partition_key", data, trailer.alias("trailer"))
    )
    return parse_viewership(normalized).filter("is_sound").select(*normalized.columns)


def replay_quarantine(
    invalid_records: DataFrame, stream: Endpoint, ledger_path: str
) -> DataFrame:
    """Publish repairable records that are not yet in the ledger, then record them in it.

    Returns the ledger: all replayed records with their original sequence numbers. Delivery is
    at-least-once: records are resent only if a run fails between publishing and the ledger commit.
    """
    repaired = repair_records(invalid_records)
    ledger = VersionedTable.create(
        invalid_records.sparkSession, ledger_path, repaired.schema
    )
    pending_records = filter_new_rows(ledger.read(), repaired, "sequence_number")
    ledger.append(
        pending_records, before_commit=lambda staged: publish_records(staged, stream)
    )
    return ledger.read()


def run_replay_quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and republish invalid records, returning those replayed with their new payloads."""
    records = parse_viewership(read_raw_table(spark, data_dir, "viewership_records"))
    folder = scratch_folder(spark, "replay")
    stream = Endpoint.parquet(f"{folder}/records")
    replayed = replay_quarantine(
        records.filter("not is_sound"), stream, f"{folder}/replayed"
    )
    payload = col("data").cast("string").alias("payload")
    return replayed.select("sequence_number", payload, "trailer")
