"""Ingestion jobs for uploaded CSV files, read as lines by ``airtime.sources.uploads``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    col,
    explode,
    get,
    isnull,
    lit,
    octet_length,
    size,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from airtime.entities.views import filter_not_null, cast_view_fields
from airtime.functions.csv_text import (
    encode_csv,
    encode_utf8,
    field_named,
    partition_key,
)
from airtime.functions.typed import cast_to_type
from airtime.operators.upsert import append_new, filter_new_rows
from airtime.schemas import RECORD_SCHEMA, REVENUE_SCHEMA, VIEW_SCHEMA
from airtime.sources import catalog
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import publish_records
from airtime.sources.uploads import data_lines, is_regular, read_landing_lines
from airtime.sources.versioned import VersionedTable
from airtime.workspace import materialize, scratch_folder

_FILE_ID = StructField("file_id", LongType())
LOADED_VIEW_SCHEMA = StructType([_FILE_ID, *VIEW_SCHEMA])
LOADED_REVENUE_SCHEMA = StructType([_FILE_ID, *REVENUE_SCHEMA])

# Types of the non-string revenue columns. Any other uploaded column is stored as a string.
REVENUE_TYPES = {"date": "date", "ad_revenue": "double", "impressions": "bigint"}

# Columns retained for quarantined and rejected lines.
_LINEAGE_COLUMNS = ("file_id", "position", "line")


def load_viewership_files(
    lines: DataFrame, target_path: str, quarantine_path: str
) -> None:
    """Append valid viewing log lines to ``target_path`` and invalid ones to ``quarantine_path``.

    Fields are mapped by position, ignoring the header. Each table skips files it already contains.
    """
    parsed = cast_view_fields(data_lines(lines), _LINEAGE_COLUMNS)
    append_new(
        target_path,
        parsed.filter(isnull("flaw")).select(*LOADED_VIEW_SCHEMA.names),
        "file_id",
    )
    append_new(
        quarantine_path,
        filter_not_null(parsed, "flaw").select(*_LINEAGE_COLUMNS, "flaw", "bad_column"),
        "file_id",
    )


def publish_viewership_records(
    lines: DataFrame, destination: Endpoint, rejects_path: str
) -> None:
    """Publish data lines as records keyed by session; write malformed lines to ``rejects_path``."""
    store_malformed_lines(lines, rejects_path)
    publish_records(build_record_payloads(lines), destination)


def store_malformed_lines(lines: DataFrame, rejects_path: str) -> None:
    """Append malformed data lines to ``rejects_path``, skipping files already recorded there."""
    append_new(
        rejects_path,
        data_lines(lines).filter(isnull("fields")).select(*_LINEAGE_COLUMNS),
        "file_id",
    )


def build_record_payloads(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``partition_key`` and ``data`` for each parseable data line.

    Values are not validated. The payload is the line without redundant quotes or outer whitespace.
    """
    fields = col("fields")
    return filter_not_null(data_lines(lines), "fields").select(
        "file_id",
        partition_key(get(fields, 0)).alias("partition_key"),
        encode_utf8(btrim(encode_csv(fields), lit(" \t"))).alias("data"),
    )


def evolve_revenue_schema(
    lines: DataFrame, table_name: str, location: str, quarantine_path: str
) -> None:
    """Append revenue files to ``table_name`` by column name, adding new columns to its schema.

    Each schema version gets one write, containing all pending files compatible with it.
    Malformed lines are written to ``quarantine_path``, and files already loaded are skipped.
    """
    spark = lines.sparkSession
    catalog.create_table(spark, table_name, LOADED_REVENUE_SCHEMA, location)
    lines = materialize(filter_new_rows(spark.table(table_name), lines, "file_id"))
    append_new(
        quarantine_path,
        data_lines(lines).filter(~is_regular()).select(*_LINEAGE_COLUMNS),
        "file_id",
    )

    pending_lines = data_lines(lines).filter(is_regular())
    for column_names in _get_cumulative_columns(lines):
        is_compatible = size(array_except("header", lit(column_names))) == 0
        batch = pending_lines.filter(is_compatible).select(
            "file_id", *(_revenue_column(name) for name in column_names)
        )
        catalog.evolve_schema(spark, table_name, batch.schema)
        catalog.append_table(batch, table_name)
        pending_lines = pending_lines.filter(~is_compatible)


def _get_cumulative_columns(lines: DataFrame) -> list[list[str]]:
    """Return the base column names, then the cumulative list after each file that adds columns."""
    new_columns = (
        lines.filter(col("is_header") & col("has_good_header"))
        .select(
            struct("landed_at", "file_id").alias("file"),
            explode("header").alias("name"),
        )
        .filter(~col("name").isin(REVENUE_SCHEMA.names))
        .groupBy("name")
        .agg(F.min("file").alias("file"))
        .collect()
    )
    schema_versions = [REVENUE_SCHEMA.names]
    for file in sorted({column.file for column in new_columns}):
        schema_versions.append(
            schema_versions[-1]
            + sorted(column.name for column in new_columns if column.file == file)
        )
    return schema_versions


def _revenue_column(name: str) -> Column:
    text = field_named(col("fields"), col("header"), name)
    stored_name = catalog.to_catalog_name(name, reserved=(_FILE_ID.name,))
    return cast_to_type(text, REVENUE_TYPES.get(name, "string")).alias(stored_name)


def run_load_viewership_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all uploaded viewing logs and return the typed table."""
    folder = scratch_folder(spark, "backfill")
    lines = read_landing_lines(spark, data_dir, "viewership_logs")
    load_viewership_files(lines, f"{folder}/views", f"{folder}/quarantine")
    return VersionedTable(spark, f"{folder}/views").read()


def run_publish_viewership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all uploaded viewing logs and return the published records."""
    folder = scratch_folder(spark, "publish")
    stream = Endpoint.parquet(f"{folder}/records")
    publish_viewership_records(
        read_landing_lines(spark, data_dir, "viewership_logs"),
        stream,
        f"{folder}/rejects",
    )
    return stream.read(spark, RECORD_SCHEMA).select(
        "partition_key",
        col("data").cast("string").alias("payload"),
        octet_length("data").cast("bigint").alias("payload_bytes"),
    )


def run_evolve_revenue_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all revenue uploads and return the table with currency and impressions added."""
    folder = scratch_folder(spark, "evolve")
    table_name = f"{catalog.create_scratch_database(spark, folder)}.uploaded_revenue"
    lines = read_landing_lines(spark, data_dir, "ad_revenue")
    evolve_revenue_schema(
        lines, table_name, f"{folder}/revenue", f"{folder}/quarantine"
    )
    output_schema = StructType(
        [
            *LOADED_REVENUE_SCHEMA,
            *StructType.fromDDL("currency string, impressions bigint"),
        ]
    )
    return catalog.conform_to_schema(spark.table(table_name), output_schema)
