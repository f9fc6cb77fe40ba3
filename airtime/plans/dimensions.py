"""Upsert uploaded files into the user and channel dimension tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from airtime.entities.profiles import deduplicate_profiles
from airtime.entities.views import filter_not_null
from airtime.functions.csv_text import field_named
from airtime.functions.typed import cast_number, cast_to_type
from airtime.operators.upsert import upsert
from airtime.schemas import CHANNEL_UPDATE_SCHEMA, PROFILE_SCHEMA, UPLOAD_ORDER_SCHEMA
from airtime.sources.dataset import read_raw_table
from airtime.sources.uploads import data_lines, is_regular, read_landing_lines
from airtime.sources.versioned import VersionedTable
from airtime.workspace import scratch_folder


def open_dimension_table(
    spark: SparkSession, path: str, schema: StructType
) -> VersionedTable:
    """Open or create a dimension table that tracks the source upload line of each row."""
    return VersionedTable.create(
        spark, path, StructType([*schema, *UPLOAD_ORDER_SCHEMA])
    )


def upsert_user_profiles(lines: DataFrame, table: VersionedTable) -> None:
    """Upsert each user's profile from their latest well-formed upload line.

    The merge commits a single new table version, so earlier profiles remain readable.
    """
    _upsert_lines(lines, table, PROFILE_SCHEMA, "user_id", UPLOAD_ORDER_SCHEMA.names)


def upsert_channels(lines: DataFrame, table: VersionedTable) -> None:
    """Upsert the most recently updated line for each channel.

    Lines with a null ``updated_at`` sort as oldest; ties are broken by the latest upload.
    """
    _upsert_lines(
        lines,
        table,
        CHANNEL_UPDATE_SCHEMA,
        "channel_id",
        ["updated_at", *UPLOAD_ORDER_SCHEMA.names],
    )


def _upsert_lines(
    lines: DataFrame,
    table: VersionedTable,
    schema: StructType,
    key: str,
    order_by: Sequence[str],
) -> None:
    """Upsert lines, mapping fields by header name. Missing, empty or invalid values become null."""
    fields, header = col("fields"), col("header")
    cast_exprs = {
        column.name: cast_to_type(
            field_named(fields, header, column.name), column.dataType.simpleString()
        )
        for column in schema
    }
    updates = data_lines(lines).filter(is_regular()).withColumns(cast_exprs)
    upsert(table, filter_not_null(updates, key), [key], order_by)


def run_upsert_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all demographics uploads and return the profile table."""
    table = open_dimension_table(
        spark, scratch_folder(spark, "profiles"), PROFILE_SCHEMA
    )
    table.append(deduplicate_profiles(read_raw_table(spark, data_dir, "demographics")))
    upsert_user_profiles(read_landing_lines(spark, data_dir, "demographics"), table)
    return table.read().select(*PROFILE_SCHEMA.names, "file_id")


def run_upsert_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all channel uploads and return the channel table."""
    table = open_dimension_table(
        spark, scratch_folder(spark, "channels"), CHANNEL_UPDATE_SCHEMA
    )
    channels = read_raw_table(spark, data_dir, "channel_metadata")
    table.append(
        channels.withColumn("launch_year", cast_number(col("launch_year"), "int"))
    )
    upsert_channels(read_landing_lines(spark, data_dir, "channel_metadata"), table)
    return table.read().select(*CHANNEL_UPDATE_SCHEMA.names, "file_id")
