"""Readers for uploaded CSV files, which may have differing headers and malformed lines.

The readers return one row per non-empty line: ``file_id``, ``folder``, ``landed_at``,
``position`` (increasing within a file), ``line``, ``is_header``, the file's ``header`` and the
line's ``fields`` (each null if malformed), and ``has_good_header``. Pass ``parsed=False`` to omit
``fields``, so a job can filter files before parsing them with ``with_fields``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    least,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    unix_micros,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from airtime.functions.clock import from_micros
from airtime.functions.csv_text import csv_fields, decode_utf8, is_valid_header
from airtime.operators.rows import prevent_filter_pushdown
from airtime.operators.skew import lookup_join
from airtime.sources import filesystem
from airtime.sources.dataset import read_raw_table
from airtime.sources.endpoints import Endpoint
from airtime.workspace import materialize

TEXT_SCHEMA = StructType([StructField("value", StringType())])

_FILE_COLUMNS = ("file_id", "folder", "landed_at")
_IDS_PER_TASK = 2**33


def explode_upload_lines(
    files_df: DataFrame, folder: str | None = None, parsed: bool = True
) -> DataFrame:
    """Explode small files, stored one per row in ``content``, into one row per line."""
    if folder is not None:
        files_df = files_df.filter(col("folder") == folder)
    text = regexp_replace("content", r"\A\uFEFF", "")
    split_df = files_df.select(
        *_FILE_COLUMNS, array_remove(split(text, r"\r?\n"), "").alias("lines")
    )
    with_header_df = _with_header(prevent_filter_pushdown(split_df), get("lines", 0))
    lines_df = with_header_df.select(
        "*", posexplode("lines").alias("position", "line")
    ).drop("lines")
    lines_df = lines_df.withColumn("is_header", col("position") == 0)
    return with_fields(lines_df) if parsed else lines_df


def read_landing_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None, parsed: bool = True
) -> DataFrame:
    """Read the ``landing_files`` raw table as one row per line."""
    return explode_upload_lines(
        read_raw_table(spark, data_dir, "landing_files"), folder, parsed
    )


def read_upload_lines(
    spark: SparkSession, root: str, folder: str | None = None, parsed: bool = True
) -> DataFrame:
    """Recursively read lines from all files under ``root`` or one of its subdirectories.

    The ``folder`` column is the file's top-level directory under ``root``, or the name of ``root``
    for files directly inside it. Large files are split across tasks.
    """
    root_depth = len(re.split("/+", filesystem.absolute(spark, root).rstrip("/")))
    path_parts = split("file_path", "/+")
    encoded_name = path_parts[least(lit(root_depth), size(path_parts) - 2)]
    folder_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    lines_df = read_lines(spark, f"{root}/{folder}" if folder else root, parsed)
    return lines_df.withColumn("folder", folder_name)


def read_lines(spark: SparkSession, path: str, parsed: bool = True) -> DataFrame:
    """Read lines under ``path`` with their ``file_path``, materialized to keep positions stable."""
    return attach_headers_and_fields(
        materialize(
            with_line_position(
                with_file_metadata(text_files(path).read(spark, TEXT_SCHEMA))
            )
        ),
        parsed,
    )


def text_files(path: str) -> Endpoint:
    """Return a text endpoint that splits lines on LF only. A lone CR makes a line malformed."""
    return Endpoint(
        "text", {"path": path, "lineSep": "\n", "recursiveFileLookup": "true"}
    )


def strip_line_ending(value: Column) -> Column:
    """Strip the trailing carriage return, if any, from a line read with ``text_files``."""
    return when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file metadata to a batch or streaming ``text_files`` scan and drop empty lines."""
    path = col("_metadata.file_path")
    modified_at = col("_metadata.file_modification_time")
    return text_df.select(
        xxhash64(path).alias("file_id"),
        path.alias("file_path"),
        from_micros(unix_micros(modified_at)).alias("landed_at"),
        col("_metadata.file_block_start").alias("block_start"),
        strip_line_ending(col("value")).alias("line"),
    ).filter(col("line") != "")


def with_line_position(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` that increases within each file to a ``with_file_metadata`` batch."""
    # A task reads fewer lines than a block has bytes, so positions never overlap the next block's.
    position = col("block_start") + monotonically_increasing_id() % _IDS_PER_TASK
    return lines_df.withColumn("position", position).drop("block_start")


def attach_headers_and_fields(lines_df: DataFrame, parsed: bool = True) -> DataFrame:
    """Join each line to its file's header and optionally parse its fields.

    ``lines_df`` must contain complete files, with positions from ``with_line_position``.
    """
    first_lines_df = lines_df.groupBy("file_id").agg(
        F.min("position").alias("first_position"),
        min_by("line", "position").alias("first_line"),
    )
    headers_df = _with_header(first_lines_df, col("first_line")).drop("first_line")
    joined_df = lookup_join(lines_df, headers_df, "file_id").withColumn(
        "is_header", col("position") == col("first_position")
    )
    joined_df = joined_df.drop("first_position")
    return with_fields(joined_df) if parsed else joined_df


def _with_header(files_df: DataFrame, first_line: Column) -> DataFrame:
    return files_df.withColumn(
        "header", csv_fields(decode_utf8(first_line))
    ).withColumn("has_good_header", is_valid_header(col("header")))


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Parse each line into its ``fields``."""
    return prevent_filter_pushdown(
        lines_df.withColumn("fields", csv_fields(decode_utf8(col("line"))))
    )


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return lines_df.filter(~col("is_header"))


def is_regular() -> Column:
    """Return a predicate for well-formed lines with a valid header and a matching field count."""
    field_count_matches = col("fields").isNotNull() & (size("fields") == size("header"))
    return col("has_good_header") & field_count_matches
