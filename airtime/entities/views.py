"""Parse view events from wire-format records, and provide common filters and aggregates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    size,
    when,
)
from pyspark.sql.types import StringType

from airtime.functions.clock import MINUTE, timestamp_literal, to_micros
from airtime.functions.csv_text import csv_fields, decode_utf8, field_at, matches_header
from airtime.functions.typed import cast_to_type
from airtime.operators.rows import prevent_filter_pushdown
from airtime.schemas import VALID_RANGES, VIEW_SCHEMA


def cast_view_fields(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Cast the ``fields`` array to view columns by position, retaining the columns in ``keep``.

    Missing, empty or unparseable fields become null. ``flaw`` is null for a valid line, otherwise
    broken_csv, field_count, header or bad_value. For bad_value, ``bad_column`` names the first
    column that failed to parse. Out-of-range values are not flagged.
    """
    fields = col("fields")
    raw_cols = {
        column.name: field_at(fields, position)
        for position, column in enumerate(VIEW_SCHEMA)
    }
    typed_df = lines.select(
        *keep,
        fields,
        *(
            cast_to_type(raw_cols[c.name], c.dataType.simpleString()).alias(c.name)
            for c in VIEW_SCHEMA
        ),
    )
    first_invalid_col = coalesce(
        *(
            when(isnull(column.name) & raw_cols[column.name].isNotNull(), column.name)
            for column in VIEW_SCHEMA
            if column.dataType != StringType()
        )
    )
    error_reason = (
        when(fields.isNull(), "broken_csv")
        .when(size(fields) != len(VIEW_SCHEMA), "field_count")
        .when(matches_header(fields, VIEW_SCHEMA.names), "header")
        .when(col("bad_column").isNotNull(), "bad_value")
    )
    validated_df = (
        prevent_filter_pushdown(typed_df)
        .withColumn("bad_column", first_invalid_col)
        .withColumn("flaw", error_reason)
        .withColumn("bad_column", when(col("flaw") == "bad_value", col("bad_column")))
    )
    return validated_df.drop("fields")


def parse_viewership(records: DataFrame) -> DataFrame:
    """Parse each record's ``data`` into view columns, adding ``is_sound`` and error details.

    ``flaw`` is set as in ``cast_view_fields``, or to bad_encoding if the data is not valid UTF-8.
    """
    split_df = records.withColumn("line", decode_utf8(col("data"))).select(
        *records.columns,
        isnull("line").alias("garbled"),
        csv_fields(col("line")).alias("fields"),
    )
    return (
        cast_view_fields(
            prevent_filter_pushdown(split_df), [*records.columns, "garbled"]
        )
        .withColumn("is_sound", isnull("flaw"))
        .withColumn("flaw", when(col("garbled"), "bad_encoding").otherwise(col("flaw")))
        .drop("garbled")
    )


def get_valid_views(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the views parsed from valid records, retaining the record columns in ``keep``."""
    parsed_df = parse_viewership(records.select(*keep, "data"))
    return parsed_df.filter("is_sound").select(*keep, *VIEW_SCHEMA.names)


def filter_not_null(views: DataFrame, *columns: str) -> DataFrame:
    """Drop views with a null in any of ``columns``."""
    for name in columns:
        views = views.filter(col(name).isNotNull())
    return views


def in_range(measure: str) -> Column:
    """Return whether a measure is within its valid range, or null if the measure is null."""
    return col(measure).between(*VALID_RANGES[measure])


def is_before(cutoff_date: date) -> Column:
    """Return whether a view starts before ``cutoff_date``, or null if it has no timestamp."""
    return col("timestamp") < timestamp_literal(cutoff_date.isoformat())


def get_playback_intervals(views: DataFrame) -> DataFrame:
    """Keep views with a timestamp and valid duration; add ``start`` and ``end`` in microseconds."""
    return (
        filter_not_null(views, "timestamp")
        .filter(in_range("duration_minutes"))
        .withColumn("start", to_micros("timestamp"))
        .withColumn(
            "end", col("start") + col("duration_minutes").cast("bigint") * MINUTE
        )
    )


def view_count() -> Column:
    """Count rows, including duplicates, as ``views``."""
    return count("*").alias("views")


def watch_minutes() -> Column:
    """Sum the recorded durations, without range checks, as ``watch_minutes``."""
    return F.sum("duration_minutes").alias("watch_minutes")


def unique_viewers() -> Column:
    """Return the exact distinct count of non-null user IDs as ``unique_viewers``."""
    return count_distinct("user_id").alias("unique_viewers")


def sum_measures(*measures: str) -> list[Column]:
    """Return a sum aggregate for each measure, aliased to the measure's name."""
    return [F.sum(name).alias(name) for name in measures]
