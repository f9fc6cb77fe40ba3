"""Streaming sessionization of each viewer's views into visits.

Spark's ``session_window`` needs a watermark, which would drop late views, and sorts a user's views
in one task. Instead, visits are stored in tables partitioned by end date, and each batch recomputes
only its own users' visits that lie within the session gap of their new views' time range.
"""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from airtime.entities.views import filter_not_null, get_playback_intervals, sum_measures
from airtime.functions.clock import MINUTE, from_micros
from airtime.operators.changes import ChangelogTable, read_table
from airtime.operators.intervals import stitch
from airtime.sources.dataset import read_raw_stream
from airtime.sources.versioned import Step
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches
from airtime.workspace import cached

# One row per visit and channel, so distinct channel counts stay exact when visits are merged.
_VISIT_PARTS_SCHEMA = (
    "user_id string, channel_id string, start bigint, end bigint, views bigint, "
    "watch_minutes bigint, date date"
)


def start_viewer_visits(
    views: DataFrame, output: str, settings: StreamSettings, gap_minutes: int = 30
) -> StreamingQuery:
    """Maintain user visits in ``<output>/visits``. A visit ends after ``gap_minutes`` of inactivity."""
    spark = views.sparkSession
    gap = gap_minutes * MINUTE
    parts_table = ChangelogTable.create(
        spark, f"{output}/parts", _VISIT_PARTS_SCHEMA, "date"
    )
    visits_table = ChangelogTable.create(
        spark,
        f"{output}/visits",
        _aggregate_visits(parts_table.read([])).schema,
        "date",
    )
    intervals = get_playback_intervals(filter_not_null(views, "user_id")).select(
        "user_id",
        "channel_id",
        "start",
        "end",
        lit(1).alias("views"),
        col("duration_minutes").alias("watch_minutes"),
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        # While the table is empty, Spark prunes the lookup from every plan unless it is cached.
        maybe_cached = cached if parts_table.changes.dates() else nullcontext
        with maybe_cached(_get_user_time_ranges(batch_df)) as time_ranges, maybe_cached(
            _find_mergeable_visits(parts_table, time_ranges, gap)
        ) as existing_df:
            combined_df = existing_df.drop("date").unionByName(batch_df)
            merged_df = stitch(
                combined_df, "user_id", gap, measures=["views", "watch_minutes"]
            )
            with cached(
                merged_df.withColumn("date", _micros_to_date("end"))
            ) as updated_df:
                # Update the parts table last, so a replayed batch reads the same input.
                visits_table.exchange(
                    _aggregate_visits(existing_df),
                    _aggregate_visits(updated_df),
                    step,
                    is_distinct=True,
                )
                parts_table.exchange(existing_df, updated_df, step, is_distinct=True)

    return start_batches(intervals, process_batch, settings)


def _get_user_time_ranges(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("user_id").agg(
        F.min("start").alias("first"), F.max("end").alias("last")
    )


def _find_mergeable_visits(
    parts_table: ChangelogTable, time_ranges: DataFrame, gap: int
) -> DataFrame:
    """Return stored visits that overlap or are within ``gap`` of their user's new time range."""
    dates = parts_table.changes.dates()
    if dates:
        start_date = time_ranges.agg(_micros_to_date(F.min("first") - gap)).first()[0]
        dates = [day for day in dates if day >= start_date]
    is_within_gap = (col("end") + gap > col("first")) & (
        col("start") - gap < col("last")
    )
    existing_df = parts_table.read(dates, time_ranges.select("user_id"))
    return (
        existing_df.join(time_ranges, "user_id")
        .filter(is_within_gap)
        .select(*existing_df.columns)
    )


def _micros_to_date(micros: Column | str) -> Column:
    return to_date(from_micros(micros))


def _aggregate_visits(visit_parts: DataFrame) -> DataFrame:
    return visit_parts.groupBy(
        "user_id",
        from_micros("start").alias("visit_start"),
        from_micros("end").alias("visit_end"),
        "date",
    ).agg(
        *sum_measures("views", "watch_minutes"), count("channel_id").alias("channels")
    )


def run_stream_viewer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewership log to completion and return all visits."""
    output = run_to_completion(
        spark, start_viewer_visits, read_raw_stream(spark, data_dir, "viewership_logs")
    )
    return read_table(spark, f"{output}/visits").drop("date")
