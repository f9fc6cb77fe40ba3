"""Streaming audience metrics.

Views count towards their event-time window however late they arrive, so these jobs use no
watermark. Each batch writes only the metrics that it changes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, to_date, window
from pyspark.sql.streaming import StreamingQuery

from airtime.entities.views import (
    filter_not_null,
    get_valid_views,
    sum_measures,
    view_count,
)
from airtime.functions.clock import HOUR, MINUTE, period_start
from airtime.operators.changes import ChangelogTable, get_inserted_rows, read_table
from airtime.operators.keyed import top_per_key
from airtime.operators.upsert import upsert
from airtime.plans.marts import AudienceMart
from airtime.sources.dataset import read_raw_stream
from airtime.sources.versioned import Step, VersionedTable
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches
from airtime.workspace import cached

_WINDOW_COUNTS_SCHEMA = (
    "window_start timestamp_ntz, channel_id string, views bigint, date date"
)
_LEADERBOARD_SCHEMA = "window_start timestamp_ntz, position int, channel_id string, views bigint, date date"


def start_region_windows(
    records: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain hourly views, exact unique viewers and watch time by region in ``<output>/totals``."""
    views = filter_not_null(get_valid_views(records), "timestamp").select(
        to_date("timestamp").alias("date"),
        period_start("timestamp", HOUR).alias("hour_start"),
        "region",
        "user_id",
        col("duration_minutes").alias("watch_minutes"),
    )
    mart = AudienceMart.create(output, views, ["date", "hour_start", "region"])
    return start_batches(views, mart.fold_in, settings)


def start_trending_channels(
    views: DataFrame, output: str, settings: StreamSettings, count: int = 3
) -> StreamingQuery:
    """Maintain the top channels by views started per sliding hour in ``<output>/leaderboard``.

    Counts per window and channel are stored in a table to avoid unbounded executor state. They only
    increase, so it is enough to rank a window's previous leaders and the channels in the batch.
    """
    spark = views.sparkSession
    keys = ["date", "window_start", "channel_id"]
    counts = ChangelogTable.create(
        spark, f"{output}/counts", _WINDOW_COUNTS_SCHEMA, "date"
    )
    leaderboard = ChangelogTable.create(
        spark, f"{output}/leaderboard", _LEADERBOARD_SCHEMA, "date"
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        # Counts are committed last, so a replayed batch sees the same input as the first attempt.
        def update_leaderboard(changes: DataFrame) -> None:
            updated_counts = get_inserted_rows(changes)
            leaders = leaderboard.matching(
                updated_counts.select("date", "window_start")
            )
            candidates = (
                leaders.drop("position").unionByName(updated_counts).groupBy(*keys)
            )
            latest_counts = candidates.agg(F.max("views").alias("views"))
            ranked = top_per_key(
                latest_counts, ["window_start"], [desc("views"), "channel_id"], count
            )
            leaderboard.exchange(leaders, ranked, step)

        with cached(_window_counts(batch)) as batch_counts:
            old_counts = counts.matching(batch_counts.select(*keys))
            new_counts = (
                old_counts.unionByName(batch_counts)
                .groupBy(*keys)
                .agg(*sum_measures("views"))
            )
            counts.exchange(
                old_counts, new_counts, step, before_commit=update_leaderboard
            )

    view_starts = filter_not_null(views, "channel_id", "timestamp").select(
        "channel_id", "timestamp"
    )
    return start_batches(view_starts, process_batch, settings)


def _window_counts(view_starts: DataFrame) -> DataFrame:
    quarter_hour = period_start("timestamp", 15 * MINUTE).alias("quarter")
    window_start = window("quarter", "60 minutes", "15 minutes")["start"].alias(
        "window_start"
    )
    partial_counts = view_starts.groupBy(quarter_hour, "channel_id").agg(view_count())
    window_counts = partial_counts.groupBy(window_start, "channel_id").agg(
        *sum_measures("views")
    )
    return window_counts.withColumn("date", to_date("window_start"))


def start_buffering_alerts(
    views: DataFrame,
    output: str,
    settings: StreamSettings,
    min_stalls: int = 2,
    min_views: int = 5,
) -> StreamingQuery:
    """Maintain ``<output>/alerts`` with the regions and hours where most views stall repeatedly.

    An alert is deleted if later views reduce the stalled share to half or less.
    """
    counts = (
        filter_not_null(views, "region", "timestamp", "buffer_count")
        .groupBy("region", window("timestamp", "1 hour")["start"].alias("hour_start"))
        .agg(
            view_count(),
            count_if(col("buffer_count") >= min_stalls).alias("stalled_views"),
        )
        .withColumn("stalled_share", col("stalled_views") / col("views"))
        .withColumn("date", to_date("hour_start"))
    )
    alerts = VersionedTable.create(
        views.sparkSession, f"{output}/alerts", counts.schema, "date"
    )
    should_alert = (col("views") >= min_views) & (
        2 * col("stalled_views") > col("views")
    )

    def upsert_batch(batch: DataFrame, step: Step) -> None:
        upsert(
            alerts,
            batch,
            ["region", "hour_start"],
            order_by=["views"],
            step=step,
            keep=should_alert,
        )

    return start_batches(counts, upsert_batch, settings, "update")


def run_stream_region_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return the hourly metrics per region."""
    output = run_to_completion(
        spark,
        start_region_windows,
        read_raw_stream(spark, data_dir, "viewership_records"),
    )
    return read_table(spark, f"{output}/totals").drop("date")


def run_stream_trending_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewership logs and return the final leaderboard."""
    output = run_to_completion(
        spark,
        start_trending_channels,
        read_raw_stream(spark, data_dir, "viewership_logs"),
    )
    return read_table(spark, f"{output}/leaderboard").drop("date")


def run_stream_buffering_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the viewership logs and return the buffering alerts that are still active."""
    output = run_to_completion(
        spark,
        start_buffering_alerts,
        read_raw_stream(spark, data_dir, "viewership_logs"),
    )
    return read_table(spark, f"{output}/alerts").drop("date")
