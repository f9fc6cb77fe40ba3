"""Reports based on playback intervals: concurrent streams and hourly audience."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, to_date

from airtime.entities.views import filter_not_null, get_playback_intervals
from airtime.functions.clock import HOUR, SECOND, floor_to, from_micros
from airtime.operators.intervals import compute_concurrency, split_spans
from airtime.operators.keyed import with_share
from airtime.sources.dataset import read_view_log


def _peak_aggregates() -> list[Column]:
    """Return aggregate expressions for peak concurrency and the earliest time it occurred."""
    peak = F.max(struct("open", (-col("at")).alias("earliness")))
    return [
        peak["open"].alias("peak_streams"),
        from_micros(-peak["earliness"]).alias("peak_at"),
    ]


def peak_concurrency(views: DataFrame) -> DataFrame:
    """Return peak concurrent streams per channel and day, and when the peak first occurred."""
    concurrency = compute_concurrency(
        get_playback_intervals(filter_not_null(views, "channel_id")), "channel_id"
    )
    return concurrency.groupBy(
        "channel_id", to_date(from_micros("at")).alias("date")
    ).agg(*_peak_aggregates())


def shared_accounts(views: DataFrame) -> DataFrame:
    """Find accounts with concurrent streams. Duplicate rows count as a single stream."""
    concurrency = compute_concurrency(
        get_playback_intervals(filter_not_null(views, "user_id")),
        "user_id",
        distinct=True,
    )
    overlap_seconds = expr(f"sum(lasts) div {SECOND}").alias("overlap_seconds")
    return (
        concurrency.filter(col("open") > 1)
        .groupBy("user_id")
        .agg(*_peak_aggregates(), overlap_seconds)
    )


def hourly_audience_share(views: DataFrame) -> DataFrame:
    """Compute each channel's average audience and share of watch time for each hour with views."""
    intervals = get_playback_intervals(
        filter_not_null(views, "channel_id")
    ).withColumns({bound: floor_to(col(bound), SECOND) for bound in ("start", "end")})
    hourly_watch_time = (
        split_spans(intervals, HOUR)
        .groupBy("channel_id", "period")
        .agg(expr(f"sum((`end` - start) div {SECOND})").alias("watch_seconds"))
    )
    return with_share(hourly_watch_time, ["period"], "watch_seconds", "share").select(
        "channel_id",
        from_micros("period").alias("hour_start"),
        "watch_seconds",
        (col("watch_seconds") / (HOUR // SECOND)).alias("average_audience"),
        "share",
    )


def run_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily peak concurrent streams per channel."""
    return peak_concurrency(read_view_log(spark, data_dir))


def run_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with overlapping streams."""
    return shared_accounts(read_view_log(spark, data_dir))


def run_hourly_audience_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average audience and share per channel and hour."""
    return hourly_audience_share(read_view_log(spark, data_dir))
