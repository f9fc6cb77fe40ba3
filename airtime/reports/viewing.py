"""Core dashboard reports on viewing by content, region, time and device.

Strings are compared exactly, nulls form their own group, and rows are not deduplicated.
"""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count_distinct,
    dense_rank,
    desc,
    desc_nulls_last,
    expr,
    grouping_id,
    hour,
    lit,
    pmod,
    rank,
    row_number,
    unix_date,
    when,
    xxhash64,
)

from airtime.entities.views import (
    filter_not_null,
    sum_measures,
    unique_viewers,
    view_count,
    watch_minutes,
)
from airtime.functions.clock import week_start
from airtime.operators.keyed import top_per_key
from airtime.operators.skew import get_shuffle_partitions
from airtime.sources.dataset import read_view_log

CUBE_DIMENSIONS = ("region", "device", "subscription_type", "genre")

_SHARDS_PER_TASK = 8


def views_by_region(views: DataFrame) -> DataFrame:
    """Count views by the region recorded on each view."""
    return views.groupBy("region").agg(view_count())


def top_channels(views: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top channels by watch time, with their views, unique viewers and ad revenue."""
    sort_order = [desc_nulls_last("watch_minutes"), "channel_id"]
    top_channel_totals = (
        filter_not_null(views, "channel_id")
        .groupBy("channel_id")
        .agg(
            view_count(), unique_viewers(), watch_minutes(), *sum_measures("ad_revenue")
        )
        .orderBy(*sort_order)
        .limit(top_n)
    )
    position = row_number().over(Window.orderBy(*sort_order))
    return top_channel_totals.select(
        "channel_id", position.alias("position"), *top_channel_totals.columns[1:]
    )


def top_shows(views: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each channel's top shows by watch time."""
    show_totals = (
        filter_not_null(views, "channel_id", "show_name")
        .groupBy("channel_id", "show_name")
        .agg(view_count(), watch_minutes())
    )
    sort_order = [desc_nulls_last("watch_minutes"), "show_name"]
    return top_per_key(show_totals, ["channel_id"], sort_order, top_n).select(
        "channel_id", "show_name", "position", "views", "watch_minutes"
    )


def trending_shows(views: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each calendar week's top shows by week-over-week gain in viewers."""
    show_keys = ["channel_id", "show_name"]
    show_window = Window.partitionBy(*show_keys).orderBy(unix_date("week_start"))
    previous_viewers = coalesce(
        F.sum("viewers").over(show_window.rangeBetween(-7, -7)), lit(0)
    )
    weekly_gains = (
        filter_not_null(views, "user_id", "timestamp", *show_keys)
        .groupBy(week_start("timestamp").alias("week_start"), *show_keys)
        .agg(count_distinct("user_id").alias("viewers"))
        .withColumn("previous_viewers", previous_viewers)
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter(col("gain") > 0)
    )
    return top_per_key(
        weekly_gains, ["week_start"], [desc("gain"), *show_keys], top_n
    ).select(
        "week_start", *show_keys, "position", "viewers", "previous_viewers", "gain"
    )


def peak_hours(views: DataFrame) -> DataFrame:
    """Rank the hours of the day by the number of views that start in each."""
    return (
        filter_not_null(views, "timestamp")
        .groupBy(hour("timestamp").alias("hour_of_day"))
        .agg(view_count(), watch_minutes())
        .withColumn("views_rank", rank().over(Window.orderBy(desc("views"))))
    )


def device_preferences(views: DataFrame) -> DataFrame:
    """Count views per device and platform, with each platform's share of the device's views."""
    device_views = F.sum("views").over(Window.partitionBy("device"))
    counts = views.groupBy("device", "platform").agg(view_count())
    return counts.withColumn("device_share", col("views") / device_views)


def audience_cube(views: DataFrame) -> DataFrame:
    """Build a cube of totals over region, device, plan and genre for the dashboard filters.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from real nulls. It has one bit
    per rolled-up dimension, with region as the most significant. A plain distinct count would
    shuffle every user once per grouping set. Instead, users are indexed within shards and packed
    into 64-bit bitmaps that are ORed together for each grouping set, so the count stays exact.
    """
    totals = sum_measures("views", "watch_minutes", "ad_revenue")
    shard = pmod(
        xxhash64("user_id"), lit(_SHARDS_PER_TASK * get_shuffle_partitions(views))
    )
    user_index = dense_rank().over(Window.partitionBy("shard").orderBy("user_id"))
    user_bit = when(col("user_id").isNotNull(), expr("shiftleft(1L, number % 64)"))
    bitmaps = (
        views.groupBy(*CUBE_DIMENSIONS, "user_id")
        .agg(view_count(), watch_minutes(), *sum_measures("ad_revenue"))
        .withColumn("shard", shard)
        .withColumn("number", user_index)
        .groupBy("shard", expr("number div 64").alias("word"), *CUBE_DIMENSIONS)
        .agg(bit_or(user_bit).alias("users"), *totals)
    )
    grouping_sets = [
        ["shard", "word", *dimensions]
        for size in range(len(CUBE_DIMENSIONS) + 1)
        for dimensions in combinations(CUBE_DIMENSIONS, size)
    ]
    viewer_count = coalesce(F.sum(bit_count("users")), lit(0)).alias("unique_viewers")
    return (
        bitmaps.groupingSets(grouping_sets, "shard", "word", *CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            bit_or("users").alias("users"),
            *totals,
        )
        .groupBy("rolled_up", *CUBE_DIMENSIONS)
        .agg(
            *sum_measures("views"),
            viewer_count,
            *sum_measures("watch_minutes", "ad_revenue"),
        )
    )


def run_views_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views per region over the whole view log."""
    return views_by_region(read_view_log(spark, data_dir))


def run_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten most watched channels."""
    return top_channels(read_view_log(spark, data_dir))


def run_top_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's three most watched shows."""
    return top_shows(read_view_log(spark, data_dir))


def run_trending_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's twenty fastest-growing shows."""
    return trending_shows(read_view_log(spark, data_dir))


def run_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the busiest hours of the day."""
    return peak_hours(read_view_log(spark, data_dir))


def run_device_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report platform usage by device type."""
    return device_preferences(read_view_log(spark, data_dir))


def run_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute totals for every dashboard filter."""
    return audience_cube(read_view_log(spark, data_dir))
