"""Viewing and ad revenue reports by demographic segment.

Each report pre-aggregates the view log per user before joining to the profiles. This avoids join
skew: the account shared by signed-out viewers is reduced to a few rows, whatever its view count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, to_date

from airtime.entities.profiles import with_segment
from airtime.entities.views import (
    filter_not_null,
    sum_measures,
    view_count,
    watch_minutes,
)
from airtime.sources.dataset import read_raw_table, read_view_log


def revenue_by_segment(
    views: DataFrame,
    demographics: DataFrame,
    segment_cols: Sequence[str] = ("age_group", "gender", "subscription_type"),
) -> DataFrame:
    """Aggregate views and ad revenue by profile attributes. Both sum to the view log's totals."""
    user_totals = views.groupBy("user_id").agg(
        view_count(), *sum_measures("ad_revenue")
    )
    return (
        with_segment(user_totals, demographics, segment_cols)
        .groupBy(*segment_cols)
        .agg(*sum_measures("views", "ad_revenue"))
    )


def demographic_trends(views: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute daily unique viewers and watch time per age group.

    ``minutes_change`` is relative to the age group's previous day with views.
    """
    daily_user_minutes = (
        filter_not_null(views, "timestamp")
        .groupBy(to_date("timestamp").alias("date"), "user_id")
        .agg(watch_minutes())
    )
    previous_minutes = lag("watch_minutes").over(
        Window.partitionBy("age_group").orderBy("date")
    )
    return (
        with_segment(daily_user_minutes, demographics, ["age_group"])
        .groupBy("date", "age_group")
        .agg(count("user_id").alias("unique_viewers"), *sum_measures("watch_minutes"))
        .withColumn("minutes_change", col("watch_minutes") - previous_minutes)
    )


def genre_affinity(views: DataFrame, demographics: DataFrame) -> DataFrame:
    """Compute each genre's share of segment watch time and its affinity index (overall = 100).

    The windows run over one row per segment and genre, regardless of the number of users.
    """

    def sum_minutes_over(*partition_cols: str) -> Column:
        return F.sum("watch_minutes").over(Window.partitionBy(*partition_cols))

    segment_cols = ["age_group", "gender"]
    user_genre_minutes = (
        filter_not_null(views, "genre")
        .filter(col("duration_minutes") > 0)
        .groupBy("user_id", "genre")
        .agg(watch_minutes())
    )
    overall_share = sum_minutes_over("genre") / sum_minutes_over()
    return (
        with_segment(user_genre_minutes, demographics, segment_cols)
        .groupBy(*segment_cols, "genre")
        .agg(*sum_measures("watch_minutes"))
        .withColumn(
            "segment_share", col("watch_minutes") / sum_minutes_over(*segment_cols)
        )
        .withColumn("affinity_index", 100 * col("segment_share") / overall_share)
    )


def run_revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad revenue by age group, gender and plan."""
    return revenue_by_segment(
        read_view_log(spark, data_dir), read_raw_table(spark, data_dir, "demographics")
    )


def run_demographic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily viewing per age group."""
    return demographic_trends(
        read_view_log(spark, data_dir), read_raw_table(spark, data_dir, "demographics")
    )


def run_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report genre affinity for each age and gender segment."""
    return genre_affinity(
        read_view_log(spark, data_dir), read_raw_table(spark, data_dir, "demographics")
    )
