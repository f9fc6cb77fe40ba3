"""Booked revenue per channel: trends, gaps, outliers and concentration.

A channel has at most one row per day, so the date range bounds each per-channel window partition.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from airtime.entities.revenue import get_booked_amounts
from airtime.entities.views import filter_not_null
from airtime.functions.typed import cast_date, in_cents
from airtime.operators.ordered import with_range_slices, with_running_totals
from airtime.sources.dataset import read_raw_table

# Upper bound of each tier, as a cumulative percentage of total revenue.
TIER_LIMITS = {"A": 80, "B": 95}
LAST_TIER = "C"


def revenue_rolling_trend(daily_revenue: DataFrame) -> DataFrame:
    """Compute rolling 7-day, month-to-date and week-over-week revenue for each channel-day."""
    channel_window = Window.partitionBy("channel_id").orderBy("day")
    rolling_7d_window = channel_window.rangeBetween(-6, 0)
    month_window = Window.partitionBy("channel_id", trunc("date", "month")).orderBy(
        "day"
    )
    revenue_7d_ago = F.max("ad_revenue").over(channel_window.rangeBetween(-7, -7))
    return (
        get_booked_amounts(daily_revenue)
        .withColumn("day", unix_date("date"))
        .select(
            "channel_id",
            "date",
            "ad_revenue",
            F.sum("ad_revenue").over(rolling_7d_window).alias("revenue_7d"),
            count("ad_revenue").over(rolling_7d_window).cast("int").alias("days_7d"),
            F.sum("ad_revenue").over(month_window).alias("month_to_date"),
            try_divide("ad_revenue", revenue_7d_ago).alias("week_ratio"),
        )
    )


def revenue_reporting_gaps(daily_revenue: DataFrame, channels: DataFrame) -> DataFrame:
    """Find date ranges within the export period where a known channel's revenue is missing."""
    parsed_date = cast_date(col("date"))
    min_date, max_date = daily_revenue.agg(
        F.min(parsed_date), F.max(parsed_date)
    ).first()
    # A sentinel row after the period closes each channel's trailing gap, even if it never reported.
    sentinel_date = lit(max_date and max_date + timedelta(days=1)).cast("date")
    sentinels = channels.select("channel_id", sentinel_date.alias("date"))
    reported = filter_not_null(get_booked_amounts(daily_revenue), "ad_revenue").join(
        sentinels, "channel_id", "left_semi"
    )
    previous_date = lag("date").over(Window.partitionBy("channel_id").orderBy("date"))
    return (
        sentinels.unionByName(reported.drop("ad_revenue"))
        .select(
            "channel_id",
            coalesce(date_add(previous_date, 1), lit(min_date)).alias("first_date"),
            date_sub("date", 1).alias("last_date"),
        )
        .withColumn("days", datediff("last_date", "first_date") + 1)
        .filter(col("days") > 0)
    )


def revenue_anomalies(
    daily_revenue: DataFrame, mad_threshold: int = 5, min_days: int = 7
) -> DataFrame:
    """Find channel-days over ``mad_threshold`` median absolute deviations from the channel median.

    All arithmetic uses decimals, so rounding never flags a value exactly at the threshold.
    """
    channel_days = (
        filter_not_null(
            get_booked_amounts(daily_revenue).withColumn(
                "ad_revenue", in_cents("ad_revenue")
            ),
            "ad_revenue",
        )
        .withColumn("days", count("*").over(Window.partitionBy("channel_id")))
        .filter(col("days") >= min_days)
    )
    deviations = _with_channel_median(
        channel_days, "ad_revenue", "median_revenue"
    ).withColumn("distance", F.abs(col("ad_revenue") - col("median_revenue")))
    direction = when(col("ad_revenue") > col("median_revenue"), "high").otherwise("low")
    return (
        _with_channel_median(deviations, "distance", "median_deviation")
        .filter(col("distance") > mad_threshold * col("median_deviation"))
        .select(
            "channel_id",
            "date",
            "ad_revenue",
            col("median_revenue").cast("double"),
            col("median_deviation").cast("double"),
            direction.alias("direction"),
        )
    )


def _with_channel_median(
    channel_days: DataFrame, measure: str, output_col: str
) -> DataFrame:
    channel_window = Window.partitionBy("channel_id")
    is_median_row = F.abs(2 * col("rank") - col("days") - 1) <= 1
    return channel_days.withColumn(
        "rank", row_number().over(channel_window.orderBy(measure))
    ).withColumn(
        output_col, avg(when(is_median_row, col(measure))).over(channel_window)
    )


def revenue_concentration(daily_revenue: DataFrame) -> DataFrame:
    """Rank channels with positive revenue and compute their cumulative share and ABC tier."""
    revenue = col("booked_revenue")
    order_cols = [revenue.desc(), "channel_id"]
    channel_totals = with_range_slices(
        get_booked_amounts(daily_revenue)
        .groupBy("channel_id")
        .agg(
            F.sum(in_cents("ad_revenue")).cast("decimal(38,2)").alias("booked_revenue")
        )
        .filter(revenue > 0),
        order_cols,
    )
    total_revenue = lit(channel_totals.agg(F.sum(revenue)).first()[0]).cast(
        "decimal(38,2)"
    )
    ranked = with_running_totals(
        channel_totals, [], order_cols, col("slice"), position=lit(1), so_far=revenue
    )
    return ranked.select(
        "channel_id",
        revenue,
        "position",
        (col("so_far").cast("double") / total_revenue.cast("double")).alias(
            "cumulative_share"
        ),
        _assign_tier(col("so_far") - revenue, total_revenue).alias("tier"),
    )


def _assign_tier(preceding_revenue: Column, total_revenue: Column) -> Column:
    tier_exprs = [
        when(100 * preceding_revenue < limit * total_revenue, tier)
        for tier, limit in TIER_LIMITS.items()
    ]
    return coalesce(*tier_exprs, lit(LAST_TIER))


def run_revenue_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling revenue totals per channel."""
    return revenue_rolling_trend(read_raw_table(spark, data_dir, "daily_revenue"))


def run_revenue_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges with missing revenue per channel."""
    channels = read_raw_table(spark, data_dir, "channel_metadata")
    return revenue_reporting_gaps(
        read_raw_table(spark, data_dir, "daily_revenue"), channels
    )


def run_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel-days with anomalous revenue."""
    return revenue_anomalies(read_raw_table(spark, data_dir, "daily_revenue"))


def run_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue concentration across channels (Pareto analysis)."""
    return revenue_concentration(read_raw_table(spark, data_dir, "daily_revenue"))
