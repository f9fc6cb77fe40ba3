"""Reports that compare booked revenue with viewership.

Revenue recorded on views and revenue booked per channel-day are separate measures and are never
added together. Views are aggregated to the booking grain before joining to avoid double counting.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    to_date,
    try_divide,
    when,
)

from airtime.entities.revenue import CHANNEL_DAY_KEY, get_booked_amounts
from airtime.entities.views import filter_not_null, sum_measures, watch_minutes
from airtime.functions.typed import in_cents
from airtime.sources.dataset import read_raw_table, read_view_log


def content_monetization(
    views: DataFrame, daily_revenue: DataFrame, channels: DataFrame
) -> DataFrame:
    """Compute booked revenue per watched minute by channel genre and language."""
    watch_time = (
        filter_not_null(views, "timestamp").groupBy("channel_id").agg(watch_minutes())
    )
    booked_revenue = (
        get_booked_amounts(daily_revenue)
        .groupBy("channel_id")
        .agg(F.sum("ad_revenue").alias("booked_revenue"))
    )
    return (
        watch_time.join(booked_revenue, "channel_id", "full")
        .join(channels, "channel_id", "left")
        .groupBy("genre", "language")
        .agg(*sum_measures("watch_minutes", "booked_revenue"))
        .withColumn("revenue_per_minute", try_divide("booked_revenue", "watch_minutes"))
    )


def reconcile_revenue(views: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Reconcile view revenue with booked revenue per channel and day, exact to the cent."""
    view_revenue = (
        filter_not_null(views, "channel_id", "timestamp")
        .groupBy("channel_id", to_date("timestamp").alias("date"))
        .agg(
            F.sum(in_cents("ad_revenue")).alias("view_revenue"),
            lit(True).alias("viewed"),
        )
    )
    booked_revenue = get_booked_amounts(daily_revenue).select(
        *CHANNEL_DAY_KEY,
        in_cents("ad_revenue").alias("booked_revenue"),
        lit(True).alias("booked"),
    )
    amounts = {
        "view_revenue": col("view_revenue"),
        "booked_revenue": col("booked_revenue"),
        "difference": col("booked_revenue") - col("view_revenue"),
    }
    status = (
        when(isnull("booked"), "views_only")
        .when(isnull("viewed"), "booked_only")
        .otherwise("both")
    )
    return view_revenue.join(booked_revenue, list(CHANNEL_DAY_KEY), "full").select(
        *CHANNEL_DAY_KEY,
        *(amount.cast("decimal(38,2)").alias(name) for name, amount in amounts.items()),
        status.alias("status"),
    )


def allocate_revenue_to_shows(views: DataFrame, daily_revenue: DataFrame) -> DataFrame:
    """Allocate each channel-day's booked revenue to its shows in proportion to watch time.

    Uses the largest-remainder method in whole cents, so allocations sum exactly to the booked
    amount. Revenue for a day with no watched shows is assigned to a null show. Each window
    partition sorts only one row per show, regardless of the channel-day's view count.
    """
    show_watch_time = (
        filter_not_null(views, "show_name")
        .filter(col("duration_minutes") > 0)
        .groupBy("channel_id", to_date("timestamp").alias("date"), "show_name")
        .agg(watch_minutes())
    )
    cents = (in_cents("ad_revenue") * 100).cast("decimal(18,0)")
    booked_revenue = filter_not_null(
        get_booked_amounts(daily_revenue).withColumn("cents", cents), "cents"
    )

    channel_day_window = Window.partitionBy(*CHANNEL_DAY_KEY)
    weight = coalesce("watch_minutes", lit(1))
    remainder_rank = row_number().over(
        channel_day_window.orderBy(desc("remainder"), "show_name")
    )
    gets_extra_cent = remainder_rank <= col("cents") - F.sum("whole_cents").over(
        channel_day_window
    )
    allocated_revenue = (col("whole_cents") + gets_extra_cent.cast("int")).cast(
        "decimal(20,0)"
    ) / 100
    return (
        booked_revenue.join(show_watch_time, list(CHANNEL_DAY_KEY), "left")
        .withColumn("claim", col("cents") * weight.cast("decimal(19,0)"))
        .withColumn("total", F.sum(weight).over(channel_day_window))
        .withColumn("remainder", pmod("claim", "total"))
        .withColumn("whole_cents", expr("(claim - remainder) div total"))
        .select(
            *CHANNEL_DAY_KEY,
            "show_name",
            coalesce("watch_minutes", lit(0)).alias("watch_minutes"),
            allocated_revenue.cast("decimal(18,2)").alias("allocated_revenue"),
        )
    )


def run_content_monetization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per minute by genre and language."""
    return content_monetization(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "daily_revenue"),
        read_raw_table(spark, data_dir, "channel_metadata"),
    )


def run_reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile view revenue with booked revenue per channel and day."""
    return reconcile_revenue(
        read_view_log(spark, data_dir), read_raw_table(spark, data_dir, "daily_revenue")
    )


def run_allocate_revenue_to_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booked revenue allocated per show and day."""
    daily_revenue = read_raw_table(spark, data_dir, "daily_revenue")
    return allocate_revenue_to_shows(read_view_log(spark, data_dir), daily_revenue)
