"""Viewer activity, retention, behaviour and value reports.

Per-user windows run over daily or weekly rows rather than individual views, so the date range
bounds the size of each window partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from airtime.entities.views import (
    filter_not_null,
    sum_measures,
    view_count,
    watch_minutes,
)
from airtime.functions.clock import week_start
from airtime.functions.typed import in_cents
from airtime.operators.ordered import with_range_slices, with_running_totals
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize

_WEEK_DAYS = 7
_MONTH_DAYS = 28


def active_viewers(views: DataFrame) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active viewers, and new viewers, per day with views.

    A user counts towards a trailing window only through their latest active day. It is therefore
    enough to count users by active date and days until their next activity, which avoids
    exploding each user's row into the 28 windows that contain it.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    gap_days = least(datediff(lead("date").over(user_window), "date"), lit(_MONTH_DAYS))
    gap_counts = (
        filter_not_null(views, "user_id", "timestamp")
        .select("user_id", to_date("timestamp").alias("date"))
        .distinct()
        .withColumns(
            {"away": gap_days, "is_new": lag("date").over(user_window).isNull()}
        )
        .groupBy("date", "away", "is_new")
        .count()
    )

    def count_users_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    days_since_active = col("age")
    return (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("away") - 1)))
        .groupBy(date_add("date", days_since_active).alias("date"))
        .agg(
            count_users_if(days_since_active == 0).alias("daily_viewers"),
            count_users_if(days_since_active < _WEEK_DAYS).alias("weekly_viewers"),
            count_users_if(days_since_active < _MONTH_DAYS).alias("monthly_viewers"),
            count_users_if((days_since_active == 0) & col("is_new")).alias(
                "new_viewers"
            ),
        )
        .filter(col("daily_viewers") > 0)
        .withColumn("stickiness", col("daily_viewers") / col("monthly_viewers"))
    )


def weekly_retention(views: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each viewer's first active week."""
    weeks_since = (datediff("week", "cohort_week") / _WEEK_DAYS).cast("int")
    # Every viewer is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_viewers").over(Window.partitionBy("cohort_week"))
    return (
        filter_not_null(views, "user_id", "timestamp")
        .select("user_id", week_start("timestamp").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_viewers"))
        .select(
            "cohort_week",
            "weeks_since",
            cohort_size.alias("cohort_size"),
            "active_viewers",
        )
        .withColumn("retention", col("active_viewers") / col("cohort_size"))
    )


def viewer_summary(views: DataFrame) -> DataFrame:
    """Return one row per viewer with activity, longest daily streak, favourites and engagement."""
    views = filter_not_null(views, "user_id")
    favourite_channels = _get_most_frequent_value(views, "channel_id").toDF(
        "user_id", "favourite_channel", "channels"
    )
    favourite_devices = _get_most_frequent_value(views, "device").toDF(
        "user_id", "favourite_device", "devices"
    )
    return (
        _summarize_activity(views)
        .join(favourite_channels, "user_id", "left")
        .join(favourite_devices, "user_id", "left")
        .select(
            "user_id",
            "views",
            "first_view",
            "last_view",
            "active_days",
            "longest_streak",
            coalesce("channels", lit(0)).alias("channels"),
            "watch_minutes",
            "mean_engagement",
            "favourite_channel",
            "favourite_device",
        )
    )


def _summarize_activity(views: DataFrame) -> DataFrame:
    daily_activity = views.groupBy("user_id", to_date("timestamp").alias("date")).agg(
        view_count(),
        watch_minutes(),
        F.min("timestamp").alias("first_view"),
        F.max("timestamp").alias("last_view"),
        F.sum("engagement_score").alias("engagement"),
        count("engagement_score").alias("scored_views"),
    )
    user_window = Window.partitionBy("user_id").orderBy("date")
    is_consecutive_day = datediff("date", lag("date").over(user_window)).eqNullSafe(1)
    streak_length = datediff("date", F.max("streak_start").over(user_window)) + 1
    return (
        daily_activity.withColumn(
            "streak_start", when(~is_consecutive_day, col("date"))
        )
        .withColumn("streak", coalesce(streak_length, lit(0)))
        .groupBy("user_id")
        .agg(
            *sum_measures("views", "watch_minutes"),
            F.min("first_view").alias("first_view"),
            F.max("last_view").alias("last_view"),
            count("date").cast("int").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            try_divide(F.sum("engagement"), F.sum("scored_views")).alias(
                "mean_engagement"
            ),
        )
    )


def _get_most_frequent_value(views: DataFrame, column: str) -> DataFrame:
    """Return the mode (smallest value on ties) and distinct count of ``column`` per user."""
    counts = filter_not_null(views, column).groupBy("user_id", column).count()
    most_frequent = min_by(column, struct(-col("count"), column))
    return counts.groupBy("user_id").agg(most_frequent, count("*"))


def viewer_value_tiers(views: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Score every viewer from 1 to ``num_tiers`` on recency, frequency and ad revenue (RFM).

    Each score is an exact quantile bucket based on the number of users with a strictly lower
    value, so ties get the same score. Only the tier thresholds are collected; user rows are
    never sorted.
    """
    revenue = coalesce(F.sum(in_cents("ad_revenue")), lit(0)).cast("decimal(38,2)")
    user_metrics = materialize(
        filter_not_null(views, "user_id", "timestamp")
        .groupBy("user_id")
        .agg(to_date(F.max("timestamp")), view_count(), revenue)
        .toDF("user_id", "last_date", "views", "ad_revenue")
    )
    measures = {
        "recency_score": unix_date("last_date"),
        "frequency_score": col("views"),
        "revenue_score": col("ad_revenue"),
    }
    measure_values = user_metrics.select(
        *(value.alias(name) for name, value in measures.items())
    )
    histogram = measure_values.unpivot([], list(measures), "measure", "value").groupBy(
        "measure", "value"
    )
    sliced_histogram = with_range_slices(histogram.count(), ["measure", "value"])
    cumulative_counts = with_running_totals(
        sliced_histogram, ["measure"], ["value"], col("slice"), up_to=col("count")
    )
    tier = expr(f"1 + {num_tiers} * (up_to - count) div {max(user_metrics.count(), 1)}")
    tier_thresholds = (
        cumulative_counts.groupBy("measure", tier).agg(F.min("value")).collect()
    )

    scores = dict.fromkeys(measures, lit(1))
    for name, score, threshold in sorted(tier_thresholds):
        scores[name] = when(measures[name] >= threshold, score).otherwise(scores[name])
    return user_metrics.withColumns(scores)


def run_active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report active and new viewers per day."""
    return active_viewers(read_view_log(spark, data_dir))


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each weekly cohort of new viewers."""
    return weekly_retention(read_view_log(spark, data_dir))


def run_viewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewing behaviour with one row per viewer."""
    return viewer_summary(read_view_log(spark, data_dir))


def run_viewer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recency, frequency and revenue scores for targeting."""
    return viewer_value_tiers(read_view_log(spark, data_dir))
