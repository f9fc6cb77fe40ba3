"""Reports on viewer engagement, completion and the factors that affect them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from airtime.entities.views import filter_not_null, in_range, view_count
from airtime.operators.ordered import with_running_totals
from airtime.operators.regression import fit_least_squares
from airtime.schemas import COMPLETED_PERCENTAGE
from airtime.sources.dataset import read_view_log


def engagement_completion(
    views: DataFrame,
    group_cols: Sequence[str] = ("genre", "is_live"),
    threshold: float = COMPLETED_PERCENTAGE,
) -> DataFrame:
    """Compute mean engagement, completion and stalls, and the completion rate at ``threshold``."""
    completed_count = count_if(col("completion_percentage") >= threshold)
    return views.groupBy(*group_cols).agg(
        view_count(),
        avg("engagement_score").alias("mean_engagement"),
        avg("completion_percentage").alias("mean_completion"),
        avg("buffer_count").alias("mean_buffers"),
        (completed_count / count("*")).alias("completed_share"),
    )


def buffering_impact(views: DataFrame) -> DataFrame:
    """Compute the stall rate and the change in completion per stall, by device and platform.

    The exact median uses a cumulative count over distinct completion values, sliced by percentage
    point, because Spark's ``median`` would hold all of a group's values in one task's memory.
    """
    valid_views = views.filter(
        in_range("buffer_count") & in_range("completion_percentage")
    ).select(
        struct("device", "platform").alias("setup"),
        col("buffer_count").alias("stalls"),
        col("completion_percentage").alias("completion"),
    )
    covariance = covar_pop("stalls", "completion")
    stall_stddev = _stddev_or_null("stalls")
    completion_stddev = _stddev_or_null("completion")
    group_stats = valid_views.groupBy("setup").agg(
        view_count(),
        avg((col("stalls") > 0).cast("int")).alias("stalled_share"),
        (covariance / stall_stddev**2).alias("completion_per_stall"),
        try_divide(covariance, stall_stddev * completion_stddev).alias("correlation"),
    )
    histogram = valid_views.groupBy("setup", "completion").count()
    cumulative_counts = with_running_totals(
        histogram, ["setup"], ["completion"], floor("completion"), up_to=col("count")
    )
    median_position = col("views") / 2
    median_rows = cumulative_counts.join(group_stats, "setup").filter(
        median_position.between(col("up_to") - col("count"), col("up_to"))
    )
    return (
        median_rows.groupBy(*group_stats.columns)
        .agg(avg("completion").alias("median_completion"))
        .select(
            "setup.*",
            "views",
            "stalled_share",
            "median_completion",
            "completion_per_stall",
            "correlation",
        )
    )


def _stddev_or_null(measure: str) -> Column:
    """Return the population stddev, or null for a constant column (rounding may hide a zero)."""
    return when(F.min(measure) < F.max(measure), stddev_pop(measure))


def engagement_drivers(views: DataFrame, min_views: int = 100) -> DataFrame:
    """Fit a per-genre linear regression of engagement on duration, ads, stalls and live viewing."""
    valid_views = filter_not_null(views, "genre", "is_live")
    for measure in (
        "engagement_score",
        "duration_minutes",
        "ads_watched",
        "buffer_count",
    ):
        valid_views = valid_views.filter(in_range(measure))
    features = {
        "per_minute": col("duration_minutes"),
        "per_ad": col("ads_watched"),
        "per_stall": col("buffer_count"),
        "if_live": col("is_live"),
    }
    fits = fit_least_squares(valid_views, ["genre"], col("engagement_score"), features)
    return fits.withColumnRenamed("rows", "views").filter(col("views") >= min_views)


def run_engagement_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement and completion by genre for live and on-demand views."""
    return engagement_completion(read_view_log(spark, data_dir))


def run_buffering_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of buffering on completion by device and platform."""
    return buffering_impact(read_view_log(spark, data_dir))


def run_engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement regression coefficients per genre."""
    return engagement_drivers(read_view_log(spark, data_dir))
