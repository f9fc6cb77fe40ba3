"""Approximate reports that use sketches to scan the view log once in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    least,
    lit,
    nanvl,
    percentile_approx,
    spark_partition_id,
    to_date,
    to_json,
    when,
    xxhash64,
)

from airtime.entities.views import filter_not_null, sum_measures, view_count
from airtime.functions.clock import week_start
from airtime.sources.dataset import read_view_log
from airtime.sources.versioned import VersionedTable
from airtime.workspace import scratch_folder

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("duration_minutes", "completion_percentage", "ad_revenue")

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000
# A frequent-items sketch of this size has a count error of at most 0.03% of all views.
_TRACKED_SHOWS = 10_000
_MERGE_TASKS = 256


def daily_reach_summaries(views: DataFrame) -> DataFrame:
    """Compute the view count and a mergeable HLL sketch of viewers per channel and day."""
    # Hash the IDs first because the sketch ignores empty strings.
    viewer_sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)
    return (
        filter_not_null(views, "channel_id", "timestamp", "user_id")
        .groupBy("channel_id", to_date("timestamp").alias("date"))
        .agg(view_count(), viewer_sketch.alias("viewers"))
    )


def reach_rollup(summaries: DataFrame) -> DataFrame:
    """Cube views and approximate distinct viewers by channel and week. Null keys mark totals."""
    merged_sketch = hll_union_agg("viewers")
    weekly = summaries.groupBy(
        "channel_id", week_start("date").alias("week_start")
    ).agg(*sum_measures("views"), merged_sketch.alias("viewers"))
    return weekly.cube("channel_id", "week_start").agg(
        *sum_measures("views"),
        hll_sketch_estimate(merged_sketch).alias("approx_viewers"),
    )


def watch_quantiles(views: DataFrame) -> DataFrame:
    """Estimate quantiles of watch time, completion and ad revenue per view, by genre."""
    value = col("value")
    # NaN sorts above all numbers, but the sketch cannot order it, so replace it with infinity.
    sortable_value = nanvl(value, lit(math.inf))
    stats = (
        views.unpivot("genre", list(QUANTILE_MEASURES), "measure", "value")
        .filter(value.isNotNull())
        .groupBy("genre", "measure")
        .agg(
            count("*").alias("observations"),
            count_if(~isnan(value)).alias("numbers"),
            F.max(when(~isnan(value), value)).alias("largest"),
            percentile_approx(
                sortable_value, list(QUANTILES.values()), _RANK_ACCURACY
            ).alias("found"),
        )
    )
    estimates = [
        when(quantile * col("observations") > col("numbers"), math.nan)
        .otherwise(least(col("found")[index], "largest"))
        .alias(name)
        for index, (name, quantile) in enumerate(QUANTILES.items())
    ]
    return stats.select("genre", "measure", "observations", *estimates)


def heavy_shows(views: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find heavy hitters: shows whose estimated share of all views is at least ``min_share``.

    To avoid grouping by show, each task builds a frequent-items sketch, and the sketches are
    merged in two stages.
    """
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_TRACKED_SHOWS})").alias(
        "sketch"
    )
    global_summary = (
        filter_not_null(views, "channel_id", "show_name")
        .select(
            (spark_partition_id() % _MERGE_TASKS).alias("merge_task"),
            to_json(array("channel_id", "show_name")).alias("show"),
        )
        .groupBy("merge_task")
        .agg(
            view_count(),
            expr(f"approx_top_k_accumulate(show, {_TRACKED_SHOWS})").alias("sketch"),
        )
        # Without a grouping key, a task with no input emits an empty sketch, which fails the merge.
        .groupBy(lit("all"))
        .agg(F.sum("views").alias("total_views"), merged_sketch)
    )
    # At most 1 / min_share shows can meet the threshold; double that to allow for sketch error.
    top_shows = expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    show_key = from_json("item", "array<string>")
    return (
        global_summary.select("total_views", inline(top_shows))
        .filter(col("count") >= min_share * col("total_views"))
        .select(show_key[0], show_key[1], "count", "total_views")
        .toDF("channel_id", "show_name", "approx_views", "total_views")
    )


def run_approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily summaries, then estimate weekly and overall reach from the stored table."""
    summaries = daily_reach_summaries(read_view_log(spark, data_dir))
    table = VersionedTable.create(
        spark, scratch_folder(spark, "reach"), summaries.schema, "date"
    )
    table.replace(summaries)
    return reach_rollup(table.read())


def run_approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles of watch time, completion and revenue per genre."""
    return watch_quantiles(read_view_log(spark, data_dir))


def run_approx_heavy_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shows with a large estimated share of all views."""
    return heavy_shows(read_view_log(spark, data_dir))
