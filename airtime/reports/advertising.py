"""Ad delivery reports: reach, frequency, yield by ad load, and campaign reach planning."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    try_divide,
    when,
)

from airtime.entities.views import filter_not_null, in_range, view_count
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize

Show = tuple[str, str]

_SHOW_KEY = ["channel_id", "show_name"]
_BITS_IN_MASK = 63


def ad_reach_frequency(views: DataFrame, max_frequency: int = 20) -> DataFrame:
    """Count viewers by channel and ad frequency, bucketing higher values into ``max_frequency``."""
    exposures = (
        filter_not_null(views, "channel_id", "user_id")
        .filter(col("ads_watched") > 0)
        .groupBy("channel_id", "user_id")
        .agg(F.sum("ads_watched").alias("ads"))
    )
    frequency = least("ads", lit(max_frequency)).cast("int")
    frequency_desc_window = Window.partitionBy("channel_id").orderBy(desc("frequency"))
    return (
        exposures.groupBy("channel_id", frequency.alias("frequency"))
        .agg(count("*").alias("viewers"), F.sum("ads").alias("impressions"))
        .withColumn("viewers_at_least", F.sum("viewers").over(frequency_desc_window))
    )


def ad_load_yield(views: DataFrame) -> DataFrame:
    """Compute revenue and completion vs. ad-free views by genre, subscription type and ad load."""
    ads = col("ads_watched")
    completion = col("mean_completion")
    ad_free_completion = F.max(when(ads == 0, completion)).over(
        Window.partitionBy("genre", "subscription_type")
    )
    return (
        views.filter(in_range("ads_watched"))
        .groupBy("genre", "subscription_type", ads)
        .agg(
            view_count(),
            avg("ad_revenue").alias("revenue_per_view"),
            try_divide(avg("ad_revenue"), ads).alias("revenue_per_ad"),
            avg("completion_percentage").alias("mean_completion"),
        )
        .withColumn("completion_ratio", try_divide(completion, ad_free_completion))
    )


def plan_max_reach(
    views: DataFrame, steps: int = 10, shortlist: int = _BITS_IN_MASK
) -> DataFrame:
    """Greedily select the shows that add the most incremental reach to a campaign.

    Only candidate shows and their marginal gains are collected to the driver; viewer-level data
    stays distributed.
    """
    show_viewers = materialize(
        filter_not_null(views, *_SHOW_KEY, "user_id")
        .filter(col("ads_watched") > 0)
        .select(*_SHOW_KEY, "user_id")
        .distinct()
    )
    plan: list[Show] = []
    unreached = show_viewers
    while len(plan) < steps and (
        picks := _select_greedy_picks(unreached, steps - len(plan), shortlist)
    ):
        plan += picks
        unreached = show_viewers.join(
            _filter_to_shows(show_viewers, plan), "user_id", "left_anti"
        )

    first_step = F.min("index").over(Window.partitionBy("user_id"))
    return (
        _filter_to_shows(show_viewers, plan)
        .withColumn("is_new", col("index") == first_step)
        .groupBy((col("index") + 1).alias("step"), *_SHOW_KEY)
        .agg(count("*").alias("audience"), count_if("is_new").alias("new_viewers"))
        .withColumn("total_reach", F.sum("new_viewers").over(Window.orderBy("step")))
    )


def _filter_to_shows(show_viewers: DataFrame, shows: list[Show]) -> DataFrame:
    """Filter to ``shows`` with a broadcast join, adding each show's list position as ``index``."""
    schema = pa.schema(
        {"channel_id": pa.string(), "show_name": pa.string(), "index": pa.int32()}
    )
    rows = [dict(zip(schema.names, (*show, index))) for index, show in enumerate(shows)]
    show_lookup = show_viewers.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, schema)
    )
    return show_viewers.join(broadcast(show_lookup), _SHOW_KEY)


def _select_greedy_picks(
    unreached: DataFrame, max_picks: int, shortlist: int
) -> list[Show]:
    """Return up to ``max_picks`` exact greedy picks from a single shortlist of candidate shows.

    Each viewer is encoded as a bitmask of the candidates they watched, and marginal gains are
    computed from the viewer count per mask. Marginal gains never increase, so a pick is exact as
    long as its gain exceeds the initial gain of the best show outside the shortlist.
    """
    shortlist = min(shortlist, _BITS_IN_MASK)
    top_shows = (
        unreached.groupBy(*_SHOW_KEY)
        .count()
        .orderBy(desc("count"), *_SHOW_KEY)
        .take(shortlist + 1)
    )
    shows = [(row.channel_id, row.show_name) for row in top_shows[:shortlist]]
    max_excluded_gain = max((row["count"] for row in top_shows[shortlist:]), default=0)
    if not shows:
        return []
    mask_counts = materialize(
        _filter_to_shows(unreached, shows)
        .groupBy("user_id")
        .agg(expr("bit_or(shiftleft(1L, index))").alias("mask"))
        .groupBy("mask")
        .count()
    )
    gain_exprs = [
        f"coalesce(sum(count * getbit(mask, {bit})), 0)" for bit in range(len(shows))
    ]
    selected_bits = [0]
    while len(selected_bits) < max_picks:
        selected_mask = sum(1 << bit for bit in selected_bits)
        gains = (
            mask_counts.filter(col("mask").bitwiseAND(selected_mask) == 0)
            .selectExpr(*gain_exprs)
            .first()
        )
        best_bit = min(range(len(shows)), key=lambda bit: (-gains[bit], shows[bit]))
        if gains[best_bit] <= max_excluded_gain:
            break
        selected_bits.append(best_bit)
    return [shows[bit] for bit in selected_bits]


def run_ad_reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ad reach and frequency per channel."""
    return ad_reach_frequency(read_view_log(spark, data_dir))


def run_ad_load_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and completion by ad load."""
    return ad_load_yield(read_view_log(spark, data_dir))


def run_plan_max_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to ten shows to maximize campaign reach."""
    return plan_max_reach(read_view_log(spark, data_dir))
