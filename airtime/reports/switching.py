"""Reports on how viewers switch between channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from airtime.entities.views import filter_not_null, get_playback_intervals
from airtime.functions.clock import MINUTE
from airtime.operators.graph import page_rank
from airtime.operators.keyed import with_share
from airtime.operators.ordered import time_slices, with_previous
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize

SWITCH_MINUTES = 30


def _get_view_intervals(views: DataFrame) -> DataFrame:
    intervals = get_playback_intervals(filter_not_null(views, "user_id", "channel_id"))
    return intervals.select("user_id", "start", "channel_id", "end")


def switches(views: DataFrame, max_gap_minutes: int = SWITCH_MINUTES) -> DataFrame:
    """Return one row per channel switch.

    A switch is a view on a different channel from the user's previous view, starting no later
    than ``max_gap_minutes`` after that view ends.
    """
    intervals = _get_view_intervals(views)
    slice_expr = time_slices(intervals, "user_id", "start")
    return (
        with_previous(
            intervals.distinct(),
            ["user_id"],
            ["start", "channel_id", "end"],
            slice_expr,
        )
        .filter(col("channel_id") != col("previous.channel_id"))
        .filter(col("start") <= col("previous.end") + max_gap_minutes * MINUTE)
        .select("user_id", "previous.channel_id", "channel_id")
        .toDF("user_id", "from_channel", "to_channel")
    )


def channel_switching(views: DataFrame) -> DataFrame:
    """Count switches and viewers per channel pair, with its share of the source's switches."""
    transitions = (
        switches(views)
        .groupBy("from_channel", "to_channel")
        .agg(count("*").alias("switches"), count_distinct("user_id").alias("viewers"))
    )
    return with_share(materialize(transitions), ["from_channel"], "switches", "share")


def channel_influence_rank(views: DataFrame) -> DataFrame:
    """Compute each channel's PageRank in the switch graph and its inbound switch count."""
    transitions = switches(views).groupBy("from_channel", "to_channel").count()
    edges = materialize(transitions.toDF("source", "target", "weight"))
    channels = (
        _get_view_intervals(views).select(col("channel_id").alias("node")).distinct()
    )
    inbound_switches = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("switches_in")
    )
    return (
        page_rank(channels, edges)
        .join(inbound_switches, "node", "left")
        .fillna(0, "switches_in")
        .select(col("node").alias("channel_id"), "switches_in", "score")
    )


def run_channel_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report switches by source and destination channel."""
    return channel_switching(read_view_log(spark, data_dir))


def run_channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's PageRank based on viewer switches."""
    return channel_influence_rank(read_view_log(spark, data_dir))
