"""Per-user show recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from airtime.entities.views import filter_not_null, is_before
from airtime.operators.keyed import top_per_key
from airtime.operators.ordered import with_range_slices, with_running_totals
from airtime.operators.skew import lookup_join
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize

# Key of the popularity chart of all shows. Channel chart keys are prefixed, so none can collide.
_OVERALL_CHART = "overall"


def recommend_shows(
    history: DataFrame, top_n: int = 10, prior_shows: float = 15.0
) -> DataFrame:
    """Recommend the ``top_n`` unwatched shows each user is most likely to watch next.

    The model assumes a user picks a channel according to their history, then one of its shows by
    popularity. Their history is smoothed with a global prior weighted as ``prior_shows`` shows.
    Within a channel, scores follow its popularity chart, so scanning each chart to a depth of
    ``top_n`` plus the user's watched count gives the exact top shows without scoring the full
    catalogue for every user.
    """
    history = filter_not_null(history, "user_id", "show_name")
    watched = materialize(history.select("user_id", "show_name").distinct())
    shows = materialize(_compute_show_popularity(history, watched))
    entries = _rank_chart_entries(shows)
    charts = entries.groupBy("chart").agg(
        F.min("slot").alias("top"),
        F.max("slot").alias("bottom"),
        F.sum("viewers").alias("chart_viewers"),
    )
    total_viewers = shows.agg(F.sum("viewers")).first()[0] or 1

    # Shows on channels the user has not watched come from the overall chart and use only the prior.
    watched_count = when(col("chart") != _OVERALL_CHART, col("count")).otherwise(0)
    weight = watched_count / col("chart_viewers") + prior_shows / total_viewers
    last_slot = least("bottom", col("top") + col("count") + top_n - 1)
    user_charts = _expand_to_overall_chart(
        lookup_join(watched, shows.drop("viewers"), "show_name")
    )
    slots = lookup_join(
        user_charts.groupBy("user_id", "chart").count(), charts, "chart"
    ).select(
        "user_id",
        weight.alias("weight"),
        explode(sequence("top", last_slot)).alias("slot"),
    )
    candidates = (
        lookup_join(slots, entries.drop("chart"), "slot")
        .select("user_id", "show_name", (col("weight") * col("viewers")).alias("score"))
        .groupBy("user_id", "show_name")
        .agg(F.max("score").alias("score"))
        .join(watched, ["user_id", "show_name"], "left_anti")
    )
    top_shows = top_per_key(
        candidates, ["user_id"], [desc("score"), "show_name"], top_n
    )
    return top_shows.select("user_id", "position", "show_name", "score")


def _compute_show_popularity(history: DataFrame, watched: DataFrame) -> DataFrame:
    """Count each show's viewers and assign it to the chart of its most watched channel."""
    top_channel = max_by("channel_id", struct("count", "channel_id"))
    charts = (
        history.groupBy("show_name", "channel_id")
        .count()
        .groupBy("show_name")
        .agg(concat_ws(" ", lit("channel"), top_channel).alias("chart"))
    )
    return (
        watched.groupBy("show_name")
        .agg(count("*").alias("viewers"))
        .join(charts, "show_name")
    )


def _expand_to_overall_chart(df: DataFrame) -> DataFrame:
    return df.withColumn("chart", explode(array("chart", lit(_OVERALL_CHART))))


def _rank_chart_entries(shows: DataFrame) -> DataFrame:
    """Assign each entry a global row number, ``slot``, ordered by chart then viewers descending."""
    order_by = ["chart", desc("viewers"), "show_name"]
    entries = with_range_slices(_expand_to_overall_chart(shows), order_by)
    return materialize(
        with_running_totals(entries, [], order_by, col("slice"), slot=lit(1)).drop(
            "slice"
        )
    )


def run_recommend_shows(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 31)
) -> DataFrame:
    """Recommend ten unwatched shows per viewer, based on views before ``cutoff``."""
    return recommend_shows(read_view_log(spark, data_dir).filter(is_before(cutoff)))
