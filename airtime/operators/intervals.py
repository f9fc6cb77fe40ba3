"""Operators on time spans, given as ``start`` (inclusive) and ``end`` (exclusive) in microseconds.

Non-skewed keys are sorted in a single shuffle. Skewed keys are first pre-aggregated into short time
buckets, so a task's input is bounded by the time range rather than the row count. Keys must not be
null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    when,
)

from airtime.functions.clock import DAY, HOUR, floor_to
from airtime.operators.skew import is_skewed_key


def split_spans(spans: DataFrame, length: int) -> DataFrame:
    """Split each span into one row per clock-aligned ``period`` of ``length`` that it overlaps."""
    periods = sequence(floor_to(col("start"), length), col("end") - 1, lit(length))
    return spans.withColumn("period", explode(periods)).withColumns(
        {
            "start": greatest("start", "period"),
            "end": least("end", col("period") + length),
        }
    )


def compute_concurrency(
    spans: DataFrame, key: str, distinct: bool = False
) -> DataFrame:
    """Count concurrent spans per key with a sweep line.

    ``open`` is the count from time ``at``, and ``lasts`` is how long it holds. Spans are split at
    midnight, or hourly for skewed keys, so each period is swept independently. With ``distinct``,
    exact duplicate rows count once.
    """
    is_skewed = is_skewed_key(spans, key)
    spans = spans.distinct() if distinct else spans
    skewed_events = (
        _to_boundary_events(spans.filter(is_skewed), key, HOUR)
        .groupBy(key, "period_end", "at")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy(key, "period_end").orderBy("at")
    return skewed_events.unionByName(
        _to_boundary_events(spans.filter(~is_skewed), key, DAY)
    ).select(
        key,
        "at",
        F.sum("change").over(window).alias("open"),
        (coalesce(lead("at").over(window), "period_end") - col("at")).alias("lasts"),
    )


def _to_boundary_events(spans: DataFrame, key: str, length: int) -> DataFrame:
    events = stack(lit(2), col("start"), lit(1), col("end"), lit(-1))
    return (
        split_spans(spans, length)
        .select(
            key,
            (col("period") + length).alias("period_end"),
            events.alias("at", "change"),
        )
        .filter(col("at") < col("period_end"))
    )


def stitch(spans: DataFrame, key: str, gap: int, measures: Sequence[str]) -> DataFrame:
    """Extend each span to its session's bounds, then sum ``measures`` grouped by all other columns.

    A key's session ends after at least ``gap`` of inactivity. Spans that start in the same period
    of that length always share a session, so skewed keys can be pre-aggregated by period.
    """
    group_cols = spans.drop("start", "end", *measures).columns
    totals = [F.sum(name).alias(name) for name in measures]
    bounds = [F.min("start").alias("start"), F.max("end").alias("end")]
    period = floor_to(col("start"), gap).alias("period")

    is_skewed = is_skewed_key(spans, key)
    period_totals = spans.filter(is_skewed).groupBy(*group_cols, period).agg(*totals)
    sessions = _merge_into_runs(
        spans.filter(is_skewed).groupBy(key, period).agg(*bounds), key, gap
    )
    sessionized = (
        period_totals.join(sessions, [key, "period"]),
        _merge_into_runs(spans.filter(~is_skewed), key, gap),
    )
    skewed, unskewed = (
        df.groupBy(*group_cols, "start", "end").agg(*totals) for df in sessionized
    )
    return skewed.unionByName(unskewed)


def _merge_into_runs(spans: DataFrame, key: str, gap: int) -> DataFrame:
    window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start") >= max_previous_end + gap, lit(True))
    return (
        spans.withColumn("opening", when(is_session_start, col("start")))
        .withColumn("start", F.max("opening").over(window))
        .withColumn("end", F.max("end").over(Window.partitionBy(key, "start")))
        .drop("opening")
    )
