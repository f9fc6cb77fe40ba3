"""Per-key event throttling that enforces a minimum gap between retained events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, stack, struct, when

from airtime.operators.ordered import time_slices, with_running_totals
from airtime.workspace import Scratch


def throttle(
    events: DataFrame, keys: Sequence[str], gap: int, scratch: Scratch
) -> DataFrame:
    """Keep each key's first event, then each event at least ``gap`` after the last one kept.

    ``events`` holds distinct rows of the non-null keys and ``at``, in microseconds. Each decision
    depends on the previous one, so a window function cannot express it. An event that follows at
    least ``gap`` of inactivity is always kept. From those events, successor links are followed by
    pointer doubling, so no key is ever collected into one task. The result lives in ``scratch``.
    """
    join_keys = [*keys, "index"]

    def get_successors(links: DataFrame) -> DataFrame:
        return links.select(
            *keys, col("successor").alias("index"), lit(True).alias("reached")
        )

    indexed = scratch.store(_index_with_successors(events, list(keys), gap))
    # Most events in a burst are never a successor, so drop them to shrink the joins below.
    links = indexed.join(get_successors(indexed).distinct(), join_keys, "left").filter(
        "kept or reached"
    )
    links, previous_count = scratch.store(links.drop("reached")), 0
    while (kept_count := links.filter("kept").count()) > previous_count:
        next_links = links.select(*keys, col("index").alias("via"), "successor")
        doubled_links = (
            links.join(get_successors(links.filter("kept")), join_keys, "left")
            .withColumnRenamed("successor", "via")
            .join(next_links, [*keys, "via"], "left")
            .withColumn("kept", col("kept") | isnotnull("reached"))
        )
        links, previous_count = (
            scratch.store(doubled_links.select(*links.columns)),
            kept_count,
        )
    return links.filter("kept").select(*keys, "at")


def _index_with_successors(events: DataFrame, keys: list[str], gap: int) -> DataFrame:
    """Compute each event's ``index``, its ``successor`` index and whether it is always ``kept``."""
    at, marker_time = col("at"), col("mark")
    marker_expr = stack(lit(3), at - gap, lit(0), at, lit(1), at + gap - 1, lit(0))
    markers = events.select(*keys, at, marker_expr.alias("mark", "is_instant"))
    markers = markers.withColumn("key", struct(*keys))
    time_slice = time_slices(markers, "key", "mark")
    running_counts = with_running_totals(
        markers, keys, [marker_time], time_slice, seen=col("is_instant")
    )
    index = F.max(when(marker_time == at, col("seen")))
    return running_counts.groupBy(*keys, "at").agg(
        index.alias("index"),
        (F.max("seen") + 1).alias("successor"),
        (F.min("seen") + 1 == index).alias("kept"),
    )
