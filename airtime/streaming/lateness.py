"""Route late-arriving views to a side output.

A Spark watermark would drop them silently, and its result would depend on micro-batch boundaries.
Instead, stream progress is tracked by record arrival time and stored in a small table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, greatest, lit, struct, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtime.entities.views import filter_not_null, get_valid_views
from airtime.functions.clock import HOUR, SECOND, period_start, to_micros
from airtime.operators.changes import compact_partitions
from airtime.operators.skew import lookup_join
from airtime.sources.dataset import read_raw_stream
from airtime.sources.versioned import Step, VersionedTable
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches

_INTERVAL_MICROS = 10 * SECOND
_LATENESS_SCHEMA = "stream_time timestamp_ntz, seconds_behind bigint"
_PROGRESS_SCHEMA = (
    "date date, interval timestamp_ntz, latest timestamp_ntz, stream_time timestamp_ntz, "
    "moved boolean"
)


def start_late_records(
    records: DataFrame, output: str, settings: StreamSettings, late_hours: int = 4
) -> StreamingQuery:
    """Write views to ``<output>/late`` or ``<output>/on_time``, partitioned by arrival date.

    A view is late if it is more than ``late_hours`` behind its ``stream_time``: the maximum event
    time in earlier ten-second arrival intervals. In-order batches only append. An out-of-order
    batch can advance the stream time of stored views, whose partitions are then reclassified.
    """
    views = (
        filter_not_null(
            get_valid_views(records, keep=["sequence_number", "arrived_at"]),
            "timestamp",
        )
        .withColumn("interval", period_start("arrived_at", _INTERVAL_MICROS))
        .withColumn("date", to_date("arrived_at"))
    )

    def create_table(name: str, schema: StructType | str) -> VersionedTable:
        return VersionedTable.create(
            records.sparkSession, f"{output}/{name}", schema, "date"
        )

    progress = create_table("progress", _PROGRESS_SCHEMA)
    on_time = create_table("on_time", views.schema)
    late = create_table(
        "late", StructType([*views.schema, *StructType.fromDDL(_LATENESS_SCHEMA)])
    )

    def process_batch(batch: DataFrame, step: Step) -> None:
        # Stream time never decreases, so a late view stays late. Each table is committed before
        # the tables it is derived from, so a replay can resume from any point of failure.
        def route_views(stream_times: DataFrame) -> None:
            dates = progress.dates_of(stream_times.filter("moved"))
            candidates = on_time.read(dates).unionByName(batch)
            all_views = candidates.unionByName(late.read(dates).select(*batch.columns))
            late.replace(
                _flag_late_views(all_views, stream_times, late_hours).filter("is_late"),
                dates,
                step,
            )
            on_time.replace(
                _flag_late_views(candidates, stream_times, late_hours).filter(
                    "not is_late"
                ),
                dates,
                step,
            )

        min_date = min(progress.dates_of(batch))
        new_progress = _advance_stream_time(progress.read(), batch).filter(
            col("date") >= min_date
        )
        affected_dates = [day for day in progress.dates() if day >= min_date]
        progress.replace(new_progress, affected_dates, step, before_commit=route_views)
        compact_partitions(late)
        compact_partitions(on_time)

    return start_batches(views, process_batch, settings)


def _advance_stream_time(progress: DataFrame, views: DataFrame) -> DataFrame:
    """Merge ``views`` into ``progress``; ``moved`` flags known intervals whose stream time changed.

    The running maximum is computed within each date (at most 8,640 intervals) and across dates.
    """
    previous_stream_time = struct("stream_time").alias("before")
    intervals = (
        progress.select("date", "interval", "latest", previous_stream_time)
        .unionByName(
            views.withColumn("latest", col("timestamp")), allowMissingColumns=True
        )
        .groupBy("date", "interval")
        .agg(F.max("latest").alias("latest"), F.max("before").alias("before"))
    )
    preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_days_max = intervals.groupBy("date").agg(
        F.max(F.max("latest")).over(preceding_rows.orderBy("date")).alias("at_midnight")
    )
    intraday_max = F.max("latest").over(
        preceding_rows.partitionBy("date").orderBy("interval")
    )
    return (
        intervals.join(prior_days_max, "date")
        .withColumn("stream_time", greatest("at_midnight", intraday_max))
        .withColumn("moved", col("before") != struct("stream_time"))
    )


def _flag_late_views(
    views: DataFrame, stream_times: DataFrame, late_hours: int
) -> DataFrame:
    lag_micros = coalesce(to_micros("stream_time") - to_micros("timestamp"), lit(0))
    return lookup_join(
        views, stream_times.select("interval", "stream_time"), "interval"
    ).withColumns(
        {
            "is_late": lag_micros > late_hours * HOUR,
            "seconds_behind": floor(lag_micros / SECOND),
        }
    )


def run_stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return the late views from the side output."""
    records = read_raw_stream(spark, data_dir, "viewership_records")
    late = VersionedTable(
        spark, f"{run_to_completion(spark, start_late_records, records)}/late"
    ).read()
    return late.select(
        "sequence_number", "arrived_at", "timestamp", "stream_time", "seconds_behind"
    )
