"""Revenue metrics updated incrementally from incoming files and streaming views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    struct,
    to_date,
    try_divide,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airtime.entities.profiles import UNKNOWN, with_segment
from airtime.entities.revenue import (
    CHANNEL_DAY_KEY,
    DELIVERY_ORDER,
    get_rejected_lines,
    usable_lines,
)
from airtime.entities.views import (
    filter_not_null,
    get_valid_views,
    sum_measures,
    view_count,
)
from airtime.operators.upsert import accumulate, upsert
from airtime.plans.revenue_merge import merge_deliveries, open_revenue_table
from airtime.schemas import REVENUE_SCHEMA
from airtime.sources.dataset import raw_endpoint, read_raw_stream, read_raw_table
from airtime.sources.deliveries import DeliverySource, ResentDeliveries
from airtime.sources.endpoints import Endpoint
from airtime.sources.sinks import FolderSink
from airtime.sources.versioned import Step, VersionedTable
from airtime.streaming.runner import StreamSettings, run_to_completion, start_batches
from airtime.workspace import cached, scratch_folder

_SEGMENT_REVENUE_SCHEMA = (
    "date date, language string, age_group string, views bigint, ads_watched bigint, "
    "ad_revenue double"
)


def start_revenue_merge(
    spark: SparkSession,
    source: DeliverySource,
    target_path: str,
    rejects_path: str,
    settings: StreamSettings,
    table_name: str | None = None,
) -> StreamingQuery:
    """Merge each revenue file into the table at ``target_path`` when it lands.

    The table tracks the source line of each value, so files may be processed in any order. If
    ``table_name`` is given, that catalog table is synced after every batch.
    """
    table = open_revenue_table(spark, target_path)
    if table_name:
        table.register(table_name)

    def merge_batch(batch: DataFrame, step: Step) -> None:
        lines = source.lines(batch)
        previous_version = table.version
        FolderSink(rejects_path)(get_rejected_lines(lines), step)
        merge_deliveries(table, lines, step)
        if table_name:
            table.register(table_name, registered=previous_version)

    return start_batches(source.read_stream(spark), merge_batch, settings)


def start_revenue_pacing(
    records: DataFrame, deliveries: DataFrame, output: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain booked revenue per ad in ``<output>/pacing`` for channel-days in both streams.

    The streams are unioned and then aggregated. Unlike a stream-stream join, this keeps one state
    row per channel-day, needs no watermark, and allows revenue to be restated.
    """
    views = filter_not_null(get_valid_views(records), "channel_id", "timestamp").select(
        "channel_id", to_date("timestamp").alias("date"), "ads_watched"
    )
    lines = usable_lines(deliveries).select(
        *CHANNEL_DAY_KEY, struct(*DELIVERY_ORDER, "ad_revenue").alias("line")
    )
    matched = (
        views.unionByName(lines, allowMissingColumns=True)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(
            count_if(isnull("line")).alias("views"),
            *sum_measures("ads_watched"),
            F.max("line")["ad_revenue"].alias("booked_revenue"),
            count("line").alias("lines"),
        )
        .filter((col("views") > 0) & (col("lines") > 0))
        .withColumn("booked_per_ad", try_divide("booked_revenue", "ads_watched"))
    )
    pacing = VersionedTable.create(
        records.sparkSession, f"{output}/pacing", matched.schema, "date"
    )

    def upsert_batch(batch: DataFrame, step: Step) -> None:
        upsert(pacing, batch, CHANNEL_DAY_KEY, order_by=["views", "lines"], step=step)

    return start_batches(matched, upsert_batch, settings, "update")


def start_segment_revenue(
    records: DataFrame,
    demographics: Endpoint,
    channels: Endpoint,
    output: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Maintain daily ad revenue by channel language and age group in ``<output>/segments``.

    Each batch is pre-aggregated before each lookup join to avoid skew from hot users or channels,
    and its sums are added to the stored totals. The lookup tables are reloaded for every batch.
    """
    spark = records.sparkSession
    schema = StructType.fromDDL(_SEGMENT_REVENUE_SCHEMA)
    segments = VersionedTable.create(spark, f"{output}/segments", schema, "date")
    views = filter_not_null(get_valid_views(records), "timestamp").select(
        to_date("timestamp").alias("date"),
        "channel_id",
        "user_id",
        "ads_watched",
        "ad_revenue",
    )
    keys = schema.names[:3]
    sum_exprs = sum_measures(*schema.names[3:])

    def accumulate_batch(batch: DataFrame, step: Step) -> None:
        user_totals = batch.groupBy("date", "channel_id", "user_id").agg(
            view_count(), *sum_measures("ads_watched", "ad_revenue")
        )
        segment_totals = (
            with_segment(user_totals, demographics.read(spark), ["age_group"])
            .groupBy("date", "channel_id", "age_group")
            .agg(*sum_exprs)
            .join(
                channels.read(spark).select("channel_id", "language"),
                "channel_id",
                "left",
            )
            .fillna(UNKNOWN, "language")
            .groupBy(*keys)
            .agg(*sum_exprs)
        )
        with cached(segment_totals):
            accumulate(segments, segment_totals, keys, step)

    return start_batches(views, accumulate_batch, settings)


def run_merge_revenue_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all deliveries to a landing directory, merge them and return the revenue table."""
    scratch_dir = scratch_folder(spark, "revenue")
    source = ResentDeliveries.write(
        read_raw_table(spark, data_dir, "revenue_deliveries"), f"{scratch_dir}/landing"
    )
    settings = StreamSettings(f"{scratch_dir}/checkpoint", interval=None)
    target_path = f"{scratch_dir}/revenue"
    start_revenue_merge(
        spark, source, target_path, f"{scratch_dir}/rejects", settings
    ).awaitTermination()
    return (
        VersionedTable(spark, target_path)
        .read()
        .select(*REVENUE_SCHEMA.names, "delivery_id")
    )


def run_stream_revenue_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record and delivery streams and return the booked revenue per ad."""
    records = read_raw_stream(spark, data_dir, "viewership_records")
    deliveries = read_raw_stream(spark, data_dir, "revenue_deliveries")
    output = run_to_completion(spark, start_revenue_pacing, records, deliveries)
    return VersionedTable(spark, f"{output}/pacing").read().drop("lines")


def run_stream_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the record stream and return daily revenue by language and age group."""
    output = run_to_completion(
        spark,
        start_segment_revenue,
        read_raw_stream(spark, data_dir, "viewership_records"),
        raw_endpoint(data_dir, "demographics"),
        raw_endpoint(data_dir, "channel_metadata"),
    )
    return VersionedTable(spark, f"{output}/segments").read()
