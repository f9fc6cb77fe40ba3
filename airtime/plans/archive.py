"""Jobs that backfill, query, compact and restore from the stream's CSV archive."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    input_file_name,
    isnull,
    lit,
    split,
    to_date,
    xxhash64,
)
from pyspark.sql.types import DateType, StructField, StructType

from airtime.entities.views import (
    parse_viewership,
    sum_measures,
    view_count,
    watch_minutes,
)
from airtime.functions.clock import MINUTE, floor_to, from_micros, to_micros
from airtime.operators.changes import compact_partitions
from airtime.operators.skew import lookup_join
from airtime.schemas import VIEW_SCHEMA
from airtime.sources import filesystem
from airtime.sources.catalog import create_empty_df, create_scratch_database
from airtime.sources.csv_files import register_raw_table
from airtime.sources.dataset import read_raw_table
from airtime.sources.sinks import FolderSink, Sink
from airtime.sources.versioned import Step, VersionedTable
from airtime.workspace import materialize, scratch_folder

DATED_VIEW_SCHEMA = StructType([*VIEW_SCHEMA, StructField("view_date", DateType())])
ROWS_PER_FILE = 5_000_000

# Minute bucket for views with a null timestamp; no real minute starts at this microsecond.
_NULL_MINUTE_SENTINEL = 1


def backfill_archive(
    records: DataFrame,
    archive: str,
    num_batches: int = 3,
    only_sound: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Archive retained records as the stream would, batched by equal intervals of arrival time.

    Rerunning on the same records writes only the missing batches.
    """
    sink = FolderSink.csv(archive, maxRecordsPerFile=str(rows_per_file)).create(
        records.sparkSession
    )
    arrived_at = col("arrived_at")
    min_micros, max_micros = records.agg(
        to_micros(F.min(arrived_at)), to_micros(F.max(arrived_at))
    ).first()
    if min_micros is None:
        return
    interval = (max_micros - min_micros) // num_batches + 1
    for batch_id, start in enumerate(range(min_micros, max_micros + 1, interval)):
        start_time = from_micros(lit(start))
        end_time = from_micros(lit(start + interval))
        parsed = parse_viewership(
            records.filter((arrived_at >= start_time) & (arrived_at < end_time))
        )
        views = parsed.filter("is_sound") if only_sound else parsed
        sink(
            views.select(*VIEW_SCHEMA.names),
            Step(f"backfill-{min_micros}-{interval}", batch_id),
        )


def query_stream_archive(
    spark: SparkSession, archive: str, name: str, sql: str
) -> DataFrame:
    """Register the headerless archive as the table ``name`` and run ``sql`` against it."""
    register_raw_table(spark, name, archive, VIEW_SCHEMA, header=False)
    return spark.sql(sql)


def open_dated_views_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a table of full view records partitioned by ``view_date``, creating it if needed."""
    return VersionedTable.create(spark, path, DATED_VIEW_SCHEMA, "view_date")


def with_view_date(views: DataFrame) -> DataFrame:
    """Add each view's start date as ``view_date``."""
    return views.withColumn("view_date", to_date("timestamp"))


def dated_views_sink(table: VersionedTable) -> Sink:
    """Return a streaming sink that appends views to ``table`` and compacts its partitions.

    The table comes from ``open_dated_views_table`` and can be restored with ``repair_warehouse``.
    """

    def append_batch(views: DataFrame, step: Step) -> None:
        table.append(with_view_date(views), step)
        compact_partitions(table)

    return append_batch


def compact_stream_archive(
    spark: SparkSession, archive: str, target: str, rows_per_file: int = ROWS_PER_FILE
) -> VersionedTable:
    """Compact the archive's small CSV files into the Parquet table at ``target``.

    The table is overwritten atomically, and only if the written row count matches the archive's.
    The archive itself is not modified.
    """
    views = FolderSink.csv(archive).read(spark, VIEW_SCHEMA)

    def validate_row_count(written: DataFrame) -> None:
        expected, actual = views.count(), written.count()
        if actual != expected:
            raise RuntimeError(
                f"The archive has {expected} rows but {actual} were written."
            )

    table = replace(open_dated_views_table(spark, target), rows_per_file=rows_per_file)
    table.replace(with_view_date(views), before_commit=validate_row_count)
    return table


def describe_dates(table: VersionedTable) -> DataFrame:
    """Return the row count, distinct row count, totals and file count per date of a views table."""
    views = table.read()
    distinct_views = views.groupBy(*views.columns).agg(
        view_count(), watch_minutes(), F.sum("ad_revenue").alias("revenue")
    )
    files = views.select("view_date", input_file_name().alias("file")).distinct()
    return (
        distinct_views.unionByName(files, allowMissingColumns=True)
        .groupBy("view_date")
        .agg(
            *sum_measures("views"),
            count("views").alias("distinct_views"),
            *sum_measures("watch_minutes"),
            F.sum("revenue").alias("ad_revenue"),
            count("file").alias("files"),
        )
    )


def _union_sinks(
    archive: DataFrame, warehouse: DataFrame, group_key: Column
) -> DataFrame:
    signed_dfs = (
        df.select(*VIEW_SCHEMA.names, group_key, lit(side).alias("side"))
        for df, side in ((archive, 1), (warehouse, -1))
    )
    return DataFrame.union(*signed_dfs)


def _reconciliation_aggregates() -> tuple[Column, Column]:
    """Return ``_union_sinks`` aggregates: archive row count and a count/checksum mismatch flag."""
    side = col("side")
    # xxhash64 skips nulls, so hash each column's null indicator too.
    row_hash = xxhash64(*VIEW_SCHEMA.names, *map(isnull, VIEW_SCHEMA.names)).cast(
        "decimal(20,0)"
    )
    has_mismatch = (F.sum(side) != 0) | (F.sum(side * row_hash) != 0)
    return count_if(side == 1).alias("archive_rows"), has_mismatch.alias("differs")


def _minute_bucket() -> Column:
    return coalesce(
        floor_to(to_micros("timestamp"), MINUTE), lit(_NULL_MINUTE_SENTINEL)
    ).alias("minute")


def reconcile_by_minute(archive: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Materialize the archive row count and a count/checksum mismatch flag for each minute."""
    combined = with_view_date(_union_sinks(archive, warehouse, _minute_bucket()))
    return materialize(
        combined.groupBy("view_date", "minute").agg(*_reconciliation_aggregates())
    )


def compare_sinks(
    archive: DataFrame, warehouse: DataFrame, minutes: DataFrame | None = None
) -> DataFrame:
    """Count the archive's rows and the warehouse's missing and surplus rows per date.

    Views are compared as multisets, so legitimate duplicates are not errors. Each sink is first
    reduced to a count and a checksum per minute, and only rows in mismatched minutes are shuffled
    and compared. If ``minutes`` holds the result of ``reconcile_by_minute`` on the full sinks, the
    inputs only need to cover the dates with a mismatch.
    """
    side = col("side")
    combined = _union_sinks(archive, warehouse, _minute_bucket())
    minutes = reconcile_by_minute(archive, warehouse) if minutes is None else minutes
    count_diffs = (
        lookup_join(
            combined, minutes.filter("differs").select("minute"), "minute", "left_semi"
        )
        .groupBy(*VIEW_SCHEMA.names)
        .agg(F.sum(side).alias("short"))
    )
    return (
        minutes.unionByName(with_view_date(count_diffs), allowMissingColumns=True)
        .groupBy("view_date")
        .agg(
            *sum_measures("archive_rows"),
            F.sum(greatest("short", lit(0))).alias("missing_rows"),
            F.sum(greatest(-col("short"), lit(0))).alias("surplus_rows"),
        )
    )


def repair_warehouse(warehouse: VersionedTable, archive: DataFrame) -> DataFrame:
    """Restore mismatched warehouse partitions from the archive and return a report per date.

    The archive is not partitioned by date, so the report compares the mismatched partitions with
    their restored copies. All other warehouse partitions are read only once, for their checksums.
    """
    minutes = reconcile_by_minute(archive, warehouse.read())
    mismatched_dates = warehouse.dates_of(minutes.filter("differs"))
    before_repair = warehouse.read(mismatched_dates)
    if mismatched_dates:
        is_mismatched_date = col("view_date").isin(
            [day for day in mismatched_dates if day]
        )
        restored = with_view_date(archive).filter(
            is_mismatched_date | (isnull("view_date") & lit(None in mismatched_dates))
        )
        warehouse.replace(restored, mismatched_dates)
    comparison = compare_sinks(warehouse.read(mismatched_dates), before_repair, minutes)
    with warehouse.row_counts() as counts:
        counts_after = counts.withColumnRenamed("count", "rows_after")
        combined = comparison.unionByName(counts_after, allowMissingColumns=True)
        return materialize(
            combined.groupBy("view_date")
            .agg(*sum_measures(*combined.columns[1:]))
            .fillna(0)
        )


def repair_batches(spark: SparkSession, warehouse: str, archive: str) -> DataFrame:
    """Restore the warehouse's mismatched batch folders from the archive and return those batches.

    The archive has no sequence numbers or ``is_sound``, so those columns are null in restored rows.
    The replaced files are kept under a hidden name.
    """
    warehouse_sink = FolderSink(warehouse)
    batch = element_at(split("_metadata.file_path", "/"), -2).alias("batch")
    combined = _union_sinks(
        FolderSink.csv(archive).read(spark, VIEW_SCHEMA),
        warehouse_sink.read(spark, VIEW_SCHEMA),
        batch,
    )
    rows_before = count_if(col("side") == -1).alias("rows_before")
    mismatched_batches = materialize(
        combined.groupBy("batch")
        .agg(*_reconciliation_aggregates(), rows_before)
        .filter("differs")
    )
    for (name,) in mismatched_batches.select("batch").toLocalIterator():
        source = FolderSink.csv(f"{archive}/{name}")
        is_archived = filesystem.exists(spark, source.path)
        warehouse_sink.put(
            (
                source.read(spark, VIEW_SCHEMA)
                if is_archived
                else create_empty_df(spark, VIEW_SCHEMA)
            ),
            name,
        )
    return mismatched_batches.drop("differs")


def run_query_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all records and count views per region with a SQL query on the archive."""
    folder = scratch_folder(spark, "archive")
    name = f"{create_scratch_database(spark, folder)}.archived_views"
    backfill_archive(
        read_raw_table(spark, data_dir, "viewership_records"), f"{folder}/archive"
    )
    sql = f"SELECT region, count(*) AS views FROM {name} GROUP BY region"
    return query_stream_archive(spark, f"{folder}/archive", name, sql)


def run_compact_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all valid records, compact the archive and summarize the resulting table by date."""
    folder = scratch_folder(spark, "archive")
    records = read_raw_table(spark, data_dir, "viewership_records")
    small_file_rows = records.count() // 32 + 1
    backfill_archive(
        records, f"{folder}/archive", only_sound=True, rows_per_file=small_file_rows
    )
    return describe_dates(
        compact_stream_archive(spark, f"{folder}/archive", f"{folder}/compacted")
    )
