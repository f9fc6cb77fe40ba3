"""Streaming results must be independent of batch boundaries, input order and restarts."""

import hashlib
import logging
import random
import time
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id, xxhash64

from airtime.operators.changes import read_table
from airtime.operators.skew import get_shuffle_partitions
from airtime.plans.revenue_merge import open_revenue_table
from airtime.schemas import ALERT_SCHEMA, RAW_TABLES, RECORD_SCHEMA, VIEW_SCHEMA
from airtime.sources import catalog, filesystem
from airtime.sources.dataset import raw_endpoint, read_raw_stream, read_raw_table
from airtime.sources.deliveries import DeliveryFolder, ResentDeliveries
from airtime.sources.sinks import FolderSink
from airtime.sources.versioned import Step, VersionedTable
from airtime.sql_definitions import load_sql_definitions
from airtime.streaming import (
    audience,
    ingest,
    lateness,
    restock,
    retries,
    revenue,
    stock,
    visits,
)
from airtime.streaming.runner import StreamSettings, skip_empty_batch
from tests.comparison import assert_matches_sql, connect
from tests.tables import VALID_LINE, make_arrow_table, make_df, line, read_rows, view


class StreamHarness:
    """Manage a stream's input and output directories, appending input one file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.output = str(folder / "output")
        self.settings = StreamSettings(str(folder / "checkpoint"), interval=None)

    def land(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table(rows, RAW_TABLES[name]),
            table_dir / f"{time.time_ns()}.parquet",
        )

    def stream(self, name):
        return read_raw_stream(self.spark, str(self.folder), name)

    def run(self, start_query, *inputs):
        start_query(*inputs, self.output, self.settings).awaitTermination()

    def table(self, name):
        return read_table(self.spark, f"{self.output}/{name}")

    def rows_written(self):
        return sum(
            pq.read_metadata(file).num_rows
            for file in Path(self.output).rglob("*.parquet")
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def run_with_a_crash_after_every_commit(monkeypatch, run_stream):
    """Inject a failure after every commit and restart the stream until it completes."""
    original_publish = filesystem.publish

    def publish_and_crash(*args):
        original_publish(*args)
        raise OSError("planned crash")

    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "publish", publish_and_crash)
        for crash_count in range(10):
            try:
                run_stream()
            except StreamingQueryException as exc:
                assert "planned crash" in str(exc)
            else:
                assert crash_count
                return
    pytest.fail("The stream made no progress.")


def feed_out_of_order(feed, monkeypatch, data_dir, table_names, run_stream):
    """Stream the tables in three randomly ordered chunks, injecting crashes during the second."""
    tables = {name: read_rows(data_dir, name) for name in table_names}
    for rows in tables.values():
        random.Random(3).shuffle(rows)
    for chunk_index in range(3):
        for name, rows in tables.items():
            feed.land(name, rows[chunk_index::3])
        if chunk_index == 1:
            run_with_a_crash_after_every_commit(monkeypatch, run_stream)
        else:
            run_stream()


RECORDS = "viewership_records"
LOG = "viewership_logs"
MESSAGES = "inventory_messages"

# Query name -> (start function, streaming source tables, lookup tables, output table).
JOBS = {
    "count_ingest_batches": (ingest.start_ingest_ledger, [RECORDS], [], "ledger"),
    "stream_region_windows": (audience.start_region_windows, [RECORDS], [], "totals"),
    "stream_trending_channels": (
        audience.start_trending_channels,
        [LOG],
        [],
        "leaderboard",
    ),
    "stream_buffering_alerts": (audience.start_buffering_alerts, [LOG], [], "alerts"),
    "stream_viewer_visits": (visits.start_viewer_visits, [LOG], [], "visits"),
    "stream_late_records": (lateness.start_late_records, [RECORDS], [], "late"),
    "stream_stock_levels": (stock.start_stock_levels, [MESSAGES], [], "levels"),
    "stream_throttle_alerts": (
        stock.start_throttled_alerts,
        [MESSAGES],
        ["store_manager"],
        "alerts",
    ),
    "stream_revenue_pacing": (
        revenue.start_revenue_pacing,
        [RECORDS, "revenue_deliveries"],
        [],
        "pacing",
    ),
    "stream_segment_revenue": (
        revenue.start_segment_revenue,
        [RECORDS],
        ["demographics", "channel_metadata"],
        "segments",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql_with_out_of_order_input_and_crashes(
    feed, monkeypatch, odd_dir, name
):
    start_query, source_tables, lookup_tables, output_table = JOBS[name]

    def run_stream():
        lookups = [raw_endpoint(odd_dir, table) for table in lookup_tables]
        feed.run(start_query, *map(feed.stream, source_tables), *lookups)

    feed_out_of_order(feed, monkeypatch, odd_dir, source_tables, run_stream)
    sql = load_sql_definitions()[name]
    assert_matches_sql(
        feed.table(output_table).select(*connect(odd_dir).sql(sql).columns),
        sql,
        odd_dir,
    )


@pytest.mark.parametrize(
    "name, clock",
    [
        ("stream_viewer_visits", "timestamp"),
        ("stream_late_records", "arrived_at"),
        ("stream_throttle_alerts", "sent_at"),
    ],
)
def test_in_order_input_does_not_rewrite_unaffected_dates(feed, odd_dir, name, clock):
    start_query, (source_table,), lookup_tables, output_table = JOBS[name]
    rows = sorted(
        (row for row in read_rows(odd_dir, source_table) if row[clock]),
        key=lambda row: row[clock],
    )
    files_per_run = []
    for chunk in (rows[: len(rows) // 4], rows[len(rows) // 4 : -10], rows[-10:]):
        feed.land(source_table, chunk)
        feed.run(
            start_query,
            feed.stream(source_table),
            *(raw_endpoint(odd_dir, table) for table in lookup_tables),
        )
        files_per_run.append(set(feed.table(output_table).inputFiles()))
    assert files_per_run[1] & files_per_run[2]
    sql = load_sql_definitions()[name]
    assert_matches_sql(
        feed.table(output_table).select(*connect(odd_dir).sql(sql).columns),
        sql,
        odd_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "stream_region_windows",
        "stream_trending_channels",
        "stream_viewer_visits",
        "stream_stock_levels",
        "stream_throttle_alerts",
    ],
)
def test_small_batch_has_bounded_write_amplification(feed, medium_dir, name):
    start_query, (source_table,), lookup_tables, _ = JOBS[name]
    rows = read_rows(medium_dir, source_table)
    total_rows_written = []
    random.Random(3).shuffle(rows)
    for chunk in (rows[5:], rows[:5]):
        feed.land(source_table, chunk)
        lookups = [raw_endpoint(medium_dir, table) for table in lookup_tables]
        feed.run(start_query, feed.stream(source_table), *lookups)
        total_rows_written.append(feed.rows_written())
    assert (
        total_rows_written[0] > 2_000
        and 0 < total_rows_written[1] - total_rows_written[0] <= 100
    )


def test_view_is_reclassified_as_late_after_processing_earlier_arrival(feed):
    old_view = line(timestamp="2025-04-14 16:14:59").encode()
    outputs = []
    for record in ((1, datetime(2025, 4, 15), "k", old_view), make_record(2)):
        feed.land(RECORDS, [record])
        feed.run(lateness.start_late_records, feed.stream(RECORDS))
        outputs.append(
            [
                [row[0] for row in feed.table(name).collect()]
                for name in ("on_time", "late")
            ]
        )
    assert outputs == [[[1], []], [[2], [1]]]


def test_restock_alerts_are_sent_exactly_once_despite_crashes(
    spark, feed, monkeypatch, odd_dir
):
    def run_stream():
        stores = raw_endpoint(odd_dir, "store_manager")
        feed.run(restock.start_restock_alerts, feed.stream(MESSAGES), stores)

    feed_out_of_order(feed, monkeypatch, odd_dir, [MESSAGES], run_stream)
    outbox_df = FolderSink(f"{feed.output}/outbox").read(spark, ALERT_SCHEMA)
    assert_matches_sql(
        outbox_df, load_sql_definitions()["send_restock_alerts"], odd_dir
    )
    reject_counts = (
        connect(odd_dir)
        .sql(load_sql_definitions()["reject_inventory_messages"])
        .fetchall()
    )
    rejects_df = FolderSink(f"{feed.output}/rejects").read(spark, RAW_TABLES[MESSAGES])
    assert rejects_df.count() == sum(
        n for _, reason, _, n in reject_counts if reason != "unknown_store"
    )


def test_retries_are_deduplicated_across_restarts(spark, feed, monkeypatch, odd_dir):
    def run_stream():
        feed.run(retries.start_drop_retries, feed.stream(RECORDS))

    feed_out_of_order(feed, monkeypatch, odd_dir, [RECORDS], run_stream)
    records = {tuple(row.values()) for row in read_rows(odd_dir, RECORDS)}
    deduplicated_rows = (
        FolderSink(f"{feed.output}/records").read(spark, RECORD_SCHEMA).collect()
    )
    assert set(deduplicated_rows) <= records
    assert sorted(row[2:] for row in deduplicated_rows) == sorted(
        {row[2:] for row in records}
    )

    digests = {
        (key, hashlib.sha256(data).hexdigest(), len(data))
        for _, _, key, data in records
    }
    report_rows = retries.run_stream_drop_retries(spark, odd_dir).collect()
    assert sorted(row[:3] for row in report_rows) == sorted(digests)


def start_ingest(feed, warehouse, **options):
    source = raw_endpoint(str(feed.folder), RECORDS)
    output_paths = (f"{feed.output}/archive", f"{feed.output}/quarantine")
    return ingest.start_ingest(
        feed.spark, source, warehouse, *output_paths, feed.settings, **options
    )


def make_record(sequence_number):
    return (sequence_number, datetime(2025, 4, 14), "SID1", VALID_LINE.encode())


def test_archive_is_written_when_warehouse_is_unavailable(spark, feed):
    def failing_sink(batch_df, step):
        raise ConnectionError("warehouse is down")

    feed.land(RECORDS, [make_record(1)])
    with pytest.raises(StreamingQueryException, match="did not reach: warehouse"):
        start_ingest(feed, failing_sink).awaitTermination()
    assert (
        FolderSink.csv(f"{feed.output}/archive").read(spark, VIEW_SCHEMA).count() == 1
    )


def test_starting_at_latest_skips_backlog_only_on_first_start(spark, feed):
    warehouse = FolderSink(f"{feed.output}/warehouse")
    feed.settings = StreamSettings(
        feed.settings.checkpoint, interval="100 milliseconds"
    )
    for sequence_number in (1, 2):
        feed.land(RECORDS, [make_record(sequence_number)])
        query = start_ingest(feed, warehouse, starting_position="latest")
        query.processAllAvailable()
        query.stop()
    assert [
        row.sequence_number
        for row in warehouse.read(spark, ingest.WAREHOUSE_SCHEMA).collect()
    ] == [2]


def test_empty_batch_is_logged_and_not_written(spark, caplog):
    with caplog.at_level(logging.INFO, "airtime"):
        skip_empty_batch(lambda batch_df, step: pytest.fail("written"))(
            spark.range(0), Step("s", 4)
        )
    assert "Batch 4: 0 records" in caplog.text


def test_large_batch_has_bounded_shuffle_partition_size(spark):
    partition_sizes = []

    def record_partition_sizes(batch_df, step):
        partition_ids_df = batch_df.distinct().select(
            spark_partition_id().alias("task")
        )
        partition_sizes.extend(
            size for _, size in partition_ids_df.groupBy("task").count().collect()
        )

    skip_empty_batch(record_partition_sizes)(
        spark.range(3_000_000).select(xxhash64("id")), Step("s")
    )
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < 300_000
    assert get_shuffle_partitions(spark.range(0)) == 4


def test_leaderboard_scales_shuffle_partitions_for_backlog(spark, feed, monkeypatch):
    partitions_by_table = {}
    original_append = VersionedTable.append

    def append_spy(table, df, *args):
        partitions_by_table[Path(table.path).name] = get_shuffle_partitions(df)
        original_append(table, df, *args)

    monkeypatch.setattr(VersionedTable, "append", append_spy)
    spark.range(1_500_000).selectExpr(
        "string(id % 5) AS channel_id",
        "TIMESTAMP_NTZ '2025-04-14 12:00:00' AS timestamp",
    ).write.parquet(f"{feed.folder}/{LOG}.parquet")
    feed.run(audience.start_trending_channels, feed.stream(LOG))
    assert partitions_by_table == {"counts": 6, "leaderboard": 6}
    top_channels = (
        feed.table("leaderboard").select("position", "channel_id", "views").collect()
    )
    assert Counter(top_channels) == {(i + 1, str(i), 300_000): 4 for i in range(3)}


def test_late_views_retract_buffering_alert(feed):
    alert_counts = []
    for buffer_count in (3, 0):
        feed.land(LOG, [view(buffer_count=buffer_count)] * 5)
        feed.run(audience.start_buffering_alerts, feed.stream(LOG))
        alert_counts.append(feed.table("alerts").count())
    assert alert_counts == [1, 0]


def test_late_view_merges_two_visits_across_midnight(feed):
    start_time = datetime(2025, 4, 14, 23)
    view_counts = []
    for minute_offsets in ([0, 100], [50]):
        feed.land(
            LOG,
            [
                view(timestamp=start_time + timedelta(minutes=offset))
                for offset in minute_offsets
            ],
        )
        feed.run(visits.start_viewer_visits, feed.stream(LOG))
        view_counts.append([visit.views for visit in feed.table("visits").collect()])
    assert view_counts == [[1, 1], [3]]


def test_stored_visit_lookup_scans_batch_at_most_once(spark, feed, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    lookup_scans = []
    original_stitch = visits.stitch

    def count_row(row):
        rows_read.add(1)
        return row

    def run_single_batch(spans_df, process_batch, settings):
        rows_read.value = 0
        process_batch(
            spans_df.rdd.map(count_row).toDF(spans_df.schema),
            Step("s", len(lookup_scans)),
        )

    def stitch_in_one_pass(spans_df, *args, **options):
        materialized_df = make_df(spark, spans_df.collect(), spans_df.schema)
        lookup_scans.append(rows_read.value - 1)
        return original_stitch(materialized_df, *args, **options)

    monkeypatch.setattr(visits, "start_batches", run_single_batch)
    monkeypatch.setattr(visits, "stitch", stitch_in_one_pass)
    for _ in range(2):
        visits.start_viewer_visits(
            make_df(spark, [view()], VIEW_SCHEMA), feed.output, feed.settings
        )
    assert lookup_scans == [0, 1]
    assert [visit.views for visit in feed.table("visits").collect()] == [2]


def test_visits_count_duplicates_and_skip_invalid_views(feed):
    invalid_views = [view(user_id=None), view(timestamp=None), view(duration_minutes=0)]
    for rows in (
        invalid_views,
        [view(), view(), view(channel_id=None)],
        [view(), view(user_id="")],
    ):
        feed.land(LOG, rows)
        feed.run(visits.start_viewer_visits, feed.stream(LOG))
    expected_span = datetime(2025, 4, 14, 20, 15), datetime(2025, 4, 14, 20, 57)
    assert sorted(feed.table("visits").drop("date").collect()) == [
        ("", *expected_span, 1, 42, 1),
        ("U1", *expected_span, 4, 168, 1),
    ]


def test_revenue_merge_handles_out_of_order_files(spark, feed, monkeypatch, odd_dir):
    landing_dir = str(feed.folder / "landing")
    target_path = f"{feed.output}/revenue"

    def run_stream():
        source = ResentDeliveries(landing_dir)
        rejects_path = f"{feed.output}/rejects"
        revenue.start_revenue_merge(
            spark, source, target_path, rejects_path, feed.settings
        ).awaitTermination()

    deliveries_df = read_raw_table(spark, odd_dir, "revenue_deliveries")
    ResentDeliveries.write(
        deliveries_df.filter("landed_at > '2025-04-13'"), landing_dir
    )
    run_stream()
    ResentDeliveries.write(
        deliveries_df.filter("landed_at <= '2025-04-13'"), landing_dir
    )
    run_with_a_crash_after_every_commit(monkeypatch, run_stream)
    merged_df = feed.table("revenue").drop("landed_at", "line_no", "file_path")
    assert_matches_sql(
        merged_df, load_sql_definitions()["merge_revenue_on_arrival"], odd_dir
    )


def test_revenue_csv_files_merge_into_catalog_table_despite_crashes(
    spark, feed, monkeypatch
):
    landing_dir = feed.folder / "landing"
    table_name = f"{catalog.create_scratch_database(spark, str(feed.folder))}.revenue"
    output_paths = (
        open_revenue_table(spark, f"{feed.output}/revenue").path,
        f"{feed.output}/rejects",
    )

    def run_stream():
        source = DeliveryFolder(str(landing_dir))
        revenue.start_revenue_merge(
            spark, source, *output_paths, feed.settings, table_name
        ).awaitTermination()

    for month, lines in enumerate(
        ["A,2025-03-01,1\nA,2025-03-02,2\n,,", "A,01-03-2025,3"]
    ):
        (landing_dir / str(month)).mkdir(parents=True)
        (landing_dir / str(month) / "file.csv").write_text(
            f"channel_id,date,ad_revenue\n{lines}"
        )
        run_with_a_crash_after_every_commit(monkeypatch, run_stream)
    (landing_dir / "last.csv").write_text("channel_id,date,ad_revenue\nA,2025-03-02,4")
    run_stream()
    assert spark.sql(
        f"SELECT ad_revenue FROM {table_name} ORDER BY date"
    ).collect() == [(3,), (4,)]
