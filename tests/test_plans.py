"""Tests for batch job outputs and rerun behaviour. File contents are synthetic."""

import logging
import os
from collections import Counter
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import raise_error

from airtime.entities.views import get_valid_views
from airtime.plans import (
    archive,
    cleaning,
    crawl,
    dimensions,
    lake_load,
    marts,
    replay,
    revenue_merge,
    revenue_workflow,
    uploads,
)
from airtime.plans.stages import StageFailure
from airtime.schemas import PROFILE_SCHEMA, RAW_TABLES, RECORD_SCHEMA, VIEW_SCHEMA
from airtime.sources import catalog
from airtime.sources.dataset import raw_path, read_raw_table
from airtime.sources.deliveries import DeliveryFolder
from airtime.sources.endpoints import Endpoint
from airtime.sources.sinks import FolderSink
from airtime.sources.uploads import explode_upload_lines
from airtime.sources.versioned import Step, VersionedTable
from airtime.sql_definitions import load_sql_definitions
from airtime.workspace import unique_name
from tests.comparison import assert_matches_sql
from tests.tables import (
    BOM,
    VALID_LINE,
    VALID_VIEW,
    EDGE_CASE_STRINGS,
    VIEW_HEADER,
    make_df,
    line,
    view,
)


def make_upload_lines(spark, *contents, folder="uploads"):
    files = [
        (file_id, folder, datetime(2025, 4, 14), text)
        for file_id, text in enumerate(contents)
    ]
    return explode_upload_lines(make_df(spark, files, RAW_TABLES["landing_files"]))


def stored(spark, path):
    return VersionedTable(spark, str(path)).read()


def test_lake_load_appends_on_rerun(spark, small_dir, tmp_path, caplog):
    # An all-digit identifier is only valid when quoted.
    raw_db, lake_db = "2025", unique_name("lake")
    catalog.create_database(spark, catalog.quoted(raw_db), str(tmp_path / "raw"))
    sources = ("daily_revenue", "channel_metadata", "demographics")
    for table_name, source in zip(lake_load.LAKE_TABLES, sources):
        catalog.create_table(
            spark,
            catalog.quoted(raw_db, table_name),
            RAW_TABLES[source],
            raw_path(small_dir, source),
        )
    with caplog.at_level(logging.INFO, "airtime"):
        for _ in range(2):
            lake_load.load_lake_tables(
                spark, "nightly", raw_db, str(tmp_path / "lake"), lake_db
            )
    assert "nightly: raw demographics has columns ['col0'" in caplog.text
    expected = 2 * read_raw_table(spark, small_dir, "daily_revenue").count()
    assert spark.table(f"{lake_db}.ad_revenue").count() == expected


def test_lake_load_logs_and_reraises_failure(spark, tmp_path, caplog):
    with pytest.raises(AnalysisException):
        lake_load.load_lake_tables(spark, "nightly", "absent", str(tmp_path))
    assert "nightly: the load failed" in caplog.text


def test_revenue_csv_merge_orders_by_mtime_and_line_and_is_idempotent(spark, tmp_path):
    files = {
        "b.csv": "channel_id,channel_name,date,ad_revenue\n"
        "CH001,Old,01-03-2025,1\nCH002,Two,01-03-2025,2\nCH002,Cut,01-03-2025\n",
        "a.csv": "date,channel_id,channel_name,ad_revenue,currency\n"
        "2025-03-01,CH001,Mid,9,\n01-03-2025,CH001,New,n/a,\n31-02-2025,CH001,Bad,4,\n",
    }
    (tmp_path / "in").mkdir()
    for mtime, (filename, text) in enumerate(files.items(), start=10**9):
        (tmp_path / "in" / filename).write_text(text)
        os.utime(tmp_path / "in" / filename, (mtime, mtime))
    for _ in range(2):
        source = DeliveryFolder(str(tmp_path / "in"))
        revenue_merge.merge_daily_revenue(
            spark, source, str(tmp_path / "t"), str(tmp_path / "r")
        )
        revenue_df = stored(spark, tmp_path / "t").select("channel_name", "ad_revenue")
        assert sorted(revenue_df.collect()) == [("New", None), ("Two", 2.0)]
        reasons = sorted(row.reason for row in stored(spark, tmp_path / "r").collect())
        assert reasons == ["bad_date", "missing_channel"]


def test_revenue_merge_breaks_mtime_ties_by_path_and_refreshes_catalog(spark, tmp_path):
    table_name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.revenue"
    (tmp_path / "in" / "2025-04").mkdir(parents=True)
    for versions, expected_revenue in (([2, 3], 3.0), ([1], 3.0), ([4], 4.0)):
        for channel, version in product(range(12), versions):
            file = tmp_path / "in" / "2025-04" / f"{channel}_v{version}.csv"
            file.write_text(
                f"channel_id,date,ad_revenue\n{channel},2025-03-01,{version}"
            )
            os.utime(file, (10**9, 10**9))
        source = DeliveryFolder(str(tmp_path / "in"))
        target = str(tmp_path / "t")
        revenue_merge.merge_daily_revenue(
            spark, source, target, str(tmp_path / "r"), table_name
        )
        assert (
            spark.sql(f"SELECT ad_revenue FROM {table_name}").collect()
            == [(expected_revenue,)] * 12
        )


def test_catalog_merge_requires_format_with_row_level_operations(
    spark, small_dir, tmp_path
):
    table_name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.revenue"
    deliveries_df = read_raw_table(spark, small_dir, "revenue_deliveries")
    with pytest.raises(PySparkException, match="MERGE INTO"):
        revenue_merge.merge_into_catalog_table(
            deliveries_df, table_name, using="parquet"
        )


def test_workflow_stops_on_failure_and_resumes_from_failed_stage(
    spark, small_dir, tmp_path
):
    export_df, deliveries_df, channels_df = (
        read_raw_table(spark, small_dir, name)
        for name in ("daily_revenue", "revenue_deliveries", "channel_metadata")
    )
    error_expr = raise_error("unreadable").cast("string")
    with pytest.raises(StageFailure, match="merge"):
        revenue_workflow.revenue_workflow(
            export_df,
            deliveries_df.withColumn("date", error_expr),
            channels_df,
            str(tmp_path),
        )
    assert not (tmp_path / "weekly_report").exists()

    fail_on_read_df = export_df.withColumn("date", error_expr)
    report = revenue_workflow.revenue_workflow(
        fail_on_read_df, deliveries_df, channels_df, str(tmp_path)
    )
    assert_matches_sql(
        report.read(), load_sql_definitions()["revenue_workflow"], small_dir
    )


def test_crawl_infers_types_matches_columns_by_name_and_replaces_tables(
    spark, tmp_path
):
    database = unique_name("raw")
    crawl.crawl_raw_catalog(
        make_upload_lines(spark, "id,day\n"), database, str(tmp_path)
    )
    assert spark.table(f"{database}.uploads").collect() == []
    for _ in range(2):
        lines_df = make_upload_lines(
            spark, "id,day\n 1,2025-03-01\n", "on,id\nTRUE,2\nirregular\n"
        )
        crawl.crawl_raw_catalog(lines_df, database, str(tmp_path))
        rows = spark.sql(
            f"SELECT id, day, `on` FROM {database}.uploads ORDER BY id"
        ).collect()
        assert rows == [(1, date(2025, 3, 1), None), (2, None, True)]


def test_crawl_is_incremental_and_supports_column_pruning(spark, tmp_path, capsys):
    database = unique_name("raw")
    contents = ["id,note\n1,a\n", "id\nx7\n"]
    files_by_run = []
    for batch in (contents[:1], contents[:1], contents):
        crawl.crawl_raw_catalog(
            make_upload_lines(spark, *batch), database, str(tmp_path)
        )
        files_by_run.append(set(tmp_path.rglob("*.parquet")))
    assert files_by_run[0] == files_by_run[1] < files_by_run[2]
    assert spark.read.parquet(f"{tmp_path}/crawled/rows/*/*").count() == 2
    ids_df = spark.table(f"{database}.uploads").select("id")
    assert sorted(ids_df.collect()) == [("1",), ("x7",)]
    ids_df.explain("formatted")
    assert "ReadSchema: struct<id:string>" in capsys.readouterr().out


def test_cleaning_removes_only_exact_duplicates_and_keeps_unknown_categories(spark):
    genres = ["Documentary", "Drama ", "Drama ", " news", "News", ""]
    cleaned_df = cleaning.clean_views(
        make_df(spark, [view(genre=genre) for genre in genres], VIEW_SCHEMA)
    )
    assert Counter(row.genre for row in cleaned_df.collect()) == Counter(
        ["Documentary", "Drama", "News", "News", None]
    )


def test_backfill_loads_or_quarantines_every_line_and_skips_loaded_files(
    spark, tmp_path
):
    first_file = "\n".join([VIEW_HEADER, VALID_LINE, VALID_LINE, line(is_live="maybe")])
    for contents in ([first_file], [first_file, f"{VIEW_HEADER}\n{VALID_LINE}"]):
        uploads.load_viewership_files(
            make_upload_lines(spark, *contents),
            str(tmp_path / "t"),
            str(tmp_path / "q"),
        )
    assert sorted(row.file_id for row in stored(spark, tmp_path / "t").collect()) == [
        0,
        0,
        1,
    ]
    quarantined_df = stored(spark, tmp_path / "q").select(
        "file_id", "line", "bad_column"
    )
    assert quarantined_df.collect() == [(0, line(is_live="maybe"), "is_live")]


def test_publish_round_trips_valid_lines_and_rejects_malformed_lines(spark, tmp_path):
    stream = Endpoint.parquet(str(tmp_path / "records"))
    content = "\r\n".join([VIEW_HEADER, line(session_id='"SID1"') + " ", '"broken'])
    uploads.publish_viewership_records(
        make_upload_lines(spark, content), stream, str(tmp_path / "r")
    )
    assert [
        row.asDict()
        for row in get_valid_views(stream.read(spark, RECORD_SCHEMA)).collect()
    ] == [VALID_VIEW]
    assert [row.line for row in stored(spark, tmp_path / "r").collect()] == ['"broken']


def test_replay_publishes_only_unambiguously_repairable_records(spark, tmp_path):
    repairable_line = (
        line(timestamp="14/04/2025 20:15", duration_minutes="42m", ad_revenue="₹150.5")
        + ",v2"
    )
    payloads = [repairable_line, line(duration_minutes="abc"), VIEW_HEADER, "too,few"]
    payloads += [line(completion_percentage="85,5"), f"{VALID_LINE},{VALID_LINE}"]
    records = [(seq, None, "SID1", text.encode()) for seq, text in enumerate(payloads)]
    stream = Endpoint.parquet(str(tmp_path / "records"))
    for _ in range(2):
        replay_log_df = replay.replay_quarantine(
            make_df(spark, records, RECORD_SCHEMA), stream, f"{tmp_path}/done"
        )
        assert replay_log_df.select("sequence_number", "trailer").collect() == [
            (0, "v2")
        ]
        assert [row.data for row in stream.read(spark).collect()] == [
            VALID_LINE.encode()
        ]


def test_schema_evolution_does_not_rewrite_existing_files(spark, tmp_path):
    table_name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.revenue"
    contents = ["channel_id,ad_revenue\nA,1\nirregular\n", "note,channel_id\nhi,B\n"]
    files_by_run = []
    for batch in (contents[:1], contents):
        uploads.evolve_revenue_schema(
            make_upload_lines(spark, *batch),
            table_name,
            str(tmp_path / "t"),
            str(tmp_path / "q"),
        )
        files_by_run.append(set(spark.table(table_name).inputFiles()))
    assert files_by_run[0] < files_by_run[1]
    result_df = spark.table(table_name).select("channel_id", "ad_revenue", "note")
    assert sorted(result_df.collect()) == [("A", 1.0, None), ("B", None, "hi")]
    assert [row.line for row in stored(spark, tmp_path / "q").collect()] == [
        "irregular"
    ]


def test_profile_upsert_is_idempotent_and_supports_time_travel(spark, tmp_path):
    table = dimensions.open_dimension_table(spark, str(tmp_path), PROFILE_SCHEMA)
    table.append(
        make_df(spark, [("U1", "Male", "60+", "East", "Free")], PROFILE_SCHEMA)
    )
    for _ in range(2):
        dimensions.upsert_user_profiles(
            make_upload_lines(spark, "region,user_id\nWest,U1\nNorth,U1\n"), table
        )
        assert table.read().select("user_id", "gender", "region").collect() == [
            ("U1", None, "North")
        ]
    assert table.read(version=1).first().region == "East"


def test_rebuilding_enriched_views_overwrites_table(spark, small_dir, tmp_path):
    table_name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.enriched"
    lookups = [
        read_raw_table(spark, small_dir, table)
        for table in ("demographics", "channel_metadata")
    ]
    for views in ([view(), view(timestamp=None)], [view(), view()]):
        marts.build_enriched_views(
            make_df(spark, views, VIEW_SCHEMA),
            *lookups,
            table_name,
            str(tmp_path / "t"),
        )
        assert spark.table(table_name).count() == 2
    assert spark.sql(f"SHOW PARTITIONS {table_name}").collect() == [
        ("view_date=2025-04-14",)
    ]


def test_mart_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path
):
    earlier_ts = datetime(2025, 4, 1)
    log_df = make_df(spark, [view(), view(timestamp=earlier_ts)], VIEW_SCHEMA)
    mart = marts.refresh_channel_day_mart(log_df, str(tmp_path), Step("log"))
    original_files = mart.read([earlier_ts.date()]).inputFiles()
    for _ in range(2):
        new_views_df = make_df(spark, [view(), view(user_id="U2")], VIEW_SCHEMA)
        marts.refresh_channel_day_mart(new_views_df, str(tmp_path), Step("records"))
    assert mart.read([earlier_ts.date()]).inputFiles() == original_files
    assert mart.read([date(2025, 4, 14)]).select(
        "views", "unique_viewers"
    ).collect() == [(3, 2)]


def test_compaction_preserves_all_rows_and_respects_rows_per_file(
    spark, odd_dir, tmp_path
):
    records_df = read_raw_table(spark, odd_dir, "viewership_records")
    archive_dir = str(tmp_path / "archive")
    expected = Counter(get_valid_views(records_df).collect())
    for rows_per_file in (50, 10_000):
        archive.backfill_archive(records_df, archive_dir, only_sound=True)
        table = archive.compact_stream_archive(
            spark, archive_dir, str(tmp_path / "t"), rows_per_file
        )
        assert Counter(table.read().drop("view_date").collect()) == expected
        daily_stats = archive.describe_dates(table).collect()
        assert all(day.files == -(-day.views // rows_per_file) for day in daily_stats)
    assert sum(day.distinct_views for day in daily_stats) == len(expected)


def test_missing_or_corrupt_archive_does_not_overwrite_compacted_table(spark, tmp_path):
    archive_dir = tmp_path / "archive"
    target = str(tmp_path / "t")
    FolderSink.csv(str(archive_dir))(make_df(spark, [view()], VIEW_SCHEMA), Step("s"))
    archive.compact_stream_archive(spark, str(archive_dir), target)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        archive.compact_stream_archive(spark, str(tmp_path / "mistyped"), target)
    (archive_dir / "cut.csv").write_text(VALID_LINE[:40])
    with pytest.raises(Exception, match="cut.csv"):
        archive.compact_stream_archive(spark, str(archive_dir), target)
    assert stored(spark, target).count() == 1


def test_archive_round_trips_edge_case_strings_at_start_of_file(spark, tmp_path):
    texts = [
        f"{BOM}S",
        "\0S",
        "\t",
        "\\",
        '"',
        "\x85",
        *filter(None, EDGE_CASE_STRINGS),
    ]
    views = [view(session_id=text, platform=text) for text in texts] + [
        dict.fromkeys(VIEW_SCHEMA.names)
    ]
    sink = FolderSink.csv(str(tmp_path), maxRecordsPerFile="1")
    sink(make_df(spark, views, VIEW_SCHEMA), Step("s"))
    assert Counter(sink.read(spark, VIEW_SCHEMA).collect()) == Counter(
        tuple(row.values()) for row in views
    )


def test_repair_restores_duplicate_counts_and_is_idempotent(spark, tmp_path):
    in_sync_view = view(timestamp=datetime(2025, 4, 1))
    surplus_view = view(timestamp=datetime(2025, 4, 2))
    archive_df = make_df(
        spark, [view(), view(), view(timestamp=None), in_sync_view], VIEW_SCHEMA
    )
    warehouse = archive.open_dated_views_table(spark, str(tmp_path))
    warehouse.append(
        archive.with_view_date(
            make_df(
                spark,
                [view(), view(genre=None), in_sync_view, surplus_view],
                VIEW_SCHEMA,
            )
        )
    )
    in_sync_files = warehouse.read([date(2025, 4, 1)]).inputFiles()

    assert {
        row[0]: row[1:]
        for row in archive.repair_warehouse(warehouse, archive_df).collect()
    } == {
        None: (1, 1, 0, 1),
        date(2025, 4, 1): (1, 0, 0, 1),
        date(2025, 4, 2): (0, 0, 1, 0),
        date(2025, 4, 14): (2, 1, 1, 2),
    }
    assert warehouse.read([date(2025, 4, 1)]).inputFiles() == in_sync_files
    rerun_report_df = archive.repair_warehouse(warehouse, archive_df)
    assert (
        rerun_report_df.filter("missing_rows + surplus_rows > 0").isEmpty()
        and warehouse.version == 2
    )


def test_repair_scans_archive_twice_and_joins_only_mismatched_partitions(
    spark, tmp_path, monkeypatch
):
    in_sync_view = view(timestamp=datetime(2025, 4, 1))
    warehouse = archive.open_dated_views_table(spark, str(tmp_path))
    warehouse.append(
        archive.with_view_date(make_df(spark, [view(), in_sync_view], VIEW_SCHEMA))
    )
    rows_read = spark.sparkContext.accumulator(0)
    joined_files = []
    original_join = archive.lookup_join

    def count_row(row):
        rows_read.add(1)
        return row

    def spy_lookup_join(df, *args):
        joined_files.extend(df.inputFiles())
        return original_join(df, *args)

    monkeypatch.setattr(archive, "lookup_join", spy_lookup_join)
    archive_df = (
        make_df(spark, [view(), view(), in_sync_view], VIEW_SCHEMA)
        .rdd.map(count_row)
        .toDF(VIEW_SCHEMA)
    )
    assert sorted(archive.repair_warehouse(warehouse, archive_df).collect()) == [
        (date(2025, 4, 1), 1, 0, 0, 1),
        (date(2025, 4, 14), 2, 1, 0, 2),
    ]
    assert rows_read.value == 2 * 3
    assert {file.split("/")[-2] for file in joined_files} == {"view_date=2025-04-14"}


def test_repair_and_comparison_agree_on_edge_case_rows(spark, tmp_path):
    null_row = dict.fromkeys(VIEW_SCHEMA.names)
    nan_row = view(ad_revenue=float("nan"))
    archive_rows = [null_row, null_row, nan_row, view(ad_revenue=0.0), view(genre="")]
    warehouse_rows = [
        null_row,
        null_row,
        null_row,
        nan_row,
        view(ad_revenue=-0.0),
        view(genre=None),
    ]
    archive_df = make_df(spark, archive_rows, VIEW_SCHEMA)
    warehouse = archive.open_dated_views_table(spark, str(tmp_path))
    warehouse.append(
        archive.with_view_date(make_df(spark, warehouse_rows, VIEW_SCHEMA))
    )

    expected = {(None, 2, 0, 1), (date(2025, 4, 14), 3, 1, 1)}
    assert (
        set(archive.compare_sinks(archive_df, warehouse.read()).collect()) == expected
    )
    report = archive.repair_warehouse(warehouse, archive_df).collect()
    assert set(report) == {(*row, row[1]) for row in expected}
