"""Test the CLI end to end, from uploaded files to query results. File contents are synthetic."""

import json
from collections import Counter

import pytest

from airtime.cli import main
from airtime.sources.sinks import FolderSink
from airtime.sources.versioned import VersionedTable
from airtime.streaming.ingest import WAREHOUSE_SCHEMA
from airtime.workspace import unique_name
from tests.tables import VALID_LINE, VIEW_HEADER, line

RUN_ONCE_ARGS = "--checkpoint @progress --once"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``@`` in the command to the test's temp directory."""
    return lambda command, *args: main(
        [*command.replace("@", f"{tmp_path}/").split(), *args]
    )


def write_upload(tmp_path, folder, *lines):
    (tmp_path / "uploads" / folder).mkdir(parents=True)
    (tmp_path / "uploads" / folder / "one.csv").write_text("\n".join(lines))


def test_logs_are_published_ingested_and_queried(spark, run, tmp_path):
    write_upload(
        tmp_path,
        "viewership_logs",
        VIEW_HEADER,
        VALID_LINE,
        VALID_LINE,
        line(region="West"),
    )
    table = unique_name("views")
    run("publish @uploads @stream @rejects")
    run(
        f"ingest @stream @warehouse @archive @quarantine {RUN_ONCE_ARGS} --table {table}"
    )
    run(
        "query-archive @archive --output @answer",
        "SELECT region, count(*) FROM archived_views GROUP BY 1",
    )
    run("compact @archive @compacted")
    assert sorted(spark.read.parquet(f"{tmp_path}/answer").collect()) == [
        ("North", 2),
        ("West", 1),
    ]
    assert spark.table(table).count() == 3
    assert VersionedTable(spark, f"{tmp_path}/compacted").read().count() == 3
    run("compare @archive @warehouse --output @differences")
    assert spark.read.parquet(f"{tmp_path}/differences").first()[1:] == (3, 0, 0)


def test_date_partitioned_warehouse_is_repaired_from_archive(spark, run, tmp_path):
    write_upload(tmp_path, "viewership_logs", VIEW_HEADER, VALID_LINE)
    run("publish @uploads @stream @rejects")
    run(f"ingest @stream @warehouse @archive @quarantine {RUN_ONCE_ARGS} --by-date")
    warehouse = VersionedTable(spark, f"{tmp_path}/warehouse")
    warehouse.append(warehouse.read())
    run("repair @archive @warehouse --output @report")
    assert warehouse.read().count() == 1


def test_warehouse_is_backfilled_after_archive_only_ingest(spark, run, tmp_path):
    write_upload(
        tmp_path,
        "viewership_logs/2025-04",
        VIEW_HEADER,
        VALID_LINE,
        line(duration_minutes="7m"),
    )
    run("publish @uploads @stream @rejects")
    for _ in range(2):
        run(f"ingest @stream none @archive @quarantine {RUN_ONCE_ARGS}")
        run("replay @quarantine @stream @replayed")
    spark.sql("SELECT 99 AS duration_minutes").write.parquet(
        f"{tmp_path}/warehouse/stray"
    )
    for report, expected_repairs in (("first", 3), ("second", 0)):
        run(f"repair @archive @warehouse --output @{report}")
        assert spark.read.parquet(f"{tmp_path}/{report}").count() == expected_repairs
    restored = (
        FolderSink(f"{tmp_path}/warehouse").read(spark, WAREHOUSE_SCHEMA).collect()
    )
    assert Counter(row.duration_minutes for row in restored) == Counter([42, None, 7])


def test_raw_files_are_crawled_loaded_and_merged(spark, run, tmp_path):
    write_upload(
        tmp_path,
        "ad_revenue",
        "channel_id,channel_name,date,ad_revenue",
        "C,One,2025-03-01,5",
    )
    write_upload(
        tmp_path,
        "channel_metadata",
        "channel_id,channel_name,genre,language,launch_year",
        "C,,,,2001",
    )
    write_upload(
        tmp_path,
        "demographics",
        "user_id,gender,age_group,region,subscription_type",
        "17,,,,",
    )
    raw_db = unique_name("raw")
    lake_db = unique_name("lake")
    run(f"crawl @uploads {raw_db} @raw")
    run(f"load-lake {raw_db} @lake --database {lake_db}")
    assert spark.table(f"{lake_db}.channel_metadata").first().launch_year == 2001
    assert spark.table(f"{lake_db}.demographics").first().user_id == "17"

    run("merge-revenue @uploads/ad_revenue @revenue @rejects")
    run(
        f"watch-revenue @uploads/ad_revenue @revenue @stream_rejects {RUN_ONCE_ARGS} --table {lake_db}.merged"
    )
    run(
        "sql @ --stored merged @revenue --output @answer",
        "SELECT ad_revenue FROM {merged}",
    )
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [(5,)]
    assert spark.sql(f"SELECT ad_revenue FROM {lake_db}.merged").collect() == [(5,)]


def test_lookup_source_can_be_configured_from_json_file(run, small_dir, tmp_path):
    source_config = {
        "format": "parquet",
        "options": {"path": f"{small_dir}/store_manager.parquet"},
    }
    (tmp_path / "stores.json").write_text(json.dumps(source_config))
    run(
        f"alerts {small_dir}/inventory_messages.parquet @stores.json @out {RUN_ONCE_ARGS}"
    )
    assert list((tmp_path / "out" / "outbox").glob("*/*.parquet"))


def test_queries_can_be_listed_and_run(run, small_dir, capsys):
    run("list")
    assert "views_by_region" in capsys.readouterr().out
    run(f"query {small_dir} views_by_region")
    assert "Northeast" in capsys.readouterr().out
    run(f"sql {small_dir}", "SELECT min(channel_id) FROM {channel_metadata}")
    assert "CH001" in capsys.readouterr().out
