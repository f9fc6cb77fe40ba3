"""Tests for rerunning multi-stage workflows after failures. All input files are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from airtime.plans.revenue_merge import CatalogRevenueTable
from airtime.plans.stages import StageFailure
from airtime.plans.viewership_workflow import viewership_workflow
from airtime.schemas import DELIVERY_SCHEMA, RAW_TABLES
from airtime.sources import catalog
from airtime.sources.versioned import VersionedTable
from tests.tables import VALID_LINE, VIEW_HEADER, make_df


def fail(*arguments):
    raise ConnectionError("out of service")


@pytest.fixture
def name(spark, tmp_path):
    return f"{catalog.create_scratch_database(spark, str(tmp_path))}.named"


@pytest.fixture
def upload(tmp_path):
    def write_log(relative_path, *lines):
        log_file = tmp_path / "logs" / relative_path
        log_file.parent.mkdir(parents=True, exist_ok=True)
        log_file.write_text("\n".join([VIEW_HEADER, *lines]))

    return write_log


@pytest.fixture
def reported_views(spark, tmp_path, name):
    def run_workflow(**options):
        report = viewership_workflow(
            spark, f"{tmp_path}/logs", f"{tmp_path}/run", name, **options
        )
        return sum(row.views for row in report.read().collect())

    return run_workflow


def test_logs_are_discovered_recursively_and_published_once(
    spark, tmp_path, upload, reported_views
):
    upload("a.csv", VALID_LINE, VALID_LINE, '"broken')
    assert [reported_views(), reported_views()] == [2, 2]
    upload("2025/04/b.csv", "too,few", "  ")
    assert reported_views() == 4
    assert VersionedTable(spark, f"{tmp_path}/run/rejects").read().count() == 1


def test_records_are_not_republished_after_tracking_write_fails(
    upload, reported_views, monkeypatch
):
    upload("a.csv", VALID_LINE)
    original_append = VersionedTable.append
    with monkeypatch.context() as patch, pytest.raises(StageFailure, match="publish"):
        patch.setattr(
            VersionedTable,
            "append",
            lambda table, df: (
                fail if table.path.endswith("published") else original_append
            )(table, df),
        )
        reported_views()
    upload("b.csv", VALID_LINE, VALID_LINE)
    assert reported_views() == 3


def test_resumed_run_completes_partially_archived_batch(
    spark, tmp_path, name, upload, reported_views, caplog
):
    upload("a.csv", VALID_LINE, VALID_LINE)
    with pytest.raises(StageFailure, match="ingest"):
        reported_views(warehouse=fail)
    assert not spark.catalog.tableExists(name)
    max(
        (tmp_path / "run" / "archive").rglob("*.csv"), key=lambda f: f.stat().st_size
    ).unlink()

    caplog.clear()
    assert reported_views(warehouse=fail, warehouse_is_optional=True) == 2
    assert "writing to warehouse failed" in caplog.text


def test_monthly_statements_reflect_merges_and_round_daily_revenue_to_cents(
    spark, tmp_path, name
):
    revenue_table = CatalogRevenueTable(spark, name, f"{tmp_path}/revenue")
    channels_df = make_df(
        spark, [("A", "Listed", None, "Tamil", None)], RAW_TABLES["channel_metadata"]
    )
    export_rows = [("A", "Old", "2025-03-01", 1.005), ("A", "New", "2025-03-02", 2.675)]
    march = date(2025, 3, 1)
    revenue_table.load(make_df(spark, export_rows * 2, RAW_TABLES["daily_revenue"]))
    statements = revenue_table.monthly_statements(channels_df).collect()
    assert statements == [("A", march, "New", "Tamil", 2, Decimal("3.69"))]

    landed_at = datetime(2025, 4, 8)
    delivery_rows = [
        (1, 1, landed_at, "A", None, "02-03-2025", "5"),
        (1, 2, landed_at, "B", "", "09-03-2025", ""),
    ]
    for _ in range(2):
        revenue_table.merge(make_df(spark, delivery_rows, DELIVERY_SCHEMA))
        assert sorted(revenue_table.monthly_statements(channels_df).collect()) == [
            ("A", march, None, "Tamil", 2, Decimal("6.01")),
            ("B", march, "", None, 1, None),
        ]
