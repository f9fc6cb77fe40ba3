"""Test incremental crawls of headerless CSV directory trees. File contents are synthetic."""

from datetime import date, datetime

import pytest

from airtime.plans.archive_crawl import crawl_stream_archive
from airtime.sources import catalog
from airtime.sources.folder_tree import FolderTree


@pytest.fixture
def name(spark, tmp_path):
    return f"{catalog.create_scratch_database(spark, str(tmp_path))}.`lines`"


@pytest.fixture
def crawl(spark, tmp_path, name):
    """Provide a helper that writes files, crawls their root and returns the registered table."""

    def add_and_crawl(files, root_dir="the tree"):
        for path, text in files.items():
            file = tmp_path / root_dir / path
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(text)
        crawl_stream_archive(
            spark, str(tmp_path / root_dir), name, str(tmp_path / "statistics")
        )
        return spark.table(name)

    return add_and_crawl


def test_recrawl_adds_partitions_and_widens_types(spark, crawl, name):
    df = crawl(
        {"day=2025-04-14/hour=3/a.csv": '1,2025-03-09 02:30:00,TRUE\r\n"2",,""\n'}
    )
    day = date(2025, 4, 14)
    assert sorted(df.collect()) == [
        (1, datetime(2025, 3, 9, 2, 30), True, day, 3),
        (2, None, None, day, 3),
    ]
    assert crawl({"day=2025-04-14/hour=04/a.csv": "3,,false"}).count() == 3
    df = crawl({"day=2025-04-14/hour=3/b.csv": '4.5,,,"x,""y"""'})
    expected_types = ["double", "timestamp_ntz", "boolean", "string", "date", "int"]
    assert [dtype for _, dtype in df.dtypes] == expected_types
    assert df.filter("col0 = 4.5").first().col3 == 'x,"y"' and df.count() == 4
    assert sorted(spark.sql(f"SHOW PARTITIONS {name}").collect()) == [
        ("day=2025-04-14/hour=3",),
        ("day=2025-04-14/hour=4",),
    ]


def test_recrawl_of_unchanged_files_writes_nothing(crawl, tmp_path):
    crawl({"a/1.csv": "1\n1\n", "a/blank.csv": "\n\n", "b/empty.csv": ""})
    paths_before = set(tmp_path.rglob("*"))
    assert crawl({}).collect() == [(1, "a"), (1, "a")]
    assert set(tmp_path.rglob("*")) == paths_before


def test_files_at_every_depth_are_read_once(crawl):
    files = {"top.csv": "1", "a b+%/mid.csv": "2", "a b+%/07/low.csv": "3"}
    expected = [(1, None, None), (2, "a b+%", None), (3, "a b+%", 7)]
    for new_files in (files, {}):
        assert sorted(crawl(new_files).collect()) == expected


def test_parses_padded_integers_and_reinfers_schema_of_rewritten_file(
    spark, crawl, name
):
    assert crawl({"n=1/a.csv": "x, a"}).collect() == [("x", " a", 1)]
    for changed_files in ({"n=1/a.csv": " 7 , a"}, {}):
        assert crawl(changed_files).collect() == [(7, " a", 1)]
    assert crawl({"n=1/a.csv": "8000, a"}).collect() == [(8000, " a", 1)]
    assert spark.catalog.getTable(name).tableType == "EXTERNAL"


def test_crawling_new_root_updates_table_location(crawl, tmp_path):
    crawl({"n=1/a.csv": "1"}, "first")
    assert crawl({"n=1/a.csv": "2"}, "second").collect() == [(2, 1)]
    assert (tmp_path / "first" / "n=1" / "a.csv").exists()


def test_rejects_name_conflict_with_unrelated_table(spark, crawl, name):
    spark.range(3).write.saveAsTable(name)
    with pytest.raises(ValueError, match="is taken"):
        crawl({"a.csv": "1"})
    assert spark.table(name).count() == 3


@pytest.mark.parametrize(
    "folders, levels",
    [
        (["h=3", "h=03"], "struct<h:string>"),
        (["d=2025-02-31"], "struct<d:string>"),
        (["a=1", "b=1"], "struct<partition_0:string>"),
        (["col0=1/n=1/n=2"], "struct<partition_0:string,n:int,partition_2:string>"),
        (["n=1", f"n={catalog.NULL_PARTITION}"], "struct<n:int>"),
    ],
)
def test_partition_names_and_types_are_inferred_only_when_safe(folders, levels):
    assert (
        FolderTree.of("root", folders, taken=["col0"]).levels.simpleString() == levels
    )
