"""Tests for readers, sinks and tables. File contents and connection settings are synthetic."""

from collections import Counter
from datetime import date, datetime
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.types import StructType

from airtime import workspace
from airtime.operators.changes import ChangelogTable, compact_partitions, read_table
from airtime.operators.keyed import last_per_key
from airtime.operators.upsert import upsert
from airtime.reports.stores import lookup_store_contacts
from airtime.schemas import RAW_TABLES, RECORD_SCHEMA
from airtime.session import session_settings
from airtime.sources import catalog, filesystem
from airtime.sources.csv_files import read_csv, register_raw_table, write_csv
from airtime.sources.deliveries import DeliveryFolder
from airtime.sources.endpoints import Endpoint
from airtime.sources.records import as_records, publish_records
from airtime.sources.sinks import (
    DatabaseSink,
    FolderSink,
    SinkFailure,
    TableSink,
    fan_out,
)
from airtime.sources.uploads import read_upload_lines, explode_upload_lines
from airtime.sources.versioned import Step, VersionedTable
from tests.tables import BOM, make_df

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
AMOUNTS_SCHEMA = "id string, day date, amount double"


@pytest.fixture
def table(spark, tmp_path):
    target = VersionedTable.create(
        spark, str(tmp_path / "t"), StructType.fromDDL(AMOUNTS_SCHEMA), "day"
    )
    target.append(
        make_df(
            spark,
            [("a", MONDAY, 1.0), ("b", MONDAY, 2.0), ("a", TUESDAY, 3.0)],
            AMOUNTS_SCHEMA,
        )
    )
    return target


@pytest.fixture
def database():
    """Return a JDBC endpoint for a table in an embedded Derby database; no port is opened."""
    return Endpoint.jdbc(
        f"jdbc:derby:memory:{workspace.unique_name('test')};create=true", "t"
    )


def test_upsert_updates_to_null_inserts_and_preserves_other_partitions(spark, table):
    tuesday_files = table.read([TUESDAY]).inputFiles()
    upsert(
        table,
        make_df(spark, [("a", MONDAY, None), ("c", MONDAY, 5.0)], AMOUNTS_SCHEMA),
        ["id", "day"],
    )
    assert {row[:2]: row.amount for row in table.read().collect()} == {
        ("a", MONDAY): None,
        ("b", MONDAY): 2.0,
        ("c", MONDAY): 5.0,
        ("a", TUESDAY): 3.0,
    }
    assert table.read([TUESDAY]).inputFiles() == tuesday_files
    assert table.read(version=1).agg(F.sum("amount")).first()[0] == 6.0


@pytest.mark.parametrize("broadcast_limit, compared_rows", [("10m", 2), ("-1", 3)])
def test_upsert_compares_only_matched_rows_when_keys_can_be_broadcast(
    spark, table, monkeypatch, broadcast_limit, compared_rows
):
    def last_per_key_spy(df, *args):
        assert df.count() == compared_rows
        return last_per_key(df, *args)

    monkeypatch.setattr("airtime.operators.upsert.last_per_key", last_per_key_spy)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        upsert(
            table, make_df(spark, [("a", MONDAY, 7.0)], AMOUNTS_SCHEMA), ["id", "day"]
        )
    assert sorted(table.read([MONDAY]).collect()) == [
        ("a", MONDAY, 7.0),
        ("b", MONDAY, 2.0),
    ]


@pytest.mark.parametrize("updates", [[("a", MONDAY, 1.0)] * 2, [(None, MONDAY, 1.0)]])
def test_upsert_rejects_duplicate_or_null_keys_before_writing(spark, table, updates):
    with pytest.raises(ValueError, match="unique"):
        upsert(table, make_df(spark, updates, AMOUNTS_SCHEMA), ["id", "day"])
    assert table.version == 1


_AMOUNT_ROW_STRATEGY = st.tuples(
    st.sampled_from("ab"), st.sampled_from([MONDAY, TUESDAY, None]), st.floats(0, 9)
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(st.lists(_AMOUNT_ROW_STRATEGY, max_size=5), min_size=2, max_size=2))
def test_ordered_upserts_are_commutative_and_idempotent(spark, batches):
    table_path = workspace.scratch_folder(spark, "test")
    target = VersionedTable.create(
        spark, table_path, StructType.fromDDL(AMOUNTS_SCHEMA), "day"
    )
    for batch in [*batches, batches[0]]:
        upsert(
            target,
            make_df(spark, batch, AMOUNTS_SCHEMA),
            ["id", "day"],
            order_by=["amount"],
        )
    expected = {
        row[:2]: row[2] for row in sorted(sum(batches, []), key=lambda row: row[2])
    }
    assert Counter(target.read().collect()) == Counter(
        (*key, amount) for key, amount in expected.items()
    )


def test_failed_write_or_validation_leaves_table_unchanged(table):
    def fail_validation(staged_df):
        raise RuntimeError(f"{staged_df.count()} rows are too few")

    before = sorted(table.read().collect())
    with pytest.raises(PySparkException):
        table.replace(table.read().withColumn("amount", raise_error("lost executor")))
    with pytest.raises(RuntimeError, match="1 rows"):
        table.replace(table.read([TUESDAY]), before_commit=fail_validation)
    assert sorted(table.read().collect()) == before


def test_concurrent_write_conflict_fails_second_commit(table):
    with pytest.raises(FileExistsError):
        table.replace(table.read([MONDAY]), before_commit=table.append)
    assert table.read().count() == 5


def test_append_is_idempotent_per_batch(table):
    tuesday_df = table.read([TUESDAY])
    for step in [
        Step("a", 0),
        Step("a", 0),
        Step("a", 1),
        Step("b", 0),
        Step("a", 0),
        Step("a", 2),
    ]:
        table.append(tuesday_df, step)
    assert table.version == 5 and table.read([TUESDAY]).count() == 5


def test_compaction_rewrites_only_fragmented_partitions(table):
    monday_files = table.read([MONDAY]).inputFiles()
    table.append(table.read([TUESDAY]))
    compact_partitions(table, most_appends=1)
    assert table.read().count() == 4 and len(table.read([TUESDAY]).inputFiles()) == 1
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_row_counts_use_parquet_footers_of_current_files(spark, tmp_path, capsys):
    table = VersionedTable.create(spark, str(tmp_path), AMOUNTS_SCHEMA, "day")
    with table.row_counts() as counts:
        assert counts.collect() == []
    table.append(
        make_df(
            spark,
            [("a", day, 1.0) for day in (MONDAY, TUESDAY, None, None)],
            AMOUNTS_SCHEMA,
        )
    )
    table.append(make_df(spark, [(None, MONDAY, None)] * 2, AMOUNTS_SCHEMA))
    table.replace(make_df(spark, [("b", TUESDAY, 2.0)] * 3, AMOUNTS_SCHEMA), [TUESDAY])
    with table.row_counts() as counts:
        assert set(counts.collect()) == {
            (MONDAY, 1),
            (MONDAY, 2),
            (TUESDAY, 3),
            (None, 2),
        }
        counts.explain("formatted")
    assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out


def test_changelog_writes_only_changed_rows(spark, tmp_path):
    changelog = ChangelogTable.create(spark, str(tmp_path), AMOUNTS_SCHEMA, "day")
    rows = [("a", MONDAY, 1.0), (None, MONDAY, 2.0), ("c", MONDAY, 3.0)]
    changelog.exchange(
        changelog.read(), make_df(spark, rows, AMOUNTS_SCHEMA), Step("s", 0)
    )
    matched_df = changelog.matching(
        make_df(spark, [("a", MONDAY), (None, MONDAY)], "id string, day date")
    )
    for _ in range(2):
        changelog.exchange(
            matched_df,
            make_df(spark, [rows[0], (None, MONDAY, 5.0)], AMOUNTS_SCHEMA),
            Step("s", 1),
        )
    assert Counter(changelog.read().collect()) == Counter(
        [rows[0], rows[2], (None, MONDAY, 5.0)]
    )
    assert changelog.changes.read().count() == 3 + 2


def test_empty_changelog_skips_aggregation_for_distinct_rows(
    spark, tmp_path, monkeypatch, capsys
):
    aggregation_flags = []
    original_append = VersionedTable.append

    def append_spy(table, df, *args):
        df.explain()
        aggregation_flags.append("Aggregate" in capsys.readouterr().out)
        original_append(table, df, *args)

    monkeypatch.setattr(VersionedTable, "append", append_spy)
    changelog = ChangelogTable.create(spark, str(tmp_path), AMOUNTS_SCHEMA, "day")
    for batch_id in range(2):
        rows = [(None, None, None), ("a", MONDAY, float(batch_id))]
        changelog.exchange(
            changelog.read(),
            make_df(spark, rows, AMOUNTS_SCHEMA),
            Step("s", batch_id),
            is_distinct=True,
        )
        assert Counter(read_table(spark, str(tmp_path)).collect()) == Counter(rows)
    assert aggregation_flags == [False, True]


def test_changelog_read_aggregates_only_partitions_with_multiple_writes(
    spark, tmp_path, capsys
):
    changelog = ChangelogTable.create(spark, str(tmp_path), AMOUNTS_SCHEMA, "day")
    unchanged_rows = [("a", MONDAY, 1.0), ("a", MONDAY, 1.0), (None, None, None)]
    before = ("b", TUESDAY, 2.0)
    after = ("b", TUESDAY, 3.0)
    changelog.exchange(
        changelog.read(),
        make_df(spark, [*unchanged_rows, before], AMOUNTS_SCHEMA),
        Step("s", 0),
    )
    read_table(spark, str(tmp_path)).explain()
    first_plan = capsys.readouterr().out
    changelog.exchange(
        changelog.read([TUESDAY]), make_df(spark, [after], AMOUNTS_SCHEMA), Step("s", 1)
    )
    assert Counter(read_table(spark, str(tmp_path)).collect()) == Counter(
        {*unchanged_rows, after}
    )
    assert "Exchange" not in first_plan


def test_register_points_catalog_table_at_latest_version(spark, table, tmp_path):
    name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.figures"
    for rows in (
        [("x", None, 1.0), ("y", MONDAY, 2.0)],
        [("z", None, 3.0)],
        [("w", TUESDAY, 4.0)],
    ):
        table.replace(make_df(spark, rows, AMOUNTS_SCHEMA))
        table.register(name)
        assert sorted(spark.table(name).select("id", "day", "amount").collect()) == rows


def test_catalog_table_appends_by_column_name_and_supports_schema_evolution(
    spark, tmp_path
):
    name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.figures"
    for _ in range(2):
        catalog.create_table(
            spark, name, StructType.fromDDL(AMOUNTS_SCHEMA), str(tmp_path / "it's")
        )
        catalog.append_table(make_df(spark, [(1, "a")], "amount int, id string"), name)
    new_column_df = make_df(spark, [("b", "EUR")], "id string, currency string")
    with pytest.raises(ValueError, match="currency"):
        catalog.append_table(new_column_df, name)
    catalog.evolve_schema(spark, name, new_column_df.schema)
    catalog.append_table(new_column_df, name)
    assert sorted(spark.table(name).collect()) == [("a", None, 1.0, None)] * 2 + [
        ("b", None, None, "EUR")
    ]
    with pytest.raises(TypeError, match="amount"):
        catalog.evolve_schema(spark, name, StructType.fromDDL("amount string"))


def test_sql_can_reference_dataframes_by_name(spark):
    assert (
        catalog.query_views(
            spark, "SELECT sum(id) FROM {ids}", ids=spark.range(4)
        ).first()[0]
        == 6
    )


def test_csv_supports_schema_inference_and_table_registration(spark, tmp_path):
    rows = [(' say "a,b" \\', MONDAY, 1.5), ("", TUESDAY, None)]
    path = str(tmp_path / "csv")
    rows.append(("\uffff", TUESDAY, 2.0))
    write_csv(make_df(spark, rows, AMOUNTS_SCHEMA).coalesce(1), path, header=True)
    assert read_csv(spark, path).collect() == rows
    name = f"{catalog.create_scratch_database(spark, str(tmp_path))}.raw"
    register_raw_table(spark, name, path)
    assert spark.table(name).first() == rows[0]


def test_register_raw_table_updates_location_but_rejects_name_conflicts(
    spark, tmp_path
):
    database = catalog.create_scratch_database(spark, str(tmp_path))
    for count in (2, 5, 2):
        path = tmp_path / f"{count} rows"
        if not path.exists():
            write_csv(spark.range(count), str(path), header=True)
        register_raw_table(spark, f"{database}.raw", str(path))
        assert spark.table(f"{database}.raw").count() == count
    spark.range(1).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="taken"):
        register_raw_table(spark, f"{database}.managed", str(path))


def test_table_sink_rejects_incompatible_existing_table(spark, tmp_path):
    database = catalog.create_scratch_database(spark, str(tmp_path))
    df = spark.range(5)
    unpartitioned_path = str(tmp_path / "flat")
    sink_path = str(tmp_path / "its own")
    for batch_id in range(2):
        TableSink.create(spark, f"{database}.own", df.schema, sink_path)(
            df, Step("s", batch_id)
        )
    assert spark.table(f"{database}.own").count() == 10
    catalog.create_table(spark, f"{database}.flat", df.schema, unpartitioned_path)
    for name in ("flat", "own"):
        with pytest.raises(ValueError, match="exists"):
            TableSink.create(spark, f"{database}.{name}", df.schema, unpartitioned_path)


def test_uploads_are_read_recursively_and_tagged_with_top_level_folder(spark, tmp_path):
    for path in (
        "logs/a.csv",
        "logs/2025-04/day=1/b.csv",
        "a +/deep/c.csv",
        "loose.csv",
    ):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path[-5:])
    lines = read_upload_lines(spark, str(tmp_path)).select("line", "folder")
    expected = {
        "a.csv": "logs",
        "b.csv": "logs",
        "c.csv": "a +",
        "e.csv": tmp_path.name,
    }
    assert dict(lines.collect()) == expected
    assert (
        read_upload_lines(spark, str(tmp_path), "logs")
        .filter("folder = 'logs'")
        .count()
        == 2
    )


def test_delivery_line_numbers_preserve_order_across_file_splits(spark, tmp_path):
    lines = "".join(f"CH001,One,01-03-2025,{amount}\n" for amount in range(500))
    (tmp_path / "a.csv").write_text("channel_id,channel_name,date,ad_revenue\n" + lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = DeliveryFolder(str(tmp_path)).read(spark).orderBy("line_no").collect()
    assert [row.ad_revenue for row in actual] == [str(amount) for amount in range(500)]


def test_upload_lines_from_disk_match_landing_table(spark, tmp_path):
    content = (
        BOM + '\r\n\na,"b"\r\n' + 'x\ry,1\n\n"1,2",\r\n"broken\n' * 200 + "last,line"
    )
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "one.csv").write_bytes(content.encode())
    landing_df = make_df(
        spark,
        [(1, "logs", datetime(2025, 4, 14), content)],
        RAW_TABLES["landing_files"],
    )
    columns = ["folder", "line", "is_header", "header", "has_good_header", "fields"]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        disk_rows = (
            read_upload_lines(spark, str(tmp_path))
            .orderBy("position")
            .select(*columns)
            .collect()
        )
    assert (
        disk_rows
        == explode_upload_lines(landing_df)
        .orderBy("position")
        .select(*columns)
        .collect()
    )


def test_published_records_get_unique_sequence_numbers(spark, tmp_path):
    endpoint = Endpoint.parquet(str(tmp_path / "records"))
    for _ in range(2):
        publish_records(
            make_df(
                spark, [("k", b"1"), ("k", b"2")], "partition_key string, data binary"
            ),
            endpoint,
        )
    assert len({row.sequence_number for row in endpoint.read(spark).collect()}) == 4


def test_kafka_columns_map_to_record_schema(spark):
    kafka_df = spark.sql(
        "SELECT binary('k') key, binary('v') value, 1 partition, 5L offset, "
        "TIMESTAMP '2025-04-14 10:00:00' timestamp"
    )
    records = as_records(kafka_df, "kafka")
    assert records.schema.toNullable() == RECORD_SCHEMA
    assert records.first() == (2**47 + 5, datetime(2025, 4, 14, 10), "k", b"v")


def test_folder_sink_writes_are_atomic_and_idempotent(spark, tmp_path):
    sink = FolderSink(str(tmp_path / "out"))
    df = spark.range(5)
    with pytest.raises(PySparkException):
        sink(
            df.select(when(col("id") < 4, 1).otherwise(raise_error("full"))), Step("s")
        )
    assert sink.read(spark, df.schema).isEmpty()
    for step in (Step("s"), Step("s"), Step("another stream")):
        sink(df, step)
    assert sink.read(spark, df.schema).count() == 10


@pytest.mark.parametrize("lost", ["part-00001*", "_FILES"])
def test_replay_recovers_partially_renamed_batch_exactly_once(spark, tmp_path, lost):
    sink = FolderSink(str(tmp_path))
    df = spark.range(10, numPartitions=3)
    sink(df, Step("s"))
    next(tmp_path.glob(f"s-*/{lost}")).unlink()
    for _ in range(2):
        sink(df, Step("s"))
    assert sorted(sink.read(spark, df.schema).collect()) == df.collect()
    assert len(list(tmp_path.glob("_replaced*"))) == 1


def test_database_sink_completes_partial_batch_without_duplicates(spark, database):
    DatabaseSink(database, "id")(spark.range(3), Step("s", 0))
    restarted_sink = DatabaseSink(database, "id")
    restarted_sink(spark.range(6), Step("s", 0))
    restarted_sink(spark.range(6, 8), Step("s", 1))
    assert sorted(row.id for row in database.read(spark).collect()) == list(range(8))


def test_contact_lookup_uses_predicate_pushdown(spark, database, capsys):
    database.append(
        make_df(spark, [(1, "a"), (1, None), (2, "b")], RAW_TABLES["store_manager"])
    )
    contacts = lookup_store_contacts(spark, database, 1)
    assert Counter(contacts.collect()) == Counter([(1, "a"), (1, None)])
    contacts.explain()
    assert "*EqualTo(store_id,1)" in capsys.readouterr().out


def test_endpoint_repr_hides_credentials():
    assert "made-up" not in repr(Endpoint.jdbc("jdbc:none", "t", password="made-up"))


def test_fan_out_tries_all_sinks_and_raises_only_for_required_sinks():
    def failing_sink(batch, step):
        raise OSError("down")

    written_steps = []
    sinks = {
        "first": failing_sink,
        "second": lambda batch, step: written_steps.append(step),
    }
    with pytest.raises(SinkFailure, match="first"):
        fan_out(None, Step("s"), sinks)
    fan_out(None, Step("s"), sinks, optional=["first"])
    assert len(written_steps) == 2


def test_scratch_tables_use_session_checkpoint_dir(spark):
    (file_path,) = workspace.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_cleanup_deletes_intermediate_tables_and_keeps_result(spark):
    with workspace.Scratch(spark, "test") as scratch:
        intermediate_df = scratch.store(spark.range(3, numPartitions=1))
        result_df = workspace.materialize(intermediate_df)
    assert (
        not filesystem.exists(spark, *intermediate_df.inputFiles())
        and result_df.count() == 3
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(mock_spark, "test")
