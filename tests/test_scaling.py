"""Tests for the query plan properties that jobs rely on when data is large and skewed."""

import re
from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from airtime.entities.inventory import complete_messages
from airtime.entities.views import filter_not_null, get_valid_views
from airtime.functions.clock import MINUTE
from airtime.models.completion import predict_completion
from airtime.models.programming import optimize_programming
from airtime.operators.intervals import stitch
from airtime.operators.ordered import time_slices, with_previous, with_running_totals
from airtime.operators.skew import lookup_join, salted_join
from airtime.reports import quality, viewing
from airtime.schemas import RAW_TABLES, VIEW_SCHEMA
from airtime.session import session_settings
from airtime.sources.dataset import read_raw_table
from tests.tables import make_df, view


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def skewed(spark):
    """Yield skewed rows (a third on one hot key, a third null) in many uncoalesced partitions."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
    }
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    with session_settings(spark, settings):
        yield spark.range(30_000, numPartitions=60).select(
            key.alias("key"), (col("id") * MINUTE).alias("at")
        )


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


def count_output_and_shuffle_rows(df):
    """Return the output and shuffle row counts for ``df``. Adaptive execution must be disabled."""
    output_count, shuffle_count = len(df.collect()), 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes.extend(node.children().apply(i) for i in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffle_count += node.metrics().apply("shuffleRecordsWritten").value()
    return output_count, shuffle_count


def test_views_by_region_uses_column_pruning_and_partial_aggregation(
    spark, small_dir, plan_of
):
    plan = plan_of(viewing.run_views_by_region(spark, small_dir))
    assert "ReadSchema: struct<region:string>" in plan and "partial_count" in plan


def test_top_shows_applies_limit_before_shuffle(spark, small_dir, plan_of):
    plan = plan_of(viewing.run_top_shows(spark, small_dir))
    assert "row_number(), 3, Partial" in plan and "IsNotNull(show_name)" in plan


def test_session_audit_shuffles_only_ids_and_hashes(spark, small_dir, plan_of):
    plan = plan_of(quality.run_audit_session_ids(spark, small_dir))
    exchanges = " ".join(re.findall(r"\) Exchange\nInput .*", plan))
    assert set(re.findall(r"(\w+)#", exchanges)) & set(VIEW_SCHEMA.names) == {
        "session_id",
        "user_id",
    }
    assert plan.count("ReadSchema") == 1 and "Broadcast" not in plan


def test_filters_do_not_duplicate_parsing_expressions(spark, small_dir, plan_of):
    views = filter_not_null(
        get_valid_views(read_raw_table(spark, small_dir, "viewership_records")),
        "timestamp",
    )
    assert plan_of(views).count("regexp_replace") == 1
    messages = complete_messages(read_raw_table(spark, small_dir, "inventory_messages"))
    assert plan_of(messages.filter("quantity > 0")).count("from_json") == 1


def test_lookup_join_broadcasts_small_lookup_and_otherwise_salts_hot_keys(
    spark, skewed, plan_of
):
    lookup = spark.range(1_000).select(col("id").alias("key"), col("id").alias("value"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert "BroadcastHashJoin" in plan_of(lookup_join(skewed, lookup, "key"))
    salted = lookup_join(skewed, lookup, "key")
    plan = plan_of(salted)
    broadcasts = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan)
    assert "SortMergeJoin" in plan and set(broadcasts) == {"_digest"}
    assert (
        get_max_partition_share(salted)
        < 0.12
        < 0.33
        < get_max_partition_share(skewed.join(lookup, "key", "left"))
    )


def test_salted_join_splits_each_hot_key_by_its_row_count(spark, skewed):
    key = when(col("id") < 15_000, -1).when(col("id") < 16_400, -2).otherwise(col("id"))
    df = spark.range(30_000).withColumn("key", key)
    joined = salted_join(df, df.groupBy("key").count(), "key")
    rows = joined.withColumn("task", spark_partition_id()).collect()
    partitions_per_key = Counter(
        key for key, _ in {(row.key, row.task) for row in rows}
    )
    assert (
        len(rows) == 30_000
        and partitions_per_key[-1] > 12
        and 2 <= partitions_per_key[-2] <= 3
    )


def test_salted_join_deduplicates_lookup_without_extra_shuffle(spark, skewed, plan_of):
    duplicates_df = spark.range(3_000).select(
        (col("id") % 1_000).alias("key"), col("id")
    )
    joined = salted_join(skewed, duplicates_df, "key", "left", one_per_key=True)
    assert joined.count() == skewed.count()
    assert len(re.findall(r"\(\d+\) Exchange", plan_of(joined))) == 2


def test_ordered_operators_spread_hot_key_across_partitions(skewed):
    df = filter_not_null(skewed, "key")
    time_slice = time_slices(df, "key", "at")
    assert (
        get_max_partition_share(with_previous(df, ["key"], ["at"], time_slice)) < 0.06
    )
    assert (
        get_max_partition_share(
            with_running_totals(df, ["key"], ["at"], time_slice, n=lit(1))
        )
        < 0.06
    )


def test_lag_uses_single_shuffle_without_hot_keys(skewed, plan_of):
    df = skewed.filter("key > 0")
    plan = plan_of(with_previous(df, ["key"], ["at"], time_slices(df, "key", "at")))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


def test_interval_merge_aggregates_hot_key_slices_once(skewed, plan_of):
    columns = {"start": col("at"), "end": col("at") + MINUTE, "kind": col("at") % 7}
    intervals = filter_not_null(skewed, "key").withColumns(columns)
    plan = plan_of(stitch(intervals, "key", 30 * MINUTE, measures=["at"]))
    assert (
        len(re.findall(r"hashpartitioning\(key#\w+, kind#\w+, \w+#\w+, 30\)", plan))
        == 1
    )


def test_completion_scoring_does_not_shuffle_training_rows(spark, skewed):
    training_view, scoring_view = (
        view(timestamp=datetime(2025, month, 10)) for month in (3, 4)
    )
    views = make_df(spark, [training_view] * 2_000 + [scoring_view] * 10, VIEW_SCHEMA)
    output_count, shuffle_count = count_output_and_shuffle_rows(
        predict_completion(views, date(2025, 4, 7))
    )
    assert output_count == 10 and 0 < shuffle_count < 100


def test_hourly_schedule_rows_are_not_shuffled(spark, skewed):
    views = [
        view(channel_id=f"C{i}", show_name=show) for i in range(9) for show in "AB"
    ]
    lookups = (
        make_df(spark, [], RAW_TABLES[name])
        for name in ("channel_metadata", "demographics")
    )
    output_count, shuffle_count = count_output_and_shuffle_rows(
        optimize_programming(make_df(spark, views, VIEW_SCHEMA), *lookups)
    )
    assert output_count == 9 * 168 and 0 < shuffle_count < output_count / 2
