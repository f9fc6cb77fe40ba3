"""Resumable workflow that loads revenue, merges deliveries and builds the weekly report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from airtime.entities.views import sum_measures
from airtime.functions.clock import week_start
from airtime.plans.revenue_merge import (
    load_export,
    merge_deliveries,
    open_revenue_table,
)
from airtime.plans.stages import stage
from airtime.sources.dataset import read_raw_table
from airtime.sources.versioned import Step, VersionedTable
from airtime.workspace import scratch_folder


def weekly_revenue(revenue: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate booked revenue, channel count and channel-day count by week and channel genre."""
    return (
        revenue.groupBy(week_start("date").alias("week_start"), "channel_id")
        .agg(
            count("*").alias("channel_days"),
            F.sum("ad_revenue").alias("booked_revenue"),
        )
        .join(channels.select("channel_id", "genre"), "channel_id", "left")
        .groupBy("week_start", "genre")
        .agg(
            count("*").alias("channels"),
            *sum_measures("channel_days", "booked_revenue"),
        )
    )


def revenue_workflow(
    daily_revenue: DataFrame,
    deliveries: DataFrame,
    channels: DataFrame,
    folder: str,
    run_number: int = 0,
) -> VersionedTable:
    """Update the channels, revenue and weekly_report tables in ``folder`` and return the report.

    Each table records the run that last modified it. Rerunning with the same ``run_number``
    resumes after the committed stages; a new run requires a higher number.
    """
    spark = daily_revenue.sparkSession
    workflow = f"Revenue workflow {run_number}"
    with stage(workflow, "load"):
        channel_table = VersionedTable.create(
            spark, f"{folder}/channels", channels.schema
        )
        channel_table.replace(channels, step=Step("load", run_number))
        revenue_table = open_revenue_table(spark, f"{folder}/revenue")
        load_export(revenue_table, daily_revenue, Step("load", run_number))
    with stage(workflow, "merge"):
        merge_deliveries(revenue_table, deliveries, Step("merge", run_number))
    with stage(workflow, "report"):
        report = weekly_revenue(revenue_table.read(), channel_table.read())
        report_table = VersionedTable.create(
            spark, f"{folder}/weekly_report", report.schema
        )
        report_table.replace(report, step=Step("report", run_number))
    return report_table


def run_revenue_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow and return the weekly revenue report."""
    return revenue_workflow(
        read_raw_table(spark, data_dir, "daily_revenue"),
        read_raw_table(spark, data_dir, "revenue_deliveries"),
        read_raw_table(spark, data_dir, "channel_metadata"),
        scratch_folder(spark, "workflow"),
    ).read()
