"""Load the export into the revenue table, merge deliveries, and query earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct
from pyspark.sql.types import StringType, StructField, StructType

from airtime.entities.revenue import (
    CHANNEL_DAY_KEY,
    DELIVERY_ORDER,
    booked_revenue,
    get_latest_lines,
    get_ordering_columns,
    get_rejected_lines,
    usable_lines,
)
from airtime.functions.clock import timestamp_literal
from airtime.operators.upsert import append_new, upsert
from airtime.schemas import DELIVERY_SCHEMA, REVENUE_SCHEMA
from airtime.sources import catalog
from airtime.sources.dataset import read_raw_table
from airtime.sources.deliveries import DeliverySource, ResentDeliveries
from airtime.sources.versioned import Step, VersionedTable
from airtime.workspace import cached, scratch_folder

# Each row tracks its source delivery line. Export rows have none, so any delivery overrides them.
REVENUE_TABLE_SCHEMA = StructType(
    [
        *REVENUE_SCHEMA,
        *(DELIVERY_SCHEMA[name] for name in DELIVERY_ORDER),
        StructField("file_path", StringType()),
    ]
)

# Join channels after aggregating, when there is only one row per channel and month.
_MONTHLY_STATEMENTS_SQL = """
    WITH months AS (
        SELECT channel_id, trunc(date, 'month') AS month_start,
               max_by(channel_name, date) AS channel_name, count(*) AS days,
               sum(TRY_CAST(ad_revenue AS DECIMAL(18, 2))::DECIMAL(38, 2)) AS booked_revenue
        FROM {revenue}
        GROUP BY ALL)
    SELECT channel_id, month_start, months.channel_name, language, days, booked_revenue
    FROM months LEFT JOIN {{channels}} USING (channel_id)"""


def open_revenue_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open or create the revenue table, partitioned by date."""
    return VersionedTable.create(spark, path, REVENUE_TABLE_SCHEMA, partition_by="date")


def load_export(
    table: VersionedTable, daily_revenue: DataFrame, step: Step | None = None
) -> None:
    """Upsert the revenue export without overwriting rows that came from a delivery."""
    upsert(
        table,
        booked_revenue(daily_revenue),
        CHANNEL_DAY_KEY,
        get_ordering_columns(table.read([])),
        step,
    )


def merge_deliveries(
    table: VersionedTable, deliveries: DataFrame, step: Step | None = None
) -> None:
    """Upsert each channel-day's channel name and amount from its latest valid delivery line."""
    upsert(
        table,
        usable_lines(deliveries),
        CHANNEL_DAY_KEY,
        get_ordering_columns(table.read([])),
        step,
    )


class CatalogRevenueTable:
    """The revenue table at ``path``, registered as ``name`` and synced after each load or merge.

    A name already used by another table is rejected before any rows are written.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.name = name
        self._table = open_revenue_table(spark, path)
        self._shown_version = 0
        self._show_current_rows()

    def load(self, daily_revenue: DataFrame) -> None:
        """Load an export with ``load_export`` and sync the catalog."""
        load_export(self._table, daily_revenue)
        self._show_current_rows()

    def merge(self, deliveries: DataFrame) -> None:
        """Merge raw delivery lines with ``merge_deliveries`` and sync the catalog."""
        merge_deliveries(self._table, deliveries)
        self._show_current_rows()

    def query(self, sql: str, **dataframes: DataFrame) -> DataFrame:
        """Run SQL that references the table by name and ``dataframes`` as ``{keyword}``."""
        return catalog.query_views(self._table.spark, sql, **dataframes)

    def monthly_statements(self, channels: DataFrame) -> DataFrame:
        """Return each channel-month's latest name, language, day count and revenue to the cent."""
        return self.query(
            _MONTHLY_STATEMENTS_SQL.format(revenue=self.name), channels=channels
        )

    def _show_current_rows(self) -> None:
        self._table.register(self.name, self._shown_version)
        self._shown_version = self._table.version


def store_rejects(deliveries: DataFrame, path: str) -> None:
    """Append rejected lines to the table at ``path``, skipping deliveries it already contains."""
    append_new(path, get_rejected_lines(deliveries), "delivery_id")


def merge_daily_revenue(
    spark: SparkSession,
    source: DeliverySource,
    target_path: str,
    rejects_path: str,
    name: str | None = None,
) -> None:
    """Merge all revenue files from ``source`` into the table at ``target_path``.

    Lines without a channel or a parseable date are written to ``rejects_path``. Only date
    partitions with updates are rewritten, and the job is idempotent, including after a failure.
    If ``name`` is given, the merged table is registered under it in the catalog.
    """
    table = open_revenue_table(spark, target_path)
    with cached(source.read(spark)) as deliveries:
        store_rejects(deliveries, rejects_path)
        merge_deliveries(table, deliveries)
    if name:
        table.register(name)


def merge_into_catalog_table(deliveries: DataFrame, name: str, using: str) -> None:
    """Merge deliveries with ``MERGE INTO``, for table formats such as Iceberg or Delta.

    The table is created if missing. It stores only the four revenue columns, so it cannot detect
    out-of-order deliveries: pass all deliveries at once, or pass them in arrival order.
    """
    spark = deliveries.sparkSession
    catalog.create_table(spark, name, REVENUE_SCHEMA, partition_by="date", using=using)
    merge_condition = expr(
        " AND ".join(f"updates.{key} = {name}.{key}" for key in CHANNEL_DAY_KEY)
    )
    updates = (
        get_latest_lines(deliveries).select(*REVENUE_SCHEMA.names).alias("updates")
    )
    updates.mergeInto(
        name, merge_condition
    ).whenMatched().updateAll().whenNotMatched().insertAll().merge()


def compare_versions(table: VersionedTable, earlier_version: int) -> DataFrame:
    """Compare daily row counts and revenue with an earlier version, and count restated rows."""
    snapshot = table.read(version=earlier_version).select(
        *CHANNEL_DAY_KEY, struct("ad_revenue").alias("then")
    )
    is_restated = col("then").isNotNull() & ~col("ad_revenue").eqNullSafe(
        col("then.ad_revenue")
    )
    return (
        table.read()
        .join(snapshot, list(CHANNEL_DAY_KEY), "left")
        .groupBy("date")
        .agg(
            count("then").alias("rows_then"),
            count("*").alias("rows_now"),
            F.sum("then.ad_revenue").alias("revenue_then"),
            F.sum("ad_revenue").alias("revenue_now"),
            count_if(is_restated).alias("restated_rows"),
        )
    )


def run_merge_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, merge all deliveries as CSV files, and return the revenue table."""
    folder = scratch_folder(spark, "revenue")
    table = open_revenue_table(spark, f"{folder}/revenue")
    load_export(table, read_raw_table(spark, data_dir, "daily_revenue"))
    source = ResentDeliveries.write(
        read_raw_table(spark, data_dir, "revenue_deliveries"), f"{folder}/landing"
    )
    merge_daily_revenue(spark, source, table.path, f"{folder}/rejects")
    return table.read().select(*REVENUE_SCHEMA.names)


def run_query_merged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the merged revenue table through the catalog for each channel's monthly statement."""
    folder = scratch_folder(spark, "revenue")
    table_name = f"{catalog.create_scratch_database(spark, folder)}.ad_revenue"
    revenue = CatalogRevenueTable(spark, table_name, f"{folder}/revenue")
    revenue.load(read_raw_table(spark, data_dir, "daily_revenue"))
    revenue.merge(read_raw_table(spark, data_dir, "revenue_deliveries"))
    return revenue.monthly_statements(
        read_raw_table(spark, data_dir, "channel_metadata")
    )


def run_revenue_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2025-04-12 00:00:00"
) -> DataFrame:
    """Compare daily revenue totals at ``as_of`` with the current totals."""
    deliveries = read_raw_table(spark, data_dir, "revenue_deliveries")
    landed_by_cutoff = col("landed_at") <= timestamp_literal(as_of)
    table = open_revenue_table(spark, scratch_folder(spark, "revenue"))
    load_export(table, read_raw_table(spark, data_dir, "daily_revenue"))
    merge_deliveries(table, deliveries.filter(landed_by_cutoff))
    as_of_version = table.version
    merge_deliveries(table, deliveries.filter(~landed_by_cutoff))
    return compare_versions(table, as_of_version)
