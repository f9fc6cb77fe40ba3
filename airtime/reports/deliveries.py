"""Revenue delivery audits: file validation, merge previews and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    shiftright,
    struct,
    when,
)

from airtime.entities.revenue import (
    CHANNEL_DAY_KEY,
    DELIVERY_ORDER,
    get_booked_amounts,
    booked_revenue,
    has_channel,
    normalize_revenue,
    usable_lines,
)
from airtime.entities.views import sum_measures
from airtime.operators.ordered import with_next, with_previous, with_running_totals
from airtime.operators.skew import is_skewed_key
from airtime.operators.upsert import classify_changes
from airtime.sources.dataset import read_raw_table

_SLICE_LINE_BITS = 16


def audit_revenue_deliveries(deliveries: DataFrame) -> DataFrame:
    """Count missing channels, unparseable dates and amounts, and duplicate keys in each file."""
    per_key = (
        normalize_revenue(deliveries)
        .groupBy("delivery_id", *CHANNEL_DAY_KEY)
        .agg(
            count("*").alias("lines"),
            count_if(isnull("ad_revenue")).alias("bad_amount"),
        )
    )
    has_valid_key = has_channel() & col("date").isNotNull()
    line_count = col("lines")
    counts = {
        "lines": line_count,
        "missing_channel": when(has_channel(), 0).otherwise(line_count),
        "bad_date": when(isnull("date"), line_count).otherwise(0),
        "bad_amount": col("bad_amount"),
        "usable_lines": when(has_valid_key, line_count).otherwise(0),
        "repeated_keys": (has_valid_key & (line_count > 1)).cast("int"),
    }
    error_count = sum(
        map(col, ("missing_channel", "bad_date", "bad_amount", "repeated_keys"))
    )
    per_file = (
        per_key.withColumns(counts).groupBy("delivery_id").agg(*sum_measures(*counts))
    )
    return per_file.withColumn("clean", error_count == 0)


def classify_revenue_changes(
    daily_revenue: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Dry-run the upsert, returning the action and old and new revenue per delivered channel-day."""
    latest_line = max_by(struct("channel_name", "ad_revenue"), struct(*DELIVERY_ORDER))
    incoming = (
        usable_lines(deliveries)
        .groupBy(*CHANNEL_DAY_KEY)
        .agg(count("*").alias("lines"), latest_line.alias("new"))
    )
    return classify_changes(
        booked_revenue(daily_revenue), incoming, CHANNEL_DAY_KEY
    ).select(
        *CHANNEL_DAY_KEY,
        "action",
        "lines",
        col("old.ad_revenue").alias("old_revenue"),
        col("new.ad_revenue").alias("new_revenue"),
        (~col("new").eqNullSafe(col("old"))).alias("changed"),
    )


def revenue_version_history(
    daily_revenue: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Build the SCD Type 2 history of each channel-day's revenue, with validity intervals."""
    entries = usable_lines(deliveries).unionByName(
        get_booked_amounts(daily_revenue), allowMissingColumns=True
    )
    # Export rows have null delivery columns, so they sort first. Skewed channels are sliced by file.
    order_cols = [*DELIVERY_ORDER, "ad_revenue"]
    file_chunk = struct(
        "landed_at", "delivery_id", shiftright("line_no", _SLICE_LINE_BITS)
    )
    slice_key = when(is_skewed_key(deliveries, "channel_id"), file_chunk)
    changes = with_previous(entries, CHANNEL_DAY_KEY, order_cols, slice_key).filter(
        isnull("previous") | ~col("ad_revenue").eqNullSafe(col("previous.ad_revenue"))
    )
    versioned = with_running_totals(
        changes, CHANNEL_DAY_KEY, order_cols, slice_key, version=lit(1)
    )
    return with_next(
        versioned, CHANNEL_DAY_KEY, [*order_cols, "version"], slice_key
    ).select(
        *CHANNEL_DAY_KEY,
        col("version").cast("int"),
        "ad_revenue",
        col("landed_at").alias("valid_from"),
        col("next.landed_at").alias("valid_to"),
    )


def run_audit_revenue_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each revenue file."""
    return audit_revenue_deliveries(
        read_raw_table(spark, data_dir, "revenue_deliveries")
    )


def run_classify_revenue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the revenue merge."""
    deliveries = read_raw_table(spark, data_dir, "revenue_deliveries")
    return classify_revenue_changes(
        read_raw_table(spark, data_dir, "daily_revenue"), deliveries
    )


def run_revenue_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue restatement history of each channel-day."""
    deliveries = read_raw_table(spark, data_dir, "revenue_deliveries")
    return revenue_version_history(
        read_raw_table(spark, data_dir, "daily_revenue"), deliveries
    )
