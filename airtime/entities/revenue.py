"""Booked ad revenue: the initial export and the incremental deliveries that add or restate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from airtime.functions.typed import cast_date, cast_number, parse_date
from airtime.operators.keyed import last_per_key

CHANNEL_DAY_KEY = ("channel_id", "date")

# Delivery dates are day-first, or sometimes ISO. Later lines take precedence over earlier ones.
DELIVERY_DATE_FORMATS = ("dd-MM-yyyy", "yyyy-MM-dd")
DELIVERY_ORDER = ("landed_at", "delivery_id", "line_no")


def get_ordering_columns(lines: DataFrame) -> list[str]:
    """Return the sort columns. ``file_path``, if present, breaks ties on ``landed_at``."""
    arrival_col, *tiebreakers = DELIVERY_ORDER
    return (
        [arrival_col, "file_path", *tiebreakers]
        if "file_path" in lines.columns
        else [arrival_col, *tiebreakers]
    )


def booked_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Return the export's distinct rows with a valid date, one per channel and day."""
    typed_df = daily_revenue.withColumn("date", cast_date(col("date").cast("string")))
    return typed_df.filter(col("date").isNotNull()).distinct()


def get_booked_amounts(daily_revenue: DataFrame) -> DataFrame:
    """Return ``booked_revenue`` without channel names, to avoid reading and shuffling them."""
    return booked_revenue(daily_revenue.select(*CHANNEL_DAY_KEY, "ad_revenue"))


def parse_revenue_date() -> Column:
    """Parse the date of a raw delivery line, returning null if it is invalid."""
    return parse_date(col("date"), DELIVERY_DATE_FORMATS)


def has_channel() -> Column:
    """Return whether ``channel_id`` is neither null nor empty."""
    return coalesce(col("channel_id") != "", lit(False))


def normalize_revenue(deliveries: DataFrame) -> DataFrame:
    """Cast the date and amount of raw delivery lines. Unparseable values become null."""
    amount = cast_number(col("ad_revenue"), "double")
    return deliveries.withColumns({"date": parse_revenue_date(), "ad_revenue": amount})


def usable_lines(deliveries: DataFrame) -> DataFrame:
    """Return typed lines with a channel and a valid date. Unparseable amounts are kept as null."""
    return normalize_revenue(deliveries).filter(has_channel() & col("date").isNotNull())


def get_rejected_lines(deliveries: DataFrame) -> DataFrame:
    """Return raw lines with a missing channel or invalid date, with the rejection ``reason``."""
    reason = when(~has_channel(), "missing_channel").when(
        parse_revenue_date().isNull(), "bad_date"
    )
    return deliveries.withColumn("reason", reason).filter(col("reason").isNotNull())


def get_latest_lines(deliveries: DataFrame) -> DataFrame:
    """Return the latest valid line for each channel and day."""
    return last_per_key(
        usable_lines(deliveries), CHANNEL_DAY_KEY, get_ordering_columns(deliveries)
    )
