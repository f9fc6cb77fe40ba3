"""Daily booked revenue forecasts per channel."""

import math
from datetime import date, timedelta
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    regr_avgx,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from airtime.entities.revenue import CHANNEL_DAY_KEY, get_booked_amounts
from airtime.entities.views import filter_not_null
from airtime.sources.dataset import read_raw_table
from airtime.workspace import materialize

# A day is an inlier if its deseasonalised revenue is within this factor of the channel's median.
_OUTLIER_FACTOR = 1.7
# Number of inlier days at which a channel's fitted trend gets 50% weight.
_TREND_DAYS = 14
# Number of channel-days at which a weekday's observed factor gets 50% weight.
_WEEKDAY_DAYS = 10
_MAX_PERCENT = 2_000


def forecast_channel_revenue(
    daily_revenue: DataFrame, start: date, days: int = 7
) -> DataFrame:
    """Forecast each channel's revenue for ``days`` from ``start``, with actuals where available.

    The forecast is a per-channel level and damped trend, fitted excluding spikes and refunds,
    multiplied by a weekday factor estimated across all channels. Only dates before ``start`` are
    used for fitting.
    """
    booked = filter_not_null(get_booked_amounts(daily_revenue), "ad_revenue")
    history = materialize(
        booked.filter(col("date") < start)
        .withColumn("amount", _finite_or_null(col("ad_revenue")))
        .withColumn("median", F.median("amount").over(Window.partitionBy("channel_id")))
    )
    weekday_factor = _weekday_factor(history)
    day_offset = datediff("date", lit(start))
    level = col("amount") / weekday_factor
    is_inlier = try_divide(level, "median").between(
        1 / _OUTLIER_FACTOR, _OUTLIER_FACTOR
    )
    inlier_level = when(is_inlier, level)
    trend_weight = count(inlier_level) / (count(inlier_level) + _TREND_DAYS)
    coefficients = history.groupBy("channel_id").agg(
        coalesce(avg(inlier_level), F.max("median")).alias("level"),
        (trend_weight * regr_slope(inlier_level, day_offset)).alias("trend"),
        regr_avgx(inlier_level, day_offset).alias("middle_day"),
    )

    drift = coalesce(col("trend") * (day_offset - col("middle_day")), lit(0.0))
    forecast = greatest(
        _finite_or_null((col("level") + drift) * weekday_factor), lit(0.0)
    )
    return (
        coefficients.withColumn(
            "date", explode(sequence(lit(start), lit(start + timedelta(days - 1))))
        )
        .join(booked, list(CHANNEL_DAY_KEY), "left")
        .select(
            *CHANNEL_DAY_KEY,
            forecast.alias("forecast"),
            col("ad_revenue").alias("actual"),
        )
    )


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def _weekday_factor(history: DataFrame) -> Column:
    """Return an expression for the revenue factor of ``date``'s weekday, relative to the median."""
    # Capped whole percentages keep the histogram small and its median independent of row order.
    percent = least(F.round(100 * col("amount") / col("median")), lit(_MAX_PERCENT))
    histogram = (
        history.filter((col("amount") > 0) & (col("median") > 0))
        .groupBy(F.weekday("date").alias("weekday"), percent)
        .count()
        .collect()
    )
    factors = [1.0] * 7
    for weekday, bins in groupby(sorted(histogram), key=lambda row: row.weekday):
        _, percents, counts = zip(*bins)
        median = (
            float(np.quantile(percents, 0.5, weights=counts, method="inverted_cdf"))
            / 100
        )
        factors[weekday] += (median - 1) * sum(counts) / (sum(counts) + _WEEKDAY_DAYS)
    return lit(factors)[F.weekday("date")]


def run_forecast_channel_revenue(
    spark: SparkSession, data_dir: str, start: date = date(2025, 3, 31)
) -> DataFrame:
    """Forecast each channel's revenue for the seven days from ``start``."""
    return forecast_channel_revenue(
        read_raw_table(spark, data_dir, "daily_revenue"), start
    )
