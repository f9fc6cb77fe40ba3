"""Subscription history derived from the plan on each view, and upgrade attribution by channel."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    element_at,
    isnull,
    lead,
    least,
    lit,
    stack,
    when,
)

from airtime.entities.views import filter_not_null
from airtime.functions.clock import HOUR, floor_to, from_micros, to_micros
from airtime.operators.ordered import (
    time_slices,
    with_next,
    with_previous,
    with_running_totals,
)
from airtime.operators.skew import lookup_join
from airtime.schemas import PLANS
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize


def _with_event_time(views: DataFrame) -> DataFrame:
    return filter_not_null(views, "user_id", "timestamp").withColumn(
        "at", to_micros("timestamp")
    )


def _detect_plan_changes(events: DataFrame, slice_expr: Column) -> DataFrame:
    """Return each user's initial plan and later changes, with the change type in ``movement``.

    If several views share a timestamp, the highest plan ``level`` is used.
    """
    plan_levels = (
        events.filter(col("subscription_type").isin(*PLANS))
        .groupBy("user_id", "at")
        .agg(
            F.max(array_position(lit(list(PLANS)), col("subscription_type"))).alias(
                "level"
            )
        )
    )
    change_type = (
        when(isnull("previous"), "first")
        .when(col("level") > col("previous.level"), "upgrade")
        .when(col("level") < col("previous.level"), "downgrade")
    )
    transitions = with_previous(plan_levels, ["user_id"], ["at", "level"], slice_expr)
    return filter_not_null(
        transitions.select("user_id", "at", "level", change_type.alias("movement")),
        "movement",
    )


def subscription_history(views: DataFrame) -> DataFrame:
    """Build each viewer's plan history as SCD Type 2 rows.

    Validity periods have no gaps or overlaps, and the latest one is open-ended.
    """
    events = _with_event_time(views)
    slice_expr = time_slices(events, "user_id", "at")
    changes = materialize(_detect_plan_changes(events, slice_expr))
    return with_next(
        changes, ["user_id"], ["at", "level", "movement"], slice_expr
    ).select(
        "user_id",
        from_micros("at").alias("valid_from"),
        from_micros("next.at").alias("valid_to"),
        element_at(lit(list(PLANS)), col("level").cast("int")).alias(
            "subscription_type"
        ),
        "movement",
    )


def upgrade_attribution(views: DataFrame, lookback_hours: int = 168) -> DataFrame:
    """Attribute upgrades to channels using linear multi-touch attribution.

    One credit per upgrade is split equally among the user's views in the lookback window.

    Joining upgrades to views would be quadratic for a shared account, which has many of both.
    Two running-total passes over each user's timeline give the same result in linear work. The
    first counts the views in each upgrade's lookback window. The second accumulates per-view
    credit, and each view receives the increase in that total over its attribution window.
    """
    lookback_micros = lookback_hours * HOUR
    events = _with_event_time(views)
    slice_expr = time_slices(events, "user_id", "at")
    changes = _detect_plan_changes(events, slice_expr)
    upgrades = materialize(changes.filter(col("movement") == "upgrade").drop("level"))
    upgraded_users = upgrades.select("user_id").distinct()
    channel_views = filter_not_null(events, "channel_id").select(
        "user_id", "channel_id", "at"
    )
    touchpoints = materialize(
        lookup_join(channel_views, upgraded_users, "user_id", "left_semi")
        .groupBy(*channel_views.columns)
        .count()
    )
    credits = materialize(
        _compute_attribution_shares(upgrades, touchpoints, lookback_micros, slice_expr)
    )

    event_time, count = col("at"), col("count")
    window_boundaries = stack(
        lit(2), event_time, -count, event_time + lookback_micros, count
    ).alias("at", "credit_sign")
    running_totals = with_running_totals(
        touchpoints.select("user_id", "channel_id", window_boundaries)
        .unionByName(
            _get_coverage_boundaries(touchpoints, lookback_micros),
            allowMissingColumns=True,
        )
        .unionByName(credits, allowMissingColumns=True),
        ["user_id"],
        ["at"],
        slice_expr,
        shares_so_far=col("share"),
        upgrades_so_far=col("upgrade"),
    )
    return (
        running_totals.groupBy("channel_id")
        .agg(
            F.sum(col("cover_sign") * col("upgrades_so_far")).alias("upgrades"),
            F.sum(col("credit_sign") * col("shares_so_far")).alias("credit"),
        )
        .filter(col("upgrades") > 0)
    )


def _compute_attribution_shares(
    upgrades: DataFrame,
    touchpoints: DataFrame,
    lookback_micros: int,
    slice_expr: Column,
) -> DataFrame:
    """Compute the per-view credit ``share`` for each upgrade with views in its lookback window."""
    # A view is eligible for upgrades strictly after it and at most one lookback period later.
    event_time, count = col("at"), col("count")
    count_deltas = stack(
        lit(2), event_time + 1, count, event_time + lookback_micros + 1, -count
    ).alias("at", "change")
    timeline = touchpoints.select("user_id", count_deltas).unionByName(
        upgrades, allowMissingColumns=True
    )
    return (
        with_running_totals(
            timeline, ["user_id"], ["at"], slice_expr, touches=col("change")
        )
        .filter(col("movement").isNotNull() & (col("touches") > 0))
        .select(
            "user_id",
            "at",
            (1 / col("touches")).alias("share"),
            lit(1).alias("upgrade"),
        )
    )


def _get_coverage_boundaries(touchpoints: DataFrame, lookback_micros: int) -> DataFrame:
    """Return the starts (-1) and ends (+1) of disjoint attribution intervals per user and channel."""
    periods = touchpoints.groupBy(
        "user_id", "channel_id", floor_to(col("at"), lookback_micros)
    ).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    next_start = lead("first").over(
        Window.partitionBy("user_id", "channel_id").orderBy("first")
    )
    boundaries = stack(lit(2), col("first"), lit(-1), col("until"), lit(1))
    return periods.withColumn(
        "until", least(col("last") + lookback_micros, next_start)
    ).select("user_id", "channel_id", boundaries.alias("at", "cover_sign"))


def run_subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each viewer's periods on the Free, Basic and Premium plans."""
    return subscription_history(read_view_log(spark, data_dir))


def run_upgrade_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upgrade credit per channel using a one-week lookback window."""
    return upgrade_attribution(read_view_log(spark, data_dir))
