"""Weekly schedule optimisation to increase each channel's expected watch time.

The model estimates a channel's audience minutes for each hour of the week. A show's *appeal* is the
share of those minutes it is predicted to capture, given the audience's age distribution. Sparse
estimates are shrunk towards the next broader aggregate. Viewers choose among many shows at any
hour, so a schedule captures only part of the total watch time.

The view log contains no schedule, so the baseline is inferred from it: each hour's most watched
show, under the same constraints. Estimates are observational, not experimental; use
``compute_captured_minutes`` to evaluate a schedule on held-out weeks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    weekday,
    when,
)

from airtime.entities.profiles import views_with_segment
from airtime.entities.views import filter_not_null, in_range, sum_measures
from airtime.models.fitting import shrunk_mean
from airtime.operators.keyed import top_per_key, with_share
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import materialize

_WEEK_HOURS = 168
_DAYPART_HOURS = 6
# Minutes at which observed age group preferences and channel seasonality get 50% weight.
_PREFERENCE_PRIOR_MINUTES = 5_000
_SEASONALITY_PRIOR_MINUTES = 20_000
# Weight of other dayparts in a daypart's age distribution, so it is defined even without views.
_OTHER_DAYPART_WEIGHT = 0.05

_DAYPART_KEY = ["channel_id", "daypart"]
_SLOT_KEY = [*_DAYPART_KEY, "slot"]


def optimize_programming(
    views: DataFrame, channels: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Assign a show to each hour of the week (``weekday`` 1 is Monday) for each channel with views.

    A show airs at most once per six-hour daypart, unless the channel has too few shows. Under that
    constraint, pairing the busiest hours with the highest-appeal shows is optimal. Minutes are per
    week.
    """
    valid_views = (
        filter_not_null(views, "channel_id", "show_name", "timestamp")
        .filter(in_range("duration_minutes"))
        .select("user_id", "channel_id", "show_name", "timestamp", "duration_minutes")
    )
    slot_views = valid_views.withColumn(
        "slot", 24 * weekday("timestamp") + F.hour("timestamp")
    )
    # Co-locate each channel's rows so later aggregations do most of their work before the shuffle.
    watch_time = materialize(
        views_with_segment(slot_views.drop("timestamp"), demographics, ["age_group"])
        .groupBy("channel_id", "show_name", "slot", "age_group")
        .agg(F.sum("duration_minutes").alias("minutes"))
        .hint("rebalance", "channel_id")
        .sortWithinPartitions("channel_id", "show_name", "slot")
    )
    appeal = materialize(_estimate_show_appeal(watch_time))
    slot_totals = (
        watch_time.withColumn("daypart", _daypart())
        .join(appeal.drop("minutes"), [*_DAYPART_KEY, "show_name"])
        .groupBy(*_SLOT_KEY, "show_name", "appeal")
        .agg(*sum_measures("minutes"))
    )
    # Join on one bounded-size row per channel, and only then explode into the week's dayparts.
    dayparts = (
        _aggregate_channel_viewing(watch_time)
        .join(_select_top_shows(appeal, _DAYPART_KEY, "appeal", "lineup"), "channel_id")
        .join(
            _select_top_shows(appeal, _DAYPART_KEY, "minutes", "staples"), "channel_id"
        )
        .join(
            _select_top_shows(slot_totals, _SLOT_KEY, "minutes", "favourites"),
            "channel_id",
        )
        .join(channels.select("channel_id", "channel_name"), "channel_id", "left")
        .withColumn(
            "hours",
            explode(
                _estimate_slot_minutes(watch_time, _estimate_weeks_covered(valid_views))
            ),
        )
        .withColumn("slot", col("hours")[0]["slot"])
        .withColumns({name: col(name)[_daypart()] for name in ("lineup", "staples")})
    )
    slots = dayparts.select(
        "*", posexplode(_baseline_schedule()).alias("turn", "usual")
    )
    hour = col("hours")[col("turn")]
    baseline_show = col("usual")
    planned_show = get("lineup", (col("turn") / _max_airings()).cast("int"))
    return slots.select(
        "channel_id",
        "channel_name",
        (hour["slot"] / 24 + 1).cast("int").alias("weekday"),
        (hour["slot"] % 24).alias("hour_of_day"),
        planned_show["show_name"].alias("show_name"),
        baseline_show["show_name"].alias("baseline_show"),
        hour["minutes"].alias("audience_minutes"),
        (hour["minutes"] * baseline_show["appeal"]).alias("baseline_minutes"),
        (hour["minutes"] * planned_show["appeal"]).alias("expected_minutes"),
    )


def compute_captured_minutes(schedule: DataFrame, views: DataFrame) -> DataFrame:
    """Sum, per channel, the minutes in ``views`` that match the planned and the baseline shows."""
    join_keys = ["channel_id", "weekday", "hour_of_day"]
    watch_time = (
        views.filter(in_range("duration_minutes"))
        .withColumns(
            {"weekday": weekday("timestamp") + 1, "hour_of_day": F.hour("timestamp")}
        )
        .groupBy(*join_keys, col("show_name").alias("watched"))
        .agg(F.sum("duration_minutes").alias("minutes"))
    )

    def sum_matched(show_col: str) -> Column:
        return F.sum(when(col(show_col) == col("watched"), col("minutes")).otherwise(0))

    return (
        watch_time.join(schedule, join_keys)
        .groupBy("channel_id")
        .agg(
            sum_matched("show_name").alias("planned"),
            sum_matched("baseline_show").alias("baseline"),
        )
    )


def _max_airings() -> Column:
    """Return the maximum number of times a show can air in one daypart of one day."""
    return ceil(_DAYPART_HOURS / col("shows"))


def _select_top_shows(
    df: DataFrame, keys: list[str], measure: str, output_col: str
) -> DataFrame:
    """Build a per-channel map from the last key to its top shows and their appeal.

    ``df`` must have one row per key and show. Each list holds enough shows to fill a daypart,
    sorted by ``measure`` descending.
    """
    top_shows = top_per_key(df, keys, [desc(measure), "show_name"], _DAYPART_HOURS)
    show = struct("show_name", "appeal").alias("show")
    sorted_shows = sort_array(collect_list(struct("position", show)))
    show_lists = top_shows.groupBy(*keys).agg(sorted_shows["show"].alias(output_col))
    return show_lists.groupBy("channel_id").agg(
        _collect_map(keys[-1], output_col).alias(output_col)
    )


def _collect_map(key_col: str, value_col: str) -> Column:
    return map_from_entries(collect_list(struct(key_col, value_col)))


def _baseline_schedule() -> Column:
    """Greedily assign each hour, busiest first, the most watched show under its airing limit."""

    def append_next_show(scheduled: Column, hour: Column) -> Column:
        def can_air(show: Column) -> Column:
            return (
                size(scheduled) - size(array_remove(scheduled, show)) < _max_airings()
            )

        candidates = concat(
            coalesce(col("favourites")[hour["slot"]], array()), "staples"
        )
        return array_append(scheduled, F.filter(candidates, can_air)[0])

    empty_schedule = array().cast("array<struct<show_name: string, appeal: double>>")
    return aggregate("hours", empty_schedule, append_next_show)


def _daypart() -> Column:
    return (col("slot") % 24 / _DAYPART_HOURS).cast("int")


def _estimate_weeks_covered(views: DataFrame) -> float:
    """Estimate the log's length in weeks, weighting days by views to discount clock resets."""
    count = col("count").cast("double")
    days = (
        views.groupBy(to_date("timestamp"))
        .count()
        .agg(F.sum(count) ** 2 / F.sum(count**2))
    )
    return (days.first()[0] or 7) / 7


def _estimate_show_appeal(watch_time: DataFrame) -> DataFrame:
    """Estimate each show's share of a channel's minutes per daypart from the age distribution.

    ``minutes`` is the show's total across all dayparts.
    """
    dayparts = explode(lit(list(range(24 // _DAYPART_HOURS))))
    weight = when(col("daypart") == _daypart(), 1.0).otherwise(_OTHER_DAYPART_WEIGHT)
    age_minutes = (
        watch_time.withColumn("daypart", dayparts)
        .groupBy(*_DAYPART_KEY, "age_group")
        .agg(
            F.sum(weight * col("minutes")).alias("presence"),
            F.sum("minutes").alias("of_age"),
        )
    )
    age_distributions = (
        with_share(age_minutes, _DAYPART_KEY, "presence", "mix")
        .groupBy(*_DAYPART_KEY)
        .agg(
            sort_array(collect_list(struct("age_group", "mix", "of_age"))).alias("ages")
        )
    )
    show_minutes = (
        watch_time.groupBy("channel_id", "show_name", "age_group")
        .agg(*sum_measures("minutes"))
        .groupBy("channel_id", "show_name")
        .agg(
            *sum_measures("minutes"),
            _collect_map("age_group", "minutes").alias("by_age"),
        )
    )

    def add_weighted_share(acc: Column, age: Column) -> Column:
        minutes = coalesce(col("by_age")[age["age_group"]], lit(0))
        share = shrunk_mean(
            minutes, age["of_age"], col("overall"), _PREFERENCE_PRIOR_MINUTES
        )
        return acc + age["mix"] * share

    return (
        with_share(show_minutes, ["channel_id"], "minutes", "overall")
        .join(age_distributions, "channel_id")
        .withColumn("appeal", aggregate("ages", lit(0.0), add_weighted_share))
        .select(*_DAYPART_KEY, "show_name", "minutes", "appeal")
    )


def _aggregate_channel_viewing(watch_time: DataFrame) -> DataFrame:
    """Return each channel's count of ``shows``, ``total`` minutes and minutes ``watched`` by slot."""
    show_counts = watch_time.groupBy("channel_id").agg(
        count_distinct("show_name").alias("shows")
    )
    return (
        watch_time.groupBy("channel_id", "slot")
        .agg(*sum_measures("minutes"))
        .groupBy("channel_id")
        .agg(
            F.sum("minutes").alias("total"),
            _collect_map("slot", "minutes").alias("watched"),
        )
        .join(show_counts, "channel_id")
    )


def _estimate_slot_minutes(watch_time: DataFrame, weeks: float) -> Column:
    """Estimate a channel's weekly minutes per slot, shrunk towards service-wide seasonality.

    The result has one array per daypart of the week, each listing its hours busiest first.
    """
    by_slot = dict(watch_time.groupBy("slot").agg(F.sum("minutes")).collect())
    priors = [
        by_slot.get(slot, 0) / max(sum(by_slot.values()), 1)
        for slot in range(_WEEK_HOURS)
    ]

    def estimate_slot(slot: Column) -> Column:
        actual = coalesce(col("watched")[slot], lit(0))
        share = shrunk_mean(
            actual, col("total"), lit(priors)[slot], _SEASONALITY_PRIOR_MINUTES
        )
        minutes = col("total") * share / weeks
        return struct(
            (-minutes).alias("order"), slot.alias("slot"), minutes.alias("minutes")
        )

    def estimate_daypart(start: Column) -> Column:
        return sort_array(
            transform(sequence(start, start + _DAYPART_HOURS - 1), estimate_slot)
        )

    return transform(lit(list(range(0, _WEEK_HOURS, _DAYPART_HOURS))), estimate_daypart)


def run_optimize_programming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a proposed weekly schedule for every channel."""
    return optimize_programming(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "channel_metadata"),
        read_raw_table(spark, data_dir, "demographics"),
    )
