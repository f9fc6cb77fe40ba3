"""Optimize ad load per show, hour and segment to raise revenue while limiting completion loss.

Ads are valued by revenue per ad in the view log. Booked daily revenue is not used, because within a
channel it does not track the number of ads shown. Most placements have few views, so estimates are
pooled: a show's price and completion are scaled by hour and segment factors.
The estimates come from observational data, not from experiments.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hour,
    least,
    lit,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from airtime.entities.profiles import UNKNOWN, views_with_segment
from airtime.entities.views import filter_not_null, in_range, sum_measures, view_count
from airtime.functions.typed import in_cents
from airtime.models.fitting import shrunk_mean
from airtime.operators.ordered import with_range_slices, with_running_totals
from airtime.operators.skew import lookup_join
from airtime.schemas import VALID_RANGES
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import materialize

_SHOW_KEY = ["channel_id", "show_name"]
_SEGMENT_KEY = ["age_group", "subscription_type"]
_PLACEMENT_KEY = [*_SHOW_KEY, "hour_of_day", *_SEGMENT_KEY]
_POOLING_KEYS = (["channel_id"], ["hour_of_day"], _SEGMENT_KEY, _SHOW_KEY)

_PRIOR_ADS = 20
_PRIOR_VIEWS = 10
_PRIOR_SPREAD = 200


def optimize_ad_placement(
    views: DataFrame,
    demographics: DataFrame,
    max_completion_loss: float = 0.25,
    change_penalty: float = 0.25,
) -> DataFrame:
    """Recommend 0 to 5 ads per show, hour of day, age group and plan, with the expected impact.

    Each segment's ad budget is its current ad count plus the extra ads that would cost
    ``max_completion_loss`` points of mean completion. Segments with no measurable cost get no extra
    ads. The budget is allocated greedily to each placement's five ad slots in descending value
    order. ``change_penalty`` compounds per slot, discounting slots above the current load and
    boosting those within it, so a load only changes for a clear gain. With no penalty, loads go to
    0 or 5. Revenue covers the period of the view log.
    """
    placements = materialize(_aggregate_placements(views, demographics))
    n_views = col("views")
    current_load = col("ads") / col("views")
    price = col("value_per_ad")
    pooled_estimates = _with_pooled_estimates(placements)
    slot = explode(sequence(lit(1), lit(VALID_RANGES["ads_watched"][1])))
    slot_value = price * F.pow(1.0 + change_penalty, current_load + 0.5 - col("slot"))
    slots = pooled_estimates.withColumn("slot", slot).withColumn("worth", slot_value)
    sort_keys = [desc("worth"), "slot", *_SHOW_KEY, "hour_of_day"]
    sliced_slots = with_range_slices(slots, [*_SEGMENT_KEY, *sort_keys])
    ranked_slots = with_running_totals(
        sliced_slots, _SEGMENT_KEY, sort_keys, col("slice"), spent=n_views
    )

    recommended_load, (min_completion, max_completion) = (
        col("recommended_load"),
        VALID_RANGES["completion_percentage"],
    )

    def estimate_completion(ad_load: Column) -> Column:
        completion = col("usual_completion") - zeroifnull("cost") * (
            ad_load - current_load
        )
        return least(greatest(completion, lit(min_completion)), lit(max_completion))

    return (
        lookup_join(
            ranked_slots,
            materialize(_compute_ad_budgets(placements, max_completion_loss)),
            _SEGMENT_KEY,
        )
        .groupBy(*pooled_estimates.columns, "cost")
        .agg(count_if(expr("spent <= budget")).cast("int").alias("recommended_load"))
        .select(
            *_PLACEMENT_KEY,
            n_views,
            current_load.alias("current_load"),
            recommended_load,
            price,
            (n_views * current_load * price).alias("current_revenue"),
            (n_views * recommended_load * price).alias("expected_revenue"),
            estimate_completion(current_load).alias("current_completion"),
            estimate_completion(recommended_load).alias("expected_completion"),
        )
    )


def _aggregate_placements(views: DataFrame, demographics: DataFrame) -> DataFrame:
    """Sum measures per placement. Invalid revenue or completion is skipped for its own sums only."""
    ads = col("ads_watched")
    revenue = in_cents("ad_revenue").cast("double")
    is_priced = (ads > 0) & (revenue >= 0)
    has_completion = in_range("completion_percentage")
    completion = when(has_completion, col("completion_percentage"))
    measures = {
        "ads": ads,
        "priced_ads": when(is_priced, ads),
        "earned": when(is_priced, revenue),
        "rated": when(has_completion, 1),
        "rated_ads": when(has_completion, ads),
        "ads_squared": when(has_completion, ads * ads),
        "completion": completion,
        "ads_by_completion": ads * completion,
    }
    view_measures = (
        filter_not_null(views, *_SHOW_KEY, "timestamp")
        .filter(in_range("ads_watched"))
        .fillna(UNKNOWN, "subscription_type")
        .withColumns({**measures, "hour_of_day": hour("timestamp")})
        .select("user_id", *_SHOW_KEY, "hour_of_day", "subscription_type", *measures)
    )
    return (
        views_with_segment(view_measures, demographics, ["age_group"])
        .groupBy(*_PLACEMENT_KEY)
        .agg(view_count(), *sum_measures(*measures))
        .fillna(0, list(measures))
    )


def _with_pooled_estimates(placements: DataFrame) -> DataFrame:
    """Estimate ``value_per_ad`` and ``usual_completion`` by scaling global means per pooling key."""
    estimate_specs = {
        "value_per_ad": ("earned", "priced_ads", _PRIOR_ADS),
        "usual_completion": ("completion", "rated", _PRIOR_VIEWS),
    }
    global_means = placements.agg(
        *(
            try_divide(F.sum(total_col), F.sum(count_col))
            for total_col, count_col, _ in estimate_specs.values()
        )
    ).first()
    df = placements.withColumns(
        dict(zip(estimate_specs, (lit(mean or 0.0) for mean in global_means)))
    )

    def compute_factor(name: str) -> Column:
        total_col, count_col, prior_weight = estimate_specs[name]
        observed = zeroifnull(F.sum(try_divide(total_col, name)))
        return shrunk_mean(observed, F.sum(count_col), 1.0, prior_weight).alias(
            f"{name}_factor"
        )

    for pooling_key in _POOLING_KEYS:
        factors = materialize(
            df.groupBy(*pooling_key).agg(*map(compute_factor, estimate_specs))
        )
        adjusted_estimates = {
            name: col(name) * col(f"{name}_factor") for name in estimate_specs
        }
        df = (
            lookup_join(df, factors, pooling_key)
            .withColumns(adjusted_estimates)
            .select(*df.columns)
        )
    return materialize(df.select(*_PLACEMENT_KEY, "views", "ads", *estimate_specs))


def _compute_ad_budgets(placements: DataFrame, max_completion_loss: float) -> DataFrame:
    """Return each segment's completion ``cost`` per ad and its total ad ``budget``."""
    extra_ads = when(col("cost") > 0, col("views") * max_completion_loss / col("cost"))
    return (
        placements.groupBy(*_SEGMENT_KEY)
        .agg(*sum_measures("ads", "views"))
        .join(_estimate_completion_costs(placements), _SEGMENT_KEY)
        .select(
            *_SEGMENT_KEY, "cost", (col("ads") + zeroifnull(extra_ads)).alias("budget")
        )
    )


def _estimate_completion_costs(placements: DataFrame) -> DataFrame:
    """Estimate each segment's completion points lost per extra ad, by within-show regression."""
    mean_ads = try_divide("rated_ads", "rated")
    segments = (
        placements.groupBy(*_SEGMENT_KEY, *_SHOW_KEY)
        .agg(
            *sum_measures(
                "rated", "rated_ads", "ads_squared", "completion", "ads_by_completion"
            )
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(
            F.sum(mean_ads * col("completion") - col("ads_by_completion")).alias(
                "loss"
            ),
            F.sum(col("ads_squared") - mean_ads * col("rated_ads")).alias("spread"),
        )
        .fillna(0)
    )
    global_window = Window.partitionBy()
    global_cost = try_divide(
        F.sum("loss").over(global_window), F.sum("spread").over(global_window)
    )
    cost = shrunk_mean(col("loss"), col("spread"), global_cost, _PRIOR_SPREAD)
    return segments.select(*_SEGMENT_KEY, when(cost > 0, cost).alias("cost"))


def run_optimize_ad_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ad loads for every show, hour and audience segment."""
    demographics = read_raw_table(spark, data_dir, "demographics")
    return optimize_ad_placement(read_view_log(spark, data_dir), demographics)
