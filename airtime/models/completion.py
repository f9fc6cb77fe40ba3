"""View completion prediction."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from airtime.entities.views import filter_not_null, in_range, is_before
from airtime.models.fitting import fit_logistic_regression, shrunk_mean
from airtime.operators.skew import lookup_join
from airtime.schemas import COMPLETED_PERCENTAGE, DEVICES
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize

# At this many views, a show's or user's own history has the same weight as the global mean.
_PRIOR_VIEWS = 5
_HISTORY_KEYS = ("show_name", "user_id")
_MEASURES = ("ads_watched", "buffer_count", "duration_minutes")
_OUTPUT_COLUMNS = ("session_id", "user_id", "channel_id", "timestamp")


def predict_completion(views: DataFrame, cutoff: date) -> DataFrame:
    """Train on views before ``cutoff`` and predict the completion probability of the rest.

    Features include the view's ad count, buffer count, device and duration, and the pre-cutoff mean
    completion of its show and user. Training uses leave-one-out means to avoid target leakage.
    """
    valid_views = filter_not_null(views, "timestamp", "completion_percentage")
    clamped_completion = greatest(
        least("completion_percentage", lit(100.0)), lit(0.0)
    ).alias("level")
    device_index = array_position(lit(list(DEVICES)), col("device")).alias(
        "device_number"
    )
    input_cols = (clamped_completion, device_index, "is_live", *_MEASURES)
    # Filter and select early: the skew join blocks predicate pushdown and column pruning.
    training_views = valid_views.filter(is_before(cutoff)).select(
        *_HISTORY_KEYS, *input_cols
    )
    scoring_views = valid_views.filter(~is_before(cutoff)).select(
        "show_name", *_OUTPUT_COLUMNS, *input_cols
    )
    global_mean = training_views.agg(avg("level")).first()[0] or 0.0
    aggregates = F.sum("level").alias("total"), count("*").alias("count")
    history_by_key = {
        key: materialize(
            filter_not_null(training_views, key).groupBy(key).agg(*aggregates)
        )
        for key in _HISTORY_KEYS
    }

    def with_history_features(
        df: DataFrame, excluded_total: Column, excluded_count: int
    ) -> DataFrame:
        enriched, deviations = df, {}
        for key, history in history_by_key.items():
            total_col = f"{key}_total"
            count_col = f"{key}_count"
            enriched = lookup_join(
                enriched, history.toDF(key, total_col, count_col), key, keys_from=df
            )
            if key not in _OUTPUT_COLUMNS:
                enriched = enriched.drop(key)
            smoothed_mean = shrunk_mean(
                col(total_col) - excluded_total,
                col(count_col) - excluded_count,
                global_mean,
                _PRIOR_VIEWS,
            )
            deviations[f"{key}_lead"] = coalesce(smoothed_mean - global_mean, lit(0.0))
        return enriched.withColumns(deviations)

    features = [*_view_features(), *(col(f"{key}_lead") for key in _HISTORY_KEYS)]
    is_completed = col("level") >= COMPLETED_PERCENTAGE
    probability = fit_logistic_regression(
        with_history_features(training_views, col("level"), 1), is_completed, features
    )
    return with_history_features(scoring_views, lit(0.0), 0).select(
        *_OUTPUT_COLUMNS,
        is_completed.alias("completed"),
        probability.alias("probability"),
    )


def _view_features() -> list[Column]:
    device_indicators = (
        col("device_number").eqNullSafe(index + 1) for index in range(len(DEVICES))
    )
    features = [col("is_live").eqNullSafe(True), *device_indicators]
    for measure in _MEASURES:
        value = when(in_range(measure), col(measure))
        features += [coalesce(value, lit(0)), value.isNull()]
    return features


def run_predict_completion(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 7)
) -> DataFrame:
    """Predict the probability that each view from ``cutoff`` on reaches 90 percent completion."""
    return predict_completion(read_view_log(spark, data_dir), cutoff)
