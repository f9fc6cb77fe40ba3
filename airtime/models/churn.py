"""Viewer churn prediction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    least,
    lit,
    log1p,
    to_date,
    when,
)

from airtime.entities.profiles import with_segment
from airtime.entities.views import filter_not_null
from airtime.models.fitting import fit_logistic_regression
from airtime.schemas import PLANS
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import materialize


def predict_churn(
    views: DataFrame, demographics: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each existing user's probability of no views in ``horizon_days`` from ``cutoff``.

    Only users seen before the cutoff are scored. The model is trained on a snapshot from
    ``horizon_days`` earlier, whose labels are known by the cutoff. The returned ``churned`` column
    is the actual outcome and is not used in the prediction.
    """
    daily_views = materialize(
        filter_not_null(views, "user_id", "timestamp")
        .groupBy("user_id", to_date("timestamp").alias("date"))
        .count()
    )

    def build_snapshot(as_of: date) -> DataFrame:
        days_ago = datediff(lit(as_of), "date")
        users = daily_views.groupBy("user_id").agg(
            F.sum(when(days_ago > 0, col("count"))).alias("past_views"),
            F.min(when(days_ago > 0, days_ago)).alias("days_away"),
            count_if(days_ago.between(1, horizon_days)).alias("active_days"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        return with_segment(
            filter_not_null(users, "past_views"), demographics, ["subscription_type"]
        )

    features = [
        least("days_away", lit(2 * horizon_days)),
        log1p("active_days"),
        *(col("subscription_type") == plan for plan in PLANS),
    ]
    probability = fit_logistic_regression(
        build_snapshot(cutoff - timedelta(horizon_days)), col("churned"), features
    )
    return build_snapshot(cutoff).select(
        "user_id", "past_views", "churned", probability.alias("churn_probability")
    )


def run_predict_churn(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 31)
) -> DataFrame:
    """Predict each viewer's probability of no views in the two weeks starting at ``cutoff``."""
    return predict_churn(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "demographics"),
        cutoff,
    )
