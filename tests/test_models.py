"""Evaluate models on held-out data and check for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, hour, lit, regr_slope, weekday, when

from airtime.entities.profiles import views_with_segment
from airtime.entities.views import in_range, is_before
from airtime.models import (
    ad_placement,
    churn,
    completion,
    forecast,
    programming,
    recommend,
    viewers,
)
from airtime.queries import all_queries
from airtime.schemas import GENRES, RAW_TABLES, VIEW_SCHEMA
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.workspace import materialize
from tests.brute_force import area_under_curve, build_audiences
from tests.comparison import assert_same_rows, connect
from tests.tables import make_df, view

MARCH_31 = date(2025, 3, 31)
APRIL_7 = date(2025, 4, 7)


def test_churn_has_high_auc_and_is_calibrated_without_temporal_leakage(
    spark, medium_dir
):
    scored = churn.run_predict_churn(spark, medium_dir).toPandas()
    assert area_under_curve(scored.churn_probability, scored.churned) > 0.8
    assert scored.churn_probability.mean() == pytest.approx(
        scored.churned.mean(), abs=0.05
    )

    history_df = read_view_log(spark, medium_dir).where(is_before(MARCH_31))
    no_leakage_df = churn.predict_churn(
        history_df, read_raw_table(spark, medium_dir, "demographics"), MARCH_31
    )
    expected = dict(zip(scored.user_id, scored.churn_probability))
    assert dict(
        no_leakage_df.select("user_id", "churn_probability").collect()
    ) == pytest.approx(expected)


def test_completion_has_high_auc_and_is_calibrated_without_target_leakage(
    spark, medium_dir
):
    scored = completion.run_predict_completion(spark, medium_dir).toPandas()
    assert area_under_curve(scored.probability, scored.completed) > 0.75
    assert scored.probability.mean() == pytest.approx(scored.completed.mean(), abs=0.02)

    masked_cols = {
        name: when(is_before(APRIL_7), col(name)).otherwise(col(name) * 0)
        for name in ("completion_percentage", "engagement_score")
    }
    no_leakage_df = completion.predict_completion(
        read_view_log(spark, medium_dir).withColumns(masked_cols), APRIL_7
    )
    assert sorted(no_leakage_df.toPandas().probability) == pytest.approx(
        sorted(scored.probability)
    )


def test_age_inference_beats_majority_class_without_label_leakage(spark, medium_dir):
    users = viewers.run_infer_age_group(spark, medium_dir).toPandas()
    test_users = users[users.role == "test"]
    majority_class = users[users.role == "train"].known_age_group.mode()[0]
    accuracy = (test_users.known_age_group == test_users.predicted_age_group).mean()
    assert accuracy > (test_users.known_age_group == majority_class).mean() + 0.15

    train_profiles_df = read_raw_table(spark, medium_dir, "demographics").where(
        ~col("col0").rlike("[05]$")
    )
    no_leakage_df = viewers.infer_age_group(
        read_view_log(spark, medium_dir), train_profiles_df, lit(False)
    )
    expected = dict(zip(users.user_id, users.predicted_age_group))
    assert (
        dict(no_leakage_df.select("user_id", "predicted_age_group").collect())
        == expected
    )


def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    genre_shares = ", ".join(f"avg((genre = '{genre}')::INT)" for genre in GENRES)
    sql = f"""SELECT user_id, [{genre_shares}] FROM viewership_logs
              WHERE genre IN {GENRES} AND user_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 5"""
    features_by_user = dict(connect(medium_dir).sql(sql).fetchall())
    users = viewers.run_cluster_viewers(spark, medium_dir).toPandas()
    assert sorted(users.user_id) == sorted(features_by_user) and set(
        users.segment
    ) == set(range(6))

    points = np.array([features_by_user[user] for user in users.user_id])
    centroids = np.array(
        [points[users.segment == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids[None], axis=2)
    assert users.distance.to_numpy() == pytest.approx(
        distances[range(len(users)), users.segment]
    )
    assert (distances.argmin(axis=1) == users.segment).mean() > 0.98
    assert (users.distance**2).sum() < 0.4 * ((points - points.mean(axis=0)) ** 2).sum()


def test_recommendations_exclude_watched_shows_and_beat_popularity_baseline(
    spark, medium_dir
):
    sql = "SELECT user_id, show_name FROM viewership_logs WHERE user_id || show_name IS NOT NULL"
    watched, holdout = (
        build_audiences(
            connect(medium_dir).sql(f"{sql} AND timestamp {op} '2025-03-31'").fetchall()
        )
        for op in ("<", ">=")
    )
    recs_by_user = defaultdict(list)
    for row in sorted(recommend.run_recommend_shows(spark, medium_dir).collect()):
        recs_by_user[row.user_id].append(row)
    assert recs_by_user.keys() == watched.keys()

    popular_shows = [
        show
        for show, _ in Counter(
            s for shows in watched.values() for s in shows
        ).most_common()
    ]
    hits = baseline_hits = 0
    for user, recs in recs_by_user.items():
        _, positions, shows, scores = zip(*recs)
        assert (
            positions == tuple(range(1, 11)) and len(set(shows) - watched[user]) == 10
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(holdout[user] & set(shows))
        baseline_hits += bool(
            holdout[user]
            & set([s for s in popular_shows if s not in watched[user]][:10])
        )
    assert hits > 1.3 * baseline_hits


def test_recommends_all_unwatched_shows_when_catalog_is_small(spark):
    history = [view(user_id="all", show_name=show, channel_id=None) for show in "ABC"]
    recs_df = recommend.recommend_shows(
        make_df(spark, [*history, view(show_name="A")], VIEW_SCHEMA)
    )
    assert sorted(row[:3] for row in recs_df.collect()) == [
        ("U1", 1, "B"),
        ("U1", 2, "C"),
    ]


def test_forecast_beats_mean_baseline_without_temporal_leakage(spark, medium_dir):
    revenue_df = read_raw_table(spark, medium_dir, "daily_revenue")
    history_df = revenue_df.where(
        col("date").between("2025-03-01", "2025-03-30")
    ).distinct()
    means = dict(history_df.groupBy("channel_id").avg("ad_revenue").collect())
    forecast_df = forecast.forecast_channel_revenue(revenue_df, MARCH_31)
    observed = forecast_df.toPandas().dropna()
    error = observed.actual - observed.forecast
    baseline_error = observed.actual - observed.channel_id.map(means)
    assert error.abs().mean() < 0.7 * baseline_error.abs().mean()

    no_leakage_df = forecast.forecast_channel_revenue(history_df, MARCH_31)
    assert_same_rows(
        no_leakage_df.drop("actual").collect(), forecast_df.drop("actual").collect()
    )


def test_forecast_ignores_outlier_and_is_non_negative(spark):
    rows_with_outlier = [
        ("spiky", None, f"2025-03-{day}", 9e6 if day == 29 else 10.0)
        for day in range(10, 31)
    ]
    rows = [
        *rows_with_outlier,
        ("refund", None, "2025-03-30", -5.0),
        ("unreadable", None, "2025-03-30", math.nan),
    ]
    forecast_df = forecast.forecast_channel_revenue(
        make_df(spark, rows, RAW_TABLES["daily_revenue"]), MARCH_31
    )
    expected = [("spiky", 10.0), ("refund", 0.0), ("unreadable", 0.0)] * 7
    assert_same_rows(forecast_df.select("channel_id", "forecast").collect(), expected)


def test_schedule_covers_full_week_and_beats_baselines_on_holdout(spark, medium_dir):
    views_df = read_view_log(spark, medium_dir).where(in_range("duration_minutes"))
    train_df = views_df.where(is_before(MARCH_31))
    holdout_df = views_df.where(~is_before(MARCH_31))
    channels_df = read_raw_table(spark, medium_dir, "channel_metadata").where(
        "channel_id != 'CH001'"
    )
    plan_df = materialize(
        programming.optimize_programming(
            train_df, channels_df, read_raw_table(spark, medium_dir, "demographics")
        )
    )
    schedule = plan_df.toPandas()
    show_counts = (
        train_df.dropna(subset="show_name")
        .toPandas()
        .groupby("channel_id")
        .show_name.nunique()
    )
    assert set(schedule.channel_id) == set(show_counts.index)
    assert not schedule.duplicated(["channel_id", "weekday", "hour_of_day"]).any()
    assert set(schedule.groupby("channel_id").size()) == {168}
    daypart_keys = ["channel_id", "weekday", schedule.hour_of_day // 6]
    for show_col in ("show_name", "baseline_show"):
        airings = schedule.groupby([*daypart_keys, show_col]).size()
        assert (airings.groupby("channel_id").max() <= np.ceil(6 / show_counts)).all()
    weekly = schedule.groupby("channel_id")[
        ["expected_minutes", "baseline_minutes"]
    ].sum()
    assert (weekly.expected_minutes >= weekly.baseline_minutes - 1e-9).all()

    captured = programming.compute_captured_minutes(plan_df, holdout_df).toPandas()
    assert captured.planned.sum() > captured.baseline.sum()
    slot_cols = {"weekday": weekday("timestamp") + 1, "hour_of_day": hour("timestamp")}
    backtest = (
        holdout_df.withColumns(slot_cols)
        .toPandas()
        .merge(schedule, on=["channel_id", *slot_cols])
    )
    round_robin_minutes = (
        backtest.duration_minutes / backtest.channel_id.map(show_counts)
    ).sum()
    assert captured.planned.sum() > 1.1 * round_robin_minutes
    share = backtest.duration_minutes / backtest.audience_minutes
    assert captured.planned.sum() == pytest.approx(
        share @ backtest.expected_minutes, rel=0.2
    )


@pytest.fixture(scope="module")
def ad_plan(spark, medium_dir):
    train_df = read_view_log(spark, medium_dir).where(is_before(MARCH_31))
    demographics_df = read_raw_table(spark, medium_dir, "demographics")
    return ad_placement.optimize_ad_placement(train_df, demographics_df).toPandas()


def test_ad_plan_increases_revenue_within_per_segment_completion_budget(ad_plan):
    assert set(ad_plan.recommended_load) == set(range(6))
    assert (ad_plan.recommended_load == ad_plan.current_load)[
        ad_plan.current_load == 2
    ].any()
    assert ad_plan.expected_completion.between(20, 100).all()
    assert ad_plan.expected_revenue.sum() > 1.05 * ad_plan.current_revenue.sum()

    loss = ad_plan.views * (ad_plan.current_completion - ad_plan.expected_completion)
    segments = ad_plan.assign(loss=loss).groupby(["age_group", "subscription_type"])
    assert (segments.loss.sum() / segments.views.sum()).max() <= 0.25 + 1e-9


def test_predicted_ad_revenue_uplift_matches_holdout(spark, medium_dir, ad_plan):
    holdout = read_view_log(spark, medium_dir).where(
        ~is_before(MARCH_31) & expr("ads_watched BETWEEN 1 AND 5 AND ad_revenue >= 0")
    )
    holdout = views_with_segment(
        holdout, read_raw_table(spark, medium_dir, "demographics"), ["age_group"]
    )
    join_keys = [
        "channel_id",
        "show_name",
        "hour_of_day",
        "age_group",
        "subscription_type",
    ]
    holdout = holdout.withColumn("hour_of_day", hour("timestamp")).toPandas()
    backtest = holdout.merge(ad_plan, on=join_keys)
    ad_load_delta = backtest.recommended_load - backtest.current_load
    uplift = ad_load_delta @ (backtest.ad_revenue / backtest.ads_watched)
    assert len(backtest) > 300 and uplift > 0
    assert uplift == pytest.approx(ad_load_delta @ backtest.value_per_ad, rel=0.15)


def test_predicted_completion_loss_per_ad_matches_holdout(spark, medium_dir, ad_plan):
    ad_load_delta = ad_plan.recommended_load - ad_plan.current_load
    predicted_slope = np.polyfit(
        ad_load_delta, ad_plan.expected_completion - ad_plan.current_completion, 1
    )[0]

    holdout_df = read_view_log(spark, medium_dir).where(
        ~is_before(MARCH_31)
        & in_range("ads_watched")
        & in_range("completion_percentage")
    )
    observed_slope = holdout_df.agg(
        regr_slope("completion_percentage", "ads_watched")
    ).first()[0]
    assert predicted_slope == pytest.approx(observed_slope, rel=0.25)


def test_ad_plan_shifts_ads_to_higher_revenue_show(spark):
    revenue_by_show = {"cheap": 20.0, "dear": 400.0}
    views = [
        view(show_name=show, ad_revenue=revenue)
        for show, revenue in revenue_by_show.items()
    ] * 49
    views += [
        view(show_name=show, completion_percentage=None) for show in revenue_by_show
    ]
    plan_df = ad_placement.optimize_ad_placement(
        make_df(spark, views, VIEW_SCHEMA),
        make_df(spark, [], RAW_TABLES["demographics"]),
    )
    loads_df = plan_df.select("show_name", "views", "recommended_load")
    assert sorted(loads_df.collect()) == [("cheap", 50, 0), ("dear", 50, 4)]


MODEL_QUERIES = {
    name: run for name, run in all_queries().items() if ".models." in run.__module__
}


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_model_outputs_are_finite_on_edge_case_data(spark, odd_dir, name):
    outputs = (
        MODEL_QUERIES[name](spark, odd_dir)
        .drop("actual")
        .toPandas()
        .select_dtypes("number")
    )
    assert len(outputs) and np.isfinite(outputs.to_numpy(dtype=float)).all()
