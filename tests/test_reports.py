"""Tests for reports with no exact SQL equivalent: iterative algorithms, estimates and samples."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import desc, unhex

from airtime.reports import (
    advertising,
    engagement,
    estimates,
    panels,
    quality,
    switching,
)
from airtime.schemas import VIEW_SCHEMA
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.sql_definitions import load_sql_definitions
from tests import brute_force
from tests.comparison import assert_same_rows, connect
from tests.tables import make_df, view

PROFILES_SUBQUERY = f"({load_sql_definitions()['resolve_user_profiles']})"


def run_sql(data_dir, sql):
    return connect(data_dir).sql(sql).fetchall()


@pytest.mark.parametrize("shortlist", [3, 63])
def test_reach_plan_matches_greedy_reference(spark, odd_dir, shortlist):
    show_viewers = run_sql(
        odd_dir,
        """SELECT (channel_id, show_name), user_id FROM viewership_logs
           WHERE ads_watched > 0 AND channel_id || show_name || user_id IS NOT NULL""",
    )
    plan = advertising.plan_max_reach(
        read_view_log(spark, odd_dir), shortlist=shortlist
    )
    assert sorted(plan.collect()) == brute_force.greedy_reach(show_viewers, 10)


def test_reach_plan_stops_when_all_viewers_are_reached(spark):
    views = [
        view(show_name="B"),
        view(show_name="A"),
        view(show_name="C", user_id="U2"),
    ]
    plan = advertising.plan_max_reach(make_df(spark, views, VIEW_SCHEMA))
    assert sorted(plan.collect()) == [
        (1, "CH001", "A", 1, 1, 1),
        (2, "CH001", "C", 1, 1, 2),
    ]


def test_channel_influence_matches_reference_page_rank(spark, odd_dir):
    edges = [
        switch[:3]
        for switch in run_sql(odd_dir, load_sql_definitions()["channel_switching"])
    ]
    channels = run_sql(
        odd_dir,
        """SELECT DISTINCT channel_id FROM viewership_logs
           WHERE channel_id || user_id || timestamp IS NOT NULL
             AND duration_minutes BETWEEN 1 AND 180""",
    )
    expected = brute_force.page_rank([channel for (channel,) in channels], edges)
    ranked = switching.run_channel_influence_rank(spark, odd_dir).collect()
    assert {row.channel_id: row.score for row in ranked} == pytest.approx(
        expected, rel=1e-3
    )
    for row in ranked:
        assert row.switches_in == sum(
            count for _, dst, count in edges if dst == row.channel_id
        )


def test_cell_level_raking_matches_viewer_level_raking(spark, odd_dir):
    users = run_sql(
        odd_dir,
        f"""SELECT (gender, age_group, region),
                   user_id IN (SELECT user_id FROM viewership_logs WHERE device = 'Smart TV')
            FROM {PROFILES_SUBQUERY} WHERE gender || age_group || region IS NOT NULL""",
    )
    viewers = [profile for profile, is_measured in users if is_measured]
    weights = [1.0] * len(viewers)
    for dim in [0, 1, 2] * 20:
        targets, marginals = Counter(profile[dim] for profile, _ in users), defaultdict(
            float
        )
        for profile, weight in zip(viewers, weights):
            marginals[profile[dim]] += weight
        weights = [
            w * targets[v[dim]] / marginals[v[dim]] for v, w in zip(viewers, weights)
        ]
    expected = [
        (*cell, viewers.count(cell), w)
        for cell, w in dict(zip(viewers, weights)).items()
    ]
    assert_same_rows(
        panels.run_rake_audience_weights(spark, odd_dir).collect(), expected
    )


def test_panel_has_exact_stratum_sizes_and_is_deterministic_per_seed(spark, medium_dir):
    demographics = read_raw_table(spark, medium_dir, "demographics")
    sizes = Counter(
        run_sql(medium_dir, f"SELECT age_group, region FROM {PROFILES_SUBQUERY}")
    )
    panel = set(panels.sample_viewer_panel(demographics).collect())
    assert Counter(row[1:3] for row in panel) == {
        stratum: math.ceil(n / 10) for stratum, n in sizes.items()
    }
    assert sum(row.weight for row in panel) == pytest.approx(sizes.total())

    reordered_df = demographics.union(demographics).orderBy(desc("col0"))
    assert set(panels.sample_viewer_panel(reordered_df).collect()) == panel
    reseeded_panel = set(panels.sample_viewer_panel(demographics, seed=1).collect())
    assert len(reseeded_panel & panel) < len(panel) / 2


def test_engagement_regression_matches_numpy(spark, odd_dir):
    groups = run_sql(
        odd_dir,
        """SELECT genre, list([1, duration_minutes, ads_watched, buffer_count, is_live::INT,
                               engagement_score])
           FROM viewership_logs
           WHERE genre || is_live IS NOT NULL AND engagement_score BETWEEN 0.2 AND 1
             AND duration_minutes BETWEEN 1 AND 180 AND ads_watched BETWEEN 0 AND 5
             AND buffer_count BETWEEN 0 AND 3
           GROUP BY genre HAVING count(*) >= 100""",
    )
    expected = []
    for genre, samples in groups:
        design_matrix = np.array(samples)[:, :-1]
        target = np.array(samples)[:, -1]
        coefs, (residual,), *_ = np.linalg.lstsq(design_matrix, target)
        expected.append(
            (genre, len(samples), *coefs, 1 - residual / target.var() / len(samples))
        )
    assert_same_rows(
        engagement.run_engagement_drivers(spark, odd_dir).collect(), expected
    )


def test_approx_reach_is_within_tolerance_at_every_rollup_level(spark, odd_dir):
    exact = run_sql(
        odd_dir,
        """SELECT channel_id, date_trunc('week', timestamp)::DATE AS week, count(*),
                  count(DISTINCT user_id)
           FROM viewership_logs WHERE channel_id || user_id || timestamp IS NOT NULL
           GROUP BY CUBE (channel_id, week)""",
    )
    actual = {
        row[:2]: row[2:]
        for row in estimates.run_approx_reach_rollup(spark, odd_dir).collect()
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.03)) for row in exact
    }


def test_reach_sketches_stay_small_and_count_returning_users_once(spark):
    views = spark.range(400_000).selectExpr(
        "'CH001' AS channel_id",
        "string(id div 2) AS user_id",
        "TIMESTAMP_NTZ '2025-03-03' + make_dt_interval(int(id % 2)) AS timestamp",
    )
    summaries = estimates.daily_reach_summaries(views)
    assert all(len(row.viewers) < 20_000 for row in summaries.collect())
    for row in estimates.reach_rollup(summaries).collect():
        assert row.approx_viewers == pytest.approx(200_000, rel=0.03)


def test_approx_quantiles_are_within_rank_error(spark, odd_dir):
    groups = dict(
        run_sql(
            odd_dir,
            """SELECT (genre, measure), list(value ORDER BY value)
               FROM (UNPIVOT viewership_logs ON duration_minutes, completion_percentage, ad_revenue
                     INTO NAME measure VALUE value)
               GROUP BY genre, measure""",
        )
    )
    actual = estimates.run_approx_watch_quantiles(spark, odd_dir).collect()
    assert {row[:2]: row.observations for row in actual} == {
        k: len(v) for k, v in groups.items()
    }
    for row in actual:
        values, n = groups[row[:2]], row.observations
        for name, q in estimates.QUANTILES.items():
            allowed = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert np.isclose(
                allowed, row[name], rtol=0, atol=0, equal_nan=True
            ).any(), (row, name)


def test_finds_heavy_hitters_when_shows_exceed_sketch_capacity(spark):
    views = spark.range(200_000, numPartitions=7).selectExpr(
        "'CH001' AS channel_id",
        "CASE WHEN id % 3 = 0 THEN 'a \"hit\"' WHEN id % 300 = 1 THEN '' "
        "WHEN id % 600 = 2 THEN 'nearly' ELSE string(id) END AS show_name",
    )
    actual = estimates.heavy_shows(views).collect()
    assert {row.total_views for row in actual} == {200_000}
    counts = {row.show_name: row.approx_views for row in actual}
    assert counts == pytest.approx({'a "hit"': 66_667, "": 667}, abs=100)


def test_session_audit_distinguishes_resends_from_collisions(spark):
    null_fields = dict.fromkeys(VIEW_SCHEMA.names[1:])
    resends = [
        ({}, {}),
        (null_fields, null_fields),
        ({"ad_revenue": 0.0}, {"ad_revenue": -0.0}),
        ({"ad_revenue": math.nan}, {"ad_revenue": -math.nan}),
    ]
    collisions = [
        *(({}, {name: None}) for name in null_fields),
        *(({}, {"genre": genre}) for genre in ("news", "News ")),
        ({}, {"timestamp": datetime(2025, 4, 14, 20, 15, 0, 1)}),
        ({}, {"ad_revenue": math.nextafter(150.5, 151)}),
        ({"genre": ""}, {"genre": None}),
        ({"ad_revenue": math.nan}, {"ad_revenue": None}),
        ({"device": "a", "platform": None}, {"device": None, "platform": "a"}),
        ({"device": "a,b", "platform": "c"}, {"device": "a", "platform": "b,c"}),
    ]
    pairs = enumerate(resends + collisions)
    views = [
        view(session_id=f"S{i:02}", **overrides)
        for i, pair in pairs
        for overrides in pair
    ]
    actual = sorted(
        quality.audit_session_ids(make_df(spark, views, VIEW_SCHEMA)).collect()
    )
    kinds = [row.kind for row in actual]
    assert kinds == ["resend"] * len(resends) + ["collision"] * len(collisions)


def test_session_audit_counts_malformed_rows_and_skips_missing_ids(spark):
    # These synthetic show names are hex strings that decode to invalid UTF-8 bytes.
    user_shows = [("U1", "FE"), ("U1", "FE"), ("U1", "FF"), ("U2", "FF"), (None, "FF")]
    rows = [view(user_id=user, show_name=show) for user, show in user_shows]
    rows += [
        view(session_id=session_id) for session_id in (None, None, "", "", "alone")
    ]
    views = make_df(spark, rows, VIEW_SCHEMA).withColumn(
        "show_name", unhex("show_name").cast("string")
    )
    assert quality.audit_session_ids(views).collect() == [("SID1", 5, 4, 2, "both")]
    assert quality.audit_session_ids(make_df(spark, [], VIEW_SCHEMA)).collect() == []
