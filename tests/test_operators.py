"""Test operators against brute-force results, lowering thresholds to cover large-data paths."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, floor, lit, when

from airtime.functions.clock import MINUTE
from airtime.operators import keyed, ordered, rows, skew
from airtime.operators.graph import connected_components, page_rank
from airtime.operators.intervals import compute_concurrency, stitch
from airtime.operators.overlap import shared_viewers, find_similar_items
from airtime.operators.regression import fit_least_squares
from airtime.operators.throttle import throttle
from airtime.session import session_settings
from airtime.workspace import Scratch
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.tables import make_df


@pytest.fixture
def draw():
    return random.Random(7)


def test_renames_positional_columns_and_drops_header_rows(spark):
    raw_df = make_df(
        spark,
        [("id", "plan"), ("id", None), ("U1", "plan")],
        "col0 string, plan string",
    )
    result_df = rows.drop_header_rows(rows.rename_positional(raw_df, ["id", "absent"]))
    assert result_df.columns == ["id", "plan"]
    assert result_df.collect() == [("id", None), ("U1", "plan")]


def test_filter_by_key_treats_key_as_literal_and_never_matches_null(spark):
    df = make_df(spark, [("a", 1), (None, 2)], "key string, n int")
    assert rows.filter_by_key(df, "key", "a", ["n"]).collect() == [(1,)]
    for unmatched_key in (None, "key", "a' OR '1'='1"):
        assert rows.filter_by_key(df, "key", unmatched_key, ["n"]).isEmpty()


def test_preview_is_deterministic_when_ordered(spark):
    assert rows.preview(spark.range(50).repartition(4), 2, ["id"]).collect() == [
        (0,),
        (1,),
    ]


def test_first_and_last_per_key_keep_whole_rows(spark):
    df = make_df(
        spark,
        [(1, None, "a"), (1, 5, None), (1, 6, "c"), (None, 1, "d")],
        "k int, n int, v string",
    )
    assert_same_rows(
        keyed.first_per_key(df, ["k"], ["n"]).collect(), [(1, 5, None), (None, 1, "d")]
    )
    assert_same_rows(
        keyed.last_per_key(df, ["k"], ["n"]).collect(), [(1, 6, "c"), (None, 1, "d")]
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["-1", "1MB"])
def test_lookup_join_matches_standard_join(spark, how, threshold):
    join_key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 50)
    fact_df = spark.range(6_000, numPartitions=7).select(join_key.alias("key"), "id")
    lookup_df = spark.range(40).selectExpr("int(id) AS key", "id * 2 AS value")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = skew.lookup_join(fact_df, lookup_df, "key", how)
    assert Counter(joined_df.collect()) == Counter(
        fact_df.join(lookup_df, "key", how).collect()
    )


def test_is_skewed_key_flags_only_frequent_keys(spark):
    df = spark.range(3_000).select(
        when(col("id") < 2_000, -1).otherwise(col("id")).alias("k")
    )
    assert df.filter(skew.is_skewed_key(df, "k")).distinct().collect() == [(-1,)]


def test_sliced_windows_match_unsliced_windows(spark, draw):
    data = sorted(
        {
            (draw.choice("ab"), draw.randrange(300), draw.randrange(-5, 9))
            for _ in range(150)
        }
    )
    df = make_df(spark, data, "k string, at int, n int")
    order_by = ["at", "n"]
    slice_expr = when(col("k") == "a", floor(col("at") / 7))

    totals_df = ordered.with_running_totals(
        df, ["k"], ["at"], slice_expr, total=col("n")
    )
    expected = [
        (*row, sum(n for k, ts, n in data if k == row[0] and ts <= row[1]))
        for row in data
    ]
    assert_same_rows(totals_df.collect(), expected)

    adjacent_pairs = [
        (prev, curr) for prev, curr in zip(data, data[1:]) if prev[0] == curr[0]
    ]
    lead_values = {prev: curr[1:] for prev, curr in adjacent_pairs}
    lag_values = {curr: prev[1:] for prev, curr in adjacent_pairs}
    for operator, neighbours in (
        (ordered.with_next, lead_values),
        (ordered.with_previous, lag_values),
    ):
        actual = sorted(
            operator(df, ["k"], order_by, slice_expr).collect(), key=lambda row: row[:3]
        )
        assert actual == [(*row, neighbours.get(row)) for row in data]


def test_running_totals_without_partition_keys(spark):
    sliced_df = ordered.with_range_slices(spark.range(100_000), [desc("id")])
    ranked_df = ordered.with_running_totals(
        sliced_df, [], [desc("id")], col("slice"), rank=lit(1)
    )
    assert ranked_df.filter(col("id") + col("rank") == 100_000).count() == 100_000


@pytest.mark.parametrize("count", [60, 1_200])
def test_concurrency_counts_active_intervals_at_each_timestamp(spark, draw, count):
    starts = [10 * MINUTE * draw.randrange(-20, 20) for _ in range(count)]
    intervals = [
        ("k", start, start + 10 * MINUTE * draw.randint(1, 18)) for start in starts
    ]
    concurrency = compute_concurrency(
        make_df(spark, intervals, "k string, start long, end long"), "k"
    ).collect()
    for row in concurrency:
        assert row.open == sum(start <= row.at < end for _, start, end in intervals)
    assert sum(row.open * row.lasts for row in concurrency) == sum(
        e - s for _, s, e in intervals
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_stitch_merges_nested_intervals_and_splits_at_exact_gap(spark, copies):
    intervals = [
        ("k", *interval, 1)
        for interval in [(0, 100), (5, 6), (60, 61), (109, 110), (120, 121)]
    ]
    df = make_df(spark, intervals * copies, "k string, start long, end long, n int")
    merged_df = stitch(df, "k", gap=10, measures=["n"])
    assert sorted(merged_df.collect()) == [
        ("k", 0, 110, 4 * copies),
        ("k", 120, 121, copies),
    ]


def test_throttle_measures_cooldown_from_last_emitted_event(spark, draw):
    timestamps_by_key = {
        "endless": list(
            accumulate(draw.choice([1, 7, 20]) * MINUTE for _ in range(400))
        ),
        "busy": list(
            accumulate(draw.choice([1, 5, 10, 30, 60, 200]) * MINUTE for _ in range(90))
        ),
        "quiet": [0, 60 * MINUTE - 1, 60 * MINUTE],
    }
    expected = []
    for key, timestamps in timestamps_by_key.items():
        for ts in timestamps:
            if ts == timestamps[0] or ts >= expected[-1][1] + 60 * MINUTE:
                expected.append((key, ts))
    df = make_df(
        spark,
        [(key, ts) for key in timestamps_by_key for ts in timestamps_by_key[key]],
        "k string, at long",
    )
    with Scratch(spark, "test") as scratch:
        assert sorted(throttle(df, ["k"], 60 * MINUTE, scratch).collect()) == sorted(
            expected
        )


@pytest.fixture
def members(draw):
    """Return (item, viewer) pairs with clustered audiences and two viewers of almost every item."""
    clustered_pairs = {
        (item, 8 * (item // 4) + draw.randrange(10)) for item in list(range(40)) * 7
    }
    heavy_viewer_pairs = {
        (item, viewer)
        for item in range(45)
        for viewer in (-1, -2)
        if draw.random() < 0.9
    }
    return sorted(clustered_pairs | heavy_viewer_pairs)


@pytest.mark.parametrize("tile_items", [3, 256])
def test_shared_viewer_counts_are_exact_for_any_tile_size(spark, members, tile_items):
    result_df = shared_viewers(
        make_df(spark, members, "item int, viewer int"), tile_items
    )
    assert sorted(result_df.collect()) == [
        (a, b, n) for a, b, _, _, n in brute_force.compute_overlaps(members)
    ]


@pytest.mark.parametrize(
    "percent, shared, viewers, bucket",
    [(15, 3, 1, 4), (30, 1, 5, 1_000), (60, 1, 1, 20)],
)
def test_find_similar_items_returns_all_qualifying_pairs(
    spark, members, percent, shared, viewers, bucket
):
    watched_by_all = [(item, viewer) for item in (98, 99) for viewer in range(-2, 85)]
    members = [*members, *watched_by_all]
    expected = [
        (a, b, size_a, size_b, n)
        for a, b, size_a, size_b, n in brute_force.compute_overlaps(members)
        if n >= shared
        and min(size_a, size_b) >= viewers
        and 100 * n >= percent * (size_a + size_b - n)
    ]
    df = make_df(spark, members, "item int, viewer int")
    result_df = find_similar_items(df, percent, shared, viewers, bucket)
    assert expected and sorted(result_df.collect()) == expected


def test_connected_components_handles_long_chains(spark, draw):
    chain = draw.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (202, 200), (202, 201), (201, 202), (300, 300)]
    roots = dict(connected_components(make_df(spark, edges, "a int, b int")).collect())
    assert roots == dict.fromkeys(range(1, 100), 0) | {201: 200, 202: 200}


def test_page_rank_is_within_tolerance_on_slowly_converging_graph(spark):
    edges = [
        (0, 1, 1),
        (1, 0, 1),
        (2, 0, 1),
        (2, 3, 5),
        (3, 4, 1),
        (4, 5, 2),
        (5, 3, 9),
        (5, 6, 1),
    ]
    nodes = list(range(8))
    scores_df = page_rank(
        make_df(spark, [(node,) for node in nodes], "node int"),
        make_df(spark, edges, "source int, target int, weight int"),
    )
    assert dict(scores_df.collect()) == pytest.approx(
        brute_force.page_rank(nodes, edges), rel=1e-3
    )


def test_least_squares_matches_numpy_and_handles_degenerate_cases(spark, draw):
    points = [
        (draw.randrange(180), draw.randrange(2), draw.random()) for _ in range(60)
    ]
    groups = {
        "plain": points,
        "collinear": [(x, 3 * x + 1, y) for x, _, y in points],
        "constant feature": [(x, 7, y) for x, _, y in points],
        "constant target": [(x, z, 0.3) for x, z, _ in points],
    }
    data = [(key, *point) for key in groups for point in groups[key]]
    df = make_df(spark, data, "k string, x int, z int, y double")
    fits_df = fit_least_squares(df, ["k"], col("y"), {"x": col("x"), "z": col("z")})
    fits = {row.k: row[2:] for row in fits_df.collect()}

    design = np.array([(1, x, z) for x, z, _ in points])
    target = np.array(points)[:, 2]
    weights, (residual,), *_ = np.linalg.lstsq(design, target)
    assert fits["plain"] == pytest.approx(
        (*weights, 1 - residual / target.var() / len(target))
    )
    assert fits["collinear"] == fits["constant feature"] == (None,) * 4
    assert fits["constant target"] == pytest.approx((0.3, 0, 0, None))


def test_least_squares_detects_constant_feature_after_merging_partial_aggregates(spark):
    # Merging the partial mean of 49 ones rounds to just below 1, giving a tiny nonzero variance.
    df = spark.range(98, numPartitions=2).selectExpr(
        "0 AS k", "id % 7 AS y", "id >= 0 AS live"
    )
    fit = fit_least_squares(df, ["k"], col("y"), {"if_live": col("live")}).first()
    assert fit == (0, 98, None, None, None)
