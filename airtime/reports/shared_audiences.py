"""Audience overlap between channels and between shows, for bundling and cross-promotion."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from airtime.entities.views import filter_not_null
from airtime.operators.graph import connected_components
from airtime.operators.overlap import (
    build_item_tiles,
    jaccard,
    shared_viewers,
    find_similar_items,
    join_item_attributes,
)
from airtime.operators.skew import lookup_join, get_shuffle_partitions, salted_join
from airtime.sources.dataset import read_view_log
from airtime.workspace import materialize


def _get_audience_members(views: DataFrame, item_col: str) -> DataFrame:
    return (
        filter_not_null(views, item_col, "user_id")
        .select(item_col, "user_id")
        .distinct()
        .toDF("item", "viewer")
    )


def channel_audience_overlap(views: DataFrame) -> DataFrame:
    """Compute the exact shared viewer count for each channel pair with overlapping audiences."""
    members = materialize(_get_audience_members(views, "channel_id"))
    audience_sizes = members.groupBy("item").agg(count("*").alias("viewers"))
    return join_item_attributes(shared_viewers(members), audience_sizes).select(
        col("item_a").alias("channel_a"),
        col("item_b").alias("channel_b"),
        "viewers_a",
        "viewers_b",
        col("shared").alias("shared_viewers"),
        jaccard(col("shared")).alias("jaccard"),
    )


def channel_audience_groups(
    views: DataFrame, min_percent: int = 15, min_shared: int = 3
) -> DataFrame:
    """Group channels into connected components of the audience similarity graph."""
    edges = find_similar_items(
        _get_audience_members(views, "channel_id"), min_percent, min_shared
    )
    components = connected_components(edges.select("item_a", "item_b")).toDF(
        "channel_id", "group_id"
    )
    channel_groups = (
        filter_not_null(views, "channel_id")
        .select("channel_id")
        .distinct()
        .join(components, "channel_id", "left")
        .withColumn("group_id", coalesce("group_id", "channel_id"))
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    groups_with_size = lookup_join(channel_groups, group_sizes, "group_id").fillna(
        1, "group_size"
    )
    return groups_with_size.select("channel_id", "group_id", "group_size")


def similar_shows(
    views: DataFrame, min_percent: int = 30, min_viewers: int = 5
) -> DataFrame:
    """Find show pairs across channels with an audience Jaccard index of at least ``min_percent``."""
    pairs = find_similar_items(
        _get_audience_members(views, "show_name"), min_percent, min_viewers=min_viewers
    )
    return pairs.select(
        col("item_a").alias("show_a"),
        col("item_b").alias("show_b"),
        "viewers_a",
        "viewers_b",
        jaccard(col("shared")).alias("similarity"),
    )


def show_association_rules(
    views: DataFrame,
    min_viewers: int = 5,
    support_denominator: int = 1000,
    min_confidence: float = 0.25,
) -> DataFrame:
    """Mine association rules with one or two antecedent shows and one consequent show.

    Minimum support is ``min_viewers`` or ``1 / support_denominator`` of all users, whichever is
    larger. This caps the number of frequent shows, and so the size of every array built here, at
    ``support_denominator`` times the mean number of shows per user, regardless of log size.
    Candidate triples are generated from frequent pairs only.
    """
    audiences = materialize(
        _get_audience_members(views, "show_name").withColumnRenamed("item", "show")
    )
    user_count = audiences.select("viewer").distinct().count()
    is_frequent = col("viewers") >= max(
        min_viewers, math.ceil(user_count / support_denominator)
    )

    # Assign IDs in ascending order of support, so each show is the prefix of few frequent pairs.
    show_support = (
        audiences.groupBy("show").agg(count("*").alias("viewers")).filter(is_frequent)
    )
    shows = materialize(
        show_support.orderBy("viewers", "show").withColumn(
            "item", monotonically_increasing_id()
        )
    )
    members = materialize(
        lookup_join(audiences, shows, "show", "inner").select("item", "viewer")
    )
    pairs = materialize(
        shared_viewers(members).toDF("a", "b", "viewers").filter(is_frequent)
    )
    triples = _count_triples(members, pairs).filter(is_frequent)
    return _build_association_rules(shows, pairs, triples, user_count).filter(
        col("confidence") >= min_confidence
    )


def _build_association_rules(
    shows: DataFrame, pairs: DataFrame, triples: DataFrame, user_count: int
) -> DataFrame:
    """Generate all rules from frequent pairs and triples, with show names, confidence and lift."""

    def build_rule(antecedent_a: str, antecedent_b: str, consequent: str) -> Column:
        return struct(
            col(antecedent_a).alias("item_a"),
            col(antecedent_b).alias("item_b"),
            col(consequent).alias("item"),
        )

    # A single-show antecedent is encoded by repeating the show.
    pair_rules = array(build_rule("a", "a", "b"), build_rule("b", "b", "a"))
    triple_rules = array(
        build_rule("a", "b", "c"), build_rule("a", "c", "b"), build_rule("b", "c", "a")
    )
    antecedent_support = (
        shows.select("item", "item", "viewers")
        .union(pairs)
        .toDF("item_a", "item_b", "led")
    )
    rules = (
        pairs.select(inline(pair_rules), "viewers")
        .unionByName(triples.select(inline(triple_rules), "viewers"))
        .join(antecedent_support, ["item_a", "item_b"])
        .withColumn("confidence", col("viewers") / col("led"))
        .join(shows.toDF("also_watches", "audience", "item"), "item")
    )
    return join_item_attributes(rules, shows.select("item", "show")).select(
        least("show_a", "show_b").alias("show_a"),
        when(col("item_a") != col("item_b"), greatest("show_a", "show_b")).alias(
            "show_b"
        ),
        "also_watches",
        "viewers",
        "confidence",
        (col("confidence") * user_count / col("audience")).alias("lift"),
    )


def _count_triples(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the viewers of each show triple ``a`` < ``b`` < ``c`` whose pairs are all frequent.

    The unit of work is one (viewer, show) with the show's frequent-pair neighbours that the viewer
    also watches. No row holds a whole basket, and a viewer of every show is spread over all tasks.
    """
    adjacency_lists = materialize(
        pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    )

    def intersect_with_neighbours(df: DataFrame, item_col: str) -> DataFrame:
        common_items = array_intersect("partners", "items")
        joined = df.join(adjacency_lists.withColumnRenamed("a", item_col), item_col)
        return joined.withColumn("items", common_items).drop("partners")

    tiles = build_item_tiles(members).filter((col("tiles") > 1) | (size("items") >= 3))
    prefix_tiles = salted_join(members.withColumnRenamed("item", "a"), tiles, "viewer")
    candidates = (
        intersect_with_neighbours(prefix_tiles, "a")
        # Use a fixed partition count: these rows are small, but each can be expensive to process.
        .repartition(get_shuffle_partitions(members), "viewer", "a")
        .groupBy("viewer", "a")
        .agg(flatten(collect_list("items")).alias("items"))
        .filter(size("items") >= 2)
        .select("a", "items", explode("items").alias("b"))
    )
    triples = intersect_with_neighbours(candidates, "b").withColumn(
        "c", explode("items")
    )
    return triples.groupBy("a", "b", "c").agg(count("*").alias("viewers"))


def run_channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience overlap between channels."""
    return channel_audience_overlap(read_view_log(spark, data_dir))


def run_channel_audience_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report candidate channel bundles."""
    return channel_audience_groups(read_view_log(spark, data_dir))


def run_approx_similar_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of shows with similar audiences."""
    return similar_shows(read_view_log(spark, data_dir))


def run_show_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report association rules between shows for cross-promotion."""
    return show_association_rules(read_view_log(spark, data_dir))
