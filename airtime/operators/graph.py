"""Graph algorithms built on iterative joins and aggregations, without collecting adjacency lists."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from airtime.operators.keyed import with_share
from airtime.operators.skew import salted_join
from airtime.workspace import materialize

_STEPS_BETWEEN_CHECKS = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the smallest ``root`` reachable from each ``node`` in a two-column edge list.

    Roots themselves are not listed. Alternating large-star and small-star steps (Kiveris et al.,
    2014) converge in a number of iterations logarithmic in the length of the longest path.
    """
    src, dst = edge_list.columns
    edges = materialize(
        edge_list.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = salted_join(edges, min_roots, "root", "left")
    return joined.select("node", coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined = salted_join(edges, _min_root_per_node(edges), "node")
    return joined.select(node.alias("node"), col("lowest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("has_root", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.max("has_root").alias("has_root")
    )
    return degrees.filter((col("has_root") == 1) & (col("edges") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, within a relative ``tolerance``.

    ``edges`` has ``source``, ``target`` and ``weight`` columns. Dangling nodes distribute their
    score uniformly. The scores are the normalised solution of ``y = 1 + damping * inflow(y)``.
    If an iteration changes no ``y`` by more than ``e``, each has a relative error of at most ``e``,
    so the convergence criterion bounds the per-node error and not just the total.
    """
    transitions = materialize(
        with_share(edges, ["source"], "weight", "share").select(
            col("source").alias("node"),
            "target",
            (damping * col("share")).alias("share"),
        )
    )
    outflow = transitions.groupBy("node").agg(F.sum("share").alias("passed_on"))
    base_ranks = materialize(
        nodes.join(outflow, "node", "left").select(
            "node",
            lit(1.0).alias("y"),
            (1 - coalesce("passed_on", lit(0.0))).alias("leak"),
        )
    )

    def update_ranks(current_ranks: DataFrame) -> DataFrame:
        inflow = transitions.join(current_ranks, "node").select(
            col("target").alias("node"), (col("y") * col("share")).alias("y")
        )
        return (
            base_ranks.unionByName(inflow, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.sum("y").alias("y"), F.max("leak").alias("leak"))
        )

    ranks, max_delta = base_ranks, math.inf
    while max_delta > tolerance / 3:
        for _ in range(_STEPS_BETWEEN_CHECKS):
            ranks = update_ranks(ranks)
        ranks = _rescale_ranks(materialize(ranks))
        signed_ranks = update_ranks(ranks).unionByName(ranks.withColumn("y", -col("y")))
        deltas = signed_ranks.groupBy("node").agg(F.abs(F.sum("y")).alias("move"))
        max_delta = deltas.agg(F.max("move")).first()[0] or 0.0
    total = ranks.agg(F.sum("y")).first()[0]
    return ranks.select("node", (col("y") / lit(total)).alias("score"))


def _rescale_ranks(ranks: DataFrame) -> DataFrame:
    """Scale ``y`` so leaked and injected rank mass balance, removing the slowest-decaying error."""
    factor = ranks.agg(count("*") / F.sum(col("y") * col("leak"))).first()[0]
    return ranks.withColumn("y", col("y") * lit(factor))
