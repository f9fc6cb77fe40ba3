"""Exact audience overlaps between items, from distinct rows of ``item`` and ``viewer``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
    xxhash64,
)

from airtime.operators.skew import lookup_join, get_shuffle_partitions, salted_join
from airtime.workspace import materialize

TILE_ITEMS = 256
BUCKET_VIEWERS = 2_048


def build_item_tiles(item_viewers: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Split each viewer's items into sorted ``items`` arrays of about ``tile_size`` elements.

    ``tile`` is the tile index and ``tiles`` is the viewer's tile count.
    """
    multi_tile_viewers = materialize(
        item_viewers.groupBy("viewer")
        .agg(ceil(count("*") / tile_size).alias("tiles"))
        .filter(col("tiles") > 1)
    )
    return (
        lookup_join(item_viewers, multi_tile_viewers, "viewer")
        .fillna(1, "tiles")
        .groupBy("viewer", "tiles", pmod(xxhash64("item"), "tiles").alias("tile"))
        .agg(sort_array(collect_list("item")).alias("items"))
    )


def shared_viewers(item_viewers: DataFrame, tile_size: int = TILE_ITEMS) -> DataFrame:
    """Count the ``shared`` viewers of every overlapping pair ``item_a`` < ``item_b``.

    This is the sparse product of the viewer-by-item matrix with itself, so cost scales with the
    non-zero cells of the result. Each viewer's items are split into tiles of about ``tile_size``,
    which limits array size and spreads high-degree viewers across tasks. Identical tiles are
    multiplied once, and counts are partially aggregated before the shuffle.
    """
    tiles = build_item_tiles(item_viewers, tile_size)
    return (
        _count_pairs_within_tiles(tiles)
        .unionByName(_count_pairs_between_tiles(tiles.filter(col("tiles") > 1)))
        .groupBy("item_a", "item_b")
        .agg(F.sum("viewers").alias("shared"))
    )


def _count_pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    later_items = F.slice("items", col("index") + 2, size("items"))
    return (
        tiles.filter(size("items") > 1)
        .groupBy("items")
        .agg(count("*").alias("viewers"))
        .select("*", posexplode("items").alias("index", "item_a"))
        .select("item_a", explode(later_items).alias("item_b"), "viewers")
    )


def _count_pairs_between_tiles(tiles: DataFrame) -> DataFrame:
    # Use a fixed partition count: the input is small, but each row is expensive to process.
    num_partitions = get_shuffle_partitions(tiles)
    is_lower = col("tile") < col("partner")
    return (
        tiles.withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .filter(col("tile") != col("partner"))
        .withColumn("block", sort_array(array("tile", "partner")))
        .repartition(num_partitions, "viewer", "block")
        .groupBy("viewer", "block")
        .agg(
            F.max(when(is_lower, col("items"))).alias("lower"),
            F.max(when(~is_lower, col("items"))).alias("upper"),
        )
        .select(explode("lower").alias("one"), "upper")
        .select("one", explode("upper").alias("other"))
        .select(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
            lit(1).alias("viewers"),
        )
    )


def join_item_attributes(pairs: DataFrame, item_attributes: DataFrame) -> DataFrame:
    """Join ``item_attributes`` to both items of each pair, with suffixes ``_a`` and ``_b``."""
    for side in "ab":
        suffixed = item_attributes.toDF(
            *(f"{name}_{side}" for name in item_attributes.columns)
        )
        pairs = pairs.join(suffixed, f"item_{side}")
    return pairs


def jaccard(shared: Column) -> Column:
    """Return the Jaccard similarity from ``shared``, ``viewers_a`` and ``viewers_b``."""
    return shared / (col("viewers_a") + col("viewers_b") - shared)


def find_similar_items(
    item_viewers: DataFrame,
    min_percent: int,
    min_shared: int = 1,
    min_viewers: int = 1,
    bucket_size: int = BUCKET_VIEWERS,
) -> DataFrame:
    """Return all item pairs whose audiences have a Jaccard similarity of at least ``min_percent``.

    Uses exact prefix filtering (Bayardo, Ma and Srikant, 2007). For an item that needs ``k`` shared
    viewers, fewer than ``k`` of its highest-degree viewers (those who watch the most items) form
    its *suffix*. Any similar pair still shares a viewer in its prefixes, so high-degree viewers
    generate no candidates. Suffixes are checked afterwards, only for pairs that could still reach
    the threshold.
    """

    def is_similar(shared: Column) -> Column:
        union_size = col("viewers_a") + col("viewers_b") - shared
        return (shared >= min_shared) & (100 * shared >= min_percent * union_size)

    item_viewers = materialize(item_viewers)
    viewer_degrees = materialize(
        item_viewers.groupBy("viewer").agg(count("*").alias("width"))
    )
    item_viewers = lookup_join(item_viewers, viewer_degrees, "viewer")
    suffixes = materialize(
        _build_suffixes(item_viewers, min_percent, min_shared, min_viewers)
    )
    with_cutoffs = materialize(
        lookup_join(item_viewers, suffixes.select("item", "cut"), "item", "inner")
    )
    prefixes = with_cutoffs.filter(col("width") <= col("cut")).select("item", "viewer")

    # Any shared viewer not in both prefixes is in the suffix of the item with the lower cutoff.
    a_has_lower_cutoff = col("cut_a") <= col("cut_b")
    suffix_size = when(a_has_lower_cutoff, col("tail_a")).otherwise(col("tail_b"))
    candidates = materialize(
        join_item_attributes(shared_viewers(prefixes), suffixes)
        .filter(
            is_similar(least(col("shared") + suffix_size, "viewers_a", "viewers_b"))
        )
        .withColumn(
            "item", when(a_has_lower_cutoff, col("item_a")).otherwise(col("item_b"))
        )
        .withColumn(
            "other", when(a_has_lower_cutoff, col("item_b")).otherwise(col("item_a"))
        )
    )
    pair_columns = ["item_a", "item_b", "viewers_a", "viewers_b"]
    max_viewers = suffixes.agg(F.max("viewers")).first()[0] or 0
    suffix_overlap = _count_suffix_overlap(
        candidates, with_cutoffs, max_viewers // bucket_size + 1
    )
    return (
        candidates.select(*pair_columns, "shared")
        .unionByName(suffix_overlap.select(*pair_columns, "shared"))
        .groupBy(*pair_columns)
        .agg(F.sum("shared").alias("shared"))
        .filter(is_similar(col("shared")))
    )


def _count_suffix_overlap(
    candidates: DataFrame, with_cutoffs: DataFrame, num_buckets: int
) -> DataFrame:
    """Count the suffix viewers of ``item`` who also watch ``other``, per candidate and bucket.

    Bucketing by viewer splits a large intersection into small arrays across many tasks.
    """

    def collect_by_bucket(item_viewers: DataFrame, name: str) -> DataFrame:
        bucket = pmod(xxhash64("viewer"), lit(num_buckets)).alias("bucket")
        viewers = collect_list("viewer").alias(name)
        return materialize(item_viewers.groupBy("item", bucket).agg(viewers))

    suffix_viewers = collect_by_bucket(
        with_cutoffs.filter(col("width") > col("cut")), "in_tail"
    )
    audiences = collect_by_bucket(with_cutoffs, "in_other").withColumnRenamed(
        "item", "other"
    )
    shared = size(array_intersect("in_other", "in_tail"))
    with_suffixes = salted_join(candidates, suffix_viewers, "item")
    return with_suffixes.join(audiences, ["other", "bucket"]).withColumn(
        "shared", shared
    )


def _build_suffixes(
    item_viewers: DataFrame, min_percent: int, min_shared: int, min_viewers: int
) -> DataFrame:
    """Return each item's ``viewers`` count, degree cutoff (``cut``) and suffix size (``tail``).

    The suffix holds the viewers whose degree (``width``) is above the cutoff.
    """
    item_window = Window.partitionBy("item")
    degree_counts = (
        item_viewers.groupBy("item", "width")
        .count()
        .withColumns(
            {
                "viewers": F.sum("count").over(item_window),
                "wider": F.sum("count").over(item_window.orderBy(desc("width")))
                - col("count"),
            }
        )
    )
    suffix_size = col("wider")
    viewers = col("viewers")
    min_union = viewers + greatest(min_viewers - suffix_size, lit(0))
    below_threshold = (suffix_size < min_shared) | (
        100 * suffix_size < min_percent * min_union
    )
    return (
        degree_counts.filter(
            below_threshold & (viewers >= max(min_viewers, min_shared))
        )
        .groupBy("item", "viewers")
        .agg(F.min("width").alias("cut"), F.max("wider").alias("tail"))
    )
