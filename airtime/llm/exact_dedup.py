"""Exact deduplication using deterministic block IDs.

Texts are split into fixed-size blocks. Sorting assigns each distinct block a unique integer ID (the
``name`` column). Adjacent IDs are then paired and the pairs assigned IDs in the same way, halving
each document until a single ID remains. Hashes are used only for partitioning; equality is decided
by comparing bytes, so there are no collisions. The text is shuffled once.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sequence,
    sha2,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from airtime.llm.corpus import ASCII_SPACE, read_corpus_table, row_key, whole_text
from airtime.operators.skew import is_skewed_key, salted_join
from airtime.workspace import Scratch, materialize

_NUM_SHARDS = 1 << 24
_NULL_ID = 0


def _normalised_text() -> Column:
    return reduce(
        lambda text, char: replace(text, lit(char)), ASCII_SPACE, whole_text()
    )


def _with_rank_ids(df: DataFrame, shard_key: Column) -> DataFrame:
    """Add a positive ID, ``name``, combining the shard with the rank of ``value`` within it."""
    rank = dense_rank().over(Window.partitionBy("shard").orderBy("value")).cast("long")
    sharded_df = df.withColumn("shard", pmod(shard_key, lit(_NUM_SHARDS)))
    return sharded_df.withColumn("name", rank * _NUM_SHARDS + col("shard")).drop(
        "shard"
    )


def _assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace ``value`` with an integer ID, ``name``, that is unique to each distinct value.

    Skewed values too frequent for one task (at most two per shuffle partition) get negative IDs
    from a broadcast lookup table. Their rows are then partitioned by row key and position instead.
    """
    skewed_df = df.filter(is_skewed_key(df, "value")).select("value").distinct()
    lookup_df = _with_rank_ids(skewed_df, xxhash64("value")).select(
        "value", (-col("name")).alias("listed")
    )
    not_skewed = isnull("listed")
    joined_df = df.join(broadcast(lookup_df), "value", "left")
    joined_df = joined_df.withColumn("value", when(not_skewed, col("value")))
    shard_key = when(not_skewed, xxhash64("value")).otherwise(
        xxhash64("row_key", "position")
    )
    return _with_rank_ids(joined_df, shard_key).select(
        "row_key", "width", "position", coalesce("listed", "name").alias("name")
    )


def _split_into_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's ``position``, ``value`` and its text's block count, ``width`` (>= 1)."""
    num_blocks = greatest(ceil(length("bytes") / block_bytes).cast("int"), lit(1))
    block = substring("bytes", col("position") * block_bytes + 1, block_bytes)
    return (
        docs_df.select(row_key(), _normalised_text().cast("binary").alias("bytes"))
        .withColumn("position", explode(sequence(lit(0), num_blocks - 1)))
        .select("row_key", num_blocks.alias("width"), "position", block.alias("value"))
    )


def _pair_adjacent_ids(ids_df: DataFrame) -> DataFrame:
    def get_child_id(parity: int) -> Column:
        child_id = F.max(when(col("position") % 2 == parity, col("name")))
        return coalesce(child_id, lit(_NULL_ID))

    return (
        ids_df.groupBy("row_key", "width", shiftright("position", 1).alias("pair"))
        .agg(
            struct(get_child_id(0).alias("left"), get_child_id(1).alias("right")).alias(
                "value"
            )
        )
        .withColumn("width", shiftright(col("width") + 1, 1))
        .withColumnRenamed("pair", "position")
    )


def _compute_content_ids(
    docs_df: DataFrame, block_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return each ``row_key``'s final ID (``name``) and the ``level`` at which it was reached."""
    level_dfs = [
        scratch.store(_assign_value_ids(_split_into_blocks(docs_df, block_bytes)))
    ]
    max_width = level_dfs[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        level_dfs.append(
            scratch.store(
                _assign_value_ids(_pair_adjacent_ids(level_dfs[-1].filter("width > 1")))
            )
        )
    root_id_dfs = (
        ids_df.filter("width = 1").select("row_key", lit(level).alias("level"), "name")
        for level, ids_df in enumerate(level_dfs)
    )
    return reduce(DataFrame.union, root_id_dfs).distinct()


def find_exact_duplicates(docs_df: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group rows whose texts are identical after removing all ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    normalised text's ``text_sha256`` (informational only). Exactly one row per group is kept, even
    among identical rows, preferring the longest original text, then the smallest doc_id (nulls
    last). Null, empty and whitespace-only texts form one group.
    """
    group_keys = ["level", "name"]
    metadata_df = docs_df.select(
        "doc_id",
        row_key(),
        length(whole_text()).alias("length"),
        sha2(_normalised_text(), 256).alias("text_sha256"),
    )
    with Scratch(docs_df.sparkSession, "exact_dedup") as scratch:
        content_ids_df = scratch.store(
            _compute_content_ids(docs_df, block_bytes, scratch)
        )
        keyed_df = scratch.store(
            metadata_df.join(content_ids_df, "row_key")
            .drop("row_key")
            .withColumn("row", monotonically_increasing_id())
        )
        sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "row")
        groups_df = keyed_df.groupBy(*group_keys).agg(
            count("*").alias("group_size"), F.min(sort_key).alias("best")
        )
        return materialize(
            salted_join(keyed_df, groups_df, group_keys).select(
                "doc_id",
                col("best.doc_id").alias("keep_id"),
                "group_size",
                (col("row") == col("best.row")).alias("kept"),
                "text_sha256",
            )
        )


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate corpus documents, ignoring whitespace, and mark the one to keep per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir))


EXACT_DEDUP_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS key
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY key) AS group_size, row_number() OVER preferred = 1 AS kept,
       sha256(key) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY key ORDER BY size DESC, doc_id NULLS LAST)
"""
