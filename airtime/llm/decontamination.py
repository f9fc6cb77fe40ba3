"""Detect benchmark items in a corpus, even when their numbers, names and units have been changed.

Documents and items are tokenized both literally and as templates, and their short token windows are
joined by hash. Windows that match at the same offset form an *alignment*. An alignment counts only
if its slots are consistent: the item's names and units must map one-to-one to the document's.
Numbers are unconstrained, since equal numbers within an item are often coincidental.

A bounded-size Bloom filter lets tasks discard nearly all windows before the join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from airtime.llm.bloom import BloomFilter
from airtime.llm.corpus import join_results, read_corpus_table, row_key
from airtime.llm.tasks import TextBatch, as_lists, map_texts
from airtime.llm.templates import (
    TokenKind,
    TokenSequence,
    tokenize_literal_and_template,
)
from airtime.llm.words import ngram_hashes
from airtime.operators.skew import salted_join
from airtime.workspace import Scratch, materialize

_WINDOW_SCHEMA = (
    "row_key binary, is_template boolean, width int, hash long, position int, tokens int, "
    "kinds array<tinyint>, values array<long>"
)
# Takes a token sequence, window width and window hashes; returns the start indices to keep.
_WindowSelector = Callable[[TokenSequence, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for deciding that a document contains a benchmark item.

    Windows are ``window`` tokens long, or the whole item if it is shorter, and must contain at
    least ``min_words`` plain words. Consistent alignments must cover at least a ``min_coverage``
    fraction of the item's tokens, or at least ``min_tokens`` tokens.
    """

    window: int = 8
    min_words: int = 4
    min_coverage: float = 0.6
    min_tokens: int = 20


def _extract_windows(
    df: DataFrame, key: Column, widths: Sequence[int], selector: _WindowSelector
) -> DataFrame:
    """Extract the selected literal and template windows, each with its text's token count."""

    def extract_batch(texts: TextBatch, passthrough: pa.RecordBatch) -> list:
        batches = []
        for is_template, sequence in zip(
            (False, True), tokenize_literal_and_template(texts)
        ):
            canonical = sequence.canonical()
            text_indices = sequence.owners
            text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            for width in widths:
                hashes = ngram_hashes(canonical, width).view(np.int64)
                starts = selector(sequence, width, hashes)
                starts = starts[
                    text_indices[starts] == text_indices[starts + width - 1]
                ]
                token_indices = (starts[:, None] + np.arange(width)).ravel()
                offsets = np.arange(len(starts) + 1) * width
                columns = {
                    "row_key": passthrough["row_key"].take(text_indices[starts]),
                    "is_template": np.full(len(starts), is_template),
                    "width": np.full(len(starts), width),
                    "hash": hashes[starts],
                    "position": starts - text_offsets[text_indices[starts]],
                    "tokens": np.diff(text_offsets)[text_indices[starts]],
                    "kinds": as_lists(offsets, sequence.kinds[token_indices]),
                    "values": as_lists(
                        offsets, sequence.values[token_indices].view(np.int64)
                    ),
                }
                batches.append(pa.record_batch(columns))
        return pa.concat_batches(batches).columns

    return map_texts(df, [key], extract_batch, _WINDOW_SCHEMA)


def _extract_item_windows(
    benchmark_df: DataFrame, criteria: MatchCriteria
) -> DataFrame:
    def select_informative_windows(
        sequence: TokenSequence, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        starts = np.arange(len(hashes))
        target_widths = np.minimum(np.bincount(sequence.owners), criteria.window)[
            sequence.owners[starts]
        ]
        word_cumsum = np.concatenate(([0], np.cumsum(sequence.kinds == TokenKind.WORD)))
        has_min_words = (
            word_cumsum[starts + width] - word_cumsum[starts] >= criteria.min_words
        )
        return starts[(target_widths == width) & has_min_words]

    items_df = benchmark_df.select(
        row_key("item_id"), "item_id", "text"
    ).dropDuplicates(["row_key"])
    widths = range(criteria.min_words, criteria.window + 1)
    windows_df = _extract_windows(
        items_df, col("row_key"), widths, select_informative_windows
    ).join(items_df.drop("text"), "row_key")
    return windows_df.withColumnsRenamed(
        {"row_key": "item", "position": "item_position", "values": "item_values"}
    )


def _find_leaked_items(matches_df: DataFrame, criteria: MatchCriteria) -> DataFrame:
    """Aggregate window matches into leaked items per row. Group size is bounded by item length."""
    pair_keys = ["row_key", "item", "item_id", "is_template", "tokens"]
    tokens_df = matches_df.select(
        *pair_keys,
        (col("position") - col("item_position")).alias("shift"),
        "item_position",
        posexplode(arrays_zip("kinds", "item_values", "values")).alias(
            "offset", "token"
        ),
    )

    def count_distinct_slots(*fields: str) -> Column:
        is_name_or_unit = col("token.kinds").isin(
            TokenKind.NAME.value, TokenKind.UNIT.value
        )
        return size(
            collect_set(when(is_name_or_unit, struct(*(f"token.{f}" for f in fields))))
        )

    num_bindings = count_distinct_slots("item_values", "values")
    is_one_to_one = num_bindings == least(
        count_distinct_slots("item_values"), count_distinct_slots("values")
    )
    alignments_df = tokens_df.groupBy(*pair_keys, "shift").agg(
        is_one_to_one.alias("consistent"),
        collect_set(col("item_position") + col("offset")).alias("covered"),
    )
    num_matched = col("count")
    coverage = (num_matched / col("tokens")).alias("coverage")
    best_match = F.min(struct(-coverage, "is_template", "item_id", coverage))
    return (
        alignments_df.filter("consistent")
        .select(*pair_keys, explode("covered"))
        .distinct()
        .groupBy(*pair_keys)
        .count()
        .filter(
            (coverage >= criteria.min_coverage) | (num_matched >= criteria.min_tokens)
        )
        .groupBy("row_key")
        .agg(count_distinct("item").alias("n_items"), best_match.alias("best"))
        .select(
            "row_key", "n_items", "best.item_id", "best.coverage", "best.is_template"
        )
    )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
) -> DataFrame:
    """Flag documents that contain benchmark items (``item_id``, ``text``).

    Adds ``contaminated``, ``n_items`` and, for the item with the highest coverage, its ``item_id``
    (the smallest on a tie), ``coverage`` and ``reparameterised`` (whether template coverage exceeds
    literal coverage). Null and empty documents are never flagged. Items with fewer than
    ``min_words`` words, including null ones, never match, and duplicate items count once.
    """
    spark = docs_df.sparkSession
    with Scratch(spark, "decontamination") as scratch:
        item_windows_df = scratch.store(_extract_item_windows(benchmark_df, criteria))
        num_windows, widths = item_windows_df.agg(
            count("*"), collect_set("width")
        ).first()
        bloom_bc = spark.sparkContext.broadcast(
            BloomFilter.of(item_windows_df, col("hash"), num_windows)
        )

        def select_candidate_windows(
            sequence: TokenSequence, width: int, hashes: np.ndarray
        ) -> np.ndarray:
            return bloom_bc.value.may_hold(hashes)

        candidates_df = _extract_windows(
            docs_df, row_key(), widths or [criteria.window], select_candidate_windows
        )
        candidates_df = scratch.store(candidates_df.drop("tokens", "kinds"))
        matches_df = salted_join(
            candidates_df, item_windows_df, ["is_template", "width", "hash"]
        )
        leaks_df = materialize(_find_leaked_items(matches_df, criteria))

    def build_output_columns(leak: Column) -> dict[str, Column]:
        return {
            "contaminated": leak.isNotNull(),
            "n_items": zeroifnull(leak["n_items"]),
            "item_id": leak["item_id"],
            "coverage": zeroifnull(leak["coverage"]),
            "reparameterised": leak["is_template"].eqNullSafe(True),
        }

    return join_results(docs_df, leaks_df, build_output_columns)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag corpus documents containing benchmark items, verbatim or with changed numbers and names."""
    docs_df = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return find_contamination(
        docs_df, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")
