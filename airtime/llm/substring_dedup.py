"""Exact substring deduplication: remove every repeated passage in a corpus using suffix sorting.

Column-wise suffix sorting takes one step per byte of the longest string, so the corpus is first
partitioned into many collections of short strings, keeping identical passages together:

1. Every *window* of the minimum length has an *anchor* (minimizer): the smallest hash among its
   substrings of a third of that length. Identical windows have the same anchor. Consecutive windows
   that share an anchor form a *fragment*.
2. A window whose anchor occurs once cannot repeat. The remaining fragments are extracted and
   deduplicated, with the number of occurrences stored in ``copies``.
3. Strings under a skewed anchor, one with too many for a single task, are split again using longer
   anchors.
4. Spark sorts the strings by anchor. Tasks stream the runs of windows with duplicate hashes into
   ``iter_sorted_suffixes``, whose longest common prefix (LCP) lengths identify false positives.

Hashes only select and partition candidates. Every removal is verified by comparing bytes.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from airtime.llm.bwt import BLOCK_SUFFIXES, find_longest_repeats
from airtime.llm.corpus import join_results, read_corpus_table, row_key, whole_text
from airtime.llm.tasks import (
    TextBatch,
    iter_chunks,
    map_batches,
    map_texts,
    with_computed_columns,
)
from airtime.llm.words import chain, sliding_uint64
from airtime.operators.skew import salted_join
from airtime.sources import filesystem
from airtime.workspace import Scratch, materialize

# Both stages make many passes over their arrays, so batches are sized to fit in the CPU cache.
_ANCHOR_CHUNK_BYTES = 1 << 15
_COLLECTION_BYTES = 3 << 17
_STRINGS_SCHEMA = "anchor long, bytes binary, copies long, row long, start int"


class _Fragments(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into ones of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _has_window(texts: TextBatch, length: int) -> np.ndarray:
    """Return a mask of the positions with at least ``length`` bytes left in their text."""
    sizes = np.diff(texts.offsets)
    window_counts = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack((window_counts, sizes - window_counts)).ravel()
    return np.repeat(np.tile([True, False], len(texts)), run_lengths)


def _hash_substrings(texts: TextBatch, length: int) -> np.ndarray:
    """Hash the ``length`` bytes starting at each position in the data."""
    seed_bytes = min(length, 8)
    seeds = chain(
        sliding_uint64(texts.data) << np.uint64(64 - 8 * seed_bytes), np.uint64(length)
    )
    return _widen_windows(seeds, seed_bytes, length, chain)


def _split_into_fragments(
    texts: TextBatch, length: int, anchor_length: int
) -> _Fragments:
    """Group all windows into fragments of fewer than ``2 * length`` windows each.

    In periodic text an anchor repeats within its fragment; ``occurrences`` records how often.
    """
    hashes = _hash_substrings(texts, anchor_length)
    # Pack the position into the low 32 bits so ties for the minimum resolve to the leftmost hash.
    packed = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    windows = np.flatnonzero(_has_window(texts, length))
    minimizers = _widen_windows(packed, 1, length - anchor_length + 1, np.minimum)[
        windows
    ]
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=~minimizers[:1]))
    anchors = hashes[minimizers[run_starts].astype(np.uint32)].view(np.int64)
    text_ids = texts.owners(windows[run_starts])
    starts = windows[run_starts] - texts.offsets[text_ids]
    group_keys = np.stack((text_ids, anchors, starts // length))
    group_starts = np.flatnonzero(np.diff(group_keys, prepend=-1).any(axis=0))
    return _Fragments(
        text_ids[group_starts],
        starts[group_starts],
        np.diff(run_starts[group_starts], append=len(windows)),
        anchors[group_starts],
        np.diff(group_starts, append=len(run_starts)),
    )


def _extract_substrings(
    texts: TextBatch, text_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> list[bytes]:
    data = texts.data.tobytes()
    offsets = texts.offsets[text_ids] + starts
    return [
        data[start:stop]
        for start, stop in zip(offsets.tolist(), (offsets + sizes).tolist())
    ]


def _find_candidate_docs(
    docs: DataFrame, length: int, anchor_length: int, scratch: Scratch
) -> DataFrame:
    """Return documents that may contain repeats, with a ``row`` ID and candidate ``fragments``."""

    def find_fragments(texts: TextBatch, batch: pa.RecordBatch) -> list:
        chunk_fragments = _split_into_fragments(texts, length, anchor_length)
        return [batch["row_key"].take(chunk_fragments.owners), *chunk_fragments[1:]]

    schema = "row_key binary, start int, windows int, anchor long, occurrences int"
    with Scratch(docs.sparkSession, "anchors") as temp:
        fragments = temp.store(
            map_texts(docs, [row_key()], find_fragments, schema, _ANCHOR_CHUNK_BYTES)
        )
        totals = fragments.groupBy("anchor").agg(F.sum("occurrences").alias("total"))
        doc_fragments = temp.store(
            salted_join(
                fragments.drop("occurrences"),
                totals.filter("total > 1"),
                "anchor",
                "semi",
            )
            .groupBy("row_key")
            .agg(collect_set(struct("start", "windows", "anchor")).alias("fragments"))
        )
        candidates = docs.select(row_key(), whole_text().alias("text")).join(
            doc_fragments, "row_key"
        )
        return scratch.store(
            candidates.withColumn("row", monotonically_increasing_id())
        )


def _deduplicate_strings(strings: DataFrame) -> DataFrame:
    """Deduplicate strings per anchor. ``row`` and ``start`` are valid only if ``copies`` is 1."""
    return strings.groupBy("anchor", "bytes").agg(
        F.sum("copies").alias("copies"),
        F.min("row").alias("row"),
        F.min("start").alias("start"),
    )


def _extract_fragment_strings(candidates: DataFrame, length: int) -> DataFrame:
    def extract(texts: TextBatch, batch: pa.RecordBatch) -> list:
        text_ids = batch["fragments"].value_parent_indices().to_numpy()
        starts, window_counts, anchors = map(
            np.asarray, batch["fragments"].flatten().flatten()
        )
        substrings = _extract_substrings(
            texts, text_ids, starts, window_counts + length - 1
        )
        return [
            anchors,
            substrings,
            np.ones_like(anchors),
            batch["row"].take(text_ids),
            starts,
        ]

    return _deduplicate_strings(
        map_texts(candidates, ["row", "fragments"], extract, _STRINGS_SCHEMA)
    )


def _resplit_strings(strings: DataFrame, length: int, anchor_length: int) -> DataFrame:
    def resplit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["bytes"], _ANCHOR_CHUNK_BYTES):
                frags = _split_into_fragments(texts, length, anchor_length)
                substrings = _extract_substrings(
                    texts, frags.owners, frags.starts, frags.windows + length - 1
                )
                parent_rows = batch[row_slice].drop_columns("bytes").take(frags.owners)
                starts = parent_rows["start"].to_numpy() + frags.starts
                yield [
                    frags.anchors,
                    substrings,
                    parent_rows["copies"],
                    parent_rows["row"],
                    starts,
                ]

    return _deduplicate_strings(map_batches(strings, resplit_batches, _STRINGS_SCHEMA))


def _split_skewed_anchors(
    strings: DataFrame, length: int, anchor_length: int, capacity: int, scratch: Scratch
) -> DataFrame:
    """Split skewed anchors to at most about ``capacity`` strings each, preserving all windows.

    All windows of an anchor are split together, so identical windows stay in the same group. In the
    worst case the anchor grows to the full window, and deduplication collapses its strings.
    """
    balanced_parts = []
    while anchor_length < length:
        strings = scratch.store(strings)
        skewed = scratch.store(
            strings.groupBy("anchor").count().filter(col("count") > capacity)
        )
        if skewed.isEmpty():
            break
        balanced_parts.append(salted_join(strings, skewed, "anchor", "anti"))
        anchor_length = length - (length - anchor_length) // 3
        strings = _resplit_strings(
            salted_join(strings, skewed, "anchor", "semi"), length, anchor_length
        )
    return reduce(DataFrame.unionByName, balanced_parts, strings)


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup strings sorted by anchor into small batches without splitting any anchor's rows."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        anchors = rows["anchor"].to_numpy()
        group_starts = np.flatnonzero(np.diff(anchors, prepend=~anchors[:1]))
        block_ids = (
            TextBatch.from_arrow(rows["bytes"]).offsets[group_starts]
            // _COLLECTION_BYTES
        )
        boundaries = group_starts[np.diff(block_ids, prepend=-1) > 0].tolist()
        yield from (rows[start:stop] for start, stop in pairwise(boundaries))
        pending = [rows[start:] for start in boundaries[-1:]]
    yield from pending


def _find_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive stop indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T


def _mark_duplicate_hashes(texts: TextBatch, length: int) -> np.ndarray:
    """Return a mask of the windows with a duplicate hash. Other windows are unique in the batch."""
    windows = np.flatnonzero(_has_window(texts, length))
    hashes = _hash_substrings(texts, length)[windows]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    mask = np.zeros(len(texts.data), bool)
    mask[windows[order[np.concatenate((duplicate_indices, duplicate_indices + 1))]]] = (
        True
    )
    return mask


def _mark_duplicate_windows(
    texts: TextBatch, length: int, spill_dir: str, block_size: int
) -> np.ndarray:
    """Return a mask of duplicate windows, indexing each distinct run of candidates only once."""
    mask = _mark_duplicate_hashes(texts, length)
    windows, (starts, stops) = np.flatnonzero(mask), _find_runs(mask)
    text_ids = texts.owners(starts)
    runs = _extract_substrings(
        texts, text_ids, starts - texts.offsets[text_ids], stops - starts + length - 1
    )
    encoded = pa.array(runs, pa.binary()).dictionary_encode()
    distinct = TextBatch.from_arrow(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    in_duplicate_run = np.repeat(np.bincount(codes) > 1, np.diff(distinct.offsets))
    is_repeat = in_duplicate_run | (
        find_longest_repeats(distinct, spill_dir, block_size) >= length
    )
    mask[windows] = is_repeat[
        windows + np.repeat(distinct.offsets[codes] - starts, stops - starts)
    ]
    return mask


def _find_unique_windows(
    strings: DataFrame, length: int, folder: str, block_size: int
) -> DataFrame:
    """Return runs of windows that occur only once, as ``row``, ``start`` and exclusive ``stop``."""
    spill_dir = filesystem.absolute(strings.sparkSession, folder)
    filesystem.make_folder(strings.sparkSession, spill_dir)

    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for collection in _rebatch_by_anchor(batches):
            texts = TextBatch.from_arrow(collection["bytes"])
            is_single_copy = np.repeat(
                collection["copies"].to_numpy() == 1, np.diff(texts.offsets)
            )
            is_unmatched = ~_mark_duplicate_windows(
                texts, length, spill_dir, block_size
            )
            starts, stops = _find_runs(
                is_single_copy & is_unmatched & _has_window(texts, length)
            )
            text_ids = texts.owners(starts)
            shift = collection["start"].to_numpy()[text_ids] - texts.offsets[text_ids]
            yield [collection["row"].take(text_ids), starts + shift, stops + shift]

    # Skip anchors whose strings are all duplicated, since they cannot contain a unique window.
    min_copies = F.min("copies").over(Window.partitionBy("anchor"))
    candidates = (
        strings.withColumn("fewest", min_copies).filter("fewest = 1").drop("fewest")
    )
    sorted_candidates = candidates.sortWithinPartitions("anchor")
    return map_batches(
        sorted_candidates, find_unique_runs, "row long, start int, stop int"
    )


def _find_repeated_windows(candidates: DataFrame, unique_runs: DataFrame) -> DataFrame:
    """Subtract unique runs from the candidates to get repeated run boundaries per ``row_key``."""
    gaps = unique_runs.groupBy("row").agg(
        collect_list("stop").alias("opens"), collect_list("start").alias("closes")
    )
    stops = transform(
        "fragments", lambda fragment: fragment["start"] + fragment["windows"]
    )
    boundaries = candidates.join(gaps, "row", "left").select(
        "row_key",
        concat("fragments.start", coalesce("opens", array())).alias("opens"),
        concat(stops, coalesce("closes", array())).alias("closes"),
    )
    return boundaries.dropDuplicates(["row_key"])


def _merge_covered_spans(
    starts: np.ndarray, stops: np.ndarray, length: int
) -> list[tuple[int, int]]:
    """Convert runs of windows to byte spans, merging overlapping and adjacent spans."""
    starts, stops = np.sort(starts), np.sort(stops)
    span_starts = starts[starts < stops]
    span_ends = stops[starts < stops] + length - 1
    gaps = np.flatnonzero(span_starts[1:] > span_ends[:-1])
    return list(
        zip(
            [*span_starts[:1], *span_starts[gaps + 1]],
            [*span_ends[gaps], *span_ends[-1:]],
        )
    )


def _remove_windows(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    def remove_spans(batch: pa.StructArray) -> Iterator[list]:
        texts, starts, stops = batch.flatten()
        for row_slice, _ in iter_chunks(texts):
            runs = (
                column[row_slice].to_numpy(zero_copy_only=False)
                for column in (starts, stops)
            )
            spans = [
                [] if lo is None else _merge_covered_spans(lo, hi, length)
                for lo, hi in zip(*runs)
            ]
            deduplicated = []
            for text, removed in zip(texts[row_slice].to_pylist(), spans):
                bounds = [
                    0,
                    *(offset for span in removed for offset in span),
                    len(text),
                ]
                deduplicated.append(
                    b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
                )
            yield [spans, deduplicated]

    def build_input(result: Column) -> dict[str, Column]:
        boundaries = (result[name].alias(name) for name in ("opens", "closes"))
        return {"kept": struct(whole_text().cast("binary").alias("text"), *boundaries)}

    schema = "removed array<struct<start: int, end: int>>, kept binary"
    return with_computed_columns(
        join_results(docs, repeated, build_input), col("kept"), remove_spans, schema
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    capacity: int = 20_000,
    block_size: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Add each text's duplicate byte spans as ``removed`` and its remaining bytes as ``kept``.

    A byte is removed if it lies in a substring of ``min_bytes`` that also starts at another
    position, in the same or another document, even if the two overlap. All occurrences are removed,
    including the first, and duplicate rows count as repeats. A span boundary may split a multi-byte
    character. Nothing is removed from null texts or texts shorter than ``min_bytes``.

    ``capacity`` limits the strings per anchor, and ``block_size`` limits the sorted suffixes a task
    holds in memory before spilling to a scratch file. Neither affects the result.
    """
    if min_bytes < 3:
        raise ValueError("A repeat must have at least 3 bytes.")
    if block_size < 1:
        raise ValueError("A block must hold at least one suffix.")
    anchor_length = min_bytes // 3
    with Scratch(docs.sparkSession, "substring_dedup") as scratch:
        candidates = _find_candidate_docs(docs, min_bytes, anchor_length, scratch)
        strings = _extract_fragment_strings(candidates, min_bytes)
        balanced = _split_skewed_anchors(
            strings, min_bytes, anchor_length, capacity, scratch
        )
        unique_runs = _find_unique_windows(
            balanced, min_bytes, scratch.folder("tapes"), block_size
        )
        repeated = materialize(_find_repeated_windows(candidates, unique_runs))
    return _remove_windows(docs, repeated, min_bytes)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 200+ bytes and report each document's removal counts and output digest."""
    n_bytes = octet_length(whole_text()).cast("long")
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
