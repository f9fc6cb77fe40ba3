"""Test the BWT index against a naive suffix sort and deduplication against brute-force counts."""

import random
from collections import Counter
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airtime.llm.bwt import find_longest_repeats, iter_sorted_suffixes
from airtime.llm.substring_dedup import remove_repeats, run_substring_dedup
from airtime.llm.tasks import TextBatch
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def to_texts(strings):
    return TextBatch.from_arrow(pa.array(strings, pa.binary()))


@pytest.fixture(scope="module")
def tapes(tmp_path_factory):
    return str(tmp_path_factory.mktemp("tapes"))


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0é", max_size=12).map(str.encode), max_size=8),
    st.integers(1, 80),
)
def test_index_matches_naive_suffix_sort_for_any_block_size(tapes, strings, block_size):
    texts = to_texts(strings)
    blocks = list(iter_sorted_suffixes(texts, tapes, block_size))
    assert max(len(block.bwt) for block in blocks) <= block_size
    bwt, lcp, starts = (np.concatenate(values)[:-1].tolist() for values in zip(*blocks))

    suffixes = sorted(
        (s[pos:], n, pos) for n, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    assert bwt == [strings[n][pos - 1] if pos else 0xFF for _, n, pos in suffixes]
    assert lcp[1:] == [
        len(commonprefix([prev[0], curr[0]])) for prev, curr in pairwise(suffixes)
    ]
    assert starts[len(strings) :] == [
        texts.offsets[n] + pos for suffix, n, pos in suffixes if suffix
    ]


def test_blocks_spill_to_single_file_deleted_after_reading(tmp_path):
    spill_dir = tmp_path / "odd name%20"
    spill_dir.mkdir()
    texts = to_texts([b"banana", b"bandana"])
    path = f"file:{spill_dir}"
    blocks = iter_sorted_suffixes(texts, path, block_size=4)
    assert len(list(spill_dir.iterdir())) == 1
    assert sum(len(block.bwt) for block in blocks) == 16
    assert find_longest_repeats(texts, path, 2).tolist() == [
        3,
        3,
        2,
        3,
        2,
        1,
        3,
        2,
        1,
        0,
        3,
        2,
        1,
    ]
    assert list(spill_dir.iterdir()) == []


def expected_deduplicated_texts(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[pos : pos + length] for t in texts for pos in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray([True]) * len(text)
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                keep_mask[pos : pos + length] = bytes(length)
        yield doc_id, sum(not keep for keep, _ in groupby(keep_mask)), bytes(
            compress(text, keep_mask)
        )


def assert_deduplicated_texts(spark, rows, length, **options):
    deduplicated_df = remove_repeats(documents(spark, rows), length, **options)
    actual_df = deduplicated_df.select("doc_id", F.size("removed"), "kept")
    assert to_multiset(actual_df) == Counter(expected_deduplicated_texts(rows, length))


def test_dedup_handles_length_threshold_periodic_texts_and_edge_cases(spark):
    passage = "".join(random.Random(0).choices("abcdefgh ", k=600))
    long_enough = passage[:200]
    too_short = passage[300:499]
    texts = [f"1{long_enough}2", f"3{long_enough}4", f"5{too_short}6", f"7{too_short}8"]
    texts += [
        "x" * 200,
        "y" * 201,
        "z" * 30_000,
        "uv" * 100 + "u",
        "pq" * 101,
        generate_text(1, 40) * 3,
    ]
    texts += [
        generate_text(2, 60)[:150],
        generate_text(2, 60)[150:],
        generate_text(2, 60)[50:290],
    ]
    assert_deduplicated_texts(
        spark, [*enumerate(texts), *make_edge_case_documents()], 200
    )


def test_skewed_anchors_are_split_without_missing_duplicates(spark):
    rng = random.Random(1)

    def make_noise(size):
        return "".join(rng.choices("abé", k=rng.randrange(size)))

    shared = "a shared passage"
    rows = [
        (i, make_noise(30) + shared[: rng.randrange(8, 17)] + make_noise(30))
        for i in range(300)
    ]
    assert_deduplicated_texts(spark, rows, 12, capacity=5)


def test_dedup_matches_reference_across_multiple_blocks(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices("abé", k=rng.randrange(200)))) for i in range(100)]
    assert_deduplicated_texts(spark, rows, 12, block_size=500)


def test_dedup_matches_reference_on_stored_documents(spark, small_dir):
    rows = read_stored_rows(small_dir)
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    deduplicated = expected_deduplicated_texts(rows, 200)
    expected = Counter(
        (i, sizes[i], sizes[i] - len(text), n_spans)
        for i, n_spans, text in deduplicated
    )
    assert (
        to_multiset(run_substring_dedup(spark, small_dir).drop("kept_sha256"))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
