"""Test that Python workers retain little memory between tasks."""

import os
import tracemalloc
from itertools import batched, product
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from airtime.llm.bpe import BacktrackingEncoder
from airtime.llm.pieces import CachedPieceEncoder
from airtime.llm.tasks import TextBatch, map_batches, with_computed_columns


def measure_retained_bytes(func):
    arrow_baseline = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        func()
        return (
            tracemalloc.get_traced_memory()[0]
            + pa.total_allocated_bytes()
            - arrow_baseline
        )
    finally:
        tracemalloc.stop()


def test_piece_cache_has_low_memory_overhead():
    count, miss_counts = 100_000, []

    def encode_as_integers(uncached_pieces):
        miss_counts.append(len(uncached_pieces))
        return [int(piece).to_bytes(4, "little") for piece in uncached_pieces]

    def encode_all():
        for numbers in batched(range(count), 10_000):
            texts = TextBatch.from_arrow(pa.array(map(str, numbers), pa.string()))
            assert tuple(encoder.encode(texts)[1]) == numbers

    encoder = CachedPieceEncoder(encode_as_integers)
    encoder.encode(TextBatch.from_arrow(pa.array(["7"])))
    assert measure_retained_bytes(encode_all) < 40 * count
    encode_all()
    assert sum(miss_counts) == count


def test_encoder_memory_does_not_grow_with_distinct_token_pairs():
    encoder = BacktrackingEncoder({chr(byte): byte for byte in range(256)})

    def encode_all():
        for left, right in product(range(256), repeat=2):
            assert encoder.encode(chr(left) + chr(right)) == [left, right]

    assert measure_retained_bytes(encode_all) < 100_000


@pytest.mark.parametrize("adds_columns", [False, True])
def test_completed_task_releases_buffers(spark, adds_columns):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGESIZE"
        )

    def allocate_buffers(batches):
        # Consume the input, otherwise Spark terminates the worker.
        list(batches)
        buffers = [pa.repeat(1, 1 << 17) for _ in range(200)]
        yield [
            [os.getpid()],
            [get_rss_bytes(os.getpid())],
            [sum(buf.nbytes for buf in buffers)],
        ]

    df = spark.range(1, numPartitions=1)
    schema = "worker long, during long, buffers long"
    if adds_columns:
        (metrics,) = with_computed_columns(
            df, col("id"), allocate_buffers, schema
        ).collect()
    else:
        (metrics,) = map_batches(df, allocate_buffers, schema).collect()
    assert get_rss_bytes(metrics.worker) < metrics.during - 0.8 * metrics.buffers
