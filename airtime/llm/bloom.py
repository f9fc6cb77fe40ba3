"""Bounded-size Bloom filters that drop non-matching rows before a join's shuffle.

Each 64-bit hash sets three bits within one word. If the filter becomes saturated, more false
positives reach the join, but the join result is unchanged.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_MAX_WORDS = 1 << 22
_WORDS_PER_KEY = 4
_SHIFTS = (58, 52, 46)


def _bit_mask(key_hash: Column) -> Column:
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _build_filter_words(
    keys_df: DataFrame, key_hash: Column, num_words: int
) -> DataFrame:
    word_index = pmod(key_hash, lit(num_words)).alias("_place")
    return keys_df.groupBy(word_index).agg(bit_or(_bit_mask(key_hash)).alias("_word"))


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``."""
    key_hash = xxhash64(key_col)
    words_df = broadcast(_build_filter_words(keys_df, key_hash, _MAX_WORDS))
    mask = _bit_mask(key_hash)
    index_matches = pmod(key_hash, lit(_MAX_WORDS)) == col("_place")
    return df.join(
        words_df, index_matches & (col("_word").bitwiseAND(mask) == mask), "semi"
    )


@dataclass(frozen=True)
class BloomFilter:
    """A NumPy-backed version of the Bloom filter, for hashes computed inside a Python task."""

    words: np.ndarray

    @classmethod
    def of(cls, keys_df: DataFrame, key_hash: Column, expected_count: int) -> Self:
        """Build a filter sized for approximately ``expected_count`` hashes."""
        num_words = min(1 << (expected_count * _WORDS_PER_KEY).bit_length(), _MAX_WORDS)
        sparse_words = _build_filter_words(keys_df, key_hash, num_words).toArrow()
        words = np.zeros(num_words, np.int64)
        words[sparse_words["_place"].to_numpy()] = sparse_words["_word"].to_numpy()
        return cls(words)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        words = self.words[hashes & len(self.words) - 1]
        candidates = np.flatnonzero(words)
        for shift in _SHIFTS:
            candidates = candidates[
                words[candidates] >> (hashes[candidates] >> shift & 63) & 1 == 1
            ]
        return candidates
