"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass
from functools import lru_cache
from typing import Self

import numpy as np
import pyarrow as pa
import regex
import xxhash

from airtime.llm.tasks import TextBatch, lengths_to_offsets

BLANK = ord(" ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_VECTORISED_LANES = 4
_WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")
_FOLD_ASCII = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalnum() else BLANK
    for byte in range(256)
)


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Combine each running 64-bit hash with the next value in its sequence."""
    mixed = hashes * _HASH_MULTIPLIER + following
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, ngram_size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[offset : offset + count]
    return chain(ngrams, np.uint64(ngram_size))


@lru_cache(maxsize=1 << 16)
def _fold_character(packed: int) -> int:
    encoded = packed.to_bytes(4, "little").rstrip(b"\0")
    character = encoded.decode()
    normalized = (
        character.lower().encode()
        if _WORD_CHARACTER.match(character)
        else b" " * len(encoded)
    )
    return int.from_bytes(
        normalized if len(normalized) == len(encoded) else encoded, "little"
    )


def normalize_texts(texts: TextBatch) -> TextBatch:
    """Lower-case valid UTF-8 and replace non-word characters with spaces, keeping byte offsets."""
    data = texts.data
    normalized = np.frombuffer(bytearray(data).translate(_FOLD_ASCII), np.uint8)
    multibyte_starts = np.flatnonzero(data >= 0xC2)
    widths = 2 + (data[multibyte_starts] >= 0xE0) + (data[multibyte_starts] >= 0xF0)
    characters = pa.array(
        sliding_uint64(data)[multibyte_starts] & _LOW_BYTE_MASKS[widths]
    ).dictionary_encode()
    normalized_dictionary = map(
        _fold_character, characters.dictionary.to_numpy().tolist()
    )
    replacements = np.fromiter(normalized_dictionary, np.uint32)[
        characters.indices.to_numpy()
    ]
    for byte_index in range(4):
        has_byte = widths > byte_index
        normalized[multibyte_starts[has_byte] + byte_index] = (
            replacements[has_byte] >> 8 * byte_index & 0xFF
        )
    return TextBatch(normalized, texts.offsets)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in ``data``. Text ``i`` has spans ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def find(cls, texts: TextBatch, word_mask: np.ndarray) -> Self:
        """Find the maximal runs of bytes set in ``word_mask``, splitting at text boundaries."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            texts.data, word_mask, starts, ends, np.searchsorted(starts, texts.offsets)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def strings(self) -> pa.Array:
        """Return the words as Arrow strings."""
        words = TextBatch(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        return words.to_arrow().view(pa.large_string())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, vectorized across words in eight-byte lanes."""
        windows = sliding_uint64(self.data)
        positions = self.starts
        remaining = self.ends - self.starts
        hashes = remaining.astype(np.uint64)
        pending = np.arange(len(positions))
        for _ in range(_VECTORISED_LANES):
            lane = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            hashes[pending] = chain(hashes[pending], lane)
            unfinished = np.flatnonzero(remaining > 8)
            pending = pending[unfinished]
            positions = positions[unfinished] + 8
            remaining = remaining[unfinished] - 8
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes
