"""Elias-Fano encoding of sorted integers, using about ``2 + log2(largest / count)`` bits each.

Each value is split into a high and a low part. Low parts are bit-packed at a fixed width. Value
``i`` sets bit ``high part + i`` of a bit vector, so its high part is the position of the ``i``-th
set bit minus ``i``. Every 64th such position is sampled, so ``select`` only scans a few words.
"""

import struct
from dataclasses import dataclass
from typing import Self

import numpy as np

_WORD = np.dtype("<u8")
_SAMPLE = np.dtype("<u4")
_SAMPLE_STEP = 64
# Header fields: value count, low-part bit width, low word count, high word count.
_HEADER = struct.Struct("<4Q")
_ONE = np.uint64(1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into words, adding a padding word so reading the next word is always in bounds."""
    return np.packbits(np.pad(bits, (0, 128 - len(bits) % 64)), bitorder="little").view(
        _WORD
    )


def _below(num_bits: np.ndarray | int) -> np.ndarray:
    return (_ONE << np.asarray(num_bits, np.uint64)) - _ONE


@dataclass(frozen=True)
class EliasFano:
    """A non-empty, non-decreasing integer sequence, indexed with an array of positions."""

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> Self:
        """Encode non-negative, non-decreasing ``values``."""
        if len(values) == 0 or values[0] < 0 or (np.diff(values) < 0).any():
            raise ValueError(
                "Need at least one value, and values that rise from zero or more."
            )
        width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = (values[:, None] >> np.arange(width) & 1).astype(bool).ravel()
        set_bit_positions = (values >> width) + np.arange(len(values))
        high_bits = np.zeros(set_bit_positions[-1] + 1, bool)
        high_bits[set_bit_positions] = True
        samples = set_bit_positions[::_SAMPLE_STEP].astype(_SAMPLE)
        return cls(
            len(values), width, _pack_bits(low_bits), _pack_bits(high_bits), samples
        )

    def to_bytes(self) -> bytes:
        """Serialize the header, low parts, high parts and samples, all little-endian."""
        header = _HEADER.pack(self.count, self.low_width, len(self.low), len(self.high))
        return (
            header + self.low.tobytes() + self.high.tobytes() + self.samples.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Create a zero-copy view of ``to_bytes`` output. Values are decoded lazily on access."""
        count, width, num_low_words, num_high_words = _HEADER.unpack_from(data)
        words = np.frombuffer(data, _WORD, num_low_words + num_high_words, _HEADER.size)
        samples = np.frombuffer(data, _SAMPLE, offset=_HEADER.size + words.nbytes)
        return cls(count, width, words[:num_low_words], words[num_low_words:], samples)

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        if ((positions < 0) | (positions >= self.count)).any():
            raise IndexError(f"The sequence has {self.count} values.")
        word_idx, bit_idx = np.divmod(
            (positions * self.low_width).astype(np.uint64), np.uint64(64)
        )
        low = (
            self.low[word_idx] >> bit_idx
            | self.low[word_idx + _ONE] << _ONE << np.uint64(63) - bit_idx
        )
        high = self.select(positions) - positions
        return high << self.low_width | (low & _below(self.low_width)).astype(np.int64)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank in the high bit vector."""
        sample_idx, to_skip = np.divmod(ranks, _SAMPLE_STEP)
        word_idx, bit_idx = np.divmod(self.samples[sample_idx].astype(np.int64), 64)
        bits = self.high[word_idx] & ~_below(bit_idx)
        pending = np.flatnonzero(to_skip >= np.bitwise_count(bits))
        while len(pending):
            to_skip[pending] -= np.bitwise_count(bits[pending])
            word_idx[pending] += 1
            bits[pending] = self.high[word_idx[pending]]
            pending = pending[to_skip[pending] >= np.bitwise_count(bits[pending])]
        bit_idx = np.zeros_like(word_idx)
        for stride in (32, 16, 8, 4, 2, 1):
            bit_idx += stride * (
                np.bitwise_count(bits & _below(bit_idx + stride)) <= to_skip
            )
        return word_idx * 64 + bit_idx
