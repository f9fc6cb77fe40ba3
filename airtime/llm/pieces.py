"""Cached tokenization that encodes each distinct word only once.

The pre-tokenization regex of byte-level tokenizers never matches from non-whitespace into
whitespace, and has no lookbehind. A text can therefore be split wherever whitespace begins, and its
token ids are the concatenated ids of its pieces. Most pieces in a corpus are cache hits.
"""

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airtime.llm.tasks import TextBatch

PIECE_CHUNK_BYTES = 2 << 20
ID_TYPE = np.dtype("<i4")
_GENERATION_BYTES = 14 << 20
_CACHE_ENTRY_SCHEMA = pa.schema({"piece": pa.large_binary(), "ids": pa.large_binary()})
_EMPTY_CACHE = pa.record_batch([[], []], schema=_CACHE_ENTRY_SCHEMA)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_BEFORE_END_OF_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
_VISIBLE_ASCII = (string.ascii_letters, string.digits, string.punctuation)
_KIND_OF_BYTE = np.select(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _VISIBLE_ASCII],
    [1, 2, 3],
).astype(np.uint8)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def space_cuts(data: np.ndarray) -> np.ndarray:
    """Return a boundary mask marking each space or newline known not to follow whitespace."""
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(boundaries[1:] & (data >= 0x80)) + 1
    boundaries[
        after_multibyte[_BEFORE_END_OF_WIDE_SPACE[data[after_multibyte - 2]]]
    ] = False
    return boundaries


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Extend ``space_cuts`` with the boundaries between ASCII letters, digits and punctuation.

    No match crosses these character classes, except after the apostrophe in a contraction.
    """
    char_classes = _KIND_OF_BYTE[data]
    boundaries = space_cuts(data)
    before = char_classes[:-1]
    after = char_classes[1:]
    boundaries[1:-1] |= (
        (before != after) & (before > 0) & (after > 0) & (data[:-1] != ord("'"))
    )
    return boundaries


def _lookup_pieces(
    cache: pa.RecordBatch, pieces: pa.Array
) -> tuple[pa.RecordBatch, pa.Array]:
    """Return the cache entries matching ``pieces``, and the pieces that are not cached."""
    hits = cache.filter(pc.is_in(cache["piece"], pieces))
    return hits, pieces.filter(pc.invert(pc.is_in(pieces, hits["piece"])))


class CachedPieceEncoder:
    """Encodes texts, calling ``encode_pieces`` only for cache misses.

    That function returns each piece's ids packed as ``ID_TYPE``. A two-generation cache bounds
    memory: when the young generation is full, the old one is evicted. Both are stored as Arrow
    arrays, since a Python object per piece would use several times the memory of the piece itself.
    """

    def __init__(
        self,
        encode_pieces: Callable[[list[bytes]], list[bytes]],
        find_cuts: Callable[[np.ndarray], np.ndarray] = space_cuts,
    ) -> None:
        self._encode_pieces = encode_pieces
        self._find_cuts = find_cuts
        self._young = self._old = _EMPTY_CACHE

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the token offsets (each text's start, plus the end) and the flattened token ids."""
        boundaries = self._find_cuts(texts.data)
        boundaries[texts.offsets] = True
        pieces = TextBatch(texts.data, np.flatnonzero(boundaries))
        dict_array = pieces.to_arrow().dictionary_encode()
        packed = TextBatch.from_arrow(
            self._look_up(dict_array.dictionary).take(dict_array.indices)
        )
        first_pieces = np.searchsorted(pieces.offsets, texts.offsets)
        return packed.offsets[first_pieces] // ID_TYPE.itemsize, packed.data.view(
            ID_TYPE
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        if self._young.nbytes > _GENERATION_BYTES:
            self._young, self._old = _EMPTY_CACHE, self._young
        young_hits, young_misses = _lookup_pieces(self._young, pieces)
        old_hits, misses = _lookup_pieces(self._old, young_misses)
        ids = self._encode_pieces(misses.to_numpy(zero_copy_only=False).tolist())
        new_entries = pa.record_batch([misses, ids], schema=_CACHE_ENTRY_SCHEMA)
        self._young = pa.concat_batches([self._young, old_hits, new_entries])
        entries = pa.concat_batches([young_hits, old_hits, new_entries])
        return entries["ids"].take(pc.index_in(pieces, entries["piece"]))
