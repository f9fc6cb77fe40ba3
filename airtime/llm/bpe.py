"""Linear-time byte-level BPE using longest-match tokenization with backtracking.

A token sequence equals the standard BPE output if and only if every adjacent pair is *compatible*:
running BPE merges on the pair's bytes reproduces the same two tokens. An Aho-Corasick automaton
finds the longest token at each position. The encoder accepts it if it is compatible with the
previous token, otherwise tries successively shorter ones, and backtracks when none is compatible.
Positions it has backtracked from are never revisited, which keeps runtime linear in text length.

Encoding and decoding are projections. The fixed-size vocabulary is broadcast.
"""

import base64
import struct
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, sha2

from airtime.llm.corpus import read_corpus_table
from airtime.llm.pieces import PIECE_CHUNK_BYTES, CachedPieceEncoder, get_tokenizer_path
from airtime.llm.tasks import (
    TextBatch,
    as_lists,
    lengths_to_offsets,
    with_computed_columns,
    with_text_columns,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern used by the published byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PAIR_CACHE_SIZE = 1 << 19
# Roughly the cache size divided by the golden ratio, so adjacent ranks map to distant slots.
_SLOT_STRIDE = 324_027
_CHARACTERS_PER_PROBE = 1 << 12


class BacktrackingEncoder:
    """BPE encoder for byte sequences represented as Latin-1 strings."""

    def __init__(self, ranks: dict[str, int]) -> None:
        if any(chr(byte) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._ranks = ranks
        # Reserve max rank + 1 for the empty token, used as the start-of-sequence sentinel.
        self._empty = max(ranks.values()) + 1
        self._tokens = [""] * (self._empty + 1)
        self._shorter = [self._empty] * self._empty
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._tokens[rank] = token
            self._automaton.add_word(token, (rank, len(token) - 1))
            prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
            self._shorter[rank] = next(
                (ranks[p] for p in prefixes if p in ranks), self._empty
            )
        self._automaton.make_automaton()
        self._lengths = [len(token) for token in self._tokens]
        # Direct-mapped cache: each slot stores 2 * pair_id + is_compatible for its latest pair.
        self._known_pairs = array("q", [-1]) * _PAIR_CACHE_SIZE

    def encode(self, text: str) -> list[int]:
        """Return the ranks that repeatedly merging the lowest-ranked adjacent pair would yield."""
        if text in self._ranks:
            return [self._ranks[text]]
        empty = self._empty
        lengths = self._lengths
        shorter = self._shorter
        size = len(text)
        longest_match = [empty] * (size + 1)
        for last_index, (rank, lookback) in self._automaton.iter(text):
            longest_match[last_index - lookback] = rank
        dead_ends = bytearray(size + 1)
        token_ids = [empty]
        pos = 0
        token = longest_match[0]
        while pos < size:
            end = pos + lengths[token]
            if token == empty:
                dead_ends[pos] = True
                pos -= lengths[token_ids[-1]]
                token = shorter[token_ids.pop()]
            elif not dead_ends[end] and self._compatible(token_ids[-1], token):
                token_ids.append(token)
                pos, token = end, longest_match[end]
            else:
                token = shorter[token]
        return token_ids[1:]

    def _compatible(self, left: int, right: int) -> bool:
        pair_id = left * self._empty + right
        slot = (left * _SLOT_STRIDE + right) % _PAIR_CACHE_SIZE
        cached = self._known_pairs[slot]
        if cached >> 1 == pair_id:
            return cached & 1 == 1
        is_compatible = self._survive(self._tokens[left], self._tokens[right])
        self._known_pairs[slot] = 2 * pair_id + is_compatible
        return is_compatible

    def _survive(self, left: str, right: str) -> bool:
        """Return whether running BPE merges on two tokens' bytes reproduces the same tokens."""
        parts = list(left + right)
        get_rank = self._ranks.get
        no_merge = self._empty
        pair_ranks = [
            get_rank(first + second, no_merge) for first, second in pairwise(parts)
        ]
        while (min_rank := min(pair_ranks, default=no_merge)) != no_merge:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            if i > 0:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == ([left, right] if left else [right])


def _find_unsupported_characters() -> frozenset[str]:
    """Return the letters and numbers in ``regex`` missing from tiktoken's older Unicode tables."""
    pattern = r"[\p{L}\p{N}]"
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
    )
    unsupported: set[str] = set()
    for start in range(0, sys.maxunicode, _CHARACTERS_PER_PROBE):
        code_points = np.arange(start, start + _CHARACTERS_PER_PROBE, dtype="<u4")
        matched = "".join(
            regex.findall(
                f"{pattern}+", code_points.tobytes().decode("utf-32-le", "ignore")
            )
        )
        unsupported |= set(matched).difference(
            bytes(probe.encode_ordinary(matched)).decode()
        )
    return frozenset(unsupported)


class Codec:
    """Batch encoder and decoder built from a rank file (one base64 token and its rank per line)."""

    def __init__(self, rank_file: bytes) -> None:
        fields = rank_file.split()
        tokens = dict(
            zip(map(int, fields[1::2]), map(base64.b64decode, fields[::2]), strict=True)
        )
        self._vocabulary = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        ranks = {token.decode("latin-1"): rank for rank, token in tokens.items()}
        self._encoder = BacktrackingEncoder(ranks)
        self._matches = regex.compile(SPLIT_PATTERN).findall
        self._too_new = _find_unsupported_characters()
        self._memo = CachedPieceEncoder(
            lambda pieces: list(map(self._encode_piece, pieces))
        )

    def _split(self, text: str) -> list[str]:
        if self._too_new.isdisjoint(text):
            return self._matches(text)
        masked_text = "".join("#" if char in self._too_new else char for char in text)
        bounds = accumulate(map(len, self._matches(masked_text)), initial=0)
        return [text[start:end] for start, end in pairwise(bounds)]

    def _encode_piece(self, piece: bytes) -> bytes:
        ids = []
        for match in self._split(piece.decode()):
            ids += self._encoder.encode(match.encode().decode("latin-1"))
        return struct.pack(f"<{len(ids)}i", *ids)

    def encode(self, texts: TextBatch) -> pa.Array:
        """Encode each text as a list of token IDs."""
        return as_lists(*self._memo.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each ID list to bytes, or null if the list is null or has a null or unknown ID."""
        ids = id_lists.flatten()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0))
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._vocabulary))
        )
        tokens = self._vocabulary.take(pc.if_else(in_range, ids, None))
        null_indices = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
        is_valid = pc.and_(
            id_lists.is_valid(), np.diff(np.searchsorted(null_indices, offsets)) == 0
        )
        token_batch = TextBatch.from_arrow(tokens)
        return pc.if_else(
            is_valid,
            TextBatch(token_batch.data, token_batch.offsets[offsets]).to_arrow(),
            None,
        )


@lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> Codec:
    """Return the Python worker's shared codec, so its caches are reused across tasks."""
    return Codec(rank_file)


def _broadcast_ranks(df: DataFrame, ranks_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def encode(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Add a ``token_ids`` column, without special tokens. Null and empty texts yield no IDs."""
    ranks_bc = _broadcast_ranks(docs_df, ranks_path)

    def encode_batch(texts: TextBatch) -> list[pa.Array]:
        return [_get_codec(ranks_bc.value).encode(texts)]

    return with_text_columns(
        docs_df, encode_batch, "token_ids array<int>", PIECE_CHUNK_BYTES
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``decoded`` bytes: null for a null list, null ID or unknown ID."""
    ranks_bc = _broadcast_ranks(df, ranks_path)

    def decode_batch(id_lists: pa.Array) -> Iterator[list[pa.Array]]:
        yield [_get_codec(ranks_bc.value).decode(id_lists)]

    return with_computed_columns(df, col("token_ids"), decode_batch, "decoded binary")


def round_trip(docs_df: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and then decode each text in a single Python step."""
    ranks_bc = _broadcast_ranks(docs_df, ranks_path)

    def round_trip_batch(texts: TextBatch) -> list[pa.Array]:
        codec = _get_codec(ranks_bc.value)
        id_lists = codec.encode(texts)
        return [id_lists, codec.decode(id_lists)]

    return with_text_columns(
        docs_df,
        round_trip_batch,
        "token_ids array<int>, decoded binary",
        PIECE_CHUNK_BYTES,
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    round_trip_df = round_trip(
        read_corpus_table(spark, data_dir), get_tokenizer_path(DEFAULT_RANKS)
    )
    ids_string = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
