"""Test BPE and the token store against the tiktoken and tokenizers libraries."""

import base64
import json
import random
import string
import sys
import zlib
from collections import Counter
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airtime.llm import bpe, pieces, token_store
from airtime.llm.elias_fano import EliasFano
from airtime.llm.pieces import get_tokenizer_path
from airtime.llm.tasks import TextBatch
from airtime.llm.token_store import (
    Shard,
    read_manifest,
    read_tokens,
    run_token_store,
    write_tokens,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0    　",
    *"aé1²日😀.’à",
    "'s",
    "'ll",
    "the",
]


@pytest.fixture(scope="module")
def ranks_path():
    return get_tokenizer_path(bpe.DEFAULT_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return bpe.Codec(Path(ranks_path).read_bytes())


def make_reference_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def merged(ranks_path):
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def make_edge_case_texts(count):
    rng = random.Random(4)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS + [" "] * 6, k=rng.randrange(14)))
        for _ in range(count)
    ]


def encode_texts(codec, texts):
    return codec.encode(TextBatch.from_arrow(pa.array(texts, pa.string()))).to_pylist()


def test_encoding_matches_tiktoken_on_whitespace_and_long_runs(
    codec, merged, monkeypatch
):
    monkeypatch.setattr(pieces, "_GENERATION_BYTES", 10_000)
    runs = [
        "a" * 20_001,
        "=" * 3_000 + "-",
        " " * 5_000 + "x",
        generate_text(1, 3_000).replace(" ", ""),
    ]
    for texts in batched(
        [*make_edge_case_texts(20_000), *runs, "<|endoftext|>"], 1_000
    ):
        assert encode_texts(codec, texts) == list(map(merged, texts))


def test_pretokenization_matches_tiktoken_across_unicode(codec, merged):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0x34000, sys.maxunicode, 997),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    assert [
        t for t, ids in zip(texts, encode_texts(codec, texts)) if ids != merged(t)
    ] == []


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
def test_backtracking_matches_tiktoken_for_any_ranks(tokens, text):
    ranks = {token: rank for rank, token in enumerate([*map(chr, range(256)), *tokens])}
    reference_encode = make_reference_encoder(
        {token.encode("latin-1"): rank for token, rank in ranks.items()}
    )
    assert bpe.BacktrackingEncoder(ranks).encode(text) == reference_encode(text)


def test_edge_case_documents_round_trip(spark, ranks_path, merged):
    rows = make_edge_case_documents()
    expected = Counter(
        (i, tuple(merged(t or "")), (t or "").encode(), "result") for i, t in rows
    )
    columns = ("doc_id", "token_ids", "decoded", "result")
    docs_df = documents(spark, rows)
    assert to_multiset(bpe.round_trip(docs_df, ranks_path), *columns) == expected
    assert (
        to_multiset(bpe.decode(bpe.encode(docs_df, ranks_path), ranks_path), *columns)
        == expected
    )
    assert bpe.round_trip(documents(spark, []), ranks_path).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks_path):
    rows = [
        ([64],),
        ([],),
        (None,),
        ([64, None],),
        ([-1],),
        ([64, 50_256],),
        ([65, 66],),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>"), ranks_path
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
        b"bc",
    ]


def test_token_counts_match_tiktoken_on_stored_documents(spark, small_dir, merged):
    expected = Counter(
        (i, len(merged(text))) for i, text in read_stored_rows(small_dir)
    )
    assert (
        to_multiset(bpe.run_bpe_round_trip(spark, small_dir), "doc_id", "n_tokens")
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 7, 900, 2**40]), min_size=1, max_size=9),
    st.integers(1, 60),
)
def test_elias_fano_round_trip(gaps, repeats):
    values = np.cumsum(np.repeat(gaps, repeats))
    restored = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert restored[np.arange(len(values))[::-1]].tolist() == values[::-1].tolist()


def test_elias_fano_uses_few_bits_per_value():
    values = np.cumsum(np.random.default_rng(0).integers(1, 2_000, 50_000))
    assert 8 * len(EliasFano.encode(values).to_bytes()) / len(values) < 13


def make_encoder_with_eos(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_store_returns_documents_in_order(spark, tmp_path, name):
    rows = [
        *enumerate([*make_edge_case_texts(3_000), "a<|endoftext|>"]),
        *make_edge_case_documents(),
    ]
    encode = make_encoder_with_eos(name)
    store_dir = str(tmp_path / "a store")
    write_tokens(
        documents(spark, rows),
        store_dir,
        get_tokenizer_path(name),
        end_id=2,
        shard_tokens=1,
    )
    actual = read_tokens(spark, store_dir).orderBy("start").collect()
    expected = Counter((doc_id, encode(text)) for doc_id, text in rows)
    assert Counter((row.doc_id, tuple(row.token_ids)) for row in actual) == expected
    assert [r.doc_id for r in actual] == sorted(
        (i for i, _ in rows), key=lambda i: (i is None, i)
    )
    assert [r.start for r in actual] == list(
        accumulate((r.n_tokens for r in actual[:-1]), initial=0)
    )

    first_entry = read_manifest(spark, store_dir).orderBy("start").first()
    assert tuple(
        Shard(store_dir, first_entry.shard, first_entry.id_bytes)[17]
    ) == encode(rows[17][1])
    with pytest.raises(FileExistsError):
        write_tokens(
            documents(spark, rows), store_dir, get_tokenizer_path(name), end_id=2
        )


def encode_for_store(encoder, texts):
    offsets, ids = encoder.encode(TextBatch.from_arrow(pa.array(texts, pa.string())))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_word_is_tokenized_once_regardless_of_adjacent_punctuation(monkeypatch):
    cache_misses = []
    encode_pieces = token_store._Encoder._encode_pieces

    def encode_pieces_spy(encoder, uncached_pieces):
        cache_misses.extend(uncached_pieces)
        return encode_pieces(encoder, uncached_pieces)

    monkeypatch.setattr(token_store._Encoder, "_encode_pieces", encode_pieces_spy)
    encoder = token_store._Encoder(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    encode_for_store(
        encoder, [f"a word{char}" for char in string.punctuation + string.digits]
    )
    assert [piece for piece in cache_misses if b"word" in piece] == [b" word"]


@pytest.mark.parametrize("lacks_a_byte", [False, True])
def test_piecewise_encoding_matches_whole_text_encoding(lacks_a_byte):
    definition = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    if lacks_a_byte:
        del definition["model"]["vocab"]["Ā"]
    encoder = token_store._Encoder(json.dumps(definition))
    reference = Tokenizer.from_str(json.dumps(definition))
    # Generate synthetic texts from random characters and fragments.
    rng = random.Random(5)
    fragments = [
        *map(chr, range(128)),
        *EDGE_CASE_FRAGMENTS * 3,
        *"'' 1" * 5,
        "re",
        "ve",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    for texts in batched(random_texts, 1_000):
        assert encode_for_store(encoder, texts) == [
            reference.encode(text).ids for text in texts
        ]


def test_token_store_offsets_and_checksums_match_reference(spark, small_dir):
    encode = make_encoder_with_eos("byte_bpe_50k.json")
    start = 0
    expected = Counter()
    for doc_id, text in sorted(read_stored_rows(small_dir)):
        ids = np.array(encode(text), "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert to_multiset(run_token_store(spark, small_dir)) == expected


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    write_tokens(
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
