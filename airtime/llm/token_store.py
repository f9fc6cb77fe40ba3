"""Store a tokenized corpus as binary shards that a training loop can memory-map.

A store is a directory. Each shard in ``shards/`` covers a range of doc_ids and has three files:

* ``.bin``: the concatenated token ids of its documents, as little-endian unsigned integers of the
  smallest width that fits the vocabulary;
* ``.idx``: each document's start offset, plus the final end offset, Elias-Fano encoded;
* ``.docs``: the doc_ids, as delta-encoded Parquet.

The Parquet table ``manifest/`` lists the shards in order. Each task attempt writes its own files,
and only those of committed attempts are listed, so retries and speculative execution are safe.
"""

import json
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from airtime.llm.corpus import read_corpus_table, whole_text
from airtime.llm.elias_fano import EliasFano
from airtime.llm.pieces import (
    ID_TYPE,
    PIECE_CHUNK_BYTES,
    CachedPieceEncoder,
    get_tokenizer_path,
    word_cuts,
)
from airtime.llm.tape import resolve_filesystem
from airtime.llm.tasks import (
    TextBatch,
    as_lists,
    iter_chunks,
    map_batches,
    lengths_to_offsets,
)
from airtime.operators.ordered import with_running_totals
from airtime.operators.skew import get_shuffle_partitions
from airtime.sources import filesystem
from airtime.workspace import materialize, scratch_folder

_WRITTEN_SHARD_SCHEMA = (
    "task int, sequence int, shard string, id_bytes int, n_documents long, n_tokens long, "
    "first_doc_id long, last_doc_id long"
)
_TOKENS_PER_READ = 1 << 21
_PIECES_PER_CALL = 512


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


class _Encoder:
    """Tokenizer wrapper that caches encoded pieces when doing so cannot change the output."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        is_cacheable = self._splits_at_white_space() and self._spells_every_byte()
        self._memo = (
            CachedPieceEncoder(self._encode_pieces, word_cuts) if is_cacheable else None
        )

    def _splits_at_white_space(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer_config = json.loads(
            tokenizer.pre_tokenizer.__getstate__() or "{}"
        )
        required_config = {
            "type": "ByteLevel",
            "use_regex": True,
            "add_prefix_space": False,
        }
        return (
            required_config.items() <= pre_tokenizer_config.items()
            and tokenizer.normalizer is None
            and not getattr(tokenizer.model, "dropout", None)
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _spells_every_byte(self) -> bool:
        """Return whether every input byte maps to exactly one token character."""
        model = self._tokenizer.model
        return (
            isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
            and None not in map(model.token_to_id, ByteLevel.alphabet())
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Return each piece's packed token ids, recovering piece boundaries from token lengths.

        The tokenizers library spends much of its time on per-string overhead and offset tracking,
        so offsets are skipped and pieces are concatenated wherever it will split them again.
        """
        packed_ids = []
        for batch_start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[batch_start : batch_start + _PIECES_PER_CALL]
            joined, offsets = b"".join(batch), lengths_to_offsets(list(map(len, batch)))
            split_offsets = offsets[
                ~word_cuts(np.frombuffer(joined, np.uint8))[offsets]
            ]
            segments = [
                joined[start:end].decode()
                for start, end in pairwise(split_offsets.tolist())
            ]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [segments], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE)
            bounds = (
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
                * ID_TYPE.itemsize
            )
            id_bytes = ids.tobytes()
            packed_ids += [
                id_bytes[start:end] for start, end in pairwise(bounds.tolist())
            ]
        return packed_ids

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets (each text's start, plus the end) and the concatenated token ids."""
        if self._memo:
            return self._memo.encode(texts)
        decoded_texts = [text.decode() for text in texts.to_arrow().to_pylist()]
        id_lists = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded_texts
        ]
        return lengths_to_offsets([len(ids) for ids in id_lists]), np.fromiter(
            chain(*id_lists), ID_TYPE
        )


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _Encoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks."""
    return _Encoder(definition)


def _write_shard(
    uri: str, batches: Iterator[_EncodedBatch], shard_tokens: int
) -> tuple[pa.Array, int]:
    """Write ``batches`` until the shard is full or they run out. Return doc_ids and token count."""
    fs, path = resolve_filesystem(uri)
    doc_ids, lengths, n_tokens = [], [], 0
    with fs.open_output_stream(f"{path}.bin") as token_file:
        for batch in batches:
            token_file.write(batch.ids)
            doc_ids.append(
                pa.concat_arrays([batch.doc_ids])
            )  # Copy so the text batch can be freed.
            lengths.append(batch.lengths)
            n_tokens += len(batch.ids)
            if n_tokens >= shard_tokens:
                break
    with fs.open_output_stream(f"{path}.idx") as index_file:
        index_file.write(
            EliasFano.encode(lengths_to_offsets(np.concatenate(lengths))).to_bytes()
        )
    doc_id_table = pa.table({"doc_id": pa.concat_arrays(doc_ids)})
    encoding_options = {
        "use_dictionary": False,
        "column_encoding": "DELTA_BINARY_PACKED",
    }
    pq.write_table(doc_id_table, f"{path}.docs", filesystem=fs, **encoding_options)
    return doc_id_table["doc_id"], n_tokens


class Shard:
    """Random access to the documents of one shard, by their position in it."""

    def __init__(self, store: str, shard_name: str, id_bytes: int) -> None:
        self._system, self._path = resolve_filesystem(f"{store}/shards/{shard_name}")
        self._id_type = np.dtype(f"<u{id_bytes}")
        with self._system.open_input_file(f"{self._path}.idx") as index_file:
            self.boundaries = EliasFano.from_bytes(index_file.read())
        with self._system.open_input_file(f"{self._path}.docs") as docs_file:
            self.doc_ids = (
                pq.ParquetFile(docs_file)
                .read(use_threads=False)["doc_id"]
                .combine_chunks()
            )

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundaries and concatenated token ids of documents in ``[start, stop)``."""
        bounds = self.boundaries[np.arange(start, stop + 1)]
        width = self._id_type.itemsize
        with self._system.open_input_file(f"{self._path}.bin") as token_file:
            buffer = token_file.read_at(
                (bounds[-1] - bounds[0]) * width, bounds[0] * width
            )
        return bounds, np.frombuffer(buffer, self._id_type, bounds[-1] - bounds[0])

    def __getitem__(self, position: int) -> np.ndarray:
        return self.read(position, position + 1)[1]

    def ranges(self, target_tokens: int) -> Iterator[tuple[int, int]]:
        """Split the documents into consecutive ranges of about ``target_tokens`` tokens each."""
        block_ids = self.boundaries[np.arange(len(self.doc_ids))] // target_tokens
        return pairwise(
            [*np.flatnonzero(np.diff(block_ids, prepend=-1)), len(self.doc_ids)]
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 27,
) -> None:
    """Tokenize every text, append ``end_id``, and write a new store in ascending doc_id order.

    Null doc_ids sort last, and ties are broken by a hash of the text. A null or empty text encodes
    to just ``end_id``. Special token strings are treated as plain text. Documents are never split,
    so a shard may exceed ``shard_tokens``. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    store = filesystem.absolute(spark, path)
    if filesystem.exists(spark, f"{store}/manifest"):
        raise FileExistsError(f"{path} already holds a token store.")
    filesystem.make_folder(spark, f"{store}/shards")
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder = _encoder(definition.value)
        partition_id = TaskContext.get().partitionId()
        id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4

        def encode_batch(doc_ids: pa.Array, texts: TextBatch) -> _EncodedBatch:
            offsets, ids = encoder.encode(texts)
            terminated_ids = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id)
            return _EncodedBatch(doc_ids, np.diff(offsets) + 1, terminated_ids)

        encoded_batches = (
            encode_batch(batch["doc_id"][rows], texts)
            for batch in batches
            for rows, texts in iter_chunks(batch["text"], PIECE_CHUNK_BYTES)
        )
        for sequence, first_batch in enumerate(encoded_batches):
            name = f"{partition_id:06}-{sequence:04}-{uuid.uuid4().hex}"
            doc_ids, n_tokens = _write_shard(
                f"{store}/shards/{name}",
                chain([first_batch], encoded_batches),
                shard_tokens,
            )
            id_range = doc_ids[0].as_py(), doc_ids[-1].as_py()
            yield [
                [value]
                for value in (
                    partition_id,
                    sequence,
                    name,
                    id_bytes,
                    len(doc_ids),
                    n_tokens,
                    *id_range,
                )
            ]

    df = docs.select(col("doc_id").cast("long"), whole_text().alias("text"))
    df = df.withColumn("split", spark_partition_id())
    # The last key only breaks ties, which lets a heavily duplicated row span several partitions.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), col("split")]
    sorted_docs = (
        df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys).drop("split")
    )
    shards = materialize(
        map_batches(sorted_docs, write_partition, _WRITTEN_SHARD_SCHEMA)
    )
    totals = with_running_totals(
        shards, [], ["sequence"], col("task"), end=col("n_tokens")
    )
    manifest = totals.withColumn("start", col("end") - col("n_tokens"))
    manifest.drop("task", "sequence", "end").write.parquet(f"{store}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per ``shard``, with its doc_id range and global ``start`` token offset."""
    return spark.read.parquet(f"{path}/manifest")


def read_tokens(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array or, with ``packed``, as binary little-endian 32-bit integers.
    """
    store = filesystem.absolute(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = Shard(store, entry["shard"], entry["id_bytes"])
            for start, stop in shard.ranges(_TOKENS_PER_READ):
                bounds, raw_ids = shard.read(start, stop)
                offsets = bounds - bounds[0]
                ids = raw_ids.astype(ID_TYPE)
                packed_ids = TextBatch(ids.view(np.uint8), offsets * ID_TYPE.itemsize)
                yield [
                    shard.doc_ids[start:stop],
                    bounds[:-1] + entry["start"],
                    np.diff(bounds),
                    packed_ids.to_arrow() if packed else as_lists(offsets, ids),
                ]

    manifest = read_manifest(spark, store)
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return map_batches(
        manifest.repartitionByRange(get_shuffle_partitions(manifest), "start"),
        read_partition,
        schema,
    )


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards and read back each document's offset, size and checksum."""
    docs = read_corpus_table(spark, data_dir)
    store = scratch_folder(spark, "tokens")
    write_tokens(docs, store, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, store, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
