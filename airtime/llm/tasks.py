"""Helpers for running NumPy code over a DataFrame's texts, a few megabytes at a time."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airtime.llm.corpus import unique_column_name, whole_text
from airtime.sources import filesystem
from airtime.workspace import scratch_folder

CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, strings: pa.Array) -> Self:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def to_arrow(self) -> pa.Array:
        """Return a view of these strings as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string containing each given position in ``data``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1


def iter_chunks(
    strings: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, texts) chunks of up to ``size`` bytes, or one longer string, unsplit."""
    offsets = TextBatch.from_arrow(strings).offsets
    start = 0
    while start < len(strings):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop), TextBatch.from_arrow(strings[start:stop])
        start = stop


@lru_cache(maxsize=1)
def _ship_library(context: SparkContext) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    package = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    path = f"{scratch_folder(spark, 'library')}.zip"
    filesystem.create_file_atomically(spark, path, archive.getvalue())
    context.addPyFile(filesystem.absolute(spark, path))


def _release_memory_after(results: Iterator) -> Iterator:
    """Yield all ``results``, then release unused memory to the operating system.

    Python workers are reused across tasks, so their allocators would otherwise hold that memory
    through later jobs. Arrow has its own pool; NumPy and Python use the system allocator for large
    buffers.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting each list of columns it yields to ``schema``."""
    _ship_library(df.sparkSession.sparkContext)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_and_cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = _release_memory_after(func(batches))
        return (
            pa.record_batch(list(columns), schema=arrow_schema) for columns in results
        )

    return df.mapInArrow(apply_and_cast, schema)


def map_texts(
    docs: DataFrame,
    extra_cols: Sequence[Column | str],
    func: Callable[[TextBatch, pa.RecordBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk of texts and its ``extra_cols``, returning the rows produced."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            for row_slice, texts in iter_chunks(batch["text"], size):
                yield func(texts, batch[row_slice])

    return map_batches(
        docs.select(*extra_cols, whole_text().alias("text")), map_chunks, schema
    )


def with_text_columns(
    docs: DataFrame,
    func: Callable[[TextBatch], Sequence],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, for which ``func`` computes one value per text."""

    def map_chunks(strings: pa.Array) -> Iterator[Sequence]:
        return (func(texts) for _, texts in iter_chunks(strings, size))

    return with_computed_columns(docs, whole_text(), map_chunks, schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns that ``func`` yields, in one or more parts, for each batch of ``input_col``.

    Only ``input_col`` is serialized to the Python worker; the other columns stay in the JVM.
    """
    _ship_library(df.sparkSession.sparkContext)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in _release_memory_after(
            part for batch in batches for part in func(batch)
        ):
            yield pa.record_batch(list(columns), schema=arrow_schema).to_struct_array()

    temp_col = unique_column_name(df, "result")
    fields = {name: col(temp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(temp_col, compute_columns(input_col))
        .withColumns(fields)
        .drop(temp_col)
    )
