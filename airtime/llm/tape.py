"""Spill files that tasks write and read directly, in a folder shared by all executors."""

import uuid
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a local path or Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class SpillBuffer:
    """A write-once, read-once FIFO buffer of numeric columns, stored in blocks.

    The latest block stays in memory. Earlier blocks spill to one sequential file in ``folder``, so
    a single-block buffer creates no file. A retried task writes its own spill files.
    """

    def __init__(self, folder: str, block_size: int) -> None:
        self._folder = folder
        self._block_size = block_size
        self._newest: Sequence[np.ndarray] = ()
        self._writer: pa.ipc.RecordBatchStreamWriter | None = None

    def append(self, columns: Sequence[np.ndarray]) -> None:
        """Append rows, split evenly into blocks of at most ``block_size`` rows."""
        num_rows = len(columns[0])
        num_blocks = -(-num_rows // self._block_size)
        for i in range(num_blocks):
            if self._newest:
                self._write(self._newest)
            start, stop = num_rows * i // num_blocks, num_rows * (i + 1) // num_blocks
            self._newest = [values[start:stop] for values in columns]

    def drain(self) -> Iterator[Sequence[np.ndarray]]:
        """Yield the blocks in write order, deleting the spill file once it has been read."""
        if self._writer is not None:
            self._writer.close()
            self._file.close()
            with self._storage.open_input_stream(self._path) as file:
                for batch in pa.ipc.open_stream(file):
                    yield [values.to_numpy() for values in batch.columns]
            self._storage.delete_file(self._path)
        if self._newest:
            yield self._newest

    def _write(self, block: Sequence[np.ndarray]) -> None:
        batch = pa.record_batch({str(i): values for i, values in enumerate(block)})
        if self._writer is None:
            self._storage, self._path = resolve_filesystem(
                f"{self._folder}/tape_{uuid.uuid4().hex}"
            )
            self._file = self._storage.open_output_stream(self._path)
            self._writer = pa.ipc.new_stream(self._file, batch.schema)
        self._writer.write_batch(batch)
