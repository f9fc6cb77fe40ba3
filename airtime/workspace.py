"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from airtime.session import session_settings
from airtime.sources import filesystem

# Shuffle files are no longer needed once an intermediate result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="airtime-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def unique_name(prefix: str) -> str:
    """Generate a directory, database or view name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    return f"{_get_scratch_root(spark)}/{unique_name(prefix)}"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and lets Spark plan downstream
    joins from the actual data size instead of an estimate.
    """
    return _materialize_to_parquet(rows, scratch_folder(rows.sparkSession, "step"))


class Scratch:
    """A temporary directory for a job's intermediate results, deleted when the ``with`` block exits.

    Call ``materialize`` inside the block on any DataFrame that must outlive it.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = scratch_folder(spark, prefix)

    def __enter__(self) -> Self:
        filesystem.make_folder(self._spark, self._folder)
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, path = filesystem.resolve(self._spark, self._folder)
        fs.delete(path, True)

    def folder(self, prefix: str) -> str:
        """Return a unique path inside this scratch directory."""
        return f"{self._folder}/{unique_name(prefix)}"

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for use only inside the ``with`` block."""
        return _materialize_to_parquet(rows, self.folder("step"))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
