"""A versioned Parquet table with atomic commits.

Overwriting partitions in place loses rows if a job fails midway and exposes partial merges to
readers. Instead, each commit writes its rows to a new directory and then atomically creates a
small manifest listing the directories of the new version::

    <path>/data/commit=<id>/date=2025-03-03/part-....parquet
    <path>/versions/0000000007.json

Earlier versions stay readable, and nothing is ever deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtime.session import session_settings
from airtime.sources import catalog, filesystem
from airtime.workspace import unique_name

Dates = Collection[date | None]
Hook = Callable[[DataFrame], None] | None

# Aggregate pushdown requires the V2 Parquet reader and grouping by every partition column.
_COUNT_FROM_FOOTERS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class Step(NamedTuple):
    """Idempotency key for a write: the writer ID and its batch number."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    partition_by: str | None
    commits: dict[str, list[str]]
    last_steps: dict[str, int]

    def partition(self, day: date | None) -> str:
        return f"{self.partition_by}={day or catalog.NULL_PARTITION}"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table, either unpartitioned or partitioned by one date column.

    Files are sized by Spark's advisory partition size and capped at ``rows_per_file`` rows, if set.
    """

    spark: SparkSession
    path: str
    rows_per_file: int = 0

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> "VersionedTable":
        """Open the table at ``path``, creating an empty one if it does not exist."""
        table = cls(spark, filesystem.absolute(spark, path))
        if table._lacks(0):
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            table._publish(
                _Version(0, schema.toNullable().jsonValue(), partition_by, {}, {})
            )
        return table

    @property
    def version(self) -> int:
        """The current version number. A newly created table is at version 0."""
        if self._lacks(0):
            raise FileNotFoundError(f"There is no table at {self.path}.")
        # Version numbers are contiguous, so an exponential search avoids listing every manifest.
        upper_bound = 1
        while not self._lacks(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._lacks
            )
            - 1
        )

    @property
    def partition_by(self) -> str | None:
        """The date column that the table is partitioned by, if any."""
        return self._load(0).partition_by

    def read(self, dates: Dates | None = None, version: int | None = None) -> DataFrame:
        """Read a version (the current one by default), optionally pruned to the given dates."""
        manifest = self._load(version)
        partitions = (
            manifest.commits
            if dates is None
            else {manifest.partition(day) for day in dates}
        )
        return self._scan(
            manifest, {name: manifest.commits.get(name, []) for name in partitions}
        )

    def dates(self) -> Dates:
        """Return the table's partition dates without scanning any data."""
        return list(self.appends())

    def appends(self, version: int | None = None) -> dict[date | None, int]:
        """Count the commit directories per date. An unpartitioned table uses the key None."""

        def parse_date(partition: str) -> date | None:
            value = partition.partition("=")[2]
            return (
                None
                if value in ("", catalog.NULL_PARTITION)
                else date.fromisoformat(value)
            )

        return {
            parse_date(partition): len(ids)
            for partition, ids in self._load(version).commits.items()
        }

    def dates_of(self, df: DataFrame) -> Dates | None:
        """Return the distinct partition dates in ``df``, or None if the table is unpartitioned."""
        column = self.partition_by
        return (
            [row[0] for row in df.select(column).distinct().collect()]
            if column
            else None
        )

    @contextmanager
    def row_counts(self) -> Iterator[DataFrame]:
        """Yield the date and row ``count`` of each data directory of a partitioned table.

        Queries run inside the block read the counts from Parquet footers without scanning rows.
        """
        manifest = self._load()
        schema = StructType.fromJson(manifest.schema)
        paths = self._folders(manifest.commits)
        schema.add("commit", "string")
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        with session_settings(self.spark, _COUNT_FROM_FOOTERS):
            df = (
                reader.parquet(*paths)
                if paths
                else catalog.create_empty_df(self.spark, schema)
            )
            yield df.groupBy("commit", manifest.partition_by).count().drop("commit")

    def has_applied(self, step: Step | None) -> bool:
        """Return whether this step, or a later one from the same writer, has been committed."""
        return (
            step is not None
            and self._load().last_steps.get(step.writer, -1) >= step.number
        )

    def append(
        self, df: DataFrame, step: Step | None = None, before_commit: Hook = None
    ) -> None:
        """Append ``df`` as one new version. See ``replace`` for the other arguments."""
        self.replace(df, (), step, before_commit)

    def replace(
        self,
        df: DataFrame,
        dates: Dates | None = None,
        step: Step | None = None,
        before_commit: Hook = None,
    ) -> None:
        """Overwrite the given date partitions, or the whole table, with ``df`` as one new version.

        This is a no-op if ``step`` was already applied. ``before_commit`` receives the written rows
        before they are visible to readers, and may raise to abort the commit.
        """
        if self.has_applied(step):
            return
        manifest = self._load()
        staged = self._write(manifest, df)
        if before_commit:
            before_commit(self._scan(manifest, staged))
        overwritten = (
            manifest.commits
            if dates is None
            else {manifest.partition(day) for day in dates}
        )
        retained = {
            name: ids
            for name, ids in manifest.commits.items()
            if name not in overwritten
        }
        commits = retained | {
            name: retained.get(name, []) + ids for name, ids in staged.items()
        }
        steps = manifest.last_steps | ({step.writer: step.number} if step else {})
        self._publish(
            replace(
                manifest, number=manifest.number + 1, commits=commits, last_steps=steps
            )
        )

    def register(self, name: str, registered: int = 0) -> None:
        """Register the current version of a partitioned table in the catalog as ``name``.

        Pass the version already in the catalog as ``registered`` to sync only later changes.
        """
        manifest = self._load()
        if not manifest.partition_by or any(
            len(ids) > 1 for ids in manifest.commits.values()
        ):
            raise ValueError(
                "Only a partitioned table with one folder per date can be registered."
            )
        schema = StructType.fromJson(manifest.schema)
        column = manifest.partition_by
        catalog.create_table(self.spark, name, schema, f"{self.path}/catalog", column)
        if not catalog.is_located_at(self.spark, name, f"{self.path}/catalog"):
            raise ValueError(f"{name} already names another table.")
        locations = {
            partition: self._folder(commit_id, partition)
            for partition, (commit_id,) in manifest.commits.items()
        }
        synced_commits = self._load(registered).commits
        unchanged = [
            part
            for part, ids in manifest.commits.items()
            if synced_commits.get(part) == ids
        ]
        catalog.sync_partitions(self.spark, name, locations, unchanged)

    def _write(self, manifest: _Version, df: DataFrame) -> dict[str, list[str]]:
        commit_id = unique_name("c")
        commit_dir = self._folder(commit_id)
        df = catalog.conform_to_schema(df, StructType.fromJson(manifest.schema))
        if manifest.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            df = df.hint("rebalance", manifest.partition_by)
        writer = df.write.option("maxRecordsPerFile", self.rows_per_file)
        writer.parquet(commit_dir, partitionBy=manifest.partition_by)
        partitions = (
            filesystem.list_names(self.spark, commit_dir)
            if manifest.partition_by
            else [""]
        )
        return {name: [commit_id] for name in partitions}

    def _scan(self, manifest: _Version, commits: dict[str, list[str]]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = self._folders(commits)
        if not paths:
            return catalog.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(*schema.names)

    def _folders(self, commits: dict[str, list[str]]) -> list[str]:
        return [
            self._folder(commit_id, name)
            for name, ids in commits.items()
            for commit_id in ids
        ]

    def _folder(self, commit_id: str, partition: str = "") -> str:
        return f"{self.path}/data/commit={commit_id}/{partition}"

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _lacks(self, version: int) -> bool:
        return not filesystem.exists(self.spark, self._version_file(version))

    def _load(self, version: int | None = None) -> _Version:
        path = self._version_file(self.version if version is None else version)
        return _Version(**json.loads(filesystem.read_text(self.spark, path)))

    def _publish(self, manifest: _Version) -> None:
        path = self._version_file(manifest.number)
        filesystem.create_text_atomically(
            self.spark, path, json.dumps(asdict(manifest))
        )
