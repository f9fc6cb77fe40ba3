"""Changelog tables that a stream updates by appending only each batch's changes.

A change is a full row with a weight: 1 for an insert and -1 for a retraction. Summing the weights
gives the current rows, and periodic compaction replaces the changes with that sum.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from airtime.sources.catalog import conform_to_schema
from airtime.sources.versioned import Dates, Hook, Step, VersionedTable

_WEIGHT = "_weight"


def compact_partitions(
    table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    most_appends: int = 64,
) -> None:
    """Compact date partitions with more than ``most_appends`` appends since their last rewrite.

    ``transform`` is applied to the rows before they are written back.
    """
    fragmented_dates = [
        day for day, count in table.appends().items() if count > most_appends
    ]
    if fragmented_dates:
        dates = fragmented_dates if table.partition_by else None
        table.replace(transform(table.read(dates)), dates)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys`` on all columns of ``keys``, using null-safe equality."""
    distinct_keys = keys.distinct().toDF(*(f"_{name}" for name in keys.columns))
    conditions = (col(name).eqNullSafe(col(f"_{name}")) for name in keys.columns)
    return df.join(distinct_keys, reduce(and_, conditions), "left_semi")


def _consolidate_changes(changes: DataFrame) -> DataFrame:
    columns = changes.drop(_WEIGHT).columns
    return (
        changes.groupBy(*columns)
        .agg(F.sum(_WEIGHT).alias(_WEIGHT))
        .filter(col(_WEIGHT) != 0)
    )


def get_inserted_rows(changes: DataFrame) -> DataFrame:
    """Return the rows inserted by the changes from one ``exchange`` call."""
    return changes.filter(col(_WEIGHT) > 0).drop(_WEIGHT)


@dataclass(frozen=True)
class ChangelogTable:
    """A table of distinct rows, stored as a changelog in ``changes``.

    Lookups and updates run in the input DataFrame's Spark session, so they use the parallelism
    that the stream configured for that batch.
    """

    changes: VersionedTable

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
    ) -> Self:
        """Open the table at ``path``, creating an empty one if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        changelog_schema = StructType([*schema, StructField(_WEIGHT, LongType())])
        return cls(VersionedTable.create(spark, path, changelog_schema, partition_by))

    def read(
        self, dates: Dates | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally filtered by ``dates`` and ``keys``."""
        if keys is None:
            return get_inserted_rows(_consolidate_changes(self.changes.read(dates)))
        return get_inserted_rows(
            _consolidate_changes(filter_by_keys(self._beside(keys).read(dates), keys))
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, which must include any partition column."""
        return self.read(self.changes.dates_of(keys), keys)

    def exchange(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        step: Step,
        before_commit: Hook = None,
        is_distinct: bool = False,
    ) -> None:
        """Replace the current rows ``old_df`` with ``new_df``, idempotently per ``step``.

        Rows present in both are not written. ``before_commit`` receives the changes being written.
        Set ``is_distinct`` if ``new_df`` has no duplicates, to skip consolidation when the table is
        empty.
        """
        schema = self.changes.read([]).schema
        retractions, inserts = (
            conform_to_schema(df.withColumn(_WEIGHT, lit(weight)), schema)
            for df, weight in ((old_df, -1), (new_df, 1))
        )
        changes = self._beside(old_df)
        is_consolidated = is_distinct and not changes.dates()
        changes.append(
            (
                inserts
                if is_consolidated
                else _consolidate_changes(retractions.union(inserts))
            ),
            step,
            before_commit,
        )
        compact_partitions(changes, _consolidate_changes)

    def _beside(self, df: DataFrame) -> VersionedTable:
        return replace(self.changes, spark=df.sparkSession)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of the changelog table or plain versioned table at ``path``."""
    table = VersionedTable(spark, path)
    if _WEIGHT not in table.read([]).columns:
        return table.read()
    if not table.partition_by:
        return get_inserted_rows(_consolidate_changes(table.read()))
    # Each write is already consolidated, so a partition with a single append needs no aggregation.
    version = table.version
    append_counts = table.appends(version)
    changed_dates = {day for day, count in append_counts.items() if count > 1}
    df = table.read(append_counts.keys() - changed_dates, version)
    return get_inserted_rows(
        df.union(_consolidate_changes(table.read(changed_dates, version)))
        if changed_dates
        else df
    )
