"""Merge and upsert operators that rewrite only the affected date partitions of a table."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from airtime.operators.keyed import last_per_key
from airtime.operators.skew import fits_broadcast, lookup_join
from airtime.sources.catalog import conform_to_schema
from airtime.sources.versioned import Dates, Step, VersionedTable


def classify_changes(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each update's ``action`` as update or insert, with the row it replaces in ``old``."""
    old_values = struct(*(name for name in target.columns if name not in keys))
    joined = updates.join(
        target.select(*keys, old_values.alias("old")), list(keys), "left"
    )
    return joined.withColumn(
        "action", when(isnull("old"), "insert").otherwise("update")
    )


def merge(
    table: VersionedTable,
    changes: DataFrame,
    combine: Callable[[DataFrame, DataFrame], DataFrame],
    step: Step | None = None,
) -> Dates | None:
    """Overwrite the date partitions affected by ``changes`` with ``combine(existing, changes)``.

    Returns those dates, or None for the whole table if it is unpartitioned or still new.
    """
    dates = table.dates_of(changes) if table.version else None
    if dates is None or dates:
        existing = table.read(dates)
        table.replace(
            combine(existing, conform_to_schema(changes, existing.schema)), dates, step
        )
    return dates


def upsert(
    table: VersionedTable,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    step: Step | None = None,
    keep: Column | None = None,
) -> None:
    """Replace existing rows that match an update on ``keys`` and insert the remaining updates.

    With ``order_by``, the latest row per key is kept across existing rows and updates, so a stale
    update never overwrites a newer row. Without it, updates always take precedence and must have
    unique, non-null keys. Rows that fail ``keep`` after the merge are deleted. The key must be
    unique in the table and must determine the partition.
    """
    if table.has_applied(step):
        return
    if not order_by:
        _require_unique_keys(updates, keys)

    def merge_latest(existing: DataFrame, changes: DataFrame) -> DataFrame:
        candidates = existing
        unmatched = existing.limit(0)
        if table.version:
            candidates, unmatched = _split_by_key_match(existing, changes, keys)
        combined = candidates.withColumn("_new", lit(False)).unionByName(
            changes.withColumn("_new", lit(True))
        )
        merged = (
            last_per_key(combined, keys, [*order_by, "_new"])
            .drop("_new")
            .unionByName(unmatched)
        )
        return merged if keep is None else merged.filter(keep)

    merge(table, updates, merge_latest, step)


def _split_by_key_match(
    existing: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows that may match a changed key and rows that cannot.

    The hashes of the changed keys are broadcast to avoid a shuffle. If they exceed the broadcast
    threshold, every existing row is treated as a possible match.
    """
    key_hash = xxhash64(*keys)
    changed_hashes = changes.select(key_hash.alias("_changed"))
    if not fits_broadcast(changed_hashes):
        return existing, existing.limit(0)
    join_args = broadcast(changed_hashes), key_hash == col("_changed")
    return existing.join(*join_args, "left_semi"), existing.join(
        *join_args, "left_anti"
    )


def _require_unique_keys(updates: DataFrame, keys: Sequence[str]) -> None:
    has_null = array_contains(array(*(isnull(key) for key in keys)), True)
    invalid_key = (
        updates.groupBy(*keys).count().filter((col("count") > 1) | has_null).first()
    )
    if invalid_key:
        raise ValueError(
            f"Updates need unique, non-null keys or an order; found {invalid_key}."
        )


def accumulate(
    table: VersionedTable, increments: DataFrame, keys: Sequence[str], step: Step
) -> Dates | None:
    """Add ``increments`` to the totals per key, once per ``step``; return the affected dates."""

    def sum_by_key(existing: DataFrame, changes: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in existing.columns if name not in keys
        )
        return existing.unionByName(changes).groupBy(*keys).agg(*sums)

    return merge(table, increments, sum_by_key, step)


def filter_new_rows(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose ``key``, such as a file ID, is not in ``existing``."""
    return lookup_join(incoming, existing.select(key).distinct(), key, "left_anti")


def append_new(path: str, incoming: DataFrame, key: str) -> None:
    """Append rows whose ``key`` is not yet in the table at ``path``, creating it if needed."""
    table = VersionedTable.create(incoming.sparkSession, path, incoming.schema)
    table.append(
        filter_new_rows(table.read(), incoming, key) if table.version else incoming
    )
