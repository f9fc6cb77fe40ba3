"""Skewed key detection and skew-tolerant joins.

A key is *skewed* if it has more than half the rows of an average shuffle partition. There are
therefore at most two skewed keys per shuffle partition, regardless of table size, and every other
key fits comfortably in one task.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when the lookup is aggregated on the join key. These joins do not rely on it.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)

_MIN_ROWS_PER_SALT = 100


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's broadcast threshold in bytes, negative if broadcasting is disabled."""
    setting = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size as one word per field plus any variable-length data."""
    size = lit(8 + 8 * len(rows.columns)).cast("long")
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size += zeroifnull(octet_length(name))
        elif dtype.startswith(("array", "map", "struct")):
            size += zeroifnull(octet_length(to_json(name)))
    return size


def fits_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their size is within the session's broadcast threshold."""
    return (
        rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    ) <= _get_broadcast_threshold(rows)


def _find_skewed_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map each skewed key's hash to the number of salts needed for its row count."""
    counts = rows.groupBy(key_hash.alias("digest")).count()
    skew_threshold = counts.agg(
        F.sum("count") / (2 * get_shuffle_partitions(rows))
    ).scalar()
    num_salts = ceil(col("count") / greatest(skew_threshold, lit(_MIN_ROWS_PER_SALT)))
    return dict(
        counts.select("digest", num_salts.alias("pieces"))
        .filter("pieces > 1")
        .collect()
    )


def is_skewed_key(rows: DataFrame, key: str) -> Column:
    """Return a predicate matching the skewed values of ``key``. Scans that column once."""
    key_hash = xxhash64(key)
    skewed_keys = _find_skewed_keys(rows, key_hash)
    return key_hash.isin(list(skewed_keys)) if skewed_keys else lit(False)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    one_per_key: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys of ``rows``, including null.

    Only rows of ``other`` with a skewed key are replicated, once per salt. ``rows`` is read twice,
    so materialize it first if it is expensive to compute, or pass a cheaper DataFrame with the same
    key counts as ``keys_from``. With ``one_per_key``, ``other`` is deduplicated to one arbitrary
    row per key without an extra shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Cast both sides to the key types of ``rows`` so that equal keys have equal hashes.
    key_hash = xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))
    key_source = rows if keys_from is None else keys_from
    skewed_keys = [
        {"_digest": key, "_pieces": n}
        for key, n in _find_skewed_keys(key_source, key_hash).items()
    ]
    if not skewed_keys:
        return rows.join(
            other.dropDuplicates(keys) if one_per_key else other, keys, how
        )
    skew_array = from_json(
        lit(json.dumps(skewed_keys)), "array<struct<_digest: bigint, _pieces: int>>"
    )
    skew_lookup = broadcast(
        rows.sparkSession.range(1, numPartitions=1).select(inline(skew_array))
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(skew_lookup, key_hash == col("_digest"), "left")
        return with_salt_counts.withColumn("_salt", salt).drop("_digest", "_pieces")

    num_salts = coalesce("_pieces", lit(1))
    # Unlike a random salt, a hash is stable across task retries. Including the partition ID spreads
    # exact duplicates across salts.
    hashable_columns = (name for name, dtype in rows.dtypes if "map<" not in dtype)
    row_hash = xxhash64(spark_partition_id(), *hashable_columns)
    salted = add_salt(rows, pmod(row_hash, num_salts).cast("int"))
    replicated = add_salt(other, explode(sequence(lit(0), num_salts - 1)))
    if one_per_key:
        replicated = replicated.dropDuplicates([*keys, "_salt"])
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup``, which must have one row per key.

    The lookup is measured first. If it is within the session's broadcast threshold, it is broadcast
    and ``rows`` is not shuffled. Otherwise this falls back to ``salted_join``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    return salted_join(rows, lookup, keys, how, keys_from=keys_from)
