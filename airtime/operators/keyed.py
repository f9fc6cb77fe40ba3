"""Per-key row selection. Rows are reduced map-side first, so skewed keys are not a bottleneck."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, min_by, row_number, struct, try_divide


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a single sort key that orders by ``columns``, each ascending with nulls last."""
    return struct(*(field for name in columns for field in (isnull(name), col(name))))


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with nulls last."""
    values = struct(*(name for name in df.columns if name not in keys))
    first = min_by(values, nulls_last(order_by))
    return (
        df.groupBy(*keys)
        .agg(first.alias("row"))
        .select(*keys, "row.*")
        .select(*df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls first. Other columns break ties."""
    tiebreakers = [name for name in df.columns if name not in (*keys, *order_by)]
    last = F.max(struct(*order_by, *tiebreakers))
    return (
        df.groupBy(*keys)
        .agg(last.alias("row"))
        .select(*keys, "row.*")
        .select(*df.columns)
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per key, numbered from 1 in ``position``.

    Spark plans this as a window group limit: each task emits at most ``top_n`` rows per key.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= top_n)


def with_share(
    df: DataFrame, keys: Sequence[str], measure: str, output_col: str
) -> DataFrame:
    """Add each row's share of its (non-null) key's total, without forcing a key into one task."""
    totals = df.groupBy(*keys).agg(F.sum(measure).alias("_total"))
    share = try_divide(measure, "_total")
    return df.join(totals, list(keys)).select(*df.columns, share.alias(output_col))
