"""Row-level operators that need no shuffle."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier that blocks filter pushdown.

    Spark pushes a filter below a projection by inlining the expressions it references, so a filter
    on a parsed column would parse each line repeatedly. Filters are not pushed through a generator.
    """
    return df.select(inline(array(struct("*"))))


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename ``col0``, ``col1``, ... to ``names``. Missing columns are ignored."""
    return df.withColumnsRenamed(
        {f"col{position}": name for position, name in enumerate(names)}
    )


def drop_header_rows(df: DataFrame) -> DataFrame:
    """Drop header lines that were loaded as data: rows in which each value is its column's name."""
    matches_header = (df[name].cast("string").eqNullSafe(name) for name in df.columns)
    return df.filter(~reduce(operator.and_, matches_header))


def filter_by_key(
    df: DataFrame, key: str, value: object, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` where ``key`` equals the literal ``value``. Null matches nothing."""
    return df.filter(col(key) == lit(value)).select(*columns)


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return up to ``num_rows`` rows. Pass ``order_by`` for a deterministic result."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)
