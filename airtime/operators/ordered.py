"""Window calculations over keys that may be too large for one task.

A plain window sorts all rows of a key in one task. These operators split the sort order into
*slices*, sort each slice independently, and carry one summary row between slices. ``slice_of`` must
be non-decreasing in the sort order. It may be null for all rows of a key, in which case the key is
sorted as a single slice at no more cost than a plain window.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
    when,
)

from airtime.functions.clock import MINUTE, floor_to
from airtime.operators.skew import is_skewed_key
from airtime.workspace import materialize

_SLICE_MICROS = 5 * MINUTE


def time_slices(rows: DataFrame, key: str, micros_col: str) -> Column:
    """Bucket ``micros_col`` into short slices for skewed keys in ``rows``; other keys get null."""
    return when(is_skewed_key(rows, key), floor_to(col(micros_col), _SLICE_MICROS))


def with_range_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the table into roughly equal parts and add the partition id as ``slice``.

    The result is materialized because Spark would sample different bounds on each recomputation.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("slice", spark_partition_id())
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    slice_of: Column,
    **totals: Column,
) -> DataFrame:
    """Add a per-key running total of each named expression, including the current row and ties."""
    sliced = rows.withColumns({"_slice": slice_of, "_carried": lit(False), **totals})
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(preceding) for name in totals})
        .withColumn("_carried", lit(True))
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        desc("_carried"), *order_by
    )
    return (
        sliced.unionByName(slice_offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in totals})
        .filter(~col("_carried"))
        .drop("_slice", "_carried")
    )


def with_previous(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_of: Column
) -> DataFrame:
    """Return the key and order columns, with the preceding row's order columns in ``previous``."""
    return _with_neighbour(rows, keys, order_by, slice_of, "previous", F.max, lag)


def with_next(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], slice_of: Column
) -> DataFrame:
    """Return the key and order columns, with the following row's order columns in ``next``."""
    return _with_neighbour(rows, keys, order_by, slice_of, "next", F.min, lead)


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_of: Column,
    output_col: str,
    boundary_agg: Callable[[Column], Column],
    shift: Callable[[Column], Column],
) -> DataFrame:
    """Copy each slice's boundary row into the adjacent slice, then apply lag or lead per slice."""
    row = struct(*order_by)
    sliced = rows.select(*keys, slice_of.alias("_slice"), *order_by)
    boundary_rows = (
        sliced.filter(col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(boundary_agg(row).alias("edge"))
        .withColumn(
            "edge", shift(col("edge")).over(Window.partitionBy(*keys).orderBy("_slice"))
        )
        .filter(col("edge").isNotNull())
        .select(*keys, "_slice", "edge.*", lit(True).alias("_carried"))
    )
    return (
        sliced.withColumn("_carried", lit(False))
        .unionByName(boundary_rows)
        .withColumn(
            output_col,
            shift(row).over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)),
        )
        .filter(~col("_carried"))
        .drop("_slice", "_carried")
    )
