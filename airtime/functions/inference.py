"""Infer column types from strings in two steps, so type statistics can be stored per file."""

from pyspark.sql import Column
from pyspark.sql.functions import bool_and, coalesce, count, lit, when

from airtime.functions.typed import cast_to_type

# Candidate column types, in order of precedence.
CANDIDATE_TYPES = ("bigint", "double", "boolean", "date", "timestamp")
TYPE_STATS_SCHEMA = "filled_values bigint, " + ", ".join(
    f"`{dtype}` boolean" for dtype in CANDIDATE_TYPES
)


def aggregate_type_stats(value: Column) -> list[Column]:
    """Return ``TYPE_STATS_SCHEMA`` aggregates: the non-null count and a match flag per type."""

    def all_castable_to(dtype: str) -> Column:
        # Only booleans start with a letter, so this cheap check skips most regex matching.
        is_candidate = value >= "A" if dtype == "boolean" else value < "A"
        return bool_and(
            when(
                value.isNotNull(), is_candidate & cast_to_type(value, dtype).isNotNull()
            )
        )

    type_flags = (all_castable_to(dtype).alias(dtype) for dtype in CANDIDATE_TYPES)
    return [count(value).alias("filled_values"), *type_flags]


def inferred_type() -> Column:
    """Return the first type matching all stats rows; string if none does or there are no values."""
    matching_types = (when(bool_and(dtype), dtype) for dtype in CANDIDATE_TYPES)
    return coalesce(*matching_types, lit("string")).alias("inferred_type")
