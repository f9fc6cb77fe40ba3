"""Build user profiles from raw demographics that contain header rows and duplicate users."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airtime.operators.keyed import first_per_key
from airtime.operators.rows import drop_header_rows, rename_positional
from airtime.operators.skew import lookup_join
from airtime.schemas import PROFILE_SCHEMA
from airtime.workspace import materialize

PROFILE_ATTRIBUTES = tuple(PROFILE_SCHEMA.names[1:])
UNKNOWN = "Unknown"


def normalize_demographics(demographics: DataFrame) -> DataFrame:
    """Rename positional columns to match the profile schema and drop embedded header rows."""
    return drop_header_rows(
        rename_positional(demographics, PROFILE_SCHEMA.names).select(
            *PROFILE_SCHEMA.names
        )
    )


def filter_valid_profiles(demographics: DataFrame) -> DataFrame:
    """Return the normalized rows with a non-null ``user_id``."""
    return normalize_demographics(demographics).filter(col("user_id").isNotNull())


def deduplicate_profiles(demographics: DataFrame) -> DataFrame:
    """Keep the first row per user, ordered by gender, age group, region and plan, nulls last."""
    return first_per_key(
        filter_valid_profiles(demographics), ["user_id"], PROFILE_ATTRIBUTES
    )


def with_segment(
    df: DataFrame, demographics: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Left join the given profile attributes on ``user_id``, filling nulls with Unknown.

    Aggregate by user first to avoid skew: a hot key then has a few rows in this join, not millions.
    """
    profiles = deduplicate_profiles(demographics).select("user_id", *attributes)
    return df.join(profiles, "user_id", "left").fillna(UNKNOWN, list(attributes))


def views_with_segment(
    views: DataFrame, demographics: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Like ``with_segment``, but use a skew-aware join for rows that cannot be pre-aggregated."""
    profiles = materialize(
        deduplicate_profiles(demographics).select("user_id", *attributes)
    )
    return lookup_join(views, profiles, "user_id").fillna(UNKNOWN, list(attributes))
