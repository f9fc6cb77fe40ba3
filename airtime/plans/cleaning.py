"""A deduplicated, normalized copy of the viewing log for analyses that need clean data.

Reports use the raw log so that their totals reconcile with it. Pass them this table instead when
"north " and "North" should be one region and duplicate views should count once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    map_from_arrays,
    nullif,
    trim,
    try_element_at,
    when,
)

from airtime.entities.views import in_range
from airtime.plans.archive import open_dated_views_table, with_view_date
from airtime.schemas import (
    DEVICES,
    GENRES,
    PLANS,
    PLATFORMS,
    REGIONS,
    VALID_RANGES,
    VIEW_SCHEMA,
)
from airtime.sources.dataset import read_view_log
from airtime.sources.versioned import VersionedTable
from airtime.workspace import scratch_folder

VOCABULARIES = {
    "genre": GENRES,
    "region": REGIONS,
    "subscription_type": PLANS,
    "device": DEVICES,
    "platform": PLATFORMS,
}


def clean_views(views: DataFrame) -> DataFrame:
    """Deduplicate views, normalize known categories and set out-of-range values to null.

    Only rows that are identical before normalization are duplicates. Unknown categories are kept.
    """
    categories = {
        name: _normalize_category(name, values) for name, values in VOCABULARIES.items()
    }
    measures = {name: when(in_range(name), col(name)) for name in VALID_RANGES}
    return (
        views.select(*VIEW_SCHEMA.names).distinct().withColumns(categories | measures)
    )


def _normalize_category(column: str, values: Sequence[str]) -> Column:
    """Map ``column`` to its canonical form in ``values``, ignoring case and surrounding spaces.

    Unmatched values are only trimmed, and blank values become null.
    """
    canonical_map = map_from_arrays(
        lit([value.lower() for value in values]), lit(list(values))
    )
    trimmed = nullif(trim(column), lit(""))
    return coalesce(try_element_at(canonical_map, lower(trimmed)), trimmed)


def clean_viewership_logs(views: DataFrame, target: str) -> VersionedTable:
    """Write the cleaned views to the table at ``target``, overwriting their date partitions."""
    table = open_dated_views_table(views.sparkSession, target)
    table.replace(
        with_view_date(clean_views(views)), table.dates_of(with_view_date(views))
    )
    return table


def run_clean_viewership_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated viewing log with categories normalized and invalid values nulled."""
    return clean_viewership_logs(
        read_view_log(spark, data_dir), scratch_folder(spark, "clean")
    ).read()
