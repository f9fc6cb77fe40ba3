"""Build the data marts that dashboards query."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_date

from airtime.entities.profiles import deduplicate_profiles
from airtime.entities.revenue import CHANNEL_DAY_KEY
from airtime.entities.views import filter_not_null, get_valid_views, sum_measures
from airtime.operators.changes import ChangelogTable, compact_partitions, filter_by_keys
from airtime.operators.skew import lookup_join
from airtime.sources.catalog import create_scratch_database
from airtime.sources.dataset import read_raw_table, read_view_log
from airtime.sources.versioned import Step, VersionedTable
from airtime.workspace import materialize, scratch_folder


def enrich_views(
    views: DataFrame, demographics: DataFrame, channels: DataFrame
) -> DataFrame:
    """Left join views to viewer profiles and channel metadata, keeping one row per view."""
    facts = views.select(
        "session_id",
        "user_id",
        "channel_id",
        "show_name",
        "timestamp",
        "duration_minutes",
        "ad_revenue",
        to_date("timestamp").alias("view_date"),
    )
    profile = struct("gender", "age_group", col("region").alias("home_region"))
    channel = struct(col("genre").alias("channel_genre"), "language")
    profiles = deduplicate_profiles(demographics).select(
        "user_id", profile.alias("profile")
    )
    with_channel = lookup_join(
        facts, channels.select("channel_id", channel.alias("channel")), "channel_id"
    )
    return lookup_join(with_channel, profiles, "user_id").select(
        *facts.columns,
        "profile.*",
        "channel.*",
        col("profile").isNotNull().alias("has_profile"),
        col("channel").isNotNull().alias("has_channel"),
    )


def build_enriched_views(
    views: DataFrame,
    demographics: DataFrame,
    channels: DataFrame,
    table_name: str,
    location: str,
) -> None:
    """Overwrite ``table_name`` with the enriched views, partitioned by ``view_date``."""
    enriched = enrich_views(views, demographics, channels)
    table = VersionedTable.create(
        views.sparkSession, location, enriched.schema, "view_date"
    )
    table.replace(enriched)
    table.register(table_name)


@dataclass(frozen=True)
class AudienceMart:
    """Incrementally maintained view counts, exact unique viewers and measure sums per group.

    Distinct counts are not additive, so each group's viewers are stored as well. Each batch appends
    the viewers that are new to their group and updates totals only for the affected groups.
    """

    viewers: VersionedTable
    totals: ChangelogTable
    groups: Sequence[str]

    @classmethod
    def create(
        cls, folder: str, views: DataFrame, group_cols: Sequence[str]
    ) -> "AudienceMart":
        """Open the tables in ``folder``, creating them if missing.

        ``views`` defines the input schema: ``group_cols`` (which must include ``date``),
        ``user_id``, and the measures to sum.
        """
        spark = views.sparkSession
        viewers = views.select(*group_cols, "user_id")
        totals = _aggregate_totals(views, viewers, group_cols)
        return cls(
            VersionedTable.create(spark, f"{folder}/viewers", viewers.schema, "date"),
            ChangelogTable.create(spark, f"{folder}/totals", totals.schema, "date"),
            group_cols,
        )

    def fold_in(self, views: DataFrame, step: Step) -> None:
        """Merge views idempotently per ``step``; a retry only completes unfinished writes."""
        dates = self.viewers.dates_of(views) if self.viewers.version else []
        batch_viewers = filter_not_null(views, "user_id").select(
            *self.groups, "user_id"
        )

        # Commit viewers last so a replayed batch sees the same new viewers as the first attempt.
        def update_totals(new_viewers: DataFrame) -> None:
            old_totals = self.totals.read(dates, views.select(*self.groups))
            self.totals.exchange(
                old_totals,
                _aggregate_totals(views, new_viewers, self.groups, old_totals),
                step,
            )

        existing_viewers = filter_by_keys(self.viewers.read(dates), batch_viewers)
        self.viewers.append(
            batch_viewers.subtract(existing_viewers), step, update_totals
        )
        compact_partitions(self.viewers)


def _aggregate_totals(
    views: DataFrame,
    viewers: DataFrame,
    group_cols: Sequence[str],
    *old_totals: DataFrame,
) -> DataFrame:
    increments = [
        views.withColumn("views", lit(1)),
        viewers.withColumn("unique_viewers", lit(1)),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [*increments, *old_totals],
    )
    agg_exprs = sum_measures(
        "views", "unique_viewers", *views.drop(*group_cols, "user_id").columns
    )
    return combined.groupBy(*group_cols).agg(*agg_exprs).fillna(0, "unique_viewers")


def refresh_channel_day_mart(
    views: DataFrame, folder: str, step: Step
) -> ChangelogTable:
    """Merge views into the channel-day mart in ``folder``; late views update their event date."""
    facts = filter_not_null(views, "channel_id", "timestamp").select(
        "channel_id",
        to_date("timestamp").alias("date"),
        "user_id",
        col("duration_minutes").alias("watch_minutes"),
        "ad_revenue",
    )
    mart = AudienceMart.create(folder, facts, CHANNEL_DAY_KEY)
    mart.fold_in(facts, step)
    return mart.totals


def run_build_enriched_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the denormalized views table."""
    folder = scratch_folder(spark, "enriched")
    table_name = f"{create_scratch_database(spark, folder)}.enriched_views"
    build_enriched_views(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "demographics"),
        read_raw_table(spark, data_dir, "channel_metadata"),
        table_name,
        f"{folder}/views",
    )
    table = spark.table(table_name)
    return table.select(*VersionedTable(spark, f"{folder}/views").read([]).columns)


def run_refresh_channel_day_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel-day mart, built from the log and refreshed from the record stream."""
    folder = scratch_folder(spark, "mart")
    refresh_channel_day_mart(read_view_log(spark, data_dir), folder, Step("log"))
    streamed_views = materialize(
        get_valid_views(read_raw_table(spark, data_dir, "viewership_records"))
    )
    return refresh_channel_day_mart(streamed_views, folder, Step("records")).read()
