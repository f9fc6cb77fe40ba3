"""Data quality checks for the view log, the record stream and the user table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    sha2,
    size,
    split,
    struct,
    to_json,
    unhex,
    when,
)

from airtime.entities.profiles import PROFILE_ATTRIBUTES, filter_valid_profiles
from airtime.entities.views import filter_not_null, in_range, sum_measures, view_count
from airtime.functions.csv_text import decode_utf8, split_field
from airtime.functions.typed import cast_number
from airtime.operators.keyed import nulls_last
from airtime.schemas import REGIONS, VIEW_SCHEMA
from airtime.sources.dataset import read_raw_table, read_view_log


def _row_rules() -> dict[str, Column]:
    """Map each row-level rule name to a predicate that is true when a view violates it."""
    return {
        "missing_session": coalesce("session_id", lit("")) == "",
        "missing_timestamp": isnull("timestamp"),
        "revenue_without_ads": (col("ads_watched") == 0) & (col("ad_revenue") != 0),
        "bad_duration": ~in_range("duration_minutes"),
        "bad_ads": ~in_range("ads_watched"),
        "bad_engagement": ~in_range("engagement_score"),
        "bad_buffers": ~in_range("buffer_count"),
        "bad_completion": ~in_range("completion_percentage"),
        "bad_region": ~col("region").isin(*REGIONS),
    }


def viewership_quality_report(
    views: DataFrame, demographics: DataFrame, channels: DataFrame
) -> DataFrame:
    """Count the views that violate each row-level or referential integrity rule.

    Views are pre-aggregated by user and by channel before the lookups, so only counts are joined.
    """
    rules = _row_rules()
    known_channels = channels.select(
        "channel_id", struct("channel_name").alias("known")
    )
    has_name_mismatch = col("channel_name") != col("known.channel_name")
    channel_counts = (
        views.groupBy("channel_id", "channel_name")
        .agg(
            view_count(),
            *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items()),
        )
        .join(known_channels, "channel_id", "left")
        .withColumn("unknown_channel", when(isnull("known"), col("views")))
        .withColumn("channel_name_mismatch", when(has_name_mismatch, col("views")))
        .withColumnRenamed("views", "checked_rows")
    )
    known_users = filter_valid_profiles(demographics).groupBy("user_id").count()
    unknown_users = (
        views.groupBy("user_id")
        .agg(count("*").alias("unknown_user"))
        .join(known_users, "user_id", "left")
        .filter(isnull("count"))
    )
    rule_names = [*rules, "unknown_user", "unknown_channel", "channel_name_mismatch"]
    return (
        channel_counts.unionByName(unknown_users, allowMissingColumns=True)
        .agg(*sum_measures("checked_rows", *rule_names))
        .fillna(0)
        .unpivot("checked_rows", rule_names, "rule", "failed_rows")
        .select("rule", "checked_rows", "failed_rows")
    )


def _view_digest() -> Column:
    """Return the SHA-256 digest of all view columns, serialized losslessly as JSON."""

    def normalize_column(name: str, data_type: str) -> Column:
        if data_type == "string":
            # Cast to binary, or all invalid UTF-8 bytes would become the same replacement character.
            return col(name).cast("binary")
        # Adding zero normalizes -0.0 to 0.0, so equal values get the same digest.
        return col(name) + 0.0 if data_type == "double" else col(name)

    view_struct = struct(
        *(
            normalize_column(field.name, field.dataType.simpleString())
            for field in VIEW_SCHEMA
        )
    )
    micros_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    view_json = to_json(
        view_struct,
        {"timestampNTZFormat": micros_format, "timestampFormat": f"{micros_format}XXX"},
    )
    return unhex(sha2(view_json, 256))


def audit_session_ids(views: DataFrame) -> DataFrame:
    """Classify each duplicate session ID as a resend, a collision of distinct views, or both.

    Views are compared by SHA-256 digest, so only IDs and digests are shuffled.
    """
    duplicate_type = (
        when(col("distinct_views") == 1, "resend")
        .when(col("distinct_views") == col("views"), "collision")
        .otherwise("both")
    )
    return (
        views.filter(col("session_id") != "")
        .groupBy("session_id", "user_id", _view_digest().alias("digest"))
        .agg(view_count())
        .groupBy("session_id")
        .agg(
            *sum_measures("views"),
            count("*").alias("distinct_views"),
            count_distinct("user_id").alias("users"),
        )
        .filter(col("views") > 1)
        .withColumn("kind", duplicate_type)
    )


def resolve_user_profiles(demographics: DataFrame) -> DataFrame:
    """Deduplicate to one profile per user, with counts of source rows and distinct variants."""
    return (
        filter_valid_profiles(demographics)
        .groupBy("user_id", *PROFILE_ATTRIBUTES)
        .count()
        .groupBy("user_id")
        .agg(
            min_by(struct(*PROFILE_ATTRIBUTES), nulls_last(PROFILE_ATTRIBUTES)).alias(
                "profile"
            ),
            F.sum("count").alias("source_rows"),
            count("*").alias("variants"),
        )
        .select("user_id", "profile.*", "source_rows", "variants")
    )


def split_record_fields(records: DataFrame) -> DataFrame:
    """Parse records with a naive comma split and flag those with misaligned fields."""
    line = col("line")

    def get_field(column: str) -> Column:
        return split_field(line, VIEW_SCHEMA.names.index(column))

    field_count = size(split(line, ","))
    return filter_not_null(
        records.withColumn("line", decode_utf8(col("data"))), "line"
    ).select(
        "sequence_number",
        field_count.alias("pieces"),
        get_field("show_name").alias("show_name"),
        cast_number(get_field("duration_minutes"), "int").alias("duration_minutes"),
        get_field("region").alias("region"),
        cast_number(get_field("completion_percentage"), "double").alias(
            "completion_percentage"
        ),
        (field_count != len(VIEW_SCHEMA)).alias("misaligned"),
    )


def run_viewership_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many views violate each data quality rule."""
    return viewership_quality_report(
        read_view_log(spark, data_dir),
        read_raw_table(spark, data_dir, "demographics"),
        read_raw_table(spark, data_dir, "channel_metadata"),
    )


def run_audit_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report session IDs that were resent or reused."""
    return audit_session_ids(read_view_log(spark, data_dir))


def run_resolve_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile per user, with source row and variant counts."""
    return resolve_user_profiles(read_raw_table(spark, data_dir, "demographics"))


def run_split_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse viewership records with a naive comma split."""
    return split_record_fields(read_raw_table(spark, data_dir, "viewership_records"))
