"""Load the raw revenue, channel and profile tables into typed lake tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructType

from airtime.entities.profiles import normalize_demographics
from airtime.functions.typed import cast_to_type
from airtime.operators.rows import preview
from airtime.schemas import CHANNEL_SCHEMA, PROFILE_SCHEMA, RAW_TABLES, REVENUE_SCHEMA
from airtime.sources import catalog
from airtime.sources.dataset import raw_path
from airtime.workspace import scratch_folder, unique_name

log = logging.getLogger(__name__)

DEFAULT_DATABASE = "media_lake"
LAKE_TABLES = {
    "ad_revenue": REVENUE_SCHEMA,
    "channel_metadata": CHANNEL_SCHEMA,
    "demographics": PROFILE_SCHEMA,
}


def load_lake_tables(
    spark: SparkSession,
    job_name: str,
    raw_database: str,
    location: str,
    database: str = DEFAULT_DATABASE,
    using: str = "parquet",
) -> None:
    """Append the three tables in ``raw_database`` to typed tables with the same names.

    The database and tables are created under ``location`` if missing. Unparseable values become
    null and only header rows are dropped. The load is not idempotent: a rerun appends duplicates.
    """
    try:
        raw_tables = {
            name: spark.table(catalog.quoted(*raw_database.split("."), name))
            for name in LAKE_TABLES
        }
        for name, df in raw_tables.items():
            log.info("%s: raw %s has columns %s", job_name, name, df.columns)
        raw_tables["demographics"] = normalize_demographics(raw_tables["demographics"])
        log.info(
            "%s: first profiles: %s",
            job_name,
            preview(raw_tables["demographics"]).collect(),
        )

        target_db = catalog.quoted(*database.split("."))
        catalog.create_database(spark, target_db, location)
        for name, schema in LAKE_TABLES.items():
            catalog.create_table(
                spark, f"{target_db}.{name}", schema, f"{location}/{name}", using=using
            )
        for name, schema in LAKE_TABLES.items():
            catalog.append_table(
                _cast_to_schema(raw_tables[name], schema), f"{target_db}.{name}"
            )
            log.info("%s: appended to %s.%s", job_name, database, name)
    except Exception:
        log.exception("%s: the load failed", job_name)
        raise


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    cast_exprs = {
        column.name: cast_to_type(col(column.name), column.dataType.simpleString())
        for column in schema
        if df.schema[column.name].dataType == StringType()
    }
    return df.withColumns(cast_exprs).select(*schema.names)


def run_load_lake_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three lake tables and return their union, labelled by ``table_name``."""
    folder = scratch_folder(spark, "lake")
    raw_database = catalog.create_scratch_database(spark, folder)
    database = unique_name("lake")
    for name, source in zip(
        LAKE_TABLES, ("daily_revenue", "channel_metadata", "demographics")
    ):
        catalog.create_table(
            spark,
            f"{raw_database}.{name}",
            RAW_TABLES[source],
            raw_path(data_dir, source),
        )
    load_lake_tables(
        spark, "load_lake_tables", raw_database, f"{folder}/tables", database
    )

    labelled_tables = (
        spark.table(f"{database}.{name}").select(lit(name).alias("table_name"), "*")
        for name in LAKE_TABLES
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_tables
    )
