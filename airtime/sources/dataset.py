"""Readers for raw tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from airtime.schemas import RAW_TABLES
from airtime.sources.endpoints import Endpoint


def raw_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{name}.parquet"


def raw_endpoint(data_dir: str, name: str) -> Endpoint:
    """Return a raw table as an ``Endpoint``, for jobs with a configurable source."""
    return Endpoint.parquet(raw_path(data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return raw_endpoint(data_dir, name).read(spark, RAW_TABLES[name])


def read_raw_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table's existing and new files as a stream."""
    return raw_endpoint(data_dir, name).read_stream(spark, RAW_TABLES[name])


def read_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the viewership log, the input to most reports."""
    return read_raw_table(spark, data_dir, "viewership_logs")
