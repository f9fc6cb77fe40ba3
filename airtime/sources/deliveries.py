"""Batch and streaming sources that read raw revenue delivery lines from landing directories."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from airtime.functions.csv_text import field_named
from airtime.schemas import DELIVERY_SCHEMA, REVENUE_SCHEMA
from airtime.sources.csv_files import csv_endpoint, write_csv
from airtime.sources.endpoints import Endpoint
from airtime.sources.uploads import (
    TEXT_SCHEMA,
    attach_headers_and_fields,
    data_lines,
    is_regular,
    with_line_position,
    read_lines,
    text_files,
    with_file_metadata,
)


@dataclass(frozen=True)
class DeliveryFolder:
    """CSV files whose headers include channel_id, channel_name, date and ad_revenue.

    Files are read recursively and ordered by modification time, then by path. A line that does not
    match its header is parsed as nulls, so it is rejected downstream with its raw ``line``.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the delivery lines from all files."""
        return _parse_deliveries_by_header(read_lines(spark, self.path))

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream raw lines as files arrive. Parse each micro-batch with ``lines``."""
        return with_file_metadata(text_files(self.path).read_stream(spark, TEXT_SCHEMA))

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Number a micro-batch's lines and parse them by header, which streaming can't do."""
        return _parse_deliveries_by_header(
            attach_headers_and_fields(with_line_position(batch_df))
        )


def _parse_deliveries_by_header(lines_df: DataFrame) -> DataFrame:
    fields = when(is_regular(), col("fields"))
    return data_lines(lines_df).select(
        # A file overwritten at the same path counts as a new delivery.
        xxhash64("file_id", "landed_at").alias("delivery_id"),
        col("position").alias("line_no"),
        "landed_at",
        "file_path",
        *(
            field_named(fields, col("header"), name).alias(name)
            for name in REVENUE_SCHEMA.names
        ),
        "line",
    )


@dataclass(frozen=True)
class ResentDeliveries:
    """CSV files whose rows include their original delivery_id, line_no and landed_at.

    These columns preserve the original ordering when files are resent late or out of order.
    """

    path: str

    @classmethod
    def write(cls, deliveries_df: DataFrame, path: str) -> "ResentDeliveries":
        """Write logged delivery lines as CSV files with a header, partitioned by delivery."""
        rebalanced_df = deliveries_df.hint("rebalance", "delivery_id").withColumn(
            "file", col("delivery_id")
        )
        write_csv(
            rebalanced_df.select(*DELIVERY_SCHEMA.names, "file"),
            path,
            header=True,
            folder_by=["file"],
        )
        return cls(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the delivery lines from all files."""
        return self._files().read(spark, DELIVERY_SCHEMA)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream delivery lines as files arrive."""
        return self._files().read_stream(spark, DELIVERY_SCHEMA)

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Return the micro-batch unchanged, since it is already parsed."""
        return batch_df

    def _files(self) -> Endpoint:
        return csv_endpoint(self.path, multiLine="true", lineSep="\n")


DeliverySource = DeliveryFolder | ResentDeliveries
