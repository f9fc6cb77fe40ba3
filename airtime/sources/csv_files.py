"""CSV I/O for exports, deliveries and the archive, using Spark's built-in reader and writer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtime.sources import catalog, filesystem
from airtime.sources.endpoints import Endpoint
from airtime.sources.folder_tree import FolderTree
from airtime.workspace import unique_name

# Escape quotes by doubling, disable trimming and use plain timestamps so that text round-trips.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Files with a header may contain quoted newlines and sub-second timestamps.
_WITH_HEADER = {
    **CSV_DIALECT,
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def csv_endpoint(path: str, **options: str) -> Endpoint:
    """Return an endpoint for CSV files whose headers must match the schema's columns in order.

    An unquoted empty field is null and a quoted one is an empty string. Pass ``multiLine="true"``
    if fields may contain newlines; Spark then reads each file in a single task.
    """
    read_options = {
        "enforceSchema": "false",
        "recursiveFileLookup": "true",
        # Use a unique null sentinel, since Spark's default also reads a quoted "" as null.
        "nullValue": unique_name("null"),
    }
    return Endpoint("csv", {"path": path, **_WITH_HEADER, **read_options, **options})


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. Without a schema, types are inferred in an extra pass."""
    return csv_endpoint(path, inferSchema=str(schema is None)).read(spark, schema)


def write_csv(
    df: DataFrame, path: str, header: bool = False, folder_by: Sequence[str] = ()
) -> None:
    """Append ``df`` to a CSV directory, partitioned by ``folder_by`` and headerless by default."""
    writer = df.write.options(**(_WITH_HEADER if header else CSV_DIALECT))
    writer.partitionBy(*folder_by).csv(path, mode="append")


def register_raw_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
) -> None:
    """Register a CSV directory, including its subdirectories, as an external table.

    Replace any external CSV table of the same name. Raise if another kind of table has the name.
    """
    if schema is None and not header:
        raise ValueError("Files without a header need a schema.")
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"There is no folder {path}.")
    options = {
        **(_WITH_HEADER if header else CSV_DIALECT),
        "recursiveFileLookup": "true",
    }
    schema = schema or read_csv(spark, path).schema
    release_csv_name(spark, name)
    catalog.create_table(spark, name, schema, path, using="csv", options=options)
    spark.catalog.refreshTable(name)


def register_csv_tree(
    spark: SparkSession, name: str, tree: FolderTree, data_schema: StructType
) -> None:
    """Register a directory tree of headerless CSV files as a partitioned external table.

    If the root and schema are unchanged, only add new partitions and drop stale ones. Otherwise,
    replace the table as ``register_raw_table`` does.
    """
    schema = StructType([*data_schema, *tree.levels])
    is_current = (
        spark.catalog.tableExists(name)
        and _is_external_csv_table(spark, name)
        and catalog.is_located_at(spark, name, tree.root)
        and spark.table(name).schema == schema
    )
    if not is_current:
        release_csv_name(spark, name)
        catalog.create_table(
            spark, name, schema, tree.root, tree.levels.names, "csv", CSV_DIALECT
        )
    if tree.partitions:
        catalog.sync_partitions(spark, name, tree.partitions, unmoved=tree.partitions)
    spark.catalog.refreshTable(name)


def release_csv_name(spark: SparkSession, name: str) -> None:
    """Drop an external CSV table if it exists, keeping its files. Raise for other table types."""
    if spark.catalog.tableExists(name):
        if not _is_external_csv_table(spark, name):
            raise ValueError(
                f"{name} is taken by something other than a folder of CSV files."
            )
        spark.sql(f"DROP TABLE {name}")


def _is_external_csv_table(spark: SparkSession, name: str) -> bool:
    metadata = catalog.describe_table(spark, name)
    return (metadata.get("type"), metadata.get("provider", "").lower()) == (
        "EXTERNAL",
        "csv",
    )
