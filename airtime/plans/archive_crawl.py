"""Crawler that registers a directory tree of headerless CSV files as a typed, partitioned table.

The table reads the files in place. A crawl stores only per-file type statistics, so each file is
parsed once and widening a type for a later file needs no rewrite. Only the folder names and one row
per column are collected to the driver, to be passed to the catalog.
"""

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    col,
    count,
    hour,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    to_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from airtime.entities.views import parse_viewership
from airtime.functions.csv_text import csv_fields, decode_utf8
from airtime.functions.inference import (
    TYPE_STATS_SCHEMA,
    inferred_type,
    aggregate_type_stats,
)
from airtime.sources import catalog, filesystem
from airtime.sources.csv_files import register_csv_tree, release_csv_name
from airtime.sources.dataset import read_raw_table
from airtime.sources.folder_tree import FolderTree
from airtime.sources.uploads import TEXT_SCHEMA, text_files, strip_line_ending
from airtime.sources.versioned import VersionedTable
from airtime.workspace import cached, scratch_folder

_STATISTICS_SCHEMA = (
    f"file_version bigint, position int, padded boolean, {TYPE_STATS_SCHEMA}"
)
_VIEW_COMMENT = "The typed rows of a crawled folder tree"
_HOURLY_PROFILE_SCHEMA = (
    "arrival_date date, arrival_hour int, column_name string, inferred_type string, "
    "row_count bigint, filled_values bigint"
)


def archive_by_arrival(records: DataFrame, root: str) -> None:
    """Append valid records as raw lines, partitioned by arrival date and hour."""
    lines = (
        parse_viewership(records.select("arrived_at", "data"))
        .filter("is_sound")
        .select(
            col("data").cast("string"),
            to_date("arrived_at").alias("arrival_date"),
            hour("arrived_at").alias("arrival_hour"),
        )
    )
    partition_columns = lines.columns[1:]
    lines.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    ).mode("append").text(root)


def crawl_stream_archive(
    spark: SparkSession, root: str, name: str, stats_path: str
) -> DataFrame:
    """Register the files under ``root``, recursively, as the table ``name``; return its profile.

    Columns are named col0, col1 and so on, and get the first type that fits all their values;
    malformed lines are ignored during inference. Folder levels become partition columns, as
    described in ``FolderTree``. Files are tracked by path, size and modification time in the table
    at ``stats_path``, so a crawl of unchanged files reads none of them and writes nothing.

    If ``name`` refers to other CSV files, it is repointed. Any other table's name is rejected.
    """
    root = filesystem.absolute(spark, root).rstrip("/")
    stats_table = VersionedTable.create(spark, stats_path, _STATISTICS_SCHEMA)
    with cached(_list_files(spark, root)) as files:
        _append_file_statistics(
            files.join(stats_table.read(), "file_version", "left_anti"),
            root,
            stats_table,
        )
        folders = [
            unquote(row.folder) for row in files.select("folder").distinct().collect()
        ]
        columns = (
            stats_table.read()
            .join(files, "file_version", "left_semi")
            .filter("position IS NOT NULL")
            .groupBy("position")
            .agg(inferred_type(), bool_or("padded").alias("padded"))
            .collect()
        )
    # A table needs at least one column, even before any data arrives.
    columns = sorted(columns) or [Row(position=0, inferred_type="string", padded=False)]
    tree = FolderTree.of(
        root, folders, taken=[_to_struct_field(column).name for column in columns]
    )
    _register_archive_table(spark, name, tree, columns)
    return profile_partitions(spark.table(name), tree.levels.names)


def _file_version() -> Column:
    metadata_columns = (
        f"_metadata.file_{attr}" for attr in ("path", "size", "modification_time")
    )
    return xxhash64(*metadata_columns).alias("file_version")


def _file_modified_micros() -> Column:
    return unix_micros(col("_metadata.file_modification_time"))


def _list_files(spark: SparkSession, root: str) -> DataFrame:
    """List each file's version, modification time and URL-encoded folder relative to ``root``.

    File contents are not read.
    """
    depth = len(re.split("/+", root))
    parts = split("_metadata.file_path", "/+")
    folder = array_join(F.slice(parts, depth + 1, size(parts) - depth - 1), "/")
    listing = spark.read.load(root, "binaryFile", recursiveFileLookup="true")
    return listing.select(
        _file_version(),
        _file_modified_micros().alias("written"),
        folder.alias("folder"),
    )


def _append_file_statistics(
    new_files: DataFrame, root: str, stats_table: VersionedTable
) -> None:
    min_mtime = new_files.agg(F.min("written")).first()[0]
    if min_mtime is None:
        return
    # Filters on file metadata are pushed down to the listing, so older files are not opened.
    recent_lines = (
        text_files(root)
        .read(stats_table.spark, TEXT_SCHEMA)
        .filter(_file_modified_micros() >= min_mtime)
    )
    lines = recent_lines.select(
        _file_version(), strip_line_ending(col("value")).alias("line")
    )
    fields = posexplode(csv_fields(decode_utf8(col("line")))).alias("position", "field")
    field = col("field")
    type_stats = (
        lines.filter(col("line") != "")
        .select("file_version", fields)
        .groupBy("file_version", "position")
        .agg(
            bool_or(field.startswith(" ") | field.endswith(" ")).alias("padded"),
            *aggregate_type_stats(when(field != "", field)),
        )
    )
    # The left join also records files with no values, which would otherwise be reread every crawl.
    stats_table.append(new_files.join(type_stats, "file_version", "left"))


def _to_struct_field(column: Row) -> StructField:
    dtype = (
        "timestamp_ntz" if column.inferred_type == "timestamp" else column.inferred_type
    )
    return StructType.fromDDL(f"col{column.position} {dtype}")[0]


def _register_archive_table(
    spark: SparkSession, name: str, tree: FolderTree, columns: list[Row]
) -> None:
    """Register the folder tree in the catalog as ``name``.

    Spark's CSV reader parses space-padded integers as null. Columns that contain any are declared
    as strings in ``<name>_text``, and ``name`` is a view over that table which casts them.
    """
    schema = StructType([_to_struct_field(column) for column in columns])
    padded_positions = {
        c.position for c in columns if c.padded and c.inferred_type == "bigint"
    }
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).description == _VIEW_COMMENT:
        spark.sql(f"DROP VIEW {name}")
    if not padded_positions:
        register_csv_tree(spark, name, tree, schema)
        return
    release_csv_name(spark, name)
    text_table = re.sub(r"`?$", r"_text\g<0>", name, count=1)
    raw_fields = [
        StructField(f.name, StringType()) if i in padded_positions else f
        for i, f in enumerate(schema)
    ]
    register_csv_tree(spark, text_table, tree, StructType(raw_fields))
    casts = [
        f"TRY_CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    select_list = ", ".join([*casts, *map(catalog.quoted, tree.levels.names)])
    spark.sql(
        f"CREATE VIEW {name} COMMENT '{_VIEW_COMMENT}' AS SELECT {select_list} FROM {text_table}"
    )


def profile_partitions(df: DataFrame, partition_columns: list[str]) -> DataFrame:
    """Return the data type, row count and non-null count for each partition and column."""
    column_profiles = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype.removesuffix("_ntz")).alias("inferred_type"),
            count("*").alias("row_count"),
            count(name).alias("filled_values"),
        )
        for name, dtype in df.dtypes
        if name not in partition_columns
    ]
    partition_stats = df.groupBy(*partition_columns).agg(
        array(*column_profiles).alias("_entries")
    )
    return partition_stats.select(*partition_columns, inline("_entries")).filter(
        "row_count > 0"
    )


def run_crawl_stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and crawl all valid records; return column types and non-null counts per hour."""
    folder = scratch_folder(spark, "archive")
    name = f"{catalog.create_scratch_database(spark, folder)}.archived_lines"
    archive_by_arrival(
        read_raw_table(spark, data_dir, "viewership_records"), f"{folder}/archive"
    )
    profile = crawl_stream_archive(
        spark, f"{folder}/archive", name, f"{folder}/statistics"
    )
    return catalog.conform_to_schema(
        profile, StructType.fromDDL(_HOURLY_PROFILE_SCHEMA)
    )
