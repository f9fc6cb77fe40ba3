"""Infer the schemas of the raw CSV folders and register them in the catalog.

Spark's CSV source matches columns by position, so it cannot read a folder whose headers differ.
Each file is therefore parsed once and written to Parquet with one column per header name, along
with per-file statistics. Values are stored as strings because a later file may widen a column's
type; each folder is exposed as a view that casts them to the inferred types.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    md5,
    posexplode,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from airtime.functions.inference import (
    TYPE_STATS_SCHEMA,
    inferred_type,
    aggregate_type_stats,
)
from airtime.operators.skew import lookup_join
from airtime.sources import catalog, filesystem
from airtime.sources.uploads import (
    data_lines,
    is_regular,
    read_landing_lines,
    with_fields,
)
from airtime.sources.versioned import VersionedTable
from airtime.workspace import cached, materialize, scratch_folder, unique_name

_VERSION, _CRAWL = "_file_version", "crawl_id"
_STATISTICS_SCHEMA = f"folder string, {_VERSION} bigint, {_CRAWL} string, column_name string, {TYPE_STATS_SCHEMA}"


def _file_statistics(lines: DataFrame) -> DataFrame:
    """Compute the non-empty value count and compatible types for each file and column."""
    cells = lines.select(
        "*", posexplode("header").alias("index", "column_name")
    ).withColumn("value", when(~col("is_header"), get("fields", "index")))
    return cells.groupBy("folder", _VERSION, "column_name").agg(
        *aggregate_type_stats(col("value"))
    )


def _stored_name(column_name: str) -> str:
    return catalog.to_catalog_name(column_name, reserved=(_VERSION, _CRAWL, "part"))


def crawl_raw_catalog(lines: DataFrame, database: str, location: str) -> DataFrame:
    """Register one raw table per folder in ``database`` and return the discovered columns.

    Each column gets the first type compatible with all its values in well-formed lines. Files are
    tracked by a checksum of their lines: later crawls write only new and modified files, and filter
    out rows from superseded or deleted ones.
    """
    spark = lines.sparkSession
    root = f"{filesystem.absolute(spark, location)}/crawled"
    checksum = F.sum(xxhash64("is_header", "line").cast("decimal(20,0)"))
    files = materialize(
        lines.filter("has_good_header")
        .groupBy("folder", "file_id", "header")
        .agg(xxhash64("folder", "file_id", checksum).alias(_VERSION))
        .drop("folder")
    )
    stats_table = VersionedTable.create(spark, f"{root}/statistics", _STATISTICS_SCHEMA)
    crawled_versions = stats_table.read().select(_VERSION)
    _store(
        lines, files.join(crawled_versions, _VERSION, "left_anti"), stats_table, root
    )

    row_filter = "true"
    stale_versions = crawled_versions.join(files, _VERSION, "left_anti").distinct()
    if not stale_versions.isEmpty():
        tombstone_path = f"{root}/{unique_name('hidden')}"
        stale_versions.write.parquet(tombstone_path)
        row_filter = f"{_VERSION} NOT IN (SELECT {_VERSION} FROM parquet.{catalog.quoted(tombstone_path)})"
    columns = (
        stats_table.read()
        .join(stale_versions, _VERSION, "left_anti")
        .groupBy("folder", "column_name", md5("folder").alias("part"))
        .agg(
            inferred_type(),
            count("*").alias("files"),
            F.sum("filled_values").alias("filled_values"),
            collect_set(_CRAWL).alias("crawls"),
        )
    )
    columns_by_folder = defaultdict(list)
    for column in sorted(columns.collect()):
        columns_by_folder[column.folder].append(column)
    catalog.create_database(spark, database, location)
    for folder_columns in columns_by_folder.values():
        _register_folder_table(spark, database, root, folder_columns, row_filter)
    return columns.drop("part", "crawls")


def _store(
    lines: DataFrame, new_files: DataFrame, stats_table: VersionedTable, root: str
) -> None:
    """Write rows and statistics. Rows become visible only after their statistics are committed."""
    column_names = [
        row[0] for row in new_files.select(explode("header")).distinct().collect()
    ]
    if not column_names:
        return
    # Resolve each column's header index once per file rather than once per line.
    header_indices = transform(
        lit(column_names), lambda name: array_position("header", name) - 1
    )
    indexed_files = new_files.select(
        "file_id", _VERSION, header_indices.cast("array<int>").alias("places")
    )
    fields = transform("fields", lambda field: when(field != "", field)).alias("fields")
    valid_lines = (
        with_fields(lookup_join(lines, indexed_files, "file_id", "inner"))
        .filter(is_regular())
        .select("folder", _VERSION, "is_header", "header", "places", fields)
    )
    crawl_id = unique_name("crawl")
    column_exprs = (
        f"get(fields, places[{i}]) AS `{_stored_name(name)}`"
        for i, name in enumerate(column_names)
    )
    with cached(valid_lines):
        # Folder names may contain any character, so partition by a path-safe hash.
        rows = data_lines(valid_lines).selectExpr(
            "md5(folder) AS part", _VERSION, *column_exprs
        )
        rows.write.parquet(f"{root}/rows/{crawl_id}", partitionBy="part")
        stats_table.append(
            _file_statistics(valid_lines).withColumn(_CRAWL, lit(crawl_id))
        )


def _register_folder_table(
    spark: SparkSession, database: str, root: str, columns: list[Row], row_filter: str
) -> None:
    """Register a folder's raw string table and a typed view filtered by ``row_filter``."""
    folder = columns[0].folder
    folder_hash = columns[0].part
    view, text_table = (
        f"{database}.{catalog.quoted(catalog.to_catalog_name(name))}"
        for name in (folder, f"{folder} text")
    )
    schema = StructType(
        [StructField(_stored_name(c.column_name), StringType()) for c in columns]
    )
    schema = schema.add(_VERSION, "long").add(_CRAWL, "string")
    if spark.catalog.tableExists(text_table):
        catalog.evolve_schema(spark, text_table, schema)
    else:
        catalog.create_table(
            spark, text_table, schema, f"{root}/tables/{folder_hash}", _CRAWL
        )
    crawl_ids = {crawl_id for column in columns for crawl_id in column.crawls}
    partitions = {
        f"{_CRAWL}={crawl_id}": f"{root}/rows/{crawl_id}/part={folder_hash}"
        for crawl_id in crawl_ids
    }
    catalog.sync_partitions(spark, text_table, partitions, unmoved=partitions)

    def build_cast_expr(column: Row) -> str:
        stored_name = catalog.quoted(_stored_name(column.column_name))
        data_type = (
            "timestamp_ntz"
            if column.inferred_type == "timestamp"
            else column.inferred_type
        )
        return f"TRY_CAST({stored_name} AS {data_type}) AS {stored_name}"

    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS "
        f"SELECT {', '.join(map(build_cast_expr, columns))} FROM {text_table} WHERE {row_filter}"
    )


def run_crawl_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all upload folders and return their columns and inferred types."""
    lines = read_landing_lines(spark, data_dir, parsed=False)
    return crawl_raw_catalog(lines, unique_name("raw"), scratch_folder(spark, "raw"))
