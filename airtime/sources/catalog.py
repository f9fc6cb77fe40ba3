"""Helpers for managing databases, tables and views in the Spark catalog."""

import hashlib
import json
import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from airtime.sources import filesystem
from airtime.workspace import unique_name

# Spark's placeholder for null values in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quoted(*parts: str) -> str:
    """Build a backtick-quoted multipart identifier, allowing special characters such as hyphens."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def to_sql_literal(text: str) -> str:
    """Escape ``text`` as a SQL string literal, for statements that cannot be parameterized."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def to_catalog_name(text: str, reserved: tuple[str, ...] = ()) -> str:
    """Sanitize text from a file for use as a table or column name.

    The catalog is case-insensitive and restricts characters, so names that are altered, empty or
    reserved get a hash suffix. This avoids collisions such as ``Date`` and ``date``.
    """
    sanitized = re.sub(r"[^a-z0-9_]", "_", text.lower())
    if sanitized == text and text and text not in reserved:
        return text
    return f"{sanitized}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"


def _column_list(fields: list[StructField]) -> str:
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    return f"LOCATION {to_sql_literal(filesystem.absolute(spark, path))}"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} {_location_clause(spark, location)}"
    )


def create_scratch_database(spark: SparkSession, base_dir: str) -> str:
    """Create a uniquely named scratch database under ``base_dir`` and return its name."""
    name = unique_name("airtime")
    create_database(spark, name, f"{base_dir}/{name}")
    return name


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str | None = None,
    partition_by: str | Sequence[str] | None = None,
    using: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> None:
    """Create a table if it does not exist: external if ``location`` is set, otherwise managed."""
    clauses = [
        f"CREATE TABLE IF NOT EXISTS {name} ({_column_list(schema.fields)}) USING {using}"
    ]
    if options:
        pairs = ", ".join(
            f"{key} {to_sql_literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({pairs})")
    if partition_by:
        partition_cols = (
            [partition_by] if isinstance(partition_by, str) else partition_by
        )
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_cols))})")
    if location:
        if not filesystem.exists(spark, location):
            filesystem.make_folder(spark, location)
        clauses.append(_location_clause(spark, location))
    spark.sql(" ".join(clauses))


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata, including ``type``, ``provider`` and ``location``."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def is_located_at(spark: SparkSession, name: str, location: str) -> bool:
    """Return whether the table ``name`` points to ``location``."""
    table_location = describe_table(spark, name).get("location")
    candidates = (table_location, unquote(table_location)) if table_location else ()
    expected = filesystem.absolute(spark, location)
    return any(
        filesystem.absolute(spark, candidate) == expected for candidate in candidates
    )


def sync_partitions(
    spark: SparkSession,
    name: str,
    locations: Mapping[str, str],
    unmoved: Collection[str] = (),
) -> None:
    """Add, relocate and drop an external table's partitions to match ``locations``.

    Partition specs have the form ``a=1/b=2``, with URL-encoded values. Existing partitions listed
    in ``unmoved`` are assumed to have the correct location already.
    """
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not external; dropping a partition would delete its files."
        )
    desired = {
        _partition_clause(partition): path for partition, path in locations.items()
    }
    existing = {
        _partition_clause(row[0])
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    to_add = [
        f"{spec} {_location_clause(spark, desired[spec])}"
        for spec in desired.keys() - existing
    ]
    if to_add:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(to_add)}")
    for spec in (existing & desired.keys()).difference(map(_partition_clause, unmoved)):
        spark.sql(
            f"ALTER TABLE {name} {spec} SET {_location_clause(spark, desired[spec])}"
        )
    for spec in existing - desired.keys():
        spark.sql(f"ALTER TABLE {name} DROP {spec}")


def _partition_clause(partition: str) -> str:
    def format_segment(segment: str) -> str:
        column, _, value = map(unquote, segment.partition("="))
        return f"{quoted(column)} = {'NULL' if value == NULL_PARTITION else to_sql_literal(value)}"

    return f"PARTITION ({', '.join(map(format_segment, partition.split('/')))})"


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to a table, matching columns by name and filling missing ones with null."""
    table_schema = df.sparkSession.table(name).schema
    unknown_cols = [column for column in df.columns if column not in table_schema.names]
    if unknown_cols:
        raise ValueError(f"{name} has no columns {unknown_cols}.")
    conform_to_schema(df, table_schema).write.insertInto(name)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing ones with null."""
    existing_cols = set(df.columns)
    columns = [
        (col(quoted(field.name)) if field.name in existing_cols else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema.fields
    ]
    return df.select(*columns)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).drop("id"), schema).limit(0)


def get_added_columns(existing: StructType, incoming: StructType) -> list[StructField]:
    """Return the ``incoming`` fields missing from ``existing``. Raise if a column changes type."""
    types = {field.name: field.dataType for field in existing.fields}
    for field in incoming.fields:
        if types.get(field.name, field.dataType) != field.dataType:
            raise TypeError(
                f"Column {field.name} is stored as {types[field.name].simpleString()} "
                f"and cannot become {field.dataType.simpleString()}."
            )
    return [
        StructField(f.name, f.dataType) for f in incoming.fields if f.name not in types
    ]


def evolve_schema(spark: SparkSession, name: str, incoming: StructType) -> None:
    """Add missing columns to a table without rewriting files. They are null in existing rows."""
    new_fields = get_added_columns(spark.table(name).schema, incoming)
    if new_fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({_column_list(new_fields)})")


def query_views(spark: SparkSession, sql: str, **dataframes: DataFrame) -> DataFrame:
    """Run a SQL query, binding each ``{name}`` placeholder to the DataFrame of that name."""
    return spark.sql(sql, **dataframes)
