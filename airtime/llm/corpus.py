"""Corpus table access and document-handling conventions shared by all operators.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. These rules apply to
all of them; each operator's docstring lists any additional ones.

* Null text is treated as an empty string. Invalid UTF-8 bytes are replaced with U+FFFD.
* Texts are processed in full, so a task's memory use is proportional to its longest text.
* ``doc_id`` may be null or duplicated. Results are joined back on ID *and* text, so no row is
  dropped, duplicated or matched to another row's result.
* Other columns may have any name and contain nulls. When an operator passes them through, output
  columns overwrite input columns of the same name.
* Empty input produces an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)

from airtime.sources.dataset import raw_path

ASCII_SPACE = " \t\n\x0b\x0c\r"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(raw_path(data_dir, table_name))


def whole_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def fingerprint(value: Column) -> Column:
    """Return the first 128 bits of a value's SHA-256, enough to distinguish trillions of values."""
    return unhex(substring(sha2(value, 256), 1, 32))


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null join key that two rows share only if their ID and text both match."""
    id_string = coalesce(col(id_column).cast("string"), lit(""))
    return fingerprint(concat(id_string, lit(":"), whole_text())).alias("row_key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join results and add ``build_columns(result)``, where ``result`` is null if unmatched.

    ``results_df`` must be materialized, with at most one row per ``row_key``. Both join sides then
    come directly from a shuffle, so adaptive query execution can split skewed partitions caused by
    heavily duplicated rows.
    """
    key_col = unique_column_name(docs_df, "key")
    result_col = unique_column_name(docs_df, "result")
    packed_df = results_df.select(
        col("row_key").alias(key_col), struct("*").alias(result_col)
    )
    joined_df = docs_df.withColumn(key_col, row_key()).join(packed_df, key_col, "left")
    return joined_df.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )
