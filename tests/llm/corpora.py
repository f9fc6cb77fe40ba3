"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, length, lit

Document = tuple[int | None, str | None]

_SYLLABLES = "ka lo mi nu re sa ti vo ze qua bri dö é ñi ßu wy".split()
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row_key key result position row hash value score kept count toxic item_id group".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_documents(first_id: int = 9_000) -> list[Document]:
    """Build null, empty, blank, multibyte and very long texts, null and duplicate IDs, and duplicate rows."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "x",
        "😀 日本語　テキスト\x00 İẞ",
        generate_text(-1, 40_000),
    ]
    duplicate_row = (first_id + 10, generate_text(9_001, 60))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (first_id + 11, generate_text(9_002, 50)),
        (first_id + 11, generate_text(9_003, 50)),
        (None, generate_text(9_004, 50)),
        (None, duplicate_row[1]),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns chosen to conflict with the operators."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {name: lit(name) for name in CONFLICTING_COLUMNS}
    extra_columns |= {
        "dotted.name": lit(None).cast("int"),
        "tags": create_map(lit("a"), lit(1)),
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def write_corpus(
    spark: SparkSession,
    data_dir: Path,
    rows: Iterable[Document],
    labels: list,
    benchmark_items: list,
) -> DataFrame:
    """Write the documents, labels and benchmark tables to ``data_dir`` and return the documents."""
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    """Read the first two columns of a Parquet table as a list of tuples."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist()))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, converting arrays to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.select(*columns or "*").collect()))
