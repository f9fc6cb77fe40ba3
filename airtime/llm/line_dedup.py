"""Boilerplate line removal, using an incremental index of line hashes.

The index is a set of sorted *runs*: Parquet tables bucketed and sorted by line hash. Each batch
finds its new lines with a sort-merge anti join against the runs, assigns their owners, and appends
a new run. The join needs no shuffle or sort of the existing runs. Once a level has enough runs,
they are compacted into one run at the next level, so each batch reads a logarithmic number of runs.
"""

import re
import string
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    length,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    transform,
    translate,
    when,
    zeroifnull,
)

from airtime.llm.corpus import (
    ASCII_SPACE,
    join_results,
    read_corpus_table,
    fingerprint,
    row_key,
    whole_text,
)
from airtime.llm.spans import let
from airtime.operators.skew import get_shuffle_partitions, salted_join
from airtime.session import session_settings
from airtime.sources import filesystem
from airtime.workspace import Scratch, materialize, unique_name

_COMPLETE = "_COMPLETE"
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """The index entries for batches ``first`` to ``last``, stored in ``buckets`` sorted files."""

    first: int
    last: int
    level: int
    buckets: int
    folder: str


def hash_lines(docs: DataFrame, min_length: int = 40) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``position`` and ``hash`` for each normalized line.

    Normalization trims ASCII whitespace and lowercases A-Z. Lines shorter than ``min_length`` after
    trimming are skipped.
    """
    lines = docs.select("doc_id", row_key(), whole_text().alias("text")).select(
        "doc_id", "row_key", posexplode(split("text", "\n")).alias("position", "line")
    )
    stripped = btrim("line", lit(ASCII_SPACE))
    normalized = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(stripped) >= min_length).select(
        col("doc_id").cast("long"),
        "row_key",
        "position",
        fingerprint(normalized).alias("hash"),
    )


class LineIndex:
    """Maps each line ``hash`` to its count of ``documents`` and the ``owner`` that keeps the line.

    The owner is the largest doc_id in the first batch containing the line. A document must not span
    batches. A run is committed once its marker file exists, so a failed batch is safe to retry. Only
    one writer is supported at a time, and compacted runs are left in place for active readers.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int, fan_in: int = 3
    ) -> None:
        if fan_in < 2:
            raise ValueError("A compaction needs at least two runs.")
        self._spark = spark
        self._buckets = buckets
        self._fan_in = fan_in
        self._path = filesystem.absolute(spark, path)

    def runs(self) -> list[SortedRun]:
        """Return the committed runs not superseded by a compaction, oldest first."""
        all_runs = []
        for name in filesystem.list_names(self._spark, self._path):
            match = re.match(r"batches_(\d+)_(\d+)_level_(\d+)_buckets_(\d+)_", name)
            if match:
                all_runs.append(
                    SortedRun(*map(int, match.groups()), f"{self._path}/{name}")
                )
        active_runs: list[SortedRun] = []
        for run in sorted(all_runs, key=lambda run: (run.first, -run.level)):
            is_superseded = active_runs and run.last <= active_runs[-1].last
            if not is_superseded and filesystem.exists(
                self._spark, f"{run.folder}/{_COMPLETE}"
            ):
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of ``hash_lines`` output. Batch ids must increase; replays are ignored."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            line_stats = (
                lines.dropDuplicates(["hash", "doc_id"])
                .groupBy("hash")
                .agg(count("*").alias("documents"), F.max("doc_id").alias("owner"))
            )
            new_owners = line_stats.drop("documents").repartition(self._buckets, "hash")
            for run in runs:
                new_owners = new_owners.join(
                    self._read(run).hint("merge"), "hash", "left_anti"
                )
            self._write(
                [line_stats.drop("owner"), new_owners], batch_id, batch_id, level=0
            )
        self._compact()

    def totals(self) -> DataFrame:
        """Return ``hash``, ``documents`` and ``owner`` aggregated over all indexed batches."""
        return _merge_index_parts([self._read(run) for run in self.runs()])

    def repeats(self, lines: DataFrame, min_documents: int = 5) -> DataFrame:
        """Return the ``positions`` to remove per ``row_key``. ``lines`` must already be indexed."""
        frequent_lines = self.totals().filter(col("documents") >= min_documents)
        return (
            salted_join(lines, frequent_lines, "hash")
            .filter(~col("doc_id").eqNullSafe(col("owner")))
            .groupBy("row_key")
            .agg(collect_set("position").alias("positions"))
        )

    def _compact(self) -> None:
        latest_runs = self.runs()[-self._fan_in :]
        while (
            len(latest_runs) == self._fan_in
            and latest_runs[0].level == latest_runs[-1].level
        ):
            parts = [self._read(run) for run in latest_runs]
            self._write(
                parts,
                latest_runs[0].first,
                latest_runs[-1].last,
                latest_runs[0].level + 1,
            )
            latest_runs = self.runs()[-self._fan_in :]

    # Spark keeps bucketing metadata only in the catalog, so a run is registered there while it is
    # written or opened. The table is external, so dropping it does not delete its files.
    def _write(self, parts: list[DataFrame], first: int, last: int, level: int) -> None:
        table_name = unique_name(
            f"batches_{first}_{last}_level_{level}_buckets_{self._buckets}"
        )
        folder = f"{self._path}/{table_name}"
        writer = (
            _merge_index_parts(parts)
            .repartition(self._buckets, "hash")
            .write.format("parquet")
        )
        with session_settings(self._spark, _SORTED_BUCKET_SCAN_CONF):
            writer.bucketBy(self._buckets, "hash").sortBy("hash").saveAsTable(
                table_name, path=folder
            )
        self._spark.sql(f"DROP TABLE {table_name}")
        filesystem.create_text_atomically(self._spark, f"{folder}/{_COMPLETE}", "")

    def _read(self, run: SortedRun) -> DataFrame:
        table_name = unique_name("line_run")
        self._spark.sql(
            f"CREATE TABLE {table_name} (hash BINARY, documents BIGINT, owner BIGINT) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{folder}}",
            folder=run.folder,
        )
        df = self._spark.table(table_name)
        self._spark.sql(f"DROP TABLE {table_name}")
        return df


def _merge_index_parts(parts: list[DataFrame]) -> DataFrame:
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
    )
    return combined.groupBy("hash").agg(
        F.sum("documents").alias("documents"), F.max("owner").alias("owner")
    )


def remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the materialized ``duplicates`` from ``text``; add ``n_lines`` and ``n_dropped``."""
    lines = split(whole_text(), "\n")

    def build_columns(duplicate: Column) -> dict[str, Column]:
        def rebuild_text(all_lines: Column) -> Column:
            kept_positions = array_except(
                sequence(lit(0), size(all_lines) - 1), duplicate["positions"]
            )
            return array_join(
                transform(kept_positions, lambda pos: all_lines[pos]), "\n"
            )

        return {
            "text": when(duplicate.isNull(), col("text")).otherwise(
                let(lines, rebuild_text)
            ),
            "n_lines": size(lines).cast("long"),
            "n_dropped": zeroifnull(array_size(duplicate["positions"])).cast("long"),
        }

    return join_results(docs, duplicates, build_columns)


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5, batches: int = 4
) -> DataFrame:
    """Deduplicate long lines found in at least ``min_documents``; the largest doc_id keeps each.

    Returns every row with its new ``text``, ``n_lines`` (before removal) and ``n_dropped``. The
    corpus is indexed in ``batches`` by descending doc_id. Lines are removed only after all batches
    are counted, so the batch count does not affect the result. Rows with the same doc_id count as
    one document, and null is the smallest id. A null or empty text counts as one empty line and is
    left unchanged. A text with every line removed becomes empty.
    """
    spark = docs.sparkSession
    with Scratch(spark, "line_dedup") as scratch:
        lines = scratch.store(hash_lines(docs, min_length))
        index = LineIndex(spark, scratch.folder("index"), get_shuffle_partitions(docs))
        for batch_id, predicate in enumerate(_descending_id_ranges(lines, batches)):
            index.add(lines.filter(predicate), batch_id)
        return remove_lines(docs, materialize(index.repeats(lines, min_documents)))


def _descending_id_ranges(lines: DataFrame, num_ranges: int) -> list[Column]:
    """Return predicates for descending doc_id ranges of similar size, with null ids in the last."""
    doc_id = col("doc_id")
    quantiles = [i / num_ranges for i in range(num_ranges)]
    bounds = lines.agg(percentile_approx(doc_id, quantiles, 100)).first()[0] or []
    predicates, remaining = [], lit(True)
    for bound in sorted(set(bounds[1:]), reverse=True):
        predicates.append(remaining & (doc_id >= bound))
        remaining = (doc_id < bound) | doc_id.isNull()
    return [*predicates, remaining]


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text."""
    return drop_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2(whole_text(), 256).alias("kept_sha256")
    )


LINE_DEDUP_SQL = r"""
WITH numbered AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS MATERIALIZED (
    SELECT row_id, doc_id, line, position,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT row_id, doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM numbered)
), common AS (
    SELECT key, max(doc_id) AS owner, true AS is_common
    FROM (SELECT DISTINCT key, doc_id FROM lines WHERE length(key) >= 40)
    GROUP BY key HAVING count(*) >= 5
), judged AS (
    SELECT *, is_common IS NOT NULL AND doc_id IS DISTINCT FROM owner AS dropped
    FROM lines LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY row_id, doc_id
"""
