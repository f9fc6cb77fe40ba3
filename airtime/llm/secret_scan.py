"""Incremental secret scanning that skips content already scanned with the same rule.

Each document version is a *blob*, identified by the SHA-256 of its text. A ledger records each
scanned (blob, rule version) pair and its findings. A later scan over a longer history, or with a
new or edited rule, processes only the pairs missing from the ledger.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    flatten,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from airtime.llm.corpus import read_corpus_table, whole_text
from airtime.llm.spans import find_all, build_span_report
from airtime.operators.skew import salted_join
from airtime.sources import filesystem
from airtime.workspace import materialize, scratch_folder

_LEDGER_SCHEMA = (
    "blob_id string, rule_version string, spans array<struct<start: int, end: int>>"
)


@dataclass(frozen=True)
class Rule:
    """A detection rule for one ``kind`` of secret.

    A match of ``pattern`` is reported only if it also contains a match of the ``confirm`` regex.
    ``clue`` is a literal substring that every match must contain, used to prefilter texts.
    """

    kind: str
    pattern: str
    confirm: str = ""
    clue: str = ""

    @property
    def version(self) -> str:
        """A fingerprint of the rule's fields, so editing a rule invalidates its earlier results."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: Column) -> Column:
        """Return the offsets of confirmed matches. The secrets themselves are never stored."""
        candidates = find_all(text, self.pattern, self.clue)
        confirmed = F.filter(candidates, lambda span: span["match"].rlike(self.confirm))
        return transform(confirmed, lambda span: span.dropFields("match", "context"))


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?[A-Za-z0-9+/_.=-]+""",
        confirm=r"""^[^:=]*+[:=] *+["']?+.{6}""",
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", clue="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----",
        clue="-----BEGIN",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", clue=".eyJ"),
    Rule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}", clue="_"),
    Rule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{20,}", clue="xox"),
    Rule("url_login", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", clue="://"),
)


class BlobLedger:
    """A Parquet dataset with one row per scanned (blob, rule version) pair.

    Each row records both the scan and its findings, so an interrupted scan leaves the ledger
    consistent. Duplicate rows written by concurrent scans are counted once.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark, self._path = spark, path
        filesystem.make_folder(spark, path)

    def entries(self) -> DataFrame:
        """Read the ledger's ``blob_id``, ``rule_version`` and (possibly empty) ``spans``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(self._path)

    def scan(
        self,
        versions: DataFrame,
        rules: Sequence[Rule] = RULES,
        path: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return the ``path`` columns, ``blob_id`` and ``findings`` for each row of ``versions``.

        ``path`` names the columns that locate a version, such as file name and commit; their values
        may be null or duplicated. Each finding has a ``kind`` and ``start`` and ``end`` offsets in
        code points. Findings are sorted by start, then by rule order. Null and empty texts map to
        the same blob, which has no findings.
        """
        blobs = versions.select(
            struct(*path).alias("path"),
            sha2(whole_text(), 256).alias("blob_id"),
            whole_text().alias("text"),
        )
        self._record_unseen(blobs.drop("path").dropDuplicates(["blob_id"]), rules)
        findings = self._findings(rules)
        empty_findings = array().cast(findings.schema["findings"].dataType)
        return salted_join(
            materialize(blobs.drop("text")), findings, "blob_id", "left"
        ).select(
            "path.*", "blob_id", coalesce("findings", empty_findings).alias("findings")
        )

    def _record_unseen(self, blobs: DataFrame, rules: Sequence[Rule]) -> None:
        seen = (
            self.entries()
            .groupBy("blob_id")
            .agg(collect_set("rule_version").alias("seen"))
        )
        rule_versions = lit([rule.version for rule in rules])
        unscanned = blobs.join(seen, "blob_id", "left").withColumn(
            "rule_version",
            explode(array_except(rule_versions, coalesce("seen", array()))),
        )
        text = col("text")
        version = col("rule_version")
        spans = coalesce(
            *(when(version == rule.version, rule.spans(text)) for rule in rules)
        )
        scanned = unscanned.select("blob_id", "rule_version", spans.alias("spans"))
        scanned.write.mode("append").parquet(self._path)

    def _findings(self, rules: Sequence[Rule]) -> DataFrame:
        rule_pos = array_position(
            lit([rule.version for rule in rules]), col("rule_version")
        )
        kinds = lit([rule.kind for rule in rules])

        def to_sort_key(span: Column) -> Column:
            return struct(
                span["start"].alias("start"), col("place"), span["end"].alias("end")
            )

        def to_finding(span: Column) -> Column:
            kind = element_at(kinds, span["place"]).alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        sorted_spans = sort_array(flatten(collect_set("spans")))
        return (
            self.entries()
            .withColumn("place", rule_pos.cast("int"))
            .filter((size("spans") > 0) & (col("place") > 0))
            .select("blob_id", transform("spans", to_sort_key).alias("spans"))
            .groupBy("blob_id")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of passwords, keys and tokens in each document."""
    ledger = BlobLedger(spark, scratch_folder(spark, "secret_ledger"))
    scanned = ledger.scan(read_corpus_table(spark, data_dir))
    return build_span_report(scanned, "findings", [rule.kind for rule in BASE_RULES])
