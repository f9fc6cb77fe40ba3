"""Training corpus pipeline: filter, clean, deduplicate, decontaminate and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages but the last preserve the input
schema, so each stage's materialized output feeds the next. Edge cases are handled as documented in
``airtime.llm.corpus`` and the operators; null and empty texts pass every filter and yield no tokens.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from airtime.llm import bpe
from airtime.llm.corpus import read_corpus_table, whole_text
from airtime.llm.decontamination import find_contamination
from airtime.llm.jaccard_join import drop_near_duplicates
from airtime.llm.line_dedup import drop_repeated_lines
from airtime.llm.pieces import get_tokenizer_path
from airtime.llm.toxicity import ToxicityModel, read_training_labels
from airtime.workspace import materialize


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select the ID and text, nesting the full row in ``document`` to avoid column name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a weakly supervised classifier predicts to be toxic."""
    model = ToxicityModel.fit(docs, read_training_labels(spark, sf_dir))
    return (
        model.score(_pack_documents(docs)).filter("predicted = 0").select("document.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove long lines repeated across many documents, and update ``n_chars`` if present."""
    cleaned_df = drop_repeated_lines(_pack_documents(docs))
    updated_doc = col("document").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    output_doc = when(col("n_dropped") > 0, updated_doc).otherwise(col("document"))
    return cleaned_df.select(output_doc.alias("document")).select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(_pack_documents(docs)).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    contamination_df = find_contamination(
        _pack_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("not contaminated").select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and whether decoding restores its text."""
    return bpe.round_trip(docs, get_tokenizer_path(bpe.DEFAULT_RANKS)).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == whole_text().cast("binary")).alias("round_trips"),
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each to Parquet, and return the remaining documents' tokens."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
