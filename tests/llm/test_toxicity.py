"""Test the label model on simulated labeling functions and the classifier on held-out documents.

The abusive texts are synthetic test data.
"""

import random

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airtime.llm.corpus import read_corpus_table
from airtime.llm.label_model import LabelModel
from airtime.llm.toxicity import (
    ToxicityModel,
    is_held_out,
    run_toxicity,
    read_training_labels,
)
from tests.llm.corpora import documents, make_edge_case_documents, generate_text


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_toxicity_corpus(count, toxic_words, first_id=0):
    """Yield ``(doc_id, text)`` rows, adding three toxic words to every fifth document."""
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + count):
        words = generate_text(doc_id, rng.randrange(20, 150)).split()
        words += rng.choices(toxic_words, k=3) if doc_id % 5 == 0 else []
        yield doc_id, " ".join(rng.sample(words, len(words)))


def predict_toxic_ids(spark, model, rows):
    return {
        row.doc_id
        for row in model.score(documents(spark, rows)).collect()
        if row.predicted
    }


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(100_000) < 0.2
    vote_probs = np.where(
        y_true[:, None], [0.8, 0.7, 0.6, 0.8, 0.5], [0.02, 0.03, 0.01, 0.05, 0.2]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes = np.column_stack(
        (votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02))
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert np.allclose(model.accuracies, y_true @ votes / votes.sum(axis=0), atol=0.05)
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    assert np.mean((model.posterior(votes) > 0.5) == y_true) > 0.97
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1]])) < 0.05


def test_classifier_learns_toxicity_in_unknown_language_from_labels(spark):
    toxic_words = [f"grumk{suffix}" for suffix in ("a", "ö", "it", "os", "en")]
    label_rows = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    train_df = documents(
        spark, [*make_toxicity_corpus(400, toxic_words), *make_edge_case_documents()]
    )
    model = ToxicityModel.fit(train_df, labels(spark, label_rows), sample_size=300)
    test_rows = [
        *make_toxicity_corpus(100, ["«GRUMKÉ»", "Grumkul!"], first_id=1_000),
        *make_edge_case_documents(),
    ]
    assert predict_toxic_ids(spark, model, test_rows) == set(range(1_000, 1_100, 5))
    scored = model.score(documents(spark, make_edge_case_documents())).collect()
    assert len(scored) == len(make_edge_case_documents()) and all(
        0 <= row.score < 0.3 for row in scored
    )


def test_classifier_learns_from_weak_supervision_alone(spark):
    toxic_words = ["idiot", "moron", "scum", "worthless"]
    model = ToxicityModel.fit(
        documents(spark, make_toxicity_corpus(600, toxic_words)), labels(spark, [])
    )
    assert predict_toxic_ids(
        spark, model, make_toxicity_corpus(50, toxic_words, first_id=1_000)
    ) == set(range(1_000, 1_050, 5))


def test_held_out_f1_meets_threshold(spark, large_dir):
    assert read_training_labels(spark, large_dir).filter(is_held_out()).isEmpty()
    eval_df = run_toxicity(spark, large_dir).join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    )
    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / (F.sum("predicted") + F.sum("toxic"))
    )
    assert eval_df.filter("held_out").agg(f1).first()[0] >= 0.92


def test_empty_input_returns_no_rows(spark):
    model = ToxicityModel.fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
