"""End-to-end tests covering each stage of the corpus pipeline. The toxic texts are synthetic."""

import corpus_pipeline
from airtime.workspace import materialize
from tests.llm.corpora import generate_text, write_corpus

FOOTER = "All rights reserved by the makers of this invented page."


def test_each_stage_removes_expected_documents(spark, tmp_path):
    benchmark_item = generate_text(500, 30)
    footers = "\n".join([FOOTER] * 3)
    texts = {i: generate_text(i, 80) for i in range(60)}
    texts |= {i: f"{texts[i]} stupid worthless idiot" for i in range(10)}
    texts |= {i: f"{texts[i]}\n{footers}" for i in range(8, 16)}
    texts |= {
        20: f"{texts[19]} again",
        21: "a short text",
        22: f"a short text\n{footers}",
    }
    texts |= {
        23: f"{texts[23]}\n{FOOTER}",
        30: f"{texts[30]} {benchmark_item}",
        40: None,
        41: "",
    }
    labels = [(i, int(i < 10)) for i in texts]
    docs = write_corpus(spark, tmp_path, texts.items(), labels, [(1, benchmark_item)])

    schema, removed_ids_by_stage = docs.schema, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert docs.schema == schema and all(
            row.score == "score" for row in rows_by_id.values()
        )
        removed_ids_by_stage[name] = (
            texts.keys()
            - rows_by_id.keys()
            - set().union(*removed_ids_by_stage.values())
        )
    assert removed_ids_by_stage == {
        "toxicity": set(range(10)),
        "line_dedup": set(),
        "jaccard_join": {20, 22},
        "decontamination": {30},
    }
    assert [i for i, row in rows_by_id.items() if FOOTER in (row.text or "")] == [23]
    assert all(
        row.n_chars == len(row.text)
        for row in rows_by_id.values()
        if row.text is not None
    )

    tokenized_rows = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert {
        row.doc_id for row in tokenized_rows if row.round_trips
    } == rows_by_id.keys()
    assert {row.doc_id for row in tokenized_rows if row.n_tokens == 0} == {40, 41}


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
