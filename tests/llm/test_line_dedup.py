"""Test line deduplication against a reference implementation, and compaction of index runs."""

import random
from collections import Counter, defaultdict

from airtime.llm.corpus import ASCII_SPACE
from airtime.llm.line_dedup import (
    LINE_DEDUP_SQL,
    LineIndex,
    drop_repeated_lines,
    hash_lines,
    run_line_dedup,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def normalize_line(line):
    return line.strip(ASCII_SPACE).encode().lower().decode()


def expected_texts(rows):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(-1 if doc_id is None else doc_id)
    owner_by_line = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "result"


def test_keeps_repeated_lines_only_in_document_with_highest_id(spark):
    rng = random.Random(3)
    footer = generate_text(0, 12)
    line_pool = [generate_text(seed, 10) for seed in range(1, 60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ] * 2
    line_pool += [
        footer,
        f" \t{footer}\r",
        footer.encode().upper().decode(),
        f" {footer}",
    ]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randrange(9)))) for i in range(70)
    ]
    rows += [
        *make_edge_case_documents(),
        (None, footer),
        (5, f"{footer}\nown"),
        *[(80, "z" * 50)] * 6,
    ]
    result = drop_repeated_lines(documents(spark, rows))
    columns = ("doc_id", "text", "n_lines", "n_dropped", "result")
    assert to_multiset(result, *columns) == Counter(expected_texts(rows))


def test_compacts_runs_and_preserves_owner_from_first_batch(spark, tmp_path):
    def add_batch(batch_id):
        lines = hash_lines(
            documents(spark, [(batch_id, f"{'a' * 40}\n{str(batch_id) * 40}")])
        )
        index = LineIndex(spark, str(tmp_path), buckets=2, fan_in=2)
        index.add(lines, batch_id)
        return index, [(run.first, run.last, run.level) for run in index.runs()]

    assert add_batch(0)[1] == [(0, 0, 0)]
    (tmp_path / "batches_1_1_level_0_buckets_2_unfinished").mkdir()
    assert add_batch(1)[1] == [(0, 1, 1)]
    assert add_batch(2)[1] == add_batch(2)[1] == [(0, 1, 1), (2, 2, 0)]
    index, runs = add_batch(3)
    assert runs == [(0, 3, 2)]
    expected = Counter([(4, 0), (1, 0), (1, 1), (1, 2), (1, 3)])
    assert to_multiset(index.totals(), "documents", "owner") == expected
    assert spark.catalog.listTables(pattern="batches_*|line_run*") == []


def test_matches_reference_sql_on_medium_dataset(spark, medium_dir):
    assert_matches_sql(run_line_dedup(spark, medium_dir), LINE_DEDUP_SQL, medium_dir)


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
