"""Test block-based exact deduplication against a reference that groups by the full text."""

import random
from collections import Counter, defaultdict

from airtime.llm.corpus import ASCII_SPACE
from airtime.llm.exact_dedup import (
    EXACT_DEDUP_SQL,
    find_exact_duplicates,
    run_exact_dedup,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpora import to_multiset, documents, make_edge_case_documents


def expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = "".join(c for c in text or "" if c not in ASCII_SPACE)
        groups[normalized].append((-len(text or ""), doc_id is None, doc_id))
    for members in map(sorted, groups.values()):
        for rank, (*_, doc_id) in enumerate(members):
            yield doc_id, members[0][-1], len(members), rank == 0


def assert_groups(spark, rows, block_bytes):
    result = find_exact_duplicates(documents(spark, rows), block_bytes)
    assert to_multiset(result.drop("text_sha256")) == Counter(expected_groups(rows))


def test_distinguishes_texts_with_skewed_low_cardinality_blocks(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("aaaaé \n", k=rng.randrange(12))) for _ in range(900)]
    assert_groups(
        spark, list(enumerate([*texts, *["aa aaaa"] * 500, "a a"])), block_bytes=3
    )


def test_handles_edge_case_documents(spark):
    rows = make_edge_case_documents()
    longest_text = max((text or "" for _, text in rows), key=len)
    rows += [
        (1, longest_text.replace(" ", "\t")),
        (2, longest_text + "x"),
        (3, longest_text[:-1]),
    ]
    assert_groups(spark, rows, block_bytes=100_000)


def test_matches_reference_sql_on_medium_dataset(spark, medium_dir):
    assert_matches_sql(run_exact_dedup(spark, medium_dir), EXACT_DEDUP_SQL, medium_dir)


def test_handles_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
