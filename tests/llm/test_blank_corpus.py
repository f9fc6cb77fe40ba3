"""Test that every report returns one row per document, even when all texts are null or blank."""

from collections import Counter

import pytest

from airtime.llm.__main__ import REPORTS
from tests.llm.corpora import to_multiset, write_corpus

ROWS = [(1, None), (2, ""), (2, ""), (3, " \n"), (None, None)]


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    write_corpus(
        spark, data_dir, ROWS, [(1, 1), (3, 0), (None, None)], [(None, None), (1, "")]
    )
    return str(data_dir)


@pytest.mark.parametrize("name", REPORTS)
def test_blank_corpus_returns_one_row_per_document(spark, blank_dir, name):
    assert to_multiset(REPORTS[name](spark, blank_dir), "doc_id") == Counter(
        row[:1] for row in ROWS
    )
