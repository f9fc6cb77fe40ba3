"""Test that benchmark items are detected despite case or parameter changes, with no false positives.

The questions are synthetic.
"""

from collections import Counter

from airtime.llm.decontamination import find_contamination, run_decontamination
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of flour at the market and gives {3} {5} of it to {1}. "
    "How much flour does {6} have left after the visit?"
)
ITEM = QUESTION_TEMPLATE.format("Alice", "Bob", "12", "3.5", "kg", "kg", "Alice")
LONG_ITEM = generate_text(77, 120)
SHORT_ITEM = "why do spiders spin webs"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_detects_copies_and_consistently_reparameterised_variants(spark):
    buyer = "Mary Ann"
    variant = QUESTION_TEMPLATE.format(
        buyer, "Émile", "1,200", "twenty five", "pounds", "pounds", buyer
    )
    no_match = (False, 0, None, False)
    cases = {
        ITEM: (True, 1, 1, False),
        ITEM.upper().replace(" ", " \n"): (True, 1, 1, False),
        variant: (True, 1, 1, True),
        QUESTION_TEMPLATE.format("Ann", "Tom", "9", "4", "kg", "kg", "Tom"): no_match,
        QUESTION_TEMPLATE.format("Ann", "Ann", "9", "4", "kg", "kg", "Ann"): no_match,
        QUESTION_TEMPLATE.format(
            "Ann", "Tom", "9", "4", "kg", "hours", "Ann"
        ): no_match,
        " ".join(LONG_ITEM.split()[30:55]): (True, 1, 2, False),
        " ".join(LONG_ITEM.split()[30:40]): no_match,
        f"{SHORT_ITEM.title()}? {LONG_ITEM}": (True, 2, 2, False),
        "so 1, 2, 3, 4, 5, 6, 7, 8, 9": no_match,
    }
    rows = [
        (i, f"{generate_text(i, 30)}.\n{case} {generate_text(-i, 30)}")
        for i, case in enumerate(cases)
    ]
    items = [(1, ITEM), (1, ITEM), (2, LONG_ITEM), (3, SHORT_ITEM), (4, None), (5, "")]
    items += [(None, "ka"), (6, "so 9, 8, 7, 6, 5, 4, 3, 2, 1")]
    edge_case_rows = [
        *make_edge_case_documents(),
        (0, "a clean text with the id of a leaked one"),
    ]
    docs = documents(spark, [*rows, *edge_case_rows, (None, ITEM), (None, ITEM)])

    result = find_contamination(docs, benchmark(spark, items))
    expected = [
        (i, *expected_values) for i, expected_values in enumerate(cases.values())
    ]
    expected += [(i, *no_match) for i, _ in edge_case_rows] + [(None, *cases[ITEM])] * 2
    columns = ("doc_id", "contaminated", "n_items", "item_id", "reparameterised")
    assert to_multiset(result, *columns) == Counter(expected)


def test_detects_verbatim_items_in_medium_dataset(spark, medium_dir):
    items = dict(read_stored_rows(medium_dir, "benchmark"))
    texts = dict(read_stored_rows(medium_dir))
    contaminated_rows = (
        run_decontamination(spark, medium_dir).filter("contaminated").collect()
    )
    exact_match_ids = {
        i for i, text in texts.items() if any(item in text for item in items.values())
    }
    assert exact_match_ids and exact_match_ids <= {
        row.doc_id for row in contaminated_rows
    }
    for row in contaminated_rows:
        words = items[row.item_id].split()
        assert sum(word in texts[row.doc_id] for word in words) >= 0.8 * len(words)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, ITEM)])
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, ITEM), (2, None)]), benchmark(spark, [])
    )
    assert to_multiset(result, "contaminated") == {(False,): 2}
