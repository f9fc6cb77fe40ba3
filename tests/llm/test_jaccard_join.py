"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from airtime.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    run_jaccard_join,
    find_similar_components,
    find_similar_pairs,
)
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)


def shingle_set(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def links(shingle_sets, threshold):
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and min(len(left), len(right)) * 2 >= max(len(left), len(right))
        ):
            intersection_size = len(left & right)
            if Fraction(
                intersection_size, len(left) + len(right) - intersection_size
            ) >= Fraction(threshold):
                yield i, j


def expected_components(rows, shingle_size, threshold):
    shingle_sets = [shingle_set(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for i, j in links(shingle_sets, threshold):
        old_label, new_label = labels[i], labels[j]
        labels = (
            [new_label if label == old_label else label for label in labels]
            if old_label != new_label
            else labels
        )
    for (doc_id, _), shingles, doc_label in zip(rows, shingle_sets, labels):
        member_ids = [
            i
            for (i, _), label in zip(rows, labels)
            if label == doc_label and i is not None
        ]
        yield doc_id, len(shingles), min(member_ids, default=None)


def make_near_duplicates():
    """Generate clusters of lightly and heavily edited copies, edit chains, and texts of increasing length."""
    rng, texts = random.Random(9), []
    for cluster_id, num_copies in enumerate([150, 30, 12, 6, 3, 3, 2, 2]):
        base_words = generate_text(cluster_id, 60 + 15 * cluster_id).split()
        for _ in range(num_copies):
            words = list(base_words)
            for _ in range(rng.randrange(4)):
                replacement = rng.choice(
                    ["", "ka", generate_text(rng.getrandbits(30), 2)]
                )
                words[rng.randrange(len(words))] = replacement
            texts.append(" ".join(words))
            base_words = " ".join(words).split() if cluster_id % 2 else base_words
    texts += [
        " ".join(f"w{n}" for n in range(size))
        for size in (11, 12, 20, 22, 25, 38, 43, 47)
    ]
    # The same rare opening followed by different common endings gives equal prefixes and set sizes.
    endings = [
        " ".join(f"end{n}-{word_idx}" for word_idx in range(30)) for n in range(6)
    ]
    endings.append(f"{endings[0]}x")
    for n, ending in enumerate(endings):
        texts += [
            f"{generate_text(100 + opening_idx, 30)} {ending}"
            for opening_idx in range(3)
        ]
        for copy_idx in range(9):
            opening_tails = (
                " ".join(generate_text(100 + opening_idx, 30).split()[-2:])
                for opening_idx in range(3)
            )
            texts.append(
                f" {ending} ".join(
                    [generate_text(200 + 10 * n + copy_idx, 40), *opening_tails, ""]
                )
            )
    texts += [
        "Two Words",
        "two\t\twords\n",
        "two",
        "É a b",
        "é a b",
        "a a a",
        "a a a a a a a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_match_reference_for_near_duplicates_and_edge_cases(spark):
    rows = [*make_near_duplicates(), *make_edge_case_documents()]
    result = find_similar_components(documents(spark, rows), SimilarityConfig(3, 0.9))
    assert to_multiset(result) == Counter(expected_components(rows, 3, "0.9"))


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = make_near_duplicates()
    set_ids = {shingle_set(text, 2): doc_id for doc_id, text in reversed(rows)}
    ids = list(set_ids.values())
    expected = Counter(
        tuple(sorted((ids[i], ids[j]))) for i, j in links(list(set_ids), "0.85")
    )
    pairs, members = find_similar_pairs(
        documents(spark, rows), SimilarityConfig(2, 0.85)
    )
    assert to_multiset(pairs, "set_id", "other_set_id") == expected
    assert to_multiset(members) == Counter(
        (i, set_ids[shingle_set(text, 2)]) for i, text in rows
    )


def test_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    expected_rows = [
        (2, text),
        (4, generate_text(2, 200)),
        (5, ""),
        (6, None),
        (None, generate_text(3, 9)),
    ]
    rows = [*expected_rows, (2, text), (3, f"{text} more"), (None, text)]
    result = drop_near_duplicates(documents(spark, rows))
    assert to_multiset(result, "doc_id", "text", "key") == Counter(
        (*row, "key") for row in expected_rows
    )


def test_matches_reference_on_medium_dataset(spark, medium_dir):
    expected = Counter(expected_components(read_stored_rows(medium_dir), 3, "0.9"))
    assert to_multiset(run_jaccard_join(spark, medium_dir)) == expected


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_similar_components(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
