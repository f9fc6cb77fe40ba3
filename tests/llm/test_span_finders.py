"""Test secret and PII detection against reference implementations using Python's ``re``.

All keys, passwords, addresses and numbers in this module are synthetic.
"""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import struct, transform

from airtime.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    run_personal_data,
)
from airtime.llm.secret_scan import BASE_RULES, BlobLedger, Rule, run_secret_scan
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_documents,
    read_stored_rows,
)


def extract_digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def is_card(match):
    luhn_digits = [
        sum(divmod(n * (1 + i % 2), 10))
        for i, n in enumerate(reversed(extract_digits(match)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_spans(text, patterns):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def expected_report(rows, patterns):
    report = Counter()
    for doc_id, text in rows:
        spans = expected_spans(text, patterns)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in patterns)
        report[doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()] += 1
    return report


def make_random_documents(fragments, count=400):
    rng = random.Random(1)
    return [
        (i, "".join(rng.choices(fragments, k=rng.randrange(30)))) for i in range(count)
    ]


def test_secret_scan_matches_regex_reference(spark, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key=",
        "ſecret:",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "abc",
        "😀",
        "\n",
    ]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab"]
    rows = [
        *make_random_documents(fragments),
        *make_edge_case_documents(),
        (-1, "é token=abcdef " * 5_000),
    ]
    scanned_df = BlobLedger(spark, str(tmp_path)).scan(
        documents(spark, rows), BASE_RULES
    )
    expected = Counter(
        (doc_id, expected_spans(text, SECRET_PATTERNS)) for doc_id, text in rows
    )
    assert to_multiset(scanned_df, "doc_id", "findings") == expected


def test_ledger_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    ledger = BlobLedger(spark, str(tmp_path))
    key = "AKIA" + "Q" * 16
    history = [("a.env", 1, key), ("b.env", 1, key), ("a.env", 2, "pin 1234")]

    def scan(versions, rules):
        versions_df = spark.createDataFrame(
            versions, "file string, commit int, text string"
        )
        scanned_df = ledger.scan(versions_df, rules, path=["file", "commit"])
        return (
            set(to_multiset(scanned_df, "file", "commit", "findings.kind")),
            ledger.entries().count(),
        )

    expected = {("a.env", 1, ("access",)), ("b.env", 1, ("access",)), ("a.env", 2, ())}
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 2 * 3)
    extended_history = [*history, ("c.env", 3, key), ("a.env", 3, "nothing")]
    assert scan(extended_history, BASE_RULES)[1] == 3 * 3
    findings, entry_count = scan(
        extended_history, [*BASE_RULES, Rule("pin", "[0-9]{4}")]
    )
    assert ("a.env", 2, ("pin",)) in findings and entry_count == 3 * 4
    findings, entry_count = scan(
        extended_history, [*BASE_RULES, Rule("pin", "[0-9]{6}")]
    )
    assert ("a.env", 2, ()) in findings and entry_count == 3 * 5


def test_default_rules_detect_additional_secret_types(spark, tmp_path):
    text = f"-----BEGIN RSA PRIVATE KEY----- ghp_{'Z' * 36} ftp://me:open-sesame@example.com"
    (row,) = (
        BlobLedger(spark, str(tmp_path)).scan(documents(spark, [(1, text)])).collect()
    )
    assert [span.kind for span in row.findings] == [
        "private_key",
        "github",
        "url_login",
    ]


def test_pii_detection_matches_regex_reference(spark):
    fragments = [
        "a",
        "_b",
        "@",
        "x.y",
        ".",
        "1.",
        "255.",
        "256",
        "0007.",
        "+1",
        " ",
        "-",
        "(",
    ]
    fragments += ["😀", "9", "4111", "1111", "4111 1111 1111 1111", "5550", "a@b.c"]
    rows = [*make_random_documents(fragments, 800), *make_edge_case_documents()]
    spans_col = transform(
        "personal_data", lambda span: struct(span.kind, span.start, span.end)
    )
    results = (
        find_personal_data(documents(spark, rows)).select("doc_id", spans_col).collect()
    )
    actual = Counter(
        (i, tuple(tuple(s) for s in spans if s[0] in PII_PATTERNS))
        for i, spans in results
    )
    assert actual == Counter(
        (doc_id, expected_spans(text, PII_PATTERNS)) for doc_id, text in rows
    )


def test_long_runs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 100_000,
    ]
    pii_df = find_personal_data(documents(spark, enumerate(texts)))
    end_offsets = dict(pii_df.select("doc_id", "personal_data.end").collect())
    assert end_offsets == {0: [], 1: [], 2: [], 3: [200_003]}


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.8)],
        "GB83 WEST 1234 5698 7654 32": [],
        "4111111111111111": [("card", 0.7)],
        "my credit card: 4111111111111111": [("card", 1.0)],
        "4111111111111111 is the order": [("card", 0.45)],
        "version 1.2.3.4": [("ip", 0.35)],
        "routing 123456780": [("routing", 0.6)],
        "routing 123456781": [],
        "123456780": [],
        "call 212-555-0100": [("local_phone", 0.6)],
        "SSN 123-45-6789 or 666-45-6789": [("ssn", 0.8)],
    }
    results = find_personal_data(documents(spark, enumerate(cases))).collect()
    assert {
        row.text: [(s.kind, s.score) for s in row.personal_data] for row in results
    } == cases


def test_redaction_masks_high_confidence_spans_and_merges_overlaps(spark):
    cases = {
        "😀 a@b.cd, +4111 1111 1117.": "😀 <email>, <phone>.",
        "1.2.3.4@example.com or 10.0.0.1": "<email> or <ip>",
        "10.0.0.1": "<ip>",
        "version 1.2.3.4": "version 1.2.3.4",
        "": "",
        None: None,
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)))
    assert to_multiset(redacted_df, "doc_id", "text") == Counter(
        enumerate(cases.values())
    )


def test_reports_match_reference_on_stored_documents(spark, medium_dir):
    rows = read_stored_rows(medium_dir)
    for query, patterns in (
        (run_secret_scan, SECRET_PATTERNS),
        (run_personal_data, PII_PATTERNS),
    ):
        assert to_multiset(query(spark, medium_dir).drop("spans")) == expected_report(
            rows, patterns
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert BlobLedger(spark, str(tmp_path)).scan(documents(spark, [])).collect() == []
    assert find_personal_data(documents(spark, [])).collect() == []
