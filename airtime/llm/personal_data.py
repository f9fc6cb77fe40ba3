"""Personal data (PII) detection using regex patterns, validators and context-based scoring.

Detection is a single projection with no shuffle. The patterns are possessive and anchored to valid
match starts, so long runs of digits or letters take linear time and cannot overflow the stack.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from airtime.llm.corpus import read_corpus_table, unique_column_name, whole_text
from airtime.llm.spans import find_all, redact_spans, build_span_report

_SUPPORT, _DOUBT = 0.3, -0.25


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _checksum(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    """Sum ``term_fn(digit, index)`` over the digits, where the rightmost digit has index 0."""
    reversed_digits = split(reverse(digits), "").cast("array<int>")
    return aggregate(
        transform(reversed_digits, term_fn), lit(0), lambda acc, x: acc + x
    )


def is_card_number(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _extract_digits(match)
    return length(digits).between(12, 19) & (_checksum(digits, luhn_term) % 10 == 0)


def is_iban(match: Column) -> Column:
    """Check that the match has 15 to 34 letters and digits and passes the ISO 7064 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return length(compact).between(15, 34) & (remainder == 1)


def is_routing_number(match: Column) -> Column:
    """Check that a nine-digit match passes the 3-7-1 checksum for ABA routing numbers."""
    checksum = _checksum(match, lambda digit, index: digit * lit([1, 7, 3])[index % 3])
    return (checksum % 10 == 0) & (checksum > 0)


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255. Leading zeros are allowed."""
    octet_pattern = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def is_phone_number(match: Column) -> Column:
    """Check that the match has 9 to 15 digits."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Check that the area, group and serial numbers are in valid SSN ranges."""
    return ~match.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detects one ``kind`` of personal data.

    A match of ``pattern`` that passes ``validate`` gets the base ``score``. Context words in
    ``support`` raise the score and those in ``doubt`` lower it. Matches scoring at least
    ``least_score`` are reported. ``clue`` is a substring that every match contains.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "example sample dummy order invoice serial isbn"
    validate: Callable[[Column], Column] = isnotnull
    least_score: float = 0.0
    clue: str = ""

    def spans(self, text: Column, priority: int) -> Column:
        """Return the validated spans as structs that sort by start, then by ``priority``."""

        def score_span(span: Column) -> Column:
            def context_delta(keywords: str, delta: float) -> Column:
                has_keyword = span["context"].rlike(
                    rf"(?i)\b({'|'.join(keywords.split())})\b"
                )
                return when(has_keyword, delta).otherwise(0.0)

            score = (
                self.score
                + context_delta(self.support, _SUPPORT)
                + context_delta(self.doubt, _DOUBT)
            )
            return struct(
                span["start"].alias("start"),
                lit(priority).alias("place"),
                span["end"].alias("end"),
                lit(self.kind).alias("kind"),
                F.round(greatest(least(score, lit(1.0)), lit(0.0)), 2).alias("score"),
            )

        candidates = find_all(text, self.pattern, self.clue)
        validated = F.filter(candidates, lambda span: self.validate(span["match"]))
        return F.filter(
            transform(validated, score_span), lambda s: s["score"] >= self.least_score
        )


# These kinds are always reported; context only adjusts their score.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        support="email mail contact write reply",
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.6,
        support="ip address host server client login",
        doubt="version release build section chapter",
        validate=is_ip_address,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        score=0.7,
        support="card credit debit visa mastercard amex cvv expiry payment",
        validate=is_card_number,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.65,
        support="phone tel telephone mobile cell call fax",
        validate=is_phone_number,
        clue="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        score=0.8,
        support="iban account bank transfer",
        validate=is_iban,
        least_score=0.5,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.5,
        support="ssn social security taxpayer",
        validate=is_social_security_number,
        least_score=0.5,
        clue="-",
    ),
    Recognizer(
        "routing",
        r"(?<![\w-])[0-9]{9}(?![\w-])",
        score=0.3,
        support="routing aba wire",
        validate=is_routing_number,
        least_score=0.5,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])"
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}-)[0-9]{3}-[0-9]{4}(?![\w-])",
        score=0.3,
        support="phone tel telephone mobile cell call fax",
        least_score=0.5,
        clue="-",
    ),
)


def find_personal_data(
    docs: DataFrame, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> DataFrame:
    """Add ``personal_data``: spans with ``start``, ``end`` (code points), ``kind`` and ``score``.

    Spans are sorted by start, then by recognizer order. Spans of the same kind never overlap; those
    of different kinds may. A match that fails validation is dropped, and its substrings are not
    rescanned. A null or empty text has no spans, and each row is processed independently.
    """
    text_col = unique_column_name(docs, "whole_text")
    spans = concat(
        *(
            recognizer.spans(col(text_col), i)
            for i, recognizer in enumerate(recognizers)
        )
    )
    sorted_spans = transform(sort_array(spans), lambda span: span.dropFields("place"))
    return (
        docs.withColumn(text_col, whole_text())
        .withColumn("personal_data", sorted_spans)
        .drop(text_col)
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span scoring at least ``min_score`` with its kind, such as ``<email>``.

    Overlapping spans are merged and take the first span's kind. A null text stays null. The output
    includes the detected spans in ``personal_data``.
    """
    to_redact = F.filter("personal_data", lambda span: span["score"] >= min_score)
    redacted = when(
        size(to_redact) > 0, redact_spans(whole_text(), to_redact)
    ).otherwise(col("text"))
    return find_personal_data(docs, recognizers).withColumn("text", redacted)


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of email and IP addresses and card, phone and account numbers per document."""
    annotated_docs = find_personal_data(read_corpus_table(spark, data_dir))
    return build_span_report(
        annotated_docs, "personal_data", [r.kind for r in BASE_RECOGNIZERS]
    )
