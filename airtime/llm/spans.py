"""Column expressions for regex matches and their offsets.

Spark returns the matched text but not its offsets. Splitting on the same pattern gives the gaps
between matches, and a prefix sum of gap and match lengths gives every offset. The text is not
rescanned for each match, so long texts with many matches stay cheap to process.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    floor,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

_CONTEXT_CHARACTERS = 40
_MATCHES_SCHEMA = "array<struct<start: int, end: int, match: string, context: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of a non-empty array, doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_with_previous(x: Column, i: Column) -> Column:
            return combine(x, zeroifnull(get(acc, i - stride)))

        return transform(acc, combine_with_previous)

    exponents = sequence(lit(0), floor(log2(size(values))))
    strides = transform(exponents, lambda exponent: F.pow(2.0, exponent).cast("int"))
    return aggregate(strides, values, scan_step)


def find_all(text: Column, pattern: str, prefilter: str = "") -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not match empty strings.

    Each result has a zero-based ``start`` and exclusive ``end`` in code points, the ``match``
    itself, and the surrounding ``context``, truncated at neighbouring matches. ``prefilter`` is a
    literal substring that every match must contain; texts without it are skipped.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_CONTEXT_CHARACTERS))
            after = left(gaps[i + 1], lit(_CONTEXT_CHARACTERS))
            return struct(
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("match"),
                concat_ws(" ", before, after).alias("context"),
            )

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return transform(
            let(lengths, lambda bound: _prefix_scan(bound, add)), build_span
        )

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans)

    all_spans = let(regexp_extract_all(text, lit(pattern), 0), build_spans_if_matched)
    return coalesce(
        when(text.contains(prefilter), all_spans), array().cast(_MATCHES_SCHEMA)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``<kind>``. ``spans`` must be non-empty and sorted by start."""

    def build_redacted_text(inputs: Column) -> Column:
        characters = inputs["characters"]
        max_ends = inputs["reached"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            segment = format_string(
                "%s<%s>", slice_text(prev_end, span["start"]), span["kind"]
            )
            return when(span["start"] >= prev_end, segment)

        segments = transform(inputs["spans"], redact_segment)
        return concat_ws(
            "", segments, slice_text(array_max(max_ends), size(characters))
        )

    def build_inputs(bound: Column) -> Column:
        max_ends = let(bound["end"], lambda ends: _prefix_scan(ends, greatest)).alias(
            "reached"
        )
        return struct(
            split(text, "").alias("characters"), bound.alias("spans"), max_ends
        )

    return let(let(spans, build_inputs), build_redacted_text)


def build_span_report(
    df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, their digest, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans_col)).alias("spans"),
    )
