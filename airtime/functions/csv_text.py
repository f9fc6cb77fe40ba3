"""Parse and encode the wire format: one UTF-8 line of comma-separated fields.

A field is either unquoted (no comma or double quote) or fully double-quoted with inner quotes
doubled. Any other line is malformed, as is one containing a line break. Backslashes are literal,
whitespace is not trimmed, and an empty field is null. ``from_csv`` parses malformed lines
permissively, shifting values into the wrong columns; these expressions flag them instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_remove,
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    try_validate_utf8,
    when,
)

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_FIELD = r'(?:"((?:[^"\r\n]++|"")*+)"|([^,"\r\n]*+))'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

DEFAULT_PARTITION_KEY = "default"


def decode_utf8(data: Column) -> Column:
    """Decode bytes to a string, returning null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))


def encode_utf8(text: Column) -> Column:
    """Encode a string as UTF-8 bytes."""
    return text.cast("binary")


def csv_fields(line: Column) -> Column:
    """Parse a line into an array of unquoted fields, or null if the line is malformed."""
    can_split_directly = ~(
        line.contains('"') | line.contains("\r") | line.contains("\n")
    )
    # A well-formed line has no line feeds, so a line feed is safe as a temporary delimiter.
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return when(can_split_directly, split(line, ",")).when(
        line.rlike(_LINE), split(unquoted, "\n")
    )


def field_at(fields: Column, position: Column | int) -> Column:
    """Return the field at a zero-based position, or null if it is empty or out of bounds."""
    field = get(fields, position)
    return when(field != "", field)


def field_named(fields: Column, header: Column, name: str) -> Column:
    """Return the field called ``name``, or null if it is empty or not in ``header``."""
    return field_at(fields, (array_position(header, name) - 1).cast("int"))


def is_valid_header(header: Column) -> Column:
    """Return whether a header is non-null and its column names are non-empty and unique."""
    distinct_names = array_distinct(array_remove(header, ""))
    return header.isNotNull() & (size(distinct_names) == size(header))


def matches_header(fields: Column, names: Sequence[str]) -> Column:
    """Return whether the fields are exactly ``names``, in order."""
    return fields == lit(list(names))


def encode_csv(fields: Column) -> Column:
    """Encode a string array as a CSV line with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        needs_quotes = field.contains(",") | field.contains('"')
        return when(needs_quotes, quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def split_field(line: Column, position: int) -> Column:
    """Split on every comma, ignoring quoting, and return the field at a zero-based position."""
    return get(split(line, ","), position)


def partition_key(session_id: Column) -> Column:
    """Return the session ID as the partition key, or the default key if it is null or empty."""
    return when(session_id != "", session_id).otherwise(DEFAULT_PARTITION_KEY)
