"""Strict casts from strings to typed values. Invalid input returns null and never raises.

Spark's casts alone are too lenient for validation: they accept ``2025-3`` as a date, ``yes`` as
a boolean and ``1d`` or ``NaN`` as a number. Each function therefore validates the format first.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, when

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def cast_number(text: Column, type_name: str) -> Column:
    """Cast to ``int``, ``bigint`` or a finite ``double``. Surrounding spaces are allowed."""
    value = text.try_cast(type_name)
    if type_name in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), value)
    return when((F.abs(value) < float("inf")) & text.rlike(_NUMBER_PATTERN), value)


def cast_boolean(text: Column) -> Column:
    """Cast ``true`` or ``false`` (case-insensitive) to ``boolean``."""
    return when(text.rlike(r"(?i)\Afalse\z"), False).when(
        text.rlike(r"(?i)\Atrue\z"), True
    )


def cast_date(text: Column) -> Column:
    """Cast to ``date``, requiring a valid date in exactly ``yyyy-MM-dd`` format."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def cast_timestamp(text: Column) -> Column:
    """Cast to ``timestamp_ntz``, requiring a valid time in exactly ``yyyy-MM-dd HH:mm:ss`` format."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first of ``formats`` that yields a valid one.

    A format consists of ``yyyy``, ``MM``, ``dd`` and separators, such as ``dd-MM-yyyy``.
    """
    candidates = []
    for date_format in formats:
        regex = date_format.replace(".", r"\.").replace(
            "yyyy", f"(?<year>{_YEAR_PATTERN})"
        )
        regex = regex.replace("MM", "(?<month>[0-9]{2})").replace(
            "dd", "(?<day>[0-9]{2})"
        )
        anchored_regex = rf"\A{regex}\z"
        iso_date = regexp_replace(text, anchored_regex, "${year}-${month}-${day}")
        candidates.append(when(text.rlike(anchored_regex), iso_date.try_cast("date")))
    return coalesce(*candidates)


def cast_to_type(text: Column, type_name: str) -> Column:
    """Strictly cast ``text`` to the Spark type named by ``type_name``."""
    match type_name:
        case "string":
            return text
        case "int" | "bigint" | "double":
            return cast_number(text, type_name)
        case "boolean":
            return cast_boolean(text)
        case "date":
            return cast_date(text)
        case "timestamp" | "timestamp_ntz":
            return cast_timestamp(text)
    raise ValueError(f"Text cannot be read as {type_name}.")


def in_cents(amount: Column | str) -> Column:
    """Cast an amount to a two-place decimal, rounding half away from zero, so sums are exact."""
    return (col(amount) if isinstance(amount, str) else amount).try_cast(
        "decimal(18,2)"
    )
