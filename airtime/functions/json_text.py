"""Strict parsing of flat JSON objects."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "_end"


def parse_json(body: Column, field_names: Sequence[str]) -> Column:
    """Parse top-level fields into a struct of variants; null unless ``body`` is one JSON object.

    Variants preserve whether a value was a string or a number. Spark stops reading after the
    first JSON value, so the body is wrapped in an array and followed by a sentinel, which is
    the second element only if the object has no trailing content. The sentinel is the body's
    own hash, so the body cannot spoof it.
    """
    sentinel = xxhash64(body).cast("string")
    fields = [StructField(name, VariantType()) for name in field_names]
    schema = ArrayType(StructType([*fields, StructField(_END, StringType())]))
    wrapped = concat(lit("["), body, lit(f',{{"{_END}":"'), sentinel, lit('"}]'))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(get(parsed, 1)[_END] == sentinel, get(parsed, 0))

    # Transform a single-element array to parse once; referencing from_json twice would parse twice.
    return transform(
        array(from_json(wrapped, schema, _STRICT_JSON_OPTIONS)), unwrap_if_valid
    )[0]


def json_text(value: Column, allow_integer: bool) -> Column:
    """Cast a string variant (or an integer one, if allowed) to string. Other types become null."""
    allowed_types = ["STRING", "BIGINT"] if allow_integer else ["STRING"]
    return when(schema_of_variant(value).isin(allowed_types), value.try_cast("string"))
