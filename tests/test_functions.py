"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airtime.entities.inventory import format_alert, parse_messages
from airtime.entities.views import parse_viewership
from airtime.functions import clock, csv_text
from airtime.functions.typed import in_cents, parse_date, cast_to_type
from tests.tables import VALID_LINE, VALID_VIEW, VIEW_HEADER, make_df, line


def evaluate(spark, expression, inputs, data_type="string"):
    """Return a dict mapping each input to the result of applying ``expression`` to it."""
    df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", expression(col("value"))).collect())


VALID_INPUTS = {
    "int": {"7": 7, " +7 ": 7, "-007": -7, "2147483647": 2**31 - 1},
    "bigint": {"2147483648": 2**31},
    "double": {"1.25E4": 12500.0, " -3 ": -3.0, "1e-2": 0.01},
    "boolean": {"True": True, "fALSE": False},
    "date": {"2024-02-29": date(2024, 2, 29)},
    "timestamp": {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
}
INVALID_INPUTS = {
    "int": ["12.7", "2147483648", "1e3", "\t7", "7\n", "٧", "+"],
    "bigint": [str(2**63)],
    "double": ["NaN", "Infinity", "1e999", "1d", ".5", "5.", "1,000", "0x10"],
    "boolean": ["yes", "1", "t", " true", "falſe"],
    "date": [
        "2025-02-29",
        "2025-3-1",
        "2025-03",
        " 2025-03-01",
        "2025-03-01 x",
        "0000-01-01",
    ],
    "timestamp": [
        "2025-03-01",
        "2025-03-01T10:00:00",
        "2025-03-01 24:00:00",
        "2025-02-30 10:00:00",
    ],
}


@pytest.mark.parametrize("kind", VALID_INPUTS)
def test_cast_to_type_parses_strictly(spark, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys([None, "", *INVALID_INPUTS[kind]])
    assert evaluate(spark, lambda text: cast_to_type(text, kind), expected) == expected


def test_cast_to_type_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        cast_to_type(col("value"), "binary")


def test_parse_date_uses_first_matching_format(spark):
    expected = dict.fromkeys(
        ["31-01-2024", "2024-01-31", "01.31.2024"], date(2024, 1, 31)
    )
    expected |= dict.fromkeys(["31-02-2024", "1-2-2024", "01x31x2024", "31-01-2024\n"])
    formats = ["dd-MM-yyyy", "yyyy-MM-dd", "MM.dd.yyyy"]
    assert evaluate(spark, lambda text: parse_date(text, formats), expected) == expected


def test_in_cents_rounds_decimal_representation_half_away_from_zero(spark):
    expected = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        1e16: None,
        float("inf"): None,
    }
    assert evaluate(spark, in_cents, expected, "double") == expected


def test_csv_fields_returns_null_for_malformed_lines(spark):
    expected = {
        "": [""],
        "a,,\\,": ["a", "", "\\", ""],
        '"a,b","",""""," c "': ["a,b", "", '"', " c "],
        **dict.fromkeys(['a"b', '"a', '"a"b', ' "a"', "a\rb", '"a\nb"', "a\n"]),
    }
    assert evaluate(spark, csv_text.csv_fields, expected) == expected


def test_csv_fields_parses_very_long_quoted_field(spark):
    text = '"' + 'a,""' * 100_000 + '",b'
    assert evaluate(spark, csv_text.csv_fields, [text])[text] == ['a,"' * 100_000, "b"]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\$é\t'), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_parsing_and_encoding_match_stdlib(spark, rows):
    def encode_row(fields, quoting):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        return buffer.getvalue().removesuffix("\n")

    cases = [
        (row, encode_row(row, csv.QUOTE_MINIMAL), encode_row(row, csv.QUOTE_ALL))
        for row in rows
    ]
    result_df = make_df(
        spark, cases, "fields array<string>, minimal string, needless string"
    ).select(
        csv_text.csv_fields(col("minimal")),
        csv_text.encode_csv(csv_text.csv_fields(col("needless"))),
        "needless",
    )
    assert result_df.collect() == cases


def test_split_field_ignores_quotes(spark):
    expected = {'a,"b,c"': '"b', "a,": "", "a": None}
    assert (
        evaluate(spark, lambda text: csv_text.split_field(text, 1), expected)
        == expected
    )


def test_partition_key_defaults_when_session_is_missing(spark):
    expected = {"S1": "S1", " ": " ", "": "default", None: "default"}
    assert evaluate(spark, csv_text.partition_key, expected) == expected


def test_period_start_ignores_dst_and_handles_pre_epoch_timestamps(spark):
    expected = {
        datetime(2025, 3, 9, 2, 59, 59, 999_999): datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23, 0, 0, 1): datetime(1969, 12, 31, 23),
    }
    hours = evaluate(
        spark, lambda ts: clock.period_start(ts, clock.HOUR), expected, "timestamp_ntz"
    )
    assert hours == expected


def test_valid_record_parses_to_typed_view(spark):
    parsed = parse_viewership(
        make_df(spark, [(VALID_LINE.encode(),)], "data binary")
    ).first()
    assert parsed.is_sound and {name: parsed[name] for name in VALID_VIEW} == VALID_VIEW


def test_invalid_record_reports_first_error_and_keeps_parseable_fields(spark):
    expected = {
        b"\xff" + VALID_LINE.encode(): ("bad_encoding", None, None),
        line(show_name='a"b').encode(): ("broken_csv", None, None),
        (line(duration_minutes="x") + ",extra").encode(): (
            "field_count",
            None,
            "North",
        ),
        b"": ("field_count", None, None),
        VIEW_HEADER.encode(): ("header", None, "region"),
        line(is_live="maybe", buffer_count="1.5").encode(): (
            "bad_value",
            "is_live",
            "North",
        ),
    }
    parsed_df = parse_viewership(
        make_df(spark, [(data,) for data in expected], "data binary")
    )
    assert parsed_df.select("flaw", "bad_column", "region").collect() == list(
        expected.values()
    )


def test_parse_messages_requires_single_strict_json_object_with_all_fields(spark):
    valid = '{"store_id": "7", "sku_id": "A", "sku_name": "Oil", "quantity": 2, "x": {"quantity": []}}'
    malformed = [
        "",
        "null",
        f"[{valid}]",
        valid[:-1],
        valid + "]",
        valid + valid,
        valid.replace('"', "'"),
    ]
    incomplete = [
        "{}",
        valid.replace('"A"', "5"),
        valid.replace("2", "2.0"),
        valid.replace("sku", "Sku"),
    ]
    messages_df = make_df(
        spark, [(body,) for body in [valid, *malformed, *incomplete]], "body string"
    )
    errors = [row.flaw for row in parse_messages(messages_df).collect()]
    assert errors == [None] + ["bad_json"] * len(malformed) + ["incomplete"] * len(
        incomplete
    )


def test_alert_text(spark):
    text = (
        spark.range(1)
        .select(format_alert(*map(lit, (7, "100% oil", "A", -3))))
        .first()[0]
    )
    assert text.split("\n") == [
        "Store ID: 7",
        "SKU: 100% oil (A)",
        "Quantity: -3",
        "Action Required: Restock immediately!",
    ]
