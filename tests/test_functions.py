"""Unit tests for column expressions. The malformed strings are synthetic test data."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from paysieve.functions import numbers, times
from paysieve.functions.csv_text import cell_text, split_cells
from paysieve.functions.json_text import is_json_object, parse_json_object
from tests.helpers import table, values


@pytest.fixture
def check(spark):
    def assert_results(expression, cases, input_type="string"):
        input_df = table(
            spark,
            list(enumerate(value for value, _ in cases)),
            f"n int, x {input_type}",
        )
        assert values(input_df.withColumn("y", expression), "y", "n") == [
            expected for _, expected in cases
        ]

    return assert_results


def test_parse_time_accepts_only_valid_timestamps_in_supported_formats(check):
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    valid_cases = [
        (text, noon)
        for text in (
            "2024-02-29 12:00:00",
            "2024-02-29T12:00:00",
            "02/29/2024 12:00:00",
        )
    ]
    invalid_inputs = [
        *(
            None,
            "",
            "2024-02-29",
            "2023-02-29 12:00:00",
            "2024-02-29 12:00:60",
            "2024-2-29 12:00:00",
        ),
        *(
            "2024-02-29 12:00:00Z",
            "2024-02-29 12:00:00\n",
            "2024-02-29 12:00:00.1234567",
            "02/29/2024 12:00:00.5",
        ),
    ]
    subsecond_case = ("2024-02-29 12:00:00.25", noon.replace(microsecond=250_000))
    check(
        times.parse_time("x"),
        [*valid_cases, subsecond_case, *((text, None) for text in invalid_inputs)],
    )


def test_timestamps_are_truncated_and_formatted_in_utc(check):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    in_session_dst_gap = datetime(2025, 3, 9, 2, 30, 5, 70, tzinfo=UTC)
    time_parts = F.struct(
        times.format_iso_time("x").alias("iso"),
        times.time_label(times.floor_time("x", 10)).alias("slot"),
        times.utc_date("x").alias("day"),
        times.utc_hour("x").alias("hour"),
    )
    expected = [
        {
            "iso": "1969-12-31T23:59:59.999999",
            "slot": "1969-12-31 23:59:50",
            "day": date(1969, 12, 31),
            "hour": 23,
        },
        {
            "iso": "2025-03-09T02:30:05.000070",
            "slot": "2025-03-09 02:30:00",
            "day": date(2025, 3, 9),
            "hour": 2,
        },
    ]
    check(
        time_parts, list(zip([before_epoch, in_session_dst_gap], expected)), "timestamp"
    )


def test_non_finite_amounts_become_null(check):
    check(
        numbers.finite_or_null("x"),
        [(-1.5, -1.5), (math.nan, None), (-math.inf, None), (None, None)],
        "double",
    )


def test_money_aggregates_are_exact(spark):
    df = table(spark, [(0.1,), (0.2,), (-0.3,), (math.nan,)], "amount double")
    assert df.agg(
        numbers.total(numbers.to_money_exact("amount")),
        numbers.mean(numbers.to_money_cents("amount")),
    ).first() == (0, 0)


def test_is_json_object_requires_entire_string_to_be_one_object(check):
    valid_inputs = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        '{"a": 1, "a": 2}',
        '{"_end": "reached"}',
        '{"seal": [1]}',
    ]
    invalid_inputs = [
        None,
        "",
        "null",
        "3",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{"a": NaN}',
        "{'a': 1}",
        '{"a": 1',
        '{"a": 01}',
        '{"transaction_id":"x","amount":5},null,{}] junk',
        '{},{"seal":""}] junk',
    ]
    check(
        is_json_object("x"),
        [(text, text in valid_inputs) for text in valid_inputs + invalid_inputs],
    )


def test_json_type_mismatch_nulls_only_the_affected_field(check):
    cases = [
        ('{"n": "1", "d": 2, "s": ""}', {"n": None, "d": 2.0, "s": ""}),
        ('{"n": 1.5, "d": "NaN", "s": " \\u00e9"}', {"n": None, "d": None, "s": " é"}),
        ('{"N": 1, "d": {"n": 3}, "n": 3000000000}', {"n": None, "d": None, "s": None}),
    ]
    check(parse_json_object("x", {"n": "int", "d": "double", "s": "string"}), cases)


def test_csv_cells_are_split_and_unquoted(check):
    long_note = 'a "b", ' * 20_000
    cases = [
        ("a,, b ,", ["a", None, " b ", None]),
        ('"a,b","","say ""hi""",""""', ["a,b", None, 'say "hi"', '"']),
        ('1,"' + long_note.replace('"', '""') + '",2', ["1", long_note, "2"]),
    ]
    check(F.transform(split_cells("x"), cell_text), cases)
