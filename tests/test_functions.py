"""Tests for column expressions, using hand-picked values."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from slipway.functions import forms, money, text, times
from slipway.functions.arrays import overwrite_start
from slipway.functions.json_text import parse_strict_json
from slipway.sources.schemas import FORM
from tests.support import make_df, collect_records

FORM_TYPE = FORM.simpleString()


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values,
    data_type="string",
) -> list:
    input_df = make_df(spark, f"place int, given {data_type}", enumerate(values))
    result_df = input_df.select(
        "place", function(col("given")).alias("result")
    ).orderBy("place")
    return [row["result"] for row in collect_records(result_df)]


def assert_cases(
    spark: SparkSession, function: Callable[[Column], Column], cases: dict
) -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases), strict=True))
        == cases
    )


def test_strip_space_trims_only_leading_and_trailing_unicode_whitespace(spark):
    assert_cases(
        spark,
        text.strip_space,
        {"\t\u00a0 5 5\u3000\n": "5 5", "\u2003": "", "\u200b": "\u200b"},
    )


def test_plain_letters_normalizes_name_variants(spark):
    variants = [" ÉLISE  O'Marsh (2)", "E\u0301lise\u00a0O\u2019Marsh", "elise, omarsh"]
    assert_cases(
        spark,
        text.plain_letters,
        dict.fromkeys(variants, "elise omarsh") | {"Анна": "анна", "-": ""},
    )


def test_worksheet_title_keeps_letters_of_any_script(spark):
    cases = {
        "Été_Sail & Race!": "Été Sail Race ",
        "a__b": "a  b",
        "a-_-b": "a   b",
        "Яхта 2": "Яхта 2",
    }
    assert_cases(spark, text.worksheet_title, cases)


def test_folder_names_are_path_safe_and_unique_per_title(spark):
    titles = [None, "", " ", "a b", "a  b", "A B", "../x", "é" * 500, "è" * 500]
    names = apply_column_function(spark, text.folder_name, titles)
    assert len({name.lower() for name in names}) == len(titles)
    assert all(
        name.isascii() and name.replace("-", "").isalnum() and len(name) < 64
        for name in names
    )


@pytest.mark.parametrize(
    ("search", "found"),
    [
        (" AN_A ", ["Anja", "An_a", "An🙂a"]),
        (r"an\_a", ["An_a"]),
        ("é%\\%", ["ÉLISE\n100%"]),
        ("elise", []),
        ("' or 1=1 --", []),
        (".*", []),
        (r"o\'n", ["O'Neil\\"]),
        ("l\\", ["O'Neil\\"]),
        ("🙂", ["An🙂a"]),
        ("", ["Anja", "An_a", "An🙂a", "Ana", "ÉLISE\n100%", "O'Neil\\"]),
    ],
)
def test_search_supports_like_wildcards_and_is_otherwise_literal(spark, search, found):
    names = ["Anja", "An_a", "An🙂a", "Ana", "ÉLISE\n100%", "O'Neil\\", None]
    matches = apply_column_function(
        spark, lambda name: text.matches_search(name, search), names
    )
    assert [name for name, match in zip(names, matches, strict=True) if match] == found


def test_to_number_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid = {"12.50": Decimal("12.50"), "-0.005": Decimal("-0.01"), "7": Decimal(7)}
    invalid = [None, "", "12,50", "NaN", "$5", "1e-999999999", "10000000000.00", "١٢"]
    assert_cases(
        spark,
        lambda value: money.to_number(value, money.PRICE_TYPE),
        valid | dict.fromkeys(invalid),
    )


def test_dollar_text_trims_trailing_zeros_and_avoids_scientific_notation(spark):
    cases = {
        "180": "$180.0",
        "195.50": "$195.5",
        "99.99": "$99.99",
        "0.00": "$0.0",
        "": None,
    }
    assert_cases(
        spark,
        money.dollar_text,
        cases | {"10000000": "$10000000.0", "0.0000001": "$0.0000001"},
    )


def test_timestamps_parse_as_local_time_or_utc(spark):
    timestamps = [
        "2023-12-31T23:30:00-0500",
        "2023-03-12T02:30:00.25Z",
        "2023-03-12T02:30+01",
        "2023-03-12",
    ]
    assert apply_column_function(spark, times.written_time, timestamps) == [
        datetime(2023, 12, 31, 23, 30),
        datetime(2023, 3, 12, 2, 30, 0, 250_000),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12),
    ]
    assert apply_column_function(spark, times.utc_time, timestamps) == [
        datetime(2024, 1, 1, 4, 30),
        datetime(2023, 3, 12, 2, 30, 0, 250_000),
        datetime(2023, 3, 12, 1, 30),
        datetime(2023, 3, 12),
    ]


def test_utc_time_accepts_iso_basic_format_and_decimal_comma(spark):
    timestamps = [
        "20240401T101500Z",
        "20240401T1215+02",
        "2024-04-01T10:15:00,5Z",
        "20240401T101500,5",
        "20240401",
    ]
    assert apply_column_function(
        spark, times.utc_time, [*timestamps, "2024-04-01T10Z"]
    ) == [
        *[datetime(2024, 4, 1, 10, 15)] * 2,
        *[datetime(2024, 4, 1, 10, 15, 0, 500_000)] * 2,
        datetime(2024, 4, 1),
        datetime(2024, 4, 1, 10),
    ]


@pytest.mark.parametrize("read", [times.written_time, times.utc_time])
def test_invalid_iso_timestamps_return_null(spark, read):
    invalid = [
        "",
        "2023",
        "now",
        "2023-02-30T10:00:00Z",
        "2023-01-01T25:00:00",
        "2023-01-01T10:00:00+99:00",
    ]
    assert_cases(spark, read, dict.fromkeys([None, "2023-01-01T10:00:00Z\n", *invalid]))


def test_out_of_range_epoch_seconds_return_null(spark):
    converted = apply_column_function(
        spark, times.from_epoch, [-1, 1_678_588_200, 2**62, -(2**62)], "long"
    )
    assert converted == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2023, 3, 12, 2, 30),
        None,
        None,
    ]


def test_minute_of_day_parses_12_hour_times(spark):
    cases = {"12:00am": 0, "9:30am": 570, "12:00pm": 720, "11:59pm": 1439}
    assert_cases(
        spark,
        times.minute_of_day,
        cases | dict.fromkeys(["13:00pm", "9:30 am", "9:30AM", "9:60am"]),
    )


def test_free_text_date_requires_complete_valid_date(spark):
    valid = dict.fromkeys(
        ["3/7/2015", "03/07/2015", " 2015-03-07 ", "March 7, 2015"], date(2015, 3, 7)
    )
    invalid = [
        "2/30/2015",
        "3/7/15",
        "march 7, 2015",
        "Mar 7, 2015",
        "born 3/7/2015",
        "13/1/2015",
    ]
    assert_cases(
        spark,
        times.free_text_date,
        valid | dict.fromkeys([*invalid, "2/29/1500", "0/0/2015"]),
    )


def test_form_lookups_handle_duplicate_labels_and_null_answers(spark):
    input_forms = [
        [
            {"label": "A", "value": "1"},
            {"label": "B", "value": "2"},
            {"label": "A", "value": "3"},
        ],
        [
            {"label": "A", "value": "1"},
            {"label": "A", "value": None},
            {"label": None, "value": "next"},
        ],
        [None, {"label": "B", "value": "2"}],
        [],
        None,
    ]

    def apply_lookup(function) -> list:
        return apply_column_function(
            spark, lambda form: function(form, "A"), input_forms, FORM_TYPE
        )

    assert apply_lookup(forms.answers) == [["1", "3"], ["1", None], [], [], None]
    assert apply_lookup(forms.first_answer) == ["1", "1", None, None, None]
    assert apply_lookup(forms.last_answer) == ["3", None, None, None, None]
    assert apply_lookup(forms.answer_after_last) == [None, "next", None, None, None]
    assert apply_lookup(forms.has_label) == [True, True, False, False, False]


def test_overwrite_start_preserves_trailing_elements(spark):
    arrays = [["a", "b", "c"], ["a"], None]
    result = apply_column_function(
        spark,
        lambda array: overwrite_start(array, lit(["x", None])),
        arrays,
        "array<string>",
    )
    assert result == [["x", None, "c"], ["x", None], ["x", None]]


def test_parse_strict_json_requires_exactly_one_valid_value(spark):
    # The malformed inputs are crafted to break out of the brackets the parser wraps them in.
    valid = [
        "[]",
        " null ",
        "1",
        '"text"',
        '{"a": 1}',
        '[{"label": "a", "label": "b"}]',
    ]
    invalid = [
        None,
        "",
        "[",
        "[] []",
        "[],[]",
        "[]] x",
        "[]} x",
        '[],"a":1',
        "['a']",
        "[1,]",
        "NaN",
        "01",
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, '["\n"]', r'["\q"]'], False
    )
    assert_cases(
        spark, lambda body: parse_strict_json(spark, body, FORM).isNotNull(), expected
    )


def test_schema_mismatch_nulls_only_the_affected_element(spark):
    json_strings = ['[7, {"label": "a", "value": 1}]', '{"label": "a"}']
    parsed = apply_column_function(
        spark, lambda body: parse_strict_json(spark, body, FORM)["value"], json_strings
    )
    assert parsed == [[None, {"label": "a", "value": "1"}], None]
