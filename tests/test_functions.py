"""Edge-case tests for column expressions. The malformed JSON strings are synthetic."""

from __future__ import annotations

import ast
import json
from collections.abc import Callable, Sequence
from datetime import date, time

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.functions import json_values, numbers, product_fields, sections, times
from shelftrace.operators.frames import create_local_dataframe
from tests.support import at


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(
        column_fn: Callable[[Column], Column],
        values: Sequence,
        data_type: str = "string",
    ) -> list:
        df = create_local_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]

    return evaluate_expression


@pytest.fixture
def check(evaluate):
    def assert_cases(
        column_fn: Callable[[Column], Column], cases: dict, data_type: str = "string"
    ) -> None:
        assert dict(zip(cases, evaluate(column_fn, list(cases), data_type))) == cases

    return assert_cases


def test_section_bounds_are_inclusive_at_microsecond_precision(check):
    times_by_label = {
        "20h30-1h": [
            "00:00:00",
            "00:59:59.999999",
            "01:00:00",
            "20:30:00",
            "23:59:59.999999",
        ],
        "10h-13h": ["10:00:00", "13:00:00"],
        "15h30-17h30": ["15:30:00", "17:30:00"],
        None: [
            "01:00:00.000001",
            "02:30:00",
            "09:59:59.999999",
            "13:00:00.000001",
            "20:29:59.999999",
        ],
    }
    cases = {
        at(f"2026-03-08T{time_str}"): label
        for label, time_strs in times_by_label.items()
        for time_str in time_strs
    }
    check(
        lambda ts: sections.section_label(times.epoch_micros(ts)),
        {**cases, None: None},
        "timestamp_ntz",
    )


@pytest.mark.parametrize(
    ("slots", "cases"),
    [
        (
            sections.SECTIONS,
            {
                "2026-03-01T00:59:59.999999": "2026-02-28",
                "2026-03-01T01:00": "2026-03-01",
            },
        ),
        (
            sections.SECTIONS,
            {"1970-01-01T00:00": "1969-12-31", "1969-12-31T12:00": "1969-12-31"},
        ),
        (
            [sections.Section("late", "late", time(22), time(3))],
            {"2026-03-08T02:30": "2026-03-07"},
        ),
        (
            [sections.Section("noon", "noon", time(11), time(13))],
            {"2026-03-08T00:00": "2026-03-08"},
        ),
    ],
)
def test_business_date_rolls_over_at_end_of_overnight_section(check, slots, cases):
    expected = {at(ts): date.fromisoformat(day) for ts, day in cases.items()}
    check(
        lambda ts: sections.business_date(times.epoch_micros(ts), slots),
        expected,
        "timestamp_ntz",
    )


def test_timestamps_are_parsed_strictly(check):
    invalid = [
        "2026-02-30T10:00:00",
        "2026-02-20",
        "2026-02-20T10:00:00Z",
        "2026-02-20T10:00:00\n",
        "now",
        "",
        None,
    ]
    valid = [
        "2026-03-08T02:30:00",
        "2026-02-20 10:00:00.000001",
        "2026-02-20T10:00:00.5",
    ]
    check(
        times.parse_time,
        {**dict.fromkeys(invalid), **{text: at(text) for text in valid}},
    )


def test_parse_stamp_uses_only_first_timestamp_in_file_name(check):
    cases = {
        "x_20260308_023000_20260401_100000.json": at("2026-03-08T02:30"),
        "x_20261301_100000_20260401_100000.json": None,
        "x_manual.json": None,
    }
    check(times.parse_stamp, cases)


def test_time_of_day_always_has_six_decimals(check):
    cases = {
        at("2026-03-08T02:30"): "02:30:00.000000",
        at("2026-03-08T00:52:21.96"): "00:52:21.960000",
        None: None,
    }
    check(times.time_of_day, cases, "timestamp_ntz")


def test_whole_days_between_floors_positive_and_negative_intervals(check):
    now = times.time_literal(at("2026-03-09T12:00"))
    cases = {
        at("2026-03-07T12:00"): 2,
        at("2026-03-07T12:00:00.000001"): 1,
        at("2026-03-09T12:00:00.000001"): -1,
    }
    check(lambda start: times.whole_days_between(start, now), cases, "timestamp_ntz")


def test_parse_measure_accepts_only_finite_decimals(check):
    invalid = [
        "nan",
        "Infinity",
        "12d",
        "0x1F",
        "1,250",
        "1e999",
        "n/a",
        ".",
        "",
        " ",
        None,
    ]
    check(
        numbers.parse_measure,
        {**dict.fromkeys(invalid), ".5": 0.5, "5.": 5.0, "+8": 8.0, " -1e3 ": -1000.0},
    )


def test_parse_whole_number_preserves_precision(check):
    invalid = ["12.5", "9" * 20, "#REF!", "", None]
    check(
        numbers.parse_whole_number,
        {**dict.fromkeys(invalid), "12.0": 12, "9007199254740993": 9007199254740993},
    )


def test_to_hundredths_matches_numpy_rounding(evaluate):
    values = np.arange(-4000, 4000) / 1000
    assert (
        evaluate(numbers.to_hundredths, values.tolist(), "double")
        == np.round(values, 2).tolist()
    )


INVALID_JSON_TEXTS = [
    *(
        None,
        "",
        " ",
        "{} x",
        "{}{}",
        "{}, {}",
        "{}]",
        '{}, "a": 1',
        '{"a": 1',
        '{"a": [1',
        '{"a": "b',
        "[{}",
    ),
    *(
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1,]}',
        '{"b": [tru], "a": 1}',
        '{"a": [tru], "b": 1}',
    ),
]


def test_parse_json_rejects_malformed_input_and_trailing_content(check):
    cases = {
        **dict.fromkeys(INVALID_JSON_TEXTS),
        ' {"a": 1}\n': '{"a":1}',
        '{"a": 1, "a": 2}': '{"a":2}',
        "null": "null",
    }
    check(lambda text: F.to_json(json_values.parse_json(text)), cases)


def test_parse_large_object_requires_single_valid_json_object(check):
    cases = {
        **dict.fromkeys([*INVALID_JSON_TEXTS, "null", "[]", "[{}]", "1", '""'], False),
        " {}\n": True,
        '{"b": 1}': True,
    }
    check(lambda text: F.isnotnull(json_values.parse_large_object(text, "a")), cases)


@pytest.mark.parametrize(
    ("accessor", "accepted"),
    [
        (json_values.as_text, {'"7"': "7", '""': ""}),
        (json_values.as_integer, {"7": 7}),
        (json_values.as_number, {"7": 7.0, "7.0": 7.0, "1e2": 100.0, "9" * 20: 1e20}),
    ],
)
def test_accessors_return_null_for_other_json_types(check, accessor, accepted):
    json_texts = [
        '"7"',
        '""',
        "7",
        "7.0",
        "1e2",
        "9" * 20,
        "true",
        "null",
        "[7]",
        '{"a": 7}',
    ]
    check(
        lambda text: accessor(json_values.parse_json(text)),
        {**dict.fromkeys(json_texts), **accepted},
    )


def test_missing_counter_defaults_to_zero_and_null_stays_null(check):
    def parse_counter(text: Column) -> Column:
        return json_values.integer_or_zero_if_absent(
            json_values.member(json_values.parse_json(text), "$.n")
        )

    check(
        parse_counter, {"{}": 0, '{"n": null}': None, '{"n": "3"}': None, '{"n": 3}': 3}
    )


def test_badge_names_uses_empty_string_for_missing_names(check):
    cases = {
        '[{"code": "a"}, {"code": "b"}, {"code": "c"}]': ", , ",
        '[{"name": "X"}, 1, {"code": "b", "name": "Y"}]': "X, , Y",
        **dict.fromkeys(['{"name": "X"}', "[]", None], ""),
    }
    check(lambda text: product_fields.badge_names(json_values.parse_json(text)), cases)


def test_badge_codes_preserves_order_and_duplicates(check):
    cases = {
        '[{"code": "b"}, 1, {"code": null}, {"code": "a"}, {"code": "b"}]': [
            "b",
            "a",
            "b",
        ],
        '{"code": "a"}': [],
    }
    check(
        lambda text: product_fields.badge_codes(json_values.parse_json(text)),
        {**cases, None: []},
    )


def test_books_use_first_author_as_brand(check):
    cases = {
        '{"id": 1, "name": "Acme", "authors": [{"name": "An"}]}': "Acme",
        '{"name": "Book", "authors": [{"name": "An"}, {"name": "Bình"}]}': "An",
        '{"name": "Book", "authors": []}': "Book",
        '{"name": "Book", "authors": [{"id": 1}]}': None,
        "not json": None,
    }
    check(
        lambda text: product_fields.brand_or_first_author(json_values.parse_json(text)),
        cases,
    )
