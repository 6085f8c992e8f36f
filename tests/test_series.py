"""Tests for deduplicating a history table to one row per product, business date and section."""

from __future__ import annotations

import logging
from datetime import date, time

import pytest
from shelftrace.functions.sections import Section
from shelftrace.operators.frames import create_local_dataframe
from shelftrace.plans import coverage, series
from tests.support import at, frame, with_sequential_ids, collect_sorted_tuples

OBSERVATIONS = [
    ("2026-03-09T00:52", 10),
    ("2026-03-09T10:14", 11),
    ("2026-03-09T10:14", 12),
    ("2026-03-09T10:14", 11),
    ("2026-03-09T14:00", 13),
    ("2026-03-09T23:15", 14),
    ("2026-03-09T23:15", 14),
]


@pytest.fixture
def history(spark):
    rows = (
        {"product_id": 1, "crawl_timestamp": at(timestamp), "price": price}
        for timestamp, price in OBSERVATIONS
    )
    return frame(spark, "price_history", with_sequential_ids(rows))


@pytest.mark.parametrize(
    ("keep", "ids"), [("first", [1, 2, 6]), ("last", [1, 3, 6]), ("alone", [1, 6])]
)
def test_replayed_duplicates_do_not_affect_which_observation_is_kept(
    history, keep, ids
):
    assert collect_sorted_tuples(
        series.build_series(series.group_observations(history, keep=keep)), "id"
    ) == list(zip(ids))


def test_supports_custom_sections(history):
    whole_day = [Section("day", "day", time.min, time.max)]
    series_df = series.build_series(
        series.group_observations(history, sections=whole_day)
    )
    assert collect_sorted_tuples(series_df, "id", "date", "crawl_section") == [
        (1, date(2026, 3, 9), "day")
    ]


def test_rejects_invalid_keep_option(history):
    with pytest.raises(ValueError, match="keep must be"):
        series.group_observations(history, keep="best")


@pytest.mark.parametrize(
    ("frequency", "expected"),
    [
        ([(1, 5), (4, 1), (7, 2)], [(1, 1.0, 4.0, 5), (2, 4.0, 7.0, 3)]),
        ([(3, 9)], [(1, 2.5, 3.0, 0), (2, 3.0, 3.5, 9)]),
    ],
    ids=["on the edges", "all alike"],
)
def test_histogram_bins(spark, frequency, expected):
    frequency_df = create_local_dataframe(
        spark, frequency, "observations bigint, product_count bigint"
    )
    assert (
        collect_sorted_tuples(coverage.observation_histogram(frequency_df, bins=2))
        == expected
    )
