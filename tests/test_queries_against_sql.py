"""Tests that each built-in query with a DuckDB reference query returns the same rows as that reference."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from shelftrace.errors import MissingInputError
from shelftrace.operators import timeline
from shelftrace.queries.index import QUERIES
from tests.support import assert_same_rows, run_sql

QUERIES_REQUIRING_RUN_FILE = ("build_store", "update_store_latest")


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query_name.upper(), None
    )


@pytest.mark.parametrize(
    "name",
    [
        "price_intervals",
        "price_change_response",
        "category_revenue",
        "stream_price_drops",
    ],
)
def test_splitting_timeline_into_spans_preserves_results(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(timeline, "MAX_TIMES_PER_SPAN", 7)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(name))
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_RUN_FILE)
def test_raises_when_run_file_is_missing(spark, empty_dir, name):
    with pytest.raises(MissingInputError, match="no run file"):
        QUERIES[name](spark, empty_dir)
