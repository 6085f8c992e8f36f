"""Tests that approximate queries stay within their stated error bounds, compared with exact results."""

from __future__ import annotations

import json

import numpy as np
import pytest

from shelftrace.queries import estimates, profiling
from shelftrace.queries.common_sql import latest
from shelftrace.schemas import CATALOG
from tests.support import assert_same_rows, run_sql

OBSERVATIONS_SQL = """(
    SELECT category_id, product_id, price, crawl_timestamp::DATE AS day
    FROM price_history JOIN products ON products.id = product_id WHERE crawl_timestamp IS NOT NULL)"""


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def query_rows_by_key(tables_dir: str, sql: str, key_length: int) -> dict[tuple, tuple]:
    rows = (tuple(row.values()) for row in run_sql(tables_dir, sql).to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def is_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> bool:
    min_rank = np.mean(np.less(values, estimate))
    max_rank = np.mean(np.less_equal(values, estimate))
    return (
        estimate in values
        and min_rank <= quantile + rank_error
        and max_rank >= quantile - rank_error
    )


def test_approx_distinct_products(spark, tables):
    period_starts = {
        "day": "day",
        "week": "date_trunc('week', day)::DATE",
        "all": f"(SELECT min(day) FROM {OBSERVATIONS_SQL})",
    }
    sql = " UNION ALL ".join(
        f"SELECT category_id, '{grain}', {start}, count(*), count(DISTINCT product_id) FROM {OBSERVATIONS_SQL} GROUP BY 1, 3"
        for grain, start in period_starts.items()
    )
    exact = query_rows_by_key(tables, sql, 3)
    actual = estimates.approx_distinct_products(spark, tables).collect()
    assert len(actual) == len(exact)
    for row in actual:
        row_count, product_count = exact[row[:3]]
        assert row.row_count == row_count
        assert row.approx_products == pytest.approx(product_count, rel=0.05, abs=2)


def test_approx_price_quartiles(spark, tables):
    exact = query_rows_by_key(
        tables,
        f"SELECT category_id, day, list(price) FROM {OBSERVATIONS_SQL} GROUP BY 1, 2",
        2,
    )
    actual = estimates.approx_price_quartiles(spark, tables).collect()
    assert len(actual) == len(exact)
    for row in actual:
        (prices,) = exact[row[:2]]
        assert (row.row_count, row.min_price, row.max_price) == (
            len(prices),
            min(prices),
            max(prices),
        )
        assert all(
            is_within_rank_error(row[name], prices, p, 0.01)
            for name, p in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items()
        )


def test_approx_bestsellers(spark, tables):
    flagged_df = estimates.approx_bestsellers(spark, tables)
    from_clause = (
        f"FROM products p LEFT JOIN {latest('sales_history')} s ON s.product_id = p.id"
    )
    expected = run_sql(
        tables, f"SELECT p.id AS product_id, all_time_quantity_sold {from_clause}"
    )
    assert_same_rows(flagged_df.select(expected.column_names), expected)

    rows = flagged_df.collect()
    values = expected["all_time_quantity_sold"].drop_null().to_pylist()
    assert [
        is_within_rank_error(threshold, values, 0.75, 0.005)
        for threshold in {row.threshold for row in rows}
    ] in ([], [True])
    for _, quantity_sold, threshold, is_bestseller in rows:
        assert is_bestseller == (
            quantity_sold is not None and quantity_sold > threshold
        )


def test_approx_frequent_values(spark, tables):
    sql = " UNION ALL ".join(
        f"SELECT '{name}', {name}::VARCHAR, count(*) FROM product_details WHERE {name} IS NOT NULL GROUP BY 2"
        for name in ("product_id", "seller_id", "brand", "badges")
    )
    exact = {key: count for key, (count,) in query_rows_by_key(tables, sql, 2).items()}
    total = sum(count for (name, _), count in exact.items() if name == "product_id")
    actual = {
        row[:2]: row
        for row in estimates.approx_frequent_values(spark, tables).collect()
    }

    assert {key for key, count in exact.items() if count > 0.01 * total} <= set(actual)
    for key, row in actual.items():
        assert exact[key] >= 0.005 * total
        assert (row.approx_count, row.total_rows) == (
            pytest.approx(exact[key], abs=0.005 * total),
            total,
        )


def test_preview_returns_rows_with_smallest_keys(spark, tables):
    actual = sorted(profiling.preview_rows(spark, tables).collect())
    expected = [
        (table, row_no, row[schema.names[0]], row)
        for table, schema in sorted(CATALOG.items())
        for row_no, row in enumerate(
            run_sql(tables, f"FROM {table} ORDER BY 1 LIMIT 5").to_pylist(), start=1
        )
    ]
    expected_json = json.dumps(
        expected, default=lambda ts: ts.isoformat(timespec="microseconds")
    )
    assert [[*row[:3], json.loads(row.row_json)] for row in actual] == json.loads(
        expected_json
    )
