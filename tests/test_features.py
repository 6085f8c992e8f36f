"""Tests for the sales target and its features against hand-computed values."""

from __future__ import annotations

import logging

import pytest
from shelftrace.plans import features
from tests.support import at, make_catalog, with_sequential_ids, collect_sorted_tuples

AS_OF = at("2025-11-11T12:00")
RUN_TIMES = [
    at(time)
    for time in (
        "2025-11-01T10:00",
        "2025-11-01T21:00",
        "2025-11-10T10:00",
        "2025-11-10T21:00",
    )
]
NO_OBSERVATIONS = [None] * len(RUN_TIMES)

# Product name -> (cumulative quantity sold per run, price per run, max review count, creation time).
PRODUCTS = {
    "ordinary": ([100, 110, 140, 165], [200, 200, 180, 150], 25, "2025-11-01T10:00"),
    "new": ([None, None, 30, 40], [None, None, 100, 110], 3, "2025-11-10T21:00"),
    "delisted": ([50, 50, 70, None], [80, 80, 100, None], 1, "2025-11-03T12:00"),
    "counter falls": ([20, 20, 20, 15], [50, 50, 50, 50], None, "2025-11-01T10:00"),
    "no history": (NO_OBSERVATIONS, NO_OBSERVATIONS, None, "2025-11-11T13:00"),
    "no price": ([10, 10, 10, 12], NO_OBSERVATIONS, 4, "2025-11-01T10:00"),
    "was free": ([10, 10, 10, 12], [0, 0, 0, 5], 0, "2025-11-01T10:00"),
}
CHECKED_COLUMNS = (
    "qty_old",
    "qty_new",
    "quantity_sold_in_period",
    "price_change_rate",
    "price_elasticity",
    "review_density",
)
EXPECTED = {
    "ordinary": (110, 165, 55, -25.0, -2.0, 2.5),
    "new": (0, 40, 40, 10.0, 0.0, 3.0),
    "delisted": (50, 50, 0, 25.0, 0.0, 0.12),
    "counter falls": (20, 15, -5, 0.0, 0.0, 0.0),
    "no history": (0, 0, 0, None, 0.0, 0.0),
    "no price": (10, 12, 2, None, None, 0.4),
    "was free": (10, 12, 2, None, 0.0, 0.0),
}


@pytest.fixture(scope="module")
def tables():
    products, sales, prices, ratings = [], [], [], []
    for product_id, (
        name,
        (quantities_sold, run_prices, review_count, created_at),
    ) in enumerate(PRODUCTS.items()):
        products.append({"id": product_id, "name": name, "created_at": at(created_at)})
        ratings.append({"product_id": product_id, "review_count": review_count})
        for run_time, quantity_sold, price in zip(
            RUN_TIMES, quantities_sold, run_prices
        ):
            observation = {"product_id": product_id, "crawl_timestamp": run_time}
            if quantity_sold is not None:
                sales.append({**observation, "all_time_quantity_sold": quantity_sold})
            if price is not None:
                prices.append({**observation, "price": price})
    # Load the runs in reverse so that ids can't be used as a proxy for crawl time.
    histories = {
        "sales_history": sales,
        "price_history": prices,
        "rating_history": ratings,
    }
    return {
        "products": products,
        **{
            name: with_sequential_ids(reversed(rows))
            for name, rows in histories.items()
        },
    }


def test_feature_table_matches_expected_values(spark, tables):
    features_df = features.build_feature_table(make_catalog(spark, **tables), AS_OF)
    assert {
        name: tuple(values)
        for name, *values in collect_sorted_tuples(
            features_df, "name", *CHECKED_COLUMNS
        )
    } == EXPECTED


def test_best_seller_ranking_breaks_ties_by_lowest_id(spark, tables):
    ranked_df = features.rank_best_sellers_with_prices(
        make_catalog(spark, **tables), count=3
    )
    actual = [
        tuple(row)
        for row in ranked_df.select(
            "sales_rank", "name", "price_old", "price_new"
        ).collect()
    ]
    assert actual == [
        (1, "ordinary", 200.0, 150.0),
        (2, "new", 100.0, 110.0),
        (3, "no price", None, None),
    ]
