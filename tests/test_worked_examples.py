"""Tests for the analyses on a small synthetic catalog, with expected rows calculated by hand."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from shelftrace.plans import (
    events,
    integrity,
    market,
    panels,
    prices,
    profiling,
    responses,
)
from tests.support import (
    make_catalog,
    frame,
    with_sequential_ids,
    collect_sorted_tuples,
)


def noon(day: int, microsecond: int = 0) -> datetime:
    return datetime(2026, 3, day, 12, microsecond=microsecond)


def march_date(day: int) -> date:
    return date(2026, 3, day)


def sightings(columns: str, *rows: tuple) -> list[dict]:
    """Build history rows from tuples of product ID, day of March or timestamp, and values for the given columns."""
    return with_sequential_ids(
        {
            "product_id": product_id,
            "crawl_timestamp": (
                noon(crawled_at) if isinstance(crawled_at, int) else crawled_at
            ),
        }
        | dict(zip(columns.split(), values))
        for product_id, crawled_at, *values in rows
    )


def counters(*rows: tuple) -> list[dict]:
    return sightings("all_time_quantity_sold", *rows)


@pytest.fixture(scope="module")
def shop(spark):
    """Build a catalog with crawl runs on Sunday 1, Monday 2 and Wednesday 4 March.

    Product 3 has no category, product 4 has no history, and product 9 is missing from the products table.
    """
    acme_brand = '{"name": "Acme"}'
    book_brand = '{"name": "Book", "authors": [{"name": "An"}]}'
    return make_catalog(
        spark,
        products=[
            {"id": key, "name": "ABBA"[key - 1], "category_id": 7 if key < 3 else None}
            for key in (1, 2, 3, 4)
        ],
        sellers=[{"seller_id": key} for key in (10, 20, 30)],
        sales_history=counters(
            (1, 1, 10),
            (1, 2, 14),
            (1, 4, 40),
            (2, 1, 5),
            (2, 4, 15),
            (3, 1, 9),
            (3, 2, 0),
            (3, 4, 7),
        ),
        price_history=sightings(
            "price discount_rate",
            *(
                (1, 1, 100, 0),
                (1, 2, 100, 0),
                (1, 4, 50, 10),
                (2, 2, 8, 19),
                (2, 4, 8, None),
            ),
            *((3, 1, 6, 9), (3, 4, 6, 9), (9, None, 1, 0)),
        ),
        rating_history=sightings("rating_average", (1, 4, 4.0), (2, 4, 0.0)),
        product_details=sightings(
            "seller_id brand badges",
            *(
                (1, 1, 20, acme_brand, None),
                (1, 2, 0, acme_brand, None),
                (1, 4, 10, acme_brand, '[{"code": "fast"}, {"code": "fast"}]'),
            ),
            *((2, 4, 10, book_brand, "[]"), (3, 4, 99, acme_brand, None)),
        ),
    )


def test_shares_are_null_for_category_without_positive_sales(shop):
    top_products = collect_sorted_tuples(
        market.top_products_per_category(shop),
        "product_id",
        "sales_rank",
        "category_share",
    )
    assert top_products == [(1, 1, 0.75), (2, 2, 0.25), (3, 2, None), (4, 1, None)]
    assert collect_sorted_tuples(
        market.brand_share(shop).filter("category_id = 7")
    ) == [(7, "Acme", 1, 30, 0.75), (7, "An", 1, 10, 0.25)]


def test_seller_metrics_use_latest_offers_and_ignore_zero_ratings(shop):
    scores = collect_sorted_tuples(
        market.seller_scorecard(shop).drop("seller_name", "seller_total_follower")
    )
    assert scores == [(10, 2, 1, 40, 4.0), (20, 0, 0, 0, None), (30, 0, 0, 0, None)]
    assert collect_sorted_tuples(market.seller_rival_groups(shop.details)) == [
        (10, 10, 2, 2),
        (20, 10, 2, 2),
        (99, 99, 1, 1),
    ]
    assert collect_sorted_tuples(events.detect_seller_changes(shop.details)) == [
        (1, noon(4), 10, 20, noon(1))
    ]


def test_badges_are_deduplicated_and_null_discount_keeps_previous_band(shop):
    assert collect_sorted_tuples(market.badge_sales(shop)) == [
        ("fast", 1, 30, 30.0, 8 / 3)
    ]
    assert collect_sorted_tuples(market.discount_band_sales(shop)) == [
        (None, 0, 1, -2, -2.0),
        (7, 10, 2, 40, 20.0),
    ]


def test_days_without_a_run_are_forward_filled(shop):
    assert collect_sorted_tuples(
        panels.daily_product_panel(shop.sales, shop.prices)
        .filter("product_id = 2")
        .drop("product_id")
    ) == [
        (march_date(1), True, 5, None, None),
        (march_date(2), False, 5, 0, 8.0),
        (march_date(3), False, 5, 0, 8.0),
        (march_date(4), True, 15, 10, 8.0),
    ]
    assert collect_sorted_tuples(panels.catalog_churn(shop.prices)) == [
        (march_date(1), 2, 2, 0, 0, 0),
        (march_date(2), 2, 1, 1, 0, 1),
        (march_date(4), 3, 0, 2, 1, 0),
    ]
    panel_df = panels.observation_panel(shop).filter("product_id = 2")
    expected = [
        (march_date(1), None, 5, None),
        (march_date(2), 8.0, None, None),
        (march_date(4), 8.0, 15, 10),
    ]
    assert (
        collect_sorted_tuples(
            panel_df, "business_date", "price", "all_time_quantity_sold", "seller_id"
        )
        == expected
    )


def test_trend_includes_negative_deltas_and_revenue_uses_positive_deltas_at_previous_price(
    shop,
):
    assert collect_sorted_tuples(
        panels.category_sales_trend(shop.sales, shop.products)
    ) == [
        (None, march_date(2), 1, -9, -9, -9),
        (None, march_date(4), 1, 7, -2, -2),
        (7, march_date(2), 1, 4, 4, 4),
        (7, march_date(4), 2, 36, 40, 40),
    ]
    assert collect_sorted_tuples(panels.category_revenue(shop)) == [
        (None, march_date(2), 7, 0, 42.0),
        (7, march_date(2), 40, 10, 3000.0),
    ]


def test_last_price_interval_is_open_ended(shop):
    assert collect_sorted_tuples(
        prices.price_intervals(shop.prices.filter("product_id = 1"))
    ) == [
        (1, noon(1), noon(4), 100.0, 2, None, None),
        (1, noon(4), None, 50.0, 1, 100.0, -50.0),
    ]


def test_price_at_exactly_three_times_median_is_not_an_outlier(spark):
    rows = sightings("price", *((1, 1, price) for price in (9, 10, 30, 30, 30, 90, 91)))
    assert collect_sorted_tuples(
        prices.detect_price_outliers(frame(spark, "price_history", rows)),
        "price",
        "direction",
    ) == [(9, "low"), (91, "high")]


def test_price_change_window_includes_72_hour_boundaries(spark):
    just_before_window_end = datetime(2026, 3, 7, 11, 59, 59, 999_999)
    catalog = make_catalog(
        spark,
        price_history=sightings("price", (1, 1, 10), (1, 4, 8), (2, 1, 10), (2, 4, 8)),
        sales_history=counters(
            *((1, 1, 0), (1, 4, 3), (1, 7, 10), (1, noon(7, 1), 99)),
            *((2, noon(1, 1), 0), (2, 4, 3), (2, just_before_window_end, 10)),
        ),
    )
    response_df = prices.price_change_response(catalog.prices, catalog.sales)
    assert collect_sorted_tuples(
        response_df, "product_id", "units_before", "units_after"
    ) == [(1, 3, 7), (2, None, None)]


def test_elasticity_is_minus_two_when_units_quadruple_at_half_price(spark):
    history_tables = {"price_history": sightings("price", (1, 2, 10), (1, 3, 5))}
    catalog = make_catalog(
        spark,
        products=[{"id": 1}],
        sales_history=counters((1, 1, 0), (1, 2, 2), (1, 3, 10)),
        **history_tables,
    )
    assert collect_sorted_tuples(prices.category_price_elasticity(catalog)) == [
        (None, 1, 2, pytest.approx(-2))
    ]


def test_reconciliation_drops_glitches_and_adds_back_recounts(spark):
    readings = [
        (1, day, counter)
        for day, counter in enumerate([10, 0, 10, 15, 5, 8, 2], start=1)
    ]
    sales_rows = counters(
        *readings, *readings, (2, 3, 500), (2, 7, 520), (2, None, 1), (2, 4, None)
    )
    catalog = make_catalog(
        spark, products=[{"id": key} for key in (1, 2, 3)], sales_history=sales_rows
    )

    assert collect_sorted_tuples(
        events.detect_counter_decreases(catalog.sales), "counter", "kind"
    ) == [(0, "glitch"), (2, "undecided"), (5, "recount")]
    assert collect_sorted_tuples(
        events.reconcile_target(catalog.products, catalog.sales).drop("name")
    ) == [
        (1, 5, 2, 10, 8, -8, 6, 10, 8),
        (2, 2, 0, 500, 520, 520, -500, 0, 20),
        (3, 0, 0, None, None, 0, 0, 0, 0),
    ]


def test_integrity_audit_counts_orphan_rows_and_partially_written_observations(shop):
    assert collect_sorted_tuples(integrity.audit_integrity(shop)) == [
        ("price_history", 8, 1, 1, 1, 0, 2),
        ("product_details", 5, 0, 0, 1, 1, 4),
        ("rating_history", 2, 0, 0, 2, 0, 7),
        ("sales_history", 8, 0, 0, 1, 0, 1),
    ]


def test_profile_interpolates_quartiles_breaks_ties_and_includes_all_null_columns(shop):
    profile_df = profiling.profile_columns(
        {"products": shop.products.select("id", "name", "url_key")}
    )
    columns = (
        "column_name",
        "null_count",
        "mean",
        "q1",
        "q3",
        "distinct_count",
        "top_value",
        "top_count",
    )
    assert collect_sorted_tuples(profile_df, *columns) == [
        ("id", 0, 2.5, 1.75, 3.25, None, None, None),
        ("name", 0, None, None, None, 2, "A", 2),
        ("url_key", 4, None, None, None, 0, None, None),
    ]


def test_missing_follower_count_defaults_to_zero_and_explicit_null_stays_null(spark):
    following = [{"total_follower": 5}, {}, {"total_follower": None}, None]
    http_responses = [
        (200, json.dumps({"data": {"following": value}})) for value in following
    ] + [(200, "{}"), (429, "{}")]
    rows = [
        {"run_id": "r", "seller_id": n, "status": status, "body": body}
        for n, (status, body) in enumerate(http_responses, 1)
    ]
    counts = collect_sorted_tuples(
        responses.parse_follower_counts(frame(spark, "follower_responses", rows)),
        "seller_id",
        "total_follower",
    )
    assert counts == [(1, 5), (2, 0), (3, None), (4, None), (5, 0), (6, None)]


def test_listing_stops_at_first_missing_page_and_entry_without_id_occupies_a_slot(
    spark,
):
    def make_page(page_number: int, *entries: dict) -> dict:
        body = json.dumps(
            {"data": entries, "paging": {"current_page": page_number, "last_page": 9}}
        )
        return {
            "run_id": "r",
            "category_id": 7,
            "page": page_number,
            "status": 200,
            "body": body,
        }

    ok_response = {"run_id": "r", "status": 200}
    response_tables = responses.Responses(
        frame(spark, "categories", [{"id": 7, "name": "Toys", "list_order": 1}]),
        frame(
            spark,
            "listing_pages",
            [
                make_page(1, {"id": 5}, {}),
                make_page(2, {"id": 6}, {"id": 5}),
                make_page(4, {"id": 8}),
            ],
        ),
        frame(
            spark,
            "product_responses",
            [
                ok_response | {"product_id": "5", "body": '{"id": 5}'},
                ok_response | {"product_id": "6", "body": "{}"},
            ],
        ),
        frame(spark, "follower_responses", []),
    )
    outcomes = collect_sorted_tuples(
        responses.build_fetch_outcomes(response_tables), "slot", "product_id", "success"
    )
    assert outcomes == [
        (1, "5", True),
        (2, None, False),
        (3, "6", False),
        (4, "5", True),
    ]


def second(seconds: int) -> datetime:
    return datetime(2026, 4, 3, 10, 0, seconds)


@pytest.fixture(scope="module")
def polled(spark):
    """Build responses for two crawl runs.

    Run r lists products 5, 6 and 5 under Toys, and product 6 is rate limited. Run s has no listing page.
    """

    def make_response(
        offset_seconds: int,
        body: object,
        status: int = 200,
        run_id: str = "r",
        **request: object,
    ) -> dict:
        return {
            "run_id": run_id,
            "status": status,
            "body": json.dumps(body),
            "fetched_at": second(offset_seconds),
            **request,
        }

    categories = [
        {"id": 7, "name": "Toys", "list_order": 1},
        {"id": 8, "name": "Books", "list_order": 2},
    ]
    toys_page = make_response(
        2, {"data": [{"id": 5}, {"id": 6}, {"id": 5}]}, category_id=7, page=1
    )
    unconfigured_category_page = make_response(
        0, {"data": [{"id": 4}]}, category_id=9, page=1
    )
    product_responses = [
        make_response(4, {"id": 5}, product_id="5"),
        make_response(8, {"id": 6}, status=429, product_id="6"),
        make_response(10, {"id": 4}, product_id="4"),
        make_response(30, {"id": 6}, run_id="s", product_id="6"),
    ]
    return responses.Responses(
        frame(spark, "categories", categories),
        frame(
            spark, "listing_pages", [toys_page, toys_page, unconfigured_category_page]
        ),
        frame(spark, "product_responses", product_responses),
        frame(spark, "follower_responses", [make_response(12, {}, seller_id=1)]),
    )


def test_category_duration_ends_at_last_listed_product_and_stats_are_zero_without_pages(
    polled,
):
    stats_df = responses.compute_category_stats(
        polled, responses.build_fetch_outcomes(polled)
    )
    columns = (
        "run_id",
        "category_id",
        "total",
        "successful",
        "failed",
        "duration",
        "products_per_second",
    )
    assert collect_sorted_tuples(stats_df, *columns) == [
        ("r", 7, 3, 2, 1, 6.0, 0.5),
        ("r", 8, 0, 0, 0, 0.0, 0.0),
    ]


def test_run_stats_span_all_responses_and_exclude_runs_without_listing_pages(polled):
    stats_df = responses.run_stats(polled, responses.build_fetch_outcomes(polled))
    count_columns = (
        "total_categories",
        "total_products",
        "successful_products",
        "failed_products",
    )
    columns = (
        "run_id",
        "start_time",
        "end_time",
        *count_columns,
        "duration_seconds",
        "overall_speed",
    )
    assert collect_sorted_tuples(stats_df, *columns) == [
        ("r", second(0), second(12), 2, 3, 2, 1, 12.0, 0.25)
    ]


def test_summary_counts_null_timestamp_rows_and_includes_empty_tables(spark):
    sales_df = frame(
        spark, "sales_history", counters((1, 4, 10), (1, 2, 14), (2, None, 5))
    )
    tables = {
        "dated": sales_df.select("id", "crawl_timestamp"),
        "empty": sales_df.select("id").filter("false"),
    }
    summary_df = profiling.summarize_tables(tables)
    assert collect_sorted_tuples(summary_df, *summary_df.columns) == [
        ("dated", 3, 2, "id:bigint, crawl_timestamp:timestamp_ntz", noon(2), noon(4)),
        ("empty", 0, 1, "id:bigint", None, None),
    ]
