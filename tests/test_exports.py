"""Tests for exporting a store to CSV and cleaning the exports. The malformed records are synthetic."""

from __future__ import annotations

import codecs
import re
from datetime import datetime

import pytest
from shelftrace.plans import cleaning, snapshot
from shelftrace.queries import exports_sql
from shelftrace.schemas import CATALOG
from tests.support import (
    at,
    make_catalog,
    with_sequential_ids,
    collect_sorted_tuples,
)

# View name -> (SQL query, sort order of the exported file).
VIEWS = {
    "products": (exports_sql.EXPORT_PRODUCTS, "category_id NULLS FIRST, id"),
    "price_history": (
        exports_sql.EXPORT_PRICE_HISTORY,
        "crawl_timestamp NULLS FIRST, product_id",
    ),
    "sales_history": (
        exports_sql.EXPORT_SALES_HISTORY,
        "crawl_timestamp NULLS FIRST, product_id",
    ),
    "rating_history": (
        exports_sql.EXPORT_RATING_HISTORY,
        "crawl_timestamp NULLS FIRST, product_id",
    ),
    "sellers": (
        "SELECT * FROM sellers",
        "seller_total_follower DESC NULLS LAST, seller_id",
    ),
    "product_details": (exports_sql.EXPORT_PRODUCT_DETAILS, "product_id"),
    "latest_snapshot": (
        exports_sql.EXPORT_LATEST_SNAPSHOT,
        "category_id NULLS FIRST, product_id",
    ),
}


def to_csv_field(value: object) -> str:
    if isinstance(value, datetime):
        return value.isoformat(timespec="microseconds")
    return (
        ""
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )


class TestSnapshot:
    SEEN = {"crawl_timestamp": at("2026-03-01T10:00")}

    def test_tied_timestamps_fan_out_detail_snapshot_only(self, spark):
        tied_rows = with_sequential_ids([{"product_id": 1, **self.SEEN}] * 2)
        catalog = make_catalog(
            spark,
            products=[{"id": 1}, {"id": 2}],
            **dict.fromkeys(snapshot.UPDATE_TIME_COLUMNS, tied_rows),
            product_details=with_sequential_ids([{"product_id": 1, **self.SEEN}] * 300),
        )
        assert collect_sorted_tuples(
            snapshot.build_detail_snapshot(catalog).rows().groupBy("product_id").count()
        ) == [(1, 2_400), (2, 1)]
        columns = (
            "product_id",
            "brand_name",
            "authors",
            "badge_names",
            "has_discount",
            "is_bestseller",
            "high_rating",
        )
        product_rows = collect_sorted_tuples(
            snapshot.build_product_snapshot(catalog).rows(), *columns
        )
        assert product_rows == [
            (product_id, "", "", "", False, False, False) for product_id in (1, 2)
        ]

    def test_bestseller_is_strictly_above_interpolated_quartile(self, spark):
        quantities_sold = dict(enumerate([1, 2, 3, 10, None]))
        sales = [
            {"product_id": key, "all_time_quantity_sold": value, **self.SEEN}
            for key, value in quantities_sold.items()
        ]
        catalog = make_catalog(
            spark,
            products=[{"id": key} for key in quantities_sold],
            sales_history=with_sequential_ids(sales),
        )
        bestsellers_df = (
            snapshot.build_product_snapshot(catalog).rows().filter("is_bestseller")
        )
        assert collect_sorted_tuples(bestsellers_df, "all_time_quantity_sold") == [
            (10,)
        ]
