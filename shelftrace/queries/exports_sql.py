"""DuckDB SQL equivalents of the exported views."""

from shelftrace.queries.common_sql import (
    json_list,
    json_size,
    json_text,
    latest,
    try_parse_json,
    join_product_names,
)

_BRAND = try_parse_json("d.brand")
_BADGES = try_parse_json("d.badges")
_BRAND_NAME = (
    f"if(json_type({_BRAND}, '$.name') IS NULL, '', {json_text(_BRAND, '$.name')})"
)


def _concat_names(expr: str, path: str) -> str:
    names_sql = (
        f"[coalesce({json_text('e', '$.name')}, '') FOR e IN {json_list(expr, path)}]"
    )
    return f"coalesce(array_to_string({names_sql}, ', '), '')"


def _latest_with_ties(history_table: str) -> str:
    return f"(SELECT * FROM {history_table} QUALIFY crawl_timestamp = max(crawl_timestamp) OVER (PARTITION BY product_id))"


def _build_snapshot_query(prices: str, sales: str, ratings: str, details: str) -> str:
    return f"""
SELECT p.id AS product_id, p.name AS product_name, short_description, url_key, category_id, category_name,
    price AS current_price, original_price, discount, discount_rate, quantity_sold, all_time_quantity_sold,
    rating_average, review_count, d.seller_id, seller_name, seller_total_follower,
    h.crawl_timestamp AS last_price_update, s.crawl_timestamp AS last_sales_update,
    r.crawl_timestamp AS last_rating_update,
    {_BRAND_NAME} AS brand_name, {_concat_names(_BRAND, "$.authors")} AS authors, {_concat_names(_BADGES, "$")} AS badge_names,
    original_price - price AS price_drop_amount, coalesce(discount_rate > 0, false) AS has_discount,
    coalesce(all_time_quantity_sold > quantile_cont(all_time_quantity_sold, 0.75) OVER (), false) AS is_bestseller,
    coalesce(rating_average >= 4.5, false) AS high_rating
FROM products p
LEFT JOIN {prices} h ON h.product_id = p.id
LEFT JOIN {sales} s ON s.product_id = p.id
LEFT JOIN {ratings} r ON r.product_id = p.id
LEFT JOIN {details} d ON d.product_id = p.id
LEFT JOIN sellers ON sellers.seller_id = d.seller_id
"""


def author_names(brand_json: str) -> str:
    """Return SQL that extracts comma-separated author names from a brand JSON string."""
    return _concat_names(try_parse_json(brand_json), "$.authors")


EXPORT_PRODUCTS = "SELECT * FROM products"

EXPORT_SELLERS = """
SELECT *, row_number() OVER (ORDER BY seller_total_follower DESC NULLS LAST, seller_id) AS row_no FROM sellers
"""

EXPORT_PRICE_HISTORY = f"SELECT * FROM {join_product_names('price_history')}"

EXPORT_SALES_HISTORY = f"SELECT * FROM {join_product_names('sales_history')}"

EXPORT_RATING_HISTORY = f"SELECT * FROM {join_product_names('rating_history')}"

EXPORT_PRODUCT_DETAILS = f"""
SELECT d.* EXCLUDE (crawl_timestamp), seller_name, seller_total_follower, crawl_timestamp, {_BRAND_NAME} AS brand_name,
    {json_size(try_parse_json("d.specifications"))} AS spec_count, {json_size(_BADGES)} AS badge_count,
    {_concat_names(_BADGES, "$")} AS badge_names
FROM {join_product_names("product_details")} d LEFT JOIN sellers ON sellers.seller_id = d.seller_id
"""

EXPORT_LATEST_SNAPSHOT = _build_snapshot_query(
    _latest_with_ties("price_history"),
    _latest_with_ties("sales_history"),
    _latest_with_ties("rating_history"),
    "product_details",
)

PRODUCT_SNAPSHOT = _build_snapshot_query(
    latest("price_history"),
    latest("sales_history"),
    latest("rating_history"),
    latest("product_details"),
)
