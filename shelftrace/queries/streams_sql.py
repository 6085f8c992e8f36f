"""DuckDB SQL equivalents of each streaming job's output table after all input has been processed."""

from shelftrace.queries.common_sql import latest, with_slot_columns, target
from shelftrace.queries.loading_sql import build_appended_history_sql, build_items_cte
from shelftrace.queries.series_sql import CLEAN_PRICE_SERIES
from shelftrace.schemas import REQUEST_KEYS

STREAM_INGEST = f"""{build_items_cte("modified_at, file_name")}
SELECT p.id AS product_id, name, category_id, category_name, count(h.id) AS price_rows,
    arg_max(price, h.id) AS last_loaded_price
FROM merged_products p LEFT JOIN {build_appended_history_sql("price_history", "price")} h ON h.product_id = p.id GROUP BY 1, 2, 3, 4
"""

STREAM_CLEAN_PRICE_SERIES = f"""
SELECT product_id, date, crawl_section, id, crawl_timestamp, price, discount_rate FROM ({CLEAN_PRICE_SERIES})
"""

STREAM_PRICE_DROPS = """
WITH fresh AS (
    SELECT * FROM price_history WHERE crawl_timestamp IS NOT NULL
    QUALIFY coalesce(crawl_timestamp > max(crawl_timestamp) OVER (
        PARTITION BY product_id ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true))
SELECT id, product_id, crawl_timestamp, price, lag(price) OVER w AS previous_price,
    lag(crawl_timestamp) OVER w AS previous_time
FROM fresh WINDOW w AS (PARTITION BY product_id ORDER BY id) QUALIFY price > 0 AND 10 * price <= 9 * previous_price
"""

STREAM_CURRENT_STATE = f"""
SELECT product_id, price AS current_price, discount_rate, p.crawl_timestamp AS last_price_update,
    all_time_quantity_sold, s.crawl_timestamp AS last_sales_update,
    rating_average, review_count, r.crawl_timestamp AS last_rating_update
FROM {latest("price_history")} p
FULL JOIN {latest("sales_history")} s USING (product_id)
FULL JOIN {latest("rating_history")} r USING (product_id)
"""

STREAM_SALES_TARGET = (
    f"SELECT product_id, qty_old, qty_new, quantity_sold_in_period FROM {target()}"
)

STREAM_SECTION_COVERAGE = f"""
SELECT date AS business_date, crawl_section, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
    count(DISTINCT crawl_timestamp) AS run_count
FROM {with_slot_columns("price_history")} WHERE crawl_section IS NOT NULL GROUP BY 1, 2
"""

STREAM_FETCH_HEALTH = " UNION ALL ".join(f"""
SELECT '{endpoint}' AS endpoint, time_bucket(INTERVAL 5 MINUTE, fetched_at) AS window_start, count(*) AS request_count,
    count(*) FILTER (status = 200) AS ok_count, count(*) FILTER (status = 429) AS throttled_count,
    count(*) FILTER (status IS NULL) AS unanswered_count, count(*) FILTER (status NOT IN (200, 429)) AS other_count
FROM (SELECT DISTINCT * FROM {endpoint}) GROUP BY 2""" for endpoint in REQUEST_KEYS)
