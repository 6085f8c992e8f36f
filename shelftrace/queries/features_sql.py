"""DuckDB SQL equivalents of the sales target and feature queries."""

from shelftrace.queries.analysis_sql import COUNTER_FALLS
from shelftrace.queries.common_sql import features, target

PERIOD_BOUNDS = "SELECT min(crawl_timestamp) AS first_time, max(crawl_timestamp) AS last_time FROM sales_history"

PERIOD_ENDPOINTS = f"""
WITH period AS ({PERIOD_BOUNDS}),
seen AS (
    SELECT product_id,
        max(all_time_quantity_sold) FILTER (crawl_timestamp::DATE = (SELECT first_time::DATE FROM period)) AS opening,
        max(all_time_quantity_sold) FILTER (crawl_timestamp = (SELECT last_time FROM period)) AS closing
    FROM sales_history GROUP BY 1)
SELECT product_id, opening AS qty_old, closing AS qty_new, price_old, price_new,
    if(opening IS NULL, if(closing IS NULL, 'none', 'closing'), if(closing IS NULL, 'opening', 'both')) AS target_basis
FROM {features()} LEFT JOIN seen USING (product_id)
"""

TARGET_VARIABLE = f"SELECT product_id, name, qty_old, qty_new, quantity_sold_in_period FROM {target()}"

RECONCILE_SALES_TARGET = f"""
WITH dropped AS (SELECT * FROM ({COUNTER_FALLS}) WHERE kind <> 'recount'),
kept AS (
    SELECT *, counter - lag(counter) OVER (PARTITION BY product_id ORDER BY crawl_timestamp) AS change
    FROM (SELECT product_id, crawl_timestamp, max(all_time_quantity_sold) AS counter FROM sales_history GROUP BY 1, 2)
    ANTI JOIN dropped USING (product_id, crawl_timestamp) WHERE crawl_timestamp IS NOT NULL AND counter IS NOT NULL),
sums AS (
    SELECT product_id, count(*) AS readings, arg_min(counter, crawl_timestamp) AS first_counter,
        arg_max(counter, crawl_timestamp) AS last_counter, sum(greatest(change, 0))::BIGINT AS rises,
        sum(greatest(-change, 0))::BIGINT AS falls
    FROM kept GROUP BY 1)
SELECT product_id, name, coalesce(readings, 0) AS kept_readings,
    (SELECT count(*) FROM dropped WHERE dropped.product_id = t.product_id) AS dropped_readings, first_counter,
    last_counter, quantity_sold_in_period, coalesce(rises - falls, 0) - quantity_sold_in_period AS endpoint_units,
    coalesce(falls, 0) AS recounted_units, coalesce(rises, 0) AS corrected_units
FROM {target()} t LEFT JOIN sums USING (product_id)
"""

FEATURE_TABLE = f"SELECT * FROM {features()}"

TOP_SELLING_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY quantity_sold_in_period DESC, product_id) AS sales_rank,
    product_id, name, qty_old, qty_new, quantity_sold_in_period, price_old, price_new
FROM {features()} QUALIFY sales_rank <= 10
"""

RATING_PEAKS = """
SELECT product_id, max(review_count) AS review_count, max(rating_average) AS rating_average
FROM rating_history GROUP BY 1
"""
