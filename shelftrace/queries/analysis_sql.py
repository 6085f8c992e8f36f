"""DuckDB reference SQL for the price, sales and market analysis queries."""

from shelftrace.queries.common_sql import (
    badge_codes,
    null_if_blank,
    json_text,
    latest,
    try_parse_json,
    with_slot_columns,
    target,
)

_PRODUCT_CATEGORIES = "(SELECT id AS product_id, category_id FROM products)"

_DAILY_COUNTERS = """(
    SELECT product_id, crawl_timestamp::DATE AS day, max(all_time_quantity_sold) AS counter
    FROM sales_history WHERE crawl_timestamp IS NOT NULL AND all_time_quantity_sold IS NOT NULL GROUP BY 1, 2)"""

_COUNTER_READINGS = """(
    SELECT product_id, crawl_timestamp AS read_at, max(all_time_quantity_sold) AS counter
    FROM sales_history WHERE crawl_timestamp IS NOT NULL AND all_time_quantity_sold IS NOT NULL GROUP BY 1, 2)"""

_PRICES_WITH_PREVIOUS = """(
    SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY seen_at) AS previous_price
    FROM (SELECT product_id, crawl_timestamp AS seen_at, arg_min(price, id) AS price
          FROM price_history WHERE crawl_timestamp IS NOT NULL GROUP BY 1, 2))"""


def _earliest_per_slot(table: str, columns: str) -> str:
    return f"""(
    SELECT product_id, date AS business_date, crawl_section, {columns} FROM {with_slot_columns(table)}
    WHERE crawl_section IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, date, crawl_section ORDER BY crawl_timestamp, id) = 1)"""


def _counter_at(as_of: str) -> str:
    return f"(SELECT arg_max(counter, read_at) FROM readings r WHERE r.product_id = s.product_id AND read_at <= {as_of})"


PRICE_OUTLIERS = """
SELECT id, product_id, crawl_timestamp, price, median_price, if(price > 3 * median_price, 'high', 'low') AS direction
FROM (SELECT *, median(price) OVER (PARTITION BY product_id) AS median_price FROM price_history)
WHERE price > 3 * median_price OR 3 * price < median_price
"""

PRICE_INTERVALS = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (price IS DISTINCT FROM previous_price) OVER (PARTITION BY product_id ORDER BY seen_at)
        AS interval_no
    FROM {_PRICES_WITH_PREVIOUS}),
intervals AS (
    SELECT product_id, price, min(seen_at) AS valid_from, count(*) AS sightings
    FROM numbered GROUP BY product_id, price, interval_no)
SELECT product_id, valid_from, lead(valid_from) OVER w AS valid_to, price, sightings,
    lag(price) OVER w AS previous_price,
    100 * (price - previous_price) / nullif(previous_price, 0) AS change_rate
FROM intervals WINDOW w AS (PARTITION BY product_id ORDER BY valid_from)
"""

PRICE_CHANGE_RESPONSE = f"""
WITH readings AS {_COUNTER_READINGS}
SELECT product_id, seen_at AS changed_at, previous_price AS price_before, price AS price_after,
    {_counter_at("seen_at")} - {_counter_at("seen_at - INTERVAL 72 HOUR")} AS units_before,
    CASE WHEN EXISTS (FROM readings r WHERE r.product_id = s.product_id AND read_at >= seen_at + INTERVAL 72 HOUR)
         THEN {_counter_at("seen_at + INTERVAL 72 HOUR")} - {_counter_at("seen_at")} END AS units_after
FROM {_PRICES_WITH_PREVIOUS} s WHERE price <> previous_price
"""

CATEGORY_PRICE_ELASTICITY = f"""
WITH counters AS {_DAILY_COUNTERS},
lowest AS (
    SELECT product_id, crawl_timestamp::DATE AS day, min(price) AS price FROM price_history
    WHERE price > 0 AND id NOT IN (SELECT id FROM ({PRICE_OUTLIERS})) GROUP BY 1, 2),
points AS (
    SELECT category_id, product_id, ln(price) - avg(ln(price)) OVER w AS x, ln(units) - avg(ln(units)) OVER w AS y,
        min(price) OVER w < max(price) OVER w AS varies
    FROM (SELECT a.product_id, a.day, a.counter - b.counter AS units
          FROM counters a JOIN counters b ON b.product_id = a.product_id AND b.day = a.day - 1)
    JOIN lowest USING (product_id, day) JOIN {_PRODUCT_CATEGORIES} USING (product_id)
    WHERE units > 0 WINDOW w AS (PARTITION BY product_id))
SELECT category_id, count(DISTINCT product_id) AS product_count, count(*) AS point_count,
    CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM points GROUP BY 1
"""

OBSERVATION_PANEL = f"""
SELECT product_id, business_date, crawl_section, category_id, price, discount_rate, all_time_quantity_sold,
    rating_average, review_count, seller_id
FROM {_earliest_per_slot("price_history", "price, discount_rate")}
FULL JOIN {_earliest_per_slot("sales_history", "all_time_quantity_sold")} USING (product_id, business_date, crawl_section)
FULL JOIN {_earliest_per_slot("rating_history", "rating_average, review_count")} USING (product_id, business_date, crawl_section)
FULL JOIN {_earliest_per_slot("product_details", "seller_id")} USING (product_id, business_date, crawl_section)
JOIN {_PRODUCT_CATEGORIES} USING (product_id)
"""

DAILY_PRODUCT_PANEL = f"""
WITH counters AS {_DAILY_COUNTERS},
dates AS (
    SELECT product_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS sales_date
    FROM counters GROUP BY 1),
closing AS (
    SELECT product_id, crawl_timestamp::DATE AS day, last(price ORDER BY crawl_timestamp, id) AS price
    FROM price_history WHERE crawl_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT d.product_id, sales_date, c.day = sales_date AS observed, counter,
    counter - lag(counter) OVER (PARTITION BY d.product_id ORDER BY sales_date) AS units, price
FROM dates d
ASOF JOIN counters c ON c.product_id = d.product_id AND c.day <= sales_date
ASOF LEFT JOIN closing p ON p.product_id = d.product_id AND p.day <= sales_date
"""

CATEGORY_SALES_TREND = f"""
WITH days AS (
    SELECT category_id, day AS sales_date, count(*) AS product_count, sum(gain)::BIGINT AS units
    FROM (SELECT *, counter - lag(counter) OVER (PARTITION BY product_id ORDER BY day) AS gain FROM {_DAILY_COUNTERS})
    JOIN {_PRODUCT_CATEGORIES} USING (product_id) WHERE gain IS NOT NULL GROUP BY 1, 2)
SELECT *, (sum(units) OVER (w RANGE INTERVAL 6 DAY PRECEDING))::BIGINT AS units_7d,
    (sum(units) OVER w)::BIGINT AS units_to_date
FROM days WINDOW w AS (PARTITION BY category_id ORDER BY sales_date)
"""

CATEGORY_REVENUE = f"""
WITH rises AS (
    SELECT *, counter - lag(counter) OVER w AS rise, lag(read_at) OVER w AS read_before
    FROM {_COUNTER_READINGS} JOIN {_PRODUCT_CATEGORIES} USING (product_id)
    WINDOW w AS (PARTITION BY product_id ORDER BY read_at) QUALIFY rise > 0),
shown AS (
    SELECT product_id, crawl_timestamp, arg_max(price, id) AS price
    FROM price_history WHERE crawl_timestamp IS NOT NULL GROUP BY 1, 2)
SELECT category_id, date_trunc('week', read_at)::DATE AS week_start, sum(rise)::BIGINT AS units,
    coalesce(sum(rise) FILTER (price IS NULL), 0)::BIGINT AS unpriced_units, coalesce(sum(rise * price), 0) AS revenue
FROM rises r ASOF LEFT JOIN shown s ON s.product_id = r.product_id AND s.crawl_timestamp <= r.read_before
GROUP BY 1, 2
"""

CATALOG_CHURN = """
WITH listings AS (
    SELECT *, dense_rank() OVER (ORDER BY day) AS day_no, day = min(day) OVER (PARTITION BY product_id) AS is_new
    FROM (SELECT DISTINCT product_id, crawl_timestamp::DATE AS day
          FROM price_history WHERE crawl_timestamp IS NOT NULL))
SELECT max(day) AS listing_date, count(day) AS listed_count, count(*) FILTER (is_new) AS new_count,
    count(day) FILTER (was_listed) AS kept_count, count(*) FILTER (NOT is_new AND was_listed IS NULL) AS returned_count,
    count(*) FILTER (day IS NULL) AS dropped_count
FROM listings FULL JOIN (SELECT product_id, day_no + 1 AS day_no, true AS was_listed FROM listings)
    USING (product_id, day_no)
GROUP BY day_no HAVING count(day) > 0
"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT product_id, category_id, row_number() OVER (w ORDER BY quantity_sold_in_period DESC, product_id) AS sales_rank,
    name, quantity_sold_in_period,
    quantity_sold_in_period / nullif(greatest(sum(quantity_sold_in_period) OVER w, 0), 0) AS category_share
FROM {target()} WINDOW w AS (PARTITION BY category_id) QUALIFY sales_rank <= 10
"""

SELLER_SCORECARD = f"""
WITH offers AS (
    SELECT product_id, seller_id, category_id, quantity_sold_in_period, rating_average
    FROM {target()} JOIN {latest("product_details")} USING (product_id)
    LEFT JOIN {latest("rating_history")} USING (product_id))
SELECT seller_id, seller_name, seller_total_follower, count(product_id) AS product_count,
    count(DISTINCT category_id) AS category_count, coalesce(sum(quantity_sold_in_period), 0)::BIGINT AS units_sold,
    avg(rating_average) FILTER (rating_average > 0) AS mean_rating
FROM sellers LEFT JOIN offers USING (seller_id) GROUP BY 1, 2, 3
"""

BRAND_SHARE = f"""
WITH named AS (
    SELECT category_id, quantity_sold_in_period, {json_text(try_parse_json("brand"), "$.name")} AS label,
        CASE WHEN label = 'Book' THEN {json_text(try_parse_json("brand"), "$.authors[0].name")} END AS author
    FROM {target()} LEFT JOIN {latest("product_details")} USING (product_id)),
brands AS (
    SELECT category_id, coalesce({null_if_blank("author")}, {null_if_blank("label")}, 'unknown_brand') AS brand_name,
        count(*) AS product_count, sum(quantity_sold_in_period)::BIGINT AS units_sold
    FROM named GROUP BY 1, 2)
SELECT *, units_sold / nullif(greatest(sum(units_sold) OVER (PARTITION BY category_id), 0), 0) AS category_share
FROM brands
"""

BADGE_SALES = f"""
WITH badged AS (
    SELECT quantity_sold_in_period AS units, list_distinct({badge_codes(try_parse_json("badges"))}) AS codes
    FROM {target()} LEFT JOIN {latest("product_details")} USING (product_id))
SELECT badge_code, count(*) AS product_count, sum(units)::BIGINT AS units_sold, avg(units) AS mean_units_with,
    (SELECT avg(units) FROM badged WHERE NOT list_contains(codes, badge_code)) AS mean_units_without
FROM (SELECT units, unnest(codes) AS badge_code FROM badged) GROUP BY 1
"""

DISCOUNT_BAND_SALES = f"""
SELECT category_id, (floor(discount_rate / 10) * 10)::BIGINT AS band_start, count(*) AS product_count,
    sum(quantity_sold_in_period)::BIGINT AS units_sold, median(quantity_sold_in_period) AS median_units
FROM {target()} JOIN {latest("price_history", "discount_rate IS NOT NULL")} USING (product_id) GROUP BY 1, 2
"""

SELLER_RIVAL_GROUPS = """
WITH RECURSIVE offers AS (SELECT DISTINCT product_id, seller_id FROM product_details WHERE seller_id <> 0),
reachable(seller_id, rival) AS (
    SELECT seller_id, seller_id FROM offers
    UNION
    SELECT r.seller_id, b.seller_id
    FROM reachable r JOIN offers a ON a.seller_id = r.rival JOIN offers b ON b.product_id = a.product_id)
SELECT r.seller_id, min(rival) AS group_id, count(DISTINCT rival) AS group_sellers,
    count(DISTINCT product_id) AS group_products
FROM reachable r JOIN offers o ON o.seller_id = r.rival GROUP BY 1
"""

COUNTER_FALLS = f"""
SELECT *, CASE WHEN next_counter IS NULL THEN 'undecided' WHEN next_counter < previous_counter THEN 'recount'
               ELSE 'glitch' END AS kind
FROM (SELECT product_id, read_at AS crawl_timestamp, counter, lag(counter) OVER w AS previous_counter,
          lead(counter) OVER w AS next_counter
      FROM {_COUNTER_READINGS} WINDOW w AS (PARTITION BY product_id ORDER BY read_at))
WHERE counter < previous_counter
"""

SELLER_CHANGES = """
SELECT *, lag(seller_id) OVER w AS previous_seller_id, lag(crawl_timestamp) OVER w AS previous_time
FROM (SELECT product_id, crawl_timestamp, arg_min(seller_id, id) AS seller_id
      FROM product_details WHERE crawl_timestamp IS NOT NULL AND seller_id <> 0 GROUP BY 1, 2)
WINDOW w AS (PARTITION BY product_id ORDER BY crawl_timestamp) QUALIFY seller_id <> previous_seller_id
"""
