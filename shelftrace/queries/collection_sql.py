"""DuckDB SQL equivalents of the queries over stored API responses."""

from shelftrace.queries.common_sql import (
    json_integer,
    json_list,
    json_number,
    json_text,
    try_parse_json,
)

_FOLLOWING_JSON_PATH = "$.data.following"

_OUTCOMES_CTE = f"""
WITH RECURSIVE usable_pages AS (
    SELECT run_id, category_id, page, {json_list("doc", "$.data")} AS entries,
        coalesce({json_integer("doc", "$.paging.current_page")}, page)
            >= coalesce({json_integer("doc", "$.paging.last_page")}, page) AS is_last
    FROM (SELECT DISTINCT *, {try_parse_json("body")} AS doc FROM listing_pages)
    WHERE status = 200 AND len(entries) > 0 AND category_id IN (SELECT id FROM categories)),
read_pages AS (
    SELECT *, 0::BIGINT AS taken FROM usable_pages WHERE page = 1
    UNION ALL
    SELECT n.*, r.taken + len(r.entries)
    FROM read_pages r JOIN usable_pages n ON (n.run_id, n.category_id, n.page) = (r.run_id, r.category_id, r.page + 1)
    WHERE NOT r.is_last),
listed AS (
    SELECT run_id, category_id, slot, page, json_extract_string(entry, '$.id') AS product_id
    FROM (SELECT *, unnest(entries) AS entry, taken + unnest(range(1, len(entries) + 1)) AS slot FROM read_pages)
    WHERE slot <= 250),
answers AS (
    SELECT DISTINCT run_id, product_id, fetched_at,
        CASE WHEN status = 200 AND json_type({try_parse_json("body")}) = 'OBJECT' THEN body END::JSON AS doc
    FROM product_responses),
outcomes AS (
    SELECT run_id, category_id, slot, c.name AS category_name, product_id,
        coalesce(len(json_keys(doc)) > 0, false) AS success, {json_integer("doc", "$.id")} AS details_id,
        {json_text("doc", "$.name")} AS name, {json_number("doc", "$.price")} AS price, fetched_at
    FROM listed JOIN categories c ON c.id = category_id LEFT JOIN answers USING (run_id, product_id))"""

LISTING_PRODUCT_IDS = f"{_OUTCOMES_CTE} SELECT * FROM listed"

FETCH_OUTCOMES = f"{_OUTCOMES_CTE} SELECT * EXCLUDE (fetched_at) FROM outcomes"

ENRICH_SELLERS = f"""{_OUTCOMES_CTE},
followers AS (
    SELECT DISTINCT run_id, seller_id,
        CASE WHEN json_type(doc, '$.data') IS NULL THEN 0
             WHEN json_type(doc, '$.data') <> 'OBJECT' THEN NULL
             WHEN json_type(doc, '{_FOLLOWING_JSON_PATH}') IS NULL THEN 0
             WHEN json_type(doc, '{_FOLLOWING_JSON_PATH}') <> 'OBJECT' THEN NULL
             WHEN json_type(doc, '{_FOLLOWING_JSON_PATH}.total_follower') IS NULL THEN 0
             ELSE {json_integer("doc", f"{_FOLLOWING_JSON_PATH}.total_follower")} END AS total_follower
    FROM (SELECT *, {try_parse_json("body")} AS doc FROM follower_responses)
    WHERE status = 200 AND json_type(doc) = 'OBJECT' AND seller_id <> 0),
offers AS (
    SELECT run_id, product_id, {json_integer("seller", "$.id")} AS seller_id,
        {json_text("seller", "$.name")} AS seller_name, {json_integer("seller", "$.store_id")} AS store_id,
        {json_text("seller", "$.link")} AS seller_link
    FROM (SELECT *, json_extract(doc, '$.current_seller') AS seller FROM answers) WHERE len(json_keys(seller)) > 0)
SELECT offers.*, total_follower FROM offers LEFT JOIN followers USING (run_id, seller_id)
"""

CATEGORY_RUN_STATS = f"""{_OUTCOMES_CTE},
polled AS (SELECT DISTINCT run_id, unnest((SELECT list(id) FROM categories)) AS category_id FROM listing_pages)
SELECT run_id, category_id, c.name AS category_name, coalesce(listed_count, 0) AS total,
    coalesce(fetched_count, 0) AS successful, total - successful AS failed,
    coalesce((epoch_us(greatest(last_page, last_product)) - epoch_us(first_page)) / 1e6, 0) AS duration,
    if(duration > 0, total / duration, 0) AS products_per_second
FROM polled JOIN categories c ON c.id = category_id
LEFT JOIN (SELECT run_id, category_id, min(fetched_at) AS first_page, max(fetched_at) AS last_page
           FROM listing_pages GROUP BY 1, 2) USING (run_id, category_id)
LEFT JOIN (SELECT run_id, category_id, count(*) AS listed_count, count(*) FILTER (success) AS fetched_count,
               max(fetched_at) AS last_product
           FROM outcomes GROUP BY 1, 2) USING (run_id, category_id)
"""

RUN_STATS = f"""{_OUTCOMES_CTE},
spans AS (
    SELECT run_id, min(fetched_at) AS start_time, max(fetched_at) AS end_time
    FROM (SELECT run_id, fetched_at FROM listing_pages UNION ALL SELECT run_id, fetched_at FROM product_responses
          UNION ALL SELECT run_id, fetched_at FROM follower_responses)
    WHERE run_id IN (SELECT run_id FROM listing_pages) GROUP BY 1)
SELECT run_id, start_time, end_time, (SELECT count(*) FROM categories) AS total_categories,
    count(success) AS total_products, count(*) FILTER (success) AS successful_products,
    count(*) FILTER (NOT success) AS failed_products,
    (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS duration_seconds,
    if(duration_seconds > 0, total_products / duration_seconds, 0) AS overall_speed
FROM spans LEFT JOIN outcomes USING (run_id) GROUP BY 1, 2, 3
"""

ASSEMBLE_RUN_DOCUMENTS = RUN_STATS
