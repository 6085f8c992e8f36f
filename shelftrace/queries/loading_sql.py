"""DuckDB SQL equivalents of the queries that inspect and load run files."""

from shelftrace.queries import LOADED_AT, REFRESH_AS_OF
from shelftrace.queries.common_sql import (
    features,
    json_integer,
    json_list,
    json_number,
    json_size,
    json_text,
    try_parse_json,
)
from shelftrace.queries.exports_sql import EXPORT_PRODUCT_DETAILS, author_names
from shelftrace.schemas import HISTORY_TABLES

_LOADED_AT = f"TIMESTAMP '{LOADED_AT}'"
_SELLER = "$.seller_info_enriched"


def _parse_timestamp_sql(path: str) -> str:
    text_sql = json_text("doc", path)
    return rf"TRY_CAST(regexp_extract({text_sql}, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP)"


def _extract_json_sql(key: str) -> str:
    return f"if(json_type(d, '$.{key}') = 'NULL', 'null', json_extract(d, '$.{key}')::VARCHAR)"


def _non_empty_json_sql(key: str) -> str:
    return f"""CASE WHEN {_extract_json_sql(key)} NOT IN ('null', '""', '[]', '{{}}') THEN {_extract_json_sql(key)} END"""


def _counter(path: str) -> str:
    return f"if(json_type(d, '{path}') IS NULL, 0, {json_integer('d', path)})"


def build_items_cte(file_order: str = "load_rank") -> str:
    """Return the ``files``, ``entries``, ``items`` and ``merged_products`` CTEs for a load in ``file_order``."""
    return rf"""
WITH named AS (
    SELECT *, try_strptime(regexp_extract(file_name, '\d{{8}}_\d{{6}}'), '%Y%m%d_%H%M%S') AS stamp,
        {try_parse_json("file_text")} AS doc,
        coalesce(json_type(doc) = 'OBJECT' AND coalesce(json_type(doc, '$.all_products'), 'ARRAY') = 'ARRAY', false)
            AS readable
    FROM run_files WHERE file_name GLOB 'parallel_crawl_results_*.json'),
files AS (
    SELECT *, coalesce(stamp, modified_at) AS file_time,
        row_number() OVER (ORDER BY coalesce(stamp, modified_at), file_name) AS load_rank,
        CASE WHEN readable THEN {json_list("doc", "$.all_products")} END AS flat,
        CASE WHEN readable THEN {_parse_timestamp_sql("$.start_time")} END AS start_time
    FROM named),
entries AS (
    SELECT *, json_extract(e, '$.details') AS d, {json_text("e", "$.product_id")} AS listed_id,
        CASE WHEN json_extract(e, '$.success')::VARCHAR IS DISTINCT FROM 'true' THEN 'unsuccessful'
             WHEN json_type(d) IS DISTINCT FROM 'OBJECT' OR json_type(d, '$.quantity_sold') <> 'OBJECT'
                 OR json_type(d, '{_SELLER}') <> 'OBJECT' THEN 'malformed'
             WHEN {json_integer("d", "$.id")} IS NULL THEN 'no_id'
             WHEN {json_text("d", "$.name")} IS NULL THEN 'no_name'
             WHEN {json_number("d", "$.price")} IS NULL THEN 'no_price'
             WHEN {_counter("$.quantity_sold.value")} IS NULL THEN 'no_quantity' END AS reason
    FROM (SELECT file_name, modified_at, load_rank, start_time, unnest(flat) AS e, unnest(range(len(flat))) AS item_pos
          FROM files)),
items AS (
    SELECT *, row_number() OVER (ORDER BY {file_order}, item_pos) AS item_no,
        {json_integer("d", "$.id")} AS product_id, {json_text("d", "$.name")} AS name,
        {json_text("d", "$.short_description")} AS short_description, {json_text("d", "$.url_key")} AS url_key,
        {json_integer("e", "$.category_id")} AS category_id, {json_text("e", "$.category_name")} AS category_name,
        {json_number("d", "$.price")} AS price, {json_number("d", "$.original_price")} AS original_price,
        {json_number("d", "$.discount")} AS discount, {json_integer("d", "$.discount_rate")} AS discount_rate,
        {_counter("$.quantity_sold.value")} AS quantity_sold,
        {_counter("$.all_time_quantity_sold")} AS all_time_quantity_sold,
        {json_number("d", "$.rating_average")} AS rating_average, {json_integer("d", "$.review_count")} AS review_count,
        {json_integer("d", f"{_SELLER}.id")} AS seller_id, {json_text("d", f"{_SELLER}.name")} AS seller_name,
        {json_text("d", f"{_SELLER}.link")} AS seller_url
    FROM entries WHERE reason IS NULL),
merged_products AS (
    SELECT * FROM products WHERE id NOT IN (SELECT product_id FROM items)
    UNION ALL
    SELECT product_id, name, short_description, url_key, category_id, category_name, {_LOADED_AT}
    FROM items QUALIFY item_no = max(item_no) OVER (PARTITION BY product_id))"""


def build_appended_history_sql(history_table: str, column: str) -> str:
    """Return a subquery for one metric column of a history table with the loaded items appended."""
    return f"""(
    SELECT id, product_id, {column}, crawl_timestamp FROM {history_table}
    UNION ALL
    SELECT item_no + (SELECT coalesce(max(id), 0) FROM {history_table}), product_id, {column}, start_time FROM items)"""


RUN_MANIFEST = f"""{build_items_cte()}
SELECT file_name, file_time, stamp IS NOT NULL AS time_from_name, load_rank, readable, len(flat) AS entry_count,
    start_time
FROM files
"""

READ_RUNS = f"""{build_items_cte()}
SELECT file_name, start_time, {_parse_timestamp_sql("$.end_time")} AS end_time,
    {json_number("doc", "$.duration_seconds")} AS duration_seconds,
    {json_number("doc", "$.overall_speed")} AS overall_speed,
    {json_integer("doc", "$.stats.total_categories")} AS total_categories,
    {json_integer("doc", "$.stats.total_products")} AS total_products,
    {json_integer("doc", "$.stats.successful_products")} AS successful_products,
    {json_integer("doc", "$.stats.failed_products")} AS failed_products
FROM files WHERE readable
"""

_BADGES = (
    f"coalesce({_non_empty_json_sql('badges_v3')}, {_non_empty_json_sql('badges')})"
)

FLATTEN_ITEMS = f"""{build_items_cte()}
SELECT file_name, item_pos, product_id, start_time AS crawl_timestamp, category_id, category_name, name,
    short_description, url_key, price, original_price, discount, rating_average, discount_rate, review_count,
    quantity_sold, all_time_quantity_sold, {_non_empty_json_sql("brand")} AS brand, {_BADGES} AS badges,
    seller_id, seller_name, seller_url, {json_integer("d", f"{_SELLER}.total_follower")} AS seller_total_follower
FROM items
"""

UNION_CATEGORY_ITEMS = f"""{build_items_cte()},
lists AS (
    SELECT file_name, unnest(cs) AS c, unnest(range(len(cs))) AS category_pos
    FROM (SELECT file_name, {json_list("doc", "$.categories")} AS cs FROM files WHERE readable)),
listed AS (
    SELECT file_name, c, category_pos, unnest(es) AS e, unnest(range(len(es))) AS entry_pos
    FROM (SELECT *, {json_list("c", "$.products")} AS es FROM lists))
SELECT file_name, category_pos, entry_pos, {json_integer("c", "$.category_id")} AS category_id,
    {json_text("e", "$.product_id")} AS listed_id,
    json_extract(e, '$.success')::VARCHAR IS NOT DISTINCT FROM 'true' AS success
FROM listed
"""

REJECTED_ITEMS = f"""{build_items_cte()}
SELECT file_name, item_pos, listed_id, reason FROM entries WHERE reason IS NOT NULL
UNION ALL SELECT file_name, -1, NULL, 'unreadable_file' FROM files WHERE NOT readable
"""

RUN_DOCUMENT_AUDIT = f"""{build_items_cte()},
lists AS (
    SELECT *, [{json_text("e", "$.product_id")} FOR e IN flat] AS flat_ids,
        flatten([[{json_text("e", "$.product_id")} FOR e IN {json_list("c", "$.products")}]
                 FOR c IN {json_list("doc", "$.categories")}]) AS nested_ids,
        len([e FOR e IN flat IF json_extract(e, '$.success')::VARCHAR = 'true']) AS successes
    FROM files WHERE readable)
SELECT file_name, len(nested_ids) AS nested_entries, len(flat_ids) AS flat_entries,
    nested_ids IS NOT DISTINCT FROM flat_ids AS lists_match,
    (list_count(flat_ids) - list_unique(flat_ids))::BIGINT AS repeated_entries,
    coalesce({json_number("doc", "$.stats.total_products")} = len(flat)
             AND {json_number("doc", "$.stats.successful_products")} = successes, false) AS stats_match
FROM lists
"""

KNOWN_KEYS = f"""{build_items_cte()}
SELECT key_kind, key_id, bool_or(in_table) AS in_store, count(*) FILTER (NOT in_table) AS item_count
FROM (SELECT 'product' AS key_kind, id AS key_id, true AS in_table FROM products
      UNION ALL SELECT 'product', product_id, false FROM items
      UNION ALL SELECT 'seller', seller_id, true FROM sellers
      UNION ALL SELECT 'seller', seller_id, false FROM items WHERE seller_id <> 0)
GROUP BY 1, 2
"""

BUILD_STORE = f"""{build_items_cte()}
SELECT item_no AS id, product_id, start_time AS crawl_timestamp, price, original_price, discount, discount_rate,
    quantity_sold, all_time_quantity_sold, rating_average, review_count, seller_id,
    {_non_empty_json_sql("brand")} AS brand, {_BADGES} AS badges
FROM items
"""

_FLAGGED_ITEMS = """
flagged AS (
    SELECT *,
        item_no = min(item_no) OVER (PARTITION BY product_id) AND product_id NOT IN (SELECT id FROM products) AS is_new,
        item_no = min(item_no) OVER (PARTITION BY seller_id) AND seller_id <> 0
            AND seller_id NOT IN (SELECT seller_id FROM sellers) AS has_new_seller
    FROM items)"""

CLASSIFY_NEW_UPDATED = f"""{build_items_cte()}, {_FLAGGED_ITEMS}
SELECT file_name, item_pos, product_id, if(is_new, 'new', 'updated') AS change FROM flagged
"""

UPDATE_STORE = f"""{build_items_cte()}, {_FLAGGED_ITEMS}
SELECT coalesce(file_name, 'TOTAL') AS file_name,
    CASE WHEN file_name IS NULL THEN 'total' WHEN bool_and(readable) THEN 'loaded' ELSE 'unreadable' END AS status,
    count(item_no) AS stored_items, count(entries.reason) AS failed_items, count(*) FILTER (is_new) AS new_items,
    count(*) FILTER (NOT is_new) AS updated_items, count(*) FILTER (has_new_seller) AS new_sellers
FROM files LEFT JOIN entries USING (file_name) LEFT JOIN flagged USING (file_name, item_pos)
GROUP BY ROLLUP (file_name)
"""

_HISTORY_GROWTH = "".join(
    f"""
    UNION ALL SELECT '{table}', count(*), (SELECT count(*) FROM chosen), 0,
        coalesce(max(id) + (SELECT count(*) FROM chosen), (SELECT nullif(count(*), 0) FROM chosen)) FROM {table}"""
    for table in HISTORY_TABLES
)

UPDATE_STORE_LATEST = f"""{build_items_cte()},
chosen AS (SELECT * FROM items WHERE load_rank = (SELECT max(load_rank) FROM files)),
growth(table_name, rows_before, rows_added, rows_replaced, max_id) AS (
    SELECT 'products', count(id), count(*) - count(id), count(id + product_id), max(coalesce(id, product_id))
    FROM products FULL JOIN (SELECT DISTINCT product_id FROM chosen) ON id = product_id
    UNION ALL SELECT 'sellers', count(seller_id), count(*) - count(seller_id), 0, max(coalesce(seller_id, seen))
    FROM sellers FULL JOIN (SELECT DISTINCT seller_id AS seen FROM chosen WHERE seller_id <> 0) ON seller_id = seen
    {_HISTORY_GROWTH})
SELECT table_name, (SELECT arg_max(file_name, load_rank) FROM files) AS file_name, rows_before,
    rows_before + rows_added AS rows_after, rows_replaced, max_id
FROM growth
"""

REFRESH_END_TO_END = f"""{build_items_cte()},
merged_price_history AS {build_appended_history_sql("price_history", "price")},
merged_sales_history AS {build_appended_history_sql("sales_history", "all_time_quantity_sold")},
merged_rating_history AS {build_appended_history_sql("rating_history", "review_count")}
SELECT * FROM {features("merged_", REFRESH_AS_OF)}
"""

UPSERT_PRODUCTS = f"{build_items_cte()} SELECT * FROM merged_products"

INSERT_NEW_SELLERS = f"""{build_items_cte()}, {_FLAGGED_ITEMS}
SELECT * FROM sellers
UNION ALL
SELECT seller_id, seller_name, seller_url, {json_integer("d", f"{_SELLER}.total_follower")}, {_LOADED_AT}
FROM flagged WHERE has_new_seller
"""

UPSERT_SELLERS = f"""{build_items_cte()}
SELECT * FROM sellers WHERE seller_id NOT IN (SELECT seller_id FROM items WHERE seller_id <> 0)
UNION ALL
SELECT seller_id, seller_name, seller_url, {_counter(f"{_SELLER}.total_follower")}, {_LOADED_AT}
FROM items WHERE seller_id <> 0 QUALIFY item_no = max(item_no) OVER (PARTITION BY seller_id)
"""

APPEND_HISTORY = f"""{build_items_cte()}
SELECT item_no + (SELECT coalesce(max(id), 0) FROM price_history) AS id, product_id, price, original_price, discount,
    discount_rate, coalesce(start_time, {_LOADED_AT}) AS crawl_timestamp
FROM items
"""

APPEND_CRAWL_LOG = f"""{build_items_cte()}
SELECT row_number() OVER (ORDER BY load_rank) AS id, file_name, 'catalog_poll' AS crawl_type, start_time,
    {_parse_timestamp_sql("$.end_time")} AS end_time,
    coalesce({json_integer("doc", "$.stats.successful_products")}, 0) AS products_count,
    coalesce({json_integer("doc", "$.stats.failed_products")}, 0) AS errors_count,
    CASE WHEN errors_count <= 0 THEN 'completed' WHEN products_count > 0 THEN 'partial' ELSE 'failed' END AS status,
    CASE WHEN errors_count > 0 THEN errors_count || ' listed products could not be fetched' END AS error_message,
    list_filter([{json_integer("c", "$.category_id")} FOR c IN {json_list("doc", "$.categories")}],
                lambda id: id IS NOT NULL)::VARCHAR AS categories_crawled
FROM files WHERE start_time IS NOT NULL
"""

LOAD_FULL_DETAILS = f"""{build_items_cte()}
SELECT file_name, item_pos, product_id, seller_id, coalesce(start_time, {_LOADED_AT}) AS crawl_timestamp,
    {_non_empty_json_sql("authors")} IS NOT NULL AND {_non_empty_json_sql("brand.name")} IS NULL AS from_authors,
    if(from_authors, '{{"name": "Book", "authors": ' || {_extract_json_sql("authors")} || '}}', {_non_empty_json_sql("brand")}) AS brand,
    coalesce({_extract_json_sql("categories")}, '{{}}') AS categories, coalesce({_extract_json_sql("specifications")}, '[]') AS specifications,
    coalesce({_non_empty_json_sql("badges_v3")}, {_extract_json_sql("badges")}, '[]') AS badges,
    {json_size("specifications::JSON")} AS spec_count, {json_size("badges::JSON")} AS badge_count
FROM items
"""

LOAD_AND_EXPORT_RICH_DETAILS = f"""
WITH new_products AS ({UPSERT_PRODUCTS}), new_sellers AS ({INSERT_NEW_SELLERS}),
new_details AS (
    SELECT * FROM product_details UNION ALL
    SELECT row_number() OVER (ORDER BY load_rank, item_pos) + (SELECT coalesce(max(id), 0) FROM product_details),
        product_id, brand, categories, specifications, badges, seller_id, crawl_timestamp
    FROM ({LOAD_FULL_DETAILS}) JOIN ({RUN_MANIFEST}) USING (file_name))
SELECT id, product_id, product_name, category_name, seller_id, seller_name, seller_total_follower, crawl_timestamp,
    brand_name, {author_names("brand")} AS authors, spec_count, badge_count, badge_names
FROM (WITH products AS (FROM new_products), sellers AS (FROM new_sellers), product_details AS (FROM new_details)
      {EXPORT_PRODUCT_DETAILS})
"""
