"""DuckDB SQL equivalents of the profiling and data quality queries."""

from shelftrace.queries.common_sql import with_slot_columns, join_product_names
from shelftrace.schemas import (
    CATALOG,
    DOUBLE,
    HISTORY_TABLES,
    LONG,
    TEXT,
    TIME,
    get_columns_by_type,
)

DESCRIBE_NUMERIC_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value
FROM (SELECT {name}::DOUBLE AS x FROM {table})"""
    for table, schema in CATALOG.items()
    for name in get_columns_by_type(schema, LONG, DOUBLE)
)

DESCRIBE_TEXT_COLUMNS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
    count(*) AS distinct_count, first(x ORDER BY n DESC, x) AS top_value, max(n) AS top_count
FROM (SELECT {name} AS x, count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY 1)"""
    for table, schema in CATALOG.items()
    for name in get_columns_by_type(schema, TEXT)
)

_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS row_count, count(*) - count({field.name}) AS null_count,
        min(time) AS min_time, max(time) AS max_time
    FROM (SELECT *, {field.name if field.dataType == TIME else "NULL::TIMESTAMP"} AS time FROM {table})"""
    for table, schema in CATALOG.items()
    for field in schema
)

NULL_COUNTS = f"""
SELECT * EXCLUDE (min_time, max_time),
    row_number() OVER (PARTITION BY table_name ORDER BY null_count DESC, column_name) AS null_rank, min_time, max_time
FROM ({_COLUMN_PROFILES})
"""

TABLE_SUMMARY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, {len(schema)}::BIGINT AS column_count,
    '{", ".join(field.simpleString() for field in schema)}' AS column_types,
    min({timestamp_col}) AS min_time, max({timestamp_col}) AS max_time
FROM {table}"""
    for table, schema in CATALOG.items()
    for timestamp_col in get_columns_by_type(schema, TIME)
)

LATEST_PER_PRODUCT = """
SELECT * FROM price_history QUALIFY crawl_timestamp = max(crawl_timestamp) OVER (PARTITION BY product_id)
"""

_ALL_OBSERVATIONS = " UNION ".join(
    f"SELECT product_id, crawl_timestamp FROM {table}" for table in HISTORY_TABLES
)
_UNKNOWN_SELLER = "seller_id <> 0 AND seller_id NOT IN (SELECT seller_id FROM sellers)"

STORE_INTEGRITY_AUDIT = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(*) - count(crawl_timestamp) AS undated_rows,
    count(*) FILTER (product_id NOT IN (SELECT id FROM products)) AS orphan_rows,
    (SELECT count(*) FROM products WHERE id NOT IN (SELECT product_id FROM {table})) AS products_without_rows,
    count(*) FILTER ({_UNKNOWN_SELLER if table == "product_details" else "false"}) AS unknown_seller_rows,
    (SELECT count(crawl_timestamp) FROM ({_ALL_OBSERVATIONS} EXCEPT SELECT product_id, crawl_timestamp FROM {table}))
        AS missing_sightings
FROM {table}""" for table in HISTORY_TABLES)

PRODUCTS_BY_CATEGORY = """
SELECT *, row_number() OVER (ORDER BY id) AS row_no FROM products
WHERE category_id = (SELECT category_id FROM products WHERE category_id IS NOT NULL
                     GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""

PRODUCT_DAY_LOOKUP = f"""
WITH known AS {with_slot_columns(join_product_names("price_history"))},
busiest AS (SELECT product_id AS product, crawl_timestamp::DATE AS day FROM known WHERE crawl_timestamp IS NOT NULL
            GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT known.* EXCLUDE (category_name, date), row_number() OVER (ORDER BY crawl_timestamp, id) AS row_no
FROM known JOIN busiest ON product_id = product AND crawl_timestamp::DATE = day
"""
