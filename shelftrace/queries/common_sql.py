"""Builders for DuckDB SQL fragments shared across query modules."""

from shelftrace.queries import FEATURES_AS_OF


def try_parse_json(expr: str) -> str:
    """Return SQL that parses a string as JSON, or yields null if it is invalid."""
    return f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"


def json_text(expr: str, path: str) -> str:
    """Return SQL for the string at a JSON path, or null if it is missing or not a string."""
    return f"CASE WHEN json_type({expr}, '{path}') = 'VARCHAR' THEN json_extract_string({expr}, '{path}') END"


def json_integer(expr: str, path: str) -> str:
    """Return SQL for the integer at a JSON path, or null if it is missing or not an integer."""
    cast_sql = f"TRY_CAST(json_extract_string({expr}, '{path}') AS BIGINT)"
    return f"CASE WHEN json_type({expr}, '{path}') IN ('BIGINT', 'UBIGINT') THEN {cast_sql} END"


def json_number(expr: str, path: str) -> str:
    """Return SQL for the number at a JSON path, or null if it is missing or not numeric."""
    cast_sql = f"TRY_CAST(json_extract_string({expr}, '{path}') AS DOUBLE)"
    return f"CASE WHEN json_type({expr}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {cast_sql} END"


def json_list(expr: str, path: str) -> str:
    """Return SQL for the array elements at a JSON path, or an empty list if it is missing or not an array."""
    return f"(CASE WHEN json_type({expr}, '{path}') = 'ARRAY' THEN json_extract({expr}, '{path}[*]') ELSE [] END)"


def json_size(expr: str) -> str:
    """Return SQL that counts top-level array elements or object keys, yielding 0 for other types."""
    when_clauses = f"WHEN 'ARRAY' THEN json_array_length({expr}) WHEN 'OBJECT' THEN len(json_keys({expr}))"
    return f"(CASE json_type({expr}) {when_clauses} ELSE 0 END)::BIGINT"


def null_if_blank(expr: str) -> str:
    """Return SQL that converts a string to null if it is empty or only Unicode whitespace."""
    return rf"CASE WHEN regexp_matches({expr}, '[^\s\x0B\x85\p{{Z}}]') THEN {expr} END"


def badge_codes(badges: str) -> str:
    """Return SQL that extracts the string codes from a parsed badge array."""
    return f"list_filter([{json_text('b', '$.code')} FOR b IN {json_list(badges, '$')}], lambda c: c IS NOT NULL)"


def latest(history_table: str, condition: str = "true") -> str:
    """Return a subquery for the latest row per product that matches ``condition``, ignoring null timestamps."""
    return f"""(
    SELECT * FROM {history_table} WHERE crawl_timestamp IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY crawl_timestamp DESC, id DESC) = 1)"""


def with_slot_columns(history_table: str) -> str:
    """Return a subquery that adds the business date and time slot (``crawl_section``) to a history table."""
    return f"""(
    SELECT *, crawl_timestamp::DATE - (crawl_timestamp::TIME < TIME '01:00')::INT AS date,
        CASE WHEN crawl_timestamp::TIME BETWEEN TIME '10:00' AND TIME '13:00' THEN '10h-13h'
             WHEN crawl_timestamp::TIME BETWEEN TIME '15:30' AND TIME '17:30' THEN '15h30-17h30'
             WHEN crawl_timestamp::TIME >= TIME '20:30' OR crawl_timestamp::TIME <= TIME '01:00' THEN '20h30-1h'
        END AS crawl_section
    FROM {history_table})"""


def join_product_names(history_table: str) -> str:
    """Return a subquery that inner-joins a history table to ``products`` to add product and category names."""
    return f"""(
    SELECT h.id, h.product_id, p.name AS product_name, p.category_name, h.* EXCLUDE (id, product_id)
    FROM {history_table} h JOIN products p ON p.id = h.product_id)"""


def target(products_table: str = "products", sales_table: str = "sales_history") -> str:
    """Return a subquery for each product's opening and closing cumulative sales and its units sold."""
    return f"""(
    SELECT p.id AS product_id, p.name, p.created_at, p.category_id, coalesce(opening, 0) AS qty_old,
        coalesce(closing, opening, 0) AS qty_new, qty_new - qty_old AS quantity_sold_in_period
    FROM {products_table} p
    LEFT JOIN (SELECT product_id, max(all_time_quantity_sold) AS opening FROM {sales_table}
               WHERE crawl_timestamp::DATE = (SELECT min(crawl_timestamp)::DATE FROM {sales_table}) GROUP BY 1
    ) o ON o.product_id = p.id
    LEFT JOIN (SELECT product_id, max(all_time_quantity_sold) AS closing FROM {sales_table}
               WHERE crawl_timestamp = (SELECT max(crawl_timestamp) FROM {sales_table}) GROUP BY 1
    ) c ON c.product_id = p.id)"""


def features(prefix: str = "", as_of: object = FEATURES_AS_OF) -> str:
    """Return a subquery that builds the feature table from the tables whose names start with ``prefix``."""
    return f"""(
    SELECT product_id, name, created_at, qty_old, qty_new, quantity_sold_in_period, price_old, price_new,
        round_even(change * 100 * 100, 0) / 100 + 0 AS price_change_rate,
        CASE WHEN qty_old <= 0 OR change = 0 OR (price_old = 0 AND price_new <> 0) THEN 0
             ELSE round_even(quantity_sold_in_period / qty_old / change * 100, 0) / 100 + 0 END AS price_elasticity,
        reviews AS review_count,
        round_even(reviews / if(age = 0, 1, age) * 100, 0) / 100 + 0 AS review_density
    FROM (
        SELECT *, (price_new - price_old) / nullif(price_old, 0) AS change, coalesce(most_reviews, 0) AS reviews,
            floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(created_at)) / 86400e6) AS age
        FROM {target(f"{prefix}products", f"{prefix}sales_history")}
        LEFT JOIN (SELECT product_id, first(price ORDER BY crawl_timestamp NULLS LAST, id) AS price_old,
                       last(price ORDER BY crawl_timestamp NULLS LAST, id) AS price_new
                   FROM {prefix}price_history GROUP BY 1) USING (product_id)
        LEFT JOIN (SELECT product_id, max(review_count) AS most_reviews FROM {prefix}rating_history GROUP BY 1
        ) USING (product_id)))"""
