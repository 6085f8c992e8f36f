"""DuckDB SQL equivalents of the cleaned series queries and their reports."""

from shelftrace.queries.common_sql import with_slot_columns, join_product_names
from shelftrace.schemas import HISTORY_TABLES

_OBSERVATION_PARTITION = "PARTITION BY product_id, date, crawl_section"
_SECTION_COUNTS = """count(*) FILTER (crawl_section = '10h-13h') AS morning_rows,
    count(*) FILTER (crawl_section = '15h30-17h30') AS afternoon_rows,
    count(*) FILTER (crawl_section = '20h30-1h') AS night_rows"""
_KNOWN_PRODUCT_PRICES = with_slot_columns(join_product_names("price_history"))


def _build_series_sql(table: str, window_expr: str) -> str:
    deduplicated_sql = (
        f"(SELECT min(id) AS id, * EXCLUDE (id) FROM {table} GROUP BY ALL)"
    )
    return f"""
SELECT *, crawl_timestamp::DATE AS section_date, strftime(crawl_timestamp, '%H:%M:%S.%f') AS time
FROM {with_slot_columns(join_product_names(deduplicated_sql))} WHERE crawl_section IS NOT NULL QUALIFY {window_expr} = 1
"""


CLEAN_PRICE_SERIES = _build_series_sql(
    "price_history",
    f"row_number() OVER ({_OBSERVATION_PARTITION} ORDER BY crawl_timestamp, id)",
)

CLOSING_SALES_SERIES = _build_series_sql(
    "sales_history",
    f"row_number() OVER ({_OBSERVATION_PARTITION} ORDER BY crawl_timestamp DESC, id DESC)",
)

UNAMBIGUOUS_RATING_SERIES = _build_series_sql(
    "rating_history", f"count(*) OVER ({_OBSERVATION_PARTITION})"
)

REPAIR_REPLAYED_HISTORY = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, id, product_id, crawl_timestamp, copies
FROM (SELECT min(id) AS id, count(*) AS copies, * EXCLUDE (id) FROM {table} GROUP BY ALL)"""
    for table in HISTORY_TABLES
)

SERIES_CLEANING_AUDIT = f"""
WITH known AS {_KNOWN_PRODUCT_PRICES},
usable AS (SELECT * FROM known WHERE crawl_section IS NOT NULL),
different AS (SELECT DISTINCT * EXCLUDE (id) FROM usable),
steps(step_no, step_name, rows_after, rows_changed) AS (
    SELECT 1::BIGINT, 'known_product', count(*), 0 FROM known
    UNION ALL SELECT 2, 'in_section', count(*), 0 FROM usable
    UNION ALL SELECT 3, 'replay_dedup', count(*), 0 FROM different
    UNION ALL SELECT 4, 'night_shift', count(*), count(*) FILTER (hour(crawl_timestamp) = 0) FROM different
    UNION ALL SELECT 5, 'section_dedup', count(DISTINCT (product_id, date, crawl_section)), 0 FROM different)
SELECT step_no, step_name,
    coalesce(lag(rows_after) OVER (ORDER BY step_no), all_rows) AS rows_before,
    rows_after, rows_before - rows_after AS rows_removed, rows_changed
FROM (SELECT *, (SELECT count(*) FROM price_history) AS all_rows FROM steps)
"""

DUPLICATE_CAUSES = f"""
SELECT business_date, crawl_section, row_count, product_count, row_count - variants AS exact_copies,
    variants - polls AS conflicting_listings, polls - product_count AS extra_run_rows
FROM (
    SELECT date AS business_date, crawl_section, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
        count(DISTINCT (product_id, price, original_price, discount, discount_rate, crawl_timestamp)) AS variants,
        count(DISTINCT (product_id, crawl_timestamp)) AS polls
    FROM {with_slot_columns("price_history")} WHERE crawl_section IS NOT NULL GROUP BY 1, 2)
"""

SECTION_DISTRIBUTION = f"""
SELECT label AS crawl_section, count(id) AS row_count, count(DISTINCT product_id) AS product_count
FROM (VALUES ('10h-13h'), ('15h30-17h30'), ('20h30-1h'), ('none'), ('any')) labels(label)
LEFT JOIN (SELECT id, product_id, unnest([crawl_section, if(crawl_section IS NULL, 'none', 'any')]) AS label
           FROM {_KNOWN_PRODUCT_PRICES}) USING (label)
GROUP BY 1
"""

DAILY_SECTION_COVERAGE = f"""
SELECT *, count(*) FILTER (complete) OVER () AS complete_days, count(*) OVER () AS observed_days
FROM (SELECT crawl_timestamp::DATE AS section_date, {_SECTION_COUNTS}, count(DISTINCT crawl_section) = 3 AS complete
      FROM {_KNOWN_PRODUCT_PRICES} WHERE crawl_section IS NOT NULL GROUP BY 1)
"""

DAILY_RECORD_COUNTS = f"SELECT date, {_SECTION_COUNTS}, count(*) AS total_rows FROM ({CLEAN_PRICE_SERIES}) GROUP BY 1"

_ROWS_PER_PRODUCT = (
    f"(SELECT count(*) AS n FROM ({CLEAN_PRICE_SERIES}) GROUP BY product_id)"
)

OBSERVATION_FREQUENCY = f"SELECT n AS observations, count(*) AS product_count FROM {_ROWS_PER_PRODUCT} GROUP BY 1"

OBSERVATION_HISTOGRAM = f"""
WITH counts AS {_ROWS_PER_PRODUCT},
bounds AS (
    SELECT min(n) - if(min(n) = max(n), 0.5, 0) AS lo, max(n) + if(min(n) = max(n), 0.5, 0) AS hi
    FROM counts HAVING count(*) > 0),
bins AS (SELECT unnest(range(1, 51)) AS bin_no, lo, hi FROM bounds)
SELECT bin_no, (lo + (bin_no - 1) * (hi - lo) / 50)::DOUBLE AS bin_low,
    (lo + bin_no * (hi - lo) / 50)::DOUBLE AS bin_high,
    (SELECT count(*) FROM counts
     WHERE (n - lo) * 50 >= (bin_no - 1) * (hi - lo) AND ((n - lo) * 50 < bin_no * (hi - lo) OR bin_no = 50)
    ) AS product_count
FROM bins
"""

MISSED_SECTIONS = f"""
WITH polled AS (SELECT DISTINCT date, crawl_section FROM {with_slot_columns("price_history")} WHERE crawl_section IS NOT NULL),
calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM polled),
missed AS (
    SELECT date, unnest(['10h-13h', '15h30-17h30', '20h30-1h']) AS crawl_section FROM calendar EXCEPT FROM polled)
SELECT date AS business_date, crawl_section, count(*) OVER (PARTITION BY date) = 3 AS whole_day FROM missed
"""
