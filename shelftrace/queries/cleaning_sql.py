"""DuckDB reference SQL for the CSV export cleaning queries."""

from shelftrace.plans.cleaning import get_cleaned_csv_schema
from shelftrace.queries.common_sql import (
    badge_codes,
    null_if_blank,
    json_size,
    json_text,
    try_parse_json,
    with_slot_columns,
)
from shelftrace.schemas import (
    CATALOG,
    DOUBLE,
    EXPORTS,
    HISTORY_TABLES,
    LONG,
    METRIC_HISTORY_TABLES,
    OBSERVATION_COLUMNS,
    TEXT,
    TIME,
    get_columns_by_type,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,]*),'
_LITERAL_TOKEN_PATTERN = r"""(?s)"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*''|\w+|."""


def _parse_integer(text: str) -> str:
    return rf"TRY_CAST(regexp_extract({text}, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT)"


def _parse_measure(text: str) -> str:
    number = f"TRY_CAST({text} AS DOUBLE)"
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite({number}) THEN {number} END"


def _parse_python_literal(text: str) -> str:
    requoted = r"""'"' || replace(replace(replace(p[2:-2], '\''', ''''), '"', '\"'), '\x', '\u00') || '"'"""
    json_token = f"""CASE WHEN p = 'None' THEN 'null' WHEN p IN ('True', 'False') THEN lower(p)
        WHEN p[1] = '''' AND len(p) > 1 THEN {requoted} ELSE p END"""
    return try_parse_json(
        f"array_to_string([{json_token} FOR p IN regexp_extract_all({text}, '{_LITERAL_TOKEN_PATTERN}')], '')"
    )


def records(kind: str) -> str:
    """Return a subquery of one export kind's records, with string fields, a parsed ``time`` and an ``accepted`` flag."""
    column_names = EXPORTS[kind].names
    time_column = get_columns_by_type(EXPORTS[kind], TIME)[0]
    fields = ", ".join(
        f"fields[{position}] AS {name}"
        for position, name in enumerate(column_names, start=1)
    )
    return rf"""(
    SELECT file_name, record_no, {fields},
        TRY_CAST(regexp_extract({time_column}, '^\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?$') AS TIMESTAMP) AS time,
        len(fields) = {len(column_names)} AND {_parse_integer("fields[1]")} IS NOT NULL AND ({time_column} IS NULL OR time IS NOT NULL)
            AS accepted
    FROM (SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                     FOR f IN regexp_extract_all(record_text || ',', '{_CSV_FIELD_PATTERN}', 1)] AS fields
          FROM export_records WHERE regexp_matches(file_name, '^{kind}_\d') AND record_no <> 0))"""


_PARSED_DETAILS = f"""(
    SELECT *, coalesce({try_parse_json("brand")}, {_parse_python_literal("brand")}) AS brand_json,
        coalesce({try_parse_json("badges")}, {_parse_python_literal("badges")}) AS badges_json,
        if({json_text("brand_json", "$.name")} = 'Book' AND json_type(brand_json, '$.authors[0]') = 'OBJECT',
           {json_text("brand_json", "$.authors[0].name")}, {json_text("brand_json", "$.name")}) AS parsed_name,
        CASE WHEN {null_if_blank("parsed_name")} IS NOT NULL THEN 'json'
             WHEN {null_if_blank("brand_name")} IS NOT NULL THEN 'old'
             WHEN brand IS NULL THEN 'unknown' ELSE 'none' END AS source
    FROM {records("product_details")} WHERE accepted)"""

CLEAN_EXPORTS = " UNION ALL ".join(f"""
SELECT '{kind}' AS table_name, count(*) AS records_read, count(*) FILTER (NOT accepted) AS quarantined_rows,
    count(*) FILTER (accepted AND NOT kept) AS dropped_rows, count(*) FILTER (kept) AS row_count,
    {13 if kind == "product_details" else len(schema)}::BIGINT AS column_count,
    min(time) FILTER (kept) AS min_time, max(time) FILTER (kept) AS max_time
FROM (SELECT *, accepted AND {_parse_integer("seller_id") if kind == "product_details" else 1} IS NOT NULL AS kept
      FROM {records(kind)})""" for kind, schema in EXPORTS.items())

_TYPED_HISTORIES = " UNION ALL BY NAME ".join(f"""
    SELECT file_name, record_no, '{kind}' AS table_name, {_parse_integer("id")} AS id, {_parse_integer("product_id")} AS product_id,
        product_name, category_name, time, {", ".join(f"{_parse_measure(name)} AS {name}" for name in OBSERVATION_COLUMNS[kind])}
    FROM {records(kind)} WHERE accepted""" for kind in METRIC_HISTORY_TABLES)

CLEAN_HISTORY_EXPORTS = (
    f"SELECT * EXCLUDE (time), time AS crawl_timestamp FROM ({_TYPED_HISTORIES})"
)

DEDUP_PRODUCTS = f"""
SELECT * FROM (
    SELECT file_name, record_no, {_parse_integer("id")} AS id, name, short_description, url_key,
        {_parse_integer("category_id")} AS category_id, category_name, time AS created_at
    FROM {records("products")} WHERE accepted)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, record_no DESC) = 1
"""

CLEAN_PRODUCT_DETAILS = f"""
SELECT file_name, record_no, {_parse_integer("id")} AS id, {_parse_integer("product_id")} AS product_id, product_name, category_name,
    specifications, {_parse_integer("seller_id")} AS seller_id, seller_name,
    {_parse_integer("seller_total_follower")} AS seller_total_follower, time AS crawl_timestamp,
    {_parse_integer("spec_count")} AS spec_count, len(codes) AS badge_count, codes AS badge_names,
    CASE source WHEN 'json' THEN parsed_name WHEN 'old' THEN brand_name WHEN 'unknown' THEN 'unknown_brand' END
        AS brand_name
FROM (SELECT *, {badge_codes("badges_json")} AS codes FROM {_PARSED_DETAILS}) d WHERE {_parse_integer("d.seller_id")} IS NOT NULL
"""

COERCION_REPORT = " UNION ALL ".join(f"""(
WITH texts AS (SELECT {name} AS text, {_parse_measure(name)} AS number FROM {records(kind)} WHERE accepted)
SELECT '{kind}' AS table_name, '{name}' AS column_name, count(number) AS parsed_count,
    count(*) - count(text) AS empty_count, count(text) - count(number) AS unparsable_count,
    (SELECT text FROM texts WHERE number IS NULL AND text IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, text LIMIT 1)
        AS top_unparsable
FROM texts)""" for kind in METRIC_HISTORY_TABLES for name in OBSERVATION_COLUMNS[kind])

NORMALIZE_JSON_COLUMNS = f"""
SELECT file_name, record_no, column_name,
    CASE WHEN {null_if_blank("text")} IS NULL THEN 'blank' WHEN json_valid(text) THEN 'json'
         WHEN doc IS NOT NULL THEN 'literal' ELSE 'invalid' END AS read_as,
    CASE WHEN json_type(doc) IN ('OBJECT', 'ARRAY') THEN lower(json_type(doc)) WHEN doc IS NOT NULL THEN 'scalar' END
        AS value_kind,
    CASE WHEN doc IS NOT NULL THEN {json_size("doc")} END AS element_count, doc::VARCHAR AS json_text
FROM (SELECT *, coalesce({try_parse_json("text")}, {_parse_python_literal("text")}) AS doc
      FROM (SELECT file_name, record_no, unnest(['brand', 'badges']) AS column_name, unnest([brand, badges]) AS text
            FROM {records("product_details")} WHERE accepted))
"""

DETAILS_CLEANING_AUDIT = f"""
SELECT file_name, count(*) AS rows_before, count(*) FILTER (source = 'json') AS brand_from_json,
    count(*) FILTER (source = 'old') AS brand_from_old_name, count(*) FILTER (source = 'unknown') AS brand_unknown,
    count(*) FILTER (source = 'none') AS brand_still_null, count(*) - count({_parse_integer("seller_id")}) AS missing_seller,
    count({_parse_integer("seller_id")}) AS rows_after
FROM {_PARSED_DETAILS} GROUP BY 1
"""

PRICE_SERIES_FROM_EXPORTS = f"""
SELECT id, product_id, product_name, category_name, price, original_price, discount, discount_rate, crawl_timestamp,
    date, crawl_section, crawl_timestamp::DATE AS section_date, strftime(crawl_timestamp, '%H:%M:%S.%f') AS time
FROM {with_slot_columns(f"({CLEAN_HISTORY_EXPORTS})")} WHERE table_name = 'price_history' AND crawl_section IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, date, crawl_section
    ORDER BY crawl_timestamp, id, price, original_price, discount, discount_rate, product_name, category_name) = 1
"""


def _restored_table(table: str) -> str:
    def cast_column(name: str) -> str:
        integer_expr = f"coalesce({_parse_integer(name)}, TRY_CAST(if({_parse_measure(name)} % 1 = 0, {_parse_measure(name)}, NULL) AS BIGINT))"
        return {
            LONG: integer_expr,
            DOUBLE: _parse_measure(name),
            TIME: "time",
            TEXT: name,
        }[CATALOG[table][name].dataType]

    key, *value_columns = CATALOG[table].names
    required_columns = [
        name
        for name in (key, *value_columns)
        if name in (key, "name", "product_id", "price", "quantity_sold")
    ]
    if table in HISTORY_TABLES:
        row_id = "row_number() OVER (ORDER BY file_name, record_no)"
        dedup_window = f"{', '.join(value_columns)} ORDER BY origin"
    else:
        row_id = key
        dedup_window = f"{key} ORDER BY origin DESC"
    return f"""(
    SELECT '{table}' AS table_name, {row_id} AS row_id, {get_columns_by_type(CATALOG[table], TIME)[0]} AS row_time, *
    FROM (FROM (SELECT file_name, record_no, (file_name, record_no) AS origin,
                    {", ".join(f"{cast_column(name)} AS {name}" for name in (key, *value_columns))}
                FROM {records(table)} WHERE accepted)
          WHERE {" AND ".join(f"{name} IS NOT NULL" for name in required_columns)}
          QUALIFY row_number() OVER (PARTITION BY {dedup_window}) = 1))"""


RESTORE_STORE_FROM_EXPORTS = f"""
SELECT table_name, row_id AS id, file_name, record_no, row_time, product_id, name, category_id, seller_id,
    seller_total_follower, price, discount_rate, quantity_sold, all_time_quantity_sold, rating_average, review_count,
    brand
FROM ({" UNION ALL BY NAME ".join(map(_restored_table, CATALOG))})
"""


def _cleaned_table(kind: str) -> str:
    if kind == "product_details":
        return CLEAN_PRODUCT_DETAILS
    parsers = {
        LONG: _parse_integer,
        DOUBLE: _parse_measure,
        TIME: lambda _: "time",
        TEXT: str,
    }
    typed_columns = (
        f"{parsers[field.dataType](field.name)} AS {field.name}"
        for field in get_cleaned_csv_schema(kind)
    )
    return f"SELECT {', '.join(typed_columns)} FROM exported_{kind}"


def _unpivot_fields(stage: str, kind: str, column_kinds: dict[str, str]) -> str:
    """Return SQL that unpivots a table to one row of weight 1 per value, plus a placeholder of weight 0 per column."""
    return " UNION ALL ".join(
        f"""SELECT '{stage}' AS stage, '{kind}' AS table_name, '{name}' AS column_name, '{column_kind}' AS declared, *
        FROM (SELECT {name}::VARCHAR AS value, 1 AS weight FROM {stage}_{kind} UNION ALL SELECT NULL, 0)"""
        for name, column_kind in column_kinds.items()
    )


def _exported_and_cleaned_fields(kind: str) -> str:
    kind_by_type = {LONG: "number", DOUBLE: "number", TIME: "time", TEXT: "text"}
    cleaned_column_kinds = {
        field.name: kind_by_type[field.dataType]
        for field in get_cleaned_csv_schema(kind)
    }
    cleaned_column_kinds.update(
        {"badge_names": "list"} if "badge_names" in cleaned_column_kinds else {}
    )
    return f"""(
    WITH exported_{kind} AS MATERIALIZED (FROM {records(kind)} WHERE accepted),
        cleaned_{kind} AS MATERIALIZED ({_cleaned_table(kind)})
    {_unpivot_fields("exported", kind, dict.fromkeys(EXPORTS[kind].names, ""))} UNION ALL {_unpivot_fields("cleaned", kind, cleaned_column_kinds)})"""


PROFILE_EXPORTS = f"""
WITH cells AS ({" UNION ALL ".join(map(_exported_and_cleaned_fields, EXPORTS))}),
judged AS (
    SELECT *, count(value) OVER (PARTITION BY stage, table_name, column_name, value) AS n,
        coalesce(nullif(declared, ''), if(count(value) OVER w = count({_parse_measure("value")}) OVER w, 'number', 'text'))
            AS column_kind
    FROM cells WINDOW w AS (PARTITION BY stage, table_name, column_name))
SELECT stage, table_name, column_name, column_kind, sum(weight)::BIGINT AS row_count,
    sum(weight)::BIGINT - count(value) AS null_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
    if(column_kind = 'text', count(DISTINCT value), NULL) AS distinct_count,
    if(column_kind = 'text', first(value ORDER BY n DESC, value), NULL) AS top_value,
    if(column_kind = 'text', nullif(max(n), 0), NULL) AS top_count, min(time) AS min_time, max(time) AS max_time
FROM (SELECT *, TRY_CAST(if(column_kind = 'number', value, NULL) AS DOUBLE) AS x,
          TRY_CAST(if(column_kind = 'time', value, NULL) AS TIMESTAMP) AS time
      FROM judged)
GROUP BY stage, table_name, column_name, column_kind
"""
