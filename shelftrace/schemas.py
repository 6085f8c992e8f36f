"""Schemas of the stored tables, raw inputs and CSV exports. All timestamps are timezone-naive local times."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The value columns of a product observation in each history table.
OBSERVATION_COLUMNS = {
    "price_history": {
        "price": DOUBLE,
        "original_price": DOUBLE,
        "discount": DOUBLE,
        "discount_rate": LONG,
    },
    "sales_history": {"quantity_sold": LONG, "all_time_quantity_sold": LONG},
    "rating_history": {"rating_average": DOUBLE, "review_count": LONG},
    "product_details": {
        "brand": TEXT,
        "categories": TEXT,
        "specifications": TEXT,
        "badges": TEXT,
        "seller_id": LONG,
    },
}
HISTORY_TABLES = tuple(OBSERVATION_COLUMNS)
METRIC_HISTORY_TABLES = ("price_history", "sales_history", "rating_history")

# The six tables of a catalog store. The first column of each is its primary key.
CATALOG = {
    "products": _build_schema(
        id=LONG,
        name=TEXT,
        short_description=TEXT,
        url_key=TEXT,
        category_id=LONG,
        category_name=TEXT,
        created_at=TIME,
    ),
    "sellers": _build_schema(
        seller_id=LONG,
        seller_name=TEXT,
        seller_url=TEXT,
        seller_total_follower=LONG,
        last_updated=TIME,
    ),
    **{
        table: _build_schema(
            id=LONG, product_id=LONG, **value_columns, crawl_timestamp=TIME
        )
        for table, value_columns in OBSERVATION_COLUMNS.items()
    },
}

# The store's log of ingested run files. A file's detail rows have consecutive ids, and may be flagged as
# ``rich``.
LOADED_FILES = _build_schema(
    file_name=TEXT,
    modified_at=TIME,
    loaded_at=TIME,
    status=TEXT,
    stored_items=LONG,
    failed_items=LONG,
    new_items=LONG,
    updated_items=LONG,
    new_sellers=LONG,
    first_detail_id=LONG,
    rich=BooleanType(),
)

# The key columns that identify a request to each endpoint within a run.
REQUEST_KEYS = {
    "listing_pages": {"category_id": LONG, "page": INT},
    "product_responses": {"product_id": TEXT},
    "follower_responses": {"seller_id": LONG},
}

# Schemas of all tables that can be read from a directory of Parquet tables.
TABLES = {
    **CATALOG,
    **{
        endpoint: _build_schema(
            run_id=TEXT, **key_columns, status=INT, body=TEXT, fetched_at=TIME
        )
        for endpoint, key_columns in REQUEST_KEYS.items()
    },
    "categories": _build_schema(id=LONG, name=TEXT, url=TEXT, list_order=INT),
    "run_files": _build_schema(file_name=TEXT, modified_at=TIME, file_text=TEXT),
    "export_records": _build_schema(file_name=TEXT, record_no=LONG, record_text=TEXT),
}

_OBSERVATION_EXPORT_COLUMNS = {
    "id": LONG,
    "product_id": LONG,
    "product_name": TEXT,
    "category_name": TEXT,
}

# Schemas of the six CSV export types, with columns in file order.
EXPORTS = {
    "products": CATALOG["products"],
    "sellers": CATALOG["sellers"],
    **{
        table: _build_schema(
            **_OBSERVATION_EXPORT_COLUMNS,
            **OBSERVATION_COLUMNS[table],
            crawl_timestamp=TIME,
        )
        for table in METRIC_HISTORY_TABLES
    },
    "product_details": _build_schema(
        **_OBSERVATION_EXPORT_COLUMNS,
        **OBSERVATION_COLUMNS["product_details"],
        seller_name=TEXT,
        seller_total_follower=LONG,
        crawl_timestamp=TIME,
        brand_name=TEXT,
        spec_count=LONG,
        badge_count=LONG,
        badge_names=TEXT,
    ),
}


def get_columns_by_type(schema: StructType, *data_types: DataType) -> list[str]:
    """Return the names of the columns that have one of the given data types."""
    return [field.name for field in schema if field.dataType in data_types]
