"""Shared transformations on the four history tables. Each record (a *sighting*) is one product in one crawl run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.times import calendar_date
from shelftrace.operators.picks import last_per_key_with_ties, last_per_key

PRODUCT = "product_id"
TIME = "crawl_timestamp"
COUNTER = "all_time_quantity_sold"

# Records from the same run share a timestamp. Ids increase in load order and act as the tie-breaker.
TIME_ORDER = (TIME, "id")


def dated(history: DataFrame) -> DataFrame:
    """Return the records with a non-null timestamp."""
    return history.filter(F.isnotnull(TIME))


def select_product_columns(products: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from the product table, with ``id`` aliased to the history tables' join key."""
    return products.select(F.col("id").alias(PRODUCT), *columns)


def join_known_products(df: DataFrame, products: DataFrame, *columns: str) -> DataFrame:
    """Inner join ``df`` to the product table, appending that table's ``columns``."""
    return df.join(select_product_columns(products, *columns), PRODUCT).select(
        *df.columns, *columns
    )


def with_product_names(history: DataFrame, products: DataFrame) -> DataFrame:
    """Return records of known products, with ``product_name`` and ``category_name`` after the two id columns."""
    joined = join_known_products(history, products, "name", "category_name")
    other_columns = (name for name in history.columns if name not in ("id", PRODUCT))
    return joined.select(
        "id",
        PRODUCT,
        F.col("name").alias("product_name"),
        "category_name",
        *other_columns,
    )


def get_latest_per_product(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each product's latest timestamped record. Nulls are not filled from older records."""
    required_columns = dict.fromkeys((PRODUCT, *TIME_ORDER, *columns))
    return last_per_key(
        dated(history).select(*required_columns), [PRODUCT], TIME_ORDER
    ).select(PRODUCT, *columns)


def get_latest_with_ties(history: DataFrame) -> DataFrame:
    """Return all records at each product's latest timestamp. Ties occur if a run listed it twice or was loaded twice."""
    return last_per_key_with_ties(history, PRODUCT, TIME)


def filter_valid_counters(sales: DataFrame) -> DataFrame:
    """Return the sales records with a non-null timestamp and counter."""
    return dated(sales).filter(F.isnotnull(COUNTER))


def get_counter_readings(sales: DataFrame) -> DataFrame:
    """Return the maximum sales ``counter`` per product and timestamp, skipping null counters and timestamps."""
    return (
        filter_valid_counters(sales)
        .groupBy(PRODUCT, TIME)
        .agg(F.max(COUNTER).alias("counter"))
    )


def get_daily_counters(sales: DataFrame) -> DataFrame:
    """Return the maximum sales ``counter`` per product and calendar ``day``, skipping null counters and timestamps."""
    day = calendar_date(F.col(TIME)).alias("day")
    return (
        filter_valid_counters(sales)
        .groupBy(PRODUCT, day)
        .agg(F.max(COUNTER).alias("counter"))
    )
