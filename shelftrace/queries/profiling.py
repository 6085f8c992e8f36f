"""Profiling and data quality queries for a store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import integrity, profiling, sightings, views
from shelftrace.sources.tables import Catalog


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of every numeric column."""
    return profiling.describe_numbers(Catalog.open(spark, data_dir).tables())


def describe_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and most frequent value of every string column."""
    return profiling.describe_texts(
        Catalog.open(spark, data_dir).tables(["products", "sellers", "product_details"])
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, row count and null count of every column, and the range of every timestamp column."""
    return profiling.count_nulls(Catalog.open(spark, data_dir).tables())


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, column count, column types and timestamp range."""
    return profiling.summarize_tables(Catalog.open(spark, data_dir).tables())


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of each table in key order, as JSON."""
    return profiling.preview_rows(Catalog.open(spark, data_dir).tables())


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referential integrity violations and partially stored observations in each history table."""
    return integrity.audit_integrity(Catalog.open(spark, data_dir))


def latest_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all price observations at each product's latest timestamp. Ties cause fan-out in the full snapshot."""
    return sightings.get_latest_with_ties(Catalog.open(spark, data_dir).prices)


def products_by_category(
    spark: SparkSession, data_dir: str, category_id: int | None = None
) -> DataFrame:
    """Return the products in a category, ordered by id. Defaults to the largest category."""
    products = Catalog.open(spark, data_dir).products
    return views.category_products(
        products,
        views.largest_category(products) if category_id is None else category_id,
    )


def product_day_lookup(
    spark: SparkSession,
    data_dir: str,
    product_id: int | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return a product's price observations in timestamp order, optionally filtered to one date.

    Defaults to the product and date with the most observations.
    """
    if product_id is None:
        full_catalog = Catalog.open(spark, data_dir)
        product_id, day = views.busiest_product_day(
            full_catalog.prices, full_catalog.products
        )
    catalog = Catalog.open(spark, data_dir, days=day and [day])
    return views.product_sightings(catalog.prices, catalog.products, product_id, day)
