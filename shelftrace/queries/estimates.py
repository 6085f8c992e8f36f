"""Approximate queries that trade a small, bounded error for a cheaper execution plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import estimates
from shelftrace.sources.tables import Catalog


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per category by day, by week and overall."""
    catalog = Catalog.open(spark, data_dir)
    return estimates.estimate_distinct_products(catalog.prices, catalog.products)


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category and date."""
    catalog = Catalog.open(spark, data_dir)
    return estimates.estimate_price_quartiles(catalog.prices, catalog.products)


def approx_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify products whose lifetime sales exceed the approximate 75th percentile."""
    catalog = Catalog.open(spark, data_dir)
    return estimates.flag_bestsellers(catalog.sales, catalog.products)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, sellers, brands and badge sets that each occur in over 1% of detail history rows."""
    details_df = Catalog.open(spark, data_dir).details
    return estimates.estimate_frequent_values(
        details_df, ["product_id", "seller_id", "brand", "badges"]
    )
