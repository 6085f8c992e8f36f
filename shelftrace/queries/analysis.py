"""Queries for price trends, sales trends and market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrace.plans import events, market, panels, prices
from shelftrace.sources.store import create_scratch_store
from shelftrace.sources.tables import Catalog


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price records above three times, or below one third of, their product's median price."""
    return prices.detect_price_outliers(Catalog.open(spark, data_dir).prices)


def price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each product's price was constant."""
    return prices.price_intervals(Catalog.open(spark, data_dir).prices)


def price_change_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold in the three days before and after each price change."""
    catalog = Catalog.open(spark, data_dir)
    return prices.price_change_response(catalog.prices, catalog.sales)


def daily_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily price index, unaffected by product churn."""
    catalog = Catalog.open(spark, data_dir)
    return prices.daily_price_index(catalog.prices, catalog.products)


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity of demand from within-product variation."""
    return prices.category_price_elasticity(Catalog.open(spark, data_dir))


def counter_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each decrease in a product's sales counter, classified as a glitch, a recount or undecided."""
    return events.detect_counter_decreases(Catalog.open(spark, data_dir).sales)


def seller_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each change of a product's seller."""
    return events.detect_seller_changes(Catalog.open(spark, data_dir).details)


def observation_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of price, sales, rating and seller with one row per product, business date and section."""
    panel = panels.observation_panel(Catalog.open(spark, data_dir))
    return (
        create_scratch_store(spark)
        .save(observation_panel=panel)
        .read("observation_panel")
    )


def daily_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series of each product's sales counter, units sold and price."""
    catalog = Catalog.open(spark, data_dir)
    return panels.daily_product_panel(catalog.sales, catalog.prices)


def category_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily units sold per category, with a rolling seven-day total and a running total."""
    catalog = Catalog.open(spark, data_dir)
    return panels.category_sales_trend(catalog.sales, catalog.products)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per category and week."""
    return panels.category_revenue(Catalog.open(spark, data_dir))


def catalog_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and dropped products for each crawl date."""
    return panels.catalog_churn(Catalog.open(spark, data_dir).prices)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten best-selling products and their share of its sales."""
    return market.top_products_per_category(Catalog.open(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's follower, product and category counts, units sold and mean rating."""
    return market.seller_scorecard(Catalog.open(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's or author's share of its category's units sold."""
    return market.brand_share(Catalog.open(spark, data_dir))


def badge_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean units sold for products with and without each badge."""
    return market.badge_sales(Catalog.open(spark, data_dir))


def discount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per category and discount rate band of ten percentage points."""
    return market.discount_band_sales(Catalog.open(spark, data_dir))


def seller_rival_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group competing sellers into connected components, linking sellers that offer the same product."""
    return market.seller_rival_groups(Catalog.open(spark, data_dir).details)
