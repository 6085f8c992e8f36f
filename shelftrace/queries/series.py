"""Queries that deduplicate history tables by product, business date and section, and report on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.jobs.clean import save_series, write_series
from shelftrace.jobs.upkeep import deduplicate_histories
from shelftrace.operators.frames import union_by_name
from shelftrace.plans import coverage, series
from shelftrace.scratch import new_scratch_path
from shelftrace.sources.store import create_scratch_store
from shelftrace.sources.tables import Catalog


def _save_and_read_series(
    spark: SparkSession,
    data_dir: str,
    history: str,
    name: str,
    keep: series.KeepStrategy,
) -> DataFrame:
    catalog = Catalog.open(spark, data_dir)
    return save_series(
        catalog.table(history),
        create_scratch_store(spark),
        name,
        catalog.products,
        keep,
    ).read(name)


def _load_prices_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    catalog = Catalog.open(spark, data_dir)
    return catalog.prices, catalog.products


def clean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the earliest price observation per product, business date and section."""
    prices, products = _load_prices_and_products(spark, data_dir)
    return write_series(
        prices, new_scratch_path(spark, "series"), "price_series", products
    )


def closing_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest sales observation per product, business date and section."""
    return _save_and_read_series(
        spark, data_dir, "sales_history", "sales_series", "last"
    )


def unambiguous_rating_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rating observations that are unique per product, date and section after removing exact duplicates."""
    return _save_and_read_series(
        spark, data_dir, "rating_history", "rating_series", "alone"
    )


def repair_replayed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four history tables without replayed duplicates and return each retained row's original copy count."""
    _, deduplicated_tables = deduplicate_histories(
        Catalog.open(spark, data_dir), create_scratch_store(spark)
    )
    return union_by_name(
        df.select(
            F.lit(table).alias("table_name"),
            "id",
            "product_id",
            "crawl_timestamp",
            "copies",
        )
        for table, df in deduplicated_tables.items()
    )


def series_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price rows removed or changed by each cleaning step."""
    return series.summarize_cleaning_steps(
        series.group_observations(*_load_prices_and_products(spark, data_dir))
    )


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate price rows in each section by cause."""
    return series.count_duplicates_by_cause(Catalog.open(spark, data_dir).prices)


def section_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count price observations and distinct products per section, with totals for any section and no section."""
    return coverage.section_distribution(*_load_prices_and_products(spark, data_dir))


def daily_section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which calendar dates have raw price observations in every section."""
    return coverage.daily_section_coverage(*_load_prices_and_products(spark, data_dir))


def missed_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sections and full days within the observed period in which the catalog was not polled."""
    return coverage.find_missing_sections(Catalog.open(spark, data_dir).prices)


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the cleaned price series per business date and section."""
    return coverage.daily_record_counts(*_load_prices_and_products(spark, data_dir))


def observation_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products by their number of rows in the cleaned price series."""
    return coverage.observation_frequency(*_load_prices_and_products(spark, data_dir))


def observation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of rows per product in the cleaned price series."""
    return coverage.observation_histogram(observation_frequency(spark, data_dir))
