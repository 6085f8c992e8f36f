"""Queries that run a streaming job over all available data in ``data_dir`` and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.plans.sightings import PRODUCT, select_product_columns
from shelftrace.queries import LOADED_AT
from shelftrace.scratch import new_scratch_path
from shelftrace.sources.tables import (
    repartition_if_small,
    create_store_from_tables,
    stream_table,
)
from shelftrace.streaming import monitors, prices, products
from shelftrace.streaming.feeds import create_folder_job
from shelftrace.streaming.ingest import ingest_job


def _run_job_and_read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        create_folder_job(spark, data_dir, name)
        .catch_up(new_scratch_path(spark, name))
        .read(name)
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the run files in arrival order and return each product with its price row count and last loaded price."""
    scratch_store = create_store_from_tables(
        spark, data_dir, new_scratch_path(spark, "store")
    )
    run_files = repartition_if_small(
        stream_table(spark, data_dir, "run_files"), data_dir, "run_files"
    )
    store = ingest_job(run_files, LOADED_AT).catch_up(scratch_store.path)
    price_aggs = F.count("*").alias("price_rows"), F.max_by("price", "id").alias(
        "last_loaded_price"
    )
    return (
        select_product_columns(
            store.read("products"), "name", "category_id", "category_name"
        )
        .join(
            store.read("price_history").groupBy(PRODUCT).agg(*price_aggs),
            PRODUCT,
            "left",
        )
        .fillna({"price_rows": 0})
    )


def stream_clean_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest price per product, business date and section, updated for late-arriving runs."""
    return _run_job_and_read_table(spark, data_dir, prices.PRICE_SERIES)


def stream_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each in-order observation whose price is at least 10% below the previous one."""
    return _run_job_and_read_table(spark, data_dir, prices.PRICE_DROPS)


def stream_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest price, cumulative sales and rating, combined from three streams."""
    return _run_job_and_read_table(spark, data_dir, products.CURRENT_STATE)


def stream_sales_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units sold per product over a period that expands as new data arrives."""
    return _run_job_and_read_table(spark, data_dir, products.SALES_TARGET)


def stream_section_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the price rows, products and runs received per business date and section."""
    return _run_job_and_read_table(spark, data_dir, monitors.SECTION_COVERAGE)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, throttled and unanswered requests per endpoint in five-minute windows."""
    return _run_job_and_read_table(spark, data_dir, monitors.FETCH_HEALTH)
