"""Queries over the API responses stored by the collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrace.jobs.assemble import assemble_runs, read_responses
from shelftrace.plans import responses
from shelftrace.scratch import new_scratch_path


def listing_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-listed product ids and their listing positions per category and run."""
    return responses.parse_listed_products(read_responses(spark, data_dir)).drop(
        "category_name"
    )


def enrich_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched product's seller, enriched with the follower count from the same run."""
    return responses.get_sellers_with_followers(read_responses(spark, data_dir))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail fetch status of each listed product, with the fetched id, name and price."""
    outcomes_df = responses.build_fetch_outcomes(read_responses(spark, data_dir))
    listing_columns = ("run_id", "category_id", "slot", "category_name", "product_id")
    return outcomes_df.select(
        *listing_columns, "success", "details_id", "name", "price"
    )


def category_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed, fetched and failed product counts, duration and throughput per category and run."""
    raw_responses = read_responses(spark, data_dir)
    return responses.compute_category_stats(
        raw_responses, responses.build_fetch_outcomes(raw_responses)
    ).drop("list_order")


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed, fetched and failed product counts, duration and throughput per run, without writing run files."""
    raw_responses = read_responses(spark, data_dir)
    return responses.run_stats(
        raw_responses, responses.build_fetch_outcomes(raw_responses)
    )


def assemble_run_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's responses as run files for the loader and return per-run statistics."""
    return assemble_runs(
        read_responses(spark, data_dir), new_scratch_path(spark, "raw")
    )
