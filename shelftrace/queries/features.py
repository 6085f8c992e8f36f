"""Queries for the sales target and its features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrace.jobs.features import (
    build_corrected_target,
    build_features,
    build_target,
)
from shelftrace.plans import features
from shelftrace.queries import FEATURES_AS_OF
from shelftrace.scratch import new_scratch_path
from shelftrace.sources.tables import Catalog


def period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last timestamps of the observation period."""
    return features.period_bounds(Catalog.open(spark, data_dir).sales)


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's opening and closing cumulative sales and first and last price, without imputation."""
    return features.observed_endpoints(Catalog.open(spark, data_dir))


def target_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's units sold in the period and return them with opening and closing cumulative sales."""
    return build_target(spark, data_dir, new_scratch_path(spark, "features"))


def reconcile_sales_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write units sold corrected for sales counter glitches and recounts, and reconcile them with the target."""
    return build_corrected_target(spark, data_dir, new_scratch_path(spark, "features"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table: period sales, price change, price elasticity and review density per product."""
    return build_features(
        spark, data_dir, new_scratch_path(spark, "features"), FEATURES_AS_OF
    )


def top_selling_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in the period, with their first and last price."""
    return features.rank_best_sellers_with_prices(Catalog.open(spark, data_dir))


def rating_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum review count and maximum rating recorded for each product."""
    return features.get_max_ratings(Catalog.open(spark, data_dir).ratings)
