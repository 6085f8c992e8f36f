"""Queries that explain, predict and forecast sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelftrace.models import forecasts, period_sales
from shelftrace.models.correlations import compute_correlations
from shelftrace.models.period_sales import TrainingData
from shelftrace.models.segments import segment_products
from shelftrace.plans.features import UNITS_SOLD, build_feature_table
from shelftrace.queries import FEATURES_AS_OF
from shelftrace.sources.store import create_scratch_store
from shelftrace.sources.tables import Catalog

CORRELATED_FEATURES = (
    UNITS_SOLD,
    "qty_old",
    "price_old",
    "price_change_rate",
    "price_elasticity",
    "review_count",
    "review_density",
)


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_table(Catalog.open(spark, data_dir), FEATURES_AS_OF)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations among the sales target and the features."""
    return compute_correlations(
        _build_features(spark, data_dir), "product_id", CORRELATED_FEATURES
    )


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their incremental contribution to a linear model of period sales."""
    return period_sales.rank_features(TrainingData.of(_build_features(spark, data_dir)))


def sales_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a linear model of period sales on an 80% training split, then score all products."""
    return period_sales.train_and_predict(
        TrainingData.of(_build_features(spark, data_dir)),
        "linear",
        create_scratch_store(spark),
    )


def sales_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest model of period sales on an 80% training split, then score all products."""
    return period_sales.train_and_predict(
        TrainingData.of(_build_features(spark, data_dir)),
        "ensemble",
        create_scratch_store(spark),
    )


def select_sales_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the mean baseline, linear model and random forest, and save the best model."""
    return period_sales.select_model(
        TrainingData.of(_build_features(spark, data_dir)), create_scratch_store(spark)
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into six segments by sales, price, price change and reviews."""
    return segment_products(
        _build_features(spark, data_dir), create_scratch_store(spark)
    )


def predict_next_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the last week held out, then predict that week's units sold per product with the saved model."""
    return forecasts.forecast_weekly_units(
        Catalog.open(spark, data_dir), create_scratch_store(spark)
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily units sold per product for the last seven dates, using only earlier data."""
    return forecasts.forecast_daily_units(
        Catalog.open(spark, data_dir).sales, create_scratch_store(spark)
    )
