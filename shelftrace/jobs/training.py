"""Train sales models on a store and generate forecasts. Each output is written to its own store."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shelftrace.models import forecasts
from shelftrace.models.period_sales import TrainingData, select_model
from shelftrace.plans.features import build_feature_table
from shelftrace.sources.store import Store
from shelftrace.sources.tables import Catalog


def train_best_model(
    spark: SparkSession, store_path: str, model_path: str, as_of: datetime | None = None
) -> DataFrame:
    """Cross-validate the period sales models and save the best to ``model_path``. Returns one row per candidate."""
    features_df = build_feature_table(
        Catalog.open(spark, store_path), as_of or datetime.now()
    )
    return select_model(TrainingData.of(features_df), Store.open(spark, model_path))


def forecast_week(
    spark: SparkSession, store_path: str, output_folder: str, cutoff: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write and return the ``daily`` and ``weekly`` forecasts for the week after ``cutoff``.

    The cutoff defaults to the last date with a sales counter. An earlier cutoff also backtests the forecasts.
    """
    catalog = Catalog.open(spark, store_path)
    cutoff = cutoff or forecasts.get_last_counter_date(catalog.sales)
    daily_df = forecasts.forecast_daily_units(
        catalog.sales, Store.open(spark, f"{output_folder}/daily"), cutoff
    )
    return daily_df, forecasts.forecast_weekly_units(
        catalog, Store.open(spark, f"{output_folder}/weekly"), cutoff
    )
