"""Regression models that predict a product's units sold in the period from the feature table.

Sales, prices and reviews span orders of magnitude, so the label and all features are signed-log transformed.
"""

from __future__ import annotations

import logging
import math
import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrace.functions.numbers import signed_log
from shelftrace.models.forest import fit_forest, repartition_deterministically
from shelftrace.models.linear import (
    Moments,
    forward_selection,
    compute_moments_by_group,
)
from shelftrace.models.storage import Model, save_model
from shelftrace.operators.frames import create_local_dataframe, union_by_name
from shelftrace.plans.features import UNITS_SOLD
from shelftrace.plans.sightings import PRODUCT
from shelftrace.scratch import materialize_checkpoint
from shelftrace.session import map_concurrently
from shelftrace.sources.store import Store

log = logging.getLogger(__name__)

# The closing sales counter and the elasticity are derived from the label, so they are excluded to avoid target leakage.
FEATURE_COLUMNS = (
    "qty_old",
    "price_old",
    "price_change_rate",
    "review_count",
    "review_density",
)
CANDIDATE_MODELS = ("mean", "linear", "ensemble")

NUM_FOLDS = 5
HELD_OUT_FOLD = 0


@dataclass(frozen=True)
class TrainingData:
    """Each product's ``fold``, ``label`` and features, along with the moments of each non-empty fold."""

    rows: DataFrame
    folds: dict[int, Moments]

    @classmethod
    def of(cls, features_df: DataFrame) -> TrainingData:
        """Build training data from a feature table. Folds are assigned by product id, so they are stable across runs."""
        scaled_cols = (signed_log(F.col(name)).alias(name) for name in FEATURE_COLUMNS)
        fold = F.pmod(PRODUCT, NUM_FOLDS).alias("fold")
        label = signed_log(F.col(UNITS_SOLD)).alias("label")
        df = materialize_checkpoint(
            repartition_deterministically(
                materialize_checkpoint(
                    features_df.select(PRODUCT, fold, label, *scaled_cols)
                ),
                PRODUCT,
            )
        )
        return cls(
            df, compute_moments_by_group(df, (*FEATURE_COLUMNS, "label"), F.col("fold"))
        )

    def pooled(self, folds: Iterable[int]) -> Moments:
        """Return the combined moments of one or more folds."""
        return reduce(operator.add, (self.folds[fold] for fold in sorted(folds)))

    def fit(self, model_name: str, leave_out: int | None = None) -> Model | None:
        """Train one of ``CANDIDATE_MODELS`` on all folds except ``leave_out``. Return ``None`` if no products remain."""
        if model_name not in CANDIDATE_MODELS:
            raise ValueError(
                f"there is no model {model_name!r}; choose from {', '.join(CANDIDATE_MODELS)}"
            )
        train_folds = [fold for fold in self.folds if fold != leave_out]
        if not train_folds:
            return None
        if model_name == "ensemble":
            return fit_forest(
                self.rows.filter(F.col("fold").isin(train_folds)),
                FEATURE_COLUMNS,
                "label",
            )
        return self.pooled(train_folds).fit(
            FEATURE_COLUMNS if model_name == "linear" else (), "label"
        )


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg((prediction - F.col("label")) ** 2))


def rank_features(training_data: TrainingData) -> DataFrame:
    """Return the features in forward-selection order, with the R squared after each step.

    The result is empty if there are no products or the label is constant.
    """
    moments = training_data.pooled(training_data.folds) if training_data.folds else None
    steps = (
        forward_selection(moments, FEATURE_COLUMNS, "label")
        if moments and moments.varies("label")
        else []
    )
    report_rows = [(step_no, *step) for step_no, step in enumerate(steps, start=1)]
    return create_local_dataframe(
        training_data.rows.sparkSession,
        report_rows,
        "step_no bigint, feature_name string, r_squared double",
    )


def train_and_predict(
    training_data: TrainingData, model_name: str, output_store: Store
) -> DataFrame:
    """Train a model on all folds except the held-out fold and return predictions for every product.

    The model is saved with its ``predictions`` and ``errors`` tables. ``errors`` holds the RMSE on the training and
    held-out sets, alongside the RMSE of a baseline that always predicts the mean training label.
    """
    output_cols = (
        PRODUCT,
        (F.col("fold") == HELD_OUT_FOLD).alias("held_out"),
        "label",
        "prediction",
    )
    model = training_data.fit(model_name, leave_out=HELD_OUT_FOLD)
    if model is None:
        log.warning("There are no products to train on")
        return training_data.rows.withColumn(
            "prediction", F.lit(None).cast("double")
        ).select(*output_cols)

    predictions_df = model.predict(training_data.rows).select(*output_cols)
    baseline = F.lit(training_data.fit("mean", leave_out=HELD_OUT_FOLD).intercept)
    errors_df = predictions_df.groupBy("held_out").agg(
        F.count("*").alias("product_count"),
        _rmse(F.col("prediction")).alias("rmse"),
        _rmse(baseline).alias("baseline_rmse"),
    )
    saved_store = save_model(
        output_store, model, predictions=predictions_df, errors=errors_df
    )
    for held_out, *metrics in saved_store.read("errors").collect():
        split_name = "held-out" if held_out else "training"
        log.info(
            "%s model, %s: %d products, RMSE %.4f against a baseline of %.4f",
            model_name,
            split_name,
            *metrics,
        )
    return saved_store.read("predictions")


def _compute_fold_errors(training_data: TrainingData) -> DataFrame:
    trials = [
        (model_name, fold)
        for model_name in CANDIDATE_MODELS
        for fold in training_data.folds
    ]
    models = map_concurrently(
        training_data.rows.sparkSession, lambda trial: training_data.fit(*trial), trials
    )
    predictions_df = union_by_name(
        model.predict(training_data.rows.filter(F.col("fold") == fold)).withColumn(
            "model_name", F.lit(model_name)
        )
        for (model_name, fold), model in models.items()
    )
    metric_exprs = F.count("*").alias("product_count"), _rmse(
        F.col("prediction")
    ).alias("rmse")
    return materialize_checkpoint(
        predictions_df.groupBy("model_name", "fold").agg(*metric_exprs)
    )


def select_model(training_data: TrainingData, output_store: Store) -> DataFrame:
    """Cross-validate ``CANDIDATE_MODELS``, then retrain the best on all products and save it with ``fold_errors``.

    Returns one row per candidate. With fewer than two folds, cross-validation is skipped and the first candidate is
    selected.
    """
    product_count = sum(moments.count for moments in training_data.folds.values())
    pooled_rmse, tables = {}, {}
    if len(training_data.folds) >= 2:
        tables["fold_errors"] = _compute_fold_errors(training_data)
        sse_df = (
            tables["fold_errors"]
            .groupBy("model_name")
            .agg(F.sum(F.col("rmse") ** 2 * F.col("product_count")))
        )
        pooled_rmse = {
            model_name: math.sqrt(sse / product_count)
            for model_name, sse in sse_df.collect()
        }

    best_model_name = min(
        CANDIDATE_MODELS, key=lambda model_name: pooled_rmse.get(model_name, math.inf)
    )
    if product_count:
        save_model(output_store, training_data.fit(best_model_name), **tables)
    report_rows = [
        (
            model_name,
            product_count,
            pooled_rmse.get(model_name),
            model_name == best_model_name,
        )
        for model_name in CANDIDATE_MODELS
    ]
    return create_local_dataframe(
        output_store.spark,
        report_rows,
        "model_name string, product_count bigint, cv_rmse double, is_best boolean",
    )
