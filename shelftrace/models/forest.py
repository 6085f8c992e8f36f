"""Random forest regression with MLlib, configured for deterministic training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOREST_SETTINGS = {
    "numTrees": 24,
    "maxDepth": 6,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "0.6",
    "seed": 7,
}

ROWS_PER_PARTITION = 100_000

# Labels quantized to a power-of-two grid sum exactly, so task completion order cannot affect ties between splits.
_LABEL_GRID = 1024


def _feature_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(F.array(*feature_cols))


@dataclass(frozen=True)
class ForestModel:
    """A trained random forest and its feature columns."""

    inputs: tuple[str, ...]
    forest: RandomForestRegressionModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.forest.transform(
            df.withColumn("features", _feature_vector(self.inputs))
        ).drop("features")


def repartition_deterministically(df: DataFrame, key_col: str) -> DataFrame:
    """Repartition and sort a checkpointed ``df`` by key, so its layout is independent of the cluster.

    This is needed because MLlib samples rows by position.
    """
    return df.repartition(
        max(math.ceil(df.count() / ROWS_PER_PARTITION), 1), key_col
    ).sortWithinPartitions(key_col)


def fit_forest(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> ForestModel:
    """Train a forest on a non-empty ``df``, which should be checkpointed after ``repartition_deterministically``."""
    quantized_label = (F.rint(F.col(label_col) * _LABEL_GRID) / _LABEL_GRID).alias(
        "label"
    )
    train_df = df.select(
        _feature_vector(feature_cols).alias("features"), quantized_label
    )
    return ForestModel(
        tuple(feature_cols), RandomForestRegressor(**FOREST_SETTINGS).fit(train_df)
    )
